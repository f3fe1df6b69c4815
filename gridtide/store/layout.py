"""Partition and file layout for table writes.

Tables are partitioned by week, which is the unit of pruning for reads and of rewriting for deletes.
A large write creates one directory per week. To avoid small files, a small write groups 8 or 64
weeks into each directory, sorted by week.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field, replace

WEEKS_PER_FOLDER = (1, 8, 64)
SMALL_FILE_BYTES = 8 * 1024**2


@dataclass(frozen=True)
class Part:
    """Metadata for the rows added to a table by a single write.

    Attributes:
        version: Version number of the write, used in its directory name.
        span: Number of weeks per partition directory.
        buckets: Number of buckets per partition, hashed by the table's key; 0 if not bucketed.
        newest: Latest append whose rows this part contains. Rewriting rows doesn't advance it.
        is_compact: Whether this part was written by a compaction.
        rows: Approximate number of active rows.
        weeks: Weeks that contain the active rows.
        retired: Weeks whose rows are still in the files but are superseded by a later part.
    """

    version: int
    span: int
    buckets: int
    newest: int
    is_compact: bool = False
    rows: int = 0
    weeks: list[int] = field(default_factory=list)
    retired: list[int] = field(default_factory=list)

    def folders(self) -> dict[int, list[int]]:
        """Return the active weeks, grouped by the first week of their partition."""
        partitions = defaultdict(list)
        for week in self.weeks:
            partitions[week - week % self.span].append(week)
        return partitions

    def folder(self, first_week: int | str) -> str:
        """Return a partition's path relative to the table root."""
        return f"version={self.version}/span={self.span}/week={first_week}"

    def without(self, weeks: Collection[int]) -> Part:
        """Return a copy of this part in which the given weeks are no longer active."""
        active_weeks = [week for week in self.weeks if week not in weeks]
        active_partitions = {week // self.span for week in active_weeks}
        retired_weeks = {*self.weeks, *self.retired}.difference(active_weeks)
        return replace(
            self,
            rows=self.rows * len(active_weeks) // max(len(self.weeks), 1),
            weeks=active_weeks,
            retired=sorted(
                week for week in retired_weeks if week // self.span in active_partitions
            ),
        )

    def only(self, weeks: Collection[int]) -> Part:
        """Return a copy of this part restricted to the given weeks."""
        return self.without(set(self.weeks).difference(weeks))


def choose_partition_span(files_per_week: float) -> int:
    """Return the smallest span in weeks that fills a file, falling back to the largest span."""
    eligible_spans = (span for span in WEEKS_PER_FOLDER if span * files_per_week >= 1)
    return next(eligible_spans, WEEKS_PER_FOLDER[-1])


def weeks_to_compact(
    parts: Iterable[Part], disk_usage: Callable[[str], tuple[int, int]], has_seed: bool
) -> dict[int, set[int]]:
    """Return the weeks to compact, keyed by version. The result is empty after a compaction.

    Selects partitions that contain retired rows, and partitions whose small files can be merged
    with each other, with an overlapping partition, or with the seed. `disk_usage` returns a
    directory's file count and size in bytes.
    """
    candidates = []
    for part in parts:
        for first_week, weeks in part.folders().items():
            num_files, size_bytes = disk_usage(part.folder(first_week))
            has_retired = any(
                first_week <= week < first_week + part.span for week in part.retired
            )
            is_fragmented = num_files > max(part.buckets, 1) and not part.is_compact
            if has_retired or size_bytes < num_files * SMALL_FILE_BYTES:
                candidates.append(
                    (part, first_week, weeks, has_retired or is_fragmented)
                )

    ranges = {(part.span, first_week) for part, first_week, _, _ in candidates}
    partitions_by_range = defaultdict(list)
    for part, first_week, weeks, needs_rewrite in candidates:
        widest = max(
            ranges
            & {(span, first_week - first_week % span) for span in WEEKS_PER_FOLDER}
        )
        partitions_by_range[widest].append((part.version, weeks, needs_rewrite))

    weeks_by_version = defaultdict(set)
    for partitions in partitions_by_range.values():
        for version, weeks, needs_rewrite in partitions:
            if needs_rewrite or has_seed or len(partitions) > 1:
                weeks_by_version[version].update(weeks)
    return dict(weeks_by_version)
