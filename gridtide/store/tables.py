"""Versioned Parquet tables with the guarantees needed for idempotent loads.

Plain Parquet folders have no atomic append, delete or merge. Here every write goes to a new version
folder, and a small manifest tracks which weeks of which folders make up the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from gridtide.functions.clock import DAY, to_millis
from gridtide.functions.numbers import floor_div
from gridtide.operators.dedupe import first_per_key, last_per_key
from gridtide.operators.footprint import Footprint, Weeks, week_of
from gridtide.operators.joins import shuffle_partitions, shuffled, sized
from gridtide.operators.unions import union_all
from gridtide.store.buckets import bucket_id, read_buckets, write_buckets
from gridtide.store.folders import VersionedFolder, qualify_path, disk_usage
from gridtide.store.layout import Part, choose_partition_span, weeks_to_compact
from gridtide.store.pieces import stored_segments, incoming_segments, select_new_rows
from gridtide.store.scratch import stage_observed

# The newest parts are merged once this many are of a similar size: none may exceed `_SIZE_STEP`
# times all newer ones combined. Part and rewrite counts then grow only logarithmically.
PARTS_PER_MERGE = 6
_SIZE_STEP = 1.5
# Minimum number of narrow rows that justifies a separate partition or bucket.
ROWS_PER_FILE = 250_000
# Approximate limit, in output files, on the data sorted by a task that explodes pairs into rows.
_FILES_PER_TASK = 4
# Sentinel version for the seed in version-to-weeks mappings.
_SEED_VERSION = 0


@dataclass(frozen=True)
class TableState:
    """A snapshot of a table's metadata after a commit.

    Attributes:
        version: The version number of this snapshot.
        parts: The writes that hold the table's rows, oldest first.
        time_ms: The time column that weeks are derived from. If None, all rows are in week 0.
        seed: The path of the external, read-only Parquet data the table was initialized from.
        seed_retired: The weeks whose rows have moved from the seed to a part.
        deletes: (week, version) pairs recording the latest delete in each week.
        last_replace: The version of the latest full overwrite.
        last_id: The high-water mark of the id column, once the table has generated ids.
        bookmark: The writing job's progress through its own input.
    """

    version: int
    parts: list[Part] = field(default_factory=list)
    time_ms: str | None = None
    seed: str | None = None
    seed_retired: list[int] = field(default_factory=list)
    deletes: list[tuple[int, int]] = field(default_factory=list)
    last_replace: int = 0
    last_id: int | None = None
    bookmark: int | None = None

    @property
    def rows_written(self) -> int:
        """The number of rows written by this version's commit."""
        return sum(part.rows for part in self.parts if part.version == self.version)

    def without(self, weeks_by_version: Mapping[int, Collection[int]]) -> TableState:
        """Return a copy with the given weeks of each version retired."""
        parts = (
            part.without(weeks_by_version.get(part.version, ())) for part in self.parts
        )
        return replace(
            self,
            parts=[part for part in parts if part.weeks],
            seed_retired=sorted(
                {*self.seed_retired, *weeks_by_version.get(_SEED_VERSION, ())}
            ),
        )


@dataclass(frozen=True)
class Changes:
    """The changes that an incremental consumer has not yet processed.

    Attributes:
        rows: A superset of the added rows, including all rows remaining in the `thinned` weeks.
        thinned: The weeks in which rows were deleted.
    """

    rows: DataFrame
    thinned: Weeks


class StoredTable:
    """A Parquet table with atomic writes, created if it does not exist.

    With `time_ms`, the name of an epoch-millisecond column, it is partitioned by week and its
    files are sorted by week, so that reads and deletes skip data outside their time range.

    With `series`, the columns that together with the time form a row's key, large writes are also
    bucketed by that key. `insert_unseen` then compares keys without shuffling the stored ones.

    With `first_id`, rows written with a null `id` get a surrogate id that the table has never used.
    Unlike key hashes, these cannot collide among billions of rows.

    Appends periodically merge the small recent parts. During a merge, `squash` may drop rows that
    are superseded by rows with a newer `version`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        *,
        time_ms: str | None = None,
        series: Sequence[str] = (),
        rows_per_file: int = ROWS_PER_FILE,
        first_id: int | None = None,
        seed: str | None = None,
        on_change: Callable[[], None] | None = None,
        squash: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.schema = StructType.fromDDL(schema)
        self.rows_per_file = rows_per_file
        self._file_schema = f"{schema}, version int, span int, week long"
        self._folder = VersionedFolder(spark, self.root)
        self._first_id = first_id
        self._on_change = on_change
        self._squash = squash
        if self._folder.current() is None:
            version = self._folder.next_version()
            self._folder.commit(
                version, asdict(TableState(version, time_ms=time_ms, seed=seed))
            )
        self.time_ms = self.state.time_ms
        self.series = tuple(series)
        self.key = (self.time_ms, *series)

    @property
    def state(self) -> TableState:
        """The latest committed state."""
        manifest = self._folder.manifest()
        if "deletes" not in manifest:
            raise ValueError(
                f"{self.root} is laid out by year. Save its rows with the gridtide that wrote "
                "them, and start a new store with those as its seed"
            )
        return TableState(
            **manifest | {"parts": [Part(**part) for part in manifest["parts"]]}
        )

    def read(self, within: Footprint | Weeks | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the given weeks or batch footprint."""
        return self.read_with_versions(within).drop("version")

    def read_with_versions(self, within: Footprint | Weeks | None = None) -> DataFrame:
        """Like `read`, but include the `version` that wrote each row (null for seed rows)."""
        if within is None:
            return self._scan(self.state)
        return within.select(self._scan(self.state, within.weeks), self.time_ms)

    def read_around(self, footprint: Footprint) -> DataFrame:
        """Read a superset of a footprint's rows, applying only filters that need no shuffle."""
        return footprint.narrow(
            self._scan(self.state, footprint.weeks), self.time_ms
        ).drop("version")

    def changes_since(self, version: int | None) -> Changes | None:
        """Return the changes after `version`, or None if the consumer needs a full refresh.

        Merges and compactions change no data, so they only re-emit already processed rows when
        they combine them into one part with unprocessed rows.
        """
        state = self.state
        if version is None or version < state.last_replace:
            return None
        delete_weeks = Weeks(
            frozenset(week for week, v in state.deletes if v > version)
        )
        parts = [
            part.without(delete_weeks.weeks)
            for part in state.parts
            if part.newest > version
        ]
        rows = self._scan(TableState(version, parts)).drop("version")
        return Changes(
            rows.union(self.read(delete_weeks)) if delete_weeks else rows, delete_weeks
        )

    def is_new(self) -> bool:
        """Return whether the table has no seed and no parts, which guarantees it is empty."""
        state = self.state
        return state.seed is None and not state.parts

    def footprint_of(self, rows: DataFrame) -> Footprint:
        """Return the series and days of this table that `rows` cover."""
        return Footprint.of(rows, self.series, self.time_ms)

    def append(self, rows: DataFrame, bookmark: int | None = None) -> DataFrame:
        """Append rows, optionally committing a new bookmark with them. Return the written rows."""
        self._merge_recent_parts()
        state = (
            self.state if bookmark is None else replace(self.state, bookmark=bookmark)
        )
        return self._add(state, rows, self._next_part())

    def insert_unseen(
        self, rows: DataFrame, order_by: Sequence[str], footprint: Footprint
    ) -> DataFrame:
        """Insert the first row by `order_by` for each new key and return the written rows.

        A small footprint is broadcast to filter the stored keys down to the few candidate matches.
        Larger batches are repartitioned to match the buckets of the stored keys instead. This
        requires a one-time rewrite of any stored weeks that aren't bucketed yet.
        """
        self._merge_recent_parts()
        new_df = first_per_key(rows, self.key, order_by)
        if footprint.is_small:
            stored_dfs = [self.read(footprint)]
        else:
            stored_dfs = self._bucketed_keys(footprint)
            new_df = new_df.repartition(self._bucket_count(), *self.key)
        for stored_df in stored_dfs:
            # Spark would push an anti-join below the aggregation whose shuffle it should reuse.
            key_counts = shuffled(
                stored_df.groupBy(*self.key).agg(F.count("*").alias("held"))
            )
            new_df = (
                new_df.join(key_counts, list(self.key), "left")
                .filter(isnull("held"))
                .drop("held")
            )
        part = self._next_part(
            footprint.batch_rows, footprint.weeks, bucketed=not footprint.is_small
        )
        return self._add(self.state, new_df, part)

    def insert_unseen_pairs(
        self, documents: DataFrame, order_by: Sequence[str], footprint: Footprint
    ) -> DataFrame:
        """Like `insert_unseen`, for measurements nested in the `pairs` column of documents.

        Exploded pairs are never shuffled. The stored keys are packed into bitmaps before their
        shuffle, so even the largest batch needs no bucketing or rewrites.
        """
        self._merge_recent_parts()
        incoming = incoming_segments(documents, order_by)
        stored = stored_segments(
            self.read_around(footprint), None if footprint.is_small else incoming
        )
        num_files = footprint.batch_rows / self.rows_per_file
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            ceil(num_files / _FILES_PER_TASK), min(int(num_files), num_cores), 1
        )
        version = self._folder.next_version()
        span = choose_partition_span(num_files / max(len(footprint.weeks), 1))
        rows = self._as_written(
            select_new_rows(incoming, stored, order_by, span, num_tasks)
        )
        return self._write(
            self.state, rows, Part(version, span, buckets=0, newest=version)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        part = self._next_part()
        state = self._knowing_ids(self.state)
        empty_state = replace(state, parts=[], seed=None, seed_retired=[], deletes=[])
        self._add(replace(empty_state, last_replace=part.version), rows, part)

    def delete(
        self,
        delete_keys: DataFrame,
        instead: DataFrame | None = None,
        within: Footprint | Weeks | None = None,
    ) -> DataFrame:
        """Delete rows matching the single numeric column of `delete_keys` and insert `instead`.

        Only the affected weeks of the affected parts are rewritten. Finding them scans two columns,
        skipping row groups outside the key range and, if `within` is given, all weeks outside it.
        The replacement rows in `instead` must fall in weeks where a row is deleted.

        Returns:
            The deleted rows, readable until the job's scratch space is cleaned up.
        """
        state, (key_col,) = self._knowing_ids(self.state), delete_keys.columns
        delete_keys, stats = stage_observed(
            delete_keys,
            rows=F.count("*"),
            least=F.min(key_col),
            greatest=F.max(key_col),
        )
        delete_keys = sized(delete_keys, stats["rows"])

        def filter_matches(rows: DataFrame) -> DataFrame:
            candidates = rows.filter(
                col(key_col).between(stats["least"], stats["greatest"])
            )
            return candidates.join(delete_keys, key_col, "left_semi").select(
                rows.columns
            )

        scanned_df = self.read_with_versions(
            None if within is None else Weeks(within.weeks)
        )
        affected_weeks, _ = self._weeks_by_version(filter_matches(scanned_df))
        rows = self._scan_weeks(affected_weeks).drop("version")
        if affected_weeks:
            output_df = rows.join(delete_keys, key_col, "left_anti")
            if instead is not None:
                output_df = output_df.unionByName(instead.select(self.schema.names))
            part = self._successor(affected_weeks, rows.count())
            new_deletes = dict.fromkeys(_all_weeks(affected_weeks), part.version)
            state = replace(
                state, deletes=sorted((dict(state.deletes) | new_deletes).items())
            )
            self._add(state.without(affected_weeks), output_df, part)
        return filter_matches(rows)

    def compact(self) -> None:
        """Merge small files, materialize the seed data and purge deleted rows.

        Partitions with well-sized files are skipped, so a second compaction is a no-op.
        """
        state = self.state
        has_seed = state.seed is not None
        target_weeks = weeks_to_compact(
            state.parts,
            lambda folder: disk_usage(self.spark, f"{self.root}/{folder}"),
            has_seed,
        )
        if target_weeks or has_seed:
            parts = [
                part.only(target_weeks.get(part.version, ())) for part in state.parts
            ]
            rows = self._scan(replace(state, parts=parts))
            part = replace(
                self._successor(*self._weeks_by_version(rows)), is_compact=True
            )
            base_state = replace(
                self._knowing_ids(state).without(target_weeks),
                seed=None,
                seed_retired=[],
            )
            self._add(base_state, rows, part)

    def _merge_recent_parts(self) -> None:
        state = self.state
        weeks_by_version = {}
        total_size = 0
        for part in reversed(state.parts):
            # Apply a minimum size to account for the fixed cost of opening a part's files.
            part_size = max(part.rows, self.rows_per_file // 100)
            if weeks_by_version and part_size > _SIZE_STEP * total_size:
                break
            weeks_by_version[part.version], total_size = (
                part.weeks,
                total_size + part_size,
            )
        if len(weeks_by_version) >= PARTS_PER_MERGE:
            parts_to_merge = state.parts[-len(weeks_by_version) :]
            rows = self._squash(self._scan(TableState(state.version, parts_to_merge)))
            self._add(
                state.without(weeks_by_version),
                rows,
                self._successor(weeks_by_version, total_size),
            )

    def _bucketed_keys(self, footprint: Footprint) -> list[DataFrame]:
        """Return each part's candidate keys for a footprint, bucketing the data first if needed."""
        state, weeks = self.state, Weeks(footprint.weeks)
        unbucketed_state = replace(
            state, parts=[part for part in state.parts if not part.buckets]
        )
        rows = weeks.select(self._scan(unbucketed_state, footprint.weeks), self.time_ms)
        weeks_by_version, row_count = self._weeks_by_version(rows)
        if weeks_by_version:
            part = self._successor(weeks_by_version, row_count, bucketed=True)
            self._add(self._knowing_ids(state).without(weeks_by_version), rows, part)

        key_schema = StructType([self.schema[name] for name in self.key])
        key_dfs = []
        for part in self.state.parts:
            if folders := ",".join(map(str, part.only(footprint.weeks).folders())):
                path_glob = f"{self.root}/{part.folder('{' + folders + '}')}"
                keys = read_buckets(self.spark, path_glob, key_schema, part.buckets)
                keys = keys.filter(~self._week().isin(part.retired))
                key_dfs.append(footprint.narrow(keys, self.time_ms))
        return key_dfs

    def _scan(
        self, state: TableState, weeks: Collection[int] | None = None
    ) -> DataFrame:
        """Read a state's rows with their version, pruning partitions by `weeks` before listing."""
        dfs, folders, is_retired = [], [], lit(False)
        for part in state.parts:
            start_weeks = (part if weeks is None else part.only(weeks)).folders()
            folders += [
                f"{self.root}/{part.folder(start_week)}" for start_week in start_weeks
            ]
            if start_weeks and part.retired:
                is_retired |= (col("version") == part.version) & self._week().isin(
                    part.retired
                )
        if folders:
            reader = self.spark.read.schema(self._file_schema).option(
                "basePath", self.root
            )
            dfs.append(
                reader.parquet(*folders).filter(~is_retired).drop("span", "week")
            )
        if state.seed is not None:
            seed_df = self.spark.read.schema(self.schema).parquet(state.seed)
            seed_df = seed_df.filter(~self._week().isin(state.seed_retired))
            dfs.append(seed_df.withColumn("version", lit(None).cast("int")))
        if not dfs:
            null_struct = lit(None).cast(f"struct<{self.schema.toDDL()}, version int>")
            return (
                self.spark.range(0)
                .limit(0)
                .select(null_struct.alias("row"))
                .select("row.*")
            )
        return union_all(dfs)

    def _scan_weeks(self, weeks_by_version: Mapping[int, Collection[int]]) -> DataFrame:
        """Read the given weeks of each version."""
        state = self.state
        weeks = _all_weeks(weeks_by_version)
        rows = self._scan(
            TableState(
                state.version,
                [
                    part.only(weeks_by_version.get(part.version, ()))
                    for part in state.parts
                ],
                seed=state.seed if _SEED_VERSION in weeks_by_version else None,
                seed_retired=sorted(
                    weeks.difference(weeks_by_version.get(_SEED_VERSION, ()))
                ),
            )
        )
        return rows if self.time_ms is None else Weeks(weeks).select(rows, self.time_ms)

    def _weeks_by_version(self, rows: DataFrame) -> tuple[dict[int, set[int]], int]:
        """Return the weeks of the scanned rows grouped by version, and the total row count."""
        counts = (
            rows.groupBy(coalesce("version", lit(_SEED_VERSION)), self._week())
            .count()
            .collect()
        )
        weeks = defaultdict(set)
        for version, week, _ in counts:
            weeks[version].add(week)
        return dict(weeks), sum(count for _, _, count in counts)

    def _next_part(
        self, rows: int = 0, weeks: Collection[int] = (), bucketed: bool = False
    ) -> Part:
        """Plan the next write's layout from its estimated row count and weeks, if known."""
        files_per_week = rows / max(len(weeks), 1) / self.rows_per_file
        num_buckets = self._bucket_count() if self.series else 0
        if not bucketed and files_per_week < num_buckets:
            num_buckets = 0
        version = self._folder.next_version()
        span = choose_partition_span(files_per_week / max(num_buckets, 1))
        return Part(version, span, num_buckets, newest=version, rows=rows)

    def _successor(
        self,
        weeks_by_version: Mapping[int, Collection[int]],
        rows: int,
        bucketed: bool = False,
    ) -> Part:
        """Plan the layout for rewriting the given weeks of each version, preserving bucketing."""
        source_parts = [
            part for part in self.state.parts if part.version in weeks_by_version
        ]
        bucketed = bucketed or any(part.buckets for part in source_parts)
        newest = max((part.newest for part in source_parts), default=_SEED_VERSION)
        return replace(
            self._next_part(rows, _all_weeks(weeks_by_version), bucketed), newest=newest
        )

    def _bucket_count(self) -> int:
        """Return the existing bucket count, defaulting to the number of shuffle partitions."""
        bucket_counts = (part.buckets for part in self.state.parts if part.buckets)
        return next(bucket_counts, shuffle_partitions(self.spark))

    def _knowing_ids(self, state: TableState) -> TableState:
        if self._first_id is None or state.last_id is not None:
            return state
        (max_seed_id,) = (
            self._scan(state).agg(F.max("id")).first() if state.seed else (None,)
        )
        return replace(state, last_id=max(max_seed_id or 0, self._first_id - 1))

    def _add(self, state: TableState, rows: DataFrame, part: Part) -> DataFrame:
        """Write rows as a new part, commit it on top of `state` and return the written rows."""
        return self._write(state, self._laid_out(rows, part), part)

    def _write(self, state: TableState, rows: DataFrame, part: Part) -> DataFrame:
        """Like `_add`, for rows that are already partitioned for writing."""
        state = self._knowing_ids(state)
        observation = Observation()
        metrics = [F.count("*").alias("rows"), collect_set(self._week()).alias("weeks")]
        if self._first_id is not None:
            generated_id = monotonically_increasing_id() + state.last_id + 1
            rows = rows.withColumn("id", coalesce("id", generated_id))
            metrics.append(greatest(F.max("id"), lit(state.last_id)).alias("last_id"))
        writer = rows.observe(observation, *metrics).write.partitionBy("span", "week")
        location = self._folder.location(part.version)
        if part.buckets:
            write_buckets(self.spark, writer, location, self.key, part.buckets)
        else:
            writer.parquet(location)

        if self.state.version != state.version:
            raise RuntimeError(
                f"Another writer changed {self.root} meanwhile; run the job again"
            )
        stats = observation.get
        part = replace(part, rows=stats["rows"], weeks=sorted(stats["weeks"]))
        parts = [*state.parts, part] if part.rows else state.parts
        last_id = stats.get("last_id", state.last_id)
        state = replace(state, version=part.version, parts=parts, last_id=last_id)
        self._folder.commit(state.version, asdict(state))
        if self._on_change is not None:
            self._on_change()
        return self._scan(TableState(state.version, [part])).drop("version")

    def _as_written(self, rows: DataFrame) -> DataFrame:
        typed_cols = (col(column.name).cast(column.dataType) for column in self.schema)
        return rows.select(*typed_cols, "span", "week")

    def _laid_out(self, rows: DataFrame, part: Part) -> DataFrame:
        span, week = lit(part.span), self._week()
        rows = self._as_written(
            rows.withColumns({"span": span, "week": week - pmod(week, span)})
        )
        if self.time_ms is None:
            return rows.hint("rebalance")
        # Rebalancing splits a large partition or bucket across several tasks.
        if part.buckets:
            bucketed_df = rows.withColumn("bucket", bucket_id(self.key, part.buckets))
            return bucketed_df.hint("rebalance", "week", "bucket").drop("bucket")
        sort_cols = floor_div(col(self.time_ms), to_millis(DAY)), "region", self.time_ms
        if part.rows:
            return rows.hint("rebalance", "week").sortWithinPartitions(
                "span", "week", *sort_cols
            )
        # Partitions may be large, so repartition by range to give each file a narrow time range.
        partitioned_df = rows.repartitionByRange(
            *sort_cols, xxhash64(*self.schema.names)
        )
        return partitioned_df.sortWithinPartitions("span", "week", *sort_cols)

    def _week(self) -> Column:
        return (
            lit(0).cast("long") if self.time_ms is None else week_of(col(self.time_ms))
        )


class KeyedTable:
    """A merge-on-read table with one row per key, whose write cost scales with the changed rows.

    Updates and tombstones are appended to a log; reads keep the latest entry for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        time_ms: str | None = None,
    ) -> None:
        self.keys = tuple(keys)
        self.log = StoredTable(
            spark,
            root,
            f"{schema}, is_deleted boolean",
            time_ms=time_ms,
            squash=self._newest,
        )

    def read(
        self, within: Footprint | Weeks | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by `within` or the keys in `matching`."""
        entries = self.log.read_with_versions(within)
        if matching is not None:
            matched_df = entries.join(sized(matching), matching.columns, "left_semi")
            entries = matched_df.select(entries.columns)
        return (
            self._newest(entries)
            .filter(~col("is_deleted"))
            .drop("version", "is_deleted")
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or overwrite rows, which must be unique by key."""
        self.log.append(rows.withColumn("is_deleted", lit(False)))

    def merge(self, changes: DataFrame, bookmark: int | None = None) -> None:
        """Apply the inserts, updates and deletes produced by `operators.changes.diff_by_key`."""
        entries = changes.select(
            *self.keys, "new.*", col("new").isNull().alias("is_deleted")
        )
        self.log.append(entries, bookmark)

    def compact(self) -> None:
        """Rewrite the table without superseded entries and tombstones."""
        self.log.replace(
            self._newest(self.log.read_with_versions()).filter(~col("is_deleted"))
        )

    def _newest(self, entries: DataFrame) -> DataFrame:
        return last_per_key(entries, self.keys, ["version"])


def _all_weeks(weeks_by_version: Mapping[int, Collection[int]]) -> frozenset[int]:
    return frozenset().union(*weeks_by_version.values())
