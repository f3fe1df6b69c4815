"""Storage for archived chunks, their measurements and the holiday calendar."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gridtide.analysis.views import VIEW_NAMES, build_views
from gridtide.market import DEFAULT_MARKET, Market
from gridtide.operators.dedupe import last_per_key
from gridtide.schemas import (
    CHUNK_KEY,
    CHUNK_MS,
    ENDPOINT,
    HOLIDAY_KEY,
    MEASUREMENT_COLUMNS,
    ORIGIN_COLUMNS,
    SCHEMAS,
    STREAMED_FETCH,
    TIME_MS,
)
from gridtide.sources.tables import table_location
from gridtide.store import publishing
from gridtide.store.folders import VersionedFolder, exists, qualify_path
from gridtide.store.scratch import scratch_folder, stage_with_join_hint
from gridtide.store.tables import ROWS_PER_FILE, StoredTable

logger = logging.getLogger(__name__)

TABLE_NAMES = ("raw_imports", "measurements", "holidays")
# Feeds reference raw imports by IDs from other archives. Start ours well above that range, so that
# an ID collision never links a new chunk to unrelated measurements.
FIRST_RAW_IMPORT_ID = 10**15

_HOURS_PER_CHUNK = 168


class Store:
    """The three stored tables under one root directory, created if they don't exist.

    Args:
        spark: The Spark session.
        root: Root directory of the store, on a file system accessible to all executors.
        seed_dir: Directory of Parquet tables used to seed a new store. They are read in place and
            never copied or modified. Tables missing from the directory start empty.
        seeded: Names of the tables to seed from `seed_dir`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_dir: str | None = None,
        seeded: Collection[str] = TABLE_NAMES,
    ) -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)
        self._logs: dict[str, VersionedFolder] = {}

        def open_table(
            name: str, *extra_id_cols: str, first_id: int = 1, **layout
        ) -> StoredTable:
            builder = self._tables_for if name == "raw_imports" else self._views_for
            return StoredTable(
                spark,
                f"{self.root}/{name}",
                SCHEMAS[name]
                + "".join(f", {id_col} bigint" for id_col in extra_id_cols),
                first_id=first_id,
                seed=(
                    _seed_table_location(spark, seed_dir, name)
                    if seed_dir and name in seeded
                    else None
                ),
                on_change=lambda: publishing.refresh_published_views(
                    spark, self.root, builder
                ),
                **layout,
            )

        self.raw_imports = open_table(
            "raw_imports",
            STREAMED_FETCH,
            first_id=FIRST_RAW_IMPORT_ID,
            time_ms=CHUNK_MS,
            series=ENDPOINT,
            rows_per_file=ROWS_PER_FILE // _HOURS_PER_CHUNK,
        )
        self.measurements = open_table(
            "measurements", *ORIGIN_COLUMNS, time_ms=TIME_MS, series=ENDPOINT
        )
        self.holidays = open_table("holidays")

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        seed_dir: str | None = None,
        seeded: Collection[str] = TABLE_NAMES,
    ) -> Store:
        """Create a store that is deleted on application exit, optionally seeded from `seed_dir`."""
        return cls(spark, scratch_folder(spark, "store"), seed_dir, seeded)

    def get_or_insert_raw_imports(
        self, df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Insert the first record by `order_by` for each chunk that isn't archived yet.

        Returns:
            The archived rows for the input chunks, with a `was_inserted` flag. A chunk has
            multiple rows only if the seed contained duplicates of it.
        """
        candidates_df, inserted_df = self._archive(df, order_by)
        existing_df = candidates_df.join(
            df.select(*CHUNK_KEY).distinct(), list(CHUNK_KEY), "left_semi"
        )
        return inserted_df.withColumn("was_inserted", lit(True)).unionByName(
            existing_df.withColumn("was_inserted", lit(False))
        )

    def archived_ids(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Archive records like `get_or_insert_raw_imports` and return each chunk's `raw_import_id`.

        The result may include chunks not in `df`. It is staged and has a size-based join hint.
        """
        candidates_df, inserted_df = self._archive(df, order_by)
        chunks = candidates_df.unionByName(inserted_df).groupBy(*CHUNK_KEY)
        return stage_with_join_hint(chunks.agg(F.min("id").alias("raw_import_id")))

    def insert_measurements(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Insert and return the first row by `order_by` for each new (endpoint, time) key.

        The first write wins, even if its value is null. Deduplication only checks stored keys
        around the endpoints and days covered by `df`.

        Instead of a single time and value, a row may contain all of a document's `pairs`, as
        returned by `pack_pairs`, which is far cheaper. `order_by` must then end with `pair_index`.
        """
        table = self.measurements
        if "pairs" in df.columns:
            # explode_outer stops Spark from inferring a filter that would recompute the pairs.
            keys_df = df.select(
                *ENDPOINT, explode_outer(col("pairs")[TIME_MS]).alias(TIME_MS)
            )
            footprint = table.footprint_of(keys_df.dropna(subset=TIME_MS))
            inserted_df = table.insert_unseen_pairs(
                _with_null_ids(df), order_by, footprint
            )
        else:
            inserted_df = table.insert_unseen(
                _with_null_ids(df), order_by, table.footprint_of(df)
            )
        logger.info(
            "Inserted %d measurements into %s", table.state.rows_written, self.root
        )
        return inserted_df

    def upsert_holidays(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Upsert the last record by `order_by` for each key, preserving existing IDs.

        Returns:
            The table's rows, each with an `outcome` of 'inserted', 'updated' or 'kept'. The
            result is computed lazily from `df` and the previous table version.
        """
        values = struct("is_nationwide", "source")
        latest_df = last_per_key(df, HOLIDAY_KEY, order_by).select(
            *HOLIDAY_KEY, values.alias("new")
        )
        outcome = when(isnull("id"), "inserted").when(isnotnull("new"), "updated")
        merged_df = (
            self.holidays.read()
            .join(latest_df, list(HOLIDAY_KEY), "full")
            .withColumns(
                {"outcome": outcome.otherwise("kept"), "new": coalesce("new", values)}
            )
            .select("id", *HOLIDAY_KEY, "new.*", "outcome")
        )
        self.holidays.replace(merged_df)
        return merged_df

    def compact(self) -> dict[str, tuple[int, int]]:
        """Compact each table's small files and return its file counts before and after."""
        file_counts = {}
        for name in TABLE_NAMES:
            table = getattr(self, name)
            count_before = len(table.read().inputFiles())
            table.compact()
            file_counts[name] = count_before, len(table.read().inputFiles())
            logger.info("Compacted %s from %d to %d files", name, *file_counts[name])
        return file_counts

    def log(self, name: str, df: DataFrame) -> DataFrame:
        """Write a run log, such as a list of rejected files, under `logs/` and read it back."""
        if name not in self._logs:
            self._logs[name] = VersionedFolder(self.spark, f"{self.root}/logs/{name}")
        return self._logs[name].publish_parquet(df)

    def log_rejects(self, name: str, rejected_df: DataFrame, strict: bool) -> DataFrame:
        """Log rejected rows with `log`, then raise ValueError if `strict` and there are any."""
        logged_df = self.log(name, rejected_df)
        if strict and (example := logged_df.drop("body").first()) is not None:
            raise ValueError(
                f"Input was rejected, see {self.root}/logs/{name}: {example.asDict()}"
            )
        return logged_df

    def publish_views(
        self, market: Market = DEFAULT_MARKET, prefix: str = ""
    ) -> list[str]:
        """Register the tables and analysis views as temp views, and return the analysis view names.

        They are available by name in this session, and as `global_temp.<prefix><name>` in every
        session of the application. Use prefixes to namespace multiple stores or markets. The views
        are refreshed whenever any of these sessions writes to the store.
        """
        publishing.publish(self.spark, self.root, market, prefix, self._views_for)
        return list(VIEW_NAMES)

    def refresh_views(self) -> None:
        """Refresh the published views to pick up writes from other applications."""
        publishing.refresh_published_views(self.spark, self.root, self._views_for)

    def _tables_for(
        self, session: SparkSession, _market: Market
    ) -> dict[str, DataFrame]:
        store = self if session is self.spark else Store(session, self.root)
        return {
            "raw_imports": store.raw_imports.read().drop(STREAMED_FETCH),
            "measurements": store.measurements.read().select(*MEASUREMENT_COLUMNS),
            "holidays": store.holidays.read(),
        }

    def _views_for(self, session: SparkSession, market: Market) -> dict[str, DataFrame]:
        tables = self._tables_for(session, market)
        return tables | build_views(tables["measurements"], tables["holidays"], market)

    def _archive(
        self, df: DataFrame, order_by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Archive new chunks; return the existing rows around `df` and the inserted rows."""
        footprint = self.raw_imports.footprint_of(df)
        candidates_df = self.raw_imports.read_around(footprint)
        return candidates_df, self.raw_imports.insert_unseen(
            _with_null_ids(df), order_by, footprint
        )


def _seed_table_location(spark: SparkSession, seed_dir: str, name: str) -> str | None:
    if not exists(spark, seed_dir):
        raise FileNotFoundError(
            f"There is no folder {seed_dir} to start the store from"
        )
    location = table_location(seed_dir, name)
    return qualify_path(spark, location) if exists(spark, location) else None


def _with_null_ids(df: DataFrame) -> DataFrame:
    """Set `id` to null, to be assigned later, and add any missing origin columns as null."""
    missing_cols = [name for name in ORIGIN_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(["id", *missing_cols], lit(None).cast("long")))
