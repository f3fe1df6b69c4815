"""Base classes for the streaming jobs.

Feeds backfill values that are years old, so no watermark could safely evict Spark's operator state.
These jobs keep their state in Parquet tables instead, and each micro-batch reads only the state
that it affects. The tables merge their small recent parts automatically. Processing is idempotent,
so replays are safe, including a full replay after the loss of a checkpoint.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_date, unix_millis
from pyspark.sql.streaming import StreamingQuery

from gridtide.functions.clock import DAY, to_millis
from gridtide.jobs.event_table import EventTable
from gridtide.market import DEFAULT_MARKET, Market
from gridtide.operators.changes import diff_by_key
from gridtide.operators.footprint import Footprint, Weeks
from gridtide.schemas import SCHEMAS, TIME
from gridtide.store.market_store import Store
from gridtide.store.scratch import short_lived_scratch
from gridtide.store.tables import KeyedTable, StoredTable


class StreamJob(ABC):
    """A job that stores its checkpoint and tables in one folder and resumes from it on restart."""

    # The name of the input table that the job consumes.
    source_table = "measurement_feed"

    def __init__(
        self, spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.market = market

    def select(self, df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. This is pushed down to the stream's scan."""
        return df

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Update the job's tables with a micro-batch of selected rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or `availableNow` if None."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.select(stream)
            .writeStream.foreachBatch(self._process_and_tidy_up)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def compact(self) -> None:
        """Compact each of the job's tables. Only call this while the job is stopped."""
        public_attrs = (
            value for name, value in vars(self).items() if not name.startswith("_")
        )
        for table in public_attrs:
            if isinstance(table, StoredTable | KeyedTable | EventTable | Store):
                table.compact()

    def _process_and_tidy_up(self, batch_df: DataFrame, _batch_id: int) -> None:
        with short_lived_scratch():
            self.process(batch_df)


class DailyRecompute(StreamJob):
    """A job whose result for a region and day depends only on that region's rows for that day.

    It stores the reduced input and reruns a regular batch query over the days affected by each
    micro-batch.
    """

    result_keys: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
    ) -> None:
        super().__init__(spark, folder, market)
        inputs = self.reduce(
            self.select(spark.createDataFrame([], SCHEMAS[self.source_table]))
        )
        input_schema = self._with_day(inputs).schema.toDDL()
        result_schema = self._with_day(self.derive(inputs)).schema.toDDL()
        self.inputs = StoredTable(
            spark, f"{folder}/inputs", input_schema, time_ms="day_ms"
        )
        self.results = KeyedTable(
            spark,
            f"{folder}/results",
            result_schema,
            self.result_keys,
            time_ms="day_ms",
        )

    @abstractmethod
    def day(self) -> Column:
        """Return the date expression for reduced rows and result rows."""

    @abstractmethod
    def reduce(self, df: DataFrame) -> DataFrame:
        """Drop redundant input. Reducing batches, then their union, must equal reducing all rows."""

    @abstractmethod
    def derive(self, reduced_df: DataFrame) -> DataFrame:
        """Compute results from the complete, reduced input for a set of regions and days."""

    def process(self, batch_df: DataFrame) -> None:
        self._add(batch_df)

    def sync(self, table: StoredTable) -> None:
        """Process rows added to `table` since the last sync and recompute weeks with deletes."""
        synced_version = self.results.log.state.bookmark
        current_version = table.state.version
        if synced_version == current_version:
            return
        with short_lived_scratch():
            changes = table.changes_since(synced_version)
            if changes is None:
                self.inputs.replace(
                    self._with_day(self.reduce(self.select(table.read())))
                )
                self._recompute(None, current_version)
            else:
                self._add(
                    self.select(changes.rows),
                    current_version,
                    self._forget(changes.thinned),
                )

    def follow(self, table: StoredTable, interval: str) -> StreamingQuery:
        """Call `sync` at an interval. A file stream would also read the store's inactive files."""
        writer = self.spark.readStream.format("rate").load().writeStream
        return (
            writer.foreachBatch(lambda *_: self.sync(table))
            .trigger(processingTime=interval)
            .start()
        )

    def result(self) -> DataFrame:
        return self.results.read().drop("day_ms")

    def _forget(self, weeks: Weeks) -> DataFrame | None:
        """Delete the stored input for `weeks` and return the result rows that may depend on it."""
        if not weeks:
            return None
        padded_weeks = weeks.with_neighbours()
        is_stale = weeks.contain(unix_millis(TIME))
        inputs = self.inputs.read(padded_weeks)
        self.inputs.delete(
            inputs.select("day_ms").distinct(),
            inputs.filter(~is_stale),
            within=padded_weeks,
        )
        return self.results.read(padded_weeks)

    def _add(
        self,
        df: DataFrame,
        bookmark: int | None = None,
        stale_results: DataFrame | None = None,
    ) -> None:
        is_first = self.inputs.is_new()
        days = self.inputs.append(self._with_day(self.reduce(df))).select(
            "region", "day_ms"
        )
        if stale_results is not None:
            days = days.union(stale_results.select(days.columns))
        self._recompute(
            None if is_first else Footprint.of(days, ["region"], "day_ms"), bookmark
        )

    def _recompute(self, footprint: Footprint | None, bookmark: int | None) -> None:
        """Recompute the days in `footprint`, or all days if None.

        None requires the stored input to come from a single write, so that it is already reduced.
        """
        inputs = self.inputs.read(footprint).drop("day_ms")
        new_df = self._with_day(
            self.derive(inputs if footprint is None else self.reduce(inputs))
        )
        self.results.merge(
            diff_by_key(self.results.read(footprint), new_df, self.result_keys),
            bookmark,
        )

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "day_ms", unix_date(self.day()).cast("long") * to_millis(DAY)
        )
