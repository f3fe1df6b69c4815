"""A daily price summary, updated incrementally from the measurement table and holiday calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import StreamingQuery

from gridtide.analysis.features import build_holiday_flags, with_calendar_type
from gridtide.analysis.patterns import summarize_daily_prices
from gridtide.market import DEFAULT_MARKET, HOURLY, PRICE, Market
from gridtide.operators.changes import diff_by_key
from gridtide.operators.footprint import Weeks
from gridtide.schemas import TIME
from gridtide.store.folders import VersionedFolder
from gridtide.store.tables import StoredTable
from gridtide.streaming.base import DailyRecompute


class DailyPriceSummary(DailyRecompute):
    """Per region and local day: calendar type, priced and negative hours, minimum and mean price.

    The job persists the holiday dates it has applied. On every start or sync, it updates the days
    whose holiday status has changed. If `holidays` is a `StoredTable`, it also picks up holidays
    loaded while it is running.
    """

    source_table = "measurements"
    result_keys = ("local_date", "region")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        holidays: DataFrame | StoredTable,
        market: Market = DEFAULT_MARKET,
    ) -> None:
        self._stored_holidays = holidays if isinstance(holidays, StoredTable) else None
        self.holidays = holidays if self._stored_holidays is None else holidays.read()
        self._applied = VersionedFolder(spark, f"{folder}/holidays")
        self._applied_version = None
        super().__init__(spark, folder, market)

    def select(self, df: DataFrame) -> DataFrame:
        is_price = (col("series_name") == PRICE) & col("value").isNotNull()
        return df.filter(self.market.covers(HOURLY) & is_price).select(
            "region", TIME, self.market.date(), col("value").alias(PRICE)
        )

    def day(self) -> Column:
        return col("local_date")

    def reduce(self, df: DataFrame) -> DataFrame:
        return df.groupBy("region", TIME, "local_date").agg(F.max(PRICE).alias(PRICE))

    def derive(self, reduced_df: DataFrame) -> DataFrame:
        return summarize_daily_prices(reduced_df, self.holidays, self.market)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        if not self.results.log.is_new():
            self._follow_holidays()
        return super().start(stream, interval)

    def process(self, batch_df: DataFrame) -> None:
        self._follow_holidays()
        super().process(batch_df)

    def sync(self, table: StoredTable) -> None:
        self._follow_holidays()
        super().sync(table)

    def _follow_holidays(self) -> None:
        """Update stored results for weeks with holiday changes, without rereading prices."""
        version = (
            0 if self._stored_holidays is None else self._stored_holidays.state.version
        )
        if version == self._applied_version:
            return
        if self._stored_holidays is not None:
            self.holidays = self._stored_holidays.read()
        nationwide = build_holiday_flags(self.holidays, self.market).filter(
            "is_holiday_de_lu"
        )
        days = sorted(
            day for (day,) in nationwide.select(unix_date("local_date")).collect()
        )
        manifest = self._applied.manifest() or {"days": [], "unsettled": []}
        pending_days = sorted({*days} ^ {*manifest["days"]} | {*manifest["unsettled"]})
        if pending_days and not self.results.log.is_new():
            # Persist pending days first, as the holidays could be reverted while the job is down.
            self._note(days, pending_days)
            old_df = self.results.read(Weeks.of_days(pending_days))
            new_df = with_calendar_type(
                old_df.drop("calendar_type"), self.holidays, self.market
            )
            self.results.merge(diff_by_key(old_df, new_df, self.result_keys))
        if pending_days:
            self._note(days, [])
        self._applied_version = version

    def _note(self, days: list[int], pending_days: list[int]) -> None:
        self._applied.commit(
            self._applied.next_version(), {"days": days, "unsettled": pending_days}
        )
