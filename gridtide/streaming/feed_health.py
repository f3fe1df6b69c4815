"""Streaming feed monitoring for late arrivals, data quality issues and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    nanvl,
)

from gridtide.analysis.quality import QUALITY_ISSUES, classify_quality_issue
from gridtide.functions import clock
from gridtide.functions.clock import DAY, HOUR
from gridtide.market import DEFAULT_MARKET, HOURLY, Market
from gridtide.operators.changes import diff_by_key
from gridtide.operators.footprint import Footprint
from gridtide.operators.spans import (
    STEPS_PER_BUCKET,
    find_gaps,
    merge_spans,
    spans_per_bucket,
)
from gridtide.schemas import ENDPOINT, ENDPOINT_FIELDS, SCHEMAS, TIME
from gridtide.store.scratch import stage
from gridtide.store.tables import KeyedTable
from gridtide.streaming.base import DailyRecompute, StreamJob

LATENESS_THRESHOLD = DAY

_TIME_BUCKET = STEPS_PER_BUCKET * HOUR


class FeedMonitor(DailyRecompute):
    """Count arrivals, late rows and quality issues per region and UTC date received.

    Rows with a quality issue are also upserted into the `issues` side table.
    """

    result_keys = ("received_date", "region")

    def __init__(
        self, spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
    ) -> None:
        super().__init__(spark, folder, market)
        schema = f"{SCHEMAS[self.source_table]}, quality_issue string"
        self.issues = KeyedTable(spark, f"{folder}/issues", schema, ["arrival_id"])

    def select(self, rows: DataFrame) -> DataFrame:
        delay = clock.elapsed_micros(TIME, "received_at")
        return rows.filter(self.market.covers()).select(
            "*",
            clock.local_date("received_at", "UTC").alias("received_date"),
            (delay > clock.to_micros(LATENESS_THRESHOLD)).alias("is_late"),
            classify_quality_issue(nanvl("value", lit(None)), self.market),
        )

    def day(self) -> Column:
        return col("received_date")

    def reduce(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            "arrival_id", *self.result_keys, "is_late", "quality_issue"
        ).distinct()

    def derive(self, reduced: DataFrame) -> DataFrame:
        return reduced.groupBy("region", "received_date").agg(
            count("*").alias("arrivals"),
            count_if("is_late").alias("late_arrivals"),
            *(
                count_if(col("quality_issue") == issue).alias(issue)
                for issue in QUALITY_ISSUES
            ),
        )

    def process(self, batch: DataFrame) -> None:
        self.issues.upsert(batch.filter(col("quality_issue").isNotNull()).distinct())
        super().process(batch)


class FeedGaps(StreamJob):
    """Track open gaps in each hourly series. Gaps shrink, split or close as late rows arrive.

    The job also stores one row per contiguous span and time bucket, so state grows with the number
    of gaps plus a few rows a year, not with feed volume. The `slabs` table indexes the populated
    buckets of each series, so a micro-batch reads only affected buckets and their nearest neighbours.
    """

    def __init__(
        self, spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET
    ) -> None:
        super().__init__(spark, folder, market)

        def create_state_table(name: str, fields: str, time_col: str) -> KeyedTable:
            schema = f"slab_ms bigint, {ENDPOINT_FIELDS}, last_seen timestamp, {fields}"
            return KeyedTable(
                spark, f"{folder}/{name}", schema, (time_col, *ENDPOINT), "slab_ms"
            )

        index_schema = f"{ENDPOINT_FIELDS}, slabs array<bigint>"
        self.slabs = KeyedTable(spark, f"{folder}/slabs", index_schema, ENDPOINT)
        self.spans = create_state_table(
            "spans", "first_seen timestamp, slab bigint", "first_seen"
        )
        self.gaps = create_state_table(
            "gaps", "next_seen timestamp, missing_hours bigint", "next_seen"
        )

    def select(self, rows: DataFrame) -> DataFrame:
        monitored = rows.filter(self.market.covers(HOURLY) & self.market.is_checked())
        return monitored.select(*ENDPOINT, TIME)

    def process(self, batch: DataFrame) -> None:
        new_spans = stage(spans_per_bucket(batch, ENDPOINT, HOUR))
        buckets = stage(self._neighbourhoods(new_spans))
        # Each gap is stored in the time bucket where it ends.
        read_scope = _footprint(buckets, "previous", "next")
        write_scope = _footprint(buckets, "next")
        existing_spans = self.spans.read(read_scope)
        merged = merge_spans(
            existing_spans.drop("slab_ms").unionByName(new_spans), ENDPOINT, HOUR
        )
        spans = stage(_with_time_bucket_ms(merged, col("slab")))
        self.spans.merge(diff_by_key(existing_spans, spans, self.spans.keys))
        gaps = (
            find_gaps(spans, ENDPOINT, HOUR)
            .toDF(*ENDPOINT, "last_seen", "next_seen")
            .withColumn(
                "missing_hours", ceil(clock.elapsed_hours("last_seen", "next_seen")) - 1
            )
            .transform(
                _with_time_bucket_ms, clock.time_bucket("next_seen", _TIME_BUCKET)
            )
            .transform(write_scope.select, "slab_ms")
        )
        self.gaps.merge(diff_by_key(self.gaps.read(write_scope), gaps, self.gaps.keys))

    def result(self) -> DataFrame:
        return self.gaps.read().drop("slab_ms")

    def _neighbourhoods(self, new_spans: DataFrame) -> DataFrame:
        """Index the affected buckets and return each with its `previous` and `next` populated one."""
        affected = new_spans.groupBy(*ENDPOINT).agg(
            collect_set("slab").alias("touched")
        )
        index = self.slabs.read(matching=affected.select(*ENDPOINT))
        populated = coalesce(array_union("slabs", "touched"), "touched")
        series = stage(
            affected.join(index, list(ENDPOINT), "left").withColumn("used", populated)
        )
        changed = series.filter(~col("used").eqNullSafe(col("slabs")))
        self.slabs.upsert(changed.select(*ENDPOINT, col("used").alias("slabs")))
        bucket = col("slab")
        return series.withColumn("slab", explode("touched")).select(
            *ENDPOINT,
            bucket,
            array_max(F.filter("used", lambda other: other < bucket)).alias("previous"),
            array_min(F.filter("used", lambda other: other > bucket)).alias("next"),
        )


def _footprint(df: DataFrame, *neighbour_cols: str) -> Footprint:
    buckets = df.withColumn(
        "slab", explode(array_compact(array("slab", *neighbour_cols)))
    )
    return Footprint.of(_with_time_bucket_ms(buckets, col("slab")), ENDPOINT, "slab_ms")


def _with_time_bucket_ms(rows: DataFrame, slab: Column) -> DataFrame:
    return rows.withColumn("slab_ms", slab * clock.to_millis(_TIME_BUCKET))
