"""Split CSV files of any size on record boundaries so they can be parsed in parallel.

A newline ends a record only outside quotes, and a task that starts mid-file cannot know its initial
quote state. Files are therefore read as blocks of lines, and each block is summarised for both
states. A prefix scan over these small summaries resolves each block's actual state. If a block
starts mid-record, the remainder of that record is moved to the block where the record began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from gridtide.functions.text import (
    count_csv_records,
    has_unclosed_quote,
    first_csv_record,
)
from gridtide.operators.joins import sized
from gridtide.store.scratch import stage, stage_observed, stage_with_join_hint

LINES_PER_BLOCK = 4096

_BYTE_ORDER_MARK_BYTES = 3
_FILE_COLUMNS = ("path", "file_name", "modified")


def read_csv_splits(
    spark: SparkSession, location: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Read each non-empty CSV file under `location` as one or more self-contained CSV splits.

    Returns:
        The file's `path`, `file_name` and `modified` time; the split's `body`, which starts with
        the file's header; and `first_record`, the index in the file of its first data record.
    """
    blocks, metrics = stage_observed(
        _read_line_blocks(spark, location, lines_per_block), count=count("*")
    )
    with_offsets = blocks.join(
        sized(_compute_block_offsets(blocks), metrics["count"]), ["path", "block"]
    )
    splits = stage(_align_to_record_boundaries(with_offsets))
    is_first_of_many = (col("piece") == 1) & (col("pieces") > 1)
    headers = splits.filter(is_first_of_many).select(
        "path", concat(first_csv_record(col("text")), lit("\r\n")).alias("header")
    )
    repeated_header = when(col("piece") > 1, col("header"))
    return (
        splits.filter(~(is_first_of_many & (count_csv_records(col("text")) == 1)))
        .join(stage_with_join_hint(headers), "path", "left")
        .select(
            *_FILE_COLUMNS,
            concat_ws("", repeated_header, "text").alias("body"),
            greatest(col("records_before") - 1, lit(0)).alias("first_record"),
        )
    )


def _read_line_blocks(
    spark: SparkSession, location: str, lines_per_block: int
) -> DataFrame:
    """Read line blocks, with the final quote state and record count for both initial states."""
    lines = (
        spark.read.text(
            location, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
        )
        .select("value", "_metadata.*")
        .withColumn("line", monotonically_increasing_id())
    )
    block_id = struct(
        "file_block_start", call_function("div", "line", lit(lines_per_block))
    )
    text = col("text")
    return (
        lines.groupBy(
            col("file_path").alias("path"),
            "file_name",
            col("file_modification_time").alias("modified"),
            "file_size",
            block_id.cast("struct<split: long, run: long>").alias("block"),
        )
        .agg(
            make_valid_utf8(_concat_ordered(concat("value", lit("\n")), "line")).alias(
                "text"
            ),
            F.sum(octet_length("value") + 1).alias("bytes"),
        )
        .withColumns(
            {
                "opens": has_unclosed_quote(text),
                "stays_open": has_unclosed_quote(_prepend_quote(text)),
                "records_if_closed": count_csv_records(text),
                "records_if_open": count_csv_records(_prepend_quote(text)) - 1,
            }
        )
    )


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and the number of preceding splits and records."""
    file_window = Window.partitionBy("path")
    preceding = file_window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # A block preserves, toggles or resets the quote state (a reset ignores the initial state).
    # The state is therefore the parity of the `opens` count since the last reset block, inclusive.
    flips = col("flips")
    is_reset = col("opens") == col("stays_open")
    in_quotes = (
        flips - zeroifnull(F.max(when(is_reset, flips)).over(preceding))
    ) % 2 == 1
    record_count = when(col("is_open"), col("records_if_open"))
    starts_split = col("records") > 0
    # The text reader strips the BOM and doesn't report whether the file has a trailing newline.
    unread_bytes = col("file_size") - F.sum("bytes").over(file_window)
    is_last = col("block") == F.max("block").over(file_window)
    return (
        blocks.withColumn("flips", count_if("opens").over(preceding))
        .withColumn("is_open", in_quotes)
        .withColumn("records", record_count.otherwise(col("records_if_closed")))
        .select(
            "path",
            "block",
            "is_open",
            starts_split.alias("starts_piece"),
            count_if(starts_split).over(preceding).alias("pieces_before"),
            count_if(starts_split).over(file_window).alias("pieces"),
            zeroifnull(F.sum("records").over(preceding)).alias("records_before"),
            (is_last & ~unread_bytes.isin(0, _BYTE_ORDER_MARK_BYTES)).alias(
                "ends_unbroken"
            ),
        )
    )


def _align_to_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Regroup block text so that every split (`piece`) starts and ends on a record boundary."""
    text = col("text")
    carryover_length = length(first_csv_record(_prepend_quote(text))) - 1
    fragments = array(left(text, "carried"), substr(text, col("carried") + 1))
    split_id = col("pieces_before") + col("is_own") * col("starts_piece").cast("int")
    return (
        blocks.withColumn(
            "text", left(text, length(text) - col("ends_unbroken").cast("int"))
        )
        .withColumn("carried", when(col("is_open"), carryover_length).otherwise(0))
        .select("*", posexplode(fragments).alias("is_own", "fragment"))
        .groupBy(*_FILE_COLUMNS, "pieces", greatest(split_id, lit(1)).alias("piece"))
        .agg(
            _concat_ordered(col("fragment"), "block", "is_own").alias("text"),
            F.min("records_before").alias("records_before"),
        )
    )


def _prepend_quote(text: Column) -> Column:
    return concat(lit('"'), text)


def _concat_ordered(text: Column, *order_by: str) -> Column:
    """Build an aggregate expression that concatenates a group's strings, sorted by `order_by`."""
    sorted_structs = sort_array(collect_list(struct(*order_by, text.alias("text"))))
    return array_join(sorted_structs["text"], "")
