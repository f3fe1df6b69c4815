"""Load holidays into the store from input files or yearly rules."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from gridtide.operators.dedupe import first_per_key
from gridtide.operators.joins import sized
from gridtide.schemas import HOLIDAY_KEY
from gridtide.sources.holiday_files import validate_holiday_files, parse_holiday_files
from gridtide.sources.holiday_rules import expand_rules
from gridtide.store.market_store import Store
from gridtide.store.scratch import stage, stage_observed

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class HolidayLoadResult:
    """Summary of a holiday load.

    Attributes:
        record_count: Number of records in accepted files, including duplicate keys.
        rejected_files: Files that failed validation, with the rejection reason.
        outcomes: The table after the upsert, with each key marked 'inserted', 'updated' or 'kept'.
    """

    record_count: int
    rejected_files: DataFrame
    outcomes: DataFrame


def load_holidays(
    store: Store, files: DataFrame, strict: bool = False, date_format: str | None = None
) -> HolidayLoadResult:
    """Upsert the records from all valid files, keeping the last delivered record per key.

    Invalid files are logged and skipped. With `strict`, they fail the load before the upsert.
    """
    parsed = stage(parse_holiday_files(files, date_format))
    is_accepted = col("status") == "ok"
    file_statuses, metrics = stage_observed(
        validate_holiday_files(parsed),
        records=zeroifnull(F.sum(when(is_accepted, col("record_count")))),
        rejected=count_if(~is_accepted),
    )
    record_count = metrics["records"]
    invalid_files = sized(file_statuses.filter(~is_accepted), metrics["rejected"])
    invalid_with_names = (
        files.select("file_id", "file_name").join(invalid_files, "file_id").distinct()
    )
    rejected_files = store.log_rejects(
        "rejected_holiday_files", invalid_with_names, strict
    )
    merged = store.upsert_holidays(
        parsed.join(invalid_files, "file_id", "left_anti"), ["file_id", "record_index"]
    )
    logger.info("Loaded %d holiday records", record_count)
    outcomes = first_per_key(merged, HOLIDAY_KEY, ["id"]).drop("id")
    return HolidayLoadResult(record_count, rejected_files, outcomes)


def load_holiday_rules(store: Store, rules: DataFrame) -> int:
    """Expand yearly rules into holidays, upsert them and return the number of upserted rows."""
    merged = store.upsert_holidays(expand_rules(rules), HOLIDAY_KEY)
    return merged.filter(col("outcome") != "kept").count()
