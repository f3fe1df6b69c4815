"""Factories for synthetic test rows, with defaults for fields a test doesn't specify."""

import json
from datetime import UTC, date, datetime, timedelta
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from gridtide.schemas import SCHEMAS

START = datetime(2025, 1, 1)
HOLIDAY_HEADER = "holiday_date,holiday_name,region,is_nationwide,source"

_ids = count(1)

# A naive UTC datetime, its ISO 8601 string, or an offset in hours from `START`.
TimeLike = datetime | str | float


def at(when: TimeLike) -> datetime:
    if isinstance(when, str):
        return datetime.fromisoformat(when)
    return when if isinstance(when, datetime) else START + timedelta(hours=when)


def to_epoch_ms(when: TimeLike) -> int:
    return round(at(when).replace(tzinfo=UTC).timestamp() * 1000)


def payload(*points) -> str:
    series = [
        [None if when is None else to_epoch_ms(when), value] for when, value in points
    ]
    return json.dumps({"series": series})


def holiday(
    iso_date: str, name: str, region="DE", is_nationwide=True, source=None
) -> dict:
    return {
        "id": next(_ids),
        "holiday_date": date.fromisoformat(iso_date),
        "holiday_name": name,
        "region": region,
        "is_nationwide": is_nationwide,
        "source": source,
    }


def holiday_file(
    *lines: str, header: str | None = HOLIDAY_HEADER, newline="\n"
) -> dict:
    body = None if header is None else newline.join([header, *lines]) + newline
    return {"file_id": next(_ids), "file_name": "calendar.csv", "body": body}


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is a table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a Spark DataFrame from the same inputs as `arrow_table`."""
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))
