"""A small synthetic dataset that covers every table and consists mostly of edge cases.

It includes unaligned timestamps, duplicate keys and rows, extreme values, unusual names and
malformed payloads, clustered around DST transitions, New Year and time bucket boundaries.
"""

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from gridtide.analysis.hours import MARKET_COLUMNS
from gridtide.market import PRICE
from gridtide.schemas import SCHEMAS
from gridtide.sources.tables import table_location
from tests import rows

REGIONS = ("DE-LU", "Ö st/1%", "_a_1", "de-lu")
SERIES = (*MARKET_COLUMNS.values(), "residual_load", "nuclear_generation", "unlisted")
# Start times of days that span a DST transition, New Year or a four-week bucket boundary.
DAYS = ("2024-10-26 12:00", "2024-11-27 12:00", "2024-12-31 12:00", "2025-03-29 12:00")
MALFORMED_BODIES = (
    None,
    "",
    "<html>",
    '{"series":[[1,',
    "[]",
    "{}",
    '{"Series":[]}',
    '{"series":7}',
)


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write every table as Parquet and return the data directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            rows.arrow_table(name, tables.get(name, [])), table_location(folder, name)
        )
    return str(folder)


def _endpoints() -> list[dict]:
    extra_variants = [{"source": "relay"}, {"resolution": "quarterhour"}]
    return [
        {"region": region, "series": PRICE} | variant
        for region in REGIONS
        for variant in [*({"series": series} for series in SERIES), *extra_variants]
    ]


def _random_pairs(rng: Random, endpoint: dict, day: datetime) -> list[tuple]:
    step = 0.25 if endpoint.get("resolution") == "quarterhour" else 1
    hours = [n * step for n in range(round(26 / step)) if rng.random() < 0.92]
    if rng.random() < 0.4:
        unaligned_start = rng.randrange(-1, 20) + 0.5
        hours += [unaligned_start + n for n in range(rng.randrange(1, 4))]
    hours += rng.sample(hours, rng.randrange(2))
    return [
        (day + timedelta(hours=hour), _random_value(rng, endpoint["series"]))
        for hour in hours
    ]


def _random_value(rng: Random, series: str) -> float | None:
    if rng.random() < 0.08:
        return rng.choice([None, None, None, 0, 0, -0.000001, 90_000_000.5])
    return (
        rng.randrange(-60, 12) / 4 if series == PRICE else rng.randrange(-3, 60) * 12.5
    )


def _random_time_string(rng: Random, time: datetime) -> str | None:
    return rng.choice([f"{time}"] * 6 + [f"{time}Z", f"{time}-03:30", None, "soon"])


def _holiday_files() -> list[dict]:
    reordered_header = "source,region,is_nationwide,holiday_name,holiday_date"
    return [
        rows.holiday_file(
            '2025-01-01,"\tNew Year ",DE, No,', '2025-05-01,"A ""b"", c",LU,y, x '
        ),
        rows.holiday_file(
            "", "2025-05-01,Fair,LU,t", "2025-05-01,Fair\u00a0,LU,0", newline="\r\n"
        ),
        rows.holiday_file("x,LU,1,Fair,2025-05-01,9", header=reordered_header),
        rows.holiday_file(
            "2025-02-30,Fair,LU,on,", "2025-5-1, ,,", "2025-05-02,Kept out,DE,1,"
        ),
        rows.holiday_file("2025-05-01,Fair", header="holiday_date,Holiday_name"),
        rows.holiday_file(),
        rows.holiday_file(header=None),
    ]
