"""Clean text values and parse CSV documents stored in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# Accepted spellings of booleans, in lower case.
TRUE_WORDS = ("true", "t", "1", "yes", "y")
FALSE_WORDS = ("false", "f", "0", "no", "n")

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT}"?+)?+{_PLAIN_TEXT}'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_CLOSED_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT}"|(?!")){_PLAIN_TEXT}'
_CLOSED_DOCUMENT_PATTERN = (
    rf"\A{_CLOSED_CELL_PATTERN}(?:(?:,|\r?\n){_CLOSED_CELL_PATTERN})*+\z"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def parse_boolean(text: Column) -> Column:
    """Parse a boolean, ignoring case and surrounding whitespace. Return null if unrecognised."""
    token = lower(strip(text))
    return when(token.isin(*TRUE_WORDS), True).when(token.isin(*FALSE_WORDS), False)


def split_csv_records(document: Column) -> Column:
    """Split a CSV document at LF or CRLF outside quotes, skipping empty lines."""
    return regexp_extract_all(document, lit(_RECORD_PATTERN), 0)


def first_csv_record(document: Column) -> Column:
    """Return the first record (see `split_csv_records`), or an empty string if there is none."""
    return regexp_extract(document, _RECORD_PATTERN, 0)


def count_csv_records(document: Column) -> Column:
    """Count the records in a CSV document (see `split_csv_records`)."""
    return regexp_count(document, lit(_RECORD_PATTERN))


def has_unclosed_quote(document: Column) -> Column:
    """Return whether a CSV document ends inside a quoted cell."""
    return ~document.rlike(_CLOSED_DOCUMENT_PATTERN)


def csv_cells(record: Column) -> Column:
    """Split a CSV record into cells and unquote them."""
    cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1)
    return transform(cells, _unquote_cell)


def _unquote_cell(cell: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_TEXT})"?'
    unescaped = replace(regexp_extract(cell, quoted_pattern, 1), lit('""'), lit('"'))
    suffix = regexp_replace(cell, quoted_pattern, "")
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)
