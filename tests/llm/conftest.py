import pyarrow.parquet as pq
import pytest

from gridtide.llm.tables import SCHEMAS
from gridtide.operators import joins
from tests import rows
from tests.llm.texts import replace_words, random_text


def write_tables(folder, tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            rows.arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def odd_texts_dir(spark, tmp_path_factory) -> str:
    """Write synthetic tables with nulls, empty and long texts, and exact and near-duplicates."""
    original = random_text(300, 0)
    item = random_text(30, 1)
    page = f"<p>{random_text(200, 2)}</p>"
    documents = [
        (1, original, "en", "web", 1),
        (1, original, "en", "web", 1),
        (2, replace_words(original, 7), None, "web", None),
        (
            3,
            f"{random_text(80, 3)} {replace_words(item, 4, 11)} MIT License",
            "en",
            "web",
            1,
        ),
        (4, None, None, None, None),
        (5, "", "en", "books", 0),
        (6, " \t\n\x0b", "en", "books", 4),
        (7, "a b c\n\n \n \na b c\r\na b c\n" * 20, "en", "books", 1),
        (8, random_text(30_000, 4), "en", None, 1),
        (None, f"cc by CC-BY {random_text(60, 5)} é😀 cc", "en", "books", 1),
    ]
    documents += [
        (100 + n, random_text(700, 100 + n), "en", "web", 1) for n in range(60)
    ]
    turns = [(1, 0, "user", "hi"), (1, None, None, None), (2, 0, "assistant", None)]
    tables = {
        "documents": documents,
        "labels": [
            (1, 1, 0),
            (1, 0, 1),
            (3, None, 1),
            (4, 0, None),
            (5, 1, 1),
            (None, 1, 1),
        ],
        "benchmark": [(1, item), (1, item), (2, None), (None, "")],
        "pages": [
            (1, "http://a.test/", page),
            (2, None, page),
            (3, "a b\r\n", None),
            (4, "", ""),
        ],
        "conversations": turns * 2,
    }
    return write_tables(tmp_path_factory.mktemp("odd-texts"), tables)


@pytest.fixture(scope="session")
def no_texts_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("no-texts"), {})


@pytest.fixture(params=[joins.MAX_BROADCAST_ROWS, 0])
def with_and_without_broadcasts(request, monkeypatch):
    """Run a test with and without broadcast joins, to cover the plans used for large corpora."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", request.param)
