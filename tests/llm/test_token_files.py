"""Tests for directly addressable codes (DAC) and token files: round trips and random access."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtide.llm import queries, tokenizing
from gridtide.llm.dac import DacView, find_optimal_widths, encode
from gridtide.llm.token_files import TokenReader, read_token_files, write_token_files
from gridtide.llm.tokenizing import TextEncoder
from tests.comparing import records, sorted_records
from tests.llm.texts import documents, random_text

TEXT_FRAGMENTS = [*" \t\n\r\x0b\x1c\x85  ́eΣİß😀7'.\0", "'s", "Word", "<|endoftext|>"]


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_encode(texts, name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture
def many_files_and_batches(spark):
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@settings(deadline=None, database=None)
@given(
    st.integers(0, 3000), st.sampled_from([None, [32], [8, 8, 8, 8], [1, 2, 13, 16]])
)
def test_dac_round_trip_and_random_access(count, widths):
    rng = np.random.default_rng(count)
    values = (rng.integers(2**32, size=count) >> rng.integers(33, size=count)).astype(
        "u4"
    )
    view = DacView(encode(values, widths))
    positions = rng.permutation(count)
    assert (view.to_array() == values).all() and (
        view.take(positions) == values[positions]
    ).all()
    with pytest.raises(IndexError):
        view.take([count])


def test_bit_widths_fit_value_distribution():
    values = np.array([5] * 9000 + [60_000] * 1000, "u4")
    assert find_optimal_widths(values) == [3, 13] and encode(values).nbytes < 0.7 * len(
        values
    )
    with pytest.raises(ValueError, match="8 bits"):
        encode(values, [4, 4])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 30_000)
    rng = np.random.default_rng(0)
    encoder = TextEncoder(tokenizer_file(name))
    texts = [
        "".join(TEXT_FRAGMENTS[i] for i in rng.choice(len(TEXT_FRAGMENTS), n % 12))
        for n in range(4000)
    ]
    actual = []
    for start in range(0, len(texts), 250):
        ids, lengths = encoder.encode(pa.array(texts[start : start + 250]))
        actual += [
            doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
        ]
    assert actual == reference_encode(texts, name)


@pytest.mark.usefixtures("many_files_and_batches")
def test_token_files_round_trip_in_order_and_support_random_access(spark, tmp_path):
    docs = [
        (-5, "first"),
        (1, ""),
        (2, None),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(50_000, 0)),
    ]
    docs += [(10 + n, random_text(n, n)) for n in range(200)] + [
        (2**62 + 1, "large"),
        (None, "no id"),
    ]
    expected = [[*ids, 2] for ids in reference_encode(text for _, text in docs)]
    output_dir = str(tmp_path / "a folder")
    write_token_files(
        documents(spark, docs[::-1]), output_dir, tokenizer_file(), 2, page_tokens=500
    )

    starts = accumulate(map(len, expected), initial=0)
    assert records(read_token_files(spark, output_dir).orderBy("start")) == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(docs, starts, expected)
    ]
    reader = TokenReader(output_dir)
    all_tokens = np.concatenate(expected)
    positions = np.random.default_rng(0).permutation(len(all_tokens))
    assert (
        len(reader) == len(all_tokens)
        and (reader.take(positions) == all_tokens[positions]).all()
    )
    assert pq.read_table(f"{output_dir}/pages").num_rows > 50
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, docs), output_dir, tokenizer_file(), 2)


def test_query_checksums_match_reference_encoding(spark, data_dir, no_texts_dir):
    docs = sorted_records(
        pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        np.array([*ids, 2], "<u4") for ids in reference_encode(text for _, text in docs)
    ]
    starts = accumulate(map(len, expected), initial=0)
    assert sorted_records(queries.token_files(spark, data_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(docs, starts, expected)
    ]
    assert queries.token_files(spark, no_texts_dir).isEmpty()
