"""Test token alignment against a reference that encodes full texts and aligns them byte by byte."""

import hashlib
import os
from collections import Counter
from functools import cache
from itertools import accumulate, count, pairwise
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridtide.llm import queries
from gridtide.llm.alignment import (
    PAIR_OUTPUTS,
    align_tokens,
    count_token_pairs,
    with_link_support,
)
from gridtide.llm.tables import read_table
from gridtide.llm.vocabularies import ByteLevelBpe, SentencePieces
from gridtide.operators import joins
from gridtide.store.scratch import stage
from tests.comparing import records, sorted_records
from tests.llm.texts import documents, random_text, with_conflicting_columns

# Synthetic fragments, combined into texts that cover every kind of word boundary.
TEXT_FRAGMENTS = (
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1f",
    "\0",
    "word",
    "It",
    "'s",
    "'",
    "42",
    "...",
    "é",
    "слово",
    "漢字",
    "😀",
    "“",
    "<|endoftext|>",
    "</s>",
)


def tokenizer_files():
    names = queries.BYTE_LEVEL_FILE, queries.SENTENCE_PIECE_FILE
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in names]


def load_tokenizers():
    return ByteLevelBpe(tokenizer_files()[0]), SentencePieces(tokenizer_files()[1])


@cache
def plain_tokenizers():
    bpe = Tokenizer.from_file(tokenizer_files()[0])
    bpe.encode_special_tokens = True
    token_bytes = [vocabulary.token_bytes() for vocabulary in load_tokenizers()]
    return bpe, SentencePieceProcessor(model_file=tokenizer_files()[1]), token_bytes


@cache
def brute_force(text):
    bpe, spm, token_bytes = plain_tokenizers()
    ids = bpe.encode(f" {text}", add_special_tokens=False).ids, spm.encode(text or "")
    tokens = [
        [bytes_by_id[id_] for id_ in seq] for seq, bytes_by_id in zip(ids, token_bytes)
    ]
    if not text or any(b"".join(seq) != f" {text}".encode() for seq in tokens):
        return [], [], [], ""
    byte_to_token = [
        [index for index, token in enumerate(seq) for _ in token] for seq in tokens
    ]
    a_ends, b_ends = (dict(zip(accumulate(map(len, seq)), count(1))) for seq in tokens)
    shared_boundaries = [
        (0, 0),
        *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
    ]
    groups = ";".join(
        "|".join(
            ",".join(map(str, seq[start:end])) for seq, start, end in zip(ids, *bounds)
        )
        for bounds in pairwise(shared_boundaries)
    )
    return *ids, sorted(set(zip(*byte_to_token))), groups


def expected_rows(docs):
    aligned = [brute_force(text) for _, text in docs]
    pairs = [[(a[i], b[j]) for i, j in links] for a, b, links, _ in aligned]
    counts = Counter(pair for doc_pairs in pairs for pair in set(doc_pairs))
    max_counts = {a_id: n for (a_id, _), n in reversed(counts.most_common())}
    return Counter(
        (
            doc_id,
            *(len(a), len(b), groups.count("|"), len(links)),
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs),
            sum(counts[pair] for pair in doc_pairs),
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for (doc_id, _), (a, b, links, groups), doc_pairs in zip(docs, aligned, pairs)
    )


def test_token_bytes_match_library_decoding():
    bpe, spm, (a_bytes, b_bytes) = plain_tokenizers()
    decoded = bpe.decode_batch([[id_] for id_ in range(len(a_bytes))], False)
    assert [token.decode(errors="replace") for token in a_bytes] == decoded
    assert len({token for token in a_bytes if len(token) == 1}) == 256
    assert (
        b"".join(b_bytes[id_] for id_ in spm.encode("a  😀\n")) == " a  😀\n".encode()
    )


def test_ids_links_and_groups_match_full_text_encoding(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(1, 12)))
        for _ in range(3000)
    ]
    texts += [
        None,
        "",
        " ",
        "lost▁mark",
        "a ▁ b",
        "x" * 3000,
        " " * 99,
        random_text(30_000, 0),
    ]
    aligned = align_tokens(documents(spark, texts), *load_tokenizers()).orderBy(
        "doc_id"
    )
    actual = records(aligned, "a_ids", "b_ids", "links", "groups")
    for text, (a, b, links, groups) in zip(texts, actual, strict=True):
        assert (
            a,
            b,
            [(link["a"], link["b"]) for link in links],
            groups,
        ) == brute_force(text), text


def test_tied_pairs_are_all_marked_best_and_counted_once_per_document(spark):
    docs = documents(spark, ["2024 2024", "2024"])
    aligned = stage(
        with_conflicting_columns(
            align_tokens(docs, *load_tokenizers(), outputs=PAIR_OUTPUTS)
        )
    )
    counts = count_token_pairs(aligned)
    assert len(set(records(counts, "a_id"))) == 1
    assert records(counts, "documents", "is_best") == [(2, True)] * 4
    link_support = with_link_support(aligned, counts)
    assert sorted_records(link_support, "n_best", "count_sum", "key") == [
        (5, 10, "extra"),
        (10, 20, "extra"),
    ]


@pytest.mark.parametrize(
    ("tables", "broadcast_rows"),
    [
        ("data_dir", joins.MAX_BROADCAST_ROWS),
        ("odd_texts_dir", 40),
        ("no_texts_dir", 40),
    ],
)
def test_query_matches_brute_force(request, spark, monkeypatch, tables, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    folder = request.getfixturevalue(tables)
    docs = records(read_table(spark, folder, "documents"), "doc_id", "text")
    assert Counter(
        records(queries.tokenizer_alignment(spark, folder))
    ) == expected_rows(docs)
