"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from pathlib import Path

import corpus_pipeline
from gridtide.llm.tables import read_table
from gridtide.llm.token_files import TokenReader
from tests.comparing import records, sorted_records
from tests.llm.texts import with_conflicting_columns


def test_applies_every_stage_and_persists_token_files(
    spark, odd_texts_dir, monkeypatch
):
    stage_input_ids = []

    def spy_on_stage(apply_stage):
        def stage(spark, docs, data_dir):
            assert docs.schema == read_table(spark, data_dir, "documents").schema
            stage_input_ids.append(
                [doc_id for (doc_id,) in sorted_records(docs, "doc_id")]
            )
            return apply_stage(spark, with_conflicting_columns(docs), data_dir)

        return stage

    stages = [
        (name, spy_on_stage(apply_stage))
        for name, apply_stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result = corpus_pipeline.run(spark, odd_texts_dir)

    _, filtered_ids, deduplicated_ids, clean_ids, mixed_ids = stage_input_ids
    filler_ids = list(range(100, 160))
    assert filtered_ids == [None, 1, 1, 2, 3, 8, *filler_ids]
    assert deduplicated_ids == [None, 1, 3, 8, *filler_ids]
    assert clean_ids == [None, 1, 8, *filler_ids]
    assert set(mixed_ids) == set(clean_ids) and [
        *map(mixed_ids.count, (None, 8, 1, 100))
    ] == [4, 2, 1, 1]
    assert sorted_records(result, "doc_id") == [(doc_id,) for doc_id in mixed_ids]
    (token_dir,) = (
        path
        for path in set(checkpoint_dir.iterdir()) - existing_paths
        if (path / "pages").exists()
    )
    assert len(TokenReader(str(token_dir))) == sum(
        count for (count,) in records(result, "n_tokens")
    )


def test_empty_input_produces_no_tokens(spark, no_texts_dir):
    assert corpus_pipeline.run(spark, no_texts_dir).isEmpty()
