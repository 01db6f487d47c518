"""Tests for the pipeline stages that turn raw documents into packed sequences."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillroll.llm.queries import PACKING_VOCABULARY
from tillroll.llm.tokens import TOKEN_ID_DTYPE, get_tokenizer_path
from tillroll.scratch import stage

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_drops_expected_documents(spark):
    footer = "all rights are reserved by the owner of this made-up site"
    long_text = generate_text(99, 5000)
    texts = {doc_id: generate_text(doc_id, 40) for doc_id in range(20)}
    texts |= {
        20: f"{generate_text(20, 40)}\n{footer}",
        21: f"{generate_text(21, 40)}\n{footer}s",
        22: texts[0],
        23: long_text,
    }
    texts |= {
        24: f"{long_text} with an ending",
        25: texts[1].upper(),
        **dict(enumerate(EDGE_CASE_TEXTS, 30)),
    }
    rows = [
        (doc_id, text, "en" if doc_id % 4 else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs = input_df = with_conflicting_columns(
        table(spark, [*rows, rows[2]], SCHEMA), "kept", "score", "n_lines"
    )

    ids_by_stage = []
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, ""), name)
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
        assert docs.dtypes == input_df.dtypes
    valid_ids = sorted([*range(25), 2])
    assert ids_by_stage == [
        valid_ids,
        valid_ids,
        [doc_id for doc_id in valid_ids if doc_id != 22],
        [*range(22), 23],
    ]
    assert docs.filter("doc_id = 21").select("text", "n_chars").first() == (
        generate_text(21, 40),
        len(generate_text(21, 40)),
    )
    assert docs.select("kept", "score", "n_lines").distinct().collect() == [
        ("extra",) * 3
    ]
    assert_extra_columns_unchanged(docs)
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_into_sequences(spark, docs, "").collect()
    } == set(ids_by_stage[-1])


@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_in_isolation(spark, name, function):
    rows = [
        (doc_id or None, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    expected_counts = dict(
        zip(dict(corpus_pipeline.STAGES), [0, 14, 22, 9, 22], strict=True)
    )
    assert (
        len(function(spark, table(spark, rows, SCHEMA), "").collect())
        == expected_counts[name]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_and_packs_all_retained_documents(spark, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 1500 if doc_id == 1 else 60)
        for doc_id in range(12)
    }
    output_dir = str(tmp_path / "out")
    rows = [
        (doc_id, text, "en", None, None)
        for doc_id, text in [*texts.items(), (20, texts[3]), (21, "too short")]
    ]
    table(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    *cleaning_stages, packing_stage = corpus_pipeline.STAGES
    failing_stage = (
        packing_stage[0],
        lambda _, docs, __: docs.selectExpr(
            "string(raise_error('stopped for the test')) AS ids"
        ),
    )
    with mock.patch.object(
        corpus_pipeline, "STAGES", [*cleaning_stages, failing_stage]
    ), pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    completed_stages = [
        (name, mock.Mock(side_effect=AssertionError)) for name, _ in cleaning_stages
    ]
    with mock.patch.object(
        corpus_pipeline, "STAGES", [*completed_stages, packing_stage]
    ):
        corpus_pipeline.main(["--data", str(tmp_path), "--out", output_dir])

    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_VOCABULARY))
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, ids[start : start + 2048])
        for doc_id, ids in token_ids_by_doc.items()
        for start in range(0, len(ids), 2048)
    ]
    actual = [
        (doc_id, ids.tolist())
        for row in spark.read.parquet(f"{output_dir}/sequences").collect()
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, TOKEN_ID_DTYPE), row.offsets[1:]),
            strict=True,
        )
    ]
    assert len(expected) > len(texts) and sorted(actual) == sorted(expected)
