"""Test the pipeline on a synthetic corpus with a targeted case for each stage."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from caseload.plans.local import local_table
from caseload.plans.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)


def write_corpus(spark, data_dir, rows, labels, benchmark_items) -> str:
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    local_table(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = local_table(spark, benchmark_items, "item_id BIGINT, text STRING")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(1)
    texts = {
        n: random_text(rng, 80) + ("" if n % 5 else " zwonkface") for n in range(200)
    }
    benchmark_text = random_text(rng, 30)
    unique_line = random_text(rng, 20)
    texts |= {
        200: texts[1],
        201: f"{unique_line}\n{texts[2]}!",
        202: f"{texts[3]} and more",
        203: f"{random_text(rng, 50)} {benchmark_text}",
        204: None,
        205: "",
        206: random_text(rng, 20_000),
        None: random_text(rng, 9),
    }
    rows = [*texts.items(), (206, texts[206], None, None)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n % 5 == 0)) for n in range(200)],
        [(1, benchmark_text)],
    )

    docs_df, expected_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), set(
        texts
    )
    input_dtypes = docs_df.dtypes
    removed_ids_by_stage = [set(range(0, 200, 5)), {200}, {202, 205}, {203}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs_df, expected_ids = (
            materialize(stage(spark, docs_df, data_dir)),
            expected_ids - removed_ids,
        )
        assert (
            docs_df.dtypes == input_dtypes
            and {doc.doc_id for doc in docs_df.collect()} == expected_ids
        ), name
    assert docs_df.filter("doc_id = 201").select("text", "n_chars").first() == (
        unique_line,
        len(unique_line),
    )

    texts[201] = unique_line
    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        n: len(reference_token_ids(texts[n])) + 1 for n in expected_ids
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_failed_build_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(
        spark, tmp_path / "data", [(1, "one text"), (2, "another")], [], []
    )
    output_dir, calls = str(tmp_path / "out"), []

    def keep_first(spark, docs_df, sf_dir):
        calls.append("first")
        return docs_df.filter("doc_id = 1")

    def fail_once(spark, docs_df, sf_dir):
        calls.append("second")
        return (
            docs_df
            if len(calls) > 2
            else docs_df.filter("isnull(raise_error(concat('lost', doc_id)))")
        )

    stages = [("first", keep_first), ("second", fail_once), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="lost1"):
        corpus_pipeline.build(spark, data_dir, output_dir)
    for _ in range(2):
        corpus_pipeline.build(spark, data_dir, output_dir)

    assert calls == ["first", "second", "second"]
    [sequence] = spark.read.parquet(f"{output_dir}/sequences").collect()
    assert sequence.n_tokens == len(reference_token_ids("one text")) + 1
    with pytest.raises(ValueError, match="was begun from"):
        corpus_pipeline.build(spark, str(tmp_path / "other"), output_dir)
