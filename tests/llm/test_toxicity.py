"""Test the toxicity classifier on held-out texts. The toxic terms here are made-up words."""

from __future__ import annotations

import zlib
from random import Random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caseload.llm import queries
from caseload.llm.text_cnn import TextCnn, hash_buckets
from caseload.llm.toxicity import calibrate_thresholds, drop_toxic, rate_toxicity
from caseload.plans.local import local_table
from tests.llm.support import make_documents_df, random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, sample_folder


def make_labels_df(spark, rows):
    return local_table(spark, rows, "doc_id BIGINT, toxic INT")


def random_text_with_phrase(rng: Random, phrase: str) -> str:
    return f"{random_text(rng, rng.randrange(30))} {phrase} {random_text(rng, rng.randrange(30))}"


def test_wider_filters_learn_word_order():
    rng = Random(1)
    phrases = ["grelk zwonk", "zwonk grelk"]
    labels = np.array(rng.choices([0, 1], k=2_500))
    texts = pa.array(random_text_with_phrase(rng, phrases[label]) for label in labels)
    model = TextCnn(hash_buckets(texts[:2_000]).rows(), labels[:2_000], epochs=20)
    scores = model.scores(texts[2_000:])
    assert ((scores > 0.5) == labels[2_000:]).mean() > 0.95


def test_gradients_match_finite_differences():
    rng = Random(2)
    texts = pa.array(random_text(rng, 40) for _ in range(20))
    labels = np.arange(20) % 2
    model = TextCnn(hash_buckets(texts).rows(), labels * 0)
    model.head = np.linspace(-1, 1, len(model.head))
    model.vectors = np.random.default_rng(0).normal(size=model.vectors.shape)
    model.filters = model.filters.astype(float)

    def estimate_gradient(weights: np.ndarray, index: tuple) -> float:
        losses = []
        for step in (1e-6, -1e-6):
            weights[index] += step
            losses.append(-np.log(np.abs(1 - labels - model.scores(texts))).mean())
        return (losses[0] - losses[1]) / 1e-6

    filter_grads, _, head_grads, _, embedding_rows, embedding_grads = model.gradients(
        hash_buckets(texts), labels
    )
    assert estimate_gradient(model.filters, (2, 20, 3)) == pytest.approx(
        filter_grads[2, 20, 3], rel=1e-3
    )
    assert estimate_gradient(model.head, (5,)) == pytest.approx(head_grads[5], rel=1e-3)
    assert estimate_gradient(model.vectors, (embedding_rows[1], 2)) == pytest.approx(
        embedding_grads[1, 2], rel=1e-3
    )


def test_classifies_held_out_documents_on_sample_data(spark):
    sf_dir = sample_folder("sf0.1")
    scores = queries.toxicity_scores(spark, sf_dir).collect()
    labels = dict(
        queries.read_table(spark, sf_dir, "labels").select("doc_id", "toxic").collect()
    )
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert fmean(row.predicted for row in held_out_rows if labels[row.doc_id]) > 0.75
    assert (
        fmean(row.predicted for row in held_out_rows if not labels[row.doc_id]) < 0.02
    )


def test_scores_ignore_held_out_labels_language_source_and_partitioning(
    spark, tmp_path
):
    sf_dir = sample_folder("sf0.001")
    docs_df, labels_df = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    modified_df = docs_df.withColumns(
        {"lang": F.lit("xx"), "source": F.lit("elsewhere")}
    )
    modified_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    original_scores, modified_scores = (
        dict(
            queries.toxicity_scores(spark, data_dir).select("doc_id", "score").collect()
        )
        for data_dir in (sf_dir, str(tmp_path))
    )
    assert original_scores == pytest.approx(modified_scores, abs=1e-5)


def test_calibrates_separating_threshold_per_language(spark):
    rows = [("en", 0.12, 0), ("en", 0.22, 1), ("de", 0.77, 0), ("de", 0.9, 1)] * 500
    rows += [(None, 0.3, 0), (None, 0.9, 1)] * 500
    thresholds_df = calibrate_thresholds(
        local_table(spark, rows, "lang STRING, score DOUBLE, toxic INT")
    )
    actual = dict(thresholds_df.collect())
    assert (actual["en"], actual["de"]) == (0.2, 0.8) and 0.3 < actual[None] <= 0.9


def test_drop_toxic_handles_edge_cases_and_toxic_term_at_end_of_long_text(spark):
    rng = Random(3)
    rows = [
        (n, random_text_with_phrase(rng, "fine" if n % 5 else "zwonkface"))
        for n in range(400)
    ]
    long_text = random_text(rng, 250_000)
    edge_case_rows = [
        (400, None, None, None),
        (401, ""),
        (None, "fine"),
        (402, "fine"),
        (402, "fine"),
    ]
    toxic_rows = [
        (403, f"{long_text} zwonkface"),
        (None, "you ZWONKFACES!", None, None),
        (402, "zwonkface"),
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows + edge_case_rows + toxic_rows)
    )
    filtered_df = drop_toxic(
        docs_df, make_labels_df(spark, labels), max_examples=390, max_bytes=40_000
    )
    assert filtered_df.columns == docs_df.columns
    expected = [
        row[:2] for row in [*(row for row in rows if row[0] % 5), *edge_case_rows]
    ]
    assert_same_rows(filtered_df.select("doc_id", "text"), expected)


def test_rejects_no_documents_without_toxic_training_examples(spark):
    docs_df = make_documents_df(spark, [(1, "zwonkface")])
    assert collect_rows(
        rate_toxicity(docs_df, make_labels_df(spark, [])).select("rejected")
    ) == [(False,)]
    assert (
        rate_toxicity(
            make_documents_df(spark, []), make_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
