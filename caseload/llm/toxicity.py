"""Toxicity scoring and document filtering with per-language thresholds.

The classifier is trained on a bounded sample of the labelled documents, using only their text. One
in five labelled texts is held out, and the entire holdout set is used to calibrate the thresholds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.arrays import iter_batch_slices
from caseload.llm.documents import join_document_results, document_key, sanitize_text
from caseload.llm.shipping import broadcast_with_code
from caseload.llm.text_cnn import TextCnn, hash_buckets
from caseload.llm.words import hash_ngrams
from caseload.plans.grouping import null_safe_join
from caseload.plans.scratch import materialize

_THRESHOLD_STEPS = 20
_DEFAULT_THRESHOLD = 0.5


def rate_toxicity(
    docs: DataFrame, labels: DataFrame, **sample_limits: int
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected`` for every row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored and conflicting labels
    resolve to 1. Null and empty texts are scored as texts with no words. A null ``lang`` is treated
    as a separate language. If no document is labelled toxic, nothing is rejected. ``sample_limits``
    are passed to ``train_classifier``.
    """
    flagged = _score_and_flag(docs, labels, sample_limits)
    return flagged.selectExpr(
        "doc.id AS doc_id", "lang", "score", "threshold", "rejected"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, **sample_limits: int) -> DataFrame:
    """Filter out the documents that ``rate_toxicity`` rejects."""
    rejected = (
        _score_and_flag(docs, labels, sample_limits).filter("rejected").select("doc")
    )
    return join_document_results(docs, rejected, "left_anti")[0]


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 32 << 20,
) -> TextCnn:
    """Train on a deterministic sample of at most ``max_examples`` texts and ``max_bytes`` in total.

    Texts are never truncated. Exact and near duplicates are removed so that their rare words are
    not mistaken for signs of toxicity.
    """
    sampled_labels = _deduplicate_labels(labels).withColumn(
        "ticket", F.xxhash64("doc_id")
    )
    sampled_labels = sampled_labels.orderBy("ticket", "doc_id").limit(max_examples)
    sample = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(~_is_calibration_example(document_key()))
        .select("toxic", F.xxhash64("ticket", "text").alias("ticket"), sanitize_text())
        .distinct()
    )
    sizes_df = (
        sample.select("ticket", F.octet_length("text"))
        .orderBy("ticket")
        .limit(max_examples)
    )
    sort_keys, sizes = (column.to_numpy() for column in sizes_df.toArrow().columns)
    selected_keys = sort_keys[
        np.cumsum(np.where(sizes > max_bytes, 0, sizes)) <= max_bytes
    ]
    in_budget = (
        F.col("ticket") <= int(selected_keys[-1])
        if len(selected_keys)
        else F.lit(False)
    )
    examples = sample.filter(in_budget & (F.octet_length("text") <= max_bytes))
    return TextCnn(*_deduplicate_examples(examples.toArrow()))


def score_texts(docs: DataFrame, classifier: TextCnn) -> DataFrame:
    """Add a ``score`` between 0 and 1, computed on the full text without a shuffle."""
    broadcast_classifier = broadcast_with_code(docs.sparkSession, classifier)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_classifier.value.scores(texts))

    return docs.withColumn("score", score(sanitize_text()))


def calibrate_thresholds(examples: DataFrame, prior_weight: int = 100) -> DataFrame:
    """Return the ``threshold`` on ``score`` that maximises F1 for ``toxic`` in each ``lang``.

    Each language is smoothed with ``prior_weight`` pseudo-examples distributed like all languages
    combined, so a language with few examples stays near the global threshold. Ties resolve to the
    value nearest 0.5.
    """
    steps = _THRESHOLD_STEPS
    outcomes = {
        "hits": "if(level >= step, toxic, 0)",
        "misses": "if(level >= step, 1 - toxic, toxic)",
    }
    histogram = examples.groupBy(
        "lang", "toxic", F.floor(F.col("score") * steps).alias("level")
    )
    candidates = histogram.count().withColumn(
        "step", F.expr(f"explode(sequence(1, {steps - 1}))")
    )
    lang_counts = candidates.groupBy("lang", "step").agg(
        *(F.expr(f"sum(count * {expr}) AS {name}") for name, expr in outcomes.items())
    )
    prior = candidates.groupBy("step").agg(
        *(
            F.expr(
                f"{prior_weight:d} * sum(count * {expr}) / sum(count) AS prior_{name}"
            )
            for name, expr in outcomes.items()
        )
    )
    f1 = (
        "try_divide(hits + prior_hits, hits + prior_hits + (misses + prior_misses) / 2)"
    )
    rank_key = (
        f"struct(coalesce({f1}, 1), -abs(step / {steps} - {_DEFAULT_THRESHOLD}D), step)"
    )
    best_threshold = F.expr(f"max_by(step, {rank_key}) / {steps} AS threshold")
    return (
        lang_counts.join(F.broadcast(prior), "step").groupBy("lang").agg(best_threshold)
    )


def _score_and_flag(
    docs: DataFrame, labels: DataFrame, sample_limits: dict[str, int]
) -> DataFrame:
    classifier = train_classifier(docs, labels, **sample_limits)
    scored = materialize(
        score_texts(docs, classifier).select(document_key(), "lang", "score")
    )
    examples = scored.filter(_is_calibration_example(F.col("doc"))).join(
        _deduplicate_labels(labels), F.col("doc.id") == F.col("doc_id")
    )
    return (
        null_safe_join(
            scored, materialize(calibrate_thresholds(examples)), ["lang"], "left"
        )
        .fillna({"threshold": _DEFAULT_THRESHOLD})
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    binarised = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    return binarised.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _is_calibration_example(doc_key: Column) -> Column:
    """Split by text content, so duplicates of a calibration text cannot leak into training."""
    return F.pmod(doc_key["version"], 5) == 0


def _deduplicate_examples(examples: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hashed texts and labels, deduplicated by label and MinHash of word 5-grams."""
    batches = (
        chunk[rows]
        for chunk in examples["text"].chunks
        for rows in iter_batch_slices(chunk)
    )
    texts = [words for batch in batches for words in hash_buckets(batch).rows()]
    labels = examples["toxic"].to_numpy()
    index_by_key = {}
    for i in np.argsort(examples["ticket"].to_numpy()):
        ngram_hashes = hash_ngrams(
            texts[i][:, 0].astype(np.uint64), min(len(texts[i]), 5)
        )
        index_by_key.setdefault((labels[i], ngram_hashes.min()), i)
    return [texts[i] for i in index_by_key.values()], labels[
        list(index_by_key.values())
    ]
