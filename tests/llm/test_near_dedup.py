"""Test BagMinHash against weighted Jaccard similarity, and duplicate classes against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from caseload.llm.arrays import RaggedArray
from caseload.llm.bag_minhash import ShingleBags, build_shingle_bags, compute_signatures
from caseload.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_classes(texts: list[str]) -> list[int]:
    def count_shingles(words: list[str]) -> Counter:
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    bags, classes = [count_shingles(text.lower().split()) for text in texts], list(
        range(len(texts))
    )
    for (a, bag_a), (b, bag_b) in combinations(enumerate(bags), 2):
        if (
            classes[a] != classes[b]
            and 5 * (bag_a & bag_b).total() >= 4 * (bag_a | bag_b).total()
        ):
            min_label, max_label = sorted((classes[a], classes[b]))
            classes = [min_label if label == max_label else label for label in classes]
    return classes


@pytest.mark.parametrize("heaviest", [1, 3, 40, 100_000])
def test_signature_match_rate_estimates_weighted_jaccard(heaviest):
    rng = np.random.default_rng(heaviest)
    num_hashes = 20_000
    shingles = rng.integers(0, 1 << 63, 60).astype(np.uint64)
    weights = rng.integers(0, heaviest + 1, (2, 60))
    bag_shingles = RaggedArray.of_lengths(
        np.tile(shingles, (2, 1))[weights > 0], (weights > 0).sum(axis=1)
    )
    signature_a, signature_b = compute_signatures(
        ShingleBags(bag_shingles, weights[weights > 0]), num_hashes
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(
        similarity, abs=2 / num_hashes**0.5
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array(["", "la " * 50 + "di da", random_text(Random(1), 500), "one"])
    batch_signatures = compute_signatures(build_shingle_bags(texts, 5), 64)
    for i in range(len(texts)):
        assert (
            compute_signatures(build_shingle_bags(texts[i : i + 1], 5), 64)
            == batch_signatures[i]
        ).all()


@pytest.mark.parametrize("block_bytes", [2 << 20, 20_000])
def test_classes_match_connected_components_of_similar_pairs(spark, block_bytes):
    rng, texts = Random(7), []
    for num_variants in (1, 2, 3, 5, 8, 50):
        variants = [random_text(rng, 150).split()]
        for _ in range(num_variants):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(8), "xyz")
            )
        texts += map(" ".join, variants)
    shared_prefix = random_text(rng, 100)
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(5, 40))}" for _ in range(30)
    ]
    texts += [f"{'la ' * repeats}and then the end" for repeats in (10, 100, 110)]
    rng.shuffle(texts)

    classes = reference_classes(texts)
    expected = [
        (n, label, classes.count(label), n == label) for n, label in enumerate(classes)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    assert 20 < len(set(classes)) < 70
    assert_same_rows(
        find_near_duplicate_classes(docs_df, SimilarityConfig(block_bytes=block_bytes)),
        expected,
    )


def test_keeps_one_row_per_class_for_edge_cases(spark):
    long_text = random_text(Random(1), 120_000)
    rows = [
        (1, None, None, None),
        (2, ""),
        (3, "two words"),
        (4, "Two\nWORDS"),
        (5, "two"),
    ]
    rows += [
        (5, "two"),
        (5, "same id"),
        (6, "no id"),
        (None, "no id"),
        (7, long_text),
        (8, f"{long_text} end"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (1, None),
        (3, "two words"),
        (5, "two"),
        (5, "same id"),
        (None, "no id"),
        (7, long_text),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_classes(spark):
    assert find_near_duplicate_classes(make_documents_df(spark, [])).collect() == []
