"""Test multiprobe LSH nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from caseload.llm import queries
from caseload.llm.multiprobe import HashFamily, tune_hash_family
from caseload.llm.neighbours import (
    find_exact_neighbours,
    measure_recall,
    find_nearest_neighbours,
)
from caseload.plans.local import local_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, sample_folder


def make_embeddings_df(spark, rows):
    return local_table(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>").coalesce(2)


def brute_force_neighbours(vectors: np.ndarray, k: int) -> list[tuple]:
    rows = []
    vectors = vectors.astype("f4").astype(float)
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        neighbour_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        rows += [
            (query_id, rank, n, float(scores[n]))
            for rank, n in enumerate(neighbour_ids, 1)
        ]
    return rows


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    return centres[rng.integers(40, size=count)] + 0.3 * rng.normal(size=(count, 24))


def test_probes_buckets_by_ascending_boundary_distance():
    family = HashFamily.draw(5, 1, 4, 1.0)
    point = np.random.default_rng(1).normal(size=(1, 5))
    slots, offsets = np.divmod(family.directions[0] @ point[0] + family.shifts[0], 1)

    def score_perturbation(deltas: tuple[int, ...]) -> float:
        return sum(
            {-1: offset, 0: 0, 1: 1 - offset}[delta] ** 2
            for delta, offset in zip(deltas, offsets)
        )

    perturbations = np.array(
        sorted(product((-1, 0, 1), repeat=4), key=score_perturbation)
    )
    expected = (slots.astype(int) + perturbations) @ family.multipliers[0]
    assert family.probe_sequences(point)[0, 0].tolist() == expected.tolist()


def test_candidate_fraction_is_low_for_clustered_vectors():
    points = make_clustered_vectors(4_000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    query_ids, _, neighbour_ids, _ = (
        np.array(brute_force_neighbours(points, 10)).astype(int).T
    )
    family = tune_hash_family(
        points[::20], points[neighbour_ids], query_ids // 20, points, 10**6, 8, 0.95
    )
    buckets = family.buckets(points)
    probe_sequences = family.probe_sequences(points[:50])
    candidate_fractions = [
        np.isin(buckets, probes).any(axis=1).mean() for probes in probe_sequences
    ]
    assert family.probes > 1 and np.mean(candidate_fractions) < 0.1


def test_recall_with_unequal_norms_duplicates_and_split_cells(spark):
    points = make_clustered_vectors(3_000) * np.random.default_rng(2).uniform(
        0.5, 2, (3_000, 1)
    )
    points[::3] = points[0]
    vectors_df = make_embeddings_df(spark, enumerate(points.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact_df = find_exact_neighbours(vectors_df, queries_df, k=10, cell_values=700 * 24)
    assert_same_rows(exact_df, brute_force_neighbours(points, 10))
    approx_df = find_nearest_neighbours(
        vectors_df, queries_df, k=10, tuning_queries=60, cell_values=200 * 24
    )
    assert measure_recall(approx_df, exact_df) >= 0.9 and approx_df.count() == 1_500


def test_multi_pass_search_matches_single_pass(spark):
    rows = list(enumerate(make_clustered_vectors(1_500).tolist()))
    vectors_df = make_embeddings_df(spark, rows + rows[:1] * 700 + rows[1:9] * 2)
    queries_df = make_embeddings_df(spark, rows[::20])
    multi_pass, single_pass = (
        collect_rows(
            find_nearest_neighbours(
                vectors_df, queries_df, k=10, recall=0.8, tables_at_once=num_tables
            )
        )
        for num_tables in (3, 8)
    )
    assert (
        sorted(multi_pass)
        == sorted(single_pass)
        != sorted(brute_force_neighbours(make_clustered_vectors(1_500), 10))
    )
    assert len({row[::2] for row in multi_pass}) == 750


def test_embedding_neighbours_on_sample_data(spark):
    sf_dir = sample_folder("sf0.01")
    vectors_df = queries.read_table(spark, sf_dir, "embeddings").orderBy("vec_id")
    points = np.array([row.embedding for row in vectors_df.collect()])
    actual = sorted(collect_rows(queries.embedding_neighbours(spark, sf_dir)))
    exact = brute_force_neighbours(points, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len({row[::2] for row in actual} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )
    assert [row[3] for row in actual] == pytest.approx(
        [points[q] @ points[n] for q, _, n, _ in actual]
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1, 0]),
        (1, [-2, 0]),
        (2, [1, 1]),
        (3, [1, 1]),
        (3, [1, 1]),
        (3, [0, 1]),
    ]
    rows += [
        (4, None),
        (5, [0, 0]),
        (6, [1, None]),
        (7, [math.nan, 1]),
        (8, [math.inf, 1]),
    ]
    rows += [(9, []), (10, [1, 1, 1]), (None, [5, 5])]
    vectors_df = with_conflicting_columns(make_embeddings_df(spark, rows))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2, 3)")
    )
    assert_same_rows(result_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -2.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_embeddings_df(spark, rows)
    assert find_nearest_neighbours(vectors_df, vectors_df).collect() == []
