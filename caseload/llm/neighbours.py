"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

An extra coordinate maps all vectors onto a sphere, where maximum inner product equals minimum
distance (Bachrach et al., 2014). Each hash table's buckets are partitioned into *cells* of bounded
size. Vectors are routed to their bucket's cell, and queries to the cells of the buckets they probe;
skewed cells are split on both sides. Each cell scores its candidates exactly and returns a local
top-k, and these results are merged. Candidate pairs are never materialized as DataFrame rows.

Every hash table holds a copy of all vectors, so the tables are searched in small batches, and only
each query's running top-k is retained between passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.arrays import RaggedArray, mix64
from caseload.llm.multiprobe import HashFamily, tune_hash_family
from caseload.llm.shipping import broadcast_with_code
from caseload.plans.concurrency import parallelism
from caseload.plans.grouping import top_per_group
from caseload.plans.scratch import materialize

# Average number of vector components per cell, which bounds task memory.
MAX_CELL_VALUES = 1 << 22

_SCORES_SCHEMA = "query_id long, vec_id long, score double"
# Number of queries hashed per chunk, and number of scores held in memory at once.
_QUERY_ROWS, _SCORE_CELLS = 256, 1 << 21
_BACKGROUND_SAMPLE_SIZE = 4096


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    tables: int = 8,
    recall: float = 0.96,
    tuning_queries: int = 128,
    cell_values: int = MAX_CELL_VALUES,
    tables_at_once: int = 2,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Vectors with the query's own id are
    excluded. The score is the exact inner product in double precision, with ties broken by the
    smaller id. Projections, slot width and probes are tuned to reach ``recall`` on a sample of
    ``tuning_queries`` queries, whose ground truth is computed over all vectors. Queries with fewer
    than ``k`` candidates in their buckets fall back to brute-force search. Shuffle files hold
    about ``tables_at_once`` copies of the vectors; this setting does not affect the result.

    Rows are dropped if the id is null, or the vector is null, zero, has a null or non-finite
    component, or differs from the most common dimension. A duplicate id appears once per query,
    with its highest score.
    """
    if (
        min(k, tables, tuning_queries, cell_values, tables_at_once) < 1
        or not 0 < recall <= 1
    ):
        raise ValueError("recall must lie in (0, 1] and all sizes be positive")
    vectors, queries, (dimension, num_vectors, radius) = _prepare_vectors(
        vectors, queries
    )
    rows_per_cell = math.ceil(cell_values / dimension)
    query_sample = _collect_sample(queries, tuning_queries)
    if not len(query_sample):
        return _brute_force_search(vectors.limit(0), queries, k, rows_per_cell)
    family = _fit_hash_family(
        vectors, query_sample, num_vectors, radius, k, tables, recall
    )
    cells = math.ceil(
        max(
            num_vectors / rows_per_cell,
            parallelism(vectors.sparkSession) / tables_at_once,
        )
    )
    route = partial(
        _route_to_cells,
        _limit_duplicate_vectors(vectors, k + 1),
        queries,
        family,
        radius,
        cells,
    )
    splits = _compute_cell_splits(route(slice(0, family.tables)), 2 * rows_per_cell)
    top_k = None
    for start in range(0, family.tables, tables_at_once):
        scores = _search_cells(route(slice(start, start + tables_at_once)), splits, k)
        top_k = materialize(
            _select_top_k(scores.union(top_k.drop("rank")) if start else scores, k)
        )
    complete_ids = top_k.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id")
    )
    fallback_queries = materialize(queries.join(complete_ids, "id", "left_anti"))
    if fallback_queries.isEmpty():
        return top_k
    complete_results = top_k.join(
        fallback_queries.select(F.col("id").alias("query_id")), "query_id", "left_anti"
    )
    return complete_results.unionByName(
        _brute_force_search(vectors, fallback_queries, k, rows_per_cell)
    )


def find_exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    cell_values: int = MAX_CELL_VALUES,
) -> DataFrame:
    """Compute the exact version of ``find_nearest_neighbours`` by blockwise brute-force search."""
    vectors, queries, (dimension, _, _) = _prepare_vectors(vectors, queries)
    return _brute_force_search(vectors, queries, k, math.ceil(cell_values / dimension))


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``; 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        approximate.select(*join_keys, "rank"), join_keys, "left"
    )
    return joined.agg(F.expr("coalesce(try_divide(count(rank), count(*)), 1)")).first()[
        0
    ]


def _prepare_vectors(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame, tuple]:
    """Return the valid vectors and queries, plus the vectors' dimension, count and maximum norm."""

    def filter_valid(df: DataFrame) -> DataFrame:
        norm = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)) AS norm"
        with_norm = df.selectExpr("bigint(vec_id) AS id", "embedding AS vector", norm)
        return with_norm.filter("id IS NOT NULL AND norm > 0 AND norm < double('inf')")

    by_dimension = filter_valid(vectors).groupBy(F.size("vector").alias("length"))
    by_dimension = by_dimension.agg(F.count("*").alias("rows"), F.max("norm"))
    dimension, num_vectors, radius = by_dimension.orderBy(
        F.desc("rows"), "length"
    ).first() or (1, 0, 1.0)
    valid_dfs = (
        filter_valid(df).filter(F.size("vector") == dimension)
        for df in (vectors, queries)
    )
    return *(df.drop("norm") for df in valid_dfs), (dimension, num_vectors, radius)


def _collect_sample(df: DataFrame, size: int) -> pa.Table:
    return df.orderBy(F.xxhash64("id", "vector"), "id").limit(size).toArrow()


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.chunked_array(rows["vector"]).combine_chunks().flatten().to_numpy()
    return values.reshape(len(rows), len(values) // max(len(rows), 1))


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float | None) -> np.ndarray:
    """Map vectors to the unit sphere with an extra coordinate, 0 for queries (``radius=None``)."""
    vectors = vectors.astype(float)
    scaled = vectors / (radius or np.linalg.norm(vectors, axis=1, keepdims=True))
    extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)) * bool(
        radius
    )
    return np.column_stack([scaled, extra_coordinate])


def _fit_hash_family(
    vectors: DataFrame,
    query_sample: pa.Table,
    num_vectors: int,
    radius: float,
    k: int,
    tables: int,
    recall: float,
) -> HashFamily:
    query_ids = query_sample["id"].to_numpy()
    query_matrix = _to_matrix(query_sample)
    broadcast_queries = broadcast_with_code(
        vectors.sparkSession, (query_ids, query_matrix)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = _TopKCandidates(
                *broadcast_queries.value, batch["id"].to_numpy(), _to_matrix(batch), k
            )
            top_k.consider(
                np.arange(len(broadcast_queries.value[0])), np.arange(len(batch))
            )
            yield from top_k.best().to_batches()

    ground_truth = _select_top_k(
        vectors.mapInArrow(score_batches, _SCORES_SCHEMA), k
    ).selectExpr("query_id", "vec_id AS id")
    ground_truth = (
        vectors.join(F.broadcast(ground_truth), "id")
        .dropDuplicates(["query_id", "id"])
        .toArrow()
    )
    if not len(ground_truth):
        return HashFamily.draw(query_matrix.shape[1] + 1, 1, 1, 1.0)
    id_order = np.argsort(query_ids)
    query_indices = id_order[
        np.searchsorted(query_ids[id_order], ground_truth["query_id"].to_numpy())
    ]
    neighbours, background = (
        _lift_to_unit_sphere(_to_matrix(table), radius)
        for table in (ground_truth, _collect_sample(vectors, _BACKGROUND_SAMPLE_SIZE))
    )
    return tune_hash_family(
        _lift_to_unit_sphere(query_matrix, None),
        neighbours,
        query_indices,
        background,
        num_vectors,
        tables,
        recall,
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the first ``max_copies`` of each vector by id, as later ones cannot reach the top-k.

    Duplicates are counted by hash, so only vectors over the limit are shuffled.
    """
    hashed = vectors.withColumn("hash", F.xxhash64("vector"))
    frequent_hashes = materialize(
        hashed.groupBy("hash").count().filter(F.col("count") > max_copies)
    )
    if frequent_hashes.isEmpty():
        return vectors
    over_limit, within_limit = (
        hashed.join(frequent_hashes, "hash", how).drop("hash")
        for how in ("semi", "anti")
    )
    capped = top_per_group(
        over_limit.distinct(), ["vector"], [F.col("id")], max_copies, "copy"
    )
    return within_limit.union(materialize(capped.drop("copy")))


def _route_to_cells(
    vectors: DataFrame,
    queries: DataFrame,
    family: HashFamily,
    radius: float,
    cells: int,
    tables: slice,
) -> DataFrame:
    """Assign vectors to their cells and queries to the cells they probe in the given ``tables``."""
    subfamily = family.part(tables)
    routed_vectors = _explode_by_cell(
        vectors,
        lambda matrix: subfamily.buckets(_lift_to_unit_sphere(matrix, radius))[
            :, :, None
        ],
        cells,
    )
    routed_queries = _explode_by_cell(
        queries,
        lambda matrix: subfamily.probe_sequences(_lift_to_unit_sphere(matrix, None)),
        cells,
    )
    return _union_vectors_and_queries(routed_vectors, routed_queries).withColumn(
        "cell", F.col("cell") + tables.start * cells
    )


def _union_vectors_and_queries(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    return vectors.withColumn("is_query", F.lit(False)).unionByName(
        queries.withColumn("is_query", F.lit(True))
    )


def _explode_by_cell(
    df: DataFrame, to_buckets: Callable[[np.ndarray], np.ndarray], cells: int
) -> DataFrame:
    """Emit each row once per ``cell`` that its ``buckets`` map to, out of ``cells`` per table."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_ROWS):
                chunk = batch.slice(start, _QUERY_ROWS)
                buckets = to_buckets(_to_matrix(chunk))
                num_rows, tables, _ = buckets.shape
                cell = (mix64(buckets.view(np.uint64)) % np.uint64(cells)).astype(
                    np.int64
                )
                group_keys = (
                    np.arange(num_rows * tables).reshape(num_rows, tables, 1) * cells
                    + cell
                ).ravel()
                order = np.argsort(group_keys, kind="stable")
                unique_keys, lengths = np.unique(group_keys, return_counts=True)
                row_indices, cell = np.divmod(unique_keys, tables * cells)
                bucket_lists = RaggedArray.of_lengths(
                    buckets.ravel()[order], lengths
                ).to_list_array()
                yield chunk.take(row_indices).append_column("cell", cell).append_column(
                    "buckets", bucket_lists
                )

    return df.mapInArrow(
        route_batches, f"{df.schema.toDDL()}, cell long, buckets array<long>"
    )


def _brute_force_search(
    vectors: DataFrame, queries: DataFrame, k: int, rows_per_cell: int
) -> DataFrame:
    single_bucket_exprs = ("*", "0L AS cell", "array(0L) AS buckets")
    routed = _union_vectors_and_queries(
        *(df.selectExpr(*single_bucket_exprs) for df in (vectors, queries))
    )
    return _select_top_k(
        _search_cells(routed, _compute_cell_splits(routed, rows_per_cell), k), k
    )


def _compute_cell_splits(routed: DataFrame, max_rows: int) -> DataFrame:
    """Count the vector and query splits of about ``max_rows`` rows needed for each probed cell."""
    splits = routed.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("is_query")) / max_rows).alias("across"),
        F.ceil(F.count_if("is_query") / max_rows).alias("down"),
    )
    return materialize(splits.filter("across > 0 AND down > 0"))


def _search_cells(routed: DataFrame, splits: DataFrame, k: int) -> DataFrame:
    """Split cells into tiles by salting and return each query's top ``k`` candidates per tile."""
    row_salt = "array(pmod(xxhash64(id), {}))".format
    all_salts = "sequence(0L, {} - 1)".format
    tiles = (
        routed.join(splits, "cell")
        .withColumn(
            "across",
            F.expr(
                f"explode(if(is_query, {all_salts('across')}, {row_salt('across')}))"
            ),
        )
        .withColumn(
            "down",
            F.expr(f"explode(if(is_query, {row_salt('down')}, {all_salts('down')}))"),
        )
    )

    def search(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        return _search_tile(tile.filter(is_query), tile.filter(~is_query), k)

    return tiles.groupBy("cell", "across", "down").applyInArrow(search, _SCORES_SCHEMA)


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Score each bucket's vectors against the queries that probe it."""

    def group_rows_by_bucket(table: pa.Table) -> dict[int, np.ndarray]:
        bucket_lists = table["buckets"].combine_chunks()
        buckets = bucket_lists.flatten().to_numpy()
        order = np.argsort(buckets, kind="stable")
        bucket_ids, starts = np.unique(buckets[order], return_index=True)
        row_indices = np.repeat(
            np.arange(len(table)), bucket_lists.value_lengths().to_numpy()
        )
        return dict(zip(bucket_ids.tolist(), np.split(row_indices[order], starts[1:])))

    ids_and_matrices = [
        column
        for table in (queries, vectors)
        for column in (table["id"].to_numpy(), _to_matrix(table))
    ]
    top_k = _TopKCandidates(*ids_and_matrices, k)
    queries_by_bucket = group_rows_by_bucket(queries)
    for bucket, vector_indices in sorted(
        group_rows_by_bucket(vectors).items(), key=lambda item: -len(item[1])
    ):
        if bucket in queries_by_bucket:
            top_k.consider(queries_by_bucket[bucket], vector_indices)
    return top_k.best()


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    deduplicated = scores.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(
        deduplicated, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class _TopKCandidates:
    """Track the running top ``k`` candidates for each query.

    Matrix products are only used as a prefilter, since their rounding depends on a row's position.
    The remaining candidates are rescored row by row, so that identical vectors always tie.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ) -> None:
        self._query_ids = query_ids
        self._ids = ids
        self._k = k
        self._queries = queries.astype(float)
        self._vectors = vectors.astype(float)
        max_norm = np.linalg.norm(self._vectors, axis=1).max(initial=0)
        self._rounding = 1e-12 * max_norm * np.linalg.norm(self._queries, axis=1)
        self._bars = np.full(len(queries), -np.inf)
        self._kept = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        self._waiting = 0
        # Duplicate ids count once, so allow one extra row per duplicate to get k distinct ids.
        self._depth = k + len(ids) - len(np.unique(ids))

    def consider(self, queries: np.ndarray, vector_indices: np.ndarray) -> None:
        """Score the vectors at ``vector_indices`` as candidates for the query rows ``queries``."""
        vectors = self._vectors[vector_indices]
        chunk_size = max(_SCORE_CELLS // len(vector_indices), 1)
        for rows in (
            queries[start : start + chunk_size]
            for start in range(0, len(queries), chunk_size)
        ):
            scores = self._queries[rows] @ vectors.T
            scores[self._query_ids[rows, None] == self._ids[vector_indices]] = -np.inf
            if len(vector_indices) >= self._depth:
                needs_threshold = np.isinf(self._bars[rows])
                self._bars[rows[needs_threshold]] = np.partition(
                    scores[needs_threshold], -self._depth
                )[:, -self._depth]
            hit_rows, hit_cols = np.nonzero(
                scores > (self._bars[rows] - self._rounding[rows])[:, None]
            )
            self._kept.append(
                (rows[hit_rows], vector_indices[hit_cols], scores[hit_rows, hit_cols])
            )
            self._waiting += len(hit_rows)
            if self._waiting > 2 * self._k * len(self._queries):
                self._prune()

    def best(self) -> pa.Table:
        """Return each query's top ``k`` candidates with their exact scores."""
        query_indices, vector_indices, scores = self._prune()
        columns = [self._query_ids[query_indices], self._ids[vector_indices], scores]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _prune(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_indices, vector_indices, scores = map(np.concatenate, zip(*self._kept))
        for start in range(
            len(query_indices) - self._waiting, len(query_indices), 4096
        ):
            chunk = slice(start, start + 4096)
            scores[chunk] = (
                self._queries[query_indices[chunk]]
                * self._vectors[vector_indices[chunk]]
            ).sum(axis=1)
        order = np.lexsort([self._ids[vector_indices], -scores, query_indices])
        if self._depth > self._k:
            pairs = np.stack([query_indices, self._ids[vector_indices]])[:, order]
            order = order[np.sort(np.unique(pairs, axis=1, return_index=True)[1])]
        rank = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        kth = order[rank == self._k - 1]
        top_k = order[rank < self._k]
        self._bars[query_indices[kth]] = scores[kth]
        self._kept, self._waiting = [
            (query_indices[top_k], vector_indices[top_k], scores[top_k])
        ], 0
        return self._kept[0]
