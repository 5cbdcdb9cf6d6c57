"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and the number of
edges never increases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.plans.grouping import with_group_aggregates
from caseload.plans.scratch import materialize


def connected_groups(
    memberships: DataFrame, item_col: str, group_col: str, label_col: str
) -> DataFrame:
    """Label each item with the smallest item transitively connected to it through shared groups.

    The smallest item of each component is omitted from the output. Group members are linked only
    to the group's smallest member, rather than pairwise, so a group of n items needs O(n) edges.
    """
    pairs = memberships.select(group_col, item_col).dropna().toDF("node", "other")
    edges = _with_min_neighbour(pairs).filter("other > least").select("other", "least")
    return connected_components(edges).toDF(item_col, label_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    edges = edges.toDF("node", "other")
    while True:
        edges = materialize(_contract_edges_per_batch(edges))
        if _has_converged(edges):
            return edges.distinct().toDF("node", "root")
        edges = _small_star(_large_star(edges))


def _contract_edges_per_batch(edges: DataFrame) -> DataFrame:
    """Contract each Arrow batch into star graphs with the same connectivity to save iterations."""

    # Nested so that Spark serializes it by value and executors do not need this package installed.
    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pa.concat_arrays(batch.columns).unique().sort()
            endpoints = np.stack(
                [pc.index_in(column, nodes).to_numpy() for column in batch.columns]
            )
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root[root] != root).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(leaves), nodes.take(root[leaves])], batch.schema
            )

    return edges.hint("rebalance", "node").mapInArrow(contract_to_stars, edges.schema)


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "node", least=F.min("other"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "least(node, least) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _with_min_neighbour(edges).selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    is_unconverged = F.expr(
        "min(other) < node AND min(other) < max(other) AS unsettled"
    )
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged)
        .filter("unsettled")
        .isEmpty()
    )
