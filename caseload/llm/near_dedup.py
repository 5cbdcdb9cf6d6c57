"""Near-duplicate document detection using BagMinHash, LSH banding and exact verification.

Two documents are linked if the weighted Jaccard similarity of their bags of word shingles reaches a
threshold. A class is a connected component of the resulting graph.

1. Documents with identical bags are deduplicated into one *node*.
2. Nodes that share a signature band are candidates. Overlapping buckets are merged into *groups*,
   so that each text is shuffled once per group rather than once per band.
3. Groups are partitioned into blocks of bounded size. Each task verifies the candidates in one
   block and returns a spanning forest rather than all pairs.
4. Groups with multiple blocks are also compared across blocks. This skips blocks whose nodes are
   already in one class, and nodes with too many unique shingles to reach the threshold, which
   keeps large duplicate classes and documents that only share a passage cheap to process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.arrays import RaggedArray, iter_batch_slices
from caseload.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from caseload.llm.documents import document_key, temp_column_name, sanitize_text
from caseload.plans.components import connected_components
from caseload.plans.grouping import aggregate_by_key, with_group_aggregates
from caseload.plans.scratch import materialize

# Estimated per-node overhead in a block, excluding text. Also bounds the number of nodes per block.
_BYTES_PER_NODE = 2048
# Approximate number of nodes replicated to all blocks of a group, to link duplicates across blocks.
_GUESTS = 12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s is missed with probability ``(1 - s ** band_rows) ** bands``. With the
    defaults, that is 3 in a million at 0.8 and less than 1 in 10 ** 12 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.bands, self.band_rows, self.block_bytes)
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and all sizes be positive"
            )


def find_near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the class's minimum id), ``class_size`` and ``keep`` per row.

    Text is split on whitespace and compared case-insensitively. Texts shorter than one shingle
    match only texts with the same words; null and empty texts form one class. ``keep`` flags each
    class's first document by id, nulls first. Rows with the same id and text as that document are
    also flagged and counted.
    """
    return _classes(docs, config).selectExpr(
        "doc.id AS doc_id", "first.id AS class_id", "class_size", "doc = first AS keep"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, the first by id, per class from ``find_near_duplicate_classes``."""
    key_col = temp_column_name()
    duplicates = (
        _classes(docs, config)
        .filter("doc != first")
        .select(F.col("doc").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(duplicates, key_col, "left_anti").drop(key_col)


def _classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(document_key(), sanitize_text())
    sketches = materialize(_compute_sketches(texts, config))
    nodes = materialize(
        sketches.groupBy("digest")
        .agg(
            F.min("doc").alias("doc"),
            F.count("*").alias("rows"),
            F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    roots = _link_duplicates(_build_candidate_groups(nodes, texts, config), config)
    classes = with_group_aggregates(
        _with_roots(nodes, roots), "root", first=F.min("doc"), class_size=F.sum("rows")
    )
    return sketches.join(classes.select("digest", "first", "class_size"), "digest")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                bags = build_shingle_bags(
                    batch["text"][row_slice], config.shingle_words
                )
                signatures = compute_signatures(bags, config.bands * config.band_rows)
                digests = RaggedArray.of_matrix(bags.digests()).to_binary_array()
                bands = RaggedArray.of_matrix(
                    compute_band_keys(signatures, config.bands)
                ).to_list_array()
                columns = [batch["doc"][row_slice], digests, bands]
                yield pa.record_batch(columns, ["doc", "digest", "bands"])

    doc_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches, f"doc {doc_type}, digest binary, bands array<long>"
    )


def _build_candidate_groups(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per candidate and group, with its text and its ``bands`` in that group.

    A bucket is assigned to the group of the smallest node that shares a bucket with any of its
    nodes. Labels propagate only two hops, so common passages cannot chain the whole corpus into
    one group.
    """
    node_bands = nodes.selectExpr("node", "explode(bands) AS band")
    buckets = aggregate_by_key(
        node_bands, "band", least=F.min("node"), most=F.max("node")
    )
    collisions = node_bands.join(buckets.filter("least < most"), "band")
    candidates = collisions.groupBy("node").agg(
        F.min("least").alias("label"), F.collect_list("band").alias("bands")
    )
    candidates = materialize(
        candidates.join(nodes.select("node", "doc"), "node").join(texts, "doc")
    )
    labelled_bands = candidates.selectExpr("node", "label", "explode(bands) AS band")
    members = (
        with_group_aggregates(labelled_bands, "band", group=F.min("label"))
        .groupBy("group", "node")
        .agg(F.collect_list("band").alias("bands"))
    )
    # Texts are never split across blocks, so cap each size estimate at one block.
    size_expr = f"least(octet_length(text) + {_BYTES_PER_NODE}L, {config.block_bytes:d}) AS bytes"
    sized_texts = candidates.selectExpr("node", "text", size_expr)
    return materialize(members.join(sized_texts, "node"))


def _link_duplicates(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the component ``root`` of every ``node`` connected to a smaller node."""
    num_blocks = F.ceil(F.sum("bytes") / config.block_bytes)
    blocks = with_group_aggregates(
        members, "group", blocks=num_blocks, members=F.count("*")
    )
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    replicas = blocks.filter(
        f"blocks > 1 AND pmod(xxhash64(group, node), members) < {_GUESTS}"
    )
    replicas = replicas.withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
    tiles = blocks.unionByName(replicas).withColumn("tile", F.struct("group", "block"))
    roots = connected_components(
        _verify_candidates(tiles.withColumn("root", F.col("node")), config)
    )

    group_sizes = members.groupBy("group").agg(F.sum("bytes").alias("bytes"))
    if group_sizes.filter(F.col("bytes") > config.block_bytes).isEmpty():
        return roots
    multi_block_members = blocks.filter("blocks > 1").select(*members.columns)
    candidates = materialize(
        _with_roots(_prune_candidates(multi_block_members, config), roots)
    )
    return connected_components(
        roots.union(
            _verify_candidates(_build_comparison_tiles(candidates, config), config)
        )
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _prune_candidates(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop members that share too few shingles with their group to reach the threshold."""

    @F.arrow_udf("array<long>")
    def compute_occurrences(texts: pa.Array) -> pa.Array:
        bags = (
            build_shingle_bags(texts[row_slice], config.shingle_words)
            for row_slice in iter_batch_slices(texts)
        )
        occurrence_sets = (bag.occurrences().to_list_array() for bag in bags)
        return pa.concat_arrays(list(occurrence_sets)).view(pa.list_(pa.int64()))

    below_threshold = (
        members.select(
            "group",
            "node",
            compute_occurrences.asNondeterministic()("text").alias("bag"),
        )
        .selectExpr("group", "node", "size(bag) AS size", "explode(bag) AS occurrence")
        .groupBy("group", "occurrence")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(node) AS node"),
            F.expr("min(size) AS size"),
        )
        .filter("n = 1")
        .groupBy("group", "node", "size")
        .count()
        .filter((F.col("size") - F.col("count")) / F.col("size") < config.threshold)
    )
    return members.join(below_threshold, ["group", "node"], "left_anti")


def _build_comparison_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build tiles (block pairs) covering all pairs in a group, except within its largest class.

    The largest class gets its own negatively numbered blocks, which are paired only with the
    remaining blocks.
    """
    class_sizes = members.groupBy("group", "root").agg(F.sum("bytes").alias("bytes"))
    block_counts = aggregate_by_key(
        class_sizes,
        "group",
        main=F.expr("max_by(root, struct(bytes, root))"),
        mains=F.ceil(F.max("bytes") / config.block_bytes),
        others=F.ceil((F.sum("bytes") - F.max("bytes")) / config.block_bytes),
    )
    block_expr = "if(root = main, -1 - pmod(xxhash64(node), mains), pmod(xxhash64(node), others))"
    return (
        members.join(block_counts.filter("others > 0"), "group")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "partner", F.expr("explode(sequence(if(block < 0, 0, -mains), others - 1))")
        )
        .withColumn(
            "tile",
            F.expr("array(group, least(block, partner), greatest(block, partner))"),
        )
    )


def _verify_candidates(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        roots, labels = np.unique(tile["root"].to_numpy(), return_inverse=True)
        merged_labels = _merge_similar(tile, labels, config)
        edges = np.unique(
            np.stack([labels, merged_labels])[:, merged_labels != labels], axis=1
        )
        return pa.table(list(roots[edges]), ["node", "root"])

    candidates = tiles.select("tile", "root", "bands", "text")
    return candidates.groupBy("tile").applyInArrow(verify_tile, "node long, root long")


def _merge_similar(
    tile: pa.Table, labels: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Merge the classes of similar rows that share a band and return the updated class labels."""
    bands = tile["bands"].combine_chunks()
    band_ids = np.unique(bands.flatten().to_numpy(), return_inverse=True)[1]
    band_sets = _SetIntersector(
        RaggedArray.of_lengths(band_ids, bands.value_lengths().to_numpy())
    )
    bags = build_shingle_bags(
        tile["text"].combine_chunks(), config.shingle_words
    ).occurrences()
    _, occurrence_ids, doc_freqs = np.unique(
        bags.values, return_inverse=True, return_counts=True
    )
    bag_sets = _SetIntersector(bags._replace(values=occurrence_ids))
    sizes = bags.lengths
    max_overlaps = (
        bags._replace(values=doc_freqs[occurrence_ids] > 1).sums().astype(np.int64)
    )

    def filter_by_jaccard(
        row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps / (sizes[row] + sizes[candidates] - overlaps) >= config.threshold
        ]

    labels = labels.copy()
    order = np.argsort(sizes - max_overlaps, kind="stable")
    for start, row in enumerate(order[:-1], 1):
        candidates = order[start:][labels[order[start:]] != labels[row]]
        candidates = filter_by_jaccard(
            row, candidates, np.minimum(max_overlaps[row], max_overlaps[candidates])
        )
        if len(candidates):
            candidates = candidates[band_sets.overlaps(row, candidates) > 0]
            linked_labels = labels[
                [
                    row,
                    *filter_by_jaccard(
                        row, candidates, bag_sets.overlaps(row, candidates)
                    ),
                ]
            ]
            labels[np.isin(labels, linked_labels)] = linked_labels.min()
    return labels


class _SetIntersector:
    """Computes one-to-many intersection sizes for sets of small integers."""

    def __init__(self, sets: RaggedArray) -> None:
        self._sets = sets
        self._marks = np.zeros(len(sets.values), bool)

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        self._marks[self._sets.row(row)] = True
        other_sets = self._sets.take(other_rows)
        counts = (
            other_sets._replace(values=self._marks[other_sets.values])
            .sums()
            .astype(np.int64)
        )
        self._marks[self._sets.row(row)] = False
        return counts
