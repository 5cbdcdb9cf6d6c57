"""Detect benchmark items in training documents using approximate string matching.

An item may differ from a passage by up to k edits. If it is split into k + 1 pieces, at least one
piece must match exactly. Exact piece matches therefore yield all candidate positions, and Myers'
bit-parallel algorithm ("A fast bit-vector algorithm for approximate string matching", 1999)
computes the edit distance at each. The piece index is broadcast, so documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.arrays import RaggedArray, concat_ranges, iter_batch_slices
from caseload.llm.documents import temp_column_name, sanitize_text
from caseload.llm.shipping import broadcast_with_code
from caseload.llm.words import hash_ngrams, plain_characters, plain_words
from caseload.plans.scratch import materialize

_UNIT_TOKENIZERS = {"word": plain_words, "character": plain_characters}
_LEAKS_SCHEMA = "array<struct<item_id: long, distance: long>>"
_PREFILTER_BITS = 22


def flag_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    unit: str = "word",
    block_bytes: int = 32 << 20,
    column: str = "leaks",
) -> DataFrame:
    """Add an array ``column`` with the ``item_id`` and minimum ``distance`` of each leaked item.

    ``items`` has an integer ``item_id`` and a ``text``. Texts are compared as sequences of words
    or characters, depending on ``unit``, ignoring case, punctuation and whitespace. An item of n
    tokens counts as leaked if any passage is within ``floor(n * error_rate)`` edits of it.

    Items are broadcast in blocks of about ``block_bytes``, with one pass over the documents per
    block. An item without words matches nothing, a null or empty document has no leaks, and
    an item id with multiple texts is listed once. Each row is evaluated independently.
    """
    if not 0 <= error_rate < 1 or unit not in _UNIT_TOKENIZERS:
        raise ValueError(
            f"error_rate must lie in [0, 1) and unit be one of {list(_UNIT_TOKENIZERS)}"
        )
    items = items.select(F.col("item_id").cast("long"), sanitize_text()).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    num_blocks = math.ceil(total_bytes / block_bytes)
    flagged = docs.withColumn(column, F.array().cast(_LEAKS_SCHEMA))
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).toArrow()
        index = PieceIndex(block_items, error_rate, _UNIT_TOKENIZERS[unit])
        broadcast_index = broadcast_with_code(docs.sparkSession, index)
        flagged = flagged.withColumn(
            column, F.concat(column, _find_leaks(broadcast_index))
        )
        if block < num_blocks - 1:
            flagged = materialize(flagged)
            broadcast_index.destroy()
    unique_leaks = F.transform(F.array(F.array_sort(column)), _deduplicate_leaks)[0]
    return flagged.withColumn(column, unique_leaks)


def drop_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the documents with no leaked items. ``options`` are passed to ``flag_leaks``."""
    temp_col = temp_column_name()
    return (
        flag_leaks(docs, items, column=temp_col, **options)
        .filter(F.size(temp_col) == 0)
        .drop(temp_col)
    )


def expand_long_lines(items: DataFrame, min_words: int = 13) -> DataFrame:
    """Return the items plus each line of at least ``min_words`` words, under its item's id.

    Use this when lines have been removed from the corpus, so only part of an item may remain.
    """
    lines = items.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    word_count = F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+"))
    return items.select("item_id", "text").union(lines.filter(word_count >= min_words))


def min_substring_edit_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Each column of the distance matrix is encoded as two bit vectors marking its positive and
    negative vertical deltas. Python's arbitrary-precision integers allow any pattern length.
    """
    token_masks: dict[int, int] = {}
    for i, token in enumerate(pattern):
        token_masks[token] = token_masks.get(token, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for token in text:
        match = token_masks.get(token, 0) | vert_neg
        diag_zero = ((match & vert_pos) + vert_pos ^ vert_pos) | match
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance


class PieceIndex:
    """Index of the pieces in a block of benchmark items, sorted by hash."""

    def __init__(
        self,
        items: pa.Table,
        error_rate: float,
        tokenizer: Callable[[pa.Array], RaggedArray],
    ) -> None:
        self._to_symbols = tokenizer
        self._item_ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        batches = [
            tokenizer(texts[rows]) for rows in [slice(0, 0), *iter_batch_slices(texts)]
        ]
        lengths = np.concatenate([batch.lengths for batch in batches])
        self._items = RaggedArray.of_lengths(
            np.concatenate([batch.values for batch in batches]), lengths
        )
        self._budgets = np.minimum(
            (lengths * error_rate + 1e-9).astype(np.int64), lengths - 1
        )

        piece_counts = self._budgets + 1
        item = np.repeat(np.arange(len(lengths)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        start, end = (
            (piece_idx + step) * lengths[item] // piece_counts[item] for step in (0, 1)
        )
        self._widths = np.unique(end - start).tolist()
        hashes = np.zeros(len(item), np.uint64)
        for width in self._widths:
            width_mask = end - start == width
            offsets = self._items.bounds[item[width_mask]] + start[width_mask]
            hashes[width_mask] = hash_ngrams(self._items.values, width)[offsets]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._item = item[order]
        self._start = start[order]
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[hashes >> np.uint64(64 - _PREFILTER_BITS)] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the ``item_id`` and ``distance`` of the items found in each text."""
        docs = self._to_symbols(texts)
        min_distances: dict[tuple[int, int], int] = {}
        for item, alignments in self._hits(docs):
            pattern = self._items.row(item).tolist()
            for doc, start, end in self._stretches(docs, item, *alignments):
                upper_bound = min_distances.get((doc, item), self._budgets[item] + 1)
                if upper_bound:
                    distance = min_substring_edit_distance(
                        pattern, docs.values[start:end].tolist()
                    )
                    if distance < upper_bound:
                        min_distances[doc, item] = distance
        leaks = sorted((*pair, distance) for pair, distance in min_distances.items())
        doc, item, distance = np.array(leaks, np.int64).reshape(-1, 3).T
        field_arrays = [self._item_ids.take(item), pa.array(distance)]
        return pa.ListArray.from_arrays(
            np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32),
            pa.StructArray.from_arrays(field_arrays, ["item_id", "distance"]),
        )

    def _hits(self, docs: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """For each item, yield the documents matching a piece and the implied start offsets."""
        hits: dict[int, list[tuple[int, np.ndarray]]] = {}
        for width in self._widths:
            hashes = hash_ngrams(docs.values, width)
            offsets = np.flatnonzero(
                self._sieve[hashes >> np.uint64(64 - _PREFILTER_BITS)]
            )
            offsets = offsets[np.argsort(hashes[offsets])]
            unique_hashes, group_starts = np.unique(hashes[offsets], return_index=True)
            ngram_offsets = RaggedArray(offsets, np.append(group_starts, len(offsets)))
            low, high = (
                self._hashes.searchsorted(unique_hashes, side)
                for side in ("left", "right")
            )
            for ngram in np.flatnonzero(low < high):
                for piece in range(low[ngram], high[ngram]):
                    hits.setdefault(self._item[piece], []).append(
                        (piece, ngram_offsets.row(ngram))
                    )
        for item, piece_hits in hits.items():
            alignments = np.zeros((2, 0), np.int64)
            for piece, offsets in piece_hits:
                candidates = [
                    docs.bounds.searchsorted(offsets, "right") - 1,
                    offsets - self._start[piece],
                ]
                alignments = np.unique(np.hstack([alignments, candidates]), axis=1)
            yield item, alignments

    def _stretches(
        self, docs: RaggedArray, item: int, doc: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return the item's candidate ``(doc, start, end)`` spans, merging any that overlap."""
        max_edits = self._budgets[item]
        length = len(self._items.row(item))
        start = np.maximum(offsets - max_edits, docs.bounds[doc])
        end = np.minimum(offsets + length + max_edits, docs.bounds[doc + 1])
        is_new_span = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1]))
        return zip(
            doc[is_new_span].tolist(),
            start[is_new_span].tolist(),
            end[np.roll(is_new_span, -1)].tolist(),
        )


def _find_leaks(index: Broadcast) -> Column:
    @F.arrow_udf(_LEAKS_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.value.search(texts[rows]) for rows in iter_batch_slices(texts)]
        )

    return search(sanitize_text())


def _deduplicate_leaks(leaks: Column) -> Column:
    def is_first_occurrence(leak: Column, i: Column) -> Column:
        return (i == 0) | ~leak["item_id"].eqNullSafe(F.get(leaks, i - 1)["item_id"])

    return F.filter(leaks, is_first_occurrence)
