"""Pack documents into training sequences with a controlled mixture of sources.

Each source is a token queue holding its documents in a deterministic shuffled order. The queues
are scheduled by deficit round-robin: in every round, a queue is credited with its share of a
window, emits as many whole tokens as its credit allows, and carries over the rest as its deficit.
The resulting token stream is split into sequences, so only the final sequence can be partial.

The number of tokens a queue has emitted after r rounds is the floor of its cumulative credit. Any
task can therefore resume the global schedule at any round with the correct deficits, and no queue
has to be processed by a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.llm.arrays import RaggedArray, concat_ranges, iter_batch_slices
from caseload.llm.byte_bpe import FastBpeEncoder, load_encoder
from caseload.llm.documents import sanitize_text
from caseload.llm.shipping import broadcast_with_code
from caseload.llm.token_counts import ENCODE_BATCH_BYTES
from caseload.plans.scratch import materialize

# Queue positions are computed in parallel over ranges of about this many documents.
_DOCUMENTS_PER_RANGE = 64
_PIECE_COLUMNS = ("start", "length", "doc_tokens", "window_id", "sequence_id", "offset")


class DeficitRoundRobinSchedule(NamedTuple):
    """Deficit round-robin over queues of ``sizes`` tokens, crediting ``window`` tokens per round.

    Credit is proportional to ``weights``. An exhausted queue's share is redistributed to the rest.
    """

    sizes: np.ndarray
    weights: np.ndarray
    window: int

    def turns(self, queue: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Find the turns in which a queue emits its tokens ``first`` through ``last``.

        Returns each turn's start offset in the queue and in the output token stream.
        """
        virtual_times, total_credits = self._dry_points()
        # Tokens one quantum apart fall in adjacent rounds. Idle rounds are skipped.
        quantum = max(int(self.window * self.weights[queue] / self.weights.sum()), 1)
        token_counts = np.append(np.arange(first, last, quantum), last) + 1
        estimated_rounds = (
            np.interp(token_counts / self.weights[queue], virtual_times, total_credits)
            // self.window
        )
        rounds = np.unique(np.maximum(estimated_rounds[:, None] + (-1, 0, 1), 0))
        start_times, end_times = (
            np.interp(
                (rounds + step) * self.window,
                total_credits,
                virtual_times,
                right=np.inf,
            )
            for step in (0, 1)
        )
        stream_offsets = sum(
            self._given(other, end_times if other < queue else start_times)
            for other in range(len(self.sizes))
        )
        start = self._given(queue, start_times)
        end = self._given(queue, end_times)
        overlaps_range = (end > np.maximum(start, first)) & (start <= last)
        return start[overlaps_range], stream_offsets[overlaps_range]

    def _given(self, queue: int, virtual_time: np.ndarray) -> np.ndarray:
        """Count the tokens a queue has emitted by ``virtual_time`` (credit per unit of weight)."""
        credit = virtual_time * self.weights[queue] * (1 + 4 * np.finfo(float).eps)
        return np.minimum(credit, self.sizes[queue]).astype(np.int64)

    def _dry_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the virtual times at which queues are exhausted, and the total credit at each."""
        virtual_times = np.unique(np.append(self.sizes / self.weights, 0))
        return virtual_times, np.minimum(
            virtual_times[:, None] * self.weights, self.sizes
        ).sum(axis=1)


def pack_documents(
    docs: DataFrame,
    length: int = 1024,
    mixture: Mapping[str, float] | None = None,
    temperature: float = 1.0,
    window_sequences: int = 1,
    max_queues: int = 64,
    end_id: int = 0,
    seed: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split documents into pieces and assign them to sequences of ``length`` tokens.

    Every window of ``window_sequences`` sequences matches the target source proportions, up to
    rounding, until a source is exhausted. A larger window, such as one training batch, splits
    documents less often. ``mixture`` sets the proportions of named sources. The others share the
    remainder in proportion to ``tokens ** (1 / temperature)``. The named sources and the
    ``max_queues`` largest each get their own queue; all others, including null, share one.

    Each piece has ``doc_id``, ``source``, its ``start`` in the document, its ``length``, the
    document's ``doc_tokens``, its ``window_id``, ``sequence_id`` and ``offset``, and ``token_ids``
    as little-endian 32-bit integers. ``end_id`` is appended to every document, so a null or empty
    text yields only that id. Duplicate rows are packed separately. No token is dropped or
    duplicated, and the result does not depend on the partitioning.
    """
    if min(length, window_sequences) < 1 or temperature <= 0:
        raise ValueError("length, window_sequences and temperature must be positive")
    encoder = load_encoder(tokenizer_path)
    encoded = materialize(_tokenize_documents(docs, encoder, end_id, seed))
    queues = _build_queues(encoded, mixture or {}, temperature, max_queues)
    schedule = DeficitRoundRobinSchedule(
        queues.sizes, queues.weights, length * window_sequences
    )
    queued = _with_queue_positions(
        encoded.withColumn("queue", queues.of("source")), queues.counts
    )
    dtype = encoder.dtype

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["ids"]):
                yield _split_into_pieces(batch[row_slice], dtype, schedule, length)

    numeric_fields = ", ".join(f"{name} long" for name in _PIECE_COLUMNS)
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return queued.mapInArrow(
        split_batches,
        f"doc_id {id_type}, source string, {numeric_fields}, token_ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, unpadded ``n_tokens`` and padded ``token_ids``.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    ordered_pieces = F.expr(
        "array_sort(collect_list(struct(offset, token_ids))).token_ids"
    )
    padded_byte_length = (
        F.expr(f"if(bit_count(n_tokens) = 1, n_tokens, {length:d})").cast("int") * 4
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.aggregate(
                ordered_pieces, F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
        )
        .withColumn(
            "token_ids",
            F.rpad(
                "token_ids", padded_byte_length, F.lit(pad_id.to_bytes(4, "little"))
            ),
        )
    )


class _SourceQueues(NamedTuple):
    """Queues in scheduling order. Sources without a dedicated queue share the one named None."""

    names: list[str | None]
    counts: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray

    def of(self, source_col: str) -> Column:
        names = F.lit(self.names).cast("array<string>")
        queue_index = F.nullifzero(F.array_position(names, F.col(source_col))) - 1
        return F.coalesce(queue_index, F.lit(len(self.names) - 1)).cast("int")


def _tokenize_documents(
    docs: DataFrame, encoder: FastBpeEncoder, end_id: int, seed: int
) -> DataFrame:
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], ENCODE_BATCH_BYTES):
                token_ids = broadcast_encoder.value.encode(
                    batch["text"][row_slice], end_id
                )
                with_size = (
                    batch[row_slice]
                    .drop_columns("text")
                    .append_column("size", token_ids.lengths)
                )
                yield with_size.append_column("ids", token_ids.to_binary_array())

    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "source", "text"), 1
    )
    prepared = docs.select(
        "doc_id",
        F.col("source").cast("string"),
        sort_key.alias("ticket"),
        sanitize_text(),
    )
    return prepared.mapInArrow(
        encode_batches,
        prepared.drop("text").schema.add("size", "long").add("ids", "binary"),
    )


def _build_queues(
    encoded: DataFrame,
    mixture: Mapping[str, float],
    temperature: float,
    max_queues: int,
) -> _SourceQueues:
    source_stats = encoded.groupBy("source").agg(
        F.expr("count(*) AS n"), F.expr("sum(size) AS tokens")
    )
    top_sources = (
        source_stats.dropna()
        .orderBy(F.desc("tokens"), "source")
        .limit(max_queues)
        .collect()
    )
    has_queue = F.col("source").isin([*mixture, *(row.source for row in top_sources)])
    totals = (
        source_stats.groupBy(F.when(has_queue, F.col("source")))
        .sum("n", "tokens")
        .collect()
    )
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [row[0] for row in totals]
    doc_counts, token_counts = (
        np.array([row[i] for row in totals], np.int64) for i in (1, 2)
    )
    weights = np.array([mixture.get(name, np.nan) for name in names], float)
    needs_weight = np.isnan(weights)
    scaled_counts = token_counts[needs_weight] ** (1 / temperature)
    weights[needs_weight] = (
        (1 - math.fsum(mixture.values())) * scaled_counts / scaled_counts.sum()
    )
    if not (weights > 0).all():
        raise ValueError("the mixture must leave every source a positive share")
    return _SourceQueues(names, doc_counts, token_counts, weights)


def _with_queue_positions(encoded: DataFrame, doc_counts: np.ndarray) -> DataFrame:
    """Add ``position``, each document's token offset within its queue.

    The ``ticket`` sort key is uniform, so equal-width ranges partition each queue evenly. The
    prefix sum within a range is added to the prefix sum across ranges; neither window is larger
    than about the square root of the queue length.
    """
    range_counts = np.maximum(
        np.minimum(doc_counts // _DOCUMENTS_PER_RANGE, 8 * np.sqrt(doc_counts)), 1
    )
    widths = F.lit([((1 << 63) - 1) // int(n) for n in range_counts]).cast(
        "array<long>"
    )
    with_ranges = encoded.withColumn("width", widths[F.col("queue")])
    with_ranges = with_ranges.withColumn("stretch", F.expr("ticket div width"))

    def count_preceding_tokens(*partition_cols: str, order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    range_offsets = (
        with_ranges.groupBy("queue", "stretch")
        .agg(F.sum("size").alias("size"))
        .select(
            "queue",
            "stretch",
            count_preceding_tokens("queue", order_col="stretch").alias("base"),
        )
    )
    position = F.col("base") + count_preceding_tokens(
        "queue", "stretch", order_col="ticket"
    )
    return with_ranges.join(range_offsets, ["queue", "stretch"]).select(
        "doc_id", "source", "queue", position.alias("position"), "ids"
    )


def _split_into_pieces(
    docs: pa.RecordBatch,
    dtype: np.dtype,
    schedule: DeficitRoundRobinSchedule,
    length: int,
) -> pa.RecordBatch:
    """Split the batch's tokens at every document, turn and sequence boundary."""
    token_ids = RaggedArray.of_binary_array(docs["ids"], dtype)
    turn_starts, turn_stream_offsets = _locate_turns(docs, token_ids.bounds, schedule)
    turn_lengths = np.diff(turn_starts, append=len(token_ids.values))
    first_boundary = -(-turn_stream_offsets // length)
    boundary_counts = (
        -(-(turn_stream_offsets + turn_lengths) // length) - first_boundary
    )
    sequence_starts = concat_ranges(first_boundary, boundary_counts) * length
    sequence_starts += np.repeat(turn_starts - turn_stream_offsets, boundary_counts)

    split_points = np.unique(
        np.concatenate([token_ids.bounds, turn_starts, sequence_starts])
    )
    starts = split_points[:-1]
    doc_indices = np.searchsorted(token_ids.bounds, starts, "right") - 1
    turn_indices = np.searchsorted(turn_starts, starts, "right") - 1
    stream_offsets = (
        turn_stream_offsets[turn_indices] + starts - turn_starts[turn_indices]
    )
    numeric_columns = (
        starts - token_ids.bounds[doc_indices],
        np.diff(split_points),
        token_ids.lengths[doc_indices],
        stream_offsets // schedule.window,
        stream_offsets // length,
        stream_offsets % length,
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "source": docs["source"].take(doc_indices),
            **dict(zip(_PIECE_COLUMNS, numeric_columns)),
            "token_ids": RaggedArray(
                token_ids.values.astype("<u4"), split_points
            ).to_binary_array(),
        }
    )


def _locate_turns(
    docs: pa.RecordBatch, bounds: np.ndarray, schedule: DeficitRoundRobinSchedule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each turn's start offset in the batch's tokens and in the output token stream."""
    queues = docs["queue"].to_numpy()
    shifts = docs["position"].to_numpy() - bounds[:-1]
    run_boundaries = np.flatnonzero((np.diff(queues) != 0) | (np.diff(shifts) != 0)) + 1
    batch_offsets, stream_offsets = [], []
    for run_start, run_end in zip([0, *run_boundaries], [*run_boundaries, len(queues)]):
        low, high = bounds[[run_start, run_end]] + shifts[run_start]
        queue_starts, stream_starts = schedule.turns(queues[run_start], low, high - 1)
        clipped_starts = np.maximum(queue_starts, low)
        batch_offsets.append(clipped_starts - shifts[run_start])
        stream_offsets.append(stream_starts + clipped_starts - queue_starts)
    return np.concatenate(batch_offsets), np.concatenate(stream_offsets)
