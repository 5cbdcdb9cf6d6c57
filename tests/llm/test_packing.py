"""Test sequence packing with an exact round trip and a sequential deficit round-robin reference."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from caseload.llm import queries
from caseload.llm.packing import (
    DeficitRoundRobinSchedule,
    assemble_sequences,
    pack_documents,
)
from tests.llm.support import (
    make_documents_df,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, sample_folder


def make_corpus(count: int = 600) -> list[tuple]:
    rng = Random(4)
    sources = rng.choices(["books", "code", "web"], [1, 2, 5], k=count)
    return [
        (n, random_text(rng, rng.randrange(40)), "en", sources[n]) for n in range(count)
    ]


def token_sources_in_order(pieces: list) -> list[str]:
    """Assert that the pieces are contiguous and return each token's source in packed order."""
    sources, sequence_lengths = [], Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
        sources += [piece.source] * piece.length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert len(set(list(sequence_lengths.values())[:-1])) <= 1
    return sources


def test_packs_each_token_exactly_once_on_sample_data(spark):
    sf_dir = sample_folder("sf0.001")
    docs = queries.read_table(spark, sf_dir, "documents").collect()
    expected_tokens = {doc.doc_id: [*reference_token_ids(doc.text), 0] for doc in docs}
    pieces = queries.packed_pieces(spark, sf_dir).collect()
    packed_tokens = defaultdict(list)
    for piece in sorted(pieces):
        piece_tokens = expected_tokens[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_tokens, "<u4").tobytes())
        assert (
            piece.doc_tokens == len(expected_tokens[piece.doc_id])
            and piece.offset + piece.length <= 1024
        )
        packed_tokens[piece.doc_id] += piece_tokens
    assert packed_tokens == expected_tokens
    assert (
        max(piece.sequence_id for piece in pieces)
        == (len(token_sources_in_order(pieces)) - 1) // 1024
    )


def test_schedule_matches_sequential_deficit_round_robin(spark):
    rows, remaining = make_corpus(), Counter()
    for _, text, _, source in rows:
        remaining[source] += len(reference_token_ids(text)) + 1
    quanta = {
        source: Fraction(50 * remaining[source], remaining.total())
        for source in sorted(remaining)
    }
    deficits, expected = Counter(), []
    while remaining.total():
        for source, quantum in quanta.items():
            token_budget, deficits[source] = divmod(deficits[source] + quantum, 1)
            expected += [source] * min(token_budget, remaining[source])
            remaining[source] -= min(token_budget, remaining[source])

    docs_df = make_documents_df(spark, rows)
    pieces = pack_documents(docs_df, length=50).collect()
    assert token_sources_in_order(pieces) == expected
    assert_same_rows(
        pack_documents(docs_df.repartition(5), length=50), list(map(tuple, pieces))
    )


def test_windows_match_target_mixture_until_source_is_exhausted(spark):
    mixture = {"books": 0.45, "code": 0.35, "web": 0.2}
    pieces = pack_documents(
        make_documents_df(spark, make_corpus()), 32, mixture, window_sequences=4
    ).collect()
    token_sources = token_sources_in_order(pieces)
    exhausted_at = max(i for i, source in enumerate(token_sources) if source == "books")
    assert exhausted_at > 20 * 128 and all(
        piece.window_id == piece.sequence_id // 4 for piece in pieces
    )
    for end in range(128, exhausted_at - 128, 128):
        for source, share in mixture.items():
            assert token_sources[end - 128 : end].count(source) == pytest.approx(
                128 * share, abs=3
            )
            assert token_sources[:end].count(source) == pytest.approx(
                end * share, abs=3
            )
    assert token_sources[exhausted_at + 128 : exhausted_at + 1_408].count(
        "code"
    ) == pytest.approx(1_280 * 35 / 55, abs=4)


def test_schedule_skips_idle_rounds_for_skewed_queue_sizes():
    sizes = np.array([10, 30 * 10**12])
    queue_offsets, stream_offsets = DeficitRoundRobinSchedule(
        sizes, sizes / sizes.sum(), 1024
    ).turns(0, 0, 9)
    assert queue_offsets.tolist() == list(range(10))
    assert stream_offsets == pytest.approx(3e12 * np.arange(1, 11), abs=2048, rel=0)


def test_packs_and_assembles_edge_case_rows(spark):
    rows = [(1, None, None, None), (None, ""), (2, "twice"), (2, "twice")]
    rows += [
        (3, random_text(Random(1), 30_000)),
        *((n, "rare", "en", f"site {n}") for n in range(4, 14)),
    ]
    pieces_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), end_id=9, max_queues=2
    )
    expected = Counter(
        token for row in rows for token in [*reference_token_ids(row[1]), 9]
    )
    sequences = assemble_sequences(pieces_df, pad_id=60_000).collect()
    actual = Counter(
        np.frombuffer(b"".join(row.token_ids for row in sequences), "<u4").tolist()
    )
    assert actual == expected + Counter({60_000: -expected.total() % 1024})
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_power_of_two_length_sequence_is_not_padded(spark):
    sequences_df = assemble_sequences(
        pack_documents(make_documents_df(spark, [(1, "a b c")]))
    )
    assert collect_rows(sequences_df) == [
        (0, 4, np.array([*reference_token_ids("a b c"), 0], "<u4").tobytes())
    ]


def test_rejects_mixture_with_missing_source(spark):
    with pytest.raises(ValueError, match="positive share"):
        pack_documents(make_documents_df(spark, make_corpus(20)), mixture={"web": 1.0})
