"""Vectorised, case-insensitive tokenization of texts into arrays of 64-bit word hashes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseload.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Hash each whitespace-delimited token."""
    codes, offsets = _to_code_points(texts)
    return _hash_runs(codes, offsets, ~np.char.isspace(codes.view("<U1")))[0]


def plain_words(texts: pa.Array) -> RaggedArray:
    """Hash each run of alphanumeric characters, ignoring punctuation."""
    return hash_words_and_stems(texts, ())[0]


def hash_words_and_stems(
    texts: pa.Array, stem_lengths: Sequence[int]
) -> list[RaggedArray]:
    """Return the ``plain_words`` hashes, followed by word prefix hashes for each stem length."""
    codes, offsets = _to_code_points(texts)
    return _hash_runs(codes, offsets, np.char.isalnum(codes.view("<U1")), stem_lengths)


def plain_characters(texts: pa.Array) -> RaggedArray:
    """Hash each alphanumeric character, for scripts without word separators."""
    codes, offsets = _to_code_points(texts)
    indices = np.flatnonzero(np.char.isalnum(codes.view("<U1")))
    return RaggedArray(
        mix64(codes[indices].astype(np.uint64)), np.searchsorted(indices, offsets)
    )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every complete window of ``n`` consecutive words."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        hashes += word_hashes[offset : offset + count]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased, space-terminated texts and their start offsets."""
    lowered = pc.utf8_lower(texts).to_pylist()
    codes = np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le"), "<u4")
    return codes, np.cumsum([0, *(len(text) + 1 for text in lowered)])


def _hash_runs(
    codes: np.ndarray,
    offsets: np.ndarray,
    token_mask: np.ndarray,
    stem_lengths: Sequence[int] = (),
) -> list[RaggedArray]:
    """Compute a polynomial hash of each run in ``token_mask`` from a single prefix sum."""
    edges = np.flatnonzero(np.diff(token_mask, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    prefix_sum = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(
        np.full(len(codes), GOLDEN_RATIO_64).cumprod() * (codes + 1), out=prefix_sum[1:]
    )
    inv_powers = np.full(len(codes), _GOLDEN_RATIO_64_INVERSE).cumprod()[starts]
    base = prefix_sum[starts]
    bounds = np.searchsorted(starts, offsets)
    stops = [ends, *(np.minimum(ends, starts + length) for length in stem_lengths)]
    return [
        RaggedArray(mix64((prefix_sum[stop] - base) * inv_powers), bounds)
        for stop in stops
    ]
