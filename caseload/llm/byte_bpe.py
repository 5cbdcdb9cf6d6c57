"""Byte-level BPE with a whole-token lookup fast path.

BPE never merges across pre-tokens, and most pre-tokens in real text are vocabulary entries. A
vocabulary match is not enough, though, because the merges may produce different tokens. Each entry
is therefore encoded once up front, and those that encode to themselves go into a lookup table. Only
pre-tokens missing from that table go through the tokenizer's merges.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from caseload.llm.arrays import RaggedArray

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Maximum pre-token length for vectorized merging. A longer one would stall the whole batch.
_MAX_VECTORIZED_BYTES = 32

_UNKNOWN, _LETTER, _DIGIT, _SYMBOL, _BLANK, _BORDER = range(6)
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
# End-of-text sentinel. UTF-8 never uses this byte; surrogateescape decodes it to this code point.
_END_BYTE, _END_CODE = b"\xff", 0xDCFF


def _bytes_to_unicode() -> dict[int, int]:
    """Map printable, non-space bytes to themselves and the rest to code points from 256 up."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + i for i, byte in enumerate(remapped)
    }


_BYTE_TO_UNICODE = _bytes_to_unicode()


@lru_cache(maxsize=4)
def load_encoder(path: str | None = None) -> FastBpeEncoder:
    """Load an encoder from a ``tokenizers`` file, or from the default one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return FastBpeEncoder(file.read_text(encoding="utf-8"))


def build_whole_token_lookup(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map each byte string that BPE merges into a single token to that token's ID."""
    unicode_to_byte = {character: byte for byte, character in _BYTE_TO_UNICODE.items()}
    return {
        entry.translate(unicode_to_byte).encode("latin-1"): token_id
        for entry, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if [token.id for token in tokenizer.model.tokenize(entry)] == [token_id]
    }


class FastBpeEncoder:
    """An encoder matching ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation.

    Its size scales with the vocabulary, so it is small enough to broadcast.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _validate_byte_bpe(config)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._merges = _VectorizedMerges(config["model"], self.dtype)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        special_ids = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        lookup = (
            build_whole_token_lookup(self._tokenizer) | special_ids | {_END_BYTE: 0}
        )
        self._whole = pa.array(list(lookup), pa.binary())
        ids = np.array(list(lookup.values()), self.dtype)
        self._whole_ids = RaggedArray(ids, np.arange(len(ids) + 1)).to_binary_array()
        longest_first = sorted(
            (token.content for token in added_tokens.values()), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._classes = np.zeros(0x110000, np.uint8)
        self._classes[_END_CODE] = _BORDER

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and the number of fast-path hits for each text."""
        distinct, pre_tokens = self._pre_tokenize(texts)
        ids, is_hit = self._ids_of(distinct)
        totals = (
            pre_tokens._replace(values=counts[pre_tokens.values])
            for counts in (ids.lengths, is_hit)
        )
        return tuple(total.sums().astype(np.int64) - 1 for total in totals)

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Encode each text as token IDs followed by ``end_id``."""
        distinct, pre_tokens = self._pre_tokenize(texts)
        ids = self._ids_of(distinct)[0].take(pre_tokens.values)
        bounds = ids.bounds[pre_tokens.bounds]
        ids.values[bounds[1:] - 1] = end_id
        return RaggedArray(ids.values, bounds)

    def _ids_of(self, pre_tokens: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each pre-token's token IDs and whether it was found in the whole-token lookup."""
        lookup_indices = pc.index_in(pre_tokens, self._whole)
        is_hit = lookup_indices.is_valid().to_numpy(zero_copy_only=False)
        is_long = pc.binary_length(pre_tokens).to_numpy() > _MAX_VECTORIZED_BYTES
        ids = self._whole_ids.take(lookup_indices)
        for length_mask, merge in (
            (~is_long, self._merges.apply),
            (is_long, self._merge_one_by_one),
        ):
            needs_merge = pa.array(length_mask & ~is_hit)
            ids = pc.replace_with_mask(
                ids, needs_merge, merge(pre_tokens.filter(needs_merge))
            )
        return RaggedArray.of_binary_array(ids, self.dtype), is_hit

    def _merge_one_by_one(self, pre_tokens: pa.Array) -> pa.Array:
        words = (
            pre_token.decode("latin-1").translate(_BYTE_TO_UNICODE)
            for pre_token in pre_tokens.to_pylist()
        )
        ids = (
            [token.id for token in self._tokenizer.model.tokenize(word)]
            for word in words
        )
        return pa.array(
            (np.array(row, self.dtype).tobytes() for row in ids), pa.binary()
        )

    def _pre_tokenize(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Return the distinct pre-tokens and each text's indices into them, sentinel included."""
        data = _END_BYTE.join([*texts.cast(pa.large_binary()).to_pylist(), b""])
        raw = np.frombuffer(data, np.uint8)
        char_offsets = np.flatnonzero(raw & 0xC0 != 0x80)
        starts = char_offsets[
            self._begins_pre_token(data.decode(errors="surrogateescape"))
        ]
        encoded = (
            RaggedArray(raw, np.append(starts, len(raw)))
            .to_binary_array()
            .dictionary_encode()
        )
        ends = np.flatnonzero(raw[starts] == _END_BYTE[0]) + 1
        return encoded.dictionary, RaggedArray(
            encoded.indices.to_numpy(), np.append(0, ends)
        )

    def _begins_pre_token(self, text: str) -> np.ndarray:
        """Return a mask of pre-token starts, using a vectorized form of the ByteLevel regex."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        classes = self._classify(codes)
        special_spans = [match.span() for match in self._special.finditer(text)]
        for start, end in special_spans:
            classes[start:end] = _BORDER
        is_visible = classes < _BLANK
        is_start = codes == _END_CODE
        is_start[[0, *(start for start, _ in special_spans)]] = True
        # Split where the character class changes, but attach a space to the visible run after it.
        is_start[1:] |= (classes[1:] != classes[:-1]) & ~(
            is_visible[1:] & (codes[:-1] == ord(" "))
        )
        # The last whitespace character before a visible one starts a new pre-token.
        is_start[:-1] |= (classes[:-1] == _BLANK) & is_visible[1:]
        apostrophes = np.flatnonzero(is_start & is_visible & (codes == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (codes[matches + offset] == ord(letter))
                    & is_visible[matches + offset]
                ]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def _classify(self, codes: np.ndarray) -> np.ndarray:
        """Classify characters by probing the tokenizer, so results match its Unicode version."""
        classes = self._classes.take(codes)
        if classes.all():
            return classes
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        probes = {"a": _LETTER, "1": _DIGIT, "!": _SYMBOL}
        for code in np.unique(codes[classes == _UNKNOWN]).tolist():
            matches = (
                char_class
                for probe, char_class in probes.items()
                if len(split(probe + chr(code))) == 1
            )
            self._classes[code] = next(matches, _BLANK)
        return self._classes.take(codes)


class _VectorizedMerges:
    """Applies BPE merges to a batch of pre-tokens, one merge per pre-token per iteration."""

    _NEVER = np.iinfo(np.int64).max

    def __init__(self, model: dict, dtype: np.dtype) -> None:
        vocabulary = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._bytes = np.array(
            [vocabulary[chr(_BYTE_TO_UNICODE[byte])] for byte in range(256)], dtype
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs]
        )
        self._results = np.array(
            [vocabulary[left + right] for left, right in pairs], dtype
        )

    def apply(self, pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's IDs. Tokens form a doubly linked list indexed by start byte."""
        rows = RaggedArray.of_binary_array(pre_tokens, np.uint8)
        ids = self._bytes[rows.values]
        positions = np.arange(len(rows.values))
        prev_pos = positions - 1
        next_pos = positions + 1
        is_active = np.ones(len(ids), bool)
        prev_pos[rows.bounds[:-1]] = next_pos[rows.bounds[1:] - 1] = -1

        def get_merge_priority(pos: np.ndarray) -> np.ndarray:
            rank = self._pairs.get_indexer(
                ids[pos].astype(np.int64) << 32 | ids[next_pos[pos]]
            )
            return np.where(
                (rank < 0) | (next_pos[pos] < 0), self._NEVER, rank << 32 | pos
            )

        priorities = get_merge_priority(positions)
        while (priorities < self._NEVER).any():
            best_merges = np.minimum.reduceat(priorities, rows.bounds[:-1])
            rank, left = np.divmod(best_merges[best_merges < self._NEVER], 1 << 32)
            right = next_pos[left]
            ids[left], next_pos[left] = self._results[rank], next_pos[right]
            is_active[right], priorities[right] = False, self._NEVER
            left_with_next = left[next_pos[left] >= 0]
            prev_pos[next_pos[left_with_next]] = left_with_next
            changed = np.concatenate([left, prev_pos[left[prev_pos[left] >= 0]]])
            priorities[changed] = get_merge_priority(changed)
        active_pos = np.flatnonzero(is_active)
        return RaggedArray(
            ids[active_pos], np.searchsorted(active_pos, rows.bounds)
        ).to_binary_array()


def _validate_byte_bpe(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or model.get("dropout")
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "the whole-token shortcut needs a plain byte-level BPE tokenizer"
        )
