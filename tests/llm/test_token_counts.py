"""Test the whole-token BPE fast path against the tokenizers library."""

from __future__ import annotations

import os
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from caseload.llm import queries
from caseload.llm.byte_bpe import FastBpeEncoder, load_encoder, build_whole_token_lookup
from caseload.llm.token_counts import count_tokens
from tests.llm.support import (
    make_documents_df,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_folder


def test_token_ids_match_reference_on_edge_case_texts():
    rng = Random(1)
    fragments = [
        *"''stmd   \n\t\r1a!é\0\x1c\x85\xa0́漢\U0001f600",
        "re",
        "ve",
        "ll",
        "a" * 20,
    ]
    fragments += ["<|endoftext|>", "<|"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(5_000)]
    texts += [
        f"a{chr(codepoint)} {chr(codepoint)}1"
        for codepoint in range(0xE000, 0x32000, 97)
    ]
    token_ids = load_encoder().encode(pa.array(texts), end_id=7)
    for i, text in enumerate(texts):
        assert token_ids.row(i).tolist() == [*reference_token_ids(text), 7], repr(text)


def test_whole_token_lookup_excludes_tokens_unreachable_by_merges():
    vocab = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert {b"ab", b"abc"} & build_whole_token_lookup(tokenizer).keys() == {b"ab"}
    token_counts, whole_token_counts = FastBpeEncoder(tokenizer.to_str()).count(
        pa.array(["abc", "ab"])
    )
    assert (token_counts.tolist(), whole_token_counts.tolist()) == ([2, 1], [0, 1])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level BPE"):
        load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_tokens_for_edge_case_rows(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, "the cat"),
        (2, "the cat"),
        (3, random_text(Random(1), 50_000)),
    ]
    rows += [(4, "=" * 100_000, None, None)]
    result_df = count_tokens(with_conflicting_columns(make_documents_df(spark, rows)))
    expected = [(row[0], len(reference_token_ids(row[1])), "mine") for row in rows]
    assert_same_rows(result_df.select("doc_id", "n_tokens", "size"), expected)
    assert count_tokens(make_documents_df(spark, [])).collect() == []


def test_token_counts_on_sample_data(spark):
    sf_dir, expected = sample_folder("sf0.001"), []
    for doc in queries.read_table(spark, sf_dir, "documents").collect():
        num_tokens = len(reference_token_ids(doc.text))
        expected.append(
            (doc.doc_id, len((doc.text or "").encode()), num_tokens, num_tokens > 1024)
        )
    assert_same_rows(
        queries.token_counts(spark, sf_dir).drop("n_whole_tokens"), expected
    )
