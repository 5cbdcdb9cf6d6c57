"""Test pigeonhole matching against brute-force edit distance over all item-document pairs."""

from __future__ import annotations

from random import Random

import pytest

from caseload.llm.decontamination import (
    drop_leaks,
    flag_leaks,
    min_substring_edit_distance,
    expand_long_lines,
)
from caseload.plans.local import local_table
from tests.llm.support import (
    make_documents_df,
    edit_distance,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def make_benchmark_df(spark, rows):
    return local_table(spark, rows, "item_id BIGINT, text STRING")


def explode_leaks(flagged_docs):
    return flagged_docs.selectExpr("doc_id", "inline(leaks)")


def test_bit_parallel_edit_distance_matches_reference():
    rng = Random(1)
    for _ in range(300):
        pattern, text = (rng.choices(range(3), k=rng.randrange(90)) for _ in range(2))
        assert min_substring_edit_distance(pattern, text) == edit_distance(
            pattern, text, anywhere=True
        )


@pytest.mark.parametrize(("unit", "block_bytes"), [("word", 10**6), ("character", 200)])
def test_flags_exactly_the_items_within_max_edit_distance(spark, unit, block_bytes):
    rng, alphabet = Random(2), "abcd"
    items = [rng.choices(alphabet, k=rng.randint(3, 30)) for _ in range(12)]
    docs = [
        rng.choices(alphabet, k=rng.randrange(12))
        + apply_random_edits(rng, rng.choice(items), rng.randrange(12), alphabet)
        + rng.choices(alphabet, k=rng.randrange(12))
        for _ in range(120)
    ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (distance := edit_distance(item, doc, anywhere=True)) <= len(item) // 5
    ]
    tables = (
        make_documents_df(spark, enumerate(map(" ".join, docs))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    assert {distance for _, _, distance in expected} >= {0, 1, 2, 3}
    assert_same_rows(
        explode_leaks(flag_leaks(*tables, unit=unit, block_bytes=block_bytes)), expected
    )


def test_handles_edge_case_rows_and_reformatted_leaks(spark):
    item = random_text(Random(3), 20)
    first_half = item[: len(item) // 2]
    second_half = item[len(item) // 2 :]
    rows = [
        (1, item.upper().replace(" ", ",\n ")),
        (2, f"{random_text(Random(4), 300_000)} {item}"),
    ]
    rows += [
        (3, first_half),
        (4, second_half),
        (5, None, None, None),
        (6, ""),
        (None, item),
        (None, item),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    items = make_benchmark_df(
        spark, [(7, item), (7, item), (7, f"{item} more"), (8, None), (None, "?!")]
    )
    assert_same_rows(
        explode_leaks(flag_leaks(docs, items)), [(n, 7, 0) for n in (1, 2, None, None)]
    )
    clean_docs = drop_leaks(docs, items)
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id"), [(3,), (4,), (5,), (6,)])


def test_expanding_long_lines_detects_partial_leaks(spark):
    lines = [
        random_text(Random(seed), num_words)
        for seed, num_words in enumerate((15, 30, 5))
    ]
    docs = make_documents_df(spark, enumerate(lines[::2]))
    items = make_benchmark_df(spark, [(7, "\n".join(lines))])
    assert explode_leaks(flag_leaks(docs, items)).isEmpty()
    assert_same_rows(
        explode_leaks(flag_leaks(docs, expand_long_lines(items))), [(0, 7, 0)]
    )


def test_handles_empty_tables(spark):
    assert (
        flag_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert (
        drop_leaks(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
