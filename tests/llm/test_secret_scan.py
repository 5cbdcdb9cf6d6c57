"""Test secret scanning against a Python regex reference. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re
from random import Random

from caseload.llm import queries
from caseload.llm.secret_scan import (
    COMPLEMENTARY_KINDS,
    find_secrets,
    find_secrets_by_document,
)
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import assert_same_rows

ACCESS_ID = "AKIA" + "MADEUP0123456789"
OPAQUE = "madeUp4theTest" * 3
PARTS = {
    "endpoint": "host=db.example",
    "identifier": "user=nobody",
    "named_secret": "pwd=made-up",
    "opaque_secret": OPAQUE,
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_findings_and_digest_match_reference(spark, tmp_path):
    rng = Random(5)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "toKen",
        "=",
        " : ",
        "'",
        " ",
        "\n",
        "\U0001d538",
        "é",
    ]
    fragments += ["AKIA", "ABCDEFG", "0123abcd", "password=", ACCESS_ID]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)]
    texts += [
        None,
        "",
        "token=secret: abcdefghijklmnop",
        "x" * 300_000 + " 0123456789abcdef" * 9_000,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = queries.secret_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, _, _ in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == formatted_spans
        )


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"a token like {OPAQUE} alone": [],
        f"{ACCESS_ID}\n{OPAQUE}": ["access", "opaque_secret"],
        f"{ACCESS_ID}\n\n{OPAQUE}": ["access"],
        f"{ACCESS_ID}{' far' * 60} {OPAQUE}": ["access"],
        "host=db.example user=nobody": [],
        "[one]\nuser=nobody\n[two]\npwd=made-up\n": [],
        "10.0.0.7:5432 user=nobody pwd=made-up": [
            "endpoint",
            "identifier",
            "named_secret",
        ],
        f"client_id={OPAQUE}": [],
        "see postgres://nobody:made-up@db.example:5432/app": ["login_url"],
    }
    result = (
        find_secrets_by_document(make_documents_df(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [[finding.kind for finding in row.findings] for row in result] == list(
        cases.values()
    )


def test_binned_linking_matches_brute_force(spark):
    rng, text, parts = Random(2), "", []
    for kind in rng.choices(list(PARTS), k=400):
        text += rng.choice([" "] * 9 + ["\n\n"]) + " " * rng.randrange(60)
        parts.append(
            (kind, len(text), len(text) + len(PARTS[kind]), text.count("\n\n"))
        )
        text += PARTS[kind]
    expected = {
        (1, kind, start, end, False)
        for kind, start, end, scope in parts
        for other_kind, other_start, other_end, other_scope in parts
        if other_kind in COMPLEMENTARY_KINDS[kind] and scope == other_scope
        if max(other_start - end, start - other_end) <= 30
    }
    assert 50 < len(expected) < 350
    assert_same_rows(
        find_secrets(make_documents_df(spark, [(1, text)]), reach=30), list(expected)
    )


def test_reports_findings_per_row_with_duplicate_and_null_ids(spark):
    rows = [
        (1, ACCESS_ID),
        (1, ACCESS_ID),
        (1, "clean"),
        (None, ACCESS_ID),
        (None, None, None, None),
    ]
    result_df = find_secrets_by_document(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [(1, 1), (1, 1), (1, 0), (None, 1), (None, 0)]
    assert_same_rows(result_df.selectExpr("doc_id", "size(findings)"), expected)
    assert find_secrets_by_document(make_documents_df(spark, [])).collect() == []
