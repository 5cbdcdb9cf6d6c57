"""Finding credentials in text, including those that only show as several parts together.

*Base* findings are reported wherever they stand. *Weak* parts, such as a user name, a host or a
short password, are too common to report alone. They count only where a complementary part lies
nearby in the same scope, which is a paragraph or a ``[section]`` of a configuration file.

Everything here is DataFrame code. Texts are scanned where they lie; only positions are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.llm.documents import document_key
from caseload.plans.scratch import materialize

_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_MIN_ASSIGNED_CHARS = 12

# The base kinds, in the order that breaks ties between spans with the same start.
BASE_PATTERNS = {
    "assign": rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]++)",
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"[0-9a-f]{16,}+",
}
# The parts of a credential. They are found in one scan, so that no text plays two parts.
PART_PATTERNS = {
    "login_url": r"\b[a-z][a-z0-9+]{1,20}://[^\s:/@]{1,128}+:[^\s/@]{1,256}+@[\w.-]++(?::\d++)?",
    "endpoint": (
        r"\b[a-z][a-z0-9+]{1,20}://[\w.-]++(?::\d++)?"
        r"|\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b(?::\d++)?"
        rf"|(?i:host|hostname|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]{{3,}}+"
    ),
    "identifier": (
        r"A[KS]IA[A-Z0-9]{14,}+"
        r"|(?i:user|username|login|account_?(?:name|sid|id)|(?:client|app|key|tenant)_?id)"
        rf"{_ASSIGNMENT_PATTERN}[\w.@-]{{3,}}+"
    ),
    "named_secret": (
        r"(?i:password|passwd|passphrase|pwd|secret|token|(?:api|access|account|secret)_?key)"
        rf"""{_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}+"""
    ),
    "opaque_secret": (
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{24})(?=[A-Za-z+/]*+\d)(?=[\d+/]*+[A-Za-z])"
        r"[A-Za-z0-9+/]++={0,2}"
    ),
}
# The parts that make each part worth reporting. An address with a login in it is complete.
COMPLEMENTARY_KINDS = {
    "login_url": ("login_url",),
    "endpoint": ("named_secret",),
    "identifier": ("named_secret", "opaque_secret"),
    "named_secret": ("identifier", "endpoint"),
    "opaque_secret": ("identifier",),
}
_SCOPE_BREAK_PATTERN = r"\n[ \t\r]*+(?=\n|\[[^\]\n]{1,80}+\][ \t\r]*+\n)"
# True wherever a part or a break can begin. It spares most places the trial of every pattern.
_PREFILTER_LOOKAHEAD = r"""(?=[\w+/]{1,23}+(?:[\w+/]|["']?\x20*+[:=])|[\dA\n])"""
_COMBINED_PART_PATTERN = "|".join([*PART_PATTERNS.values(), _SCOPE_BREAK_PATTERN])
_SCAN_PATTERNS = {
    **BASE_PATTERNS,
    "part": f"{_PREFILTER_LOOKAHEAD}(?:{_COMBINED_PART_PATTERN})",
}


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """One row per finding: ``doc_id``, ``kind``, ``start``, ``end`` and whether it ``is_base``.

    Positions count code points from 0, the end excluded, and cover the whole match, an assigned
    name included. Parts complement each other if at most ``reach`` characters lie between them. A
    part whose span a base finding already has is not repeated. Null and empty texts have no
    findings, and rows equal in id and text are reported once.
    """
    return _scan_documents(docs, reach).selectExpr(
        "doc.id AS doc_id", "kind", "start", "end", "is_base"
    )


def find_secrets_by_document(docs: DataFrame, reach: int = 200) -> DataFrame:
    """For every input row, ``doc_id`` and the array of its ``findings``, by start and then kind."""
    kinds = F.array(*map(F.lit, [*BASE_PATTERNS, *PART_PATTERNS]))
    ranked = _scan_documents(docs, reach).withColumn(
        "rank", F.array_position(kinds, F.col("kind"))
    )
    ordered = F.expr(
        "array_sort(collect_list(struct(start, rank, end, kind, is_base)))"
    )
    findings = F.transform(ordered, lambda finding: finding.dropFields("rank")).alias(
        "findings"
    )
    return (
        docs.select(document_key())
        .join(ranked.groupBy("doc").agg(findings), "doc", "left")
        .selectExpr("doc.id AS doc_id", "coalesce(findings, array()) AS findings")
    )


def _scan_documents(docs: DataFrame, reach: int) -> DataFrame:
    if reach < 1:
        raise ValueError("reach must be at least 1")
    spans = materialize(_extract_spans(docs))
    base = spans.filter("scan != 'part'").select("doc", "kind", "start", "end")
    linked = _filter_paired_parts(spans.filter("scan = 'part'"), reach)
    added = linked.join(base, ["doc", "start", "end"], "left_anti")
    return base.withColumn("is_base", F.lit(True)).unionByName(
        added.withColumn("is_base", F.lit(False))
    )


def _extract_spans(docs: DataFrame) -> DataFrame:
    """Every match with its position and scope.

    SQL has no function for the positions of all matches, so they are running totals over the
    lengths of the matches and of the gaps between them.
    """
    found = F.concat(
        *(_extract_matches(scan, pattern) for scan, pattern in _SCAN_PATTERNS.items())
    )
    so_far = Window.partitionBy("doc", "scan").orderBy("ordinal")
    return (
        docs.select(document_key(), "text")
        .select("doc", F.inline(found))
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .withColumn("scope", F.count_if(F.isnull("kind")).over(so_far))
        .filter("kind IS NOT NULL")
        .selectExpr("doc", "scan", "scope", "kind", "end - size AS start", "end")
    )


def _extract_matches(scan: str, pattern: str) -> Column:
    """The leftmost non-overlapping matches. Failed ones and scope breaks have no kind."""

    def describe(pair: Column, ordinal: Column) -> Column:
        return F.struct(
            F.lit(scan).alias("scan"),
            ordinal.alias("ordinal"),
            _classify_match(scan, pair["match"]).alias("kind"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("size"),
        )

    def with_gaps(matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
        pairs = F.arrays_zip(matches, gaps).cast(
            "array<struct<match: string, gap: string>>"
        )
        return F.when(F.size(matches) > 0, F.transform(pairs, describe)).otherwise(
            F.array()
        )

    matches = F.regexp_extract_all("text", F.lit(pattern), 0)
    return F.transform(F.array(matches), with_gaps)[0]


def _classify_match(scan: str, match: Column) -> Column:
    if scan == "assign":
        value = F.regexp_extract(match, BASE_PATTERNS[scan], 2)
        return F.when(F.length(value) >= _MIN_ASSIGNED_CHARS, scan)
    if scan == "part":
        tests = PART_PATTERNS.items()
        return F.coalesce(
            *(F.when(match.rlike(f"^(?:{test})"), kind) for kind, test in tests)
        )
    return F.lit(scan)


def _filter_paired_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The parts with a complement within reach: an interval join over bins of ``reach`` characters.

    A bin is narrower than the interval around a part, so the first start and last end of each kind
    in it tell exactly whether any of them meets that interval. Parts are never paired one by one.
    """

    def bins(margin: int) -> Column:
        first = f"greatest(start - {margin}, 0) div {reach}"
        last = f"(end + {margin}) div {reach}"
        return F.expr(f"explode(sequence({first}, {last}))")

    present = (
        parts.withColumn("bin", bins(0))
        .groupBy("doc", "scope", "bin", F.col("kind").alias("wanted"))
        .agg(F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    )
    complements = F.create_map(
        *(
            F.lit(entry)
            for kind, others in COMPLEMENTARY_KINDS.items()
            for entry in (kind, list(others))
        )
    )
    return (
        parts.withColumn("wanted", F.explode(complements[F.col("kind")]))
        .withColumn("bin", bins(reach))
        .join(present, ["doc", "scope", "bin", "wanted"])
        .filter(f"first_start <= end + {reach} AND last_end >= start - {reach}")
        .select("doc", "kind", "start", "end")
        .distinct()
    )
