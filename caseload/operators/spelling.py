"""Detect and correct inconsistent spellings that would fragment cohorts and categories."""

from __future__ import annotations

import math
import unicodedata
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.operators.demographics import category_counts
from caseload.plans.concurrency import run_concurrently, repartition_across_cores
from caseload.plans.grouping import count_by
from caseload.plans.scratch import materialize

MAX_DISTANCE = 2
CATEGORICAL_COLUMNS = (
    "gender",
    "disease",
    "subgroup_id",
    "region",
    "income_level",
    "smoking_status",
    "country",
)
ABBREVIATED_COLUMNS = ("gender", "income_level", "smoking_status")

# Names with more than roughly this many deletion variants use Pass-Join segment keys instead.
_MAX_VARIANTS = 3_000


def match_disease_names(
    patients: DataFrame, disease_groups: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Fuzzy-match disease names missing from ``disease_groups`` to the nearest reference name.

    Names are lowercased, trimmed and compared by Levenshtein distance over code points. Ties are
    broken lexicographically. ``suggestion`` and ``distance`` are null if there is no match within
    ``max_distance``.

    To avoid a cross join, each name gets blocking keys such that any two names within the distance
    share a key. Distances are computed only for candidate pairs from an equi-join on those keys.
    """
    return _match_nearest_names(
        count_by(patients, "disease"), disease_groups, max_distance
    )


def spelling_corrections(
    patients: DataFrame, disease_groups: DataFrame, min_ratio: int = 10
) -> DataFrame:
    """Map ``written`` to ``corrected`` values in ``CATEGORICAL_COLUMNS``, with patient counts.

    The rules apply in order:

    1. Values that differ only in case, surrounding whitespace or Unicode form map to their most
       frequent spelling.
    2. A single letter in one of the ``ABBREVIATED_COLUMNS`` expands to the value that starts with
       it, provided there is exactly one.
    3. A disease missing from ``disease_groups`` is treated as a typo of the most frequent disease
       within ``MAX_DISTANCE`` edits (and at most one edit per three characters). The target must
       have at least ``min_ratio`` times as many patients, because a frequent near match is
       probably a distinct disease.
    """
    value_counts = materialize(
        category_counts(patients, CATEGORICAL_COLUMNS)
        .dropna()
        .toDF("column_name", "written", "patient_count")
        .withColumn("key", _normalize_text("written"))
    )
    canonical_values = materialize(
        value_counts.groupBy("column_name", "key").agg(
            F.expr(
                "min_by(written, struct(-patient_count, length(written), written)) AS usual"
            ),
            F.expr("sum(patient_count) AS patients"),
        )
    )
    key_mapping = _abbreviation_corrections(canonical_values).union(
        _typo_corrections(canonical_values, disease_groups, min_ratio)
    )
    return (
        value_counts.join(key_mapping, ["column_name", "key"], "left")
        .withColumn("key", F.coalesce("meant", "key"))
        .join(canonical_values, ["column_name", "key"])
        .selectExpr("column_name", "written", "usual AS corrected", "patient_count")
        .filter("written != corrected")
    )


def standardize_patients(patients: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply ``corrections``, the possibly edited output of :func:`spelling_corrections`.

    Duplicate corrections and those containing nulls are ignored. Raises ``ValueError`` if a value
    has conflicting corrections.
    """
    valid_corrections = corrections.select(
        "column_name", "written", "corrected"
    ).dropna()
    corrections = materialize(valid_corrections.distinct())
    conflict = (
        count_by(corrections, "column_name", "written", name="n")
        .filter("n > 1")
        .first()
    )
    if conflict:
        raise ValueError(
            f"{conflict.column_name} {conflict.written!r} has several corrections"
        )

    # Use one lookup table per column so that a large one does not prevent broadcasting the others.
    def build_lookup(column: str) -> DataFrame:
        column_corrections = corrections.filter(f"column_name = '{column}'")
        return materialize(column_corrections.select("written", "corrected"))

    lookups = run_concurrently(
        patients.sparkSession,
        *(partial(build_lookup, name) for name in CATEGORICAL_COLUMNS),
    )
    for column, lookup in zip(CATEGORICAL_COLUMNS, lookups):
        patients = (
            patients.join(lookup, F.expr(f"{column} = written"), "left")
            .withColumn(column, F.coalesce("corrected", column))
            .drop("written", "corrected")
        )
    return patients


def _normalize_text(column: str) -> Column:
    """Trim, case-fold and NFC-normalize a column. Uses a UDF because SQL has no equivalent."""

    @F.udf("string", useArrow=False)
    def normalize(value: str | None) -> str | None:
        return value and unicodedata.normalize("NFC", value.strip().casefold())

    return normalize(column)


def _abbreviation_corrections(canonical_values: DataFrame) -> DataFrame:
    full_words = canonical_values.filter(
        F.col("column_name").isin(*ABBREVIATED_COLUMNS) & F.col("key").rlike(r"^\p{L}.")
    )
    return (
        full_words.groupBy("column_name", F.expr("left(key, 1) AS initial"))
        .agg(F.expr("if(count(*) = 1, min(key), NULL) AS meant"))
        .toDF("column_name", "key", "meant")
    )


def _typo_corrections(
    canonical_values: DataFrame, disease_groups: DataFrame, min_ratio: int
) -> DataFrame:
    """Map normalized disease typos to corrections, excluding targets that are themselves typos."""
    names = canonical_values.filter("column_name = 'disease'").selectExpr(
        "key AS disease", "patients"
    )
    reference_names = (
        disease_groups.select("disease")
        .distinct()
        .select(_normalize_text("disease").alias("disease"))
    )
    unmatched = materialize(names.join(reference_names, "disease", "left_anti"))
    target_keys = _keys(
        names.filter(f"patients >= {min_ratio:d}"), MAX_DISTANCE, slack=0
    )
    candidate_pairs = materialize(
        _keys(unmatched, MAX_DISTANCE, slack=MAX_DISTANCE)
        .join(target_keys.toDF("meant", "known", "key"), "key")
        .select("disease", "meant")
        .distinct()
        .filter(
            f"levenshtein(disease, meant, {MAX_DISTANCE}) BETWEEN 1 AND length(disease) / 3"
        )
        .join(names, "disease")
        .join(names.toDF("meant", "meant_patients"), "meant")
        .filter(f"meant_patients >= {min_ratio:d} * patients")
    )
    return (
        candidate_pairs.join(
            candidate_pairs.selectExpr("disease AS meant"), "meant", "left_anti"
        )
        .groupBy(F.lit("disease").alias("column_name"), "disease")
        .agg(F.expr("min_by(meant, struct(-meant_patients, meant))"))
    )


def _match_nearest_names(
    counts: DataFrame, disease_groups: DataFrame, max_distance: int
) -> DataFrame:
    if max_distance < 0:
        raise ValueError(f"max_distance must be at least 0, got {max_distance}")
    reference_names = disease_groups.select("disease").dropna().distinct()
    unmatched, reference_keys = run_concurrently(
        counts.sparkSession,
        lambda: materialize(
            counts.dropna().join(reference_names, "disease", "left_anti")
        ),
        lambda: materialize(_keys(reference_names, max_distance, slack=0)),
    )
    best_matches = (
        _keys(unmatched, max_distance, slack=max_distance)
        .join(reference_keys.toDF("suggestion", "known", "key"), "key")
        .selectExpr(
            "*", f"nullif(levenshtein(text, known, {max_distance:d}), -1) AS distance"
        )
        .groupBy("disease")
        .agg(
            F.expr(
                "min(struct(distance, suggestion)) FILTER (WHERE distance >= 0) AS nearest"
            )
        )
    )
    return unmatched.join(best_matches, "disease", "left").select(
        "disease", "patient_count", "nearest.suggestion", "nearest.distance"
    )


def _keys(names: DataFrame, max_distance: int, slack: int) -> DataFrame:
    """Return one row per blocking ``key`` of each ``disease``, with its normalized ``text``.

    The reference name's length determines whether a pair shares a deletion key or a Pass-Join key.
    A query name may differ from it in length by up to ``slack``, so names near the length threshold
    get both key types.
    """
    length_threshold = max(
        length
        for length in range(200)
        if math.comb(length, max_distance) <= _MAX_VARIANTS
    )
    texts = repartition_across_cores(names, "disease").selectExpr(
        "disease", "lower(trim(disease)) AS text"
    )
    short_name_keys = _deletion_keys(
        texts.filter(f"length(text) <= {length_threshold + slack}"), max_distance
    )
    return short_name_keys.union(
        _pass_join_keys(
            texts.filter(f"length(text) > {length_threshold - slack}"),
            max_distance,
            slack,
        )
    )


def _deletion_keys(texts: DataFrame, max_distance: int) -> DataFrame:
    """Generate a blocking key for every way of deleting up to ``max_distance`` characters.

    Only very similar names share a deletion variant, even when all names contain a long common
    substring (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).
    """
    variants = texts.selectExpr("*", "text AS variant", "1 AS gap")
    for _ in range(max_distance):
        # Deletion positions advance from left to right; a position past the end is a no-op.
        positions = F.expr("explode(sequence(gap, length(variant) + 1))")
        shortened = F.expr(
            "concat(left(variant, gap - 1), substring(variant, gap + 1))"
        )
        variants = variants.withColumn("gap", positions).withColumn(
            "variant", shortened
        )
    return variants.selectExpr("disease", "text", "xxhash64(variant) AS key")


def _pass_join_keys(texts: DataFrame, max_distance: int, slack: int) -> DataFrame:
    """Generate a blocking key for each substring that could match a segment of a reference name.

    A reference name is split into ``max_distance + 1`` segments, so at least one is left unedited
    (Li et al., "Pass-Join", 2011). A segment offset by ``shift`` requires that many edits before
    it, and the remaining length difference requires edits after it.
    """
    start, end = (
        f"int(known_length * {index} DIV {max_distance + 1})"
        for index in ("piece", "(piece + 1)")
    )
    segment_sql = f"substring(text, {start} + shift + 1, {end} - {start})"
    return (
        texts.selectExpr("*", f"explode(sequence({-slack}, {slack})) AS growth")
        .selectExpr("*", f"explode(sequence({-slack}, {slack})) AS shift")
        .filter(f"abs(shift) + abs(growth - shift) <= {slack}")
        .selectExpr("*", "length(text) - growth AS known_length")
        .selectExpr("*", f"explode(sequence(0, {max_distance})) AS piece")
        .selectExpr(
            "disease", "text", f"xxhash64(known_length, piece, {segment_sql}) AS key"
        )
    )
