"""Record linkage for *orphans*, the updates that lack a patient id.

Matching uses an equi-join instead of pairwise comparison. Two records agree on a set of columns
exactly when their fingerprints over it are equal, so each gets a join key for every sufficiently
large column subset. Candidates are counted once for all orphans that match the same keys, so the
cost stays linear even with placeholder birth dates or heavily duplicated records.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.parsing import fingerprint
from caseload.plans.scratch import materialize
from caseload.sources.layouts import PATIENTS

MAX_DISAGREEMENTS = 2
_BIRTH_DATE, *_COMPARED = PATIENTS.headers


def orphan_links(
    raw_updates: DataFrame, max_disagreements: int = MAX_DISAGREEMENTS
) -> DataFrame:
    """Return the best ``agreement`` and its ``candidate_count`` for each orphan ``update_id``.

    An orphan matches an identified update that has the same birth date and differs in at most
    ``max_disagreements`` of the nine other raw columns. Nulls count as disagreements.
    ``patient_id`` is set if there is exactly one candidate.
    """
    hashed = raw_updates.select(
        "update_id",
        "patient_id",
        F.array(*(_hash_with_birth_date(column) for column in _COMPARED)).alias(
            "record"
        ),
    )
    orphans = materialize(
        hashed.filter("patient_id IS NULL").drop("patient_id").distinct()
    )
    orphan_records = orphans.select("record").distinct()
    identified = _find_match_candidates(
        hashed.drop("update_id").dropna(), orphan_records, max_disagreements
    )

    sizes = range(len(_COMPARED) - max_disagreements, len(_COMPARED) + 1)
    subsets = [
        subset for size in sizes for subset in combinations(range(len(_COMPARED)), size)
    ]
    orphan_keys = materialize(_keys(orphan_records, subsets))
    patient_keys = (
        _keys(identified, subsets)
        .select("key", "patient_id")
        .join(orphan_keys, "key", "semi")
    )
    patient_keys = materialize(patient_keys.distinct())
    best_matches = (
        orphan_keys.join(patient_keys.select("key").distinct(), "key")
        .withColumn("best", F.max("agreement").over(Window.partitionBy("record")))
        .filter("agreement = best")
        .groupBy("record", "agreement")
        .agg(F.expr("sort_array(collect_list(key)) AS keys"))
    )
    candidates = (
        best_matches.select("keys")
        .distinct()
        .withColumn("key", F.explode("keys"))
        .join(patient_keys, "key")
        .groupBy("keys")
        .agg(
            F.expr("count(DISTINCT patient_id) AS n"),
            F.expr("min(patient_id) AS patient_id"),
        )
    )
    return orphans.join(
        best_matches.join(candidates, "keys"), "record", "left"
    ).selectExpr(
        "update_id",
        "if(n = 1, patient_id, NULL) AS patient_id",
        "agreement",
        "nvl(n, 0) AS candidate_count",
    )


def backfill_patient_ids(raw_updates: DataFrame, links: DataFrame) -> DataFrame:
    """Return all updates, with ids backfilled from :func:`orphan_links` flagged as ``recovered``."""
    identified = raw_updates.filter("patient_id IS NOT NULL").withColumn(
        "recovered", F.lit(False)
    )
    id_lookup = links.selectExpr(
        "update_id", "patient_id", "patient_id IS NOT NULL AS recovered"
    )
    orphans = raw_updates.filter("patient_id IS NULL").drop("patient_id")
    return identified.unionByName(orphans.join(id_lookup, "update_id"))


def _hash_with_birth_date(column: str) -> Column:
    """Hash the column value together with the birth date, returning null if either is null."""
    both_present = F.col(column).isNotNull() & F.col(_BIRTH_DATE).isNotNull()
    return F.when(both_present, F.xxhash64(F.lit(column), _BIRTH_DATE, column))


def _keys(records: DataFrame, subsets: Iterable[Sequence[int]]) -> DataFrame:
    """Emit a join ``key`` and the subset size for each of a record's null-free column subsets."""
    masks = ", ".join(str(sum(1 << i for i in subset)) for subset in subsets)
    values = [f"if(mask & {1 << i} > 0, record[{i}], 0)" for i in range(len(_COMPARED))]
    return (
        records.withColumn("mask", F.expr(f"explode(array({masks}))"))
        .filter(" AND ".join(f"{value} IS NOT NULL" for value in values))
        .withColumns({"key": fingerprint(values), "agreement": F.bit_count("mask")})
        .drop("mask")
    )


def _find_match_candidates(
    identified: DataFrame, orphan_records: DataFrame, max_disagreements: int
) -> DataFrame:
    """Find distinct candidate records using a few blocking keys each instead of dozens of keys.

    Columns are assigned round-robin to ``max_disagreements + 2`` blocks, so any match must agree on
    at least two whole blocks.
    """
    num_blocks = max_disagreements + 2
    subsets = [
        [i for i in range(len(_COMPARED)) if i % num_blocks in pair]
        for pair in combinations(range(num_blocks), 2)
    ]
    orphan_keys = materialize(_keys(orphan_records, subsets).select("key").distinct())
    return (
        _keys(identified, subsets)
        .join(orphan_keys, "key", "semi")
        .select(*identified.columns)
        .distinct()
    )
