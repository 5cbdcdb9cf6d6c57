"""Approximate aggregations using sketches whose size is independent of the number of patients."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.parsing import is_finite
from caseload.operators.demographics import with_age_group
from caseload.plans.grouping import count_by, null_safe_join, with_total

# 2**14 registers give a standard error of 0.8% using at most 16 KB per sketch.
HLL_PRECISION = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
SEGMENT_KEYS = ("disease", "country", "region", "gender", "age_group")

MIN_SUPPORT = 1e-6
_COUNTERS_PER_ITEM = 16


def monthly_patient_sketches(
    updates: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of patient IDs per disease and ``period`` (``YYYY-MM``)."""
    return (
        updates.dropna(subset=["patient_id", "recorded_at", "disease"])
        .groupBy("disease", F.expr("trunc(date(recorded_at), 'month') AS month"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"hll_sketch_agg(patient_id, {precision:d}) AS sketch"),
        )
        .selectExpr(
            "disease", "date_format(month, 'yyyy-MM') AS period", "row_count", "sketch"
        )
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients (``approx_patients``) per disease and period.

    Each disease also gets a rollup row with ``period`` set to ``all``. ``sketches`` may contain
    multiple rows per period, such as one per load.
    """
    return (
        sketches.withColumn("period", F.expr("explode(array(period, 'all'))"))
        .groupBy("disease", "period")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_patients"),
        )
    )


def approx_bmi_quantiles(patients: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate ``QUANTILES`` of finite BMI values per disease and age group.

    Each result is a value from the group whose relative rank error is at most ``rank_error``.
    """
    probabilities = ", ".join(map(str, QUANTILES.values()))
    accuracy = math.ceil(1 / rank_error)
    return (
        with_age_group(patients)
        .withColumn("bmi", F.when(is_finite("bmi"), F.col("bmi")))
        .groupBy("disease", "age_group")
        .agg(
            F.expr("count(bmi) AS bmi_count"),
            F.expr(
                f"percentile_approx(bmi, array({probabilities}), {accuracy}) AS quantiles"
            ),
        )
        .filter("bmi_count > 0")
        .selectExpr(
            "*", *(f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES))
        )
        .drop("quantiles")
    )


def approx_frequent_segments(patients: DataFrame, support: float = 0.0005) -> DataFrame:
    """Find ``SEGMENT_KEYS`` combinations covering at least a ``support`` fraction of patients."""
    return frequent_items(with_age_group(patients), SEGMENT_KEYS, support)


def frequent_items(df: DataFrame, keys: Sequence[str], support: float) -> DataFrame:
    """Find the combinations of ``keys`` that occur in at least a ``support`` fraction of rows.

    The first pass counts rows in a fixed number of hash buckets. Only combinations whose bucket
    reaches the threshold can be frequent, so the second pass counts just those (Fang et al.,
    "Computing Iceberg Queries Efficiently", 1998). The long tail is therefore never counted or
    shuffled by key, and the returned ``approx_count`` values are in fact exact.
    """
    if not MIN_SUPPORT <= support <= 1:
        raise ValueError(f"support must be from {MIN_SUPPORT} to 1, got {support}")
    num_buckets = math.ceil(_COUNTERS_PER_ITEM / support)
    hashed = df.select(
        *keys, F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).alias("counter")
    )
    is_frequent = f"approx_count / total >= double({support})"
    sketch = count_by(hashed, "counter", name="approx_count")
    # At most 1 / support buckets reach the threshold, which bounds the broadcast size.
    heavy_buckets = with_total(sketch, value="approx_count", name="total").filter(
        is_frequent
    )
    candidates = null_safe_join(
        hashed, F.broadcast(heavy_buckets.select("counter", "total")), ["counter"]
    )
    return (
        count_by(candidates, *keys, "total", name="approx_count")
        .filter(is_frequent)
        .drop("total")
    )
