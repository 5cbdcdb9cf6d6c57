"""Estimate treatment costs from the billing catalogue and the price list.

Billing codes (``subgrp_id``) look like cause codes (``subgroup_id``) but are a separate code system.
Patients are joined to prices only by disease name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.parsing import split_distinct_items
from caseload.plans.grouping import count_by, sum_by


def disease_costs(
    patients: DataFrame, catalog: DataFrame, costs: DataFrame
) -> DataFrame:
    """Estimate cost per disease as patient count times mean billing price; null if unpriced."""
    prices = sum_by(
        _aggregate_code_prices(catalog, costs), ["disease"], "price_rows", "price_total"
    )
    return (
        count_by(patients, "disease")
        .dropna()
        .join(prices, "disease", "left")
        .selectExpr(
            "disease",
            "patient_count",
            "coalesce(price_rows, 0) AS price_rows",
            "price_total / price_rows AS avg_cost",
            "price_total / price_rows * patient_count AS total_cost",
        )
    )


def cost_group_totals(
    patients: DataFrame, catalog: DataFrame, costs: DataFrame
) -> DataFrame:
    """Allocate patients and costs to payer groups; costs reconcile with :func:`disease_costs`.

    Each patient is allocated evenly across their disease's price rows, and each price row evenly
    across its payer groups. Prices without a payer group are reported under a null ``group_id``.
    """
    code_prices = _aggregate_code_prices(catalog, costs)
    patients_per_price = (
        count_by(patients, "disease")
        .join(sum_by(code_prices, ["disease"], "price_rows"), "disease")
        .selectExpr("disease", "patient_count / price_rows AS share")
    )
    code_shares = sum_by(
        code_prices.join(patients_per_price, "disease"), ["subgrp_id"], "share"
    )
    return (
        costs.filter("cost IS NOT NULL")
        .join(code_shares, "subgrp_id")
        .withColumn("payers", split_distinct_items("group_ids"))
        .selectExpr(
            "explode_outer(payers) AS group_id",
            "share / greatest(size(payers), 1) AS share",
            "cost",
        )
        .groupBy("group_id")
        .agg(
            F.expr("sum(share) AS patient_share"),
            F.expr("sum(share * cost) AS total_cost"),
        )
    )


def _aggregate_code_prices(catalog: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the count and sum of prices per disease and billing code."""
    prices = (
        costs.filter("cost IS NOT NULL")
        .groupBy("subgrp_id")
        .agg(F.expr("count(*) AS price_rows"), F.expr("sum(cost) AS price_total"))
    )
    billing_codes = catalog.selectExpr(
        "disease_name AS disease", "subgrp_id"
    ).distinct()
    return billing_codes.join(prices, "subgrp_id")
