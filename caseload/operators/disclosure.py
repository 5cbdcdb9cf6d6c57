"""Statistical disclosure control for small patient groups in published reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.statistics import percentage
from caseload.operators.demographics import CUBE_COLUMNS, GRAND_TOTAL, cube_cells
from caseload.operators.risk import SEGMENT_KEYS, high_risk_segments
from caseload.operators.suppression import suppress_unsafe_rows
from caseload.plans.grouping import sum_by
from caseload.plans.scratch import materialize

MIN_GROUP_SIZE = 5


def masked_segment_release(
    patients: DataFrame, min_group_size: int = MIN_GROUP_SIZE, **segment_options
) -> DataFrame:
    """Return high-risk segments, merging small ones until they reach ``min_group_size`` patients.

    Small segments are generalized by masking gender, then income level, then region; ``masked`` is
    the number of masked columns. No patient is counted twice, and fewer than ``min_group_size``
    patients are suppressed. ``segment_options`` are passed to
    :func:`~caseload.operators.risk.high_risk_segments`.
    """
    is_small = f"high_risk_count < {min_group_size:d}"
    segments = high_risk_segments(patients, **segment_options).selectExpr(
        "0 AS masked", "*"
    )
    for column in reversed(SEGMENT_KEYS):
        masked_segments = segments.withColumns(
            {
                "masked": F.expr(f"if({is_small}, masked + 1, masked)"),
                column: F.expr(f"if({is_small}, NULL, {column})"),
            }
        )
        segments = sum_by(masked_segments, ["masked", *SEGMENT_KEYS], "high_risk_count")
    return segments.filter(f"NOT {is_small}")


def protected_cube_release(
    patients: DataFrame,
    min_group_size: int = MIN_GROUP_SIZE,
    disease: str | None = None,
) -> DataFrame:
    """Return the demographic cube rows that are safe to publish, with their exact counts.

    Rows with fewer than ``min_group_size`` patients are suppressed. Complementary suppression
    ensures that no small count can be derived exactly from the published ones (see
    :mod:`~caseload.operators.suppression`), even by a reader who knows which cells are non-empty.
    Large subtotals are retained in preference to fine-grained cells. Suppressed cells are omitted,
    like empty ones, because a row with a masked count would still reveal that such a patient exists.
    """
    published = suppress_unsafe_rows(
        materialize(cube_cells(patients, disease)), min_group_size
    )
    # Use the published grand total as the denominator so percentages cannot leak a suppressed one.
    grand_total = published.filter(f"grouped_by = '{GRAND_TOTAL}'").select(
        "patient_count"
    )
    return (
        published.withColumn("total_patients", grand_total.scalar())
        .withColumn("percentage", percentage("patient_count", "total_patients"))
        .select("grouped_by", *CUBE_COLUMNS, "patient_count", "percentage")
    )
