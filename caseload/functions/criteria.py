"""Clinical criteria on typed patient columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions.ages import MAX_PLAUSIBLE_AGE

# The default high-risk criteria: an obese smoker with at least one further illness.
BMI_THRESHOLD = 30
SMOKER_STATUS = "Yes"
MIN_COMORBIDITY = 1

# Inclusive ranges outside of which the models take a measure for an entry error.
PLAUSIBLE_RANGES = {
    "age": (0, MAX_PLAUSIBLE_AGE),
    "bmi": (10, 80),
    "comorbidity": (0, 20),
}


def is_smoker(smoker: str = SMOKER_STATUS) -> Column:
    """Whether ``smoking_status`` is exactly ``smoker``; never null."""
    return F.col("smoking_status").eqNullSafe(smoker)


def is_high_risk(
    bmi_above: float = BMI_THRESHOLD,
    smoker: str = SMOKER_STATUS,
    min_comorbidity: int = MIN_COMORBIDITY,
) -> Column:
    """Whether a patient meets all three criteria; never null.

    A missing value does not qualify. A NaN BMI does, since it is ordered above every number. The
    smoking test comes first because it reaches the scan and spares most rows the number parsing.
    """
    return is_smoker(smoker) & F.expr(
        f"coalesce(bmi > double('{float(bmi_above)}'), false)"
        f" AND coalesce(comorbidity >= {min_comorbidity:d}, false)"
    )


def is_plausible(*measures: str) -> Column:
    """Whether all the named measures lie in their ``PLAUSIBLE_RANGES``; never null."""
    tests = (
        "{} BETWEEN {} AND {}".format(name, *PLAUSIBLE_RANGES[name])
        for name in measures
    )
    return F.expr(f"coalesce({' AND '.join(tests)}, false)")
