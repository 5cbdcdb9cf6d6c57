"""Holdout split of patients into training, test and unlabelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_split_role(df: DataFrame, is_labelled: Column) -> DataFrame:
    """Add ``role``: ``unlabelled``, ``test`` if ``age`` is divisible by 5, or else ``train``.

    Splitting by age keeps duplicate rows in the same split without needing a patient id.
    """
    split = F.expr("if(age % 5 = 0, 'test', 'train')")
    return df.withColumn("role", F.when(is_labelled, split).otherwise("unlabelled"))
