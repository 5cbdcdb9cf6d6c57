"""Jobs that transform raw patient rows and publish them as tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.criteria import is_high_risk
from caseload.operators.anonymity import anonymized_rows
from caseload.operators.demographics import with_age_group
from caseload.operators.linkage import orphan_links, backfill_patient_ids
from caseload.operators.quality import with_quality_issues
from caseload.plans.concurrency import run_concurrently
from caseload.plans.local import local_table
from caseload.plans.splits import small_splits, temporary_settings
from caseload.sources.store import TableStore

DISEASE_BUCKETS = 16
# Size of the input split that each task sorts; expands to about 250 MB in memory.
SPLIT_BYTES = 8 << 20
# Readers skip whole Parquet pages, so each file (one per task and bucket) needs many pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}


def publish_patients(
    patients: DataFrame,
    store: TableStore,
    buckets: int = DISEASE_BUCKETS,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Publish the ``patients`` table, enriched with ``age``, ``age_group`` and ``high_risk``.

    The table is partitioned by a hash of the disease, because raw names can be empty, thousands of
    characters long, or differ only in case, and every typo would create a partition. Rows are
    sorted by disease within each file, so readers also skip most of the other diseases in a
    bucket.

    There is no shuffle, so a very common disease causes no task skew. Each task sorts one input
    split of up to ``split_bytes`` and writes one file per bucket, so a larger value produces
    fewer, larger files and uses more memory.
    """
    spark = patients.sparkSession
    bucketed_df = patients.withColumn(
        "disease_bucket", _disease_bucket(F.col("disease"), buckets)
    )
    sorted_df = bucketed_df.sortWithinPartitions("disease_bucket", "disease")
    # Add derived columns after sorting so that the sort buffers fewer columns.
    enriched_df = with_age_group(sorted_df).withColumn("high_risk", is_high_risk())
    with (
        small_splits(spark, split_bytes),
        temporary_settings(spark, _SMALL_PAGE_OPTIONS),
        store.commit(disease_buckets=buckets),
    ):
        store.publish("patients", enriched_df, partition_by=["disease_bucket"])
    return read_published(store)


def read_published(store: TableStore) -> DataFrame:
    """Read all rows written by :func:`publish_patients`."""
    return store.read("patients").drop("disease_bucket")


def read_published_disease(store: TableStore, disease: str | None) -> DataFrame:
    """Read the rows for one disease, scanning a single bucket. ``None`` matches null diseases."""
    disease_lit = F.lit(disease).cast("string")
    partition_filter = F.col("disease_bucket") == _disease_bucket(
        disease_lit, store.properties["disease_buckets"]
    )
    df = store.read("patients").filter(
        partition_filter & F.col("disease").eqNullSafe(disease_lit)
    )
    return df.drop("disease_bucket")


def summarize_published(published_df: DataFrame) -> DataFrame:
    """Count rows, non-null ages, non-null BMIs and high-risk patients per disease."""
    return published_df.groupBy("disease").agg(
        F.expr("count(*) AS patient_count"),
        F.expr("count(age) AS age_count"),
        F.expr("count(bmi) AS bmi_count"),
        F.expr("count_if(high_risk) AS high_risk_count"),
    )


def validate_patients(raw_patients: DataFrame, store: TableStore) -> DataFrame:
    """Split raw rows, unchanged, into the ``clean`` and ``quarantine`` tables.

    Returns the quarantined rows with their ``problems``
    (see :func:`caseload.operators.quality.with_quality_issues`).
    """
    # The generator blocks filter pushdown, so each value is parsed only once per table.
    checked_df = with_quality_issues(raw_patients).withColumn(
        "problems", F.expr("stack(1, problems)")
    )
    with store.commit():
        run_concurrently(
            store.spark,
            lambda: store.publish(
                "clean", checked_df.filter("problems = ''").drop("problems")
            ),
            lambda: store.publish("quarantine", checked_df.filter("problems != ''")),
        )
    return store.read("quarantine")


def anonymize_patients(patients: DataFrame, store: TableStore, **options) -> DataFrame:
    """Publish the result of :func:`~caseload.operators.anonymity.anonymized_rows` as ``release``.

    Also publishes ``summary`` with the ``released_rows`` and ``withheld_rows`` counts.
    """
    with store.commit():
        store.publish("release", anonymized_rows(patients, **options))
        released_count, total_count = run_concurrently(
            store.spark, store.read("release").count, patients.count
        )
        counts = [(released_count, total_count - released_count)]
        schema = "released_rows BIGINT, withheld_rows BIGINT"
        store.publish("summary", local_table(store.spark, counts, schema))
    return store.read("release")


def link_orphan_updates(
    raw_updates: DataFrame, store: TableStore, **options
) -> DataFrame:
    """Publish and return ``links``, the result of :func:`~caseload.operators.linkage.orphan_links`.

    Also publishes ``feed`` with patient IDs backfilled, and ``review`` with the unmatched updates.
    """
    with store.commit():
        store.publish("links", orphan_links(raw_updates, **options))
        links_df = store.read("links")
        unmatched_df = links_df.filter("patient_id IS NULL").drop("patient_id")
        review_df = (
            raw_updates.filter("patient_id IS NULL")
            .distinct()
            .join(unmatched_df, "update_id")
        )
        run_concurrently(
            store.spark,
            lambda: store.publish("feed", backfill_patient_ids(raw_updates, links_df)),
            lambda: store.publish("review", review_df),
        )
    return store.read("links")


def _disease_bucket(disease: Column, buckets: int) -> Column:
    return F.pmod(F.hash(disease), F.lit(buckets))
