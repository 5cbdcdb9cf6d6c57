"""Incrementally maintain the counts for the cause and risk reports as patient files arrive.

A clinic corrects a file by resending it under the same name, and only the latest accepted
delivery for each name is counted. The store holds three tables:

``deliveries``   every delivery that has been applied, including superseded ones
``file_counts``  counts per delivery, so that they can be retracted without rereading the file
``counts``       totals across the current deliveries
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.criteria import is_high_risk
from caseload.plans.counters import merge_counts
from caseload.plans.keyed import append_keyed, lookup_by_key
from caseload.sources.deliveries import check_headers, load_patient_files
from caseload.sources.store import TableStore

GROUP_KEYS = ["disease", "subgroup_id", "smoking_status"]
MEASURES = ["patient_count", "high_risk_count"]


def refresh_report_counts(files_df: DataFrame, store: TableStore) -> DataFrame:
    """Merge a batch of delivered files into the stored counts, and return the updated counts.

    A delivery is ignored unless it is newer than the stored one with the same name, so batches may
    arrive out of order and be replayed. Files are parsed within their input partitions, and only
    their counts are shuffled.
    """
    with store.commit():
        new_deliveries_df = append_keyed(
            store, "deliveries", _get_newer_deliveries(files_df, store), "file_name"
        )
        new_counts_df = (
            _count_patients_by_file(files_df)
            .join(new_deliveries_df, "file_id")
            .select("file_id", *GROUP_KEYS, *MEASURES)
        )
        deltas_df = append_keyed(store, "file_counts", new_counts_df, "file_id")
        if "counts" in store:
            replaced_df = new_deliveries_df.selectExpr("replaces AS file_id")
            retracted_df = lookup_by_key(store, "file_counts", replaced_df, "file_id")
            deltas_df = deltas_df.unionByName(
                retracted_df.withColumns({name: -F.col(name) for name in MEASURES})
            )
        return merge_counts(store, "counts", deltas_df.drop("file_id"), GROUP_KEYS)


def _get_newer_deliveries(files_df: DataFrame, store: TableStore) -> DataFrame:
    """Return the batch's deliveries that become current, each with the file ID it ``replaces``."""
    version_sql = "struct(delivered_at, file_id)"
    versions_df = (
        check_headers(files_df)
        .filter("accepted")
        .selectExpr("file_name", version_sql, "true")
    )
    if "deliveries" in store:
        stored_df = lookup_by_key(store, "deliveries", files_df, "file_name")
        versions_df = versions_df.union(
            stored_df.selectExpr("file_name", version_sql, "false")
        )
    return (
        versions_df.toDF("file_name", "version", "arrived")
        .groupBy("file_name")
        .agg(
            F.expr("max(version) AS latest"),
            F.expr("max(version) FILTER (WHERE NOT arrived) AS stored"),
        )
        .filter("NOT (latest <=> stored)")
        .selectExpr("file_name", "latest.*", "stored.file_id AS replaces")
    )


def _count_patients_by_file(files_df: DataFrame) -> DataFrame:
    return (
        load_patient_files(files_df)
        .groupBy("file_id", *GROUP_KEYS)
        .agg(
            F.expr("count(*) AS patient_count"),
            F.count_if(is_high_risk()).alias("high_risk_count"),
        )
    )
