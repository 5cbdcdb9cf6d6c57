"""Streaming disease and cause rankings over patient rows.

The state is a streaming aggregate over all diseases, not just the top k, so a disease that enters
the ranking later still has its full count. Spark checkpoints every state partition on each batch,
so when key cardinality is low, limit the partition count by reading the stream in a session from
``with_state_partitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseload.operators.causes import CAUSE_KEYS, leading_causes
from caseload.operators.cohorts import TOP_K, top_k_by_count
from caseload.plans.grouping import count_by
from caseload.session import clone_session
from caseload.sources.store import TableStore
from caseload.streaming.sink import start_store_sink


def with_state_partitions(
    spark: SparkSession, num_partitions: int | None
) -> SparkSession:
    """Clone the session with a state partition count for new streams; return ``spark`` if None."""
    if num_partitions is None:
        return spark
    return clone_session(spark, {"spark.sql.shuffle.partitions": num_partitions})


def start_top_diseases(
    patients: DataFrame, output: str, k: int = TOP_K, **trigger
) -> StreamingQuery:
    """Publish the ``k`` most common diseases so far as ``top_diseases`` after each batch."""

    def process_batch(counts: DataFrame, store: TableStore) -> None:
        sort_struct = "struct(-patient_count, disease IS NULL, disease, patient_count)"
        ranking = (
            top_k_by_count(counts, k)
            .agg(F.expr(f"sort_array(collect_list({sort_struct})) AS leaders"))
            .selectExpr("posexplode(leaders) AS (ahead, leader)")
            .selectExpr(
                "ahead + 1 AS disease_rank", "leader.disease", "leader.patient_count"
            )
        )
        store.replace("top_diseases", ranking)

    return start_store_sink(
        count_by(patients, "disease"), output, process_batch, "complete", **trigger
    )


def start_cause_contributions(
    patients: DataFrame, output: str, disease_groups: DataFrame, **trigger
) -> StreamingQuery:
    """Publish the leading disease's cause shares as ``cause_contributions`` after each batch.

    The counts behind them, for all diseases, are published as ``cause_counts``.
    """

    def process_batch(counts: DataFrame, store: TableStore) -> None:
        stored_counts = store.replace("cause_counts", counts)
        store.replace(
            "cause_contributions", leading_causes(stored_counts, disease_groups)
        )

    return start_store_sink(
        count_by(patients, *CAUSE_KEYS), output, process_batch, "complete", **trigger
    )
