"""Exactly-once streaming sink that applies micro-batches to a table store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseload.plans.concurrency import run_concurrently
from caseload.plans.scratch import create_scratch_folder, scratch_scope
from caseload.sources.filesystem import Folder
from caseload.sources.store import TableStore

_CHECKPOINT_DIR = "_checkpoint"


def start_store_sink(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, TableStore], object],
    output_mode: str = "append",
    **trigger,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` in a single store commit for each batch.

    Spark retries a batch if the query stopped before checkpointing it. Each commit records the
    batch ID, which makes retries idempotent: an already committed batch is skipped.
    """
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, output)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if store.properties.get("query_id", query_id) != query_id:
            raise RuntimeError(
                f"the tables in {output} belong to a checkpoint that is gone"
            )
        if batch_id > store.properties.get("batch_id", -1):
            with scratch_scope(spark), store.commit(
                query_id=query_id, batch_id=batch_id
            ):
                process_batch(batch, store)
        else:
            # Spark commits aggregation state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()

    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{output}/{_CHECKPOINT_DIR}")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def replay(
    spark: SparkSession,
    batches: Sequence[DataFrame],
    start_query: Callable[[DataFrame, str], StreamingQuery],
    output: str | None = None,
) -> TableStore:
    """Run a streaming job over historical batches and return its table store.

    Tables are written to ``output``, which must not contain a checkpoint, or to a scratch folder.
    Each batch is delivered in full before the job resumes, so batches run strictly in order.
    """
    reader = batches[0].sparkSession.readStream.schema(batches[0].schema)
    folder = Folder(spark, create_scratch_folder(spark))
    output = output or f"{folder.path}/output"
    if Folder(spark, output).has(_CHECKPOINT_DIR):
        raise FileExistsError(
            f"{output} has had a stream; a replay would count its rows again"
        )
    writes = (
        partial(batch.write.parquet, f"{folder.path}/waiting-{i}")
        for i, batch in enumerate(batches)
    )
    run_concurrently(spark, *writes)
    for batch_index in range(len(batches)):
        folder.move(f"waiting-{batch_index}", f"delivered-{batch_index}")
        stream = reader.parquet(f"{folder.path}/delivered-*")
        start_query(stream, output).awaitTermination()
    return TableStore(spark, output)
