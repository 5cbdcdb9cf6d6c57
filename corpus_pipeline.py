"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with the ``labels``
and ``benchmark`` tables, and processes the previous stage's full output. All stages but the last
preserve their input columns. See each operator for how it handles null, empty and duplicate rows.

    spark-submit corpus_pipeline.py --data data/ --output out/corpus
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.decontamination import drop_leaks, expand_long_lines
from caseload.llm.documents import temp_column_name
from caseload.llm.line_dedup import dedup_lines
from caseload.llm.near_dedup import drop_near_duplicates
from caseload.llm.packing import assemble_sequences, pack_documents
from caseload.llm.queries import (
    SEQUENCE_LENGTH,
    piece_manifest,
    read_table,
    training_labels,
)
from caseload.llm.toxicity import drop_toxic
from caseload.plans.scratch import create_scratch_folder, scratch_scope
from caseload.session import build_session
from caseload.sources.store import TableStore


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold for their language."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within one edit of an earlier line, and any documents left blank as a result."""
    removed_count_column = temp_column_name()
    is_modified = F.col(removed_count_column) > 0
    return (
        dedup_lines(docs, count_column=removed_count_column)
        .filter(~is_modified | F.col("text").rlike(r"(?U)\S"))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .drop(removed_count_column)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a long line from one."""
    return drop_leaks(docs, expand_long_lines(read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the piece manifest with token IDs."""
    return piece_manifest(pack_documents(docs, SEQUENCE_LENGTH), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES[:-1]:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)


def build(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Save every stage's result and the padded ``sequences`` as Parquet folders under ``output``.

    Each stage commits atomically, and an interrupted job resumes after the last committed stage.
    The input data must therefore stay unchanged; a different ``sf_dir`` raises ``ValueError``.
    """
    store = TableStore(spark, output)
    if store.properties.get("data", sf_dir) != sf_dir:
        raise ValueError(f"{output} was begun from {store.properties['data']}")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in [*STAGES, ("sequences", _assemble)]:
        if name not in store:
            with scratch_scope(spark), store.commit(data=sf_dir):
                store.publish(name, stage(spark, df, sf_dir))
        df = store.read(name)
    return df


def _assemble(spark: SparkSession, pieces: DataFrame, sf_dir: str) -> DataFrame:
    return assemble_sequences(pieces, SEQUENCE_LENGTH)


def main() -> None:
    """Run :func:`build` from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results; a rerun resumes"
    )
    args = parser.parse_args()
    sequences = build(build_session(), args.data, args.output)
    print(f"{sequences.count()} sequences in {args.output}/sequences")


if __name__ == "__main__":
    main()
