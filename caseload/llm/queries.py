"""Queries that run the corpus operators on a data directory, given ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.decontamination import flag_leaks
from caseload.llm.html_extraction import extract_main_text
from caseload.llm.near_dedup import find_near_duplicate_classes
from caseload.llm.neighbours import find_nearest_neighbours
from caseload.llm.packing import pack_documents
from caseload.llm.secret_scan import BASE_PATTERNS, find_secrets_by_document
from caseload.llm.token_counts import count_tokens
from caseload.llm.toxicity import rate_toxicity

SEQUENCE_LENGTH = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a base findings hash."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    return find_secrets_by_document(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS),
        F.sha2(format_spans(F.filter("findings", lambda f: f["is_base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda f: ~f["is_base"]))
        .cast("long")
        .alias("n_linked"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third split held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and apply both a fixed 0.7 threshold and a per-language one."""
    docs = read_table(spark, data_dir, "documents")
    return rate_toxicity(docs, training_labels(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "lang",
        "threshold",
        "rejected",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents longer than a training sequence."""
    return count_tokens(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {SEQUENCE_LENGTH} AS over_limit",
        "n_whole_tokens",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate class (five-word shingles, weighted Jaccard >= 0.8)."""
    return find_near_duplicate_classes(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    return piece_manifest(
        pack_documents(read_table(spark, data_dir, "documents"), SEQUENCE_LENGTH)
    )


def piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select packed pieces with a checksum in place of token ids, followed by ``extra_cols``."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    placement_cols = ("sequence_id", "offset", "window_id", "source")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *placement_cols,
        *extra_cols,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their word-level distances."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_leaks(docs.select("doc_id", "text"), items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "leaks.item_id AS item_ids",
        "leaks.distance AS distances",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
