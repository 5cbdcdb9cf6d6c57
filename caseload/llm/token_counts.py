"""Per-document token counts, computed without a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.arrays import iter_batch_slices
from caseload.llm.byte_bpe import load_encoder
from caseload.llm.documents import temp_column_name, sanitize_text
from caseload.llm.shipping import broadcast_with_code

# Bytes of text encoded per batch. Larger batches have a lower proportion of distinct pre-tokens.
ENCODE_BATCH_BYTES = 2 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``n_whole_tokens``, the number of tokens that needed no BPE merges.

    Counts match the tokenizer's output for the full text, excluding BOS and EOS tokens. A special
    token inside a text counts as one token. Null and empty texts have zero tokens. Rows are counted
    independently, so ids, duplicates and other columns do not affect the result.
    """
    encoder = broadcast_with_code(docs.sparkSession, load_encoder(tokenizer_path))

    @F.arrow_udf("n_tokens long, n_whole_tokens long")
    def count(texts: pa.Array) -> pa.Array:
        batch_counts = [
            encoder.value.count(texts[rows])
            for rows in iter_batch_slices(texts, ENCODE_BATCH_BYTES)
        ]
        columns = [np.concatenate(column) for column in zip(*batch_counts)]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "n_whole_tokens"])

    counts_col = temp_column_name()
    return (
        docs.withColumn(counts_col, count(sanitize_text()))
        .withColumns(
            {name: F.col(counts_col)[name] for name in ("n_tokens", "n_whole_tokens")}
        )
        .drop(counts_col)
    )
