"""Helpers for building small test corpora. All text in these tests is synthetic."""

from __future__ import annotations

import os
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseload.plans.local import local_table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = "doc key line place digest node bands start size ids queue ticket cell vector".split()


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return local_table(spark, full_rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with intermediate column names, plus one that needs quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def random_text(rng: Random, num_words: int) -> str:
    """Generate text from random syllables, so that two texts share almost no word n-grams."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouü"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 2))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, symbols: list, num_edits: int, alphabet) -> list:
    """Return a copy of ``symbols`` with random insertions, deletions and substitutions."""
    symbols = list(symbols)
    for _ in range(num_edits):
        pos = rng.randint(0, len(symbols))
        symbols[pos : pos + rng.randrange(2)] = rng.choices(
            alphabet, k=rng.randrange(2)
        )
    return symbols


def edit_distance(pattern, text, anywhere: bool = False) -> int:
    """Compute the Levenshtein distance to ``text``, or to its closest substring if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@cache
def tokenizer() -> Tokenizer:
    """Load the reference tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_token_ids(text: str | None) -> list[int]:
    """Encode ``text`` with the reference tokenizer and return its token IDs."""
    return tokenizer().encode(text or "", add_special_tokens=False).ids
