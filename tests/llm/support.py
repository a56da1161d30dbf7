"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourline.operators.frames import create_local_dataframe

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "failed",
    "Document",
    "staying",
    "outcome",
    "place",
    "copies",
    "size",
    "row",
    "a.b",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a single line of random pronounceable words."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    tokens = (
        syllables[n % 60] + syllables[n // 60 % 60] + "n" * (n // 3600)
        for n in word_ids
    )
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (`doc_id`, `text`[, `source`]) tuples, plus `CONFLICTING_COLUMNS`."""
    padded_rows = ((*row, "web")[:3] for row in rows)
    return with_conflicting_columns(
        create_local_dataframe(
            spark, padded_rows, "doc_id long, text string, source string"
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of `CONFLICTING_COLUMNS` as a literal column whose value is its own name."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan requires a Python worker."""
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
