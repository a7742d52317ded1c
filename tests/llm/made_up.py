"""Helpers for generating synthetic test documents."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "row stays version hit text_hash secrets matches posting_id block lane_0 words lines kept rule class_id spans "
    "length offset document listed host shard position"
).split()


def words(seed: int, count: int, vocabulary: int = 50_000) -> list[str]:
    """Generate random synthetic words. Different seeds produce no overlapping passages."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrs")
    return [
        f"t{str(rng.randrange(vocabulary)).translate(digits_to_letters)}"
        for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    """Generate a text of ``count`` space-separated synthetic words."""
    return " ".join(words(seed, count))


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate and, unless documented otherwise, preserve."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def normalize_rows(rows: list) -> list[str]:
    """Normalize rows for order-independent comparison, preserving duplicates."""
    return sorted(repr(tuple(row)) for row in rows)
