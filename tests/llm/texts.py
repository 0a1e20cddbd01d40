"""Synthetic documents for tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ba ko mi tu re sa lo ne pi du ve ça ök 水 🙂".split()

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "doc doc_key doc_hash spans start size fingerprint first copy item piece length node slot "
    "shard keep target fold item_id host path rule verdict layout turns"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random words, some containing 2- to 4-byte UTF-8 characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows) -> DataFrame:
    """Build a corpus from ``(doc_id, text)`` pairs, adding columns to expose name collisions."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))
