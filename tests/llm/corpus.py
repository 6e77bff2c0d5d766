"""Synthetic document generators for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.runtime.session import create_small_df

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    """block bucket count digest failures features first_id host kept key label length
    n_bytes offset path removed rule salt score shingles size start templates token
    verdict""".split()
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, texts: dict[int, str | None], id_col: str = "doc_id"
) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, texts.items(), f"{id_col} long, text string")
    )


def make_dirty_documents(
    spark: SparkSession, texts: dict[int, str | None], id_col: str = "doc_id"
) -> DataFrame:
    """Build documents with added duplicate rows, duplicate IDs with null text, and null IDs."""
    sample = list(texts.items())[::3]
    rows = [
        *texts.items(),
        *sample,
        *((doc_id, None) for doc_id, _ in sample),
        *((None, text) for _, text in sample),
    ]
    return with_conflicting_columns(
        create_small_df(spark, rows, f"{id_col} long, text string")
    )


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghilmnoprstuéß"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], [random_text(rng, 1)], [words[i]] * 2])
    return " ".join(words)
