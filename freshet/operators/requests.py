"""Prepare scoring requests, each holding a date and rainfall for that day and the three before."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.rain import is_measured, missing_to_zero
from freshet.operators.features import RAIN_AND_LAG_COLUMNS, with_four_day_features

# A request's rainfall columns, most recent day first.
REQUEST_AMOUNTS = ("chuva_hoje", "chuva_ontem", "chuva_2d", "chuva_3d")


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Fill missing values with defaults, and add ``n_defaults`` and ``accepted``.

    A missing amount defaults to 0 and a missing date to the request date, never the run date.
    Requests with a negative amount are rejected.
    """
    amounts = {name: missing_to_zero(F.col(name)) for name in REQUEST_AMOUNTS}
    missing_flags = [
        F.col("data_ref").isNull(),
        *(~is_measured(F.col(name)) for name in amounts),
    ]
    return requests_df.withColumns(
        {
            **amounts,
            "data_ref": F.coalesce("data_ref", F.col("requested_at").cast("date")),
            "n_defaults": sum(flag.cast("int") for flag in missing_flags),
            "accepted": F.least(*amounts.values()) >= 0,
        }
    )


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Retries are exact duplicates, so any one can be kept."""
    if requests_df.isStreaming:
        # Streaming deduplication has no map-side step and would send a retry storm to one task.
        requests_df = requests_df.mapInArrow(_deduplicate_batches, requests_df.schema)
    return requests_df.dropDuplicates(["request_id"])


def accepted(requests_df: DataFrame) -> DataFrame:
    """Return the valid requests with their model features."""
    return amounts_as_features(
        validate_requests(requests_df).filter("accepted"), "data_ref"
    )


def rejected(requests_df: DataFrame) -> DataFrame:
    """Return the invalid requests with their rejection ``reason``."""
    invalid_df = validate_requests(requests_df).filter(~F.col("accepted"))
    return invalid_df.select(
        *requests_df.columns, F.lit("negative_rain").alias("reason")
    )


def amounts_as_features(requests_df: DataFrame, date_column: str) -> DataFrame:
    """Rename the four rainfall columns to their feature names and derive the other features."""
    renamed_df = requests_df.withColumnsRenamed(
        dict(zip(REQUEST_AMOUNTS, RAIN_AND_LAG_COLUMNS, strict=True))
    )
    return with_four_day_features(renamed_df, F.col(date_column).cast("date"))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["request_id"], return_index=True)[1])
