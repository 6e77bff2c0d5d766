"""Holdout splits and class rebalancing with exact counts.

Each row's key is hashed with the seed, and a random sample of k rows is the k smallest hashes.
The k-th hash is found from histograms, so sampling is a filter: rows are neither sorted nor
shuffled, and a whole class never has to be ranked in one task.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.numbers import seeded_hash
from freshet.operators.ordering import with_global_row_index
from freshet.settings import (
    MAX_POSITIVES_PER_NEGATIVE,
    POSITIVE_SHARE,
    SEED,
    TEST_SHARE,
)

_HISTOGRAM_BITS = 12
_MOST_RANKED_ROWS = 100_000
_COPIES_PER_CHUNK = 10_000


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row count of each class present, sorted by class."""
    return dict(sorted(df.groupBy(label).count().collect()))


def balanced_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return class weights that give every class the same total and preserve the overall total."""
    return {
        label: sum(counts.values()) / (len(counts) * n) for label, n in counts.items()
    }


def class_value(label: str, values: Mapping[int, float]) -> Column:
    """Map each row's class to its entry in ``values``."""
    mapped = F.lit(None).cast("double")
    for class_id, value in values.items():
        mapped = F.when(F.col(label) == class_id, value).otherwise(mapped)
    return mapped


def class_index(label: str, classes: Iterable[int]) -> Column:
    """Return the zero-based index of each row's class in ``classes``."""
    return class_value(label, {class_id: i for i, class_id in enumerate(classes)}).cast(
        "int"
    )


def exact_sample_condition(
    df: DataFrame, size: int, n_samples: int, number: Column, key: Sequence[str]
) -> Column:
    """Return a predicate selecting exactly ``n_samples`` of ``size`` rows by smallest ``number``.

    Each pass buckets the candidates by the next bits of ``number`` and keeps the bucket containing
    the threshold row. Two passes reduce a trillion rows to few enough for one task to rank.
    """
    if n_samples <= 0 or n_samples >= size:
        return F.lit(n_samples > 0)
    shift = 64
    while size > _MOST_RANKED_ROWS and shift > 0:
        shift = max(shift - _HISTOGRAM_BITS, 0)
        bucket = F.shiftright(number, shift)
        for bucket_id, size in sorted(df.groupBy(bucket).count().collect()):
            if n_samples <= size:
                df = df.filter(bucket == bucket_id)
                break
            n_samples -= size
    sort_columns = [number.alias("_draw"), *map(F.col, key)]
    smallest_df = df.select(sort_columns).orderBy("_draw", *key).limit(n_samples)
    threshold = smallest_df.agg(F.max(F.struct("*"))).first()[0]
    upper_bound = (
        F.lit(threshold[field.name]).cast(field.dataType).alias(field.name)
        for field in smallest_df.schema
    )
    return F.struct(*sort_columns) <= F.struct(*upper_bound)


def holdout_quotas(
    counts: Mapping[int, int], share: float = TEST_SHARE
) -> dict[int, int]:
    """Allocate ``ceil(share * total)`` test rows by largest remainder; lower labels win ties."""
    total = sum(counts.values())
    n_test = math.ceil(share * total)
    quotas = {label: n_test * n // total for label, n in counts.items()}
    by_remainder = sorted(
        counts, key=lambda label: (-(n_test * counts[label] % total), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_stratified_holdout(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, marking a stratified random sample of exactly ``ceil(share * total)`` rows.

    Falls back to an unstratified split if a class has only one row, as it cannot be in both sets.
    ``key`` must be unique. ``df`` is scanned several times, so it should be cached or materialized.
    """
    counts = class_counts(df, label)
    row_hash = seeded_hash("holdout", seed, key)
    if 1 in counts.values():
        total = sum(counts.values())
        is_sampled = exact_sample_condition(
            df, total, math.ceil(share * total), row_hash, key
        )
        return df.withColumn("is_test", is_sampled)
    is_test = F.lit(False)
    for class_id, quota in holdout_quotas(counts, share).items():
        in_class = F.col(label) == class_id
        is_sampled = exact_sample_condition(
            df.filter(in_class), counts[class_id], quota, row_hash, key
        )
        is_test |= in_class & is_sampled
    return df.withColumn("is_test", is_test)


def stable_holdout(
    key: Sequence[str], share: float = TEST_SHARE, seed: int = SEED
) -> Column:
    """Return a predicate selecting about ``share`` of all keys, independently of other rows."""
    return seeded_hash("stable holdout", seed, key) / 2.0**64 + 0.5 < share


def positive_target(n_pos: int, n_neg: int, share: float = POSITIVE_SHARE) -> int:
    """Return the number of positive training rows after oversampling.

    The target makes up ``share`` of the set and is at least ``n_pos``, but is capped at three
    positives per negative.
    """
    uncapped_target = max(int(share * n_neg / (1 - share)), n_pos)
    return min(uncapped_target, MAX_POSITIVES_PER_NEGATIVE * n_neg) if n_pos else 0


def oversample_plan(
    n_pos: Column, n_neg: Column, share: float = POSITIVE_SHARE
) -> dict[str, Column]:
    """Compute :func:`positive_target` per group, split into copies per row and a remainder."""
    uncapped_target = F.greatest(F.floor(share * n_neg / (1 - share)), n_pos)
    target = F.when(
        n_pos > 0, F.least(uncapped_target, MAX_POSITIVES_PER_NEGATIVE * n_neg)
    ).otherwise(0)
    divisor = F.greatest(n_pos, F.lit(1))
    return {
        "target_pos": target,
        "full_copies": F.call_function("div", target, divisor),
        "extra_draws": target % divisor,
    }


def with_oversample_counts(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    share: float = POSITIVE_SHARE,
    seed: int = SEED,
) -> tuple[DataFrame, dict[str, dict[int, int]]]:
    """Add ``copies``, each row's count in the oversampled set. Test rows are not oversampled.

    The target is divided evenly among positive training rows, with the remainder assigned at
    random. Also returns the class counts of the ``test``, ``train`` and ``oversampled`` sets.
    """
    split_counts = {
        (row[0], row[1]): row[2]
        for row in df.groupBy("is_test", label).count().collect()
    }
    test_counts, train_counts = (
        {c: split_counts.get((is_test, c), 0) for c in (0, 1)}
        for is_test in (True, False)
    )
    target = positive_target(train_counts[1], train_counts[0], share)
    full_copies, extra_draws = divmod(target, max(train_counts[1], 1))

    is_train_positive = (F.col(label) == 1) & ~F.col("is_test")
    row_hash = seeded_hash("extra copy", seed, key)
    has_extra_copy = exact_sample_condition(
        df.filter(is_train_positive), train_counts[1], extra_draws, row_hash, key
    )
    copies = F.when(
        is_train_positive, has_extra_copy.cast("long") + full_copies
    ).otherwise(1)
    counts = {
        "test": test_counts,
        "train": train_counts,
        "oversampled": {0: train_counts[0], 1: target},
    }
    return df.withColumn("copies", copies), counts


def with_holdout_and_copies_per_group(
    df: DataFrame, group_column: str, label: str, key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a stratified holdout and oversample counts within each of many small groups.

    Equivalent to applying :func:`with_stratified_holdout` and :func:`with_oversample_counts` to
    each group separately, but uses windows that share one shuffle.
    """
    group_window = Window.partitionBy(group_column)
    is_positive = F.col(label) == 1
    total, n_pos = F.col("_total"), F.col("_n_pos")

    def random_rank(salt: str, *partition_columns: str | Column) -> Column:
        window = Window.partitionBy(group_column, *partition_columns).orderBy(
            seeded_hash(salt, seed, key), *key
        )
        return F.row_number().over(window)

    n_test = F.ceil(TEST_SHARE * total)
    # With two classes, the largest remainder method is equivalent to rounding half down.
    positive_quota = F.call_function("div", 2 * n_test * n_pos + total - 1, 2 * total)
    can_stratify = (n_pos != 1) & (total - n_pos != 1)
    quota = (
        F.when(~can_stratify, n_test)
        .when(is_positive, positive_quota)
        .otherwise(n_test - positive_quota)
    )
    split_df = df.withColumns(
        {
            "_total": F.count("*").over(group_window),
            "_n_pos": F.count_if(is_positive).over(group_window),
        }
    ).withColumn("is_test", random_rank("holdout", can_stratify & is_positive) <= quota)

    is_train = ~F.col("is_test")
    plan = oversample_plan(n_pos, total - n_pos)
    extra_copies = (
        random_rank("extra copy", "is_test", label) <= plan["extra_draws"]
    ).cast("long")
    return (
        split_df.withColumns(
            {
                "_total": F.count_if(is_train).over(group_window),
                "_n_pos": F.count_if(is_train & is_positive).over(group_window),
            }
        )
        .withColumn(
            "copies",
            F.when(
                is_train & is_positive, plan["full_copies"] + extra_copies
            ).otherwise(1),
        )
        .drop("_total", "_n_pos")
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered by ``copy_no``.

    A very rare class can need millions of copies of a row. Chunks after the first are
    repartitioned across tasks before they are exploded.
    """
    copies = F.col("copies")
    second_chunk_start = F.lit(_COPIES_PER_CHUNK + 1)
    overflow_starts = F.sequence(
        second_chunk_start,
        F.greatest(copies, second_chunk_start),
        F.lit(_COPIES_PER_CHUNK),
    )
    chunks_df = (
        df.filter(copies > 0)
        .withColumn("_start", F.lit(1).cast("long"))
        .unionByName(
            df.filter(copies > _COPIES_PER_CHUNK)
            .withColumn("_start", F.explode(overflow_starts))
            .repartition(
                df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_start"
            )
        )
    )
    copy_numbers = F.sequence(
        "_start", F.least(F.col("_start") + _COPIES_PER_CHUNK - 1, copies)
    )
    return chunks_df.withColumn("copy_no", F.explode(copy_numbers)).drop(
        "_start", "copies"
    )


def with_shuffled_row_number(
    df: DataFrame, n_test: int, key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``seq_no`` in random order, from 1 for both the ``n_test`` test rows and the rest."""
    indexed_df = with_global_row_index(
        df, "seq_no", [F.desc("is_test"), seeded_hash("shuffle", seed, key), *key]
    )
    offset = F.when(F.col("is_test"), 0).otherwise(n_test)
    return indexed_df.withColumn("seq_no", F.col("seq_no") - offset + 1)
