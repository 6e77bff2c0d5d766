"""Detect keys that occur more than once in the corpus, given hundreds of keys per document.

Records are shuffled twice: by key, then by document. They are packed into one row of arrays per
task and bucket, which takes a fraction of the bytes and time of one row per record.
Only 32 bits of each key are shuffled with its bucket id, so false positives are possible but
false negatives are not. Callers may skip keys marked unique and must verify those marked shared.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from freshet.llm.buffers import (
    coalesce_batches,
    releases_memory,
    find_run_starts,
    mix64,
)
from freshet.runtime.session import shuffle_partitions

_KEYS_PER_BUCKET = 1_000_000
_KNOWN_SHARED = 0

Batches = Iterator[pa.RecordBatch]


def packed_schema(bucket_col: str, **fields: str) -> str:
    """Return the output schema of :func:`pack_by_bucket` for records with these fields."""
    return ", ".join(
        [
            f"{bucket_col} long",
            *(f"{name} array<{dtype}>" for name, dtype in fields.items()),
        ]
    )


def pack_by_bucket(
    bucket_col: str, bucket_ids: np.ndarray, records: pa.Table
) -> pa.Table:
    """Pack records into one row per bucket, with one array per field, preserving record order."""
    codes, unique_ids = pd.factorize(bucket_ids)
    sorted_keys = np.sort(codes << 32 | np.arange(len(codes)))
    offsets = np.append(find_run_starts(sorted_keys >> 32), len(sorted_keys))
    records = records.take(sorted_keys & 0xFFFFFFFF)
    arrays = (
        pa.ListArray.from_arrays(offsets, column.combine_chunks())
        for column in records.columns
    )
    return pa.table(
        [unique_ids.astype(np.int64), *arrays], [bucket_col, *records.column_names]
    )


def unpack_records(packed: pa.Table) -> pa.Table:
    """Flatten rows produced by :func:`pack_by_bucket` back into records."""
    names = packed.column_names[1:]
    return pa.table({name: packed[name].combine_chunks().flatten() for name in names})


def mark_shared_keys(
    texts: DataFrame,
    extract: Callable[[Batches], Batches],
    fields: dict[str, str],
    n_keys: int,
    conclude: Callable[[pa.Table], pa.Table],
    schema: str,
    only_shared: bool = False,
) -> DataFrame:
    """Add a ``shared`` flag to each record and apply ``conclude`` to groups of whole documents.

    The first column of ``texts`` is its primary key. ``extract`` produces about ``n_keys`` records
    in total, with ``key`` (uint64), ``doc_id`` and any additional ``fields``. If ``only_shared`` is
    set, records with unique keys are dropped before the second shuffle.
    """
    n_buckets = max(
        shuffle_partitions(texts.sparkSession), math.ceil(n_keys / _KEYS_PER_BUCKET)
    )
    key_shuffle_fields = {"tag": "int", "doc_id": "long", **fields}
    doc_shuffle_fields = {"doc_id": "long", **fields, "shared": "boolean"}

    def mark_shared(packed: pa.Table) -> pa.Table:
        records = unpack_records(packed)
        tags = records["tag"].to_numpy()
        is_shared = (tags == _KNOWN_SHARED) | pd.Series(tags).duplicated(
            keep=False
        ).to_numpy()
        records = records.drop_columns("tag").append_column("shared", [is_shared])
        records = records.filter(is_shared) if only_shared else records
        return pack_by_bucket("home", _hash_doc_ids(records) % n_buckets, records)

    # A record's bucket depends on the preceding records, so sort to make task retries deterministic.
    return (
        texts.sortWithinPartitions(texts.columns[0])
        .mapInArrow(
            partial(_partition_by_key, extract, n_buckets),
            packed_schema("bucket", **key_shuffle_fields),
        )
        .groupBy("bucket")
        .applyInArrow(mark_shared, packed_schema("home", **doc_shuffle_fields))
        .groupBy("home")
        .applyInArrow(lambda packed: conclude(unpack_records(packed)), schema)
    )


@releases_memory
def _partition_by_key(
    extract: Callable[[Batches], Batches], n_buckets: int, batches: Batches
) -> Batches:
    """Partition records into buckets by key hash.

    Two records are enough to prove that a key is shared, so further occurrences in a batch are
    partitioned by document instead, which avoids skew from hot keys.
    """
    for records in coalesce_batches(extract(batches), _KEYS_PER_BUCKET):
        keys = mix64(records["key"].to_numpy())
        duplicate_indices = np.flatnonzero(pd.Series(keys).duplicated())
        excess_indices = duplicate_indices[
            pd.Series(keys[duplicate_indices]).duplicated()
        ]
        tags = keys.astype(np.int32) | 1
        bucket_ids = keys >> 32
        tags[excess_indices], bucket_ids[excess_indices] = _KNOWN_SHARED, _hash_doc_ids(
            records.take(excess_indices)
        )
        tagged = records.drop_columns("key").add_column(0, "tag", [tags])
        yield from pack_by_bucket("bucket", bucket_ids % n_buckets, tagged).to_batches()


def _hash_doc_ids(records: pa.Table) -> np.ndarray:
    return mix64(records["doc_id"].to_numpy().view(np.uint64))
