"""Score document quality with boosted trees trained on whole-text statistics.

The statistics are language- and vocabulary-independent and are computed from the text alone.
They are compact, so persist them once and reuse them to train and score without rereading the text.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.boosting import BoostedTrees, BoostingConfig, fit_boosted_trees
from freshet.llm.buffers import (
    get_bytes_and_offsets,
    dictionary_encode_parts,
    dictionary_encode_words,
    mix64,
    split_batches_by_bytes,
)

# Byte classes, each measured as a fraction of the text's bytes.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "full_stops": b".?",
    "commas": b",;:",
    "exclamations": b"!",
    "symbols": b"#*$%&@^~=+_",
    "separators": b"|/\\",
    "brackets": b"<>{}[]()",
    "beyond_ascii": bytes(range(128, 256)),
}

# Word shapes, each measured as a fraction of the text's words.
_WORD_SHAPE_PATTERNS = {
    "plain_words": r"^\pL\p{Ll}*[.,;:?!]?$",
    "letterless_words": r"^[^\pL\pN]+$",
    "decorated_words": r"[^\pL\pN]{2}$",
}

STATISTICS = (
    "log_bytes",
    *_BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    *_WORD_SHAPE_PATTERNS,
    "distinct_words",
    "commonest_word",
    "distinct_word_pairs",
    "commonest_word_pair",
    "words_per_line",
    "distinct_lines",
    "commonest_line",
)

_SLICE_BYTES = 1 << 20


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` (the values of :data:`STATISTICS`) for each input row.

    Null text is treated as empty, so all its statistics are 0. Rows are processed independently, so
    null and duplicate ids pass through unchanged. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.mapInArrow(
        _compute_batch_statistics, "doc_id long, features array<float>"
    )


def train_quality_model(
    statistics: DataFrame, labels: DataFrame, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Train a model to predict ``labels.quality`` on up to ``config.max_rows`` labelled documents.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Labels are
    deduplicated per document, and conflicts resolve to 0. With no labels, every score is 0.5.
    """
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    examples = statistics.join(
        labels_by_doc.agg(F.min("quality").alias("label")), "doc_id"
    )
    return fit_boosted_trees(examples.withColumnRenamed("doc_id", "key"), config)


def score_quality(
    statistics: DataFrame, model: BoostedTrees, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold, else 0)."""
    scored = statistics.select("doc_id", model.probability("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        statistics = _byte_statistics(batch["text"]) | _word_statistics(batch["text"])
        matrix = np.column_stack([statistics[name] for name in STATISTICS]).astype(
            np.float32
        )
        offsets = np.arange(len(batch) + 1) * len(STATISTICS)
        features = pa.ListArray.from_arrays(offsets, matrix.ravel())
        yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    sizes = np.diff(offsets)
    fractions = {
        name: counts[:, list(byte_values)].sum(axis=1) / np.maximum(sizes, 1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    return {"log_bytes": np.log1p(sizes), **fractions}


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    n_texts = len(texts)
    row_ids, codes, vocabulary = dictionary_encode_words(texts)
    line_row_ids, line_codes, _ = dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    n_words = np.bincount(row_ids, minlength=n_texts)
    n_lines = np.bincount(line_row_ids, minlength=n_texts)
    lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
    in_same_text = row_ids[1:] == row_ids[:-1]
    codes_u64 = codes.astype(np.uint64)
    bigram_codes = mix64(codes_u64[:-1] << 32 | codes_u64[1:])[in_same_text] >> 32

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, word_values, n_texts) / np.maximum(n_words, 1)

    def match_words(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )[codes]

    return {
        **{
            name: mean_per_text(match_words(pattern))
            for name, pattern in _WORD_SHAPE_PATTERNS.items()
        },
        "log_words": np.log1p(n_words),
        "word_length": mean_per_text(lengths),
        "short_words": mean_per_text(lengths <= 3),
        "long_words": mean_per_text(lengths >= 15),
        "words_per_line": n_words / np.maximum(n_lines, 1),
        **_diversity_statistics("word", row_ids, codes, n_texts),
        **_diversity_statistics(
            "word_pair", row_ids[1:][in_same_text], bigram_codes, n_texts
        ),
        **_diversity_statistics("line", line_row_ids, line_codes, n_texts),
    }


def _diversity_statistics(
    unit: str, row_ids: np.ndarray, codes: np.ndarray, n_texts: int
) -> dict[str, np.ndarray]:
    """Return each text's distinct-unit ratio and the relative frequency of its most common unit."""
    keys, counts = np.unique(row_ids << 32 | codes.astype(np.int64), return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, keys >> 32, counts)
    total = np.maximum(np.bincount(row_ids, minlength=n_texts), 1)
    n_distinct = np.bincount(keys >> 32, minlength=n_texts)
    return {
        f"distinct_{unit}s": n_distinct / total,
        f"commonest_{unit}": max_counts / total,
    }
