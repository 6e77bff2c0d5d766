"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from freshet.llm.buffers import (
    get_bytes_and_offsets,
    dictionary_encode_words,
    lengths_to_offsets,
    releases_memory,
    split_batches_by_bytes,
)
from freshet.llm.tables import texts_by_id

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_SLICE_BYTES = 5 << 20
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 1000

# Punctuation that is split from a preceding letter to reduce the number of distinct words.
_PUNCTUATION = ".,;:!?#$%&*"

# Used to detect whether a tokenizer's output depends on whitespace or on adjacent words.
_PROBE_TEXT = " It's  a\ttest,\r\nof 12 cafés \u0301!\x0b\x0c(x) 's\n\n"


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a tokenizer file name against TOKENIZER_DIR, unless it is an absolute path."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split sequences longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text yields one piece containing only
    ``end_id``. Rows with a null id are dropped, and duplicate ids keep the greatest text. Other
    columns are ignored. The tokenizer file is only needed on the driver.
    """
    definition = Path(resolve_tokenizer_path(tokenizer_file)).read_text(
        encoding="utf-8"
    )
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    return texts_by_id(docs).mapInArrow(
        partial(_tokenize_and_split, shared, capacity, end_id), PIECE_SCHEMA
    )


class BatchEncoder:
    """Tokenizes batches of texts, caching token ids per word where possible.

    If the tokenizer ignores whitespace and encodes words independently, each distinct word is
    encoded once and cached until the cache is full. This is many times faster and produces the
    same ids. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.chunked_array([[]], pa.string())
        self._ids = pa.chunked_array([[]], pa.list_(pa.uint32()))
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(f"the{punct} End{punct * 3}" for punct in _PUNCTUATION),
                *added_tokens,
            ]
        )
        _, word_indices, words = dictionary_encode_words(
            _separate_punctuation(pa.array([probe]))
        )
        per_word_ids = (
            self._encode_words(words).take(word_indices).flatten().to_pylist()
        )
        self.word_by_word = per_word_ids == self._encode_text(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.word_by_word:
            row_indices, word_indices, words = dictionary_encode_words(
                _separate_punctuation(texts)
            )
            ids = self._look_up(words).take(word_indices)
        else:
            row_indices = np.arange(len(texts))
            ids = pa.array(map(self._encode_text, texts.to_pylist()), self._ids.type)
        token_counts = np.bincount(
            row_indices, ids.value_lengths().to_numpy(), len(texts)
        )
        return ids.flatten().to_numpy(), token_counts.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. The cache is chunked to reduce copying."""
        matches = pc.index_in(self._words, value_set=words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays([*self._ids.filter(matches.is_valid()).chunks, new_ids])
        if (
            len(miss_indices)
            and self._words.nbytes + self._ids.nbytes < _REMEMBERED_BYTES
        ):
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], self._ids.type)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            tokens = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(tokens.word_ids, np.arange(len(word_batch) + 1))
            encoded.append(
                pa.ListArray.from_arrays(offsets, pa.array(tokens.ids, pa.uint32()))
            )
        return pa.concat_arrays(encoded)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each punctuation character that follows an ASCII letter."""
    data, offsets = get_bytes_and_offsets(texts)
    positions = np.flatnonzero(
        np.isin(np.arange(256), list(_PUNCTUATION.encode()))[data]
    )
    positions = positions[(data[positions - 1] | 0x20) - np.uint8(ord("a")) < 26]
    new_offsets = (offsets + np.searchsorted(positions, offsets)).astype(np.int32)
    new_data = np.insert(data, positions, ord(" "))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(new_data)
    )


@releases_memory
def _tokenize_and_split(
    shared: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = BatchEncoder(shared.value["definition"])
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        ids, token_counts = shared.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), end_id).astype("<u4", copy=False)
        n_pieces = token_counts // capacity + 1
        row_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = (
            np.arange(len(row_indices)) - lengths_to_offsets(n_pieces)[row_indices]
        )
        lengths = np.minimum(
            token_counts[row_indices] + 1 - piece_indices * capacity, capacity
        )
        byte_offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(row_indices), buffers),
            }
        )
