"""Vectorized computation of word shingle sets as 64-bit hashes."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from freshet.llm.buffers import dictionary_encode_words, lengths_to_offsets, mix64


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles, ordered by row.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words produces one shingle of all its words; a text with no words produces none.
    """
    row_ids, codes, vocabulary = dictionary_encode_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary)
    )
    # Pad each text with zeros so that shingles do not cross into the next text.
    positions = np.arange(len(row_ids)) + row_ids * shingle_size
    padded = np.zeros(len(row_ids) + len(texts) * shingle_size, np.uint64)
    padded[positions] = word_hashes[codes]
    hashes = padded
    for offset in range(1, shingle_size):
        hashes = mix64(hashes[:-1]) + padded[offset:]
    n_words = np.bincount(row_ids, minlength=len(texts))
    last_start = lengths_to_offsets(n_words)[:-1] + np.maximum(
        n_words - shingle_size, 0
    )
    is_start = np.arange(len(row_ids)) <= last_start[row_ids]
    row_ids = row_ids[is_start]
    hashes = hashes[positions[is_start]]
    is_first_occurrence = (
        ~pd.Series(hashes + row_ids.view(np.uint64)).duplicated().to_numpy()
    )
    return row_ids[is_first_occurrence], hashes[is_first_occurrence]
