"""Test tokenization against the reference tokenizer, and bin packing against a linear search."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from freshet.llm import jobs, tokens
from freshet.llm.packing import assemble_sequences, best_fit, pack_pieces
from freshet.llm.tokens import (
    BatchEncoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.building import collect_sorted
from tests.llm.corpus import documents, random_text, make_dirty_documents

FRAGMENTS = [
    *"aZ9é'.<=!Σİ \t\n\x0b\x1c\x85\xa0\u0301\u0338\x00😀",
    "'s",
    "'LL",
    "<|endoftext|>",
    "the",
]


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
@settings(deadline=None, database=None)
def test_best_fit_selects_tightest_bin(case):
    capacity, lengths = case
    bin_loads = []
    for length, (bin_id, offset) in zip(
        lengths, best_fit(lengths, capacity), strict=True
    ):
        assert offset == max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        bin_loads += [0] * (offset == 0)
        assert bin_loads[bin_id] == offset
        bin_loads[bin_id] += length


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("room", [2000, 2**20])
def test_cached_encoding_matches_reference_tokenizer(monkeypatch, name, room):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", room)
    encoder = BatchEncoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(4000)]
    expected = reference_token_ids(name, texts)
    assert encoder.word_by_word == (name == jobs.TOKENIZER_FILE)
    for start in range(0, len(texts), 200):
        ids, counts = encoder.encode(pa.array(texts)[start : start + 200])
        ids_per_text = np.split(ids, np.cumsum(counts)[:-1])
        assert [token_ids.tolist() for token_ids in ids_per_text] == expected[
            start : start + 200
        ]


def test_edge_case_texts_and_dirty_rows_round_trip_through_packing(spark):
    rng = random.Random(2)
    texts = {
        0: None,
        1: "",
        2: "a " * 63,
        3: "a " * 64,
        4: "a " * 127,
        5: random_text(rng, 20_000),
    }
    texts |= {doc_id: random_text(rng, doc_id % 20) for doc_id in range(6, 300)}
    pieces = tokenize_into_pieces(
        make_dirty_documents(spark, texts), jobs.TOKENIZER_FILE, 64, end_id=1
    )
    packed = pack_pieces(
        pieces.withColumn("offset", pieces["piece"]), 64, shard_pieces=400
    )
    assert collect_sorted(
        packed.filter("doc_id < 5"), "doc_id", "piece", "start", "length"
    ) == [
        (0, 0, 0, 1),
        (1, 0, 0, 1),
        (2, 0, 0, 64),
        (3, 0, 0, 64),
        (3, 1, 64, 1),
        (4, 0, 0, 64),
        (4, 1, 64, 64),
    ]
    sequences = assemble_sequences(packed).collect()
    ids_by_piece = {}
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            ids_by_piece[piece.doc_id, piece.piece] = ids[piece.offset : offset]
        assert offset == len(ids) == sequence.length <= 64
    expected = [
        token
        for ids in reference_token_ids(jobs.TOKENIZER_FILE, [*texts.values()])
        for token in (*ids, 1)
    ]
    assert [
        token for key in sorted(ids_by_piece) for token in ids_by_piece[key]
    ] == expected
    assert len(sequences) < 1.01 * len(expected) / 64


def test_handles_empty_input(spark):
    pieces = tokenize_into_pieces(
        documents(spark, {}), jobs.TOKENIZER_FILE, 64, end_id=1
    )
    assert assemble_sequences(pack_pieces(pieces, 64)).collect() == []


def test_sample_piece_checksums_match_reference_token_ids(
    spark, small_dir, sample_texts
):
    expected = [
        (doc_id, start, zlib.crc32(np.array([*ids, 1][start : start + 4096], "<u4")))
        for doc_id, ids in zip(
            sample_texts,
            reference_token_ids(jobs.TOKENIZER_FILE, [*sample_texts.values()]),
        )
        for start in range(0, len(ids) + 1, 4096)
    ]
    packed = jobs.packed_pieces(spark, small_dir)
    assert collect_sorted(packed, "doc_id", "start", "ids_crc32") == sorted(expected)
