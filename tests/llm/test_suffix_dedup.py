"""Test substring deduplication against a brute-force scan of all windows."""

import random

import pytest

from freshet.llm import minimizers, prefix_doubling, suffix_blocks
from freshet.llm.suffix_dedup import remove_repeats
from tests.building import collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_text,
    make_dirty_documents,
)


def assert_equals_brute_force(result, texts, min_bytes):
    spans = brute_force.removed_spans(texts, min_bytes)
    rows = result.toArrow().to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        removed = spans[row["doc_id"]]
        kept_parts = brute_force.kept_parts(text, removed)
        assert [(span["begin"], span["end"]) for span in row["removed"]] == removed
        assert (row["n_bytes"], row["kept"]) == (
            len((text or "").encode()),
            b"".join(kept_parts),
        )
        assert row["text"] == "".join(
            part.decode(errors="ignore") for part in kept_parts
        )


def test_handles_edge_case_texts_and_dirty_rows(spark):
    rng = random.Random(1)
    window = random_text(rng, 20, "abcxyz")[:50]
    passage = random_text(rng, 60)
    long_text = random_text(rng, 60_000)
    texts = {
        -5: f"<{window}>",
        0: None,
        1: "",
        2: window,
        3: window[:49],
        4: window[:49],
        5: f"{passage}|{passage}",
        # A window split across a document boundary must not match.
        6: "[" + window[:25],
        7: window[25:] + "]",
        8: f"{window}{passage}-{window}",
        9: "a" * 300,
        10: "b" + "a" * 50,
        # These characters share leading or trailing UTF-8 bytes, so the removed span splits them.
        11: f"é{window[::-1]}😀",
        12: f"ĩ{window[::-1]}😁",
        13: long_text,
        2**40: apply_random_edits(rng, long_text, 30),
        2**41: f"{passage}|{passage}",
    }
    assert_equals_brute_force(
        remove_repeats(make_dirty_documents(spark, texts)), texts, 50
    )


@pytest.mark.parametrize("min_bytes", [9, 50, 120])
def test_removes_duplicates_across_many_blocks(
    spark, monkeypatch, many_partitions, min_bytes
):
    monkeypatch.setattr(suffix_blocks, "_BLOCK_BYTES", 700)
    monkeypatch.setattr(minimizers, "_STRETCH_BYTES", 500)
    monkeypatch.setattr(prefix_doubling, "_PAIRS_PER_RANGE", 1000)
    monkeypatch.setattr(prefix_doubling, "_MOST_RANGES", 20)
    rng = random.Random(min_bytes)
    base_texts = [random_text(rng, 150, "ab") for _ in range(6)]
    boilerplate = random_text(rng, 30)
    texts = {
        doc_id: apply_random_edits(rng, rng.choice(base_texts), 4)
        + boilerplate * (doc_id % 3 == 0)
        for doc_id in rng.sample(range(1000), 90)
    }
    assert_equals_brute_force(
        remove_repeats(documents(spark, texts), min_bytes), texts, min_bytes
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: "x" * 49, 2: random_text(random.Random(2), 40)}]
)
def test_input_without_duplicates_is_unchanged(spark, texts):
    assert collect_sorted(
        remove_repeats(documents(spark, texts)), "doc_id", "text"
    ) == list(texts.items())
