"""Test benchmark decontamination against a brute-force comparison of all windows and items."""

import random

import pytest

from freshet.llm import jobs
from freshet.llm.decontamination import (
    MatchConfig,
    find_matches,
    flag_contaminated,
    join_by_hamming_distance,
    simhash,
)
from freshet.llm.staging import BROADCAST_ROWS_SETTING
from freshet.llm.tables import read_table
from freshet.runtime.session import create_small_df
from tests.building import collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_text,
    make_dirty_documents,
)


def test_handles_edge_case_texts_and_dirty_rows(spark):
    rng = random.Random(1)
    item = random_text(rng, 20, "abcdé")
    long_item = random_text(rng, 200)
    items = {1: item, 2: long_item, 3: None, 4: "", 5: "too few words", 6: item}
    texts = {
        0: None,
        1: "",
        2: "too few words",
        3: item,
        4: f"See:{item.upper().replace(' ', '!! ')}...and more",
        5: item.rpartition(" ")[0],
        6: f"{random_text(rng, 50_000)} {apply_random_edits(rng, long_item, 1)} {item} {item}",
        7: " ".join(item.split()[:10]),
        8: " ".join(reversed(item.split())),
    }
    docs = make_dirty_documents(spark, texts)
    benchmark = make_dirty_documents(spark, items, "item_id")
    flagged = collect_sorted(
        flag_contaminated(docs, benchmark), "doc_id", "contaminated", "n_items"
    )
    assert flagged == [
        (doc_id, n > 0, n) for doc_id, n in enumerate([0, 0, 0, 2, 2, 2, 3, 0, 0])
    ]


@pytest.mark.parametrize(
    "how", [MatchConfig(3, 70, radius=64, blocks=64), MatchConfig()]
)
def test_finds_best_windows_without_broadcast(spark, configure, how):
    configure(BROADCAST_ROWS_SETTING, 0)
    rng = random.Random(2)
    prefix = random_text(rng, 8)
    items = {
        n: f"{prefix} {random_text(rng, rng.randint(10, 90), 'abc')}" for n in range(12)
    }
    texts = {
        n: f"{random_text(rng, n % 7)} {apply_random_edits(rng, items[n % 12], n % 4)} {random_text(rng, n % 5)}"
        for n in range(150)
    }
    matches = find_matches(
        documents(spark, texts), documents(spark, items, "item_id"), how
    )
    actual = {
        (row.doc_id, row.item_id): (row.similarity, row.start)
        for row in matches.collect()
    }
    expected = brute_force.best_windows(texts, items, how.shingle_words, how.percent)
    assert actual.items() <= expected.items()
    assert len(actual) >= (1 if how.radius == 64 else 0.97) * len(expected) > 50


def test_hamming_join_returns_each_pair_within_radius_once(spark):
    rng = random.Random(3)
    indexed = [rng.getrandbits(64) for _ in range(5)]
    probes = [
        rng.choice(indexed) ^ sum(1 << bit for bit in rng.sample(range(64), n % 20))
        for n in range(1000)
    ]

    def make_df(fingerprints, id_col):
        rows = [
            (i, 9, fingerprint - 2**63) for i, fingerprint in enumerate(fingerprints)
        ]
        return create_small_df(
            spark, rows, f"{id_col} long, size int, fingerprint long"
        )

    matches = join_by_hamming_distance(
        make_df(probes, "probe"), make_df(indexed, "item"), MatchConfig()
    )
    pairs = (
        (p, i, (x ^ y).bit_count())
        for p, x in enumerate(probes)
        for i, y in enumerate(indexed)
    )
    assert collect_sorted(matches, "probe", "item", "distance") == [
        pair for pair in pairs if pair[2] <= 14
    ]


def test_simhash_sets_bits_by_weighted_majority(spark):
    tokens = create_small_df(
        spark, [(0b1100, 3), (0b1010, 2), (0b0011, 2)], "token long, weight long"
    )
    assert tokens.agg(simhash("token", "weight")).first()[0] == 0b1010


@pytest.mark.parametrize("texts", [{}, {1: "one two three four five six"}])
def test_handles_empty_documents_or_benchmark(spark, texts):
    items = {} if texts else {1: "one two three four five six"}
    flagged = flag_contaminated(
        documents(spark, texts), documents(spark, items, "item_id")
    )
    assert collect_sorted(flagged) == [(doc_id, False, 0, 0.0) for doc_id in texts]


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, medium_dir
):
    items = [row.text for row in read_table(spark, medium_dir, "benchmark").collect()]
    texts = collect_sorted(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    flagged = collect_sorted(
        jobs.contaminated_documents(spark, medium_dir), "doc_id", "contaminated"
    )
    assert flagged == [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    ]
