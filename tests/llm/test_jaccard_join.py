"""Test the Jaccard join and connected components against a brute-force all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F

from freshet.llm.components import connected_components
from freshet.llm.jaccard_join import (
    PrefixIndex,
    near_duplicate_groups,
    find_similar_pairs,
)
from freshet.runtime.session import create_small_df
from tests.building import collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_text,
    make_dirty_documents,
)


def make_near_duplicates(seed: int) -> dict[int, str]:
    """Generate near-duplicate chains and clusters around the threshold, some with very few words."""
    rng, texts = random.Random(seed), []
    for n_words, alphabet in [
        (12, "ab"),
        (40, "ab"),
        (60, "abcdef"),
        (150, "abcdef"),
        (400, "xyz"),
    ]:
        variants = [random_text(rng, n_words, alphabet)]
        for _ in range(50):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + n_words // 60)
                )
            )
        texts += variants
    return dict(zip(rng.sample(range(10_000), len(texts)), texts))


def expected_groups(texts, shingle_size, threshold_pct):
    component_by_id = brute_force.components(
        texts, brute_force.links(texts, shingle_size, threshold_pct)
    )
    return sorted(
        (x, len(brute_force.shingle_set(texts[x], shingle_size)), component_by_id[x])
        for x in texts
    )


def test_handles_edge_case_texts_and_dirty_rows(spark):
    rng = random.Random(1)
    twelve_words = "a b c d e f g h i j k l"
    long_text = random_text(rng, 50_000)
    texts = {
        -3: None,
        1: "",
        2: " \t\r\n",
        3: " \t\r\n",
        4: "One\x0bTWO",
        5: " one  two ",
        6: "two one",
        7: "É",
        8: "é",
        9: "no\u00a0break here",
        # Jaccard similarity is exactly 90% for (10, 11) and just below that for (11, 12).
        10: twelve_words,
        11: twelve_words[:-2],
        12: twelve_words[:-4],
        13: "la la la la la la",
        14: "la la la",
        15: long_text,
        2**40: apply_random_edits(rng, long_text, 200),
    }
    groups = collect_sorted(
        near_duplicate_groups(make_dirty_documents(spark, texts), 3, 90)
    )
    assert groups == expected_groups(texts, 3, 90)
    assert [(x, root) for x, _, root in groups if x != root] == [
        (5, 4),
        (11, 10),
        (14, 13),
        (2**40, 15),
    ]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups_match_brute_force(spark, width, percent):
    texts = make_near_duplicates(width)
    groups = near_duplicate_groups(documents(spark, texts), width, percent)
    assert collect_sorted(groups) == expected_groups(texts, width, percent)


def test_salting_shingles_preserves_components(spark, plans_for_large_data):
    texts = make_near_duplicates(7)
    groups = near_duplicate_groups(documents(spark, texts), 3, 90)
    assert collect_sorted(groups) == expected_groups(texts, 3, 90)


@pytest.mark.parametrize(("width", "percent"), [(1, 60), (3, 90)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, width, percent):
    texts = make_near_duplicates(percent)
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    pairs, members = find_similar_pairs(documents(spark, texts), width, percent)
    distinct_texts = {doc_id: text for text, doc_id in min_id_by_text.items()}
    assert collect_sorted(pairs, "x", "y") == sorted(
        brute_force.links(distinct_texts, width, percent)
    )
    assert collect_sorted(members) == sorted(
        (doc_id, min_id_by_text[text]) for doc_id, text in texts.items()
    )


def test_prefix_length_adapts_and_large_cluster_avoids_all_pairs(spark):
    rng = random.Random(2)
    base_text = random_text(rng, 300)
    common_suffix = random_text(rng, 90)
    texts = {doc_id: apply_random_edits(rng, base_text, 1) for doc_id in range(600)}
    # Each pair has just enough rare shingles for the shortest prefix; all pairs share the rest.
    for first_id in range(1000, 1200, 2):
        texts[first_id] = f"{random_text(rng, 10)} {common_suffix}"
        texts[first_id + 1] = texts[first_id] + " "
    index = PrefixIndex(documents(spark, texts), 3, 90)
    avg_matches = index.prefixes.groupBy(F.col("doc_id") < 1000).agg(F.avg("matches"))
    (_, avg_pair_matches), (_, avg_cluster_matches) = collect_sorted(avg_matches)
    assert avg_pair_matches == 1 and avg_cluster_matches > 3

    centre_pairs = index.pairs_with_centres()
    components = connected_components(index.verify(centre_pairs).select("x", "y"))
    assert (
        components.filter("component = 0").count()
        == len(set(list(texts.values())[:600])) - 1
    )
    assert centre_pairs.count() + index.pairs_across(components).count() < 20 * len(
        texts
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, {})).collect() == []


def test_connected_components_with_long_chain_hub_and_self_loop(spark):
    chain = random.Random(3).sample(range(100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(200, 900)),
        (1000, 1000),
        (500, 200),
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(create_small_df(spark, edges, "a long, b long"))
    assert collect_sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
