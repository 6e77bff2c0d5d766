"""Test URL rule matching and classifier accuracy on held-out URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from freshet.llm.jobs import DEFAULT_URL_RULES
from freshet.llm.url_filter import (
    Rule,
    classify_urls,
    lexical_features,
    match_rules,
    train_url_model,
)
from freshet.runtime.session import create_small_df
from tests.building import collect_sorted
from tests.llm.corpus import random_text, with_conflicting_columns


def pages(spark, urls):
    return with_conflicting_columns(
        create_small_df(spark, enumerate(urls), "page_id long, url string")
    )


def make_labelled_urls(spark, rows):
    return create_small_df(spark, rows, "url string, verdict string")


def test_parses_urls_and_selects_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?q=/x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "x://org/": ("org", "/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "http://É.com/de/\nx://y#z": ("É.com", "/de/\nx://y", "com/de/"),
        "http://telecom/de/": ("telecom", "/de/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    matched = match_rules(pages(spark, cases), DEFAULT_URL_RULES)
    actual = [
        row[1:] for row in collect_sorted(matched, "page_id", "host", "path", "rule")
    ]
    assert actual == list(cases.values())
    tied_rules = [Rule("allow", "org", "/"), Rule("block", "org", "/")]
    assert collect_sorted(
        match_rules(pages(spark, ["x://a.org/"]), tied_rules), "verdict"
    ) == [("block",)]


def test_lexical_features_match_hand_computed_values(spark):
    features = lexical_features(
        F.lit("x://aabb/c/12?k=1&k=2&m"), F.lit("aabb"), F.lit("/c/12")
    )
    row = spark.range(1).withColumns(features).first()
    assert (row.length, row.path_depth, row.host_entropy, row.digit_ratio) == (
        23,
        2,
        1.0,
        4 / 23,
    )
    assert (row.parameters, row.distinct_parameters) == (3, 2)


def test_model_classifies_unseen_urls_and_rules_take_precedence(spark):
    rng = random.Random(1)

    def make_example():
        domain, page = random_text(rng, 2, "abcdefghi").split()
        return rng.choice(
            [
                (f"https://{domain}.test/{page}.html", "allow"),
                (f"https://{domain}.test/{page}/{rng.randrange(99)}?page=2", "allow"),
                (f"https://{domain}.invalid/{page}.html", "block"),
                (f"https://{domain}.test/{page}.exe", "block"),
                (
                    f"https://{domain}{rng.getrandbits(30)}.test/{page}?a=1&b=2&c=3",
                    "block",
                ),
            ]
        )

    model = train_url_model(
        make_labelled_urls(spark, [make_example() for _ in range(600)])
    )
    urls, expected = zip(
        *(make_example() for _ in range(300)), ("https://ok.invalid/a.exe", "allow")
    )
    classified = classify_urls(
        pages(spark, urls), [Rule("allow", "ok.invalid", "/")], model
    )
    _, verdicts, scores = zip(
        *collect_sorted(classified, "page_id", "verdict", "block_score")
    )
    assert sum(map(str.__eq__, verdicts, expected)) > 295
    assert verdicts[-1] == "allow" and scores[-1] > 0.5


@pytest.mark.parametrize(
    ("labels", "verdict"),
    [
        ([], "allow"),
        ([(None, "block"), ("x", "allow"), ("x", "block"), ("y", None)], "block"),
    ],
)
def test_handles_edge_case_urls_dirty_rows_and_empty_input(spark, labels, verdict):
    model = train_url_model(make_labelled_urls(spark, labels))
    rows = [(None, None), (1, ""), (1, ""), (2, "x://" + "a/%41?&" * 50_000)]
    dirty_pages = with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string")
    )
    classified = collect_sorted(
        classify_urls(dirty_pages, [], model), "page_id", "rule", "verdict"
    )
    assert classified == [(page_id, None, verdict) for page_id, _ in rows]
    assert classify_urls(pages(spark, []), DEFAULT_URL_RULES, model).collect() == []
