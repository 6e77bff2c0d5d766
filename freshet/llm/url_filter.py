"""Allow or block URLs before reading their pages, using curated rules with a boosted-tree fallback.

The model uses only features derived from the URL: lengths, depth, digits, entropy, query
parameters, and the block rates of labelled URLs with the same host suffix and file suffix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.boosting import BoostedTrees, BoostingConfig, fit_boosted_trees
from freshet.llm.expressions import expand_struct_once
from freshet.llm.staging import Staged
from freshet.llm.urls import extract_host, extract_path, extract_query

# Pseudo-count for smoothing each suffix's block rate towards the overall rate.
_PRIOR_LABELS = 20

# Maps each suffix kind to its source column and extraction regex.
_SUFFIX_PATTERNS = {
    "host_suffix": ("host", r"\.([a-z0-9-]{1,63})\.?(?::[0-9]*)?\z"),
    "file_suffix": ("path", r"\.([A-Za-z0-9]{1,8})\z"),
}


class Rule(NamedTuple):
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, with the labelled and blocked URL counts for each suffix kind."""

    trees: BoostedTrees
    suffix_counts: dict[str, Staged]
    block_rate: float


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Find the longest matching rule for each page. Block rules win ties.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``. The last two are
    null if no rule matches.
    """
    host, path = F.col("host"), F.col("path")
    ranked_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in ranked_rules
    )
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return _with_url_parts(pages, "page_id").withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def train_url_model(
    labelled: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train a model on ``url`` and ``verdict``, ignoring verdicts other than allow and block.

    URLs are deduplicated, and block takes precedence when labels conflict. Suffix counts cover all
    labelled URLs, while the trees are fitted on at most ``config.max_rows`` of them. With no
    labels, all scores are 0.5.
    """
    by_url = labelled.filter(F.col("verdict").isin("allow", "block")).groupBy("url")
    label = F.max(F.col("verdict") == "block").cast("int").alias("label")
    urls = Staged(
        _with_url_parts(by_url.agg(label), "label"),
        "labelled-urls",
        rate=F.avg("label"),
    )
    suffix_counts = {
        kind: Staged(
            urls.rows.groupBy(_extract_suffix(kind).alias(kind)).agg(
                F.count("*").alias(f"{kind}_labelled"),
                F.sum("label").alias(f"{kind}_blocked"),
            ),
            "suffix-counts",
        )
        for kind in _SUFFIX_PATTERNS
    }
    block_rate = urls.figures["rate"] or 0.0
    training_df = _with_features(
        urls.rows, suffix_counts, block_rate
    ).withColumnRenamed("url", "key")
    model = UrlModel(fit_boosted_trees(training_df, config), suffix_counts, block_rate)
    urls.discard()
    return model


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    A matching rule determines the verdict; otherwise the URL is blocked if its score exceeds
    ``threshold``. A null URL, or one without ``://``, has an empty host and path and is classified
    by the model. Rows are classified independently, so null and duplicate ids are preserved. Other
    columns are ignored.
    """
    features_df = _with_features(
        match_rules(pages, rules), model.suffix_counts, model.block_rate
    )
    scored_df = features_df.withColumn(
        "block_score", model.trees.probability("features")
    )
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    verdict = F.coalesce("verdict", model_verdict).alias("verdict")
    return scored_df.select("page_id", "host", "path", "rule", verdict, "block_score")


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the lexical features of a non-null URL, keyed by feature name."""
    query = extract_query(url)
    param_names = F.regexp_extract_all(query, F.lit(r"(?:^|&)([^&=]+)"))
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "digit_ratio": _match_ratio(url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "host_hyphens": _count_matches(host, "-"),
        "path_vowel_ratio": _match_ratio(path, "[aeiou]"),
        "escapes": _count_matches(url, "%[0-9A-Fa-f]{2}"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.size(param_names),
        "distinct_parameters": F.size(F.array_distinct(param_names)),
    }


def _with_url_parts(df: DataFrame, passthrough_col: str) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    parts = F.struct(
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    return df.select(passthrough_col, expand_struct_once(parts))


def _with_features(
    urls: DataFrame, suffix_counts: dict[str, Staged], block_rate: float
) -> DataFrame:
    features = list(
        lexical_features(F.col("url"), F.col("host"), F.col("path")).values()
    )
    for kind, counts in suffix_counts.items():
        urls = urls.withColumn(kind, _extract_suffix(kind)).join(
            counts.as_lookup(), kind, "left"
        )
        n_labelled = F.zeroifnull(f"{kind}_labelled")
        n_blocked = F.zeroifnull(f"{kind}_blocked")
        smoothed_rate = (n_blocked + _PRIOR_LABELS * block_rate) / (
            n_labelled + _PRIOR_LABELS
        )
        features += [F.length(kind), F.log1p(n_labelled), smoothed_rate]
    return urls.withColumn(
        "features", F.array(*(feature.cast("float") for feature in features))
    )


def _extract_suffix(kind: str) -> Column:
    return F.lower(F.regexp_extract(*_SUFFIX_PATTERNS[kind], 1))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return _count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits."""
    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)))
    probs = F.transform(
        characters, lambda c: 1 - F.length(F.replace(text, c)) / F.length(text)
    )
    return F.aggregate(
        probs, F.lit(0.0), lambda acc, p: acc - F.zeroifnull(p * F.log2(p))
    )
