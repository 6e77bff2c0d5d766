"""Evaluate quality rules and record the failures as a bitmask.

Texts are scanned once. The rule results hold each document's metrics and one bit per failed rule.
Any policy version or rule ablation can then be evaluated from those results alone with bitwise
operations. Only built-in Spark functions are used.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.expressions import (
    WORD_PATTERN,
    inclusive_range,
    let,
    expand_struct_once,
    extract_words,
)

# Failure predicates over the metrics. A rule's position is its bit index, and persisted results
# depend on it: append new rules at the end, and add a new rule rather than change a threshold.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "words_too_short": "word_chars < 2 * n_words",
    "words_too_long": "word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * dup_line_chars > 50 * n_chars",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "broken_encoding": "100 * n_broken_chars > word_chars",
}

# Character classes to count.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_broken_chars": r"[\x00-\x08\x0E-\x1F\x{FFFD}]",
}

_PHRASE_WORDS = 3


def build_rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails a ``strict`` rule, or more than ``tolerated`` lenient ones."""

    version: int
    strict: tuple[str, ...]
    lenient: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        within_tolerance = (
            F.bit_count(failures.bitwiseAND(build_rule_mask(self.lenient)))
            <= self.tolerated
        )
        return (
            failures.bitwiseAND(build_rule_mask(self.strict)) == 0
        ) & within_tolerance


BASE_POLICY = Policy(1, ("too_few_words", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    strict=(
        *BASE_POLICY.strict,
        "many_symbols",
        "shouting",
        "repeated_lines",
        "broken_encoding",
    ),
    lenient=("words_too_short", "words_too_long", "mostly_digits"),
    tolerated=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text metrics and ``failures`` (one bit per rule) for each input row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by any trigram that occurs more than once
    in the text. Null text is treated as empty: all metrics are 0 and it fails ``too_few_words``.
    Each row is evaluated independently on its full text, so null and duplicate ids pass through
    unchanged. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = let(
        extract_words(text),
        lambda words: let(lines, lambda x: _compute_text_metrics(text, words, x)),
    )
    failure_bits = (
        F.expr(predicate).cast("long") * build_rule_mask([name])
        for name, predicate in RULES.items()
    )
    return docs.select("doc_id", expand_struct_once(metrics)).withColumn(
        "failures", reduce(lambda left, right: left.bitwiseOR(right), failure_bits)
    )


def apply_policy(rule_results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy_version`` to the rule results, overwriting any existing values."""
    policy_columns = {
        "kept": policy.keeps(F.col("failures")),
        "policy_version": F.lit(policy.version),
    }
    return rule_results.withColumns(policy_columns)


def compute_rule_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Measure the impact of each rule under each policy. Empty input returns no rows.

    ``n_failing`` counts documents that fail the rule, and ``n_kept`` those that pass the policy.
    Disabling the rule would retain ``n_regained`` more documents with ``words_regained`` words.
    The input is pre-aggregated by failure bitmask, which has low cardinality.
    """
    counts_by_mask = rule_results.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    failures = F.col("failures")
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            (failures.bitwiseAND(build_rule_mask([rule])) != 0).alias("fails"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~build_rule_mask([rule]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in RULES
    ]
    is_regained = F.col("kept_without") & ~F.col("kept")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        counts_by_mask.select("docs", "words", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("docs", F.col("fails")).alias("n_failing"),
            sum_if("docs", F.col("kept")).alias("n_kept"),
            sum_if("docs", is_regained).alias("n_regained"),
            sum_if("words", is_regained).alias("words_regained"),
        )
    )


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    distinct_lines = F.array_distinct(lines)
    metrics = {
        "n_chars": F.length(text),
        "n_words": F.size(words),
        "word_chars": _count_characters(words),
        "n_dup_lines": F.size(lines) - F.size(distinct_lines),
        "dup_line_chars": _count_characters(lines) - _count_characters(distinct_lines),
        "n_repeat_words": let(_repeated_phrase_starts(words), _count_covered_words),
        **{
            name: F.regexp_count(text, F.lit(pattern))
            for name, pattern in _COUNT_PATTERNS.items()
        },
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_characters(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def _repeated_phrase_starts(words: Column) -> Column:
    """Return the start indices of phrases that occur more than once, in ascending order.

    Sorting integers is much cheaper than sorting phrases, so each phrase's hash and start index are
    packed into one long. Only phrases with a duplicate hash are then compared word by word.
    """

    def get_phrase_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_PHRASE_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_phrase_words(start)).cast("long"), 32).bitwiseOR(
            start
        )

    def unpack_phrase(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_phrase_words(start)).alias("phrase"),
            start.alias("start"),
        )

    hashed = F.transform(
        inclusive_range(F.lit(0), F.size(words) - _PHRASE_WORDS), pack_hash_and_start
    )
    candidates = _filter_duplicate_items(
        hashed, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_duplicate_items(
        F.transform(candidates, unpack_phrase), lambda item: item["phrase"]
    )
    return F.sort_array(repeated["start"])


def _filter_duplicate_items(items: Column, key) -> Column:
    """Return the items whose key is not unique. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by phrases at the ascending ``starts``, counting overlaps once."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_PHRASE_WORDS)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
