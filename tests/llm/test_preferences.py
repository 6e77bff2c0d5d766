"""Test preference pair formatting. All conversations are synthetic."""

import random
from itertools import takewhile

from freshet.llm.preferences import ChatTemplate, format_preferences, collect_turns
from freshet.runtime.session import create_small_df
from tests.building import collect_sorted
from tests.comparing import get_executed_plan
from tests.llm.corpus import with_conflicting_columns

TURNS_TYPE = "array<struct<role:string, text:string>>"
PLAIN_TEMPLATE = ChatTemplate(before_role="[", after_role="]", end="$", between=" ")


def make_pairs_df(spark, rows):
    df = create_small_df(
        spark, rows, f"pair_id long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
    )
    return with_conflicting_columns(df).withColumn("prompt", df["pair_id"])


def test_formatted_pair_matches_hand_computed_values(spark):
    prompt = [("user", "Hi 😀")]
    rows = [
        (
            1,
            [*prompt, ("assistant", "é😀")],
            [*prompt, ("assistant", ""), ("user", "?")],
        )
    ]
    formatted = format_preferences(make_pairs_df(spark, rows))
    assert formatted.first().asDict(recursive=True) == {
        "pair_id": 1,
        "n_prompt_turns": 1,
        "prompt": "<|im_start|>user\nHi 😀<|im_end|>\n",
        "chosen": "<|im_start|>assistant\né😀<|im_end|>\n",
        "chosen_mask": [{"begin": 22, "end": 34}],
        "rejected": "<|im_start|>assistant\n<|im_end|>\n<|im_start|>user\n?<|im_end|>\n",
        "rejected_mask": [{"begin": 22, "end": 32}],
        "status": "ok",
    }
    assert "Python" not in get_executed_plan(
        formatted
    ) and "Exchange" not in get_executed_plan(formatted)


def test_random_pairs_split_at_first_differing_turn(spark):
    rng = random.Random(1)

    def random_turns():
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["", "a", "😀b"]))
            for _ in range(rng.randrange(4))
        ]

    rows = [
        (n, (prefix := random_turns()) + random_turns(), prefix + random_turns())
        for n in range(300)
    ]
    for row in format_preferences(make_pairs_df(spark, rows), PLAIN_TEMPLATE).collect():
        _, chosen, rejected = rows[row.pair_id]
        n_shared = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
        )
        assert row.n_prompt_turns == n_shared
        for side, turns in (("chosen", chosen), ("rejected", rejected)):
            assert row.prompt + row[side] == "".join(
                f"[{role}]{text}$ " for role, text in turns
            )
            loss_targets = [
                f"{text}$" for role, text in turns[n_shared:] if role == "assistant"
            ]
            assert [
                row[side][begin:end] for begin, end in row[f"{side}_mask"]
            ] == loss_targets


def test_handles_nulls_duplicates_long_texts_and_empty_input(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, None, []),
        (1, [None, (None, None)], [("unknown", "")]),
        (1, [None, (None, None)], [("unknown", "")]),
        (2, [("assistant", "a")], None),
        (3, [("assistant", long_text + "a")], [("assistant", long_text + "b")]),
    ]
    formatted = format_preferences(make_pairs_df(spark, rows), PLAIN_TEMPLATE)
    assert collect_sorted(formatted, "pair_id", "prompt", "chosen", "status") == [
        (None, "", "", "identical"),
        (1, "[unknown]$ ", "", "identical"),
        (1, "[unknown]$ ", "", "identical"),
        (2, "", "[assistant]a$ ", "no_reply"),
        (3, "", f"[assistant]{long_text}a$ ", "ok"),
    ]
    assert format_preferences(make_pairs_df(spark, [])).collect() == []


def test_collect_turns_sorts_and_deduplicates(spark):
    rows = [(1, 1, "b", "x"), (1, 1, "b", "x"), (1, 1, "a", None), (1, None, "c", "y")]
    schema = "conv_id long, turn long, role string, text string"
    turns = with_conflicting_columns(
        create_small_df(spark, [*rows, (None, 0, "a", "z")], schema)
    )
    assert collect_turns(turns).collect() == [
        (1, [("c", "y"), ("a", None), ("b", "x")])
    ]
