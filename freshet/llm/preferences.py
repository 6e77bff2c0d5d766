"""Format preference pairs as training text: one prompt and two completions with loss masks.

Uses only built-in Spark functions, and formatting requires no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.expressions import let, expand_struct_once


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns; defaults to ChatML.

    A turn renders as ``before_role + role + after_role + text + end + between``. The loss mask
    covers the text and end marker of each ``trained_role`` turn.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"

    def opening(self, turn: Column) -> Column:
        """Return the role header that precedes a turn's text."""
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """Render the turns as a single string."""
        suffix = F.lit(self.end + self.between)
        rendered = F.transform(
            turns, lambda x: F.concat(self.opening(x), x["text"], suffix)
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as spans of the :meth:`render` output, in 0-based code points."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            begin = acc["at"] + F.length(self.opening(turn))
            end = begin + F.length(turn["text"]) + len(self.end)
            appended = F.array_append(
                acc["spans"], F.struct(begin.alias("begin"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct((end + len(self.between)).alias("at"), spans.alias("spans"))

        empty_spans = F.array().cast("array<struct<begin:int, end:int>>")
        initial = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial, accumulate_spans)["spans"]


def collect_turns(turns: DataFrame) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``turns`` per conversation.

    Duplicate rows are removed. Null turn numbers sort first, and ties are broken by role and text.
    Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    grouped = turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id")
    ordered = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return grouped.agg(
        F.transform(ordered, lambda turn: turn.dropFields("turn")).alias("turns")
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split each preference pair into a shared prompt and two completions.

    Input rows have ``pair_id``, ``chosen`` and ``rejected`` (arrays of ``role`` and ``text``). The
    longest common prefix of the two sides, ``n_prompt_turns`` long, is rendered once as ``prompt``.
    The rest of each side is its completion, ``chosen`` or ``rejected``, with a loss mask; prompt
    and completion together form the full conversation. ``status`` is ``identical`` if the sides
    are equal, ``no_reply`` if either loss mask is empty, and ``ok`` otherwise.

    A null side has no turns, null turns are skipped, a null role becomes ``unknown`` and a null
    text becomes empty. Nothing is truncated. Rows are formatted independently, so null and
    duplicate ids pass through unchanged. Other columns are ignored.
    """
    sides = ("chosen", "rejected")
    normalized = pairs.select(
        "pair_id",
        expand_struct_once(F.struct(*(_normalize_turns(x).alias(x) for x in sides))),
    )
    n_shared = F.col("n_prompt_turns")
    with_prefix_length = normalized.select(
        "*",
        expand_struct_once(
            F.struct(_common_prefix_length(*sides).alias("n_prompt_turns"))
        ),
    )

    def build_completion(side: str) -> Column:
        def render_with_mask(turns: Column) -> Column:
            return F.struct(
                template.render(turns).alias(side),
                template.mask(turns).alias(f"{side}_mask"),
            )

        return let(F.slice(side, n_shared + 1, F.size(side)), render_with_mask).alias(
            f"{side}_side"
        )

    formatted = with_prefix_length.select(
        "pair_id",
        n_shared,
        template.render(F.slice("chosen", 1, n_shared)).alias("prompt"),
        *map(build_completion, sides),
    ).select("pair_id", n_shared, "prompt", "chosen_side.*", "rejected_side.*")
    status = (
        F.when(F.col("chosen") == F.col("rejected"), "identical")
        .when(F.least(F.size("chosen_mask"), F.size("rejected_mask")) == 0, "no_reply")
        .otherwise("ok")
    )
    return formatted.withColumn("status", status)


def _normalize_turns(side: str) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit("unknown"))
        text = F.coalesce(turn["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.coalesce(F.transform(F.array_compact(side), fill_nulls), F.array())


def _common_prefix_length(left: str, right: str) -> Column:
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")
