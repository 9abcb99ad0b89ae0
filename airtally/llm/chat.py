"""Turning rows of chat turns into training texts with a loss mask, in built-in functions alone.

The input has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored. Turns
are ordered by ``turn``, null last, and ties by role and text. Repeated rows are repeated turns. A
null text or role is empty, and the rows with a null ``conv_id`` are one conversation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.chat_template import INSTRUCT, START, ChatTemplate, segment
from airtally.llm.columns import let, text_or_empty

TURNS_PER_PART = 1024
REJECTED = -1


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """One row per conversation: its ``segments``, their joined ``text``, and its validity.

    Conversations that :func:`validate_turn_order` faults are formatted in full too, so that the
    caller decides what to drop. A row holds a whole conversation, as a training example must;
    :func:`turn_segments` serves conversations of any length.
    """
    placed = F.struct(_turn_sort_key().alias("place"), "role", "text", "segments")
    ordered = F.flatten(F.sort_array(F.collect_list(placed))["segments"])
    segments = F.array_prepend(ordered, segment(F.lit(template.beginning), False))
    key = F.struct("conv_id").alias("key")
    chats = (
        with_turn_segments(turns, template).groupBy(key).agg(segments.alias("segments"))
    )
    verdicts = validate_turn_order(turns, template).select(key, "*")
    formatted = verdicts.join(chats, "key").drop("key")
    return formatted.withColumn("text", F.concat_ws("", "segments.text"))


def with_turn_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Each turn with the (``text``, ``loss``) ``segments`` that its role emits."""
    filled = turns.select(
        "conv_id", "turn", *(text_or_empty(n).alias(n) for n in ("role", "text"))
    )
    return filled.withColumn(
        "segments", template.segments(F.col("role"), F.col("text"))
    )


def validate_turn_order(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Run the template's machine over each conversation's roles.

    A conversation ``is_valid`` if the machine has a move for every turn; if not, ``bad_turn`` is
    the first without one. It ``is_complete`` if it also ends in a final state. A long conversation
    is cut into parts that are each run from every state, and only their outcomes are chained.
    """
    states = list(template.moves)

    def status(state: Column | int, bad_turn: Column | None = None) -> Column:
        return F.struct(
            F.lit(state).alias("state"), F.lit(bad_turn).cast("long").alias("bad_turn")
        )

    def move(now: Column, turn: Column) -> Column:
        after = F.when(now["state"] == REJECTED, now)
        for number, state in enumerate(states):
            for role, target in template.moves[state].items():
                applies = (now["state"] == number) & (turn["role"] == role)
                after = after.when(applies, status(states.index(target)))
        return after.otherwise(status(REJECTED, turn["place"]["turn"]))

    def chain(now: Column, part: Column) -> Column:
        return F.when(now["state"] == REJECTED, now).otherwise(
            part["outcomes"][now["state"]]
        )

    roles = F.collect_list(
        F.struct(_turn_sort_key().alias("place"), text_or_empty("role").alias("role"))
    )
    part = F.struct(
        F.isnull("turn").alias("last"), F.expr(f"turn div {turns_per_part}").alias("n")
    )
    parts = turns.groupBy("conv_id", part.alias("part")).agg(
        F.sort_array(roles).alias("roles")
    )
    outcomes = let(
        F.col("roles"),
        lambda said: F.transform(
            F.lit(list(range(len(states)))),
            lambda state: F.aggregate(said, status(state), move),
        ),
    )
    in_order = F.sort_array(F.collect_list(F.struct("part", "outcomes")))
    ends = (
        parts.select("conv_id", "part", outcomes.alias("outcomes"))
        .groupBy("conv_id")
        .agg(F.aggregate(in_order, status(states.index(START)), chain).alias("end"))
    )
    return ends.select(
        "conv_id",
        (F.col("end.state") != REJECTED).alias("is_valid"),
        F.col("end.state")
        .isin(*map(states.index, template.final_states))
        .alias("is_complete"),
        "end.bad_turn",
    )


def loss_text(segments: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """All text under the loss mask, unescaped and in order."""
    trained = F.filter(segments, lambda piece: piece["loss"])
    return F.concat_ws(
        "", F.transform(trained, lambda piece: template.unescape(piece["text"]))
    )


def _turn_sort_key() -> Column:
    return F.struct(F.isnull("turn").alias("last"), "turn")
