"""Preference pairs for training: one prompt, and a chosen and a rejected completion with loss masks.

The prompt is the longest run of turns with which both conversations begin.  It is rendered once.  Each
completion is a list of segments that say whether they are learned from: what the assistant says is, turn
headers and the words of others are not.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, HEADER_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>"
LEARNED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit(HEADER_END))


def _segments(turns: Column) -> Column:
    """Two segments for each turn, its header and its text, and whether each is learned from."""
    def parts(turn: Column) -> Column:
        learned = turn["role"] == LEARNED_ROLE
        return F.array(
            F.struct(_header(turn).alias("text"), F.lit(False).alias("learned")),
            F.struct(F.concat(turn["text"], F.lit(TURN_END)).alias("text"), learned.alias("learned")),
            F.struct(F.lit("\n").alias("text"), F.lit(False).alias("learned")))
    return F.flatten(F.transform(turns, parts))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(_header(turn), turn["text"], F.lit(TURN_END + "\n"))), "")


def _turns(side: str) -> Column:
    """The turns of one side in order; exact copies of a turn count once."""
    turn = F.when(F.col("side") == side, F.struct("turn", "role", "text"))
    return F.transform(F.array_sort(F.collect_set(turn)), lambda one: F.struct(one["role"].alias("role"), one["text"].alias("text")))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the chosen and the rejected version of each conversation.

    Both need ``conv_id``, ``turn``, ``role`` and ``text``, a row for each turn; other columns are ignored.
    Returns ``conv_id``, ``prompt_turns``, ``prompt``, and ``chosen`` and ``rejected`` as arrays of segments
    ``(text, learned)``.  A null role or text counts as empty.  Repeated rows count once, and different turns
    with one number stand in the order of role and text.  If one side is missing or begins the other, its
    completion is empty; equal conversations are all prompt.  Empty tables give an empty one.
    """
    columns = ["conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")]
    both = (chosen.select(*columns, F.lit("chosen").alias("side"))
            .unionByName(rejected.select(*columns, F.lit("rejected").alias("side"))))
    pairs = both.groupBy("conv_id").agg(_turns("chosen").alias("chosen"), _turns("rejected").alias("rejected"))
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda one, two: one.eqNullSafe(two)), False)
    common = F.when(differs == 0, F.size("chosen")).otherwise(differs - 1).cast("int")

    def rest(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))

    return pairs.withColumn("prompt_turns", common).select(
        "conv_id", "prompt_turns", _rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _segments(rest("chosen")).alias("chosen"), _segments(rest("rejected")).alias("rejected"))
