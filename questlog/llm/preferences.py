"""Formatting preference pairs of conversations for training.

A pair is a chosen and a rejected conversation with the same conv_id. The
turns that both begin with are rendered once, as the prompt; what follows is
each side's completion, in segments that say whether the model is trained on
them: what the assistant says is, everything else is masked.

Turns are compared turn by turn and the first difference is a grouped minimum,
so no conversation is collected for that. Rendered turns are then put together:
a pair is one row, whatever numbers its turns have. Only a conversation of more
than `TURNS_PER_ROW` turns gives several rows, so that no task holds it whole.

Defined results for odd input: a NULL role is written `unknown`, a NULL text is
empty, a NULL turn comes first; repeated rows count once; turns with the same
number are in the order of role and text; a conv_id that is NULL or on one
side only gives no row; equal conversations give a prompt and no completions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.operators.positions import with_positions

TURNS_PER_ROW = 4096
_FIRST = -(2**62)


def _side(turns: DataFrame, side: str) -> DataFrame:
    return turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(_FIRST)).alias("turn"),
                        F.struct(F.coalesce("role", F.lit("unknown")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text")).alias("message"),
                        F.lit(side).alias("side")).filter("conv_id IS NOT NULL").distinct()


def _segments(messages: Column) -> Column:
    """Each message as a masked header and its text, which is trained on if the assistant says it."""
    return F.flatten(F.transform(messages, lambda m: F.array(
        F.struct(F.concat(F.lit("<|"), m["role"], F.lit("|>\n")).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(m["text"], F.lit("<|end|>\n")).alias("text"), (m["role"] == "assistant").alias("trained")))))


def _messages(side: str) -> Column:
    return F.sort_array(F.collect_list(F.when(F.col("side") == side, F.col("message"))))


def _row(side: str) -> Column:
    return F.struct("turn", _segments(F.col(side)).alias("segments"))


def _joined(rows: str) -> Column:
    """The collected (turn, segments) of one column as one list in order."""
    return F.flatten(F.transform(F.sort_array(F.col(rows)), lambda r: r["segments"]))


def format_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """conv_id, part, prompt, chosen and rejected for two tables of conv_id, turn, role and text.

    `chosen` and `rejected` are lists of segments (text, trained). `part`
    numbers the rows of a conversation, from 0.
    """
    turns = (_side(chosen, "chosen").unionByName(_side(rejected, "rejected")).groupBy("conv_id", "turn")
             .agg(_messages("chosen").alias("chosen"), _messages("rejected").alias("rejected")))
    splits = (turns.groupBy("conv_id")
              .agg(F.min(F.when(F.col("chosen") != F.col("rejected"), F.col("turn"))).alias("split"),
                   F.max(F.size("chosen")).alias("n_chosen"), F.max(F.size("rejected")).alias("n_rejected"))
              .filter("n_chosen > 0 AND n_rejected > 0").select("conv_id", "split"))
    common = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    places = with_positions(turns.select("conv_id", "turn"), ["conv_id"], ["turn"])
    part = F.floor(F.col("position") / TURNS_PER_ROW).cast("int")
    return (turns.join(places, ["conv_id", "turn"]).join(splits, "conv_id").groupBy("conv_id", part.alias("part"))
            .agg(F.collect_list(F.when(common, _row("chosen"))).alias("prompt"),
                 F.collect_list(F.when(~common, _row("chosen"))).alias("chosen"),
                 F.collect_list(F.when(~common, _row("rejected"))).alias("rejected"))
            .select("conv_id", "part",
                    F.array_join(F.transform(_joined("prompt"), lambda s: s["text"]), "").alias("prompt"),
                    _joined("chosen").alias("chosen"), _joined("rejected").alias("rejected")))
