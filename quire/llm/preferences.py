"""Preference pairs formatted for training: one shared prompt, two masked completions.

The longest common run of first turns of the chosen and the rejected
conversation is rendered once as the prompt.  What follows is rendered for each
side, with the spans a model should learn from: the assistant's own words.

Only DataFrame functions are used.  A pair is one training example and is held
in one row; nothing larger is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _side(chosen: bool) -> Column:
    """The turns of one side in order."""
    turns = F.filter("turns", lambda t: t.chosen == chosen)
    return F.transform(F.array_sort(turns), lambda t: F.struct(t.role, t.text))


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def _render(turn: Column) -> Column:
    return F.concat(_header(turn.role), turn.text, F.lit("<|end|>\n"))


def _trained_spans(turns: Column, learned_role: str) -> Column:
    """(start, end) in characters of what ``learned_role`` says, end mark included."""
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<struct<start:long,end:long>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state.at + F.length(_header(turn.role))
        stop = begin + F.length(turn.text) + F.length(F.lit("<|end|>"))
        span = F.array(F.struct(begin.alias("start"), stop.alias("end")))
        return F.struct((state.at + F.length(_render(turn))).alias("at"),
                        F.when(turn.role == learned_role, F.concat(state.spans, span))
                        .otherwise(state.spans).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state.spans)


def format_preferences(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per pair_id of ``turns`` (pair_id, chosen, turn, role, text).

    Returns pair_id, prompt_turns, prompt, and for both sides the completion and
    its trained spans.  NULL roles and texts count as empty.  Turns with equal
    numbers are ordered by role and text, repeated ones stay.  A side without
    turns, or without any after the shared ones, has an empty completion.  Rows
    whose ``chosen`` is NULL belong to neither side; other columns are not read.
    """
    blank = lambda name: F.coalesce(name, F.lit("")).alias(name)
    pairs = (turns.select("pair_id", F.struct("chosen", "turn", blank("role"), blank("text"))
                          .alias("entry"))
             .groupBy("pair_id").agg(F.collect_list("entry").alias("turns"))
             .select("pair_id", _side(True).alias("good"), _side(False).alias("bad")))
    same = F.zip_with("good", "bad", lambda a, b: a.eqNullSafe(b))
    shared = F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size("good"))
    cut = pairs.withColumn("shared", shared.cast("int"))
    rest = lambda side: F.slice(side, F.col("shared") + 1, F.greatest(F.size(side), F.lit(1)))
    parts = cut.select("pair_id", F.col("shared").alias("prompt_turns"),
                       F.slice("good", F.lit(1), F.col("shared")).alias("first"),
                       rest("good").alias("chosen"), rest("bad").alias("rejected"))
    text = lambda part: F.array_join(F.transform(part, _render), "")
    return parts.select("pair_id", "prompt_turns", text("first").alias("prompt"),
                        text("chosen").alias("chosen"),
                        _trained_spans(F.col("chosen"), learned_role).alias("chosen_trained"),
                        text("rejected").alias("rejected"),
                        _trained_spans(F.col("rejected"), learned_role).alias("rejected_trained"))
