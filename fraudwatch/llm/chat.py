"""Chat formatting from every participant's view.

A dialogue is rendered once for each speaker: that speaker's turns become the
assistant's, the others appear as named users, and the training mask covers only
the assistant's words. A dialogue is rendered whole up to a stated length; longer
ones come in parts, each of which starts with the dialogue's instructions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART_TURNS = 4096


def escaped(text: str | Column) -> Column:
    """Text in which the template's own markers can't occur; null becomes empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, system: str = "system", part_turns: int | None = PART_TURNS) -> DataFrame:
    """Render (conv_id, turn, speaker, text) once for each speaker as the assistant.

    Returns (conv_id, part, assistant, text, mask, turns): ``mask`` lists the
    (start, length) in code points of what the assistant says, end marker included.
    A part holds the turns of ``part_turns`` successive turn numbers; None keeps
    every dialogue whole, however long. Later parts begin with the ``system`` turns
    of the first part that has some, and ``turns`` counts these too. Equal rows
    count once; turns that share a number stand in the order of speaker and text,
    null numbers first. ``system`` and null speakers are no participants: their
    turns are context in every view, and a dialogue without others gives no rows.
    """
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)) if part_turns else F.lit(0)
    part = part.cast("bigint")
    rows = turns.select("conv_id", "turn", "speaker", "text").distinct().withColumn("part", part)
    said = F.array_sort(F.collect_list(F.struct("turn", "speaker", escaped("text").alias("text"))))
    parts = rows.groupBy("conv_id", "part").agg(said.alias("said"))
    rules = parts.select("conv_id", "part", F.filter("said", lambda t: t["speaker"] == system).alias("rules"))
    rules = rules.where(F.size("rules") > 0).groupBy("conv_id").agg(
        F.min("part").alias("rules_part"), F.min_by("rules", "part").alias("rules"))
    speakers = turns.where(F.col("speaker") != system).select("conv_id", F.col("speaker").alias("assistant")).distinct()
    speakers = speakers.join(rules, speakers["conv_id"].eqNullSafe(rules["conv_id"]), "left").select(
        speakers["conv_id"], "assistant", "rules_part", "rules")
    said = F.when(F.col("part") > F.col("rules_part"), F.concat("rules", "said")).otherwise(F.col("said"))
    same = parts["conv_id"].eqNullSafe(speakers["conv_id"])
    views = parts.join(speakers, same).select(parts["conv_id"], "part", "assistant", said.alias("said"))

    def head(turn: Column) -> Column:
        speaker = F.coalesce(turn["speaker"], F.lit(system))
        named = F.concat(F.lit("user name="), escaped(speaker))
        role = F.when(speaker == F.col("assistant"), "assistant").when(speaker == system, system).otherwise(named)
        return F.concat(F.lit(START), role, F.lit("\n"))

    pieces = F.transform("said", lambda t: F.struct(
        head(t).alias("head"),
        F.concat(t["text"], F.lit(END)).alias("body"),
        F.coalesce(t["speaker"] == F.col("assistant"), F.lit(False)).alias("own"),
    ))
    rendered = views.select("conv_id", "part", "assistant", pieces.alias("pieces"))

    def add(state: Column, piece: Column) -> Column:
        start = state["end"] + F.length(piece["head"])
        span = F.struct(start.alias("start"), F.length(piece["body"]).alias("length"))
        mask = F.when(piece["own"], F.concat(state["mask"], F.array(span))).otherwise(state["mask"])
        return F.struct((start + F.length(piece["body"]) + 1).alias("end"), mask.alias("mask"))

    empty = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))
    lines = F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n")))
    return rendered.select(
        "conv_id", "part", "assistant", F.array_join(lines, "").alias("text"),
        F.aggregate("pieces", empty, add)["mask"].alias("mask"), F.size("pieces").alias("turns"),
    )
