"""Dialogues as each participant sees them, with DataFrame functions only.

For every participant the dialogue is rendered once: their own turns are those of the
assistant and are trained on, everyone else is a user with a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.llm.tables import read_documents

PART_TURNS = 256  # turn numbers in one rendered part; a longer dialogue has several


def _rendered(message: Column) -> Column:
    name = F.when(message["name"].isNotNull(), F.concat(F.lit(" name="), message["name"])).otherwise("")
    return F.concat(F.lit("<|"), message["role"], name, F.lit("|>\n"), message["content"], F.lit("\n"))


def _trained_spans(messages: Column) -> Column:
    """Where the contents to train on begin and end in the rendered text."""
    span = "array<struct<start: int, end: int>>"

    def add(done: Column, message: Column) -> Column:
        end = done["end"] + F.length(_rendered(message))
        here = F.array(F.struct((end - 1 - F.length(message["content"])).alias("start"), end.alias("end")))
        return F.struct(end.alias("end"), F.when(message["train"], F.concat(done["spans"], here)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(messages, F.struct(F.lit(0).alias("end"), F.array().cast(span).alias("spans")), add, lambda done: done["spans"])


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render ``turns (conv_id, turn, role, text)`` once per dialogue and participant.

    ``role`` names who speaks. ``system`` turns are instructions: they keep their role and
    nobody takes their part. Returns ``conv_id``, ``speaker`` (who is the assistant),
    ``part`` (from 0, for each ``part_turns`` turn numbers; later parts begin with the
    instructions of part 0), ``messages`` (role, name, content, train), ``text`` and ``spans``, the character ranges of ``text`` to train on:
    the assistant's contents, each with the newline that ends it.

    Repeated rows are taken once; turns with one number are ordered by role, then text.
    A null text is empty, a null role is the user ``unknown``, who isn't a participant, and
    turns without a number come first, in part 0. A dialogue without participants is
    rendered once, without a speaker. Turns without a conv_id form one dialogue. An empty
    table gives no rows; other columns are ignored."""
    turns = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    turns = turns.withColumn("part", F.coalesce(F.expr(f"turn div {part_turns}"), F.lit(0)))
    later = turns.where(f"turn >= {part_turns}").select(F.col("conv_id").alias("of"), F.col("part").alias("later")).distinct()
    instructions = turns.where("part = 0 and role = 'system'").join(later, F.col("conv_id").eqNullSafe(F.col("of")))
    turns = turns.unionByName(instructions.select("conv_id", "turn", "role", "text", F.col("later").alias("part")))
    speakers = turns.where("role != 'system'").select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    own = F.coalesce(F.col("role") == F.col("speaker"), F.lit(False))
    system = F.coalesce(F.col("role") == "system", F.lit(False))
    message = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("unknown")).alias("who"),
        F.col("text").alias("content"),
        F.when(system, "system").when(own, "assistant").otherwise("user").alias("role"),
        F.when(~system & ~own, F.coalesce("role", F.lit("unknown"))).alias("name"),
        own.alias("train"),
    )
    messages = F.transform(F.sort_array(F.collect_list(message)), lambda m: F.struct(m["role"], m["name"], m["content"], m["train"]))
    return (
        turns.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")), "left")
        .groupBy("conv_id", "speaker", "part")
        .agg(messages.alias("messages"))
        .select("*", F.array_join(F.transform("messages", _rendered), "").alias("text"), _trained_spans(F.col("messages")).alias("spans"))
    )


def rotated_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from each participant's side."""
    return perspectives(read_documents(spark, data_dir, "conversations"))
