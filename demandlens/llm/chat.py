"""Render logged conversations as training texts, each once.

Chat logs often hold a conversation several times, as snapshots that grow by a
turn or more. A snapshot adds nothing to the longest one, so it is dropped
before rendering. Every turn gets two 64-bit hashes of its place, role and
text; their running exclusive-or down a conversation is a hash of the turns so
far. A conversation whose total equals such a prefix hash of a longer one is
its snapshot, and an anti-join leaves the maximal conversations.

Everything runs as DataFrame expressions. Hashes are first combined by turn
number; their running values are taken in two levels, over stretches of
``STRETCH`` turn numbers and then inside each. Texts are rendered in parts of
``PART`` turns. The turns of longer conversations are sorted over all tasks to
find their parts, so a conversation of any length is spread over many tasks,
even if all its turns have one number or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.session import cut_lineage

# Turn numbers whose hashes are combined together.
STRETCH = 256
# Turns rendered into one text.
PART = 256
# Characters of a role or text by which turns are dealt to tasks; samples of them reach the driver.
DEALT_BY = 200
TURN_START, ROLE_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"


def snapshot_hashes(turns: DataFrame) -> DataFrame:
    """Two hashes of the conversation up to each turn, as columns a and b."""
    stretch = ["conv_id", "stretch"]
    # Equal turn numbers are one step: they enter the hash together.
    turns = turns.groupBy(*stretch, "turn").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    totals = turns.groupBy(*stretch).agg(F.bit_xor("h1").alias("t1"), F.bit_xor("h2").alias("t2"))
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*stretch, F.coalesce(F.bit_xor("t1").over(before), F.lit(0)).alias("c1"),
                            F.coalesce(F.bit_xor("t2").over(before), F.lit(0)).alias("c2"))
    upto = Window.partitionBy(*stretch).orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = turns.select(*stretch, "turn", F.bit_xor("h1").over(upto).alias("r1"), F.bit_xor("h2").over(upto).alias("r2"))
    same = [F.col("x.conv_id").eqNullSafe(F.col("y.conv_id")), F.col("x.stretch") == F.col("y.stretch")]
    return inside.alias("x").join(carried.alias("y"), same).select(
        "x.conv_id", "x.turn", F.col("r1").bitwiseXOR(F.col("c1")).alias("a"), F.col("r2").bitwiseXOR(F.col("c2")).alias("b"))


def numbered_parts(turns: DataFrame) -> DataFrame:
    """Add part, which counts every ``PART`` turns of a conversation in order."""
    order = ["conv_id", "turn", "role", "text"]
    dealt = turns.repartitionByRange("conv_id", "turn", F.substring("role", 1, DEALT_BY), F.substring("text", 1, DEALT_BY))
    # Places are read twice below and must not change in between.
    placed = cut_lineage(dealt.sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
                         .withColumn("task", F.spark_partition_id()))
    shares = placed.groupBy("conv_id", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("conv_id", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    same = [F.col("x.conv_id").eqNullSafe(F.col("y.conv_id")), F.col("x.task") == F.col("y.task")]
    return placed.alias("x").join(shares.alias("y"), same).select(
        *(f"x.{c}" for c in order), F.floor((F.col("place") + F.col("shift")) / PART).alias("part"))


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Rendered texts of the conversations that no longer one begins with.

    ``conversations`` has conv_id, turn, role and text. Of conversations with
    equal turns the one with the smallest id stays. Returns conv_id, part (from
    0, one for each 256 turns), n_turns and text; the parts of a conversation
    in order are its text. Each turn is rendered as
    ``<|im_start|>role``, a new line, its text and ``<|im_end|>``.

    Null roles and texts count as empty. Exact repeats of a turn are dropped;
    different turns with one number are all rendered, by role and text. A turn
    without a number comes first, as turn -1. Turns without a conversation id
    form one conversation with a null id. Other columns are ignored.
    """
    turns = conversations.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    turns = turns.withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    hashed = turns.select("conv_id", "stretch", "turn", F.xxhash64("turn", "role", "text").alias("h1"),
                          F.xxhash64("text", "turn", F.lit(1), "role").alias("h2"))
    whole = hashed.groupBy("conv_id").agg(F.bit_xor("h1").alias("a"), F.bit_xor("h2").alias("b"), F.max("turn").alias("last"), F.count("*").alias("size"))
    unique = whole.groupBy("a", "b").agg(F.min(F.struct(F.col("conv_id").isNull().alias("unnamed"), "conv_id", "size")).alias("first"))
    ends = whole.select("conv_id", "last").alias("w")
    prefixes = (snapshot_hashes(hashed).alias("p").join(ends, F.col("p.conv_id").eqNullSafe(F.col("w.conv_id")))
                .filter(F.col("p.turn") < F.col("w.last")).select("a", "b").distinct())
    kept = cut_lineage(unique.join(prefixes, ["a", "b"], "left_anti").select(F.col("first.conv_id").alias("kept_id"), "first.size"))
    rendered = F.concat(F.lit(TURN_START), "role", F.lit(ROLE_END), "text", F.lit(TURN_END))
    own = F.col("conv_id").eqNullSafe(F.col("kept_id"))
    columns = ["conv_id", "turn", "role", "text"]
    short = turns.join(kept.filter(F.col("size") <= PART), own, "left_semi").select(*columns, F.lit(0).cast("long").alias("part"))
    long = numbered_parts(turns.join(kept.filter(F.col("size") > PART), own, "left_semi").select(*columns))
    texts = short.unionByName(long).groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", rendered.alias("rendered")))).alias("turns"))
    return texts.select("conv_id", "part", "n_turns", F.array_join("turns.rendered", "").alias("text"))
