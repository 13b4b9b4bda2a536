"""Chat formatting: collapse logged snapshots of one conversation, then render the rest.

A chat service often logs a conversation anew after every turn, so most logged
conversations are prefixes of longer ones. Rolling hashes name each prefix; anti-joins
drop the conversations whose whole text is a prefix of another, and the maximal ones are
rendered with role markers. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import tables
from tickwise.session import run_dir

#: Turn numbers that one rendered row spans; longer conversations take several rows.
PART_TURNS = 256
PREFIX = ["n", "a", "b", "c"]


def render_turn(role: Column, text: Column) -> Column:
    """One turn with its markers. Markers inside the text are opened up, so they can't end a turn."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(?=\w+\|>)", "< |")
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), plain, F.lit("<|end|>\n"))


def maximal_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Columns conv_id, part, n_turns and text of each conversation that no other extends.

    ``turns`` has conv_id, turn, role and text; turns are taken in the order of their
    numbers (null first), those of one number in the order of a hash, and repeated rows
    count once. Of equal conversations the smallest conv_id stays. Null roles and texts
    are legal and equal only to nulls; rows without a conv_id belong to no conversation.
    ``part`` is the turn number divided by ``part_turns`` (null: -1): a conversation of
    any length is spread over rows of bounded size. Other columns are left out.
    """
    spark = turns.sparkSession
    order = Window.partitionBy("conv_id", "part").orderBy("turn", "mark", "second")
    rows = (
        turns.where("conv_id is not null")
        .select(
            "conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"),
            F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).alias("part"),
        )
        # A null and an empty string differ, though a hash skips nulls.
        .withColumn("mark", F.xxhash64("role", "text", F.col("role").isNull(), F.col("text").isNull()))
        .withColumn("second", F.xxhash64(F.lit(1), "text", F.col("text").isNull(), "role", F.col("role").isNull()))
        .withColumn("again", F.struct("turn", "mark", "second").eqNullSafe(F.lag(F.struct("turn", "mark", "second")).over(order)))
        .where("not again")
        .withColumn("place", F.row_number().over(order))
    )
    path = f"{run_dir(spark, 'conversations')}/turns"
    rows.select("conv_id", "part", "place", "role", "text", "mark", "second").write.parquet(path)
    rows = spark.read.parquet(path)

    # A prefix is named by sums over its turns of three 32-bit hashes that depend on the place.
    hashes = [F.shiftright(F.xxhash64(F.lit(i), "part", "place", "mark", "second"), 32).alias(x) for i, x in enumerate("abc")]
    marks = rows.select("conv_id", "part", "place", F.lit(1).cast("long").alias("n"), *hashes)
    parts = marks.groupBy("conv_id", "part").agg(*(F.sum(x).alias(x) for x in PREFIX))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        "conv_id", "part", *(F.coalesce(F.sum(x).over(before), F.lit(0)).alias(f"before_{x}") for x in PREFIX),
        F.sum("n").over(Window.partitionBy("conv_id")).alias("total"),
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = (
        marks.select("conv_id", "part", *(F.sum(x).over(so_far).alias(x) for x in PREFIX))
        .join(carried, ["conv_id", "part"])
        .select("conv_id", "total", *((F.col(x) + F.col(f"before_{x}")).alias(x) for x in PREFIX))
    )
    whole = prefixes.where("n = total").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"))
    extended = prefixes.where("n < total").select(*PREFIX).distinct()
    kept = whole.join(extended, PREFIX, "left_anti").select("conv_id")

    shown = rows.join(kept, "conv_id", "left_semi").select("conv_id", "part", F.struct("place", render_turn(F.col("role"), F.col("text")).alias("text")).alias("turn"))
    return shown.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", "part", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("text")
    )


def chat_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations, snapshots collapsed, as training text."""
    return maximal_conversations(tables.read(spark, folder, "conversations"))
