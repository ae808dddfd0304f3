"""Collapse logged snapshots of conversations and render the longest ones as chat text.

A chat log often holds a conversation again each time a turn was added. Every
turn gets a hash of all turns up to it. A conversation whose last hash is found
at an earlier turn of another one is a prefix of that and is dropped. Only
hashes are compared; texts are read again for the conversations that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURNS_PER_BLOCK = 256
ORDER = ["turn", "a", "b"]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ids of conversations that are no prefix of another one.

    ``turns`` has id, block, turn, and a and b, two hashes of what was said; a
    repeated row counts once. Of equal conversations the one with the lowest id
    stays. A hash of each turn and its place is combined by exclusive or, so the
    turns of a very long conversation are numbered and hashed in blocks.
    """
    rows = turns.distinct()
    earlier = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("id", "block").orderBy(*ORDER)

    counts = rows.groupBy("id", "block").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    placed = rows.join(counts, ["id", "block"]).withColumn("place", F.col("before") + F.row_number().over(inside) - 1)
    salts = ("a", "b")
    hashed = placed.select("id", "block", "place", *[F.xxhash64("place", "a", "b", F.lit(s)).alias(s) for s in salts])
    folded = hashed.groupBy("id", "block").agg(*[F.bit_xor(s).alias(s) for s in salts])
    folded = folded.select("id", "block", *[F.coalesce(F.bit_xor(s).over(earlier), F.lit(0)).alias(f"{s}0") for s in salts])
    so_far = Window.partitionBy("id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolling = hashed.join(folded, ["id", "block"]).select(
        "id", "place", *[F.bit_xor(s).over(so_far).bitwiseXOR(F.col(f"{s}0")).alias(s) for s in salts]
    ).checkpoint()

    whole = rolling.groupBy("id").agg(F.max(F.struct("place", *salts)).alias("last")).select("id", "last.*")
    firsts = whole.groupBy("place", *salts).agg(F.min("id").alias("id"))
    goes_on = rolling.join(whole.select("id", F.col("place").alias("end")), "id")
    inner = goes_on.where(F.col("place") < F.col("end")).select("place", *salts).distinct()
    return firsts.join(inner, ["place", *salts], "left_anti").select("id")


def render_chats(
    conversations: DataFrame,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    default_role: str = "user",
) -> DataFrame:
    """Chat text of the conversations that no other one continues.

    A turn is written as ``<|role|>``, a new line, its text and a new line.
    Turns are ordered by number, null first; those with one number come in the
    order of a hash of role and text, and a repeated row counts once. Returns a
    row per conversation: the id, n_turns and ``chat``. Turns without a role get
    ``default_role``, and null texts are empty. Rows without an id belong to no
    conversation and are left out. An empty table gives an empty result.
    """
    role, text = F.col(role_column), F.col(text_column)
    said = [F.xxhash64(role.isNull(), role, text.isNull(), text, F.lit(s)).alias(s) for s in ("a", "b")]
    line = F.concat(F.lit("<|"), F.coalesce(role, F.lit(default_role)), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("\n"))
    turns = conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.floor(F.coalesce(F.col(turn_column), F.lit(-1)) / TURNS_PER_BLOCK).alias("block"),
        F.col(turn_column).alias("turn"), *said, line.alias("line"),
    )
    kept = maximal_conversations(turns.drop("line"))
    # Lines are put in order within blocks of turns, and then only the blocks of a conversation.
    lines = F.array_distinct(F.sort_array(F.collect_list(F.struct(*ORDER, "line"))))
    blocks = turns.join(kept, "id", "left_semi").groupBy("id", "block").agg(lines.alias("lines")).select(
        "id", "block", F.size("lines").alias("n"), F.array_join("lines.line", "").alias("part")
    )
    parts = F.sort_array(F.collect_list(F.struct("block", "part")))
    return blocks.groupBy("id").agg(F.sum("n").alias("n_turns"), F.array_join(parts["part"], "").alias("chat")).select(
        F.col("id").alias(id_column), "n_turns", "chat"
    )
