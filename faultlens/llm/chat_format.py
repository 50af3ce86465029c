"""Chat logs rendered as training text, without the shorter snapshots of a conversation.

Services often log a conversation again after every turn, so most logs are the beginning of
a longer one.  A rolling hash over each log's turns identifies these: a log whose last hash
is an inner hash of another log is dropped by an anti-join, and of equal logs one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_logs`` of the conversations that don't begin a longer one.

    Of logs with equal turns, the one with the smallest id stays; ``n_logs`` counts them.
    """
    hashed = turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("h"), F.xxhash64("text", "role", F.lit(1)).alias("g"))
    hashed = hashed.where("conv_id IS NOT NULL").repartition("conv_id").distinct()
    so_far = Window.partitionBy("conv_id").orderBy("turn", "h", "g")
    placed = hashed.withColumns({"at": F.row_number().over(so_far), "last": F.lead(F.lit(False), 1, True).over(so_far)})
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    rolled = placed.withColumns({"x": F.bit_xor(F.xxhash64("at", "h")).over(so_far), "y": F.bit_xor(F.xxhash64("g", "at")).over(so_far)})
    whole = rolled.where("last").groupBy("at", "x", "y").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logs"))
    inner = rolled.where("NOT last").select("at", "x", "y").distinct()
    return whole.join(inner, ["at", "x", "y"], "left_anti").select("conv_id", F.col("at").alias("n_turns"), "n_logs")


def format_chats(turns: DataFrame, begin: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns``, ``n_logs`` and its ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Each turn is rendered as
    ``begin`` role, a line break, its text and ``end``.  Markers inside a role or text get a
    space after their first character, so no turn can pose as another.  Repeated rows count
    once; turns with the same number are ordered by a hash; a null role or text is empty;
    turns without a ``conv_id`` are left out.  A conversation must fit in a task's memory, as
    it becomes one string.
    """

    def plain(column: str):
        text = F.coalesce(column, F.lit(""))
        for marker in (begin, end):
            text = F.replace(text, F.lit(marker), F.lit(marker[:1] + " " + marker[1:]))
        return text

    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    lines = turns.select("conv_id", F.struct("turn", F.xxhash64("role", "text").alias("h"), F.xxhash64("text", "role", F.lit(1)).alias("g"), F.concat(F.lit(begin), plain("role"), F.lit("\n"), plain("text"), F.lit(end + "\n")).alias("line")).alias("t"))
    chats = lines.join(maximal_conversations(turns), "conv_id").groupBy("conv_id", "n_turns", "n_logs").agg(F.array_join(F.transform(F.array_sort(F.collect_set("t")), lambda t: t.line), "").alias("text"))
    return chats
