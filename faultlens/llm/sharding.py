"""Shards of near-equal bytes in which copies of one text stay together.

Documents with equal texts form a group that can't be divided.  Groups are gathered into a
fixed number of bundles, large groups on their own, and the bundles are dealt out by
Karmarkar-Karp differencing: the two partial divisions with the largest spread are combined
in opposite order until one is left.
"""

from __future__ import annotations

import heapq
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlens.llm.storage import stored

BUNDLES = 4096
ROWS_A_BLOCK = 1_000_000


def karmarkar_karp(sizes: list[int], ways: int) -> list[int]:
    """The part (0 to ``ways`` - 1) of each size, so that the parts' sums are nearly equal."""
    order = count()
    # A division: the parts' sums in falling order, each with its members as nested pairs.
    heap = [(-size, next(order), [(size, at)] + [(0, None)] * (ways - 1)) for at, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        joined = sorted(((x + y, (p, q)) for (x, p), (y, q) in zip(a, reversed(b))), key=lambda part: -part[0])
        heapq.heappush(heap, (joined[-1][0] - joined[0][0], next(order), joined))
    parts = [0] * len(sizes)
    for part, (_, members) in enumerate(heap[0][2] if heap else []):
        left = [members]
        while left:
            at = left.pop()
            if isinstance(at, tuple):
                left.extend(at)
            elif at is not None:
                parts[at] = part
    return parts


def with_shards(sized: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` to rows that have a ``size`` and a 64-bit ``text_hash``; equal hashes share a shard."""
    groups = stored(sized.groupBy("text_hash").agg(F.sum("size").alias("bytes")), "text-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    # At most BUNDLES groups can be this large, so both lists below are bounded.
    alone = F.col("bytes") * BUNDLES >= total
    large = [tuple(r) for r in groups.where(alone).orderBy("text_hash").collect()]
    small = [tuple(r) for r in groups.where(~alone).groupBy(F.pmod("text_hash", F.lit(BUNDLES)).alias("bundle")).agg(F.sum("bytes")).orderBy("bundle").collect()]
    parts = karmarkar_karp([size for _, size in large + small], shards)
    spark = sized.sparkSession
    for_group = spark.createDataFrame([(h, p) for (h, _), p in zip(large, parts)], "text_hash long, group_shard int")
    for_bundle = spark.createDataFrame([(b, p) for (b, _), p in zip(small, parts[len(large) :])], "bundle long, bundle_shard int")
    rows = sized.withColumn("bundle", F.pmod("text_hash", F.lit(BUNDLES))).join(F.broadcast(for_group), "text_hash", "left").join(F.broadcast(for_bundle), "bundle", "left")
    return rows.withColumn("shard", F.coalesce("group_shard", "bundle_shard")).drop("bundle", "group_shard", "bundle_shard")


def with_slots(sharded: DataFrame, *order: str) -> DataFrame:
    """Add ``slot``: each shard's rows numbered from 0 without gaps.

    Rows are numbered in blocks, and a block starts where the one before ends.  All ``order``
    columns choose the block, so rows without an id spread over the blocks by their texts.
    """
    blocks = max(64, sharded.count() // ROWS_A_BLOCK)
    rows = sharded.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_block").agg(F.count("*").alias("n")).withColumn("_start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(*order))
    return rows.withColumn("_row", within).join(starts, ["shard", "_block"]).withColumn("slot", F.col("_start") + F.col("_row") - 1).drop("_block", "_row", "_start")


def _sized(text_column: str) -> dict:
    text = F.coalesce(text_column, F.lit(""))
    return {"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text.cast("binary")), "text_hash": F.xxhash64(text)}


def shard_table(documents: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``size`` (UTF-8 bytes and one), ``text_crc32``, ``shard`` and ``slot``.

    A null text counts as empty.  Rows with a null or repeated id are placed like any other.
    A text that alone has more than a shard's share of the bytes makes its shard larger.
    """
    rows = stored(documents.select(id_column, *(c.alias(k) for k, c in _sized(text_column).items())), "document-sizes")
    return with_slots(stored(with_shards(rows, shards), "sharded-rows"), id_column, "text_hash").drop("text_hash")


def shard_documents(documents: DataFrame, shards: int, text_column: str = "text") -> DataFrame:
    """The documents with a ``shard`` column (replaced if there is one)."""
    own = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "shard")).alias("document")
    sized = _sized(f"`{text_column}`")
    return with_shards(documents.select(own, sized["size"].alias("size"), sized["text_hash"].alias("text_hash")), shards).select("document.*", "shard")
