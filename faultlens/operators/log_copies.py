"""Log excerpts that repeat another excerpt, wholly or nearly.

Numbers and spacing are set aside first.  An excerpt is then the set of its pairs of consecutive
lines.  Excerpts with equal sets find each other by grouping.  The others are looked up by their
rarest line pairs: two sets of which a given share is equal must have one of these in common, so
the search misses nothing, and lines that fill many logs bring no excerpts together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

EXCERPT = ["source", "chunk_id"]


def plain_lines(text: Column) -> Column:
    """The lines of a log that aren't blank, with each number as 0 and single spaces."""

    def plain(line: Column) -> Column:
        return F.trim(F.regexp_replace(F.regexp_replace(line, "[0-9]+", "0"), "[\\t\\x0B-\\x0D ]+", " "))

    return F.filter(F.transform(F.split(text, "\n"), plain), lambda line: line != "")


def line_pairs(lines: Column) -> Column:
    """Sorted hashes of the distinct pairs of consecutive lines; of the line itself if there is one only."""
    pairs = F.transform(lines, lambda line, at: F.xxhash64(line, F.get(lines, at + 1)))
    return F.array_sort(F.array_distinct(F.when(F.size(lines) > 1, F.slice(pairs, 1, F.size(lines) - 1)).otherwise(pairs)))


def rarest_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """``digest``, ``n`` and ``pair`` for the rarest pairs of each set, as many as may differ at ``threshold``, and one."""
    pairs = sets.select("digest", F.size("pairs").alias("n"), F.explode("pairs").alias("pair"))
    spread = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    # Pairs of a single set can't lead to another, but they take up room at the front.
    ranked = pairs.join(spread, "pair").groupBy("digest", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "pair"))).alias("shared"))
    needed = F.ceil(F.col("n") * threshold - 1e-9).cast("int")
    front = F.slice("shared", 1, F.greatest(F.size("shared") - needed + 1, F.lit(0)))
    return ranked.select("digest", "n", F.explode(front).alias("p")).select("digest", "n", "p.pair")


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """For each set with ``alone``, the most similar other one at or above ``threshold``: ``digest``, ``other``, ``similarity``."""
    front = stored(rarest_pairs(sets, threshold), "rare-line-pairs")
    other = front.select(F.col("digest").alias("other"), F.col("n").alias("m"), "pair")
    close = (F.col("digest") != F.col("other")) & (F.least("n", "m") >= F.greatest("n", "m") * threshold - 1e-9)
    wanted = front.join(sets.where("alone").select("digest"), "digest", "left_semi")
    found = wanted.join(other, "pair").where(close).select("digest", "other").distinct()
    both = found.join(sets.select("digest", "pairs"), "digest").join(sets.select(F.col("digest").alias("other"), F.col("pairs").alias("more")), "other")
    common = both.select("digest", "other", F.size(F.array_intersect("pairs", "more")).alias("common"), (F.size("pairs") + F.size("more")).alias("total"))
    scored = common.withColumn("similarity", F.col("common") / (F.col("total") - F.col("common"))).where(F.col("similarity") >= threshold)
    return scored.groupBy("digest").agg(F.max(F.struct("similarity", "other")).alias("best")).select("digest", "best.*")


def log_chunk_near_duplicates(log_chunks: DataFrame, rerun_chunks: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Each excerpt of either table that has a copy, with one such copy and their similarity.

    Similarity is the share of line pairs that both have.  Excerpts without lines take no part.
    """
    tables = {"log_chunks": log_chunks, "rerun_chunks": rerun_chunks}
    parts = [t.select(F.lit(name).alias("source"), "chunk_id", plain_lines(F.col("error_chunk")).alias("lines")) for name, t in tables.items()]
    filled = parts[0].unionByName(parts[1]).where("size(lines) > 0").select(*EXCERPT, line_pairs(F.col("lines")).alias("pairs"))
    excerpts = stored(filled.withColumn("digest", F.md5(F.array_join(F.col("pairs").cast("array<string>"), ","))), "log-line-pairs")

    excerpt = F.struct(*EXCERPT)
    sets = excerpts.groupBy("digest").agg(F.first("pairs").alias("pairs"), F.min(excerpt).alias("first"), F.max(excerpt).alias("last"))
    sets = stored(sets.withColumn("alone", F.col("first") == F.col("last")), "log-line-sets")
    near = similar_sets(sets, threshold).join(sets.select(F.col("digest").alias("other"), F.col("first").alias("near")), "other")
    partners = sets.select("digest", "first", "last", "alone").join(near.select("digest", "near", "similarity"), "digest", "left")
    partners = partners.where("NOT alone OR near IS NOT NULL")
    matched = excerpts.select(*EXCERPT, "digest").join(partners, "digest")
    equal = F.when(F.col("first") == excerpt, F.col("last")).otherwise(F.col("first"))
    copy = F.when(F.col("alone"), F.col("near")).otherwise(equal)
    return matched.select(*EXCERPT, copy["source"].alias("similar_source"), copy["chunk_id"].alias("similar_chunk_id"), F.when(F.col("alone"), F.col("similarity")).otherwise(1.0).alias("similarity"))
