"""A training mix with target weights over a tree of domains, languages and sources.

The token budget flows down the tree in proportion to the weights.  What a node can't use,
because its documents are used up, goes to its siblings first; only if all of them are full
does it go to the siblings of their parent.  Each source then gives whole epochs of its
documents and the beginning of one more, in a seeded order, until its share is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.llm.storage import stored

LEVELS = ["domain", "language", "source"]


def mix_levels(language_column: str = "lang", source_column: str = "source") -> dict[str, Column]:
    """The tree's levels for documents whose sources are numbered: the domain is the source's name without the number."""
    source = F.coalesce(source_column, F.lit("unknown"))
    return {"domain": F.regexp_replace(source, "[0-9]+$", ""), "language": F.coalesce(language_column, F.lit("unknown")), "source": source}


def _weight(weights: dict[tuple[str, ...], float], level: int) -> Column:
    """The weight of a node named by its path from the root; 1 where none is given."""
    weight = F.lit(1.0)
    for path, value in weights.items():
        if len(path) == level + 1:
            same = F.lit(True)
            for column, name in zip(LEVELS, path):
                same = same & (F.col(column) == name)
            weight = F.when(same, float(value)).otherwise(weight)
    return weight


def leaf_budgets(leaves: DataFrame, budget: float, weights: dict[tuple[str, ...], float], epochs: int) -> DataFrame:
    """Add ``share``, the tokens to take, to each leaf of the tree with its ``tokens``.

    A node can give ``epochs`` times its tokens.  Within siblings, the level at which the
    budget is used up follows from running sums over the nodes in the order they fill up.
    """
    given = leaves.groupBy().agg(F.least(F.lit(float(budget)), F.sum("tokens") * epochs).alias("share"))
    parent: list[str] = []
    for level, name in enumerate(LEVELS):
        path = [*parent, name]
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * epochs).cast("double").alias("room")).withColumn("weight", _weight(weights, level)).where("weight > 0")
        nodes = nodes.join(given.withColumnRenamed("share", "given"), parent) if parent else nodes.join(F.broadcast(given.withColumnRenamed("share", "given")))
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        order = siblings.orderBy(F.col("room") / F.col("weight"), name)
        full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", (F.col("given") - full) / open_weight).withColumn("level", F.max("level").over(siblings))
        given = nodes.select(*path, F.least("room", F.col("weight") * F.col("level")).alias("share"))
        parent = path
    return leaves.join(given, LEVELS)


def mix_documents(
    documents: DataFrame, levels: dict[str, Column], budget_share: float, weights: dict[tuple[str, ...], float] | None = None, epochs: int = 4, seed: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The chosen documents with ``mix_copies``, how often each is used, and ``mix_tokens``.

    The budget is ``budget_share`` of all tokens, taken as a quarter of the UTF-8 bytes, at
    least one a document.  ``levels`` gives the tree's columns, ``weights`` the weights by
    path, as in ``{("web",): 2, ("web", "en"): 3}``.  A document is used at most ``epochs``
    times.  Null levels and null texts are values like any other; rows with equal ids, or with
    equal texts and no id, are chosen together.  The order depends on the seed and the ids alone.  Columns named
    like the two new ones are replaced.
    """
    tokens = F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text_column), F.lit(0)) / 4)).cast("long")
    made = ["mix_tokens", "mix_copies"]
    row = F.struct(*(f"`{c}`" for c in documents.columns if c not in made)).alias("row")
    place = F.xxhash64(F.lit(seed), F.coalesce(F.col(id_column).cast("string"), F.col(text_column), F.lit(""))).alias("place")
    marked = documents.select(row, *(levels[c].alias(c) for c in LEVELS), place, tokens.alias("tokens"))
    rows = stored(marked.select(*LEVELS, "place", "tokens"), "mix-rows")
    bucket = F.shiftrightunsigned("place", 52)  # rises with the place, read as unsigned
    rows = rows.withColumn("bucket", bucket)
    buckets = stored(rows.groupBy(*LEVELS, "bucket").agg(F.sum("tokens").alias("tokens")), "mix-buckets")
    leaves = buckets.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shares = leaf_budgets(leaves, total * budget_share, weights or {}, epochs)
    shares = stored(shares.withColumn("whole", F.floor(F.col("share") / F.col("tokens") + 1e-9)).withColumn("rest", F.col("share") - F.col("whole") * F.col("tokens")).drop("tokens"), "mix-shares")

    # The last epoch's cut lies in one bucket of each leaf; only the rows in it are put in order.
    before = Window.partitionBy(*LEVELS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cuts = buckets.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).join(shares, LEVELS).where("before <= rest AND rest < before + tokens")
    inside = rows.join(cuts.select(*LEVELS, "bucket", "before", "rest"), [*LEVELS, "bucket"])
    so_far = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("place")) + F.col("before")
    last = inside.withColumn("so_far", so_far).where("so_far <= rest").groupBy(*LEVELS).agg(F.max("place").alias("last"))
    plan = shares.join(cuts.select(*LEVELS, F.col("bucket").alias("cut")), LEVELS, "left").join(last, LEVELS, "left")
    plan = stored(plan.select(*LEVELS, "whole", "cut", "last"), "mix-plan")
    extra = F.coalesce((bucket < F.col("cut")) | ((bucket == F.col("cut")) & (F.col("place") <= F.col("last"))), F.lit(False))
    chosen = marked.join(plan, LEVELS).withColumn("mix_copies", (F.col("whole") + extra.cast("int")).cast("int")).where("mix_copies > 0")
    return chosen.select("row.*", F.col("tokens").alias("mix_tokens"), "mix_copies")
