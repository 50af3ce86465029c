"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

1. Every document gets the set of its word shingles and a MinHash signature.  Documents
   with equal sets are one class from here on.
2. Each class is posted under its signature's (coordinate, value) pairs.  Two classes that
   agree in at least ``matches`` of ``coordinates`` values must share one of the rarest
   ``coordinates - matches + 1`` pairs of each, so only that prefix is posted; pairs that
   occur once can't match and are skipped.
3. In each posting list, every class is compared with the list's hub, the class whose
   values are the most common ones.  Collisions are counted over the whole signatures, and
   pairs above the match threshold are confirmed on the full shingle sets.  A class that
   narrowly misses its hub is compared with some of the classes linked to that hub, but only
   if it is close enough to the hub to be similar to any of them.
4. Classes of one list that are still in different components are then compared with each
   other.  Members of long lists go by the rarest shingles of their full sets instead,
   which is exact and leaves out documents that merely share a passage or a template.

So a group of many copies costs about one comparison per copy, not one per pair.

Intermediate tables are stored before a plan reads more than a few of them: Spark starts all
scans of a plan at once, and each takes several MB of the driver's memory.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.llm.components import connected_components, merge_join
from faultlens.llm.storage import stored
from faultlens.llm.text_hashes import byte_blocks, minhash_signatures, shingle_sets

COORDINATES = 32
MISS_RATE = 1e-5  # the chance that the signatures of a pair at the similarity threshold agree too rarely
LONG_LIST = 16
SIZE_BANDS = 16  # bands of set sizes for each doubling, so sizes within a band differ by 4 % at most
DEPUTIES = 16


def least_matches(percent: int) -> int:
    """In how many coordinates two signatures must agree, so that pairs of ``percent`` similarity are missed at MISS_RATE at most."""
    same, fewer = percent / 100, 0.0
    for matches in range(COORDINATES):
        fewer += math.comb(COORDINATES, matches) * same**matches * (1 - same) ** (COORDINATES - matches)
        if fewer > MISS_RATE:
            return max(1, matches)
    return COORDINATES


def _fingerprints(width: int):
    """Arrow batches of (id, text, text_hash) to shingle count, set digest and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, texts in byte_blocks(batch.column(1).cast(pa.binary()).to_pylist()):
                sets, heads = shingle_sets(texts, width)
                signatures = minhash_signatures(sets, heads, COORDINATES)
                digests = [hashlib.blake2b(sets[i:j].tobytes(), digest_size=16).digest() for i, j in zip(heads[:-1], heads[1:])]
                sizes = pa.array(heads[1:] - heads[:-1], pa.int64())
                signed = pa.ListArray.from_arrays(pa.array(range(0, signatures.size + 1, COORDINATES), pa.int32()), pa.array(signatures.ravel()))
                columns = [ids.slice(first, len(texts)), batch.column(2).slice(first, len(texts)), sizes, pa.array(digests, pa.binary()), signed]
                yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "n_shingles", "digest", "signature"])

    return run


def _full_sets(width: int):
    """Arrow batches of (id, text) to the id and its whole shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in byte_blocks(batch.column(1).cast(pa.binary()).to_pylist()):
                sets, heads = shingle_sets(texts, width)
                lists = pa.ListArray.from_arrays(pa.array(heads, pa.int32()), pa.array(sets.view("int64")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), lists], ["id", "shingles"])

    return run


def _rarest_first(postings: DataFrame) -> DataFrame:
    """Each id with the ``keys`` that others have as well, rarest first, and ``weight``, how common they are."""
    common = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return merge_join(postings, common, "key").groupBy("id").agg(F.sum("n").alias("weight"), F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))


def _prefixes(ranked: DataFrame, needed: str, *columns: str) -> DataFrame:
    """The postings that can bring together two ids sharing at least ``needed`` keys.

    With keys in one order, rarest first, ids that share ``needed`` keys share one outside the
    last ``needed - 1`` of each.  Adds ``n_keys``, how many keys the id has, and ``rank``, the
    key's place among these.
    """
    chosen = ranked.withColumn("needed", F.expr(needed)).where("size(keys) >= needed")
    heads = F.posexplode(F.expr("slice(keys, 1, int(size(keys) - needed + 1))")).alias("rank", "k")
    return chosen.select("id", *columns, F.size("keys").alias("n_keys"), heads).select("id", *columns, "n_keys", "rank", "k.key")


def _size_band(size: str) -> str:
    return f"int(floor(log2({size}) * {SIZE_BANDS}))"


def _shingle_postings(shingles: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Postings of shingles for pairs of ``percent`` similarity, apart for every two bands of set sizes.

    The shingles that two sets must share follow from both sizes, so each set is posted for every
    band that a partner's size can be in, with the prefix for the smallest size there.  Sets that
    share a template, but too little of it for their sizes, are not posted and never meet.
    ``sizes`` has ``n_shingles`` of each id; its other columns are added to the postings.
    """
    ranked = merge_join(_rarest_first(shingles), sizes, "id").withColumn("own", F.expr(_size_band("n_shingles")))
    least, most = (_size_band(s) for s in (f"greatest(1, ceil(n_shingles * {percent} / 100))", f"floor(n_shingles * 100 / {percent})"))
    ranked = ranked.withColumn("partner", F.explode(F.expr(f"sequence({least}, {most})")))
    smallest = f"greatest(power(2, partner / {SIZE_BANDS}), n_shingles * {percent} / 100)"
    posted = _prefixes(ranked, f"ceil((n_shingles + {smallest}) * {percent} / {100 + percent} - 0.001)", "own", "partner", *sizes.drop("id").columns)
    return posted.withColumn("key", F.xxhash64(F.least("own", "partner"), F.greatest("own", "partner"), "key"))


def _hub_pairs(postings: DataFrame) -> DataFrame:
    """Each id ``a`` with the hub ``b`` of every list that it is in."""
    hubs = postings.groupBy("key").agg(F.max(F.struct("weight", "id")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    return merge_join(postings, hubs, "key").where("id != hub.id").select(F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct()


def _deputy_pairs(near: DataFrame, parts: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Each id that narrowly misses a hub of another component, with up to DEPUTIES ids linked to that hub.

    Distances (1 - similarity) obey the triangle inequality, so an id similar to a deputy is at
    most twice the allowed distance from the hub; others are left out.  The deputies are those
    with the most common values.  This only joins most groups early; whatever stays apart is
    still compared in full.
    """
    own, other = (parts.select(F.col("node").alias(side), F.col("component").alias(f"part_{side}")) for side in ("a", "b"))
    close = merge_join(merge_join(_similar(near, 2 * percent - 100), other, "b"), own, "a", "left").where("coalesce(part_a, a) != part_b")
    missed = close.groupBy("a", "part_b").agg(F.max_by("b", F.struct(F.col("shared") / F.col("either"), "b")).alias("b"))
    weights = postings.where("rank = 0").select(F.col("id").alias("a"), "weight")
    part = F.pmod(F.xxhash64("a"), F.lit(DEPUTIES)).alias("part")
    deputies = merge_join(_similar(near, percent), weights, "a").groupBy("b", part).agg(F.max(F.struct("weight", "a")).alias("deputy"))
    return merge_join(missed, deputies, "b").select("a", F.col("deputy.a").alias("b")).distinct()


def _pairs_across(postings: DataFrame, percent: int, needed: str) -> DataFrame:
    """The pairs in each list whose components differ, each with a member outside the list's main component.

    The smaller set of a pair must have ``percent`` of the larger one's size, and the shared
    key must lie in the prefixes for the ``needed`` common keys, which may depend on both sizes.
    An id posted from band ``own`` for band ``partner`` only meets ids posted the other way round.
    """
    parts = postings.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    few = merge_join(postings, main, "key").where("component != main.component").select("key", F.col("id").alias("other"), F.col("component").alias("other_component"), F.col("n_shingles").alias("other_size"), F.col("n_keys").alias("other_keys"), F.col("rank").alias("other_rank"), F.col("partner").alias("own"), F.col("own").alias("partner"))
    alike = f"component != other_component AND least(n_shingles, other_size) * 100 >= greatest(n_shingles, other_size) * {percent}"
    alike += f" AND rank <= n_keys - {needed} AND other_rank <= other_keys - {needed}"
    pairs = merge_join(few, postings, ["key", "own", "partner"]).where(alike)
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _compared(pairs: DataFrame, sets: DataFrame, matches: int = 0) -> DataFrame:
    """How many shingles each pair has in common (``shared``) and in all (``either``), counted on the full sets.

    Pairs whose signatures agree in fewer than ``matches`` coordinates are left out.
    """
    a = sets.select(F.col("id").alias("a"), F.col("signature").alias("sa"), F.col("shingles").alias("xa"))
    b = sets.select(F.col("id").alias("b"), F.col("signature").alias("sb"), F.col("shingles").alias("xb"))
    both = merge_join(merge_join(pairs, a, "a"), b, "b")
    if matches:
        both = both.where(F.aggregate(F.zip_with("sa", "sb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) >= matches)
    counted = both.select("a", "b", (F.size("xa") + F.size("xb")).alias("sizes"), F.size(F.array_intersect("xa", "xb")).alias("shared"))
    return counted.select("a", "b", "shared", (F.col("sizes") - F.col("shared")).alias("either"))


def _similar(compared: DataFrame, percent: int) -> DataFrame:
    """The compared pairs with a Jaccard similarity of ``percent`` or more."""
    return compared.where(F.col("shared") * 100 >= F.col("either") * percent)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar.

    Documents are linked if the Jaccard similarity of their sets is at least ``percent`` in
    a hundred.  A-Z is lower-cased; words end at ASCII white space.

    Returns one row per id: ``id``, ``n_shingles``, ``component`` (the smallest id reachable
    over links, its own included).  Null and empty texts have no shingles and no links.  Rows
    that repeat an id count once, with the text of the greatest hash.  Rows without an id are
    left out.
    """
    matches = least_matches(percent)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    kind = texts.schema["id"].dataType.simpleString()
    made = f"id {kind}, text_hash long, n_shingles long, digest binary, signature array<int>"
    prints = texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_fingerprints(width), made)
    prints = stored(prints.groupBy("id").agg(F.max(F.struct("text_hash", "n_shingles", "digest", "signature")).alias("p")).select("id", "p.*"), "fingerprints")
    filled = prints.where("n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "signature")).alias("c")).select("digest", "c.*")
    classes = stored(classes, "set-classes")

    coordinate = F.posexplode("signature").alias("at", "value")
    postings = classes.select("id", coordinate).select("id", F.expr("shiftleft(bigint(at), 32) + value").alias("key"))
    postings = stored(_prefixes(_rarest_first(postings), str(matches), "weight"), "postings")
    wanted = postings.select("id").distinct()
    chosen = merge_join(texts, wanted, "id", "left_semi").groupBy("id").agg(F.max_by("text", F.xxhash64("text")).alias("text"))
    sets = chosen.mapInArrow(_full_sets(width), f"id {kind}, shingles array<long>")
    sets = stored(merge_join(sets, classes.select("id", "signature"), "id"), "shingle-sets")

    near = stored(_compared(_hub_pairs(postings), sets, matches), "hub-pairs")
    parts = connected_components(_similar(near, percent))
    deputies = stored(_deputy_pairs(near, parts, postings, percent), "deputy-pairs")
    more = stored(_similar(_compared(deputies, sets), percent), "deputy-links")
    links = parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more.select("a", "b"))
    parts = connected_components(links)

    placed = merge_join(merge_join(postings, parts.withColumnRenamed("node", "id"), "id", "left"), classes.select("id", "n_shingles"), "id")
    lists = stored(placed.withColumn("component", F.coalesce("component", "id")), "placed-postings")
    mixed = lists.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    lists = stored(merge_join(lists, mixed.select("key", "n"), "key"), "mixed-lists")
    short = lists.where(F.col("n") <= LONG_LIST)
    crowd = lists.where(F.col("n") > LONG_LIST).select("id", "n_shingles", "component").distinct()
    shingles = merge_join(sets, crowd, "id", "left_semi").select("id", F.explode("shingles").alias("key"))
    exact = stored(_shingle_postings(shingles, crowd, percent), "shingle-postings")
    short = short.withColumns({"own": F.lit(0), "partner": F.lit(0)})
    meeting = _pairs_across(short, percent, str(matches))
    sharing = _pairs_across(exact, percent, f"ceil((n_shingles + other_size) * {percent} / {100 + percent})")
    rest = stored(meeting, "short-list-pairs").unionByName(stored(sharing, "long-list-pairs")).distinct()
    rest = stored(_similar(_compared(rest, sets), percent), "late-links")
    links = parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest.select("a", "b"))

    groups = connected_components(links).withColumnRenamed("node", "first_id")
    members = merge_join(merge_join(filled, classes.select("digest", F.col("id").alias("first_id")), "digest"), groups, "first_id", "left")
    members = members.select("id", "n_shingles", F.coalesce("component", "first_id").alias("component"))
    return members.unionByName(prints.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component")))


def first_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: int) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Rows without an id stay as well.  Rows that repeat an id are told apart by their texts, so
    all but those with similar texts stay.
    """
    row = F.struct(*(f"`{c}`" for c in documents.columns)).alias("row")
    key = F.struct(F.col(id_column).alias("name"), F.xxhash64(text_column).alias("hash")).alias("key")
    keyed = documents.select(key, F.col(text_column).alias("text"), row)
    named = keyed.where("key.name IS NOT NULL")
    repeated = stored(named.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated-rows")
    dropped = stored(near_duplicates(named, "key", "text", **options).where("id != component").select(F.col("id").alias("key")), "dropped-copies")
    marks = dropped.withColumn("stays", F.lit(False)).unionByName(repeated.withColumn("stays", F.lit(True)))
    marks = stored(marks.groupBy("key").agg(F.min("stays").alias("stays")), "dropped-or-repeated")
    firsts = merge_join(keyed, marks.where("stays"), "key", "left_semi").groupBy("key").agg(F.first("row").alias("row")).select("row")
    return merge_join(keyed, marks, "key", "left_anti").select("row").unionByName(firsts).select("row.*")
