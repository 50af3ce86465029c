"""Benchmark items that leak into training documents, also with small edits.

Edit distance can't be hashed directly.  A random walk over the words of a window (the CGK
embedding) maps it to Hamming distance: at each step the current word is written out, and a
random bit that depends on the step and the word decides whether to move on to the next.
Windows with few edits mostly write out the same.  A sample of the written positions is the
hash of a window; several walks with their own samples reach the wanted recall.

The documents' windows start at every fourth word, the items' at every word, so each leak
aligns somewhere.  Each hit is verified by the exact edit distance between the item and the
words around the window.

Short items have too few windows for that.  They are cut into one piece more than they may
have edits, so one piece is left as it was; it is looked up at every word of the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from faultlens.llm.text_hashes import byte_blocks, mixed, word_hashes

WALKS = 4
STEPS = 10
SAMPLED = 6
STRIDE = 4
#: Shorter items are looked up by pieces, which misses none; walks would miss up to a sixth of them.
WALKED_WORDS = 15
#: An item leaks if at most so much of its words is edited.
EDITS = 0.2
#: Items are searched for in blocks of this size, each in one pass over the documents.
ITEMS_A_PASS = 5_000
#: Everything in ASCII but letters and digits separates words.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces: each character is a word.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
WIDE_SIGNS = re.compile("[\u3000-\u3004\u3008-\u3020\u30fb\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def normal_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without regard to case and punctuation, and where each text begins."""
    return word_hashes([_spaced(t.decode("utf-8", "replace").lower()).encode() for t in texts], SEPARATORS)


def _spaced(text: str) -> str:
    if text.isascii() or not UNSPACED.search(text):
        return text
    return UNSPACED.sub(r" \1 ", WIDE_SIGNS.sub(" ", text))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    keys = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        keys = mixed(keys * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(keys)])
    return keys


def edits_allowed(n_words: int) -> int:
    return int(EDITS * n_words)


def window_hashes(words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each walk, the hash of the windows that begin at ``starts``."""
    random = np.random.default_rng(5)
    padded = np.concatenate([words, np.zeros(STEPS + 1, np.uint64)])
    for walk in range(WALKS):
        odd = random.integers(0, 1 << 63, STEPS, np.uint64) * np.uint64(2) + np.uint64(1)
        sampled = set(random.choice(STEPS, SAMPLED, replace=False).tolist())
        at, key = starts.copy(), np.full(len(starts), walk, np.uint64)
        for step in range(max(sampled) + 1):
            word = padded[at]
            if step in sampled:
                key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(32)
            at += ((word * odd[step]) >> np.uint64(63)).astype(np.int64)
        yield mixed(key)


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> int:
    """The least number of word edits between ``item`` and any run of words of ``text``.

    All cells of a column are kept as the bits of two whole numbers, so a word of the text
    costs a few operations.
    """
    places: dict[int, int] = {}
    for at, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << at
    everywhere = (1 << len(item)) - 1
    last = 1 << (len(item) - 1)
    up, down, score = everywhere, 0, len(item)
    best = score
    for word in text.tolist():
        equal = places.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        more, less = down | ~(across | up) & everywhere, up & across
        score += bool(more & last) - bool(less & last)
        more, less = more << 1 & everywhere, less << 1 & everywhere
        diagonal = equal | down
        up, down = less | ~(diagonal | more) & everywhere, more & diagonal
        best = min(best, score)
    return best


class _Items:
    """The benchmark items of one pass with a table of their windows' hashes."""

    def __init__(self, ids: list, texts: list[bytes]):
        self.ids = ids
        self.words, self.heads = normal_words(texts)
        owner = np.repeat(np.arange(len(ids)), np.diff(self.heads))
        keep = np.diff(self.heads)[owner] >= WALKED_WORDS
        places = np.flatnonzero(keep)
        self.keys, self.places = [], []
        for keys in window_hashes(self.words, places):
            order = np.argsort(keys, kind="stable")
            self.keys.append(keys[order])
            self.places.append(places[order])
        pieces: dict[int, list[int]] = {}
        for head, size in zip(self.heads[:-1].tolist(), np.diff(self.heads).tolist()):
            if 0 < size < WALKED_WORDS:
                parts = edits_allowed(size) + 1
                cuts = [head + size * k // parts for k in range(parts + 1)]
                for begin, end in zip(cuts[:-1], cuts[1:]):
                    pieces.setdefault(end - begin, []).append(begin)
        self.pieces = {}
        for size, begins in pieces.items():
            keys = run_hashes(self.words, size)[begins]
            order = np.argsort(keys, kind="stable")
            self.pieces[size] = keys[order], np.array(begins)[order]
        self.owner = owner
        self.sets = [set(self.words[a:b].tolist()) for a, b in zip(self.heads[:-1], self.heads[1:])]

    def _lookups(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Places in ``words`` with their hashes, and the sorted hashes to find among them with their places in the items."""
        starts = np.arange(0, len(words), STRIDE)
        if len(self.keys[0]):
            for keys, items, places in zip(window_hashes(words, starts), self.keys, self.places):
                yield starts, keys, items, places
        for size, (items, places) in self.pieces.items():
            keys = run_hashes(words, size)
            yield np.arange(len(keys)), keys, items, places

    def search(self, texts: list[bytes]) -> list[list[tuple[int, int]]]:
        """For each text, (item, edits) of the items that leak into it."""
        words, heads = normal_words(texts)
        found: list[dict[int, int]] = [{} for _ in texts]
        tried = set()
        for starts, keys, items, places in self._lookups(words):
            filled = np.zeros(1 << 20, bool)
            filled[items & np.uint64((1 << 20) - 1)] = True
            near = np.flatnonzero(filled[keys & np.uint64((1 << 20) - 1)])
            first, last = np.searchsorted(items, keys[near]), np.searchsorted(items, keys[near], "right")
            for hit in np.flatnonzero(last > first):
                start = int(starts[near[hit]])
                text = int(np.searchsorted(heads, start, "right")) - 1
                for place in places[first[hit] : last[hit]].tolist():
                    item = int(self.owner[place])
                    begin = start - (place - int(self.heads[item]))  # where the item would begin
                    if found[text].get(item) == 0 or (item, begin) in tried:
                        continue
                    tried.add((item, begin))
                    wanted = self.words[self.heads[item] : self.heads[item + 1]]
                    most = edits_allowed(len(wanted))
                    around = words[max(heads[text], begin - most) : min(heads[text + 1], begin + len(wanted) + most)]
                    if len(self.sets[item].difference(around.tolist())) > most:
                        continue  # each edit accounts for one missing word at most
                    edits = edit_distance_within(wanted, around)
                    if edits <= most:
                        found[text][item] = min(edits, found[text].get(item, edits))
        return [sorted(f.items()) for f in found]


def _search(shared, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _Items(*shared.value)
        for batch in batches:
            leaks = []
            for _, texts in byte_blocks(batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist()):
                leaks += [[{"item": items.ids[i], "edits": e} for i, e in found] for found in items.search(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, pa.list_(pa.struct([("item", id_type), ("edits", pa.int32())])))], [*batch.schema.names[:-1], "leaks"])

    return run


def with_leaks(documents: DataFrame, benchmark: DataFrame, keep: list[str], text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``keep`` columns of every document in a ``row``, and ``leaks``: the items found in it.

    Each leak has the ``item`` id and its ``edits``, at most a fifth of the item's words.  Case
    and punctuation don't count.  So items with fewer than 5 words leak verbatim only.  Null
    and empty texts leak nothing; items without an id are not searched for.  Rows are searched
    one by one.
    """
    spark = documents.sparkSession
    kind = benchmark.schema[item_id].dataType
    items = benchmark.select(item_id, item_text).where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull()).toLocalIterator()
    leak = T.ArrayType(T.StructType([T.StructField("item", kind), T.StructField("edits", T.IntegerType())]))
    rows = documents.select(F.struct(*(f"`{c}`" for c in keep)).alias("row"), F.col(f"`{text_column}`").alias("text"), F.array().cast(leak).alias("found"))
    block = list(islice(items, ITEMS_A_PASS))
    while block:
        shared = spark.sparkContext.broadcast(([r[0] for r in block], [r[1].encode() for r in block]))
        block = list(islice(items, ITEMS_A_PASS))
        # The text is searched in the last column; another copy goes along only if a pass follows.
        columns = ["row", "found", *(["text"] if block else [])]
        schema = T.StructType([*(rows.schema[c] for c in columns), T.StructField("leaks", leak)])
        searched = rows.select(*columns, F.col("text").alias("searched")).mapInArrow(_search(shared, to_arrow_type(kind)), schema)
        rows = searched.withColumn("found", F.concat("found", "leaks")).drop("leaks")
    return rows.select("row", F.col("found").alias("leaks"))


def clean_documents(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents into which no benchmark item leaks, with their own columns."""
    return with_leaks(documents, benchmark, documents.columns, text_column).where("size(leaks) = 0").select("row.*")
