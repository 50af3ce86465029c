"""How the tokens of two vocabularies line up over the same texts.

Tokens of both vocabularies are laid over a text's bytes.  Two tokens are linked if their bytes
overlap, and places where tokens of both end cut the text into groups.  How often two entries are
linked in the whole corpus tells which entry of one vocabulary stands for which of the other.

Texts are shuffled in full once, so that each distinct text is tokenised and aligned a single
time.  Its pairs count as often as the text occurs, and its measures go back to all its rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultlens.llm.storage import stored
from faultlens.llm.text_hashes import byte_blocks

#: Texts with more than this share of all rows are spread over several tasks; there can't be more than its inverse.
COMMON_SHARE = 0.001
SPREAD = 64
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def byte_level_entries(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each entry of a byte-level vocabulary.

    These vocabularies write printable Latin-1 characters as they are, and the other 68 byte
    values, in order, as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    entries = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [bytes(value[c] for c in entry) if all(c in value for c in entry) else entry.encode() for entry in entries]


def piece_entries(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece: U+2581 stands for a space, and byte pieces like <0x0A> for their byte."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]


class ByteLevelEncoder:
    """Token ids of a byte-level vocabulary, whose ids rise in the order of its merges.

    A second library gives the same ids in a quarter of the time.  It can't take long runs of white
    space, and may sort characters beyond the basic plane differently, so such texts go to the first.
    """

    PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    DOUBTFUL = re.compile(r"[\U00010000-\U0010FFFF]|\s{500}")

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.entries = tokenizer, byte_level_entries(tokenizer)
        tokenizer.encode_special_tokens = True
        special = tokenizer.get_added_tokens_decoder()
        ranks = {entry: i for i, entry in enumerate(self.entries) if i not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=self.PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if self.DOUBTFUL.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class Overlay:
    """The tokens ``a`` and ``b`` of one text, laid over its bytes.

    The ends of all tokens cut the text into stretches.  Each belongs to one token of either side,
    and each link between overlapping tokens has one stretch.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, lengths_a: np.ndarray, lengths_b: np.ndarray):
        self.a, self.b = a, b
        ends_a, ends_b = np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b])
        sides = np.zeros(ends_a[-1] + 1, np.uint8)
        sides[ends_a] = 1
        sides[ends_b] += 2
        sides = sides[np.flatnonzero(sides)]
        self.ends_a, self.ends_b, self.cuts = sides & 1, sides >> 1, sides == 3

    def links(self) -> np.ndarray:
        """A key for each link, with the first vocabulary's id in the upper half."""
        at_a, at_b = (np.cumsum(ends, dtype=np.int64) - ends for ends in (self.ends_a, self.ends_b))
        return (self.a[at_a] << 32) | self.b[at_b]

    def written(self, numbers: np.ndarray) -> bytes:
        """The groups as ``a1,a2|b1;a3|b2,b3``; ``numbers`` holds each id with ``,`` ``|`` and ``;`` behind it."""
        group = np.cumsum(self.cuts) - self.cuts
        before_a, before_b = (np.concatenate([[0], np.cumsum(ends, dtype=np.int64)[self.cuts]]) for ends in (self.ends_a, self.ends_b))
        is_a, is_b = self.ends_a == 1, self.ends_b == 1
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + before_b[group[is_a]]] = 3 * self.a + self.cuts[is_a]
        order[np.arange(len(self.b)) + before_a[group[is_b] + 1]] = 3 * self.b + 2 * self.cuts[is_b]
        return numbers[order].tobytes().translate(None, b"\0")[:-1]


def _aligner(shared):
    """Arrow batches of (key, text, copies) to the text's measures and its pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, model_bytes = shared.value
        encoder = ByteLevelEncoder(Tokenizer.from_str(definition))
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        spelling_a, spelling_b = encoder.entries, piece_entries(model)
        lengths_a, lengths_b = (np.array([len(e) for e in entries]) for entries in (spelling_a, spelling_b))
        numbers = np.array([b"%d%c" % (i, s) for i in range(max(len(spelling_a), len(spelling_b))) for s in b",|;"])
        for batch in batches:
            for first, texts in byte_blocks(batch.column(1).cast(pa.binary()).to_pylist()):
                rows, pairs, times = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                for text in texts:
                    whole = " " + text.decode()
                    ids_a, ids_b = encoder.encode(whole), model.encode(whole[1:], num_threads=1)
                    if not b"".join(map(spelling_a.__getitem__, ids_a)) == whole.encode() == b"".join(map(spelling_b.__getitem__, ids_b)):
                        rows.append((0, 0, 0, 0, "", 0))
                        continue
                    overlay = Overlay(np.fromiter(ids_a, np.int64, len(ids_a)), np.fromiter(ids_b, np.int64, len(ids_b)), lengths_a, lengths_b)
                    keys, counts = np.unique(overlay.links(), return_counts=True)
                    digest = hashlib.sha256(overlay.written(numbers)).hexdigest()
                    rows.append((len(ids_a), len(ids_b), int(overlay.cuts.sum()), len(overlay.cuts), digest, len(keys)))
                    pairs.append(keys)
                    times.append(counts)
                *measures, held = zip(*rows)
                heads = pa.array(np.cumsum([0, *held]), pa.int32())
                lists = [pa.ListArray.from_arrays(heads, pa.array(np.concatenate(c))) for c in (pairs, times)]
                kept = [batch.column(i).slice(first, len(texts)) for i in (0, 2)]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, measures), *lists], ["key", "copies", *MEASURES, "groups_sha256", "pairs", "times"])

    return run


def _text_key(text: Column) -> Column:
    """The digest of a text; null for texts without tokens."""
    return F.when(text != "", F.unhex(F.sha2(text, 256)))


def align_tokenizers(documents: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """How two vocabularies cut each text, and how often their entries meet in the corpus.

    ``byte_level_file`` is the ``.json`` file of a byte-level tokenizer (a), ``piece_file`` the
    ``.model`` file of a piece tokenizer (b), both read on the driver.  Each text gets a space in
    front.  Strings of special tokens are text like any other.

    The first table has one row per document: its id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, ``n_best`` (links to the a entry that is the b entry's most frequent partner,
    ties included), ``count_sum`` (the corpus-wide counts of all its links) and the SHA-256
    digest of the written groups.  Texts that are null or empty, or that a vocabulary can't spell
    byte by byte, have no tokens, zeros and an empty digest.  Repeated rows and ids each get
    their row.  The second table has ``a``, ``b``, ``links`` and ``best`` for each linked pair.
    """
    with open(piece_file, "rb") as file:
        model = file.read()
    tokenizer = Tokenizer.from_file(byte_level_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer.to_str(), model))

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    distinct = texts.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).select(_text_key(F.col("text")).alias("key"), "text", "copies")
    shape = "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    aligned = stored(distinct.mapInArrow(_aligner(shared), shape), "aligned-texts")

    links = aligned.select("key", "copies", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("key", "copies", "p.*")
    counted = stored(links.groupBy("pairs").agg(F.sum(F.col("copies") * F.col("times")).alias("links")), "pair-counts")
    entry_b = F.col("pairs").bitwiseAND(0xFFFFFFFF)
    most = counted.groupBy(entry_b.alias("b")).agg(F.max("links").alias("most"))
    partners = stored(counted.withColumn("b", entry_b).join(most, "b").select("pairs", "links", "b", (F.col("links") == F.col("most")).alias("best")), "pairs")
    per_text = links.join(partners, "pairs").groupBy("key").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("links")).alias("count_sum"))
    measured = stored(aligned.drop("pairs", "times").join(per_text, "key", "left"), "text-measures")

    # A text that fills much of the corpus has its rows dealt over several tasks.
    rows = aligned.agg(F.sum("copies")).scalar()
    common = measured.where(F.col("copies") > rows * COMMON_SHARE).select("key", F.lit(SPREAD).alias("parts"))
    spread = measured.join(F.broadcast(common), "key", "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts", "copies")
    keyed = texts.select("id", _text_key(F.col("text")).alias("key")).join(F.broadcast(common), "key", "left")
    parts = F.coalesce("parts", F.when(F.col("key").isNull(), SPREAD), F.lit(1))
    keyed = keyed.select("id", "key", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"))
    known = keyed.join(spread, ["key", "part"], "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in [*MEASURES, "n_best", "count_sum"]]
    return known.select("id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")), partners.select(F.shiftright("pairs", 32).alias("a"), "b", "links", "best")
