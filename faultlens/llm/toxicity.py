"""Toxicity scores of whole texts: boosted trees over a few dense features.

The features are densities of insulting words, how many of them stand close to a word of
address, and rates of capitals, exclamation marks and disguised words.  Besides a short list
of insults, words and word beginnings that are typical of toxic texts are learned from the
labelled rows, which covers other languages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultlens.llm.boosted_trees import TreeScorer, bounded_sample, fit_scorer
from faultlens.llm.storage import stored

#: At most about so many labelled rows are used to learn from.
LABELLED_ROWS = 16_000
LEARNED_TERMS = 4_000
#: Common English insults.
INSULTS = frozenset("bastard clown coward creep disgusting dumb fool garbage idiot idiots imbecile loser losers moron morons pathetic scum stupid trash vermin worthless".split())
#: Words that address a reader, in English, German, French and Spanish.
ADDRESS = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros".split())
#: Characters used in place of letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
WORD = r"[^\W_]+(?:[0-9@$!*._-]+[^\W_]+)*"
PREFIXES = (4, 5, 6, 7, 8)


def _terms(word: str) -> list[str]:
    """The word itself, and its beginnings marked by a star."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, toxic, half) to the number of texts with each term, by label and half."""
    for batch in batches:
        counts: Counter = Counter()
        for text, toxic, half in zip(*(c.to_pylist() for c in batch.columns)):
            terms = {t for w in set(re.findall(WORD, text.lower())) for t in _terms(w)}
            counts.update((t, toxic, half) for t in terms)
        if counts:
            keys = list(zip(*counts))
            yield pa.RecordBatch.from_arrays([pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.int32()), pa.array(list(counts.values()), pa.int64())], ["term", "toxic", "half", "n"])


def _lexicons(labelled: DataFrame) -> tuple[dict[str, float], ...]:
    """Weights of typical terms, learned from half 0, from half 1 and from all rows."""
    sizes = {(r["toxic"], r["half"]): r["count"] for r in labelled.groupBy("toxic", "half").count().collect()}
    terms = labelled.select("text", "toxic", "half").mapInArrow(_term_counts, "term string, toxic int, half int, n long")
    cells = {f"n{t}{h}": F.sum(F.when((F.col("toxic") == t) & (F.col("half") == h), F.col("n")).otherwise(0)) for t in (0, 1) for h in (0, 1)}
    table = stored(terms.groupBy("term").agg(*(c.alias(k) for k, c in cells.items())).where("n10 + n11 >= 3"), "toxic-terms")
    found = []
    for halves in ((0,), (1,), (0, 1)):
        toxic, clean = (sum(sizes.get((t, h), 0) for h in halves) for t in (1, 0))
        a, b = (sum((F.col(f"n{t}{h}") for h in halves), F.lit(0)) for t in (1, 0))
        odds = F.log((a + 0.5) / (toxic + 1) / ((b + 0.5) / (clean + 1)))
        best = table.where((a >= 3) & (odds > 2)).select("term", odds.alias("odds"), (odds * a).alias("rank")).orderBy(F.desc("rank"), "term").limit(LEARNED_TERMS)
        found.append({r["term"]: r["odds"] for r in best.collect()})
    return tuple(found)


class _Weights(dict):
    """Weight of a word by its best term; words are looked up once and then remembered."""

    def __init__(self, terms: dict[str, float]):
        self.terms = terms

    def __missing__(self, word: str) -> float:
        if len(self) > 400_000:
            self.clear()
        weight = max(self.terms.get(t, 0.0) for t in _terms(word))
        if not weight and (word in INSULTS or (not word.isalpha() and re.sub(r"[^a-z]", "", word.translate(DISGUISES)) in INSULTS)):
            weight = 3.0
        self[word] = weight
        return weight


def _features(text: str, weights: _Weights) -> list[float]:
    words = re.findall(WORD, text.lower())
    found = np.fromiter(map(weights.__getitem__, words), float, len(words))
    hits = np.flatnonzero(found)
    near = sum(1 for i in hits if not ADDRESS.isdisjoint(words[max(0, i - 3) : i + 4]))
    letters = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=128)
    n, size = max(1, len(words)), max(1, len(text))
    insults = sum(1 for i in hits if words[i] in INSULTS)
    disguised = sum(1 for i in hits if not words[i].isalpha())
    return [len(hits) / n, float(min(len(hits), 50)), found.sum() / n, found.max(initial=0.0), insults / n, near / n, letters[65:91].sum() / size, letters[33] / size, disguised / n, float(np.log1p(len(words)))]


def _feature_rows(lexicons: tuple[dict[str, float], ...]):
    """Labelled rows with features from the terms of the other half, so that no row meets its own terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = [_Weights(lexicons[1]), _Weights(lexicons[0])]
        for batch in batches:
            text, half = batch.column("text").to_pylist(), batch.column("half").to_pylist()
            rows = [_features(t, weights[h]) for t, h in zip(text, half)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("toxic"), batch.column("calibrate")], ["features", "label", "calibrate"])

    return run


def _scores(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, ensemble = shared.value
        weights, scorer = _Weights(terms), TreeScorer(**ensemble)
        for batch in batches:
            rows = np.array([_features(t or "", weights) for t in batch.column(1).to_pylist()]).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scorer.scores(rows) if len(rows) else [], pa.float64())], ["id", "score"])

    return run


def score_toxicity(documents: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability that its whole text is toxic.

    ``labelled`` has ids and ``toxic`` (0 or 1); rows with nulls teach nothing.  A bounded
    sample of about ``LABELLED_ROWS`` of them is used.  Null and empty texts get a score like
    any other text.  Without labels of both kinds, all scores are the share of toxic labels.
    """
    known = labelled.where(F.col("toxic").isNotNull() & F.col(id_column).isNotNull())
    known = bounded_sample(known, id_column, LABELLED_ROWS, known.count()).select(id_column, F.col("toxic").cast("int").alias("toxic"))
    part = F.pmod(F.xxhash64(F.col(id_column), F.lit(3)), F.lit(8))
    texts = documents.select(id_column, F.coalesce(text_column, F.lit("")).alias("text")).join(F.broadcast(known), id_column)
    rows = stored(texts.select("text", "toxic", (part % 2).cast("int").alias("half"), (part >= 6).alias("calibrate")), "toxic-labelled")
    lexicons = _lexicons(rows)
    learned = rows.mapInArrow(_feature_rows(lexicons[:2]), "features array<double>, label int, calibrate boolean")
    shared = documents.sparkSession.sparkContext.broadcast((lexicons[2], vars(fit_scorer(learned))))
    kind = documents.schema[id_column]
    scored = documents.select(id_column, text_column).mapInArrow(_scores(shared), T.StructType([T.StructField("id", kind.dataType), T.StructField("score", T.DoubleType())]))
    return scored.withColumnRenamed("id", id_column)
