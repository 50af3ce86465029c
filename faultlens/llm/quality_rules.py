"""Text quality by weak supervision: simple rules vote, and their accuracies are learned.

Each rule looks at one signal of a text and votes good or bad, or abstains.  Expectation
maximisation over all documents estimates how often each rule votes each way on good and on
bad texts, without labels.  A document's verdict is the posterior probability that it is
good, so one unreliable rule can't reject it alone.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
#: For each rule: when it votes bad and when it votes good; otherwise it abstains.
RULES = {
    "length": ("n_words < 20", "n_words >= 60"),
    "symbols": ("n_symbols * 10 > n_words", "n_symbols * 100 <= n_words"),
    "repeated_words": ("n_repeat_words * 5 > n_words", "n_repeat_words = 0"),
    "repeated_lines": ("n_dup_lines * 4 > n_lines", "n_dup_lines = 0"),
    "word_length": ("word_chars < 3 * n_words OR word_chars > 10 * n_words", "word_chars BETWEEN 4 * n_words AND 7 * n_words"),
    "capitals": ("n_capitals * 4 > word_chars", "n_capitals * 10 <= word_chars"),
}
VOTES = (-1, 0, 1)
STEPS = 12


def text_signals(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts that the rules read, taken over each whole text.

    Words are runs of characters other than ASCII white space.  ``n_words``, ``word_chars``
    (code points in words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` (lines with
    a word), ``n_dup_lines`` (such lines equal to an earlier one), ``n_repeat_words`` (words in
    8-word windows that occur at least twice in the text) and ``n_capitals``.  A null text
    counts as empty.  Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = documents.withColumns({"_words": F.filter(F.split(text, SPACES), lambda w: w != ""), "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    rows = rows.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.regexp_replace(text, SPACES, "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
            "_windows": F.expr(f"IF(size(_words) < {WINDOW}, array(), transform(sequence(1, size(_words) - {WINDOW - 1}), i -> xxhash64(slice(_words, i, {WINDOW}))))"),
        }
    )
    # Sorted by hash, equal windows are neighbours; most texts have none and skip the sort.
    rows = rows.withColumn("_sorted", F.expr("IF(size(array_distinct(_windows)) = size(_windows), array(), array_sort(transform(_windows, (h, i) -> struct(h, i))))"))
    rows = rows.withColumn("_starts", F.expr("array_sort(transform(filter(_sorted, (x, k) -> coalesce(x.h = get(_sorted, k - 1).h, false) OR coalesce(x.h = get(_sorted, k + 1).h, false)), x -> x.i))"))
    covered = f"aggregate(transform(_starts, (s, k) -> least({WINDOW}, coalesce(get(_starts, k + 1) - s, {WINDOW}))), 0, (n, x) -> n + x)"
    return rows.withColumn("n_repeat_words", F.expr(covered).cast("long")).drop("_words", "_lines", "_windows", "_sorted", "_starts")


def _votes() -> dict[str, Column]:
    return {f"vote_{name}": F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END") for name, (bad, good) in RULES.items()}


def _posterior(model: dict[str, float]) -> Column:
    """The probability that a document is good, from its votes."""
    odds = F.lit(math.log(model["good"] / (1 - model["good"])))
    for name in RULES:
        vote = F.col(f"vote_{name}")
        weights = {v: math.log(model[f"good_{name}_{v}"] / model[f"bad_{name}_{v}"]) for v in VOTES}
        odds = odds + F.when(vote == -1, weights[-1]).when(vote == 1, weights[1]).otherwise(weights[0])
    return 1 / (1 + F.exp(-odds))


def learn_rules(signals: DataFrame) -> dict[str, float]:
    """Estimate the share of good documents and each rule's vote rates on good and bad ones.

    The documents are first counted by their votes, at most 3 to the power of the number of
    rules; each step is one aggregate over these counts.  It starts from the share of good
    votes.  Only the estimates, a fixed number of values, reach the driver.
    """
    patterns = stored(signals.select(*(v.alias(k) for k, v in _votes().items())).groupBy(*(f"vote_{n}" for n in RULES)).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    # A single bad vote is a doubt, two are a strong one.
    good = F.exp(-F.lit(1.5) * reduce(lambda a, b: a + b, (F.when(F.col(f"vote_{n}") == -1, 1).otherwise(0) for n in RULES))) * 0.98 + 0.01
    model: dict[str, float] = {}
    for _ in range(STEPS):
        sums = {"good": F.sum(F.col("n") * F.col("p")), "all": F.sum("n")}
        for name in RULES:
            for v in VOTES:
                here = F.col("n") * (F.col(f"vote_{name}") == v).cast("int")
                sums |= {f"good_{name}_{v}": F.sum(here * F.col("p")), f"bad_{name}_{v}": F.sum(here * (1 - F.col("p")))}
        got = patterns.withColumn("p", good).agg(*(F.coalesce(c, F.lit(0)).cast("double").alias(k) for k, c in sums.items())).first()
        total = {"good": got["good"], "bad": got["all"] - got["good"]}
        model = {"good": (total["good"] + 1) / (got["all"] + 2)}
        model |= {f"{side}_{n}_{v}": (got[f"{side}_{n}_{v}"] + 1) / (total[side] + len(VOTES)) for side in total for n in RULES for v in VOTES}
        good = _posterior(model)
    return model


def judge_quality(documents: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """A ``row`` of carried columns, the signals of ``text_signals``, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed``: fewer than 20 words, or more than 30 % of the words in repeated windows.
    ``quality`` is the probability that the text is good; ``kept`` is true from 0.5 on, unless
    ``base_failed``.  ``keep`` names the columns to carry along, all by default.  Null and
    empty texts fail.  Rows are judged one by one, so null or repeated ids don't matter.
    """
    carried = documents.columns if keep is None else keep
    signals = text_signals(documents.select(F.struct(*(f"`{c}`" for c in carried)).alias("row"), F.col(f"`{text_column}`").alias("_text")), "_text")
    signals = stored(signals.drop("_text"), "text-signals")
    model = learn_rules(signals)
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    judged = signals.withColumns({"base_failed": failed} | _votes()).withColumn("quality", _posterior(model))
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop(*_votes())
    return judged


def good_documents(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their own columns."""
    return judge_quality(documents, text_column).where("kept").select("row.*")
