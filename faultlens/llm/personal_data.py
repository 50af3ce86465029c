"""Personal data in whole texts: exact formats, and candidates judged by boosted trees.

E-mail addresses, IPv4 addresses, payment cards and phone numbers are found by their exact
formats and checks.  On top of that, generators propose many overlapping spans (number
groups, long tokens, written-out addresses).  Boosted trees judge them by format and
context, and those above a calibrated threshold are added.

The trees learn from built examples of each form, and from a sample of the candidates whose
format or context decides what they are, like a key assigned to ``password`` or a number
after ``order``.  Undecided candidates teach nothing, so a form isn't taken for harmless
because it is common in the texts.
"""

from __future__ import annotations

import hashlib
import math
import random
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

#: The trees learn from the candidates of at most about so many documents.
SAMPLE_DOCUMENTS = 20_000
#: Share of true spans wanted among the added ones.
PRECISION = 0.95
KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CANDIDATES = {
    "number": r"(?<![\w+])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/=-]{16,}+",
    "contact": r"(?<!\w)[A-Za-z0-9._-]{1,64}+\s?(?:@|\(at\)|\[at\])\s?[A-Za-z0-9-]{1,64}+\s?(?:\.|\(dot\)|\[dot\])\s?[A-Za-z]{2,24}",
}
#: What the trees are taught besides the texts' own candidates: personal (1) or not (0), by kind.
#: ``#`` stands for a digit, ``%`` for one above zero, ``~`` for a hexadecimal digit, ``^`` for
#: a capital or digit, ``?`` for a letter or digit, ``$`` for a word, ``&`` for a capitalised word and ``!`` for a year.
FORMS = {
    ("number", 1): ["(%##) %##-####", "%##-%##-####", "%##.%##.####", "%## %##-####", "(0%#) #### ####", "0%# #### ####", "0%## ######", "0%## #######", "0%#-########", "0%### ######", "0% ## ## ## ##", "0%########", "0%#########", "%## ## ## ##", "%##-##-####", "tel: %## ### ###", "call %##-####", "phone %#########"],
    ("number", 0): ["!-0%-1#", "!-0%-2# 1#", "1#.0%.!", "2# 0% !", "!0%1#", "! ! !", "!-!", "%.#######", "%######.##", "% ### ###", "%## ### ###", "%#.###.###", "%##.###.###", "order 0%######", "%######", "%########", "%#########", "%###########", "%###############", "%### #### #### ####", "% % % % % % %", "%# %# %# %#", "978-%-##-######-#", "%.%#.%.####"],
    ("secret", 1): ["AKIA" + "^" * 16, "^" * 20, "^" * 32, "ghp_" + "?" * 36, "sk_live_" + "?" * 24, "xoxb-" + "#" * 12 + "-" + "?" * 24, "?" * 20, "?" * 32, "?" * 43 + "=", "~" * 32, "~" * 40, "~" * 64],
    ("secret", 0): ["$-$-$-!", "$_$_$_%", "$/$/!/0%/$", "$-!-0%-1#-$", "$$$%#", "$%$$$", "$&&%#", "&&&%", "$&!&&", "commit " + "~" * 40, "sha256: " + "~" * 64, "!-$-$-$-$", "$_!0%1#_######", "$-$-%#-$-$", "-" * 16 + "$%", "$=%_$=%#_$"],
    ("contact", 1): ["$ (at) $ (dot) com", "$.$ (at) $ (dot) org", "$.$(at)$.net", "$ [at] $ [dot] de", "$_$[at]$[dot]fr", "$## (at) $.com", "$ @ $ . com", "$.$ @ $.org", "$ @ $ (dot) es"],
    ("contact", 0): ["$ @ $. The", "$ @ $. We", "$ @%pm. Then", "$ @ %#. In", "$ @$. It", "$ (at) $. They"],
}
BUILT_OF_EACH = 100
YEARS = range(1950, 2040)
NAMED = r"(?i)(?:token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key)[\"']?\s*[=:]\s*[\"']?$"
CUES = r"(?i)(?:phone|tel|call|fax|mobile|card|iban|account|ssn|passport|mail|contact|user|login|ip|host)\W*$"
#: Words before numbers and long tokens that identify things, not people.
NEUTRAL = r"(?i)(?:order|invoice|version|build|commit|revision|sha-?[0-9]*|md5|hash|digest|checksum|isbn|issn|doi|total|size|bytes|pages?|year|date|since|until)\W*$"
DATE = r"(?:(?:19|20)[0-9]{2}([ .-]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])|(?:0?[1-9]|[12][0-9]|3[01])([ .-])(?:0?[1-9]|1[0-2])\2(?:19|20)[0-9]{2})(?![0-9])"
#: Words and plain numbers joined by signs, as in file names and addresses of pages.
JOINED = r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8})(?:[_/=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8}))+"


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every span with an exact format, by kind and start; ends are exclusive.

    Each kind is searched from left to right without overlaps.  All searches take time in
    proportion to the text.
    """
    found, free = [], 0
    domain = re.compile(DOMAIN)
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := domain.match(text, at)):
            free = m.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in re.finditer(IP, text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                    found.append((kind, *m.span()))
    return found


def _evidence(kind: str, part: str, before: str, digits: str) -> int | None:
    """Whether a candidate is personal (1) or not (0) by its own format or context; None if that is open."""
    if re.search(NAMED, before):
        return 1
    if kind == "contact":
        return 1 if re.search(r"[(\[]at[)\]].*[(\[]dot[)\]]", part) else 0 if re.search(r"\.\s[A-Z][a-z]+$", part) else None
    if re.search(NEUTRAL, before) or re.fullmatch(JOINED if kind == "secret" else DATE, part):
        return 0
    if kind == "number" and re.search(CUES, before):
        return 1
    return 0 if kind == "number" and len(digits) >= 16 and not passes_luhn(digits) else None


def _candidates(text: str) -> tuple[list[tuple[str, int, int]], list[list[float]], list[int | None]]:
    """Proposed spans with their features, and what is known of them."""
    spans, rows, known = [], [], []
    if not re.search(r"[0-9@]|[(\[]at[)\]]", text):
        return spans, rows, known
    for order, (kind, pattern) in enumerate(CANDIDATES.items()):
        for m in re.finditer(pattern, text):
            start, end = m.span()
            part, before = m[0], text[max(0, start - 24) : start]
            size, digits = len(part), re.sub("[^0-9]", "", part)
            entropy = -sum(n / size * math.log2(n / size) for n in Counter(part).values())
            groups = [len(g) for g in re.findall("[0-9]+", part)] or [0]
            spans.append((kind, start, end))
            rows.append(
                [order, size, len(digits), len(digits) / size, sum(c in "abcdefABCDEF0123456789" for c in part) / size, entropy, len(groups), max(groups), part[0] == "+", part.count("."), "(" in part]
                + [passes_luhn(digits) if 12 <= len(digits) <= 19 else -1, "@" in part, bool(re.search(NAMED, before)), bool(re.search(CUES, before)), before[-1:] in ("'", '"', "="), text[end : end + 1].isalnum()]
                + [min(groups), groups[0], groups[-1], digits[:1] == "0", bool(re.search(NEUTRAL, before)), bool(re.match(DATE, part)), bool(re.fullmatch(JOINED, part))]
                + [max(map(len, re.findall("[a-z]+", part)), default=0), len(re.findall("[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]", part)) / size, bool(re.search(r"\.\s[A-Z]", part)), sum(c.isupper() for c in part) / size]
            )
            known.append(_evidence(kind, part, before, digits))
    return spans, [[float(x) for x in row] for row in rows], known


def _built_examples() -> list[tuple[list[float], int, bool]]:
    """(features, label, calibrate) of made-up spans of all FORMS, in made-up sentences."""
    made = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def word() -> str:
        return "".join(made.choice("bcdfghklmnprstvw") + made.choice("aeiou") + made.choice(("", "", "n", "r", "s")) for _ in range(made.randint(1, 4)))

    slots = {"#": "0123456789", "%": "123456789", "~": "0123456789abcdef", "^": letters + "0123456789", "?": letters + letters.lower() + "0123456789"}
    found = []
    for (kind, label), forms in FORMS.items():
        for form in forms:
            for i in range(BUILT_OF_EACH):
                part = re.sub(r"[#%~^?$&!]", lambda m: word() if m[0] == "$" else word().title() if m[0] == "&" else str(made.choice(YEARS)) if m[0] == "!" else made.choice(slots[m[0]]), form)
                before = f"{word()} {word()}{made.choice((' ', ' ', ' ', ', ', '. ', ': ', chr(10)))}"
                text = f"{before}{part}{made.choice((' ', ' ', ', ', '. ', chr(10)))}{word()}"
                exact = exact_spans(text)
                for (k, start, end), row, _ in zip(*_candidates(text)):
                    if k == kind and start < len(before) + len(part) and len(before) < end and not _overlaps(exact, start, end):
                        found.append((row, label, i % 4 == 0))
    return found


def _overlaps(spans: list[tuple[str, int, int]], start: int, end: int) -> bool:
    return any(a < end and start < b for _, a, b in spans)


def _decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The decided candidates of each text that overlap no exact span, as only such can be added."""
    for batch in batches:
        features, labels = [], []
        for text in batch.column(0).to_pylist():
            exact = exact_spans(text)
            for (_, start, end), row, known in zip(*_candidates(text)):
                if known is not None and not _overlaps(exact, start, end):
                    features.append(row)
                    labels.append(known)
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.float64())), pa.array(labels, pa.int32())], ["features", "label"])


def learning_examples(texts: DataFrame) -> DataFrame:
    """The built examples and about as many of the decided candidates in ``texts`` at most.

    Equal candidates count once, so neither common forms nor long texts crowd out the others.
    """
    own = stored(texts.mapInArrow(_decided, "features array<double>, label int").distinct(), "personal-examples")
    built = _built_examples()
    parts = 1 << 20
    chosen = own.where(F.pmod(F.xxhash64("features"), F.lit(parts)) < parts * len(built) // max(len(built), own.count()))
    chosen = chosen.withColumn("calibrate", F.pmod(F.xxhash64("features", F.lit(1)), F.lit(4)) == 0)
    return chosen.unionByName(texts.sparkSession.createDataFrame(built, chosen.schema))


def _written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _finder(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TreeScorer(**shared.value)
        for batch in batches:
            counts, digests, written = {k: [] for k in KINDS}, [], []
            for text in batch.column(1).to_pylist():
                exact = exact_spans(text or "")
                spans, rows, _ = _candidates(text or "")
                added = []
                if rows:
                    likely = scorer.scores(np.array(rows)) >= PRECISION
                    added = [s for s, good in zip(spans, likely) if good and not _overlaps(exact, s[1], s[2])]
                tally = Counter(k for k, _, _ in exact)
                for kind in KINDS:
                    counts[kind].append(tally[kind])
                digests.append(hashlib.sha256(_written(exact).encode()).hexdigest())
                written.append(_written(exact + added))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in counts.values()), pa.array(digests, pa.string()), pa.array(written, pa.string())], ["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return run


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the counts by exact kind, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` in code points, ends exclusive: first the exact kinds
    (email, ip, card, phone), then the added ones (number, secret, contact) that overlap no
    exact span.  ``base_sha256`` is the SHA-256 of the exact part.  Null and empty texts have no
    spans.  Rows are searched one by one, so null or repeated ids don't matter.
    """
    sample = bounded_sample(documents, id_column, SAMPLE_DOCUMENTS, documents.count())
    examples = learning_examples(sample.select(F.coalesce(text_column, F.lit("")).alias("text")))
    shared = documents.sparkSession.sparkContext.broadcast(vars(fit_scorer(examples)))
    long, string = T.LongType(), T.StringType()
    kinds = [("id", documents.schema[id_column].dataType), *((f"n_{k}", long) for k in KINDS), ("base_sha256", string), ("spans", string)]
    found = documents.select(id_column, text_column).mapInArrow(_finder(shared), T.StructType([T.StructField(*k) for k in kinds]))
    return found.withColumnRenamed("id", id_column)


def redact(text: str, spans: str) -> str:
    """``text`` with every listed span replaced by its kind in square brackets."""
    parts, at = [], 0
    for start, end, kind in sorted((int(s), int(e), k) for k, s, e in (x.split(":") for x in spans.split(",") if x)):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]
