"""Quality counts, exact personal data and toxicity scores against plain searches of made-up texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from faultlens.llm import personal_data, quality_rules, toxicity

ODD = [None, "", " \t\n", "one", "a b \x1c c", "x y\n\nx y\n x y\nx y", "\U0001f600 é #$ <b>|&*%", "Same line\n" * 40]


def plain_counts(text: str) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines and words in repeated 8-word windows."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_signals_equal_a_plain_count(spark):
    made = random.Random(12)
    texts = [*ODD, *("".join(made.choices(["a ", "b ", "c\n", "# ", "\t", "long-word "], k=made.randint(1, 120))) for _ in range(60))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = quality_rules.text_signals(table).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: plain_counts(t or "") for i, t in enumerate(texts)}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The exact formats as plain patterns, searched from left to right."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((kind, *m.span()))
    return found


def test_exact_personal_data_equals_plain_patterns():
    made = random.Random(13)  # all texts are random pieces made up for this test
    pieces = ["a@b.c", "@", "x.y", "..", ".", "-", " ", "+1 ", "+", "10.0.0.1", "256", "7", "0", "4111 1111 1111 1111", "(0)", "é", "z%", "12345678", "\n"]
    for _ in range(4000):
        text = "".join(made.choices(pieces, k=made.randint(0, 14)))
        assert personal_data.exact_spans(text) == plain_spans(text), text


def test_toxicity_is_learned_and_odd_rows_are_scored(spark):
    made = random.Random(14)  # invented words; the made-up rude ones stand for insults in any language
    calm = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("ten", "sor", "vil", "dan", "mek")]
    rude = ["gruxo", "blarvit", "snorkaz", "zuppelt"]
    rows = []
    for i in range(600):
        words = made.choices(calm, k=made.randint(20, 60))
        for at in made.sample(range(len(words)), 5 if i % 3 == 0 else 0):
            words[at] = made.choice(rude)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    odd = [(1000, None, None), (1001, "", None), (None, "gruxo", None), (1002, "calm " * 50_000, None), (1002, "calm", None)]
    table = spark.createDataFrame([*rows, *odd], "doc_id long, text string, toxic int")
    labelled = table.select("doc_id", "toxic")
    scored = toxicity.score_toxicity(table.drop("toxic"), labelled.where("doc_id % 5 != 0 OR doc_id >= 1000"))
    got = [(r["doc_id"], r["score"]) for r in scored.collect()]
    assert len(got) == len(rows) + len(odd) and all(0 <= score <= 1 for _, score in got)
    held_out = [(score >= 0.5) == (i % 3 == 0) for i, score in got if i is not None and i < 600 and i % 5 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)

    one_kind = toxicity.score_toxicity(table.drop("toxic"), labelled.where("toxic = 0"))
    assert one_kind.agg(F.max("score")).first()[0] < 0.5
    assert toxicity.score_toxicity(table.drop("toxic").limit(0), labelled.limit(0)).count() == 0
