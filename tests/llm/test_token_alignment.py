"""Aligned vocabularies against a walk over single tokens, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from faultlens.llm.token_alignment import ByteLevelEncoder, align_tokenizers, byte_level_entries, piece_entries

FILES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, n_a string, key int, part int"
TEXTS = ["The unbelievable tokenisers disagree.", "ünïcode 漢字 🙂 and\ttabs\n\nlines", "<|endoftext|> is plain </s> text", "12345 67890", " two  spaces ", "a", None, "", "▁ is no space"]


def aligned(a: list[bytes], b: list[bytes]):
    """The links (i, j) and the groups of two token lists over the same bytes."""
    spans = [[(sum(map(len, side[:i])), sum(map(len, side[: i + 1]))) for i in range(len(side))] for side in (a, b)]
    links = [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]
    cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
    groups = [[[i for i, x in enumerate(side) if low < x[1] <= high] for side in spans] for low, high in zip([0, *cuts], cuts)]
    return links, groups


def test_measures_equal_a_walk_over_tokens(spark):
    texts = [*TEXTS, *[TEXTS[0]] * 30, "The tokenisers agree."]
    table = spark.createDataFrame([(i, t, "own", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    rows, pairs = align_tokenizers(table, *FILES)
    got = {r["id"]: tuple(r)[1:] for r in rows.collect()}

    tokenizer, model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    entries = byte_level_entries(tokenizer), piece_entries(model)
    found, counts = {}, Counter()
    for i, text in enumerate(texts):
        ids = (tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        spelled = [[e[t] for t in side] for e, side in zip(entries, ids)]
        if text and all(b"".join(s) == (" " + text).encode() for s in spelled):
            links, groups = aligned(*spelled)
            linked = [(ids[0][x], ids[1][y]) for x, y in links]
            counts.update(linked)
            written = ";".join("|".join(",".join(str(side[t]) for t in part) for side, part in zip(ids, group)) for group in groups)
            found[i] = len(ids[0]), len(ids[1]), len(groups), linked, hashlib.sha256(written.encode()).hexdigest()
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = {i: (0, 0, 0, 0, 0, 0, "") for i in range(len(texts))}
    for i, (n_a, n_b, n_groups, linked, digest) in found.items():
        want[i] = n_a, n_b, n_groups, len(linked), sum(counts[p] == best[p[1]] for p in linked), sum(counts[p] for p in linked), digest
    assert got == want
    assert {0, 1, 2, 3} <= set(found) and 6 not in found and 7 not in found
    assert {(r["a"], r["b"]): (r["links"], r["best"]) for r in pairs.collect()} == {p: (n, n == best[p[1]]) for p, n in counts.items()}


def test_tables_without_text(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *FILES)[0].count() == 0
    rows, pairs = align_tokenizers(spark.createDataFrame([(None, None, "own", 1, 2), (None, "", "own", 1, 2)], SCHEMA), *FILES)
    assert [tuple(r) for r in rows.collect()] == [(None, 0, 0, 0, 0, 0, 0, "")] * 2
    assert pairs.count() == 0


def test_both_libraries_give_the_same_ids():
    tokenizer = Tokenizer.from_file(FILES[0])
    encoder = ByteLevelEncoder(tokenizer)
    characters = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    for context in ("a{}b 1{}1 .{}. ", "  {}{}é{} a"):
        texts = [context.replace("{}", c) for c in characters]
        assert [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)] == [encoder.fast.encode_ordinary(t) for t in texts]
    for text in (" " * 100_000 + "x", "🙂𝒳 x", "<|endoftext|>", ""):
        assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
