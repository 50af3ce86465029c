"""Licence notices in small texts made up for these tests."""

from __future__ import annotations

import re

from faultlens.llm.license_scan import NOTICES, PHRASES, scan_licenses

SCHEMA = "doc_id long, text string, words string, row int, places int"
WORDING = {label: wording for label, wording, _ in NOTICES}


def scan(spark, texts):
    rows = [(i, t, "own", 1, 2) for i, t in enumerate(texts)]
    return {r["id"]: r for r in scan_licenses(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}


def test_phrases_equal_a_search_over_words(spark):
    texts = ["Under the MIT License. UNDER-THE mit\nlicense!", "cc-by-nc cc by é nc CC BY NC", "Apache License, Version 2.0", "under the mit licensed", "…", None, "", "x " * 50_000 + "cc by nc"]
    got = scan(spark, texts)
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted((at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split())
        assert (got[i]["n_words"], [tuple(p) for p in got[i]["phrases"]]) == (len(words), want)


def test_notices_are_found_with_small_changes(spark):
    prose = "some other words about nothing in particular " * 5
    texts = [f"{prose}{wording.capitalize()}. {prose}" for wording in WORDING.values()]
    changed = WORDING["mit"].replace("person", "human").replace("copy", "duplicate")
    without_key = WORDING["mit"].replace("free of charge", "for a fee")
    got = scan(spark, [*texts, changed, without_key, f"{WORDING['bsd']} {WORDING['isc']} {WORDING['bsd']}", prose])
    found = [[n["label"] for n in got[i]["notices"]] for i in range(len(got))]
    assert found == [*([label] for label in WORDING), ["mit"], [], ["bsd", "isc", "bsd"], []]
    assert got[0]["notices"][0]["at"] == 35 and got[0]["notices"][0]["score"] > 0.999
    assert got[len(texts)]["notices"][0]["score"] < 1


def test_tables_without_text(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
    table = spark.createDataFrame([(1, None, "own", 1, 2), (1, "", "own", 1, 2), (None, "mit", "own", 1, 2)], SCHEMA)
    assert sorted(r["n_words"] for r in scan_licenses(table).collect()) == [0, 0, 1]
