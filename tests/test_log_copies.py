"""Near copies of log excerpts against a comparison of all pairs."""

from __future__ import annotations

import re

import pytest

from faultlens.operators.log_copies import log_chunk_near_duplicates
from faultlens.plans import jobs


def line_pairs(text):
    lines = [re.sub("[\t\x0b-\r ]+", " ", re.sub("[0-9]+", "0", line)).strip(" ") for line in (text or "").split("\n")]
    lines = [line for line in lines if line]
    return frozenset(zip(lines, lines[1:])) if len(lines) > 1 else frozenset(lines)


def check(rows, texts, threshold=0.8):
    """Every excerpt with a copy is there once, and its copy and similarity are right."""
    sets = {k: s for k, t in texts.items() if (s := line_pairs(t))}
    like = lambda a, b: len(a & b) / len(a | b)
    by_pair = {}
    for key, pairs in sets.items():
        for pair in pairs:
            by_pair.setdefault(pair, set()).add(key)
    want = {k for k, s in sets.items() if any(o != k and like(s, sets[o]) >= threshold for o in set().union(*(by_pair[p] for p in s)))}
    assert sorted((r["source"], r["chunk_id"]) for r in rows) == sorted(want)
    for r in rows:
        key, other = (r["source"], r["chunk_id"]), (r["similar_source"], r["similar_chunk_id"])
        assert key != other and r["similarity"] == pytest.approx(like(sets[key], sets[other])) and r["similarity"] >= threshold


def test_small_changes_and_odd_excerpts(spark):
    log = [f"step {i} of build\tstarted" for i in "abcdefghij"]
    chunks = ["\n".join(log), "\n".join(log[:9]), "\n".join(log[:5]), "one line 17", None, "", " \r\n\t", "x\ny\nz"]
    reruns = ["\r\n\n".join(line.replace("\t", "   ") for line in log), "one  line 4", "One line 4", "x\ny\nw", "🙂" * 300]
    texts = {("log_chunks", i): t for i, t in enumerate(chunks)} | {("rerun_chunks", i): t for i, t in enumerate(reruns)}
    tables = [spark.createDataFrame(list(enumerate(t)), "chunk_id long, error_chunk string") for t in (chunks, reruns)]
    got = log_chunk_near_duplicates(*tables).collect()
    check(got, texts)
    assert {(r["source"], r["chunk_id"]) for r in got} == {("log_chunks", 0), ("log_chunks", 1), ("log_chunks", 3), ("rerun_chunks", 0), ("rerun_chunks", 1)}
    assert log_chunk_near_duplicates(tables[0].limit(0), tables[1].limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_copies_are_found(spark, data_dir, folder):
    texts = {(t, r["chunk_id"]): r["error_chunk"] for t in ("log_chunks", "rerun_chunks") for r in spark.read.parquet(f"{data_dir}/{folder}/{t}.parquet").collect()}
    check(jobs.log_chunk_near_duplicates(spark, f"{data_dir}/{folder}").collect(), texts)
