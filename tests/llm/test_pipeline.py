"""The whole corpus pipeline on small tables made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "the of and to in is that for it was on are as with they be at have from this or had by but some what there we can out other were all your when up use how said each she".split()
SCHEMA = "doc_id long, text string, lang string, source string, last string, cut int, whole int, mix_tokens string, `meta.url` string, shard string, row int, key int, text_hash int, id int"


def prose(seed: int) -> str:
    chosen = random.Random(seed)
    return " ".join(" ".join(chosen.choices(WORDS, k=9)).capitalize() + "." for _ in range(12))


@pytest.fixture()
def folder(spark, scratch):
    leaked = prose(900)
    texts = [*(prose(i) for i in range(40)), prose(0), f"{prose(950)} {leaked}", None, "", "# " * 50]
    rows = [(i, t, "en" if i % 2 else None, f"web{i % 3}", "a", 1, 2, "b", "c", "d", 3, 4, 5, 6) for i, t in enumerate(texts)]
    rows += [rows[5], (5, prose(77), *rows[5][2:]), (None, prose(78), *rows[5][2:])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked), (None, "x"), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_all_stages_keep_clean_documents_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns, name
    ids = sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in docs.select("doc_id").collect())
    assert ids == [-1, *sorted([*range(40), 5])]
    shards = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in shards} <= {*range(40), None} and len(shards) > 30
    assert {(r["last"], r["cut"], r["whole"], r["mix_tokens"], r["meta.url"]) for r in shards} == {("a", 1, 2, "b", "c")}
    assert {r["shard"] for r in shards} <= set(range(8))


def test_no_documents(spark, folder, tmp_path_factory):
    empty = str(tmp_path_factory.mktemp("empty"))
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
