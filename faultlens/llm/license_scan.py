"""Licence notices in texts, by short exact phrases and by an index of rare words.

The index knows at which positions the words of each notice stand.  A text is looked up by the
words of a notice that are rarest in the corpus: if two of them stand as far apart as in the
notice, it may begin there.  Then all its words are compared in place, weighted by how rare they
are, and the notice counts if enough of them fit and its key phrase is complete.

Only the words of notices are kept from each text, with their positions, so the texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.llm.storage import stored

#: Phrases that name a licence on their own.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: The usual notices of common licences: label, wording without punctuation, and the phrase that must be complete.
NOTICES = [
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "attribution noncommercial"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", "attribution sharealike"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "into the public domain"),
]

#: A notice is looked up by so many of its rarest words, of which two must fit.
LOOKED_UP = 4
#: The weighted share of a notice's words that must stand in place.
LEAST_SHARE = 0.7

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of a-z, 0-9 and characters beyond ASCII, with A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), BETWEEN_WORDS), "")


def known_places(words: Column, known: set[str]) -> Column:
    """``at`` and ``word`` of each word that is ``known``, in order."""
    places = F.transform(words, lambda word, at: F.when(word.isin(*sorted(known)), F.struct(at.alias("at"), word.alias("word"))))
    return F.filter(places, lambda place: place.isNotNull())


def phrase_places(places: Column, phrase: str, label: str) -> Column:
    """``at`` and ``label`` wherever the words of ``phrase``, all of them known, follow each other."""
    first, *rest = phrase.split()

    def begins(place: Column, index: Column) -> Column:
        found = place["word"] == first
        for k, word in enumerate(rest, 1):
            other = F.get(places, index + k)
            found = found & F.coalesce((other["at"] == place["at"] + k) & (other["word"] == word), F.lit(False))
        return found

    return F.transform(F.filter(places, begins), lambda place: F.struct(place["at"].alias("at"), F.lit(label).alias("label")))


def notice_index(marked: DataFrame, notices: list[tuple[str, str, str]]) -> DataFrame:
    """Each word of each notice: ``notice``, ``label``, ``word``, ``offset``, whether it is ``key``, its ``share`` of the weight and its ``rank``, rarest first.

    A word weighs more the fewer rows of ``marked`` have it.
    """
    rows = []
    for number, (label, wording, key) in enumerate(notices):
        words, phrase = wording.split(), key.split()
        begin = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        rows += [(number, label, word, at, begin <= at < begin + len(phrase)) for at, word in enumerate(words)]
    postings = marked.sparkSession.createDataFrame(rows, "notice int, label string, word string, offset int, key boolean")
    frequencies = marked.select(F.explode(F.array_distinct("places.word")).alias("word")).groupBy("word").agg(F.count("*").alias("files"))
    total = marked.agg(F.count("*")).scalar()
    weighted = postings.join(frequencies, "word", "left").withColumn("weight", F.log(1 + (total + 1) / (F.coalesce("files", F.lit(0)) + 1)))
    notice = Window.partitionBy("notice")
    rank = F.row_number().over(notice.orderBy(F.desc("weight"), "offset"))
    return weighted.select("notice", "label", "word", "offset", "key", (F.col("weight") / F.sum("weight").over(notice)).alias("share"), rank.alias("rank"))


def find_notices(marked: DataFrame, notices: list[tuple[str, str, str]]) -> DataFrame:
    """Each notice found in the rows of ``marked``: ``row``, ``label``, ``at`` and ``score``."""
    index = stored(notice_index(marked, notices), "notice-index")
    index, begin = F.broadcast(index), F.col("place.at") - F.col("offset")
    rare = marked.select("row", F.explode("places").alias("place")).join(index.where(F.col("rank") <= LOOKED_UP), F.col("place.word") == F.col("word"))
    starts = stored(rare.groupBy("row", "notice", begin.alias("at")).agg(F.count("*").alias("n")).where("n >= 2").drop("n"), "notice-starts")
    near = marked.join(starts.select("row").distinct(), "row", "left_semi").select("row", F.explode("places").alias("place"))
    placed = near.join(index, F.col("place.word") == F.col("word")).withColumn("at", begin).join(starts, ["row", "notice", "at"])
    scored = placed.groupBy("row", "notice", "label", "at").agg(F.sum("share").alias("score"), F.count(F.when(F.col("key"), 1)).alias("keys"))
    needed = index.where("key").groupBy("notice").agg(F.count("*").alias("needed"))
    return scored.join(F.broadcast(needed), "notice").where((F.col("keys") == F.col("needed")) & (F.col("score") >= LEAST_SHARE)).select("row", "label", "at", F.least("score", F.lit(1.0)).alias("score"))


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases: dict[str, str] | None = None, notices: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """One row per document: its id, ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` lists the place (words count from 0) and label of every exact phrase;
    ``notices`` the label, place and score, up to 1, of every notice, which may differ from
    the usual wording here and there.  The place of a notice whose first words are missing can
    be negative.  Null and empty texts have no words and empty lists.  Repeated rows and ids
    each get their row; the length of a text doesn't matter.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    known = {word for text in [*phrases, *(wording for _, wording, _ in notices)] for word in text.split()}
    texts = documents.select(F.col(id_column).alias("id"), words_of(F.col(text_column)).alias("words"))
    marked = texts.select("id", F.size("words").cast("long").alias("n_words"), known_places(F.col("words"), known).alias("places"))
    marked = stored(marked.withColumn("row", F.monotonically_increasing_id()), "license-words")
    found = find_notices(marked, notices).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "label", "score"))).alias("notices"))
    named = F.array_sort(F.concat(*(phrase_places(F.col("places"), phrase, label) for phrase, label in phrases.items())))
    none = F.array().cast("array<struct<at:int,label:string,score:double>>")
    return marked.select("row", "id", "n_words", named.alias("phrases")).join(found, "row", "left").select("id", "n_words", "phrases", F.coalesce("notices", none).alias("notices"))
