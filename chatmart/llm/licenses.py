"""License notices in documents, found by diagonal voting.

Every run of `GRAM_WORDS` words of every text is hashed and joined with the positions where
license templates have the same run. A match votes for the diagonal (place in the text less
place in the template); a notice shows as many votes on one diagonal, or on neighbouring
ones where words were inserted or left out. Diagonals at most `DIAGONAL_GAP` apart are
merged and accepted when they hold enough of the template, and all of its deciding words:
those that tell the license from others, such as its version, have to stand word for word.
Short phrases have to match on one diagonal in full.

Templates are the constants below, so the joined side has a few hundred rows and is
broadcast. Everything is a DataFrame expression. Defined results: a NULL text counts as an
empty one; rows with equal doc_id are judged one by one; a table without rows gives none.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM_WORDS = 2
DIAGONAL_GAP = 2
MIN_SHARE = 0.8

#: Phrases that have to stand word for word, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Parts of Creative Commons licenses besides attribution, with their spellings.
_NC = ("noncommercial", "non commercial")
_SA = ("sharealike", "share alike")
_ND = ("noderivatives", "no derivatives", "noderivs")
_CC_PARTS = {"": (), "-nc": (_NC,), "-sa": (_SA,), "-nd": (_ND,), "-nc-sa": (_NC, _SA), "-nc-nd": (_NC, _ND)}

#: Openings of license notices, with their labels. Deciding words are in brackets.
NOTICES = {
    "licensed under the [apache license] [version 2 0]": "apache-2.0",
    "released under the [mit license]": "mit",
    "[permission is hereby granted] free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification [are permitted]": "bsd",
    "licensed under the [gnu general public license] [version 2]": "gpl-2.0",
    "licensed under the [gnu general public license] [version 3]": "gpl-3.0",
    "licensed under the [gnu lesser general public license]": "lgpl",
    "licensed under the [gnu affero general public license]": "agpl",
    "this source code form is subject to the terms of the [mozilla public license]": "mpl",
    **{f"licensed under [cc by{parts.replace('-', ' ')} 4 0]": f"cc-by{parts}" for parts in _CC_PARTS},
    **{
        f"licensed under a creative commons [{' '.join(('attribution', *words))} 4 0] international license": f"cc-by{parts}"
        for parts, spellings in _CC_PARTS.items() for words in product(*spellings)
    },
}

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of other characters, A-Z folded to a-z."""
    # These two would become ASCII letters in lower case.
    text = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.array_remove(F.split(F.lower(text), _NO_WORD), "")


def _deciding(template: str) -> list[list[int]]:
    """For each bracket of a template, the places of the runs of words in it."""
    found, at = [], 0
    for i, part in enumerate(re.split(r"[\[\]]", template)):
        n = len(part.split())
        if i % 2:
            found.append(list(range(at, at + n - GRAM_WORDS + 1)))
        at += n
    return found


def _template_grams(spark: SparkSession) -> DataFrame:
    """(gram, template, label, phrase, place, n_grams, deciding) for each run of words of each template."""
    rows = []
    for texts, phrase in ((PHRASES, True), (NOTICES, False)):
        for template, label in texts.items():
            words, deciding = re.sub(r"[\[\]]", "", template).split(), _deciding(template)
            n = len(words) - GRAM_WORDS + 1
            rows += [(words[i : i + GRAM_WORDS], template, label, phrase, i, n, deciding) for i in range(n)]
    grams = spark.createDataFrame(rows, "words array<string>, template string, label string, phrase boolean, place int, n_grams int, deciding array<array<int>>")
    return grams.withColumn("gram", F.xxhash64(*(F.col("words")[i] for i in range(GRAM_WORDS)))).drop("words")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices of each document.

    Takes doc_id and text. Returns doc_id, n_words, n_base (places of phrases), first_word
    and last_word (their smallest and largest start), base_labels, labels (with those of
    notices) and score (the largest share of a template that was found).
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("content"), words_of(F.col("text")).alias("words"))
    size = F.size("words") - GRAM_WORDS + 1
    grams = F.transform(
        F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*(F.col("words")[i + k] for k in range(GRAM_WORDS))),
    )
    places = texts.select("doc_id", "content", F.posexplode(grams).alias("at", "gram"))
    votes = places.join(F.broadcast(_template_grams(docs.sparkSession)), "gram")
    text = ["doc_id", "content"]
    notice = [*text, "template", "label", "phrase", "n_grams", "deciding"]
    diagonals = votes.withColumn("diagonal", F.col("at") - F.col("place")).groupBy(*notice, "diagonal").agg(F.collect_set("place").alias("places"))

    phrases = diagonals.where(F.col("phrase") & (F.size("places") == F.col("n_grams")))
    phrases = phrases.select(*text, "label", F.lit(True).alias("base"), F.col("diagonal").alias("start"), F.lit(1.0).alias("share"))
    # Each diagonal also counts for its lower neighbours, so that every merged group appears whole at its lowest one.
    near = F.explode(F.sequence(F.col("diagonal") - DIAGONAL_GAP, F.col("diagonal")))
    # Deciding words stand word for word where one diagonal has all of their places.
    whole = F.filter("deciding", lambda run: F.size(F.array_except(run, F.col("places"))) == 0)
    notices = diagonals.where(~F.col("phrase")).withColumns({"start": near, "whole": whole}).groupBy(*notice, "start").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.array_distinct(F.flatten(F.collect_list("whole"))).alias("whole"),
    )
    share = F.size("places") / F.col("n_grams")
    notices = notices.where((share >= MIN_SHARE) & (F.size("whole") == F.size("deciding"))).select(*text, "label", F.lit(False).alias("base"), "start", share.alias("share"))

    base = F.col("base")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = phrases.unionByName(notices).groupBy(*text).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max("share").alias("score"),
    ).select(F.col("doc_id").alias("_doc_id"), F.col("content").alias("_content"), "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    sizes = docs.select("doc_id", F.xxhash64("text").alias("content"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("content") == F.col("_content"))
    return sizes.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
