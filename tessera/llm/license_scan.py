"""Recognise licence notices in text, paragraph by paragraph.

A sparse logistic regression over word one- and two-grams names the licence family of a
paragraph.  It is trained on variations of the notices below, with passages of the
corpus and sentences that merely use licensing words as the unknown class.  The
confidence needed for a family is calibrated on held-out passages of that class, and a
family is reported only if the paragraph also holds most words of one of its notices.

Paragraphs end at lines without letters or digits.  Each is read as a whole, since notices
are wrapped, and line by line, since it may hold several.  What is longer than
``PASSAGE_WORDS`` is read as overlapping passages.  A passage without any word of
``notice_words`` cannot hold most words of a notice and is unknown.  Everything
runs in Spark's own expressions and models; the learned weights are at most
``VOCABULARY`` grams times the families, which bounds what is broadcast.

Defined results: NULL, empty and clean texts give no rows; rows that repeat a document
repeat its notices; extra columns are ignored.
"""

from __future__ import annotations

import math
import re
from itertools import groupby

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import split_words

#: Customary wordings of licence notices, by family.
NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
    ),
    "gpl-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or any later version",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License.",
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc0": ("Dedicated to the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights under CC0"),
    "proprietary": ("All rights reserved.", "Copyright, all rights reserved. Unauthorized copying of this file is strictly prohibited."),
}

#: Sentences that use licensing words without granting or reserving anything.
OTHER_SENTENCES = (
    "She renewed her driving license before the trip and paid the fee.",
    "The restaurant is licensed to serve beer and wine until midnight.",
    "Poetic license allows the author to bend the facts of the story.",
    "The city issued a new license for taxi drivers this year.",
    "Everyone has equal rights before the law, and permission is not needed.",
    "The copyright office moved to a new building near the station.",
    "The warranty covers repairs for two years after the purchase.",
    "The public domain debate went on for hours in the general assembly.",
)

#: Documents without these serve as examples of text that is no notice.
LICENSE_TERMS = r"(?i)licen[sc]e|copyright|rights\s+reserved|public\s+domain|permission|redistribut|creative\s+commons|\b(?:cc0?|gnu|mozilla)\b"
#: Words of notices that any text may hold, in whatever language ("mit" is German for "with").
COMMON_WORDS = frozenset(
    "a all and any are as by can either except extent files following form forms free general in is it later law may met mit not of or person "
    "possible project provided public published related source subject terms that the this to under use version with without work you".split()
)
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
PASSAGE_WORDS = 64
VOCABULARY = 4096
VARIATIONS = 40
CORPUS_PASSAGES = 2000
MIN_CONFIDENCE = 0.5
MIN_SIMILARITY = 0.6


_NO_TOKEN = r"[^a-z0-9.-]+|[.-]+(?![a-z0-9])"


def _tokens(text: Column) -> Column:
    return split_words(F.regexp_replace(F.lower(text), _NO_TOKEN, " "))


def notice_words() -> str:
    """A pattern that every text with ``MIN_SIMILARITY`` of a notice's words matches.

    Such a text lacks few words of the notice, so it holds one of any larger choice of them;
    the choice takes the least common words.
    """
    chosen = set()
    for notice in (n for notices in NOTICES.values() for n in notices):
        words = sorted(set(re.sub(_NO_TOKEN, " ", notice.lower()).split()), key=lambda w: (w in COMMON_WORDS, -len(w), w))
        needed = math.ceil(MIN_SIMILARITY * len(words) - 1e-9)
        chosen.update(words[: len(words) - needed + 1])
    # Words that begin alike are tried together, which is faster.
    alike = [f"{re.escape(first)}(?:{'|'.join(re.escape(w[1:]) for w in words)})" for first, words in groupby(sorted(chosen), key=lambda w: w[0])]
    return f"(?i)(?<![a-z0-9])(?:{'|'.join(alike)})(?![a-z0-9])"


def _grams(tokens: Column) -> Column:
    pairs = F.transform(tokens, lambda t, i: F.when(i > 0, F.concat_ws(" ", F.get(tokens, i - 1), t)))
    return F.array_distinct(F.concat(tokens, F.filter(pairs, lambda p: p.isNotNull())))


def passages(documents: DataFrame) -> DataFrame:
    """``doc_id, paragraph, at, text``: passages that may hold a notice; every part of every text is looked at."""
    possible = F.col("text").rlike(notice_words())
    docs = documents.where(possible).select("doc_id", F.posexplode(F.split("text", PARAGRAPH_END)).alias("paragraph", "text"))
    whole_and_lines = F.array_distinct(F.concat(F.array("text"), F.split("text", "\n")))
    parts = docs.where(possible).select("doc_id", "paragraph", F.explode(whole_and_lines).alias("text"))
    words = parts.where(possible).select("*", split_words(F.col("text")).alias("words"))
    step = PASSAGE_WORDS // 2
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - step - 1, F.lit(0)), F.lit(step))
    cut = words.select("doc_id", "paragraph", "words", F.explode(starts).alias("at"))
    return cut.select(
        "doc_id", "paragraph", "at", F.array_join(F.slice("words", F.col("at") + 1, PASSAGE_WORDS), " ").alias("text")
    ).where(possible)


def training_rows(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``family, tokens, held_out``: notices and other sentences with words left out, and corpus passages.

    The corpus passages are a bounded sample: the first ``PASSAGE_WORDS`` words of up to
    ``CORPUS_PASSAGES`` documents without a licensing term.
    """
    given = [(family, text) for family, texts in NOTICES.items() for text in texts]
    given += [("unknown", text) for text in OTHER_SENTENCES]
    rows = spark.createDataFrame(given, "family string, text string").select(
        "family", _tokens(F.col("text")).alias("tokens"), F.explode(F.sequence(F.lit(0), F.lit(VARIATIONS - 1))).alias("v")
    )
    varied = rows.select(
        "family", "v",
        F.filter("tokens", lambda t, i: (F.col("v") == 0) | (F.pmod(F.xxhash64(t, i, "v"), F.lit(10)) > 0)).alias("tokens"),
    )
    corpus = (
        documents.where(F.col("text").isNotNull() & ~F.col("text").rlike(LICENSE_TERMS)).select("text").limit(CORPUS_PASSAGES)
        .select(F.lit("unknown").alias("family"), F.pmod(F.xxhash64("text"), F.lit(VARIATIONS)).cast("int").alias("v"),
                F.slice(_tokens(F.col("text")), 1, PASSAGE_WORDS).alias("tokens"))
    )
    return varied.unionByName(corpus).select("family", "tokens", (F.col("v") % 4 == 3).alias("held_out"))


class NoticeModel:
    """Learned gram weights as a small table, the families' intercepts and the confidence needed."""

    def __init__(self, spark: SparkSession, documents: DataFrame):
        families = [*NOTICES, "unknown"]
        label = F.array_position(F.array(*[F.lit(f) for f in families]), F.col("family")).cast("double") - 1
        rows = training_rows(spark, documents).select(label.alias("label"), "held_out", "tokens").select("label", "held_out", _grams(F.col("tokens")).alias("grams")).cache()
        counter = CountVectorizer(inputCol="grams", outputCol="features", vocabSize=VOCABULARY, minDF=2.0, binary=True).fit(rows)
        seen = counter.transform(rows)
        fit = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.5, maxIter=60, standardization=False).fit(seen.where("NOT held_out"))
        weights = fit.coefficientMatrix.toArray()
        self.families = families
        self.intercepts = [float(x) for x in fit.interceptVector.toArray()]
        self.weights = spark.createDataFrame(
            [(gram, [float(x) for x in weights[:, i]]) for i, gram in enumerate(counter.vocabulary) if weights[:, i].any()],
            "gram string, weights array<double>",
        )
        # Calibration: held-out text of the unknown class must stay below the confidence that a family needs.
        other = self.score(rows.where("held_out").where(F.col("label") == len(NOTICES)).select(F.monotonically_increasing_id().alias("id"), "grams"), "id")
        highest = other.agg(F.max("confidence")).first()[0]
        self.confidence = max(MIN_CONFIDENCE, min(float(highest or 0.0), 0.99))
        rows.unpersist()

    def score(self, passages: DataFrame, *keys: str) -> DataFrame:
        """The likeliest family of each passage (by ``keys``) and its probability."""
        known = passages.select(*keys, F.explode("grams").alias("gram")).join(F.broadcast(self.weights), "gram")
        sums = [F.sum(F.get("weights", F.lit(i))).alias(f"s{i}") for i in range(len(self.families))]
        scores = F.array(*[F.col(f"s{i}") + b for i, b in enumerate(self.intercepts)])
        summed = known.groupBy(*keys).agg(*sums).select(*keys, scores.alias("scores"))
        top = F.array_max(F.slice("scores", 1, len(NOTICES)))
        total = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s - F.array_max("scores")))
        return summed.select(
            *keys,
            F.get(F.array(*[F.lit(f) for f in self.families]), (F.array_position("scores", top) - 1).cast("int")).alias("license"),
            (F.exp(top - F.array_max("scores")) / total).alias("confidence"),
        )


def find_notices(spark: SparkSession, documents: DataFrame, model: NoticeModel | None = None) -> DataFrame:
    """``doc_id, paragraph, license, confidence, similarity`` of every licence notice in the corpus."""
    model = model or NoticeModel(spark, documents)
    found = passages(documents).withColumn("tokens", _tokens(F.col("text")))
    keyed = found.select("doc_id", "paragraph", "at", "tokens", _grams(F.col("tokens")).alias("grams"), F.xxhash64("text").alias("h"))
    scored = model.score(keyed.dropDuplicates(["h"]), "h").where(F.col("confidence") >= model.confidence)
    notices = spark.createDataFrame([(f, list(t)) for f, t in NOTICES.items()], "license string, notices array<string>")
    notices = notices.select("license", F.transform("notices", lambda t: F.array_distinct(_tokens(t))).alias("notices"))
    similarity = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, "tokens")) / F.size(n)))
    return (
        keyed.join(scored, "h").join(F.broadcast(notices), "license")
        .select("doc_id", "paragraph", "license", "confidence", similarity.alias("similarity"))
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .groupBy("doc_id", "paragraph", "license")
        .agg(F.max("confidence").alias("confidence"), F.max("similarity").alias("similarity"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in all documents."""
    return find_notices(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
