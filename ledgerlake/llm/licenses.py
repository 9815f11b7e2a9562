"""Licence notices found by diagonal voting.

Texts and templates (phrases, notices and whole licences) are compared as words. Every run of
neighbouring words, or gram, of a text that also stands in a template votes for the offset
between the two places, the diagonal. A notice quoted word for word collects all its votes on
one diagonal; words added or left out move the rest to a neighbouring one, so neighbouring
diagonals are merged before the span is judged by the share of the template that it covers.
Grams have two words, and five for templates of more than 64 words, where pairs of common words
would vote too often. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
#: Usual wordings of licence notices, with their labels; parts of the longer ones count as well.
NOTICES = (
    ("apache-2.0", "apache license 2 0"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "spdx license identifier apache"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("gpl", "licensed under the gpl"),
    ("gpl", "spdx license identifier gpl"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("isc", "isc license"),
    ("isc", "spdx license identifier isc"),
    ("mit", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "spdx license identifier mit"),
    ("mpl-2.0", "spdx license identifier mpl"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
)
#: Whole licence texts, with their labels.
LICENSES = (
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
        AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
        LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    ),
)
#: Share of a template's grams that a span must hold.
LEAST_COVER = 0.75
#: Words of a gram, and of a gram of templates with more than LONG_TEMPLATE words.
GRAM, LONG_GRAM, LONG_TEMPLATE = 2, 5, 64

_TEMPLATE = ("template", "exact", "label", "text")
_VOTE = ("template", "exact", "label", "grams", "n_template", "slack", "place")
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def license_words(text: Column) -> Column:
    """Words of a text: A-Z lower-cased, runs of a-z, 0-9 and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _templates(spark: SparkSession, phrases: Sequence, notices: Sequence) -> DataFrame:
    """One row per gram of each template: its number of words ``size``, its place, and what a
    vote for it carries. ``slack`` is the number of words by which the offset may shift from
    one part of a quoted template to the next: none where a single change is too much."""
    texts = [*((True, *x) for x in phrases), *((False, *x) for x in notices)]
    rows = [
        F.struct(*(F.lit(x).alias(name) for x, name in zip(row, _TEMPLATE, strict=True)))
        for row in ((number, *x) for number, x in enumerate(texts))
    ]
    n = F.col("n_template")
    slack = F.when(F.col("exact") | (n <= 4), 0).when(n <= LONG_TEMPLATE, 2).otherwise(F.floor(n / 20))
    return (
        spark.range(1)
        .select(F.inline(F.array(*rows)))
        .withColumn("words", license_words(F.col("text")))
        .withColumn("n_template", F.size("words"))
        .withColumn("size", F.when(n > LONG_TEMPLATE, LONG_GRAM).otherwise(GRAM))
        .withColumn("grams", n - F.col("size") + 1)
        .where("grams > 0")
        .withColumn("slack", slack.cast("int"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("grams") - 1)))
    )


def _with_votes(grams: DataFrame, templates: DataFrame, size: int, votes: str) -> DataFrame:
    """``grams`` (words ``w0``, ``w1``...) with the template places of their first ``size``
    words. They meet by a hash of the words; the words themselves confirm the vote."""
    theirs = [F.element_at("words", F.col("place") + k + 1).alias(f"t{k}") for k in range(size)]
    places = (
        templates.where(F.col("size") == size)
        .select(*theirs, F.struct(*_VOTE).alias("vote"))
        .groupBy(*(f"t{k}" for k in range(size)))
        .agg(F.collect_list("vote").alias(votes))
    )
    same = F.xxhash64(*(f"w{k}" for k in range(size))) == F.xxhash64(*(f"t{k}" for k in range(size)))
    for k in range(size):
        same &= F.col(f"w{k}") == F.col(f"t{k}")
    # the templates are constants of the caller, so their size does not depend on the data
    return grams.join(F.broadcast(places), same, "left").drop(*(f"t{k}" for k in range(size)))


def find_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES + LICENSES,
) -> DataFrame:
    """Licence notices per document: doc_id, n_words, phrase_starts (word numbers from 0 at
    which a phrase begins, sorted), phrase_labels, notices (label, start, end, cover of every
    accepted span). ``phrases`` (up to 64 words) count only word for word; ``notices`` may be
    whole licence texts of any length and have at least two words.

    A null or empty text has no words and empty lists. Rows that repeat a doc_id are reported
    as one document. Only grams that occur in a template leave the task that read them,
    and one row per document that carries its number of words.
    """
    templates = _templates(docs.sparkSession, phrases, notices)
    following = [
        F.try_element_at("words", (F.col("at") + k + 1).cast("int")).alias(f"w{k}") for k in range(1, LONG_GRAM)
    ]
    grams = (
        docs.select("doc_id", license_words(F.col("text")).alias("words"))
        .select("doc_id", "words", F.posexplode_outer("words").alias("at", "w0"))
        .select("doc_id", "at", "w0", *following, F.size("words").alias("n_words"))
    )
    voting = _with_votes(_with_votes(grams, templates, GRAM, "short"), templates, LONG_GRAM, "long")
    none = F.array().cast(voting.schema["short"].dataType)
    votes = (
        voting.where("short IS NOT NULL OR long IS NOT NULL OR coalesce(at, 0) = 0")
        .withColumn("votes", F.concat(F.coalesce("short", none), F.coalesce("long", none)))
        .select("doc_id", "at", "n_words", F.explode_outer("votes").alias("vote"))
        .select("doc_id", "at", "n_words", "vote.*")
    )
    # places covered are bits, 64 to a block
    template = ["doc_id", "template", "exact", "label", "grams", "n_template", "slack"]
    diagonals = votes.groupBy(
        *template, (F.col("at") - F.col("place")).alias("diagonal"), F.shiftright("place", 6).alias("block")
    ).agg(
        F.max("n_words").alias("n_words"),
        F.min("at").alias("low"),
        F.max("at").alias("high"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place"))).alias("covered"),
    )
    # a new span begins where the offset moves further than a few added or missing words
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(along)
    begins = F.coalesce(shift > F.col("slack"), F.lit(True))
    gram = F.col("n_template") - F.col("grams") + 1
    spans = (
        diagonals.withColumn("begins", begins.cast("int"))
        .withColumn("span", F.sum("begins").over(along))
        .groupBy(*template, "span", "block")
        .agg(
            F.max("n_words").alias("n_words"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.bit_count(F.bit_or("covered")).alias("votes"),
        )
        .groupBy(*template, "span")
        .agg(
            F.max("n_words").alias("n_words"),
            F.min("low").alias("start"),
            (F.max("high") + gram).alias("end"),
            F.sum("votes").alias("votes"),
        )
        .withColumn("cover", F.col("votes") / F.col("grams"))
    )
    phrase = F.col("exact") & (F.col("votes") == F.col("grams"))
    notice = (
        ~F.col("exact")
        & (F.col("cover") >= LEAST_COVER)
        & (F.col("end") - F.col("start") <= F.col("n_template") + 2 * F.col("slack"))
    )
    return spans.groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.sort_array(F.collect_list(F.when(phrase, F.col("start").cast("bigint")))).alias("phrase_starts"),
        F.sort_array(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
        F.sort_array(
            F.collect_list(F.when(notice, F.struct("label", "start", "end", "cover")))
        ).alias("notices"),
    ).withColumn("n_words", F.greatest("n_words", F.lit(0).cast("bigint")))
