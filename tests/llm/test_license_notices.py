"""Licence notices in their usual forms, whole licences with changes, and phrases by brute force."""

import random
import re

from ledgerlake.llm.licenses import LICENSES, PHRASES, find_licenses
from ledgerlake.llm.queries import license_notices

DDL = "doc_id bigint, text string"


def labels(spark, texts):
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), DDL)).collect()
    return [{x.label for x in r.notices} for r in sorted(found, key=lambda r: r.doc_id)]


def test_usual_notices_are_found(spark):
    notices = {
        "SPDX-License-Identifier: MIT": "mit",
        "MIT License": "mit",
        "released under the terms of the MIT license": "mit",
        "licensed under the GPL-3.0": "gpl",
        "BSD 3-Clause License": "bsd",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        "MIT license " * 9: "mit",
        "a licence plate was permitted to a person free of charge": None,
    }
    assert labels(spark, notices) == [{x} - {None} for x in notices.values()]


def test_whole_licenses_with_a_changed_line_are_found(spark):
    text = dict(LICENSES)["mit"]
    # made-up changes: a sentence reworded with more words, the beginning left out, half a licence
    reworded = text.replace("subject to the following conditions", "as long as they keep to all that is said below")
    assert reworded != text
    words = text.split()
    late, half = " ".join(words[25:]), " ".join(words[70:140])
    long = find_licenses(
        spark.createDataFrame(list(enumerate([text, reworded, late, half, "filler " * 50_000 + text])), DDL),
        notices=[("mit", text)],
    )
    covers = {r.doc_id: [round(x.cover, 2) for x in r.notices] for r in long.collect()}
    assert covers[0] == covers[4] == [1.0] and covers[3] == []
    assert 0.85 < covers[1][0] < 1 and 0.75 < covers[2][0] < 1


def test_phrases_equal_a_plain_search(spark, scratch):
    rng = random.Random(5)
    parts = ["CC", "by", "all", "rights", "reserved", "General", "public", "license", "é", "-", "cc-by", "mit"]
    texts = [None, "", *(" ".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(300))]
    rows = spark.createDataFrame(list(enumerate(texts)), DDL)
    rows.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:6] for r in license_notices(spark, scratch).collect()}
    expected = {}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = []
        for label, phrase in PHRASES:
            want = phrase.split()
            places += [(i, label) for i in range(len(words)) if words[i : i + len(want)] == want]
        starts, found = [i for i, _ in places], sorted({x for _, x in places})
        first, last = min(starts, default=None), max(starts, default=None)
        expected[doc_id] = (len(words), len(places), first, last, ",".join(found))
    assert got == expected


def test_an_empty_table_gives_no_rows(spark):
    assert find_licenses(spark.createDataFrame([], DDL)).count() == 0
