"""Leak search, filter audit and infill texts against plain loops, on small tables that the
tests write: null, empty and very long texts, repeated rows, ties and clashing columns."""

import hashlib
import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from helpers import bag
from ledgerlake.llm import infill, leaks, queries

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint, hash string, n string"
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list:
    rng = random.Random(3)
    words = [*"abcdefghij", "Über", "naïve", "x1"]
    item = " ".join(f"w{k}" for k in range(25))
    texts = [rng.choices(words, k=rng.randrange(90)) for _ in range(60)]
    texts = [rng.choice([" ", ", ", "\n"]).join(x) for x in texts]
    texts += [item.upper(), f"a {item[:60]} b", "a b c", "solo", None, "", "12 $ %", "<P> kept", "é" * 70_000]
    texts += [" ".join(rng.choices(words, k=30_000)), "a b c", texts[0], texts[0]]
    return texts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, x, "en", f"s{i % 3}" if i % 4 else None, 0, "h", None) for i, x in enumerate(made_up_texts())]
    rows += [rows[5], (None, "no id", None, None, None, None, None)]
    spark.createDataFrame(rows, DDL).write.parquet(f"{path}/documents.parquet")
    texts = made_up_texts()
    items = [(1, " ".join(f"w{k}" for k in range(25))), (2, texts[3]), (3, texts[4]), (3, "Solo!"), (4, None)]
    items += [(5, ""), (6, "b c"), (None, texts[6]), (2, texts[3]), (10, texts[3])]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 70, 3)] + [(3, None, None), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def rows_of(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))


def expected_leaks(docs, items):
    runs = {}
    for item in items:
        words = words_of(item.text)
        for k in range(max(len(words) - 9, min(len(words), 1))):
            runs.setdefault(tuple(words[k : k + 10]), set()).add(item.item_id)
    for doc in docs:
        words, hit, found = words_of(doc.text), set(), set()
        for size in {len(x) for x in runs}:
            for k in range(len(words) - size + 1):
                ids = runs.get(tuple(words[k : k + size]))
                if ids:
                    hit.update(range(k, k + size))
                    found |= ids - {None}
        digest = sha(",".join(sorted(map(str, found))))
        yield doc.doc_id, len(words), len(hit), len(found), digest, bool(hit)


@pytest.mark.parametrize("most", [200_000, 0])
def test_leaks_equal_a_search_for_every_run(spark, folder, monkeypatch, most):
    monkeypatch.setattr(leaks, "MOST_BROADCAST", most)
    expected = expected_leaks(rows_of(spark, folder, "documents"), rows_of(spark, folder, "benchmark"))
    assert bag(queries.benchmark_leaks(spark, folder).collect()) == bag(expected)


def test_leaks_of_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = leaks.find_leaks(docs, items.limit(0)).collect()
    assert len(found) == docs.count() and not any(r.spans or r["items"] for r in found)
    assert leaks.find_leaks(docs.limit(0), items).count() == 0


def expected_audit(docs, labels):
    good = {x.doc_id for x in labels if x.quality == 1} - {None}
    toxic = {x.doc_id for x in labels if x.toxic == 1} - {None}
    first, failed = {}, []
    for doc in docs:
        if doc.doc_id is not None:
            first[doc.text or ""] = min(doc.doc_id, first.get(doc.text or "", doc.doc_id))
    for doc in docs:
        text = doc.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc.doc_id is not None and doc.doc_id > first[text],
        }
        failed.append((doc, {x for x, fail in fails.items() if fail}))
    for part in {doc.source or "" for doc, _ in failed}:
        mine = [(doc, fails) for doc, fails in failed if (doc.source or "") == part]
        removed_in_all, rows = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = mine
            for step, own in enumerate(order):
                removed = [doc for doc, fails in left if own in fails]
                left = [(doc, fails) for doc, fails in left if own not in fails]
                removed_in_all[own] += len(removed)
                counts = (
                    len(left),
                    len(removed),
                    sum(own in fails for _, fails in mine) - len(removed),
                    sum(fails == {own} for _, fails in mine),
                    sum(doc.doc_id in good for doc in removed),
                    sum(doc.doc_id in toxic for doc in removed),
                )
                rows.append((own, (part, "".join(order), step + 1, *counts)))
        yield from ((*row, removed_in_all[own]) for own, row in rows)


def test_filter_audit_equals_running_every_order(spark, folder):
    expected = expected_audit(rows_of(spark, folder, "documents"), rows_of(spark, folder, "labels"))
    assert bag(queries.filter_interactions(spark, folder).collect()) == bag(expected)


def expected_infill(doc):
    text, name = doc.text or "", "" if doc.doc_id is None else doc.doc_id
    n, digest = len(text), sha(f"1:{name}")
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc.doc_id, n, "plain", None, None, sha(text), sha(text)
    start, end = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    form = "spm" if h4 % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc.doc_id, n, form, start, end - start, sha(output), sha(text)


def test_infill_texts_equal_slices_and_can_be_undone(spark, folder):
    expected = [expected_infill(doc) for doc in rows_of(spark, folder, "documents")]
    assert {x[2] for x in expected} == {"plain", "psm", "spm"}
    assert bag(queries.middles_to_fill(spark, folder).collect()) == bag(expected)


def test_infill_by_lines_cuts_between_lines_only(spark):
    text = "one\ntwo\nthree\nfour"
    docs = spark.createDataFrame([(i, text) for i in range(40)], "doc_id bigint, text string")
    cut = infill.move_middles(docs, unit=r"[^\n]*\n|[^\n]+", plain_percent=0)
    rows = cut.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert {r.back for r in rows} == {text} and {r.n_units for r in rows} == {4}
    places = {0, 4, 8, 14, 18}
    assert all({r.prefix_chars, r.prefix_chars + r.middle_chars} <= places for r in rows)
    assert infill.move_middles(docs.limit(0)).count() == 0
