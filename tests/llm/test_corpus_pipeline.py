"""Stages of the corpus pipeline on small made-up rows."""

import collections

import corpus_pipeline

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "the cat", None, "a", 7), (2, "12 !!", None, "a", 5), (3, None, None, "a", None), (4, "", None, "a", 0)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DDL), "").collect()
    assert [(r.doc_id, r.lang) for r in kept] == [(1, None)]


def test_near_copies_go_from_four_fifths_on(spark):
    words = [f"word{i}" for i in range(100)]
    near, far = [*words[:91], *"abcdefghi"], [*words[:86], *"abcdefghijklmn"]  # 87 and 82 of 96 shingles in common
    rows = [(i, " ".join(x), "en", "a", 0) for i, x in enumerate((words, near, far), 1)]
    pairs = [corpus_pipeline.one_of_each_group(spark, spark.createDataFrame([rows[0], x], DDL), "") for x in rows[1:]]
    assert [sorted(r.doc_id for r in x.collect()) for x in pairs] == [[1], [1, 3]]


def test_repeated_rows_count_once_each(spark):
    one, other = ("".join(f"{x}{i} " for i in range(20)) for x in "ab")
    rows = [(1, one, "en", "a", 0), (5, one, "en", "a", 0), *[(5, other, "en", "a", 0)] * 3, *[(7, None, "en", "a", 0)] * 2]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, DDL), "").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, one), (5, other), (7, "")]

    rows = [(i // 5, "w " * (i % 5 + 1), "en", "ab"[i % 2], 0) for i in range(200)]
    mixed = corpus_pipeline.mixed_sources(spark, spark.createDataFrame([*rows, *rows], DDL), "")
    taken = collections.Counter((r.doc_id, r.text) for r in mixed.collect())
    assert max(taken.values()) <= 4
    assert abs(sum(n * len(text.split()) for (_, text), n in taken.items()) - 1.5 * 2 * 600) <= 10


def test_other_columns_stay_whatever_their_names(spark):
    names = ["score", "lang_pred", "row_id", "entities", "size", "row", "copy", "copies", "number", "kept"]
    ddl = ", ".join([DDL, *(f"{x} string" for x in names)])
    texts = [" ".join(f"{word}{i}" for i in range(30)) for word in ("ab", "cd", "ef")]
    rows = [(i, x, "en", "a", len(x), *(f"{name} {i}" for name in names)) for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, ddl)
    for _, stage in corpus_pipeline.STAGES[:4]:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        assert {tuple(r) for r in got.collect()} <= set(rows) and got.count() >= 3
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").count() == 0
