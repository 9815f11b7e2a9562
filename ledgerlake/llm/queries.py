"""The operators applied to the whole tables below a folder.

Every function takes the session and the folder of the raw tables (``documents.parquet``,
``embeddings.parquet``) and returns the result as a DataFrame.
"""

from __future__ import annotations

import hashlib
import os
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.llm import near_vectors
from ledgerlake.llm.bpe import ByteBpe, encode_and_decode
from ledgerlake.llm.filters import audit_filters
from ledgerlake.llm.infill import move_middles, restored
from ledgerlake.llm.language import identify_languages, learn_languages
from ledgerlake.llm.leaks import find_leaks
from ledgerlake.llm.licenses import find_licenses
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.near_text import near_duplicates
from ledgerlake.llm.repeats import remove_repeats
from ledgerlake.llm.suffix_tree import score_texts
from ledgerlake.llm.surrogates import replace_private_data
from ledgerlake.llm.top_k import top_k
from ledgerlake.llm.vectors import usable

#: Key of the surrogates. Where none is configured, every run draws its own: its surrogates
#: agree with each other, but not with those of other runs.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int):
    """A document's fold, from 0: the remainder of a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents of three folds out
    of four; ``held_out`` marks the fourth, on which accuracy can be measured."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _fold(4) == 2)
    model = learn_languages(docs.where(~F.col("held_out")))
    found = identify_languages(docs.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


@F.arrow_udf(StringType())
def _decimal_digest(tokens: pa.Array) -> pa.Array:
    """SHA-256 of each list of numbers, written in decimal and joined by commas."""
    written = map(",".join, (map(str, ids.values.to_numpy().tolist()) for ids in tokens))
    return pa.array([hashlib.sha256(x.encode()).hexdigest() for x in written], pa.string())


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document as digests: number of ids, SHA-256 of the ids written in
    decimal with commas, and SHA-256 of the bytes that the ids decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe = ByteBpe.from_file(path)
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs, bpe)
    return coded.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        _decimal_digest("tokens").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document, with its source's target."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document: where the phrases stand, the labels that
    they give, and all labels with the share of the best covered wording."""
    found = find_licenses(_table(spark, tables_dir, "documents"))
    all_labels = F.array_union("phrase_labels", F.col("notices.label"))
    cover = F.coalesce(F.array_max(F.col("notices.cover")), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_starts").cast("bigint").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"),
        F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.sort_array(all_labels), ",").alias("labels"),
        F.when(F.size("phrase_starts") > 0, 1.0).otherwise(cover).alias("score"),
    )


def private_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with personal data and secrets replaced, and what was replaced."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_private_data(docs, SURROGATE_KEY)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and which one stays."""
    return near_duplicates(_table(spark, tables_dir, "documents"), least_percent=85)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth one, components
    being counted in whole 256ths."""
    vectors = _table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = top_k(vectors, vectors.where("id % 50 = 0"), 5)
    return found.withColumnRenamed("id", "vec_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each vector belongs to, and which one stays."""
    vectors = _table(spark, tables_dir, "embeddings")
    found = near_vectors.near_duplicates(vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    return found.withColumnRenamed("id", "vec_id")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document an earlier one holds in strings of 50 bytes or more, and
    the SHA-256 of the rest."""
    found = remove_repeats(_table(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, x: total + x["bytes"])
    return found.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a suffix tree and under word frequencies,
    learned from nine documents out of ten; ``held_out`` marks the tenth."""
    scored = score_texts(_table(spark, tables_dir, "documents"), _fold(10) != 0)
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document belong to runs of ten words from benchmark items, and
    a digest of the items found."""
    found = find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from every source in each order in which they can run."""
    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def middles_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in the middle, as a digest, and the digest of the
    text that can be rebuilt from it."""
    cut = move_middles(_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
