"""From raw documents to token ids in five stages, each written as Parquet and read again.

Every stage takes the session, the documents that the stage before it kept and the folder of
the raw tables. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.bpe import ByteBpe, encode_and_decode
from ledgerlake.llm.language import UNDETERMINED, has_letter, identify_languages, learn_languages
from ledgerlake.llm.mixing import mix_sources, word_count
from ledgerlake.llm.near_text import near_duplicates
from ledgerlake.llm.queries import SURROGATE_KEY
from ledgerlake.llm.surrogates import replace_private_data
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.session import materialize

#: Percentage of common shingles from which documents are near duplicates.
NEAR_PERCENT = 80
#: Rank file of the tokeniser, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but those ``used`` in one struct, out of an operator's way."""
    return docs.select(*used, F.struct(*[x for x in docs.columns if x not in used]).alias("_rest"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of before ``_packed``; one that was worked on has its new value."""
    return packed.select(*[x if x in packed.columns else F.col(f"_rest.`{x}`") for x in columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null and empty texts and those without letters.
    Where ``lang`` is null it is filled with the language found; it stays null if no document
    has one to learn from."""
    found = identify_languages(_packed(docs, "text", "lang"), learn_languages(docs))
    learned = F.nullif("lang_pred", F.lit(UNDETERMINED))
    found = found.where(has_letter("text")).withColumn("lang", F.coalesce("lang", learned))
    return _unpacked(found.select("text", "lang", "_rest"), docs.columns)


def _one_row_per_text(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per doc_id and text, and a number ``row_id`` that is unique: the
    doc_id, or for further texts of the same doc_id a hash above usual ids."""
    repeated = materialize(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    repeated = broadcast_if_small(repeated)
    nth_text = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    other_id = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 61))
    texts = docs.join(repeated, "doc_id").dropDuplicates(["doc_id", "text"])
    texts = texts.withColumn("row_id", F.when(nth_text == 1, F.col("doc_id")).otherwise(other_id))
    return docs.join(repeated, "doc_id", "left_anti").withColumn("row_id", F.col("doc_id")).unionByName(texts)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates, and one of the rows that
    repeat a doc_id with the same text."""
    rows = _one_row_per_text(_packed(docs, "doc_id", "text"))
    groups = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"), NEAR_PERCENT)
    dropped = groups.where("not kept").select(F.col("doc_id").alias("row_id"))
    kept = rows.join(broadcast_if_small(dropped), "row_id", "left_anti")
    return _unpacked(kept.drop("row_id"), docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by surrogates."""
    cleaned = replace_private_data(_packed(docs, "text", "n_chars"), SURROGATE_KEY).drop("entities")
    return _unpacked(cleaned.withColumn("n_chars", F.length("text").cast("bigint")), docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document taken twice appears twice."""
    # rows of one doc_id are told apart by number; those of equal source and size are alike here
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy("source", "size"))
    packed = _packed(docs, "doc_id", "text", "source")
    copies = mix_sources(packed).withColumn("row", number).where("copies > 0").select("doc_id", "row", "copies")
    mixed = (
        packed.withColumn("size", word_count("text"))
        .withColumn("row", number)
        .join(copies.hint("merge"), ["doc_id", "row"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    )
    return _unpacked(mixed.select("doc_id", "text", "source", "_rest"), docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text: doc_id, lang, source, n_tokens, tokens, and whether the ids
    decode to the same bytes."""
    bpe = ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    coded = encode_and_decode(docs, bpe)
    lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select(
        "doc_id", "lang", "source", F.size("tokens").alias("n_tokens"), "tokens", lossless.alias("lossless")
    )


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("private data", without_private_data),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
