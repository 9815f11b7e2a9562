"""Product-category classifier for sales (multinomial naive Bayes on Spark).

Each sale becomes a bag of categorical tokens drawn only from its details JSON, amount
and product code: the set of detail keys, each detail key=value, the product code, a
log2 amount bucket, and a bias token every row carries. Training counts tokens per
label with partial aggregation; the model is one row per (token, label) seen plus one
row per label, with add-one smoothing. Scoring joins each row's tokens to the model,
sums log-likelihoods per (row, label) and keeps the best label per row with a hash
aggregate. Everything runs as Spark joins and aggregates; the model grows with the
token vocabulary, which product codes let grow with the sales, and is broadcast whole only
after a size check. Beyond it, common tokens still are, so that the many rows that hold one
of them never meet in one task.

Labels are the trimmed, lower-cased categories. Rows whose ``sale_id`` is divisible by
``holdout_modulus`` are held out for evaluation; the rest train the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import json as js
from ledgerlake.functions.text import trimmed
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.operators.windows import latest_per_key
from ledgerlake.session import materialize
from ledgerlake.sources.tables import read_table

# A token is common from this share of all tokens on, so there are at most as many common ones.
COMMON_SHARE = 10_000

# Detail keys whose values become tokens.
DETAIL_KEYS = ["color", "warranty", "size", "material"]


def sale_tokens(details: Column, amount: Column, product: Column) -> Column:
    """Bag of feature tokens of a sale (array<string>, no NULL elements)."""
    doc = js.parse(details)
    keys = F.array_join(F.array_sort(F.json_object_keys(details)), ",")
    bucket = F.floor(F.log2(F.abs(amount.cast("double")) + F.lit(1.0))).cast("int")
    parts = [
        F.lit("bias"),
        F.concat(F.lit("keys="), F.coalesce(keys, F.when(details.isNull(), "null").otherwise("invalid"))),
        F.concat(F.lit("product="), F.coalesce(product.cast("string"), F.lit("null"))),
        F.concat(
            F.lit("amount="),
            F.when(amount < 0, F.lit("neg")).otherwise(F.lit("")),
            F.coalesce(bucket.cast("string"), F.lit("null")),
        ),
    ]
    for key in DETAIL_KEYS:
        parts.append(F.concat(F.lit(f"{key}="), js.string_at(doc, f"$.{key}")))
    return F.array_compact(F.array(*parts))


def labelled(sales: DataFrame) -> DataFrame:
    label = F.lower(trimmed(F.col("product_category")))
    return sales.select(
        "sale_id",
        label.alias("label"),
        sale_tokens(F.col("sale_details"), F.col("sale_amount"), F.col("product_id")).alias("tokens"),
    ).filter(F.col("label").isNotNull())


def train(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(token weights, label terms) of a naive Bayes model with add-one smoothing.

    ``log P(token | label) = log(n + 1) + default(label)`` with
    ``default(label) = -log(tokens of label + V)``; an unseen (token, label) pair
    scores ``default(label)``. Token weights hold ``delta = log(n + 1)`` for seen pairs;
    label terms hold the log prior and the default.
    """
    tokens = training.select("label", F.explode("tokens").alias("token"))
    pair_counts = tokens.groupBy("token", "label").agg(F.count(F.lit(1)).alias("n")).cache()
    vocab = pair_counts.select("token").distinct().count()
    total_rows = training.count()
    label_tokens = pair_counts.groupBy("label").agg(F.sum("n").alias("label_tokens"))
    label_rows = training.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    labels = label_rows.join(label_tokens, "label").select(
        "label",
        F.log(F.col("rows") / F.lit(total_rows)).alias("log_prior"),
        (-F.log(F.col("label_tokens") + F.lit(vocab))).alias("default"),
    )
    weights = pair_counts.select("token", "label", F.log(F.col("n") + 1).alias("delta"))
    return weights, labels


def _token_weights(tokens: DataFrame, weights: DataFrame) -> DataFrame:
    """``tokens`` joined to the model's weights of them."""
    model = broadcast_if_small(weights)
    if model is not weights:
        return tokens.join(model, "token")
    totals = weights.groupBy("token").agg(F.sum(F.exp("delta") - 1).alias("n"))
    least = totals.agg(F.sum("n")).first()[0] / COMMON_SHARE
    common = F.broadcast(totals.where(F.col("n") >= least).select("token"))
    of_common = F.broadcast(weights.join(common, "token", "left_semi"))
    of_others = weights.join(common, "token", "left_anti").hint("merge")
    others = tokens.join(common, "token", "left_anti").join(of_others, "token")
    return tokens.join(of_common, "token").unionByName(others)


def predict(rows: DataFrame, weights: DataFrame, labels: DataFrame) -> DataFrame:
    """Best label per row; ``rows`` needs ``row_id`` and ``tokens``."""
    exploded = rows.select("row_id", F.size("tokens").alias("n_tokens"), F.explode("tokens").alias("token"))
    scored = _token_weights(exploded, weights).groupBy("row_id", "n_tokens", "label").agg(
        F.sum("delta").alias("delta")
    )
    scored = scored.join(broadcast_if_small(labels), "label").select(
        "row_id",
        "label",
        (F.col("log_prior") + F.col("n_tokens") * F.col("default") + F.col("delta")).alias("score"),
    )
    best = latest_per_key(scored, ["row_id"], [F.col("score")])
    return best.select("row_id", F.col("label").alias("predicted_category"))


def sale_category_classifier(
    spark: SparkSession, tables_dir: str, holdout_modulus: int = 10
) -> DataFrame:
    """Predicted category of every held-out sale (``sale_id`` divisible by
    ``holdout_modulus``) from a model trained on all other sales."""
    # written, as training and scoring read it several times
    data = materialize(labelled(read_table(spark, tables_dir, "shop_sales")), "labelled-sales")
    held = F.col("sale_id") % holdout_modulus == 0
    weights, labels = train(data.filter(~held))
    holdout = data.filter(held).withColumn("row_id", F.monotonically_increasing_id())
    predicted = predict(holdout, weights, labels)
    return holdout.join(predicted, "row_id").select("sale_id", "label", "predicted_category")
