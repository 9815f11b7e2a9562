"""Approximate aggregates against exact counts, and the classifier's held-out accuracy."""

from pyspark.sql import functions as F

from ledgerlake.plans import classifier, incremental, sales
from ledgerlake.sources.tables import read_table


def test_distinct_buyers_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    approx = sales.distinct_customers_per_category_month_approx(spark, tables)
    exact = (
        read_table(spark, tables, "shop_sales")
        .groupBy("product_category", F.trunc("sale_date", "month").alias("sale_month"))
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    joined = approx.join(exact, [approx.product_category.eqNullSafe(exact.product_category), approx.sale_month.eqNullSafe(exact.sale_month)])
    assert joined.count() == exact.count() == approx.count()
    worst = joined.select(F.max(F.abs(F.col("approx_customers") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1)))).first()[0]
    assert worst <= 0.05


def test_distinct_accounts_within_five_percent(spark, data_root):
    tables = f"{data_root}/odd"
    approx = incremental.distinct_accounts_per_platform_approx(spark, tables)
    exact = read_table(spark, tables, "person_increments").groupBy("batch_id", "platform").agg(
        F.countDistinct("account_number").alias("exact")
    )
    joined = approx.join(exact, [approx.batch_id == exact.batch_id, approx.platform.eqNullSafe(exact.platform)])
    assert joined.count() == exact.count()
    bad = joined.filter(F.abs(F.col("approx_accounts") - F.col("exact")) > 0.05 * F.col("exact")).count()
    assert bad == 0


def test_quartiles_within_one_percent_of_rank(spark, data_root):
    tables = f"{data_root}/sf0.01"
    q = {r.customer_region: r for r in sales.region_amount_quantiles_approx(spark, tables).collect()}
    pairs = sales.sale_pairs(read_table(spark, tables, "shop_sales"), read_table(spark, tables, "customer_dim"))
    amounts = {}
    for r in pairs.filter(F.col("sale_amount").isNotNull()).select("customer_region", "sale_amount").collect():
        amounts.setdefault(r.customer_region, []).append(float(r.sale_amount))
    assert set(q) == set(amounts)
    for region, values in amounts.items():
        values.sort()
        n = len(values)
        assert q[region].row_count == n
        for frac, got in [(0.25, q[region].p25), (0.5, q[region].p50), (0.75, q[region].p75)]:
            assert got in values
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = frac * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_classifier_beats_majority_by_ten_points(spark, data_root):
    tables = f"{data_root}/sf0.01"
    predicted = classifier.sale_category_classifier(spark, tables).cache()
    n = predicted.count()
    labels = classifier.labelled(read_table(spark, tables, "shop_sales"))
    held = labels.filter(F.col("sale_id") % 10 == 0)
    assert n == held.count()
    train = labels.filter(F.col("sale_id") % 10 != 0)
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    seen = {r.label for r in train.select("label").distinct().collect()}
    assert {r.predicted_category for r in predicted.select("predicted_category").distinct().collect()} <= seen
    accuracy = predicted.filter(F.col("label") == F.col("predicted_category")).count() / n
    baseline = predicted.filter(F.col("label") == majority).count() / n
    assert accuracy >= baseline + 0.10


def test_common_tokens_of_a_large_model_are_not_shuffled(spark, monkeypatch):
    """Made-up tokens: one in every row, one per row."""
    tokens = spark.range(3000).select(F.explode(F.array(F.lit("bias"), F.concat(F.lit("p"), "id"))).alias("token"))
    counted = tokens.groupBy("token").count()
    weights = counted.select("token", F.lit("a").alias("label"), F.log(F.col("count") + 1).alias("delta"))
    monkeypatch.setattr(classifier, "COMMON_SHARE", 100)
    monkeypatch.setattr(classifier, "broadcast_if_small", lambda df: df)
    joined = classifier._token_weights(tokens, weights)
    assert joined.count() == 6000 and joined.where("token = 'bias'").count() == 3000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
