"""Generated data follows its stated laws and does not depend on partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderlake.functions.columns import LETTER_SIZES, SHOE_SIZES, utc_instant
from orderlake.operators import datagen, quality
from orderlake.plans import jobs
from orderlake.sources.tables import SourceTables

WINDOW = ("2025-06-01 00:00:00", "2025-06-30 23:59:59")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_gen_variants_laws(spark, sf001):
    products = SourceTables(spark, sf001).products
    v = jobs.gen_variants(spark, sf001)
    per_product = v.groupBy("product_id").count()
    stats = per_product.agg(F.min("count"), F.max("count"), F.count("*")).first()
    assert stats[0] >= 1 and stats[1] <= 4
    assert stats[2] == products.filter(F.col("id").isNotNull()).count()
    assert v.select("id").distinct().count() == v.count()
    assert v.select("variant_sku").distinct().count() == v.count()
    assert v.filter(~F.col("variant_sku").startswith("VAR-")).count() == 0
    assert v.filter(~F.col("color").isin("Red", "Blue", "Black", "White", "Green")).count() == 0
    sizes = v.join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
    assert sizes.filter((F.col("category") == "shoes") & ~F.col("size").isin(*SHOE_SIZES)).count() == 0
    assert sizes.filter((F.col("category") != "shoes") & ~F.col("size").isin(*LETTER_SIZES)).count() == 0
    cost, price = F.col("manufacturing_price"), F.col("selling_price")
    assert v.filter((cost < 10) | (cost > 80)).count() == 0
    assert v.filter((price < cost * 1.2 - 0.01) | (price > cost * 2.0 + 0.01)).count() == 0
    assert v.filter((F.col("stock_quantity") < 0) | (F.col("stock_quantity") > 200)).count() == 0
    # The generated catalogue passes the size rule it is meant to exercise.
    assert quality.check_variant_sizes(v, products).first()["invalid_count"] == 0


def test_gen_orders_laws(spark, sf001):
    src = SourceTables(spark, sf001)
    n = src.orders.count()
    o = jobs.gen_orders(spark, sf001)
    assert o.count() == n
    assert o.select("id").distinct().count() == n
    assert o.join(src.customers.select(F.col("id").alias("customer_id")), "customer_id", "left_anti").count() == 0
    outside = o.filter(~F.col("order_date").between(utc_instant(WINDOW[0]), utc_instant(WINDOW[1])))
    assert outside.count() == 0
    assert o.filter(F.unix_micros("order_date") % 1_000_000 != 0).count() == 0
    shares = dict(o.groupBy("status").count().collect())
    for status, p in datagen.STATUS_MIX:
        se = math.sqrt(p * (1 - p) / n)
        assert abs(shares.get(status, 0) / n - p) <= 4 * se, status
    assert o.filter(F.col("total_amount") != 0).count() == 0


def test_gen_order_items_laws(spark, sf001):
    src = SourceTables(spark, sf001)
    items = jobs.gen_order_items(spark, sf001)
    per_order = items.groupBy("order_id").agg(F.count("*").alias("n"), F.countDistinct("variant_id").alias("d"))
    stats = per_order.agg(F.min("n"), F.max("n"), F.count("*"), F.sum(F.col("n") - F.col("d"))).first()
    assert stats[0] >= 1 and stats[1] <= 5 and stats[3] == 0
    assert stats[2] == src.orders.count()
    assert items.select("id").distinct().count() == items.count()
    assert items.join(src.product_variants.select(F.col("id").alias("variant_id")), "variant_id", "left_anti").count() == 0
    assert items.filter((F.col("quantity") < 1) | (F.col("quantity") > 3)).count() == 0
    assert items.filter((F.col("unit_price") < 20) | (F.col("unit_price") > 200)).count() == 0
    assert items.filter(F.col("total_price") != F.col("quantity") * F.col("unit_price")).count() == 0


def test_generators_ignore_partitioning(spark, sf001):
    src = SourceTables(spark, sf001)
    a = datagen.gen_order_items(src.orders, src.product_variants)
    b = datagen.gen_order_items(src.orders.repartition(13), src.product_variants.repartition(3))
    assert _rows(a) == _rows(b)
    c = datagen.gen_orders(src.customers, 500, *WINDOW)
    d = datagen.gen_orders(src.customers.repartition(7), 500, *WINDOW)
    assert _rows(c) == _rows(d)


def test_inject_size_faults(spark, sf001):
    src = SourceTables(spark, sf001)
    before = src.product_variants
    after = jobs.inject_size_faults(spark, sf001)
    assert after.columns == before.columns
    changed = before.alias("b").join(after.alias("a"), "id").filter(~F.col("a.size").eqNullSafe(F.col("b.size")))
    assert changed.count() > 0
    same = [c for c in before.columns if c != "size"]
    assert _rows(after.select(*same)) == _rows(before.select(*same))
    # Every picked row breaks the size rule: the check counts at least as many
    # invalid rows as were picked, plus those already invalid.
    eligible = before.join(src.products.select(F.col("id").alias("product_id"), "category"), "product_id").filter(
        F.col("category").isNotNull()
    )
    n = eligible.count()
    picked = datagen.inject_size_faults(before, src.products)
    flagged = quality.variant_size_violations(picked, src.products).filter("invalid").count()
    assert flagged >= changed.count()
    share = changed.count() / n
    assert abs(share - 0.05) <= 4 * math.sqrt(0.05 * 0.95 / n)


def test_dense_index_is_a_rank(spark):
    df = spark.range(0, 1000, 7).withColumnRenamed("id", "k").repartition(5)
    idx = datagen.dense_index(df, "k")
    got = sorted((r["k"], r["idx"]) for r in idx.collect())
    assert got == [(k, i) for i, k in enumerate(range(0, 1000, 7))]


def test_gen_customers_and_products(spark, sf001):
    s = SourceTables(spark, sf001)
    c = jobs.gen_customers(spark, sf001)
    assert c.count() == s.customers.count() == c.select("email").distinct().count()
    assert c.columns == s.customers.columns
    assert c.agg(F.min("id")).first()[0] > s.customers.agg(F.max("id")).first()[0]
    assert c.filter((F.col("age") < 18) | (F.col("age") > 70)).count() == 0
    p = jobs.gen_products(spark, sf001)
    assert p.columns == s.products.columns
    assert p.count() == s.products.count() == p.select("sku").distinct().count()
    assert p.filter(~F.col("category").isin("t-shirts", "hoodies", "shoes", "accessories", "jackets")).count() == 0
    assert p.filter(~F.col("name").endswith(F.col("category"))).count() == 0
    # Generated products feed the variant generator, which passes the size check.
    v = datagen.gen_variants(p)
    assert quality.check_variant_sizes(v, p).first()["invalid_count"] == 0
