"""Table maintenance laws: repeats change nothing, new ids stay above old
ones, reloads replace the window instead of adding to it."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.operators import maintenance
from orderlake.sources.tables import SourceTables

W = ("2025-06-01 00:00:00", "2025-06-30 23:59:59")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upserts_are_idempotent(spark, sf001):
    s = SourceTables(spark, sf001)
    for target, feed, fn in (
        (s.customers, s.customer_updates, maintenance.upsert_customers),
        (s.products, s.product_updates, maintenance.upsert_products),
        (s.product_variants, s.variant_updates, maintenance.upsert_variants),
    ):
        once = fn(target, feed).checkpoint()
        twice = fn(once, feed)
        assert _rows(once) == _rows(twice)
        old_max = target.agg(F.max("id")).first()[0]
        new = once.join(target.select("id"), "id", "left_anti")
        assert new.filter(F.col("id") <= old_max).count() == 0
        assert once.select("id").distinct().count() == once.count()


def test_upsert_last_row_wins_and_null_overwrites(spark):
    from orderlake import schemas
    import datetime as dt

    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    target = spark.createDataFrame([(1, "Old", "a@x.io", "DE", 30, t, t)], schemas.CUSTOMERS)
    # Made-up feed rows: two versions of a known email, one new email, one without email.
    feed = spark.createDataFrame(
        [
            (5, "First", "a@x.io", "FR", 31, t, t),
            (9, None, "a@x.io", None, None, t, t),
            (7, "New", "n@x.io", "IT", 22, t, t),
            (8, "Nobody", None, "IT", 22, t, t),
        ],
        schemas.CUSTOMER_UPDATES,
    )
    got = {r["email"]: r for r in maintenance.upsert_customers(target, feed).collect()}
    assert set(got) == {"a@x.io", "n@x.io"}
    assert (got["a@x.io"]["id"], got["a@x.io"]["full_name"], got["a@x.io"]["country"], got["a@x.io"]["age"]) == (1, None, None, None)
    assert got["n@x.io"]["id"] > 1 and got["n@x.io"]["full_name"] == "New"
    assert maintenance.rejected_feed_rows(feed, ["email"]).count() == 1


def test_reload_replaces_the_window(spark, sf001):
    s = SourceTables(spark, sf001)
    o1, i1, _ = maintenance.reload_window(s.orders, s.order_items, s.reload_orders, s.reload_items, *W)
    o1, i1 = o1.checkpoint(), i1.checkpoint()
    o2, i2, _ = maintenance.reload_window(o1, i1, s.reload_orders, s.reload_items, *W)
    assert o1.count() == o2.count() and i1.count() == i2.count()
    no_id = [c for c in o1.columns if c != "id"]
    assert _rows(o1.select(*no_id)) == _rows(o2.select(*no_id))
    # Appended lines never share an order id with an old line.
    old_ids = s.order_items.select("order_id").distinct()
    appended = o1.join(s.orders.select("id"), "id", "left_anti")
    assert appended.join(old_ids.withColumnRenamed("order_id", "id"), "id", "left_semi").count() == 0
    # Totals of appended orders with lines equal the sum of their lines.
    sums = i1.groupBy("order_id").agg(F.sum("total_price").alias("s"))
    mismatch = appended.join(sums, appended["id"] == sums["order_id"]).filter(F.col("total_amount") != F.col("s"))
    assert mismatch.count() == 0


def test_delete_and_backfill_are_idempotent(spark, sf001):
    s = SourceTables(spark, sf001)
    once = maintenance.delete_window(s.orders, *W)
    assert _rows(once) == _rows(maintenance.delete_window(once, *W))
    b1 = maintenance.backfill_order_totals(s.orders, s.order_items, *W).checkpoint()
    b2 = maintenance.backfill_order_totals(b1, s.order_items, *W)
    assert _rows(b1) == _rows(b2)


def test_cascade_delete_refuses_sold_variants(spark, sf001):
    s = SourceTables(spark, sf001)
    report, products, variants = maintenance.cascade_delete(
        s.products, s.product_variants, s.order_items, F.col("category") == "bags"
    )
    rows = report.collect()
    assert rows
    for r in rows:
        kept = variants.filter(F.col("product_id") == r["product_id"]).count()
        before = s.product_variants.filter(F.col("product_id") == r["product_id"]).count()
        if r["deleted"]:
            assert r["blocking_lines"] == 0 and kept == 0 and r["variants_removed"] == before
            assert products.filter(F.col("id") == r["product_id"]).count() == 0
        else:
            assert r["blocking_lines"] > 0 and kept == before and r["variants_removed"] == 0


def test_delete_customers_refuses_buyers(spark, sf001):
    s = SourceTables(spark, sf001)
    report, customers = maintenance.delete_customers(s.customers, s.orders, F.col("age") > 100)
    rows = report.collect()
    assert rows
    kept = {r["id"] for r in customers.select("id").collect()}
    for r in rows:
        has_orders = s.orders.filter(F.col("customer_id") == r["customer_id"]).count()
        assert r["blocking_orders"] == has_orders
        assert r["deleted"] == (has_orders == 0)
        assert (r["customer_id"] in kept) == (has_orders > 0)


def test_conform_schema_fills_omitted_columns(spark):
    import datetime as dt

    from orderlake import schemas

    # Made-up incoming rows that omit the audit columns and the active flag.
    feed = spark.createDataFrame([(1, 2, "V-1", "Red", "M", 5, 9, 3)],
                                 "id long, product_id long, variant_sku string, color string, size string, "
                                 "manufacturing_price int, selling_price int, stock_quantity long")
    out = maintenance.conform_schema(feed, schemas.PRODUCT_VARIANTS, "2026-01-06 00:00:00")
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schemas.PRODUCT_VARIANTS]
    row = out.first()
    assert row["is_active"] is True
    assert row["created_at"] == row["updated_at"] == dt.datetime(2026, 1, 6)
    assert str(row["manufacturing_price"]) == "5.00"
