"""Marts, indicators and checks on a few made-up rows with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from orderlake import schemas
from orderlake.operators import kpis, marts, quality, staging
from orderlake.operators.staging import Staged
from orderlake.plans import jobs
from orderlake.sources.lake import Lake, lake_root

JAN, FEB = datetime(2025, 1, 10, 12), datetime(2025, 2, 3, 9)


@pytest.fixture(scope="module")
def shop(spark):
    def made(schema, rows):
        return spark.createDataFrame(rows, schema)

    customers = [(1, "Ann", "ann@example.com", "Spain", 30, JAN, JAN), (2, "Bo", "bo at example.com", "Peru", 60, JAN, JAN)]
    products = [(1, "Plain Tee", "t-shirts", "P1", JAN, JAN), (2, "Boots", "shoes", "P2", JAN, JAN)]
    variants = [
        (1, 1, "V1", "red", "M", Decimal("4.00"), Decimal("10.00"), 5, True, JAN, JAN),
        (2, 2, "V2", "black", "XL", Decimal("30.00"), Decimal("20.00"), 2, True, JAN, JAN),
    ]
    orders = [
        (1, 1, JAN, "paid", Decimal("30.00"), JAN, JAN),
        (2, 1, FEB, "shipped", Decimal("20.00"), FEB, FEB),
        (3, 2, JAN, "cancelled", Decimal("7.00"), JAN, JAN),
        (4, 2, FEB, "paid", Decimal("-5.00"), FEB, FEB),
    ]
    lines = [
        (1, 1, 1, 3, Decimal("10.00"), Decimal("30.00"), JAN),
        (2, 2, 2, 1, Decimal("20.00"), Decimal("20.00"), FEB),
        (3, 3, 1, 1, Decimal("7.00"), Decimal("7.00"), JAN),
        (4, 99, 1, 1, Decimal("1.00"), Decimal("1.00"), JAN),
    ]
    return {
        "customers": made(schemas.CUSTOMERS, customers),
        "products": made(schemas.PRODUCTS, products),
        "product_variants": made(schemas.PRODUCT_VARIANTS, variants),
        "orders": made(schemas.ORDERS, orders),
        "order_items": made(schemas.ORDER_ITEMS, lines),
    }


@pytest.fixture(scope="module")
def staged(shop):
    return Staged.from_raw(**shop)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_daily(staged):
    assert rows(marts.sales_daily(staged.orders, staged.order_items)) == [
        (date(2025, 1, 10), 2, 2, Decimal("30.00")),
        (date(2025, 2, 3), 2, 1, Decimal("20.00")),
    ]


def test_product_and_variant_marts(staged):
    products = marts.product_performance(staged.orders, staged.order_items, staged.product_variants, staged.products)
    assert sorted(rows(products)) == [
        (1, "Plain Tee", "t-shirts", 3, Decimal("30.00"), 10.0),
        (2, "Boots", "shoes", 1, Decimal("20.00"), 20.0),
    ]
    variants = marts.variant_profitability(staged.orders, staged.order_items, staged.product_variants, staged.products)
    found = {r.variant_id: (r.items_sold, r.revenue, r.cost, r.profit, r.margin_pct, r.selling_price_below_cost) for r in variants.collect()}
    assert found == {
        1: (3, Decimal("30.00"), Decimal("12.00"), Decimal("18.00"), 0.6, False),
        2: (1, Decimal("20.00"), Decimal("30.00"), Decimal("-10.00"), -0.5, True),
    }


def test_cohorts_and_stock(staged):
    assert rows(kpis.customer_cohorts(staged.customers, staged.orders)) == [
        (date(2025, 1, 1), date(2025, 1, 1), 1, 1, Decimal("30.00")),
        (date(2025, 1, 1), date(2025, 2, 1), 1, 1, Decimal("20.00")),
        (date(2025, 2, 1), date(2025, 2, 1), 1, 1, Decimal("0.00")),
    ]
    assert rows(kpis.stock_value_by_category(staged.product_variants, staged.products)) == [
        ("shoes", 1, 2, Decimal("60.00")),
        ("t-shirts", 1, 5, Decimal("20.00")),
    ]


def test_customer_marts_revenue_by_country_and_cancel_rate(spark, shop, staged):
    ages = [(k, "N", f"{k}@x", " Peru\u00a0", age, JAN, JAN) for k, age in enumerate([-1, None, 24, 25, 34, 35, 49, 50, 120])]
    people = spark.createDataFrame([*ages, (99, "N", None, "Peru", 30, JAN, JAN), (98, "N", "z@x", None, 30, JAN, JAN)], schemas.CUSTOMERS)
    customers = staging.stg_customers(people)
    assert dict(rows(marts.customers_by_age(customers))) == {"18-24": 3, "25-34": 3, "35-49": 2, "50+": 2}
    assert dict(rows(marts.customers_by_country(customers))) == {"Peru": 9, "Unknown": 1}
    revenue = {r["country"]: (r["orders"], r["revenue"]) for r in kpis.revenue_by_country(staged.customers, staged.orders).collect()}
    assert revenue == {"Spain": (2, Decimal("50.00")), "Peru": (1, Decimal("0.00"))}
    days = {r[0]: tuple(r)[1:] for r in kpis.cancel_rate_by_day(shop["orders"]).collect()}
    assert days == {date(2025, 1, 10): (2, 1, 0.5), date(2025, 2, 3): (2, 0, 0.0)}


def test_previews_show_each_mart_in_its_order(spark, sf0001):
    found = jobs.preview_marts(spark, sf0001).collect()
    assert len({r["mart_name"] for r in found}) == 5 and max(r["position"] for r in found) == 10
    days = [r["sale_date"] for r in sorted(found, key=lambda r: r["position"]) if r["mart_name"] == "sales_daily"]
    assert days == sorted(days) and len(days) == 10
    profits = [r["profit"] for r in sorted(found, key=lambda r: r["position"]) if r["mart_name"] == "variant_profitability"]
    assert profits == sorted(profits, reverse=True)


def test_orphan_lines_and_sizes(shop):
    orphans = quality.orphan_lines_report(shop["order_items"], shop["orders"], shop["product_variants"])
    assert rows(orphans) == [(4, 99, 1, True, False)]
    # The boots have a letter size.
    assert quality.check_variant_sizes(shop["product_variants"], shop["products"]).first()["invalid_count"] == 1


def test_bucketed_write_makes_one_file_per_bucket(spark, scratch):
    lake = Lake(spark, f"{scratch}/buckets")
    written = lake.replace("stg", "numbers", spark.range(0, 10_000, 1, 13).withColumnRenamed("id", "k"), bucket_by=("k", 4))
    assert written.rows == 10_000
    assert len(written.table.inputFiles()) == 4


def test_a_cluster_refuses_a_folder_of_one_machine():
    class Conf:
        def get(self, key, default=None):
            return "file:/home/me/spark-warehouse" if key == "spark.sql.warehouse.dir" else default

    class Session:
        conf = Conf()
        sparkContext = type("Context", (), {"master": "yarn"})

    # The folder may be mounted on every machine, which cannot be seen from its path.
    with pytest.warns(UserWarning, match="all machines share"):
        assert lake_root(Session()) == "file:/home/me/spark-warehouse/orderlake"
