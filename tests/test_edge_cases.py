"""Hand-built rows with the awkward cases: NULLs, padding, case, repeats,
orphans and zero denominators. Every value below is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from orderlake import schemas
from orderlake.operators import kpis, marts, quality
from orderlake.operators.staging import Staged, stg_customers

UTC = dt.timezone.utc


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 6, day, hour, 0, 0, tzinfo=UTC)


def test_stg_customers_trims_only_spaces(spark):
    rows = [
        (1, "A", " a@x.io ", " Germany ", 30, ts(1), ts(1)),
        (2, "B", "\tb@x.io", None, None, ts(1), ts(1)),
        (3, "C", None, "France", 40, ts(1), ts(1)),
        (4, "D", "   ", "  ", -1, ts(1), ts(1)),
        (5, "E", "e@x.io\n", "germany", 200, ts(1), ts(1)),
    ]
    df = stg_customers(spark.createDataFrame(rows, schemas.CUSTOMERS))
    got = {r["customer_id"]: (r["email"], r["country"], r["age"]) for r in df.collect()}
    assert got == {
        1: ("a@x.io", "Germany", 30),
        2: ("\tb@x.io", "Unknown", 0),
        4: ("", "", -1),
        5: ("e@x.io\n", "germany", 200),
    }
    by_country = {r["country"]: r["total_customers"] for r in marts.customers_by_country(df).collect()}
    assert by_country == {"Germany": 1, "Unknown": 1, "": 1, "germany": 1}
    by_age = {r["age_group"]: r["total_customers"] for r in marts.customers_by_age(df).collect()}
    assert by_age == {"18-24": 2, "25-34": 1, "50+": 1}


def _shop(spark):
    orders = spark.createDataFrame(
        [
            (1, 1, ts(1, 1), "paid", D("10.00"), ts(1), ts(1)),
            (2, 1, ts(1, 23), "shipped", None, ts(1), ts(1)),
            (3, 2, ts(1, 5), "PAID", D("99.00"), ts(1), ts(1)),
            (4, 2, ts(2), "paid", None, ts(2), ts(2)),
            (5, 3, None, "paid", D("5.00"), ts(3), ts(3)),
            (6, 3, ts(3), "cancelled", D("-7.00"), ts(3), ts(3)),
            (7, 9, ts(3), " paid", D("1.00"), ts(3), ts(3)),
        ],
        schemas.ORDERS,
    )
    items = spark.createDataFrame(
        [
            (10, 1, 100, 2, D("3.00"), D("6.00"), ts(1)),
            (10, 1, 100, 2, D("3.00"), D("6.00"), ts(1)),
            (11, 2, 101, 1, D("-1.00"), None, ts(1)),
            (12, 5, 100, 1, D("5.00"), D("5.00"), ts(3)),
            (13, 99, 100, 1, D("1.00"), D("1.00"), ts(3)),
            (14, 4, 102, 0, D("2.00"), D("0.00"), ts(2)),
        ],
        schemas.ORDER_ITEMS,
    )
    variants = spark.createDataFrame(
        [
            (100, 1000, "V-100", "Red", "M", D("2.00"), D("1.00"), 5, None, ts(1), ts(1)),
            (101, 1000, "V-101", "Red", "42", D("-1.00"), D("3.00"), -5, False, ts(1), ts(1)),
            (102, 1001, "V-102", None, None, D("1.00"), D("2.00"), 1, True, ts(1), ts(1)),
            (103, 4242, "V-103", "Blue", "S", D("1.00"), D("2.00"), 1, True, ts(1), ts(1)),
        ],
        schemas.PRODUCT_VARIANTS,
    )
    products = spark.createDataFrame(
        [(1000, "Tee", "t-shirts", "S-1", ts(1), ts(1)), (1001, "Boot", "shoes", "S-2", ts(1), ts(1))],
        schemas.PRODUCTS,
    )
    customers = spark.createDataFrame(
        [(1, "A", "a@x.io", "DE", 30, ts(1), ts(1)), (2, "B", "b@x.io", "FR", 20, ts(1), ts(1))],
        schemas.CUSTOMERS,
    )
    return Staged.from_raw(customers, products, variants, orders, items), (variants, products, orders, items)


def test_sales_daily_edge_cases(spark):
    st, _ = _shop(spark)
    got = {r["sale_date"]: tuple(r)[1:] for r in marts.sales_daily(st.orders, st.order_items).collect()}
    assert got == {
        # paid 10.00 + shipped NULL (skipped) + 'PAID' adds 0; lines: 2 copies of 10, one of 11.
        dt.date(2025, 6, 1): (3, 3, D("10.00")),
        # only order is paid with NULL total: revenue NULL; one line (quantity 0 still a line).
        dt.date(2025, 6, 2): (1, 1, None),
        # cancelled (clamped to 0) and ' paid' add 0.
        dt.date(2025, 6, 3): (2, 0, D("0.00")),
        # NULL date row never gets lines.
        None: (1, 0, D("5.00")),
    }


def test_product_marts_edge_cases(spark):
    st, _ = _shop(spark)
    pp = {r["product_id"]: r for r in marts.product_performance(st.orders, st.order_items, st.product_variants, st.products).collect()}
    # Product 1000: sold lines 10, 10 and 12 (variant 100; order 5 has no date
    # but is paid) and 11 (variant 101, NULL total).
    assert pp[1000]["items_sold"] == 6 and pp[1000]["gross_revenue"] == D("17.00")
    assert abs(pp[1000]["avg_item_price"] - 17.0 / 6) < 1e-12
    # Product 1001: one line with quantity 0: average is 0.0 by rule.
    assert pp[1001]["items_sold"] == 0 and pp[1001]["avg_item_price"] == 0.0
    vp = {r["variant_id"]: r for r in marts.variant_profitability(st.orders, st.order_items, st.product_variants, st.products).collect()}
    assert vp[100]["cost"] == D("10.00") and vp[100]["profit"] == D("7.00")
    assert abs(vp[100]["margin_pct"] - 7.0 / 17.0) < 1e-12
    assert vp[100]["selling_price_below_cost"] is True
    # Variant 101: revenue NULL (only a NULL total), cost clamps to 0.
    assert vp[101]["revenue"] is None and vp[101]["cost"] == D("0.00") and vp[101]["margin_pct"] is None
    assert vp[102]["revenue"] == D("0.00") and vp[102]["margin_pct"] == 0.0
    assert 103 not in vp


def test_kpis_edge_cases(spark):
    st, (variants, products, orders, items) = _shop(spark)
    aov = kpis.average_order_value(st.orders).first()
    assert (aov["orders"], aov["revenue"]) == (4, D("15.00"))
    upo = kpis.units_per_order(orders, items).first()
    assert (upo["orders"], upo["units"]) == (4, 6)
    rpr = kpis.repeat_purchase_rate(st.customers, st.orders).first()
    assert (rpr["buyers"], rpr["repeat_buyers"]) == (2, 1)
    clv = {r["customer_id"]: r for r in kpis.customer_lifetime_value(st.customers, st.orders).collect()}
    assert clv[1]["orders"] == 2 and clv[1]["revenue"] == D("10.00")
    assert clv[2]["orders"] == 1 and clv[2]["revenue"] == D("0.00") and clv[2]["first_order_at"] == dt.datetime(2025, 6, 2, 12)


def test_every_check_kind_can_fail(spark):
    st, (variants, products, orders, items) = _shop(spark)
    report = quality.staging_report(st.items(), variants, products)
    failed = {(r["table_name"], r["check_name"], r["column_name"]): r["observed"] for r in report.filter("NOT passed").collect()}
    assert failed[("orders", "not_null", "order_date")] == 1
    assert failed[("orders", "accepted_values", "status")] == 2
    assert failed[("order_items", "unique", "order_item_id")] == 1
    assert failed[("order_items", "min_value", "quantity")] == 1
    # '42' breaks the letter-size rule; a NULL size and an orphan variant do not count.
    assert failed[("product_variants", "variant_sizes", "size")] == 1
    gate = quality.quality_gate(report).collect()
    assert {tuple(r["blocked_marts"]) for r in gate if r["table_name"] == "orders"} == {
        ("product_performance", "sales_daily", "variant_profitability")
    }
    try:
        quality.enforce_gate(quality.quality_gate(report))
    except quality.QualityGateError as err:
        assert "accepted_values" in str(err)
    else:
        raise AssertionError("the gate did not stop the job")


def test_foreign_keys_and_duplicates(spark):
    _, (variants, products, orders, items) = _shop(spark)
    tables = {"product_variants": variants, "products": products, "shop_orders": orders, "order_items": items}
    customers = spark.createDataFrame([(1, "A", "a@x.io", "DE", 30, ts(1), ts(1))], schemas.CUSTOMERS)
    tables["customers"] = customers
    fk = {(r["child_table"], r["child_column"]): r["orphans"] for r in quality.check_foreign_keys(tables).collect()}
    assert fk == {
        ("product_variants", "product_id"): 1,
        ("shop_orders", "customer_id"): 5,
        ("order_items", "order_id"): 1,
        ("order_items", "variant_id"): 0,
    }
    dup = quality.duplicate_line_report(items).collect()
    assert [(r["id"], r["copies"], r["identical"]) for r in dup] == [(10, 2, True)]


def test_regex_and_range_checks(spark):
    # Made-up values: well-formed and broken sizes.
    df = spark.createDataFrame([("42",), ("4x",), (None,), ("",), ("40",)], "size string")
    report = quality.evaluate(df, "t", [quality.regex("size", r"\A[0-9]+\z"), quality.not_null("size"), quality.unique("size")])
    got = {r["check_name"]: r["observed"] for r in report.collect()}
    assert got == {"regex": 2, "not_null": 1, "unique": 0}
