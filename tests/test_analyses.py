"""Analyses and maintenance jobs on a few made-up rows with results worked out by hand,
and the laws they keep on whole samples."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.columns import in_window, utc_instant
from orderlake.operators import accounts, admission, baskets, costs, cube, forecast, reservations, returning, segments, trends
from orderlake.operators.staging import Staged
from orderlake.plans import jobs, pipeline
from orderlake.plans.context import JobContext

JAN, FEB, MAR = datetime(2025, 1, 10), datetime(2025, 2, 10), datetime(2025, 3, 10)
D = Decimal


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def made(spark, name, values):
    return spark.createDataFrame(values, schemas.SOURCE_SCHEMAS[name])


def order(i, customer, date, status="paid", total="1.00"):
    return (i, customer, date, status, D(total), JAN, JAN)


def line(i, order_id, variant, quantity=1, price="5.00"):
    return (i, order_id, variant, quantity, D(price), D(price) * quantity, JAN)


def variant(i, product, cost="2.00", price="9.00", stock=5, active=True, sku=None):
    return (i, product, sku or f"V{i}", "Red", "M", D(cost), D(price), stock, active, JAN, JAN)


@pytest.fixture(scope="module")
def shop(spark):
    """Two hoodies and a pair of shoes; four orders, of which one is only pending."""
    return {
        "customers": made(spark, "customers", [(1, "Ann", "ann@example.com", "Peru", 30, JAN, JAN), (2, "Bo", None, "Spain", 30, JAN, JAN)]),
        "products": made(spark, "products", [(1, "A", "hoodies", "P1", JAN, JAN), (2, "B", "hoodies", "P2", JAN, JAN), (3, "C", "shoes", "P3", JAN, JAN)]),
        "product_variants": made(spark, "product_variants", [variant(1, 1), variant(2, 1), variant(3, 2), variant(4, 3), variant(5, 99)]),
        "orders": made(spark, "shop_orders", [order(1, 1, JAN), order(2, 1, FEB, "shipped"), order(3, 2, None), order(4, 1, FEB, "pending")]),
        "order_items": made(
            spark, "order_items",
            [line(1, 1, 1), line(2, 1, 2, 2), line(3, 1, 3), line(4, 2, 1), line(4, 2, 1), line(5, 2, 4), line(6, 3, 1), line(7, 4, 3), line(8, 1, 5)],
        ),
    }


@pytest.fixture(scope="module")
def staged(shop):
    return Staged.from_raw(**shop)


def test_lines_are_costed_at_the_cost_of_their_day(spark, staged):
    history = made(
        spark, "variant_costs",
        [
            (1, 1, JAN + timedelta(seconds=1), D("3.00"), JAN),  # a second too late for the first order
            (2, 1, FEB, D("4.00"), MAR),  # in force at the very instant of the second, though entered later
            (3, 1, FEB, D("4.50"), MAR),  # and corrected
            (4, 1, FEB, None, MAR),
            (5, 3, JAN - timedelta(days=9), D("-1.00"), JAN),
            (6, 5, JAN - timedelta(days=9), D("1.00"), JAN),  # its product is unknown
        ],
    )
    found = costs.cost_sold_lines(staged.orders, staged.order_items, staged.product_variants, history)
    assert rows(found, "order_item_id", "unit_cost", "cost", "dated") == [
        (1, D("2.00"), D("2.00"), False),
        (2, D("2.00"), D("4.00"), False),
        (3, D("0.00"), D("0.00"), True),
        (4, D("4.50"), D("4.50"), True),
        (4, D("4.50"), D("4.50"), True),
        (5, D("2.00"), D("2.00"), False),
        (6, D("2.00"), D("2.00"), False),  # the order has no date
    ]


def test_costs_without_history_add_up_to_the_variant_mart(spark, sf0001):
    st = JobContext(spark, sf0001).staged
    found = costs.cost_sold_lines(st.orders, st.order_items, st.product_variants, made(spark, "variant_costs", []))
    per_variant = found.groupBy("variant_id").agg(F.sum("cost").alias("cost"))
    assert rows(per_variant) == rows(jobs.variant_profitability(spark, sf0001), "variant_id", "cost")


def test_a_busy_key_is_dealt_out_and_still_meets_its_latest_state(spark):
    rng = random.Random(5)
    events = [(i, 1 if rng.random() < 0.9 else rng.randrange(50), rng.randrange(1000)) for i in range(3000)]
    states = [(rng.randrange(60), rng.randrange(1000), i) for i in range(400)]
    table = spark.createDataFrame(events, "event int, key int, at int")
    busy = costs.busy_keys(table, "key")
    assert {r["key"]: r["_groups"] for r in busy.collect()}[1] > 800
    found = costs.latest_before(table, spark.createDataFrame(states, "key int, at int, n int"), "key", "at", ["n"], "event", busy)
    expected = []
    for i, key, at in events:
        known = [(t, n) for k, t, n in states if k == key and t <= at]
        expected.append((i, max(known)[1] if known else None))
    assert rows(found, "event", "state.n") == sorted(expected, key=repr)


def test_cost_changes_compare_each_feed_row_with_the_one_before(spark, monkeypatch):
    monkeypatch.setattr(costs, "BLOCK", 3)  # so that the rows of a sku lie in several blocks

    def update(seq, sku, cost):
        return (seq, 1, sku, "Red", "M", D(cost), D("9.00"), 1, True, JAN, JAN + timedelta(days=seq))

    feed = made(
        spark, "variant_updates",
        [update(1, "A", "2.00"), update(2, "A", "3.00"), update(7, "A", "3.00"), update(13, "A", "2.00"), update(4, "NEW", "5.00"), update(9, "NEW", "5.00"), update(5, "TWICE", "-1.00")],
    )
    stored = made(spark, "product_variants", [variant(1, 1, sku="A"), variant(2, 1, sku="TWICE"), variant(3, 1, "-1.00", sku="TWICE")])
    assert rows(costs.cost_changes(feed, stored), "feed_seq", "variant_id", "previous_price", "manufacturing_price") == [
        (13, 1, D("3.00"), D("2.00")),
        (2, 1, D("2.00"), D("3.00")),
        (4, None, None, D("5.00")),
        (5, 2, D("2.00"), D("-1.00")),
    ]


def test_recorded_costs_are_added_under_new_ids(spark, sf0001):
    changes = jobs.record_cost_changes(spark, sf0001)
    ctx = JobContext(spark, sf0001)
    before, after = ctx.source.variant_costs, ctx.lake.read("source", "variant_costs")
    added = after.exceptAll(before)
    assert before.exceptAll(after).count() == 0 and added.count() == changes.count() > 0
    assert added.agg(F.min("id")).first()[0] > before.agg(F.max("id")).first()[0]
    assert added.select("id").distinct().count() == changes.count()
    new = changes.filter("variant_id IS NULL").select("variant_sku", "valid_from")
    merged = jobs.upsert_variants(spark, sf0001).select("variant_sku", F.col("id").alias("variant_id"))
    assert new.join(merged, "variant_sku").join(added, ["variant_id", "valid_from"]).count() == new.count() > 0


def test_pricing_report(spark, staged):
    report = costs.pricing_report(staged.orders, staged.order_items, staged.product_variants, made(spark, "variant_costs", [(1, 1, FEB, D("6.00"), FEB)]))
    assert rows(report)[0] == (1, D("9.00"), 4, D("5.00"), D("5.00"), D("5.00"), 4, 2, D("2.00"))


def test_products_bought_together(staged):
    contents = baskets.order_contents(staged.orders, staged.order_items, staged.product_variants)
    # Three orders were paid: products 1 and 2, products 1 and 3, product 1 alone.
    assert rows(baskets.bought_together(contents)) == [(1, 2, 1, 3, 1, 1.0), (1, 3, 1, 3, 1, 1.0)]


def test_revenue_cube(staged):
    found = {tuple(r)[:6]: tuple(r)[6:] for r in cube.revenue_cube(staged.orders, staged.order_items, staged.customers, staged.product_variants, staged.products).collect()}
    jan, feb = JAN.date().replace(day=1), FEB.date().replace(day=1)
    assert found[(None, None, None, True, True, True)] == (3, 8, D("40.00"))
    assert found[(None, None, "hoodies", True, True, False)] == (3, 7, D("35.00"))
    assert found[(feb, None, None, False, True, True)] == (1, 3, D("15.00"))
    assert found[(jan, "Peru", "hoodies", False, False, False)] == (1, 4, D("20.00"))
    # The third order has neither a date nor a known customer; its NULLs are no subtotals.
    assert found[(None, None, "hoodies", False, False, False)] == (1, 1, D("5.00"))


def test_segments_give_equal_values_equal_scores(spark):
    buyers = spark.createDataFrame(
        [(i, JAN + timedelta(days=i), n, D(v)) for i, n, v in [(1, 1, "0.00"), (2, 1, "0.00"), (3, 1, "7.00"), (4, 2, "8.00"), (5, 9, "8.00")]],
        "customer_id bigint, last_order_at timestamp, orders bigint, revenue decimal(38,2)",
    )
    found = segments.customer_segments(buyers)
    assert rows(found, "customer_id", "last_order_at") == rows(buyers, "customer_id", "last_order_at")
    assert rows(found, "customer_id", "recency_score", "frequency_score", "value_score") == [
        (1, 1, 1, 1), (2, 2, 1, 1), (3, 3, 1, 3), (4, 4, 4, 4), (5, 5, 5, 4)
    ]
    assert segments.customer_segments(buyers.limit(0)).count() == 0


def test_values_at_places_are_exact_beyond_the_sketch(spark, monkeypatch):
    monkeypatch.setattr(segments, "ACCURACY", 20)  # so that the search needs several passes
    rng = random.Random(3)
    numbers = [rng.choice([7, rng.randrange(10**6)]) for _ in range(4000)]
    table = spark.createDataFrame([(n,) for n in numbers], "n bigint")
    places = [1, 17, 800, 2000, 3999, 4000]
    assert segments.values_at(table, [("n", p) for p in places]) == [sorted(numbers)[p - 1] for p in places]


def test_rejected_rows_take_their_descendants_with_them(spark):
    tables = {
        "customers": made(
            spark, "customers",
            [(1, "A", "a@x", "Peru", 1, JAN, JAN), (2, "B", "a@x", "Peru", 1, JAN, JAN), (3, None, "c@x", "Peru", -1, JAN, JAN), (0, None, "a@x", "Peru", 1, JAN, JAN)],
        ),
        "products": made(spark, "products", [(1, "A", None, "P1", JAN, JAN), (2, "A", " ", "P1", JAN, JAN)]),
        "product_variants": made(spark, "product_variants", [variant(1, 1), variant(2, 2), variant(3, 9, active=None)]),
        "shop_orders": made(spark, "shop_orders", [order(1, 1, JAN, "odd"), order(2, 2, JAN), order(3, 1, None)]),
        "order_items": made(spark, "order_items", [line(1, 1, 2, 3), line(1, 1, 2, 3), line(2, 2, 1), line(2, 2, 1), line(3, 1, 1)]),
    }
    accepted, found = {}, {}
    for name in sum(admission.ORDER_OF_LOADING, []):
        rejected = admission.rejections(name, tables[name], accepted)
        accepted[name] = admission.admitted(name, tables[name], rejected)
        found[name] = rows(rejected)
    assert found == {
        "customers": [(0, ["not_null"]), (2, ["duplicate"]), (3, ["negative_age", "not_null"])],
        "products": [(1, ["not_null"])],
        "product_variants": [(1, ["unknown_parent"]), (3, ["not_null", "unknown_parent"])],
        "shop_orders": [(2, ["unknown_parent"]), (3, ["not_null"])],
        "order_items": [(2, ["unknown_parent"]), (3, ["unknown_parent"])],
    }
    assert rows(accepted["order_items"], "id", "total_price") == [(1, D("15.00"))]


def test_loading_accepted_rows_again_rejects_nothing(spark, odd):
    jobs.load_valid_shop(spark, odd)
    lake = JobContext(spark, odd).lake
    tables = {name: lake.read("valid", name) for name in admission.RULES}
    for name, table in tables.items():
        assert table.count() > 0 and admission.rejections(name, table, tables).count() == 0


def test_accounts_of_one_email_are_merged(spark):
    customers = made(
        spark, "customers",
        [
            (3, "New", " ANN@x ", None, 40, MAR, MAR),
            (1, "Old", "ann@x", "Peru", 30, JAN, JAN),
            (2, "Mid", "Ann@X\r\n", "Cuba", 20, FEB, FEB),
            (4, "Blank", " \t", "Peru", 1, JAN, JAN),
            (5, "Blank", "\t ", "Peru", 1, JAN, JAN),
            (6, "None", None, "Peru", 1, JAN, JAN),
            (7, "Other", "änn@x", "Peru", 1, JAN, JAN),
            (8, "Other", "Änn@x", "Peru", 1, JAN, JAN),
        ],
    )
    orders = made(spark, "shop_orders", [order(1, 3, JAN), order(2, 3, JAN, "odd"), order(3, 1, JAN), order(4, 99, JAN)])
    merged = accounts.merged_accounts(customers)
    departing = accounts.departing_accounts(customers, merged)
    assert rows(accounts.merge_report(departing, orders)) == [(2, 1, 0), (3, 1, 2)]
    assert rows(accounts.orders_after(orders, departing), "id", "customer_id") == [(1, 1), (2, 1), (3, 1), (4, 99)]
    after = accounts.customers_after(customers, merged, departing)
    assert rows(after)[0] == (1, "New", "ann@x", None, 40, JAN, MAR)
    assert after.count() == 6 and accounts.merged_accounts(after).count() == 0


def test_forecast_beats_last_month_and_ignores_the_month_itself(spark, sf001):
    ctx = JobContext(spark, sf001)
    st, start, end = ctx.staged, "2025-12-01 00:00:00", "2025-12-31 23:59:59"

    def units(first, last):
        month = st.orders.filter((F.col("order_date") >= first) & (F.col("order_date") <= last) & F.col("status").isin("paid", "shipped"))
        return st.order_items.join(month, "order_id", "left_semi").groupBy("variant_id").agg(F.sum("quantity").alias("n"))

    found = jobs.restock_forecast(spark, sf001)
    assert found.count() == st.product_variants.filter("is_active").count()
    assert found.filter("predicted_units IS NULL OR predicted_units < 0 OR units_short < 0").count() == 0
    compared = (
        found.join(units(start, end).withColumnRenamed("n", "sold"), "variant_id", "left")
        .join(units("2025-11-01 00:00:00", "2025-11-30 23:59:59").withColumnRenamed("n", "before"), "variant_id", "left")
        .fillna(0, ["sold", "before"])
        .agg(F.sum(F.abs(F.col("predicted_units") - F.col("sold"))), F.sum(F.abs(F.col("before") - F.col("sold"))))
        .first()
    )
    assert compared[0] <= 0.95 * compared[1]
    without = st.orders.filter(f"order_date < '{start}' OR order_date > '{end}' OR order_date IS NULL")
    again = forecast.restock_forecast(without, st.order_items, st.product_variants)
    assert {r[0]: round(r[2], 6) for r in again.collect()} == {r[0]: round(r[2], 6) for r in found.collect()}


def test_refresh_moves_only_the_reloaded_month_and_a_second_one_moves_nothing(spark, sf0001, scratch):
    session = spark.newSession()
    session.conf.set("orderlake.lake.root", f"{scratch}/refreshed")
    changed = jobs.refresh_and_rebuild(session, sf0001).filter("NOT before_value <=> after_value")
    sales = changed.filter("mart_name = 'sales_daily'")
    assert sales.count() > 0 and sales.filter("item IS NULL OR NOT item LIKE '2025-06-%'").count() == 0
    assert changed.filter("mart_name = 'customers_by_country'").count() > 0
    session.conf.set("orderlake.tables.maintained", "true")
    assert jobs.refresh_and_rebuild(session, sf0001).filter("NOT before_value <=> after_value").count() == 0


def test_trend_compares_four_weeks_with_the_four_before(spark):
    def day(n):
        return (datetime(2025, 1, 1) + timedelta(days=n)).date()

    days = spark.createDataFrame(
        [("shoes", day(0), 1, D("10.00")), ("shoes", day(27), 1, D("20.00")), ("shoes", day(55), 2, D("90.00")), (None, day(60), 1, D("5.00"))],
        "category string, sale_date date, units bigint, revenue decimal(38,2)",
    )
    assert rows(trends.sales_trends(days), "sale_date", "revenue_28d", "trend") == [
        (day(0), D("10.00"), None), (day(27), D("30.00"), None), (day(55), D("90.00"), 3.0), (day(60), D("5.00"), None)
    ]


def test_stock_goes_to_the_oldest_orders(spark):
    """Five pieces of variant 1: three for the older order, two of four for the next one.
    Variant 9 is unknown, and the order without a date comes last."""
    orders = made(spark, "shop_orders", [order(1, 1, FEB, "pending"), order(2, 1, JAN, "pending"), order(3, 1, None, "pending"),
                                         order(4, 1, JAN), order(5, 1, JAN, "pending"), order(6, 1, MAR, "pending")])
    lines = made(spark, "order_items", [line(1, 1, 1, 4), line(2, 2, 1, 3), line(2, 2, 1, 3), line(3, 3, 1), line(4, 4, 1, 9), line(5, 5, 9), line(6, 6, 2, 5)])
    variants = made(spark, "product_variants", [variant(1, 1), variant(2, 1)])
    products = made(spark, "products", [(1, "A", "hoodies", "P1", JAN, JAN)])
    st = Staged.from_raw(made(spark, "customers", []), products, variants, orders, lines)
    waiting = reservations.waiting_lines(st.orders, st.order_items).checkpoint()
    reserved = reservations.reserve_lines(waiting, st.product_variants)
    assert rows(reservations.shippable_orders(st.orders, reserved).drop("order_date")) == [
        (1, 4, 2, False), (2, 3, 3, True), (3, 1, 0, False), (5, 1, 0, False), (6, 5, 5, True)
    ]


def test_later_orders_do_not_change_who_is_expected_back(spark, sf0001):
    st = JobContext(spark, sf0001).staged
    start = "2025-12-01 00:00:00"
    found = rows(returning.predict_buyers(st.customers, st.orders, start))
    assert found == rows(returning.predict_buyers(st.customers, st.orders.filter(F.col("order_date") < utc_instant(start)), start))
    came = {r[0] for r in st.orders.filter(F.col("order_date") >= utc_instant(start)).filter("status IN ('paid', 'shipped')").select("customer_id").collect()}
    share = len(came & {i for i, _ in found}) / len(found)
    error = sum((p - (i in came)) ** 2 for i, p in found) / len(found)
    assert all(0 <= p <= 1 for _, p in found) and error < 1.05 * share * (1 - share)


def test_raw_tables_follow_a_changed_source(spark):
    old = made(spark, "order_items", [line(1, 1, 1), line(2, 1, 1), line(3, 1, 1), line(4, 1, 1)])
    new = made(spark, "order_items", [line(1, 1, 1), line(1, 1, 1), line(2, 1, 1, 7), line(4, 1, 1), line(5, 1, 1)])
    assert pipeline.changed_ids(old, new).first().asDict() == {"added": 1, "deleted": 1, "changed": 1, "unchanged": 2, "differ": True}
    assert not pipeline.changed_ids(old, old).first()["differ"]
    assert pipeline.changed_ids(old.filter("id = 1"), new.filter("id = 1")).first()["differ"]


def test_generated_window_is_replaced_by_a_rerun(spark, sf0001):
    job = {"start": "2025-03-01 00:00:00", "end": "2025-03-31 23:59:59", "customers": 30, "products": 5, "orders": 200, "seed": 7}
    counts = {r.metric: r for r in jobs.generate_shop_window(spark, sf0001, **job).collect()}
    assert counts["orders"].after_count == 200
    assert counts["customers"].after_count == counts["customers"].before_count + 30
    assert all(counts[m].before_count == counts[m].after_count for m in ("other_orders", "other_items", "invalid_sizes"))
    shop = JobContext(spark, sf0001, maintained=True)
    window = shop.source.orders.filter(in_window("order_date", job["start"], job["end"])).withColumnRenamed("id", "order_id")
    sums = shop.source.order_items.groupBy("order_id").agg(F.sum("total_price").alias("sum"))
    assert window.join(sums, "order_id").filter("sum = total_amount").count() == 200
    again = pipeline.generate_window(shop, *job.values(), jobs.GENERATED_AT).collect()
    assert all(r.before_count == r.after_count for r in again)
