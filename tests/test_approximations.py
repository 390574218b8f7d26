"""Approximate KPIs stay within their stated error of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.functions.columns import is_revenue_status, utc_date, utc_month_start
from orderlake.plans import jobs
from orderlake.sources.tables import SourceTables


def test_daily_buyers_within_five_percent(spark, sf001):
    orders = SourceTables(spark, sf001).orders
    exact = (
        orders.filter(is_revenue_status() & F.col("order_date").isNotNull())
        .groupBy(utc_date("order_date").alias("order_day"))
        .agg(F.count("*").alias("exact_orders"), F.countDistinct("customer_id").alias("exact_buyers"))
    )
    got = jobs.approx_daily_buyers(spark, sf001).join(exact, "order_day", "full")
    rows = got.collect()
    assert all(r["orders"] == r["exact_orders"] for r in rows)
    assert all(r["buyers_estimate"] <= r["orders"] for r in rows)
    close = sum(abs(r["buyers_estimate"] - r["exact_buyers"]) <= 0.05 * r["exact_buyers"] for r in rows)
    assert close >= 0.95 * len(rows)


def test_quantiles_are_ranks_within_one_percent(spark, sf001):
    got = {r["month_start"]: r for r in jobs.approx_order_value_quantiles(spark, sf001).collect()}
    orders = SourceTables(spark, sf001).orders
    paid = orders.filter(
        is_revenue_status() & F.col("total_amount").isNotNull() & F.col("order_date").isNotNull()
    ).select(
        utc_month_start("order_date").alias("m"),
        F.when(F.col("total_amount") < 0, 0).otherwise(F.col("total_amount")).cast("decimal(12,2)").alias("t"),
    )
    values: dict = {}
    for r in paid.collect():
        values.setdefault(r["m"], []).append(r["t"])
    assert set(values) == set(got)
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[month]
        assert row["orders"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{col} of {month} is not a value of the month"
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (month, col)


def test_late_orders_only_late_days(spark, sf001):
    rows = jobs.late_orders_by_day(spark, sf001).collect()
    assert rows and all(r["late_orders"] >= 1 and r["max_delay_hours"] > 24 for r in rows)
