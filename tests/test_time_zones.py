"""Dates and windows are UTC whatever the session time zone."""

from __future__ import annotations

from orderlake.plans import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_session_zone(spark, sf001):
    queries = [jobs.preview_sales_daily, jobs.late_orders_by_day, jobs.orders_in_interval, jobs.load_summary]
    utc = [_rows(q(spark, sf001)) for q in queries]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = [_rows(q(spark, sf001)) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
