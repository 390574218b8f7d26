"""Ad hoc SQL and custom checks run over the layer views."""

from __future__ import annotations

import pytest
from helpers import duckdb_rows

from orderlake.operators import quality
from orderlake.plans import jobs


def test_adhoc_query_over_staged_views(spark, sf001):
    got = sorted((r["country"], r["orders"], float(r["revenue"] or 0)) for r in jobs.adhoc_query(spark, sf001).collect())
    _, rows = duckdb_rows(
        """
        WITH c AS (SELECT CAST(id AS INTEGER) AS customer_id,
                          COALESCE(trim(country, ' ' || chr(160)), 'Unknown') AS country
                   FROM customers WHERE email IS NOT NULL),
        o AS (SELECT customer_id, status, CASE WHEN total_amount < 0 THEN 0 ELSE total_amount END AS t FROM shop_orders)
        SELECT c.country, COUNT(*), SUM(o.t) FROM o JOIN c ON c.customer_id = o.customer_id
        WHERE o.status IN ('paid', 'shipped') GROUP BY c.country
        """,
        sf001,
    )
    assert got == sorted((c, n, float(t or 0)) for c, n, t in rows)


def test_adhoc_query_sees_every_layer(spark, sf001):
    sql = "SELECT (SELECT COUNT(*) FROM raw_order_items) AS raw_lines, (SELECT COUNT(*) FROM mart_sales_daily) AS days"
    row = jobs.adhoc_query(spark, sf001, sql).first()
    assert row["raw_lines"] == jobs.stg_order_items(spark, sf001).count()
    assert row["days"] == jobs.sales_daily(spark, sf001).count()


def test_custom_check_compares_by_value(spark):
    def passed(sql, expected):
        return quality.check_custom(spark, "check", sql, expected).first()["passed"]

    assert passed("SELECT CAST(0 AS DECIMAL(10,2))", 0)
    assert passed("SELECT 'ok'", "ok")
    assert passed("SELECT CAST(NULL AS INT)", None)
    assert not passed("SELECT CAST(NULL AS INT)", 0)
    assert not passed("SELECT 1 WHERE FALSE", 1)
    assert not passed("SELECT 1 WHERE FALSE", None)
    with pytest.raises(ValueError, match="more than one row"):
        passed("SELECT * FROM VALUES (1), (2)", 1)


def test_custom_check_sees_the_layers(spark, sf001):
    row = jobs.check_custom(spark, sf001, "SELECT COUNT(*) FROM stg_orders WHERE order_id IS NULL", 0).first()
    assert row["passed"] is True
