"""Laws that tie queries together hold on the clean and the odd sample."""

from __future__ import annotations

import pytest

from orderlake.plans import jobs


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_mart_laws_hold(spark, folder):
    rows = jobs.mart_revenue_consistency(spark, folder).collect()
    assert {r["law"] for r in rows} == {"revenue", "units", "customers_age", "customers_country"}
    assert all(r["holds"] for r in rows), rows


def test_invalid_sizes_by_category_sum_to_the_gate_count(spark, folder):
    total = sum(r["invalid"] for r in jobs.invalid_sizes_by_category(spark, folder).collect())
    assert total == jobs.check_variant_sizes(spark, folder).first()["invalid_count"]


def test_revenue_views_agree(spark, folder):
    by_product = {r["product_id"]: (r["items_sold"], r["revenue"]) for r in jobs.revenue_by_product(spark, folder).collect()}
    performance = {
        r["product_id"]: (r["items_sold"], r["gross_revenue"]) for r in jobs.product_performance(spark, folder).collect()
    }
    assert by_product == performance
    per_period = {}
    for r in jobs.profitability_over_time(spark, folder).collect():
        acc = per_period.setdefault(r["variant_id"], [0, 0, 0])
        acc[0] += r["items_sold"]
        acc[1] += r["revenue"] or 0
        acc[2] += r["cost"]
    for r in jobs.variant_profitability(spark, folder).collect():
        assert per_period[r["variant_id"]] == [r["items_sold"], r["revenue"] or 0, r["cost"]]


def test_top_skus_are_the_head_of_the_variant_ranking(spark, folder):
    top = jobs.top_skus(spark, folder).collect()
    ranked = sorted(
        jobs.revenue_by_product_variant(spark, folder).collect(),
        key=lambda r: (r["revenue"] is None, -(r["revenue"] or 0), r["variant_sku"] is None, r["variant_sku"] or "", r["variant_id"]),
    )
    assert [r["variant_id"] for r in top] == [r["variant_id"] for r in ranked[:10]]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
