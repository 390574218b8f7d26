"""Forecast next month's unit sales of every active variant.

A variant sells a few units a month, so its own last month says little. The model
takes the mean of many months, freed from the shop's seasons, times the season of
the month to come. How many months to average is chosen by a backtest: the length
that would have forecast the last known month best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import is_revenue_status, utc_date, utc_datetime, utc_instant

# Months of sales the model looks back on, and the lengths of mean it chooses from.
HISTORY = 25
LENGTHS = (3, 6, 12, 24)

# A month's units count up to this multiple of the variant's usual month, but at
# least up to the second number: single bulk orders are not expected again.
BULK, SMALL = 5, 10


def month_number(date: Column) -> Column:
    """Months since the year 0."""
    return F.year(date) * 12 + F.month(date)


def monthly_units(stg_orders: DataFrame, stg_items: DataFrame, stg_variants: DataFrame, month_start) -> DataFrame:
    """Active variants with ``units``, an array of their sales in each of the
    ``HISTORY`` months before ``month_start`` (oldest first), bulk sales trimmed."""
    start = utc_datetime(month_start)
    place = month_number(utc_date("order_date")) - (start.year * 12 + start.month - HISTORY)
    before = stg_orders.filter(F.col("order_date") < utc_instant(month_start)).withColumn("place", place).filter("place >= 0")
    # The month is a property of the order, so it joins the lines with it.
    sales = (
        stg_items.join(before.filter(is_revenue_status("status")).select("order_id", "place"), "order_id")
        .groupBy("variant_id", "place")
        .agg(F.greatest(F.sum("quantity"), F.lit(0)).cast("double").alias("sold"))
    )
    by_month = sales.groupBy("variant_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "sold"))).alias("sold"))
    units = F.transform(
        F.sequence(F.lit(0), F.lit(HISTORY - 1)), lambda i: F.coalesce(F.try_element_at("sold", i), F.lit(0.0))
    )
    usual = F.element_at(F.array_sort("units"), HISTORY // 2 + 1)
    return (
        stg_variants.filter("is_active")
        .select("variant_id", "stock_quantity")
        .join(by_month, "variant_id", "left")
        .withColumn("units", units)
        .withColumn("most", F.greatest(usual * BULK, F.lit(float(SMALL))))
        .select("variant_id", "stock_quantity", F.transform("units", lambda u: F.least(u, F.col("most"))).alias("units"))
    )


def seasons(totals: list[float], target: int) -> list[float]:
    """Each month's sales relative to the mean month, up to and including month
    ``target``, which takes the season of the year before. Months without sales,
    as before the shop opened, have season 0."""
    known = totals[:target]
    opened = [t for t in known if t > 0]
    mean = sum(opened) / len(opened) if opened else 1.0
    found = [t / mean for t in known]
    year_ago = found[target - 12] if target >= 12 else 0.0
    return [*found, year_ago or 1.0]


def expected_units(season: list[float], target: int, length: int) -> Column:
    """Mean of the last ``length`` months before ``target`` without their seasons, in the target's season."""
    used = [i for i in range(max(0, target - length), target) if season[i] > 0]
    if not used:
        return F.lit(0.0)
    level = sum((F.get("units", F.lit(i)) / season[i] for i in used), F.lit(0.0)) / len(used)
    return level * season[target]


def restock_forecast(
    stg_orders: DataFrame, stg_items: DataFrame, stg_variants: DataFrame, month_start="2025-12-01 00:00:00", stored=lambda df: df
) -> DataFrame:
    """Units each active variant is expected to sell in the month that starts at
    ``month_start``, and how many of them its stock lacks.

    Only orders dated before the month are read. The driver receives one total for
    each month and one error for each length, never variants. ``stored`` may write
    the monthly units, which are read three times.
    """
    monthly = stored(monthly_units(stg_orders, stg_items, stg_variants, month_start))
    totals = monthly.agg(*[F.coalesce(F.sum(F.get("units", F.lit(i))), F.lit(0.0)).alias(f"m{i}") for i in range(HISTORY)]).first()
    last = HISTORY - 1
    past = seasons(list(totals), last)
    errors = monthly.agg(
        *[F.sum(F.abs(F.get("units", F.lit(last)) - expected_units(past, last, n))).alias(f"n{n}") for n in LENGTHS]
    ).first()
    _, length = min((error or 0.0, n) for error, n in zip(errors, LENGTHS))
    predicted = expected_units(seasons(list(totals), HISTORY), HISTORY, length)
    return monthly.withColumn("predicted_units", predicted).select(
        "variant_id",
        "stock_quantity",
        "predicted_units",
        F.greatest(F.col("predicted_units") - F.coalesce("stock_quantity", F.lit(0)), F.lit(0.0)).alias("units_short"),
    )
