"""Orders, units and revenue by month, country and category, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import is_revenue_status, utc_month_start
from orderlake.operators.marts import MONEY

DIMENSIONS = {"month": "all_months", "country": "all_countries", "category": "all_categories"}


def revenue_cube(
    stg_orders: DataFrame, stg_items: DataFrame, stg_customers: DataFrame, stg_variants: DataFrame, stg_products: DataFrame
) -> DataFrame:
    """One row for every combination of kept dimensions that occurs.

    A dimension that is summed over is NULL and its flag is true, which tells
    subtotals from missing values. ``orders`` counts distinct orders.

    An order has one month and one country but may have several categories.
    One of its categories is therefore marked as first: where categories are kept,
    an order counts once for each, and where they are summed over, only its first
    counts. So distinct orders add up like money does, and the subtotals are
    formed from small cells rather than from the lines.
    """
    categories = stg_variants.join(stg_products.select("product_id", "category"), "product_id").select("variant_id", "category")
    paid = stg_orders.filter(is_revenue_status("status")).select(
        "order_id", "customer_id", utc_month_start("order_date").alias("month")
    )
    per_order = (
        stg_items.select("order_id", "variant_id", "quantity", "total_price")
        .join(categories, "variant_id")
        .join(paid, "order_id")
        .groupBy("order_id", "customer_id", "month", "category")
        .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
    )
    first = (F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1).cast("bigint")
    # Customers are summed up before they meet their country, so a customer with
    # a large share of all orders is a few rows by then.
    per_customer = (
        per_order.withColumn("first", first)
        .groupBy("customer_id", "month", "category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("first").alias("first_orders"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    sums = ["orders", "first_orders", "units", "revenue"]
    cells = (
        per_customer.join(stg_customers.select("customer_id", "country"), "customer_id", "left")
        .groupBy(*DIMENSIONS)
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    totals = cells.cube(*DIMENSIONS).agg(
        *[(F.grouping(name) == 1).alias(flag) for name, flag in DIMENSIONS.items()], *[F.sum(c).alias(c) for c in sums]
    )
    return totals.select(
        *DIMENSIONS,
        *DIMENSIONS.values(),
        F.when(F.col("all_categories"), F.col("first_orders")).otherwise(F.col("orders")).alias("orders"),
        F.col("units").cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )


REVENUE_CUBE_SQL = """
WITH l AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
         (SELECT COALESCE(trim(c.country, ' ' || chr(160)), 'Unknown') FROM customers c
          WHERE c.id = o.customer_id AND c.email IS NOT NULL) AS country,
         p.category, o.id AS order_id, i.quantity, CASE WHEN i.total_price < 0 THEN 0 ELSE i.total_price END AS total
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id AND o.status IN ('paid', 'shipped')
  JOIN product_variants v ON v.id = i.variant_id JOIN products p ON p.id = v.product_id)
SELECT month, country, category, GROUPING(month) = 1 AS all_months, GROUPING(country) = 1 AS all_countries,
       GROUPING(category) = 1 AS all_categories, COUNT(DISTINCT order_id) AS orders, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS revenue
FROM l GROUP BY CUBE (month, country, category) HAVING COUNT(*) > 0
"""
