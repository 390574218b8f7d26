"""Which product categories gain or lose sales, day by day.

Sales over 28 days are compared with those of the 28 days before: both spans hold
every weekday four times, so the ups and downs of the week cancel out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import is_revenue_status, utc_date
from orderlake.operators.marts import MONEY
from orderlake.operators.staging import STAGED_TABLES_SQL

# Days of the span that is compared with the span of the same length before it.
SPAN = 28


def category_days(stg_orders: DataFrame, stg_items: DataFrame, stg_variants: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Units and line revenue of sold lines per category and UTC date of their order.

    Lines are added up per variant and day before they meet the catalogue, so the best
    seller brings a few rows a day to that join and not all of its lines.
    """
    dated = stg_orders.filter(is_revenue_status("status") & F.col("order_date").isNotNull())
    dated = dated.select("order_id", utc_date("order_date").alias("sale_date"))
    per_variant = stg_items.join(dated, "order_id").groupBy("variant_id", "sale_date").agg(
        F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue")
    )
    return (
        per_variant.join(stg_variants.select("variant_id", "product_id"), "variant_id")
        .join(stg_products.select("product_id", "category"), "product_id")
        .groupBy("category", "sale_date")
        .agg(F.sum("units").alias("units"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    )


def sales_trends(days: DataFrame) -> DataFrame:
    """The days with their revenue over ``SPAN`` days and its ratio to the span before.

    ``days`` are those of ``category_days``. The ratio is NULL if nothing was earned in
    the earlier span, or if it begins before the first sale of all.
    """
    opened = days.agg(F.min("sale_date")).first()[0]
    by_day = Window.partitionBy("category").orderBy(F.unix_date("sale_date"))
    earlier = F.coalesce(F.sum("revenue").over(by_day.rangeBetween(1 - 2 * SPAN, -SPAN)), F.lit(0))
    known = (F.col("earlier") != 0) & (F.date_sub("sale_date", 2 * SPAN - 1) >= F.lit(opened))
    return (
        days.withColumn("revenue_28d", F.sum("revenue").over(by_day.rangeBetween(1 - SPAN, 0)).cast(MONEY))
        .withColumn("earlier", earlier)
        .withColumn("trend", F.when(known, F.col("revenue_28d").cast("double") / F.col("earlier").cast("double")))
        .select("category", "sale_date", "units", "revenue", "revenue_28d", "trend")
    )


# Reference SQL (DuckDB, source tables under their own names).
SALES_TRENDS_SQL = f"""
WITH {STAGED_TABLES_SQL},
days AS (SELECT p.category, CAST(o.order_date AT TIME ZONE 'UTC' AS DATE) AS sale_date,
                SUM(i.quantity) AS units, COALESCE(SUM(i.total_price), 0) AS revenue
         FROM stg_order_items i JOIN stg_orders o USING (order_id)
              JOIN stg_product_variants v USING (variant_id) JOIN stg_products p USING (product_id)
         WHERE o.status IN ('paid', 'shipped') AND o.order_date IS NOT NULL GROUP BY ALL),
spans AS (SELECT d.*, (SELECT SUM(revenue) FROM days e WHERE e.category IS NOT DISTINCT FROM d.category
                       AND e.sale_date BETWEEN d.sale_date - 27 AND d.sale_date) AS now,
                 (SELECT SUM(revenue) FROM days e WHERE e.category IS NOT DISTINCT FROM d.category
                  AND e.sale_date BETWEEN d.sale_date - 55 AND d.sale_date - 28) AS earlier
          FROM days d)
SELECT category, sale_date, CAST(units AS BIGINT) AS units, revenue, now AS revenue_28d,
       CASE WHEN earlier <> 0 AND sale_date - 55 >= (SELECT MIN(sale_date) FROM days)
            THEN CAST(now AS DOUBLE) / CAST(earlier AS DOUBLE) END AS trend
FROM spans
"""
