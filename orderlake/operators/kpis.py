"""Business KPIs over the staging tables and marts.

All of them keep orders whose status is exactly 'paid' or 'shipped' and give
0 for a zero denominator. Per-customer and per-variant measures aggregate the
large side first and join afterwards, so a hot customer or best-selling
variant collapses to one row per map task before any shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    hours_between,
    is_revenue_status,
    safe_ratio,
    utc_date,
    utc_month_start,
)
from orderlake.operators.marts import (
    MONEY,
    profit_columns,
)
from orderlake.operators.staging import STAGED_TABLES_SQL


def revenue_by_product(product_performance: DataFrame) -> DataFrame:
    """Units and line revenue per product, highest revenue first."""
    return product_performance.select(
        "product_id", "product_name", "category", "items_sold", F.col("gross_revenue").alias("revenue")
    ).orderBy(F.desc_nulls_last("revenue"), "product_id")


def revenue_by_category(product_performance: DataFrame) -> DataFrame:
    """Units, revenue and product count per category value as stored."""
    return (
        product_performance.groupBy("category")
        .agg(
            F.sum("items_sold").cast("bigint").alias("items_sold"),
            F.sum("gross_revenue").cast(MONEY).alias("revenue"),
            F.count(F.lit(1)).cast("bigint").alias("products"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category"))
    )


def revenue_by_product_variant(variant_profitability: DataFrame) -> DataFrame:
    """Units and line revenue per sold variant, highest revenue first."""
    return variant_profitability.select("variant_id", "variant_sku", "product_id", "items_sold", "revenue").orderBy(
        F.desc_nulls_last("revenue"), "variant_id"
    )


def average_order_value(stg_orders: DataFrame) -> DataFrame:
    """Header revenue of paid and shipped orders over their number."""
    paid = stg_orders.filter(is_revenue_status("status"))
    totals = paid.agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
    return totals.select("orders", "revenue", safe_ratio("revenue", "orders").alias("average_order_value"))


def units_per_order(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units per paid or shipped order; orders without lines add 0 units.

    Lines are summed per order first, then attached to the paid orders with a
    left join, so one aggregation yields both the order count and the units.
    """
    paid = orders.filter(is_revenue_status("status")).select(F.col("id").alias("order_id"))
    units = order_items.groupBy("order_id").agg(F.sum("quantity").alias("_units"))
    totals = paid.join(units, "order_id", "left").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
    )
    return totals.select("orders", "units", safe_ratio("units", "orders").alias("units_per_order"))


def top_skus(variant_profitability: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` variants with the highest revenue (NULL last), ties by sku then id.

    ``orderBy().limit()`` runs as a distributed top-k: each task keeps its best
    ``k`` rows and only those reach one task, which then numbers them.
    """
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("variant_sku"), F.asc("variant_id")]
    top = variant_profitability.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "variant_sku",
        "variant_id",
        "product_name",
        "items_sold",
        "revenue",
    ).orderBy("rank")


def _orders_per_customer(stg_orders: DataFrame) -> DataFrame:
    return (
        stg_orders.filter(is_revenue_status("status"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").alias("revenue"),
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
        )
    )


def repeat_purchase_rate(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Known customers with two or more paid/shipped orders over those with one."""
    known = stg_customers.select(F.col("customer_id").cast("bigint").alias("customer_id"))
    per_customer = _orders_per_customer(stg_orders).join(known, "customer_id", "left_semi")
    totals = per_customer.agg(
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
        F.count_if(F.col("orders") >= 2).cast("bigint").alias("repeat_buyers"),
    )
    return totals.select("buyers", "repeat_buyers", safe_ratio("repeat_buyers", "buyers").alias("repeat_rate"))


def customer_lifetime_value(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Historical paid/shipped orders, revenue and first and last order per customer."""
    per_customer = _orders_per_customer(stg_orders)
    customers = stg_customers.select("customer_id", F.col("customer_id").cast("bigint").alias("_cid"))
    joined = customers.join(per_customer, customers["_cid"] == per_customer["customer_id"], "left")
    return joined.select(
        customers["customer_id"],
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        "first_order_at",
        "last_order_at",
    )


def profitability_over_time(stg_orders: DataFrame, stg_items: DataFrame, stg_variants: DataFrame) -> DataFrame:
    """Variant profitability per UTC calendar month of the order date."""
    dated = stg_orders.select("order_id", "status", utc_month_start("order_date").alias("period_start"))
    lines = stg_items.join(dated.filter(is_revenue_status("status")).select("order_id", "period_start"), "order_id")
    per_period = lines.groupBy("period_start", "variant_id").agg(
        F.sum("quantity").alias("items_sold"), F.sum("total_price").alias("revenue")
    )
    # Staged variants already belong to existing products.
    joined = per_period.join(stg_variants.select("variant_id", "manufacturing_price"), "variant_id")
    return joined.select("period_start", "variant_id", *profit_columns(joined)).orderBy(
        F.asc_nulls_last("period_start"), "variant_id"
    )


def revenue_by_country(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Buyers, paid/shipped orders and header revenue per staged country.

    Orders are first summed per customer (a customer with a large share of
    all orders becomes one row), then attached to known customers. Orders of
    unknown customers count nowhere.
    """
    per_customer = _orders_per_customer(stg_orders)
    customers = stg_customers.select(F.col("customer_id").cast("bigint").alias("customer_id"), "country")
    per_country = customers.join(per_customer, "customer_id").groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
    return per_country.orderBy(F.desc("revenue"), F.asc_nulls_last("country"))


def cancel_rate_by_day(orders: DataFrame) -> DataFrame:
    """Per UTC order day: orders, cancelled orders (status exactly
    'cancelled') and their share."""
    per_day = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(utc_date("order_date").alias("order_day"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.count_if(F.col("status") == F.lit("cancelled")).cast("bigint").alias("cancelled"),
        )
    )
    return per_day.select("order_day", "orders", "cancelled", safe_ratio("cancelled", "orders").alias("cancel_rate")).orderBy(
        "order_day"
    )


def stock_value_by_category(stg_variants: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Active variants, units in stock and stock value at cost per category.

    Uses the staged (clamped) stock and cost price of active variants; the
    category value is taken as stored, NULL being its own group.
    """
    active = stg_variants.filter(F.col("is_active")).select(
        "product_id", "stock_quantity", (F.col("stock_quantity") * F.col("manufacturing_price")).alias("value")
    )
    per_product = active.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("stock_quantity").alias("units"), F.sum("value").alias("value")
    )
    return (
        per_product.join(stg_products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.sum("variants").cast("bigint").alias("variants"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_in_stock"),
            F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("stock_value"),
        )
        .orderBy(F.desc("stock_value"), F.asc_nulls_last("category"))
    )


def customer_cohorts(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Known customers grouped by the UTC month of their first paid or shipped
    order: per cohort and later order month, the active customers, their
    orders and their header revenue.

    Orders are folded per customer and month before anything else, so a customer
    with a large share of all orders reaches the later steps as one row per month.
    Each folded row is one active customer-month, so no distinct count is needed.
    """
    monthly = (
        stg_orders.filter(is_revenue_status("status") & F.col("order_date").isNotNull())
        .groupBy("customer_id", utc_month_start("order_date").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    known = stg_customers.select(F.col("customer_id").cast("bigint").alias("customer_id"))
    return (
        monthly.withColumn("cohort_month", first_month)
        .join(known, "customer_id", "left_semi")
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        )
        .orderBy("cohort_month", "order_month")
    )


def approx_daily_buyers(orders: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Exact paid/shipped orders and an estimate of distinct buyers per UTC day.

    HyperLogLog++ keeps a fixed-size sketch per day, so the distinct count
    needs no shuffle of customer ids however many orders a day holds. With a
    relative standard deviation of 2%, a 5% error is 2.5 standard deviations,
    so about 99% of days fall within it; a finer sketch costs four times the
    aggregation buffer per halving of the error. The estimate is capped by the
    exact order count, which bounds it from above.
    """
    paid = orders.filter(is_revenue_status("status") & F.col("order_date").isNotNull())
    per_day = paid.groupBy(utc_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.approx_count_distinct("customer_id", relative_sd).alias("_estimate"),
    )
    return per_day.select(
        "order_day", "orders", F.least(F.col("_estimate"), F.col("orders")).cast("bigint").alias("buyers_estimate")
    ).orderBy("order_day")


def approx_order_value_quantiles(stg_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Monthly approximate median, 90th and 99th percentile of paid order totals.

    ``percentile_approx`` keeps a bounded quantile summary per month; its rank
    error is at most count / ``accuracy``.
    """
    paid = stg_orders.filter(
        is_revenue_status("status") & F.col("total_amount").isNotNull() & F.col("order_date").isNotNull()
    )
    per_month = paid.groupBy(utc_month_start("order_date").alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return per_month.select(
        "month_start",
        "orders",
        F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(12,2)").alias("p99"),
    ).orderBy("month_start")


def late_orders_by_day(orders: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per UTC order day with a late order: all orders, late ones and the
    largest delay in hours. An order is late when it was created more than
    ``late_after_hours`` after its order date."""
    dated = orders.filter(F.col("order_date").isNotNull()).select(
        utc_date("order_date").alias("order_day"), hours_between("created_at", "order_date").alias("delay")
    )
    is_late = F.col("delay") > F.lit(late_after_hours)
    per_day = dated.groupBy("order_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(is_late).cast("bigint").alias("late_orders"),
        F.max(F.when(is_late, F.col("delay"))).alias("max_delay_hours"),
    )
    return per_day.filter(F.col("late_orders") > 0).orderBy("order_day")


def mart_revenue_consistency(
    product_performance: DataFrame,
    variant_profitability: DataFrame,
    customers_by_age: DataFrame,
    customers_by_country: DataFrame,
    stg_customers: DataFrame,
) -> DataFrame:
    """Laws the marts must satisfy, with both sides and whether they hold.

    Every side contributes tagged values to one union that a single grouped
    aggregation folds into (law, left, right).
    """

    def side(df: DataFrame, law: str, which: str, value) -> DataFrame:
        value = F.col(value) if isinstance(value, str) else value
        return df.select(F.lit(law).alias("law"), F.lit(which).alias("side"), value.cast(MONEY).alias("value"))

    parts = [
        side(product_performance, "revenue", "left", "gross_revenue"),
        side(variant_profitability, "revenue", "right", "revenue"),
        side(product_performance, "units", "left", "items_sold"),
        side(variant_profitability, "units", "right", "items_sold"),
        side(customers_by_age, "customers_age", "left", "total_customers"),
        side(stg_customers, "customers_age", "right", F.lit(1)),
        side(customers_by_country, "customers_country", "left", "total_customers"),
        side(stg_customers, "customers_country", "right", F.lit(1)),
    ]
    tagged = parts[0]
    for part in parts[1:]:
        tagged = tagged.unionByName(part)
    laws = ["revenue", "units", "customers_age", "customers_country"]
    folded = tagged.groupBy("law").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "left", F.col("value"))), F.lit(0)).cast(MONEY).alias("left_value"),
        F.coalesce(F.sum(F.when(F.col("side") == "right", F.col("value"))), F.lit(0)).cast(MONEY).alias("right_value"),
    )
    return folded.select(
        "law", "left_value", "right_value", (F.col("left_value") == F.col("right_value")).alias("holds")
    ).orderBy(F.array_position(F.array(*map(F.lit, laws)), F.col("law")))


# Reference SQL (DuckDB, source tables under their own names).
_PAID = "status IN ('paid', 'shipped')"
_STG_ORDERS = (
    "SELECT id AS order_id, customer_id, order_date, status, "
    "CAST(CASE WHEN total_amount < 0 THEN 0 ELSE total_amount END AS DECIMAL(12,2)) AS total_amount FROM shop_orders"
)

AVERAGE_ORDER_VALUE_SQL = f"""
WITH o AS ({_STG_ORDERS})
SELECT CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE CAST(COALESCE(SUM(total_amount), 0) AS DOUBLE) / COUNT(*) END
         AS average_order_value
FROM o WHERE {_PAID}
"""

UNITS_PER_ORDER_SQL = f"""
WITH p AS (SELECT id FROM shop_orders WHERE {_PAID}),
u AS (SELECT COALESCE(SUM(quantity), 0) AS units FROM order_items WHERE order_id IN (SELECT id FROM p))
SELECT CAST((SELECT COUNT(*) FROM p) AS BIGINT) AS orders, CAST(units AS BIGINT) AS units,
       CASE WHEN (SELECT COUNT(*) FROM p) = 0 THEN 0.0
            ELSE CAST(units AS DOUBLE) / (SELECT COUNT(*) FROM p) END AS units_per_order
FROM u
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH k AS (SELECT CAST(id AS INTEGER) AS customer_id FROM customers WHERE email IS NOT NULL),
n AS (SELECT customer_id, COUNT(*) AS orders FROM shop_orders WHERE {_PAID} GROUP BY customer_id),
b AS (SELECT n.orders FROM n JOIN k ON k.customer_id = n.customer_id)
SELECT CAST(COUNT(*) AS BIGINT) AS buyers,
       CAST(COUNT(*) FILTER (WHERE orders >= 2) AS BIGINT) AS repeat_buyers,
       CASE WHEN COUNT(*) = 0 THEN 0.0
            ELSE CAST(COUNT(*) FILTER (WHERE orders >= 2) AS DOUBLE) / COUNT(*) END AS repeat_rate
FROM b
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH k AS (SELECT CAST(id AS INTEGER) AS customer_id FROM customers WHERE email IS NOT NULL),
o AS ({_STG_ORDERS}),
n AS (SELECT customer_id, COUNT(*) AS orders, SUM(total_amount) AS revenue,
             MIN(order_date) AS first_order_at, MAX(order_date) AS last_order_at
      FROM o WHERE {_PAID} GROUP BY customer_id)
SELECT k.customer_id, CAST(COALESCE(n.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(n.revenue, 0) AS DECIMAL(38,2)) AS revenue, n.first_order_at, n.last_order_at
FROM k LEFT JOIN n ON n.customer_id = k.customer_id
ORDER BY k.customer_id
"""

LATE_ORDERS_BY_DAY_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS order_day,
         (epoch_us(created_at) - epoch_us(order_date)) / 3600000000.0 AS delay
  FROM shop_orders WHERE order_date IS NOT NULL)
SELECT order_day, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE delay > 24) AS BIGINT) AS late_orders,
       CAST(MAX(delay) FILTER (WHERE delay > 24) AS DOUBLE) AS max_delay_hours
FROM d GROUP BY order_day HAVING COUNT(*) FILTER (WHERE delay > 24) > 0
ORDER BY order_day
"""


PROFITABILITY_OVER_TIME_SQL = f"""
WITH {STAGED_TABLES_SQL},
lines AS (
  SELECT date_trunc('month', CAST(timezone('UTC', o.order_date) AS DATE)) AS period_start, l.variant_id, l.quantity, l.total_price
  FROM stg_order_items l JOIN stg_orders o ON o.order_id = l.order_id WHERE o.status IN ('paid', 'shipped')),
agg AS (
  SELECT CAST(l.period_start AS DATE) AS period_start, v.variant_id, SUM(l.quantity) AS items_sold,
         SUM(l.total_price) AS revenue, SUM(l.quantity * v.manufacturing_price) AS cost
  FROM lines l JOIN stg_product_variants v ON v.variant_id = l.variant_id GROUP BY ALL)
SELECT period_start, variant_id, CAST(items_sold AS BIGINT) AS items_sold, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(cost AS DECIMAL(38,2)) AS cost, CAST(revenue - cost AS DECIMAL(38,2)) AS profit,
       CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
FROM agg ORDER BY period_start NULLS LAST, variant_id
"""


REVENUE_BY_COUNTRY_SQL = f"""
WITH k AS (SELECT CAST(id AS INTEGER) AS customer_id,
                  COALESCE(trim(country, ' ' || chr(160)), 'Unknown') AS country
           FROM customers WHERE email IS NOT NULL),
o AS ({_STG_ORDERS}),
n AS (SELECT customer_id, COUNT(*) AS orders, SUM(total_amount) AS revenue FROM o WHERE {_PAID} GROUP BY customer_id)
SELECT k.country, CAST(COUNT(*) AS BIGINT) AS buyers, CAST(SUM(n.orders) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(n.revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM k JOIN n ON n.customer_id = k.customer_id
GROUP BY k.country ORDER BY revenue DESC, k.country NULLS LAST
"""

CANCEL_RATE_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', order_date) AS DATE) AS order_day, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled,
       CAST(COUNT(*) FILTER (WHERE status = 'cancelled') AS DOUBLE) / COUNT(*) AS cancel_rate
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

STOCK_VALUE_BY_CATEGORY_SQL = f"""
WITH {STAGED_TABLES_SQL}
SELECT p.category, CAST(COUNT(*) AS BIGINT) AS variants,
       CAST(COALESCE(SUM(v.stock_quantity), 0) AS BIGINT) AS units_in_stock,
       CAST(COALESCE(SUM(v.stock_quantity * v.manufacturing_price), 0) AS DECIMAL(38,2)) AS stock_value
FROM stg_product_variants v JOIN stg_products p ON p.product_id = v.product_id
WHERE v.is_active
GROUP BY p.category ORDER BY stock_value DESC, p.category NULLS LAST
"""

CUSTOMER_COHORTS_SQL = f"""
WITH k AS (SELECT CAST(id AS INTEGER) AS customer_id FROM customers WHERE email IS NOT NULL),
o AS ({_STG_ORDERS}),
m AS (SELECT customer_id, CAST(date_trunc('month', CAST(timezone('UTC', order_date) AS DATE)) AS DATE) AS order_month,
             COUNT(*) AS orders, SUM(total_amount) AS revenue
      FROM o WHERE {_PAID} AND order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM k)
      GROUP BY 1, 2),
c AS (SELECT customer_id, MIN(order_month) AS cohort_month FROM m GROUP BY 1)
SELECT c.cohort_month, m.order_month, CAST(COUNT(*) AS BIGINT) AS customers, CAST(SUM(m.orders) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(m.revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM m JOIN c ON c.customer_id = m.customer_id
GROUP BY 1, 2 ORDER BY 1, 2
"""
