"""The five marts: daily sales, product performance, variant profitability and
two customer segmentations.

Plans are shaped for large, skewed data:

* Order lines are reduced before they meet a dimension. Lines are first
  filtered to paid and shipped orders by a semi join on ``order_id`` (a key
  without skew), then partially aggregated per ``variant_id`` on the map side.
  The best-selling variant, which holds a large share of all lines, therefore
  reaches the shuffle as one row per map task, and the joins with variants and
  products see one row per variant instead of one per line.
* Cost is Σ quantity × the variant's current cost price. Because that price is
  constant per variant, it equals the price × Σ quantity, computed after the
  aggregation; decimal arithmetic keeps it exact.
* No side is broadcast by hand: every table grows with the shop, so join
  strategy is left to adaptive execution and its runtime size checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import is_revenue_status, safe_ratio, utc_date

MONEY = "decimal(38,2)"


def sales_daily(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Orders, lines and paid revenue per UTC calendar date of the order.

    ``orders_count`` counts orders of every status; ``items_count`` counts line
    rows (not units) of that day's orders; ``revenue`` sums header totals of
    orders whose status is exactly 'paid' or 'shipped', others adding 0, so it
    is NULL only when every order of the day is paid or shipped with a NULL
    total. A NULL order date forms its own row, which never gets lines.
    """
    orders = stg_orders.select("order_id", utc_date("order_date").alias("sale_date"), "status", "total_amount")
    # Lines are counted per order first (a partial aggregation), then attached
    # to their orders with one left join, so a single pass over the orders
    # yields all three measures. Lines of unknown orders find no order; the
    # lines of an order without a date are not counted.
    lines_per_order = stg_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    dated_lines = F.when(F.col("sale_date").isNotNull(), F.coalesce(F.col("lines"), F.lit(0))).otherwise(F.lit(0))
    revenue = F.when(is_revenue_status("status"), F.col("total_amount")).otherwise(F.lit(0).cast("decimal(12,2)"))
    per_day = (
        orders.join(lines_per_order, "order_id", "left")
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders_count"),
            F.sum(dated_lines).cast("bigint").alias("items_count"),
            F.sum(revenue).cast(MONEY).alias("revenue"),
        )
    )
    return per_day


def sold_lines(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Staged lines of orders whose status is exactly 'paid' or 'shipped'."""
    paid = stg_orders.filter(is_revenue_status("status")).select("order_id")
    return stg_items.join(paid, "order_id", "left_semi")


def variant_sales(stg_orders: DataFrame, stg_items: DataFrame, *keys: str) -> DataFrame:
    """Units and line revenue of sold lines per variant (and extra ``keys``)."""
    lines = sold_lines(stg_orders, stg_items)
    return lines.groupBy("variant_id", *keys).agg(
        F.sum("quantity").alias("items_sold"),
        F.sum("total_price").alias("revenue"),
    )


def _with_variant_and_product(sales: DataFrame, stg_variants: DataFrame, stg_products: DataFrame) -> DataFrame:
    variants = stg_variants.select(
        "variant_id", "product_id", "variant_sku", "manufacturing_price", "selling_price"
    )
    products = stg_products.select("product_id", F.col("name").alias("product_name"), "category")
    return sales.join(variants, "variant_id").join(products, "product_id")


def product_performance(
    stg_orders: DataFrame, stg_items: DataFrame, stg_variants: DataFrame, stg_products: DataFrame
) -> DataFrame:
    """Units, line revenue and quantity-weighted average price per product.

    ``avg_item_price`` is revenue ÷ units as a double: 0.0 when units sum to 0,
    NULL when revenue is NULL.
    """
    per_variant = _with_variant_and_product(
        variant_sales(stg_orders, stg_items), stg_variants, stg_products
    )
    per_product = per_variant.groupBy("product_id", "product_name", "category").agg(
        F.sum("items_sold").alias("items_sold"),
        F.sum("revenue").alias("gross_revenue"),
    )
    return per_product.select(
        "product_id",
        "product_name",
        "category",
        F.col("items_sold").cast("bigint").alias("items_sold"),
        F.col("gross_revenue").cast(MONEY).alias("gross_revenue"),
        safe_ratio("gross_revenue", "items_sold").alias("avg_item_price"),
    )


def product_performance_from_variants(variant_profitability: DataFrame, stg_products: DataFrame) -> DataFrame:
    """The product performance mart rolled up from the variant profitability mart.

    Both marts count the same sold lines (staged lines of paid or shipped
    orders, of staged variants whose product exists), so per-product sums of
    the per-variant sums are the product mart. Rolling up the small variant
    mart avoids a second pass over the order lines when both are built.
    """
    categories = stg_products.select("product_id", "category")
    per_product = (
        variant_profitability.join(categories, "product_id")
        .groupBy("product_id", "product_name", "category")
        .agg(F.sum("items_sold").alias("items_sold"), F.sum("revenue").alias("gross_revenue"))
    )
    return per_product.select(
        "product_id",
        "product_name",
        "category",
        F.col("items_sold").cast("bigint").alias("items_sold"),
        F.col("gross_revenue").cast(MONEY).alias("gross_revenue"),
        safe_ratio("gross_revenue", "items_sold").alias("avg_item_price"),
    )


def profit_columns(df: DataFrame) -> list:
    """Items, revenue, cost (current cost price × units), profit and margin of per-variant sales."""
    cost = (F.col("manufacturing_price") * F.col("items_sold")).cast(MONEY)
    revenue = F.col("revenue").cast(MONEY)
    return [
        F.col("items_sold").cast("bigint").alias("items_sold"),
        revenue.alias("revenue"),
        cost.alias("cost"),
        (revenue - cost).cast(MONEY).alias("profit"),
        safe_ratio(revenue - cost, revenue).alias("margin_pct"),
    ]


def variant_profitability(
    stg_orders: DataFrame, stg_items: DataFrame, stg_variants: DataFrame, stg_products: DataFrame
) -> DataFrame:
    """Units, revenue, cost, profit and margin per sold variant.

    ``margin_pct`` is profit ÷ revenue as a fraction, 0.0 for zero revenue.
    ``selling_price_below_cost`` compares the list price with the cost price.
    """
    joined = _with_variant_and_product(variant_sales(stg_orders, stg_items), stg_variants, stg_products)
    return joined.select(
        "product_name",
        "variant_id",
        "variant_sku",
        "product_id",
        *profit_columns(joined),
        (F.col("selling_price") < F.col("manufacturing_price")).alias("selling_price_below_cost"),
    )


def customers_by_age(stg_customers: DataFrame) -> DataFrame:
    """Staged customers per age band; ages below 25 (0 and negative too) are '18-24'."""
    age = F.col("age")
    band = (
        F.when(age < 25, "18-24")
        .when(age.between(25, 34), "25-34")
        .when(age.between(35, 49), "35-49")
        .otherwise("50+")
    )
    return (
        stg_customers.groupBy(band.alias("age_group"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_customers"))
    )


def customers_by_country(stg_customers: DataFrame) -> DataFrame:
    """Staged customers per staged country value, compared exactly."""
    return (
        stg_customers.groupBy("country")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_customers"))
    )
