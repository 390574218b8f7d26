"""Staging: clean the five raw tables into typed, renamed staging tables.

Each function is one projection (plus a filter or a semi join), so Catalyst
fuses it into the scan of its raw table: no shuffle except the semi join of
variants to products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import clamp_at_zero, trim_spaces


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Drop rows without email; trim email and country; default country and age.

    Trimming removes U+0020 and U+00A0 only. A NULL country becomes 'Unknown'
    but a blank one stays ''. Negative or implausible ages are kept; the
    checks report them.
    """
    return raw_customers.filter(F.col("email").isNotNull()).select(
        F.col("id").alias("customer_id"),
        trim_spaces("email").alias("email"),
        F.coalesce(trim_spaces("country"), F.lit("Unknown")).alias("country"),
        F.coalesce(F.col("age"), F.lit(0)).alias("age"),
        "created_at",
        "updated_at",
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Rename the key; nothing is cleaned."""
    return raw_products.select(
        F.col("id").alias("product_id"), "name", "category", "sku", "created_at", "updated_at"
    )


def stg_product_variants(raw_variants: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Variants of known products, negative prices and stock clamped to 0,
    a missing active flag defaulted to true. Wrong sizes are kept."""
    known = raw_products.select(F.col("id").alias("product_id")).filter(F.col("product_id").isNotNull())
    return raw_variants.join(known, "product_id", "left_semi").select(
        F.col("id").alias("variant_id"),
        "product_id",
        "variant_sku",
        "color",
        "size",
        clamp_at_zero("manufacturing_price", "decimal(10,2)").alias("manufacturing_price"),
        clamp_at_zero("selling_price", "decimal(10,2)").alias("selling_price"),
        clamp_at_zero("stock_quantity", "int").alias("stock_quantity"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        "created_at",
        "updated_at",
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Rename the key, clamp negative totals to 0 (NULL stays NULL), drop audit columns."""
    return raw_orders.select(
        F.col("id").alias("order_id"),
        "customer_id",
        "order_date",
        "status",
        clamp_at_zero("total_amount", "decimal(12,2)").alias("total_amount"),
    )


def stg_order_items(raw_items: DataFrame) -> DataFrame:
    """Rename the key and clamp negative prices; quantity and stored totals stay."""
    return raw_items.select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "variant_id",
        "quantity",
        clamp_at_zero("unit_price", "decimal(10,2)").alias("unit_price"),
        clamp_at_zero("total_price", "decimal(12,2)").alias("total_price"),
        "created_at",
    )


@dataclass
class Staged:
    """The five staging tables, built from raw tables (lazily)."""

    customers: DataFrame
    products: DataFrame
    product_variants: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @classmethod
    def from_raw(cls, customers, products, product_variants, orders, order_items) -> "Staged":
        """Stage the five raw tables."""
        return cls(
            customers=stg_customers(customers),
            products=stg_products(products),
            product_variants=stg_product_variants(product_variants, products),
            orders=stg_orders(orders),
            order_items=stg_order_items(order_items),
        )

    def items(self) -> dict[str, DataFrame]:
        """The staging tables by name."""
        return {
            "customers": self.customers,
            "products": self.products,
            "product_variants": self.product_variants,
            "orders": self.orders,
            "order_items": self.order_items,
        }


# Reference SQL (DuckDB, source tables under their own names) for each staging table.
STG_CUSTOMERS_SQL = """
SELECT id AS customer_id,
       trim(email, ' ' || chr(160)) AS email,
       COALESCE(trim(country, ' ' || chr(160)), 'Unknown') AS country,
       COALESCE(age, 0) AS age, created_at, updated_at
FROM customers WHERE email IS NOT NULL
"""

STG_PRODUCTS_SQL = """
SELECT id AS product_id, name, category, sku, created_at, updated_at FROM products
"""

STG_PRODUCT_VARIANTS_SQL = """
SELECT id AS variant_id, product_id, variant_sku, color, size,
       CAST(CASE WHEN manufacturing_price < 0 THEN 0 ELSE manufacturing_price END AS DECIMAL(10,2)) AS manufacturing_price,
       CAST(CASE WHEN selling_price < 0 THEN 0 ELSE selling_price END AS DECIMAL(10,2)) AS selling_price,
       CAST(CASE WHEN stock_quantity < 0 THEN 0 ELSE stock_quantity END AS INTEGER) AS stock_quantity,
       COALESCE(is_active, TRUE) AS is_active, created_at, updated_at
FROM product_variants WHERE product_id IN (SELECT id FROM products)
"""

STG_ORDERS_SQL = """
SELECT id AS order_id, customer_id, order_date, status,
       CAST(CASE WHEN total_amount < 0 THEN 0 ELSE total_amount END AS DECIMAL(12,2)) AS total_amount
FROM shop_orders
"""

STG_ORDER_ITEMS_SQL = """
SELECT id AS order_item_id, order_id, variant_id, quantity,
       CAST(CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END AS DECIMAL(10,2)) AS unit_price,
       CAST(CASE WHEN total_price < 0 THEN 0 ELSE total_price END AS DECIMAL(12,2)) AS total_price,
       created_at
FROM order_items
"""

# All five staging tables as common table expressions, for composing reference SQL.
STAGED_TABLES_SQL = (
    f"stg_customers AS ({STG_CUSTOMERS_SQL}), stg_products AS ({STG_PRODUCTS_SQL}), "
    f"stg_product_variants AS ({STG_PRODUCT_VARIANTS_SQL}), stg_orders AS ({STG_ORDERS_SQL}), "
    f"stg_order_items AS ({STG_ORDER_ITEMS_SQL})"
)
