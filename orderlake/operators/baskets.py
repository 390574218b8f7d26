"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.marts import sold_lines


def order_contents(stg_orders: DataFrame, stg_items: DataFrame, stg_variants: DataFrame) -> DataFrame:
    """Each paid or shipped order with each different product it contains.

    Lines shrink to distinct variants of an order before variants are turned
    into products, so repeated lines and quantities never travel twice.
    """
    bought = sold_lines(stg_orders, stg_items).select("order_id", "variant_id").distinct()
    return bought.join(stg_variants.select("variant_id", "product_id"), "variant_id").select("order_id", "product_id").distinct()


def bought_together(contents: DataFrame) -> DataFrame:
    """Pairs of different products that share an order, with their lift.

    ``contents`` (order_id, product_id, each pair once) is read four times, so it
    should be a stored table. Lift is how much more often the two are bought
    together than they would be if they were chosen independently.
    """
    orders = contents.agg(F.count_distinct("order_id").alias("n")).first()["n"]
    a = contents.withColumnRenamed("product_id", "product_a")
    b = contents.withColumnRenamed("product_id", "product_b")
    pairs = (
        a.join(b, "order_id")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    containing = contents.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    return (
        pairs.join(containing.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("orders_a")), "product_a")
        .join(containing.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("orders_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


BOUGHT_TOGETHER_SQL = """
WITH c AS (SELECT DISTINCT i.order_id, v.product_id
           FROM order_items i JOIN shop_orders o ON o.id = i.order_id AND o.status IN ('paid', 'shipped')
           JOIN product_variants v ON v.id = i.variant_id JOIN products p ON p.id = v.product_id),
n AS (SELECT product_id, COUNT(*) AS orders FROM c GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together,
       ANY_VALUE(na.orders) AS orders_a, ANY_VALUE(nb.orders) AS orders_b,
       COUNT(*) * CAST((SELECT COUNT(DISTINCT order_id) FROM c) AS DOUBLE) / (ANY_VALUE(na.orders) * ANY_VALUE(nb.orders)) AS lift
FROM c a JOIN c b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""
