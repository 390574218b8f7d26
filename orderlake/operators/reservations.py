"""Give the stock out to pending orders, oldest first.

Each line gets what the lines before it have left of its variant's stock, which needs a
running total per variant. A best seller has far too many lines for one task, so all lines
are cut into stretches of the waiting order; totals of whole stretches tell what is left
when a stretch begins, and only the lines of one variant in one stretch are summed in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.staging import STAGED_TABLES_SQL

IN_TURN = ["order_date", "order_id", "order_item_id"]


def pending_orders(stg_orders: DataFrame) -> DataFrame:
    """Orders that wait for their goods."""
    return stg_orders.filter(F.col("status") == "pending").select("order_id", "order_date")


def waiting_lines(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Lines of pending orders that want units, each stored copy once, with the
    ``stretch`` of the waiting order that they lie in. Must be written before use:
    the stretches are cut anew whenever this is computed."""
    lines = stg_items.filter("quantity > 0").join(pending_orders(stg_orders), "order_id").dropDuplicates(["order_item_id"])
    lines = lines.select(*IN_TURN, "variant_id", F.col("quantity").cast("long").alias("units_wanted"))
    turn = [F.asc_nulls_last("order_date"), *IN_TURN[1:]]
    return lines.repartitionByRange(*turn).withColumn("stretch", F.spark_partition_id())


def reserve_lines(waiting: DataFrame, stg_variants: DataFrame) -> DataFrame:
    """The waiting lines with ``units_reserved``. Variants that are not staged have no stock."""
    earlier = Window.partitionBy("variant_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stock = (
        waiting.groupBy("variant_id", "stretch")
        .agg(F.sum("units_wanted").alias("wanted"))
        .withColumn("gone", F.coalesce(F.sum("wanted").over(earlier), F.lit(0)))
        .join(stg_variants.select("variant_id", "stock_quantity"), "variant_id")
        .select("variant_id", "stretch", (F.col("stock_quantity") - F.col("gone")).alias("left"))
    )
    turn = Window.partitionBy("variant_id", "stretch").orderBy(F.asc_nulls_last("order_date"), *IN_TURN[1:])
    before = F.sum("units_wanted").over(turn) - F.col("units_wanted")
    return (
        waiting.withColumn("before", before)
        .join(stock, ["variant_id", "stretch"], "left")
        .withColumn("left", F.greatest(F.coalesce("left", F.lit(0)) - F.col("before"), F.lit(0)))
        .select("order_item_id", "order_id", "variant_id", "units_wanted", F.least("units_wanted", "left").alias("units_reserved"))
    )


def shippable_orders(stg_orders: DataFrame, reserved: DataFrame) -> DataFrame:
    """Every pending order with its units and whether all of them are there."""
    per_order = reserved.groupBy("order_id").agg(
        F.sum("units_wanted").alias("units_wanted"), F.sum("units_reserved").alias("units_reserved")
    )
    wanted, there = (F.coalesce(c, F.lit(0)).alias(c) for c in ("units_wanted", "units_reserved"))
    return (
        pending_orders(stg_orders).join(per_order, "order_id", "left")
        .select("order_id", "order_date", wanted, there)
        .withColumn("can_ship", (F.col("units_wanted") > 0) & (F.col("units_wanted") == F.col("units_reserved")))
    )


# Reference SQL (DuckDB, source tables under their own names).
RESERVE_STOCK_SQL = f"""
WITH {STAGED_TABLES_SQL},
pending AS (SELECT order_id, order_date FROM stg_orders WHERE status = 'pending'),
lines AS (SELECT DISTINCT i.order_item_id, i.order_id, p.order_date, i.variant_id, i.quantity
          FROM stg_order_items i JOIN pending p USING (order_id) WHERE i.quantity > 0),
turns AS (SELECT l.*, COALESCE(v.stock_quantity, 0) AS stock,
                 SUM(l.quantity) OVER (PARTITION BY l.variant_id ORDER BY l.order_date NULLS LAST, l.order_id, l.order_item_id
                                       ROWS UNBOUNDED PRECEDING) AS so_far
          FROM lines l LEFT JOIN stg_product_variants v USING (variant_id)),
sums AS (SELECT order_id, SUM(quantity) AS wanted, SUM(GREATEST(LEAST(quantity, stock - so_far + quantity), 0)) AS there
         FROM turns GROUP BY order_id)
SELECT order_id, order_date, CAST(COALESCE(wanted, 0) AS BIGINT) AS units_wanted,
       CAST(COALESCE(there, 0) AS BIGINT) AS units_reserved, COALESCE(wanted = there, FALSE) AS can_ship
FROM pending LEFT JOIN sums USING (order_id)
"""
