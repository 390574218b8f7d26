"""Unit costs through time: what a sold line cost on its order date, which cost
changes a feed brings, and which goods were sold too cheaply.

Both comparisons look for "the latest row before this one", within a variant. A
best-selling variant can hold a large share of all lines, so no variant is ever
worked on as one group: ``latest_before`` deals the lines of busy variants out to
many groups that each get a copy of the variant's few costs, and
``value_before`` compares within blocks of the arrival order and hands each
block's last value on to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import clamp_at_zero, is_revenue_status
from orderlake.operators.marts import MONEY

PRICE = "decimal(10,2)"

# No group of lines holds more than about this share of all rows (1 in ...).
GROUPS_PER_TABLE = 1000

# Arrival numbers that are compared in one group.
BLOCK = 1_000_000


def busy_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that hold over a thousandth of all rows, with the number of groups
    to deal their rows out to. There are fewer than a thousand such keys,
    however large the table is."""
    rows = df.count()
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.filter(F.col("_n") * GROUPS_PER_TABLE > F.lit(rows)).select(
        key, F.ceil(F.col("_n") * GROUPS_PER_TABLE / F.lit(max(rows, 1))).cast("int").alias("_groups")
    )


def latest_before(
    events: DataFrame, states: DataFrame, key: str, at: str, order: list[str], spread: str, busy: DataFrame
) -> DataFrame:
    """Give every event the latest state of its key at or before its time.

    Both tables carry ``key`` and the time ``at``. The result has the events'
    columns and ``state``, a struct of the remaining columns of ``states``, NULL
    where no state had begun. A state without a time has always been in force;
    an event without a time meets only those. Among states of one time the last
    by ``order`` wins. Events of ``busy`` keys (see ``busy_keys``) are dealt out
    by a hash of ``spread``.

    Events and states are sorted together, so a long history costs no more than
    its length: no event is paired with the states before the one it takes.
    """
    busy = F.broadcast(busy)
    groups = F.coalesce(F.col("_groups"), F.lit(1))
    values = [c for c in states.columns if c not in (key, at)]
    event = F.struct(*[F.col(c) for c in events.columns])
    state = F.struct(*[F.col(c) for c in values])
    begun = (
        states.join(busy, key, "left")
        .withColumn("_group", F.explode(F.sequence(F.lit(0), groups - 1)))
        .select(key, "_group", F.col(at).alias("_at"), F.lit(0).alias("_kind"), F.struct(*order).alias("_order"), state.alias("state"))
    )
    happened = events.join(busy, key, "left").select(
        key,
        F.pmod(F.xxhash64(spread), groups).cast("int").alias("_group"),
        F.col(at).alias("_at"),
        F.lit(1).alias("_kind"),
        event.alias("event"),
    )
    so_far = (
        Window.partitionBy(key, "_group")
        .orderBy(F.asc_nulls_first("_at"), "_kind", "_order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        happened.unionByName(begun, allowMissingColumns=True)
        .withColumn("state", F.last("state", ignorenulls=True).over(so_far))
        .filter("_kind = 1")
        .select("event.*", "state")
    )


def value_before(df: DataFrame, key: str, seq: str, value: str, name: str) -> DataFrame:
    """Add struct ``name``: ``value`` of the row before in the same key, by the
    unique integer ``seq``; NULL for the first row of a key."""
    blocks = df.withColumn("_block", F.floor(F.col(seq) / BLOCK))
    last_of_block = blocks.groupBy(key, "_block").agg(F.max_by(F.struct(value), F.col(seq)).alias("_last"))
    handed_on = last_of_block.select(
        key, "_block", F.lag("_last").over(Window.partitionBy(key).orderBy("_block")).alias("_handed_on")
    )
    inside = F.lag(F.struct(value)).over(Window.partitionBy(key, "_block").orderBy(seq))
    return (
        blocks.withColumn(name, inside)
        .join(handed_on, [key, "_block"])
        .withColumn(name, F.coalesce(name, "_handed_on"))
        .select(*df.columns, name)
    )


def cost_sold_lines(
    stg_orders: DataFrame, stg_items: DataFrame, stg_variants: DataFrame, variant_costs: DataFrame
) -> DataFrame:
    """Every sold line with the unit cost in force on its order date.

    Sold lines are staged lines of paid or shipped orders whose variant is staged.
    The cost in force is the dated cost with the latest start at or before the
    order date; of costs with one start the one entered last (largest id) counts.
    Costs without a value are ignored and negative ones count as 0. Where no dated
    cost is in force, the variant's present cost is used and ``dated`` is false.
    """
    paid = stg_orders.filter(is_revenue_status("status")).select("order_id", "order_date")
    lines = stg_items.join(paid, "order_id").select(
        "order_item_id", "order_id", "variant_id", "order_date", "quantity", F.col("total_price").alias("revenue")
    )
    present = stg_variants.select(
        "variant_id",
        F.lit(None).cast("timestamp").alias("order_date"),
        F.lit(None).cast("bigint").alias("entry"),
        F.col("manufacturing_price").alias("unit_cost"),
        F.lit(False).alias("dated"),
    )
    history = (
        variant_costs.filter("manufacturing_price IS NOT NULL AND valid_from IS NOT NULL")
        .join(stg_variants.select("variant_id"), "variant_id", "left_semi")
        .select(
            "variant_id",
            F.col("valid_from").alias("order_date"),
            F.col("id").alias("entry"),
            clamp_at_zero("manufacturing_price", PRICE).alias("unit_cost"),
            F.lit(True).alias("dated"),
        )
    )
    costed = latest_before(
        lines, present.unionByName(history), "variant_id", "order_date", ["entry"], "order_item_id",
        busy_keys(stg_items, "variant_id"),
    )
    # Only lines of variants that are not staged meet no cost at all.
    return costed.filter("state IS NOT NULL").select(
        *lines.columns,
        "state.unit_cost",
        (F.col("quantity") * F.col("state.unit_cost")).cast(MONEY).alias("cost"),
        "state.dated",
    )


def cost_changes(feed: DataFrame, variants: DataFrame) -> DataFrame:
    """Feed rows that change the unit cost of their variant.

    A feed row belongs to every stored variant of its sku; a sku that no variant
    has is one new variant (NULL ``variant_id``). The cost before is that of the
    sku's feed row before, or the stored cost for the first. The first row of a
    new variant always counts.
    """
    rows = feed.filter("variant_sku IS NOT NULL").select("feed_seq", "variant_sku", "updated_at", "manufacturing_price")
    compared = value_before(rows, "variant_sku", "feed_seq", "manufacturing_price", "_before")
    # Repeated costs go before the stored variants are needed.
    moved = compared.filter(
        F.col("_before").isNull() | ~F.col("_before.manufacturing_price").eqNullSafe(F.col("manufacturing_price"))
    )
    stored = variants.select(
        "variant_sku", F.col("id").alias("variant_id"), F.col("manufacturing_price").alias("_stored")
    )
    previous = F.when(F.col("_before").isNull(), F.col("_stored")).otherwise(F.col("_before.manufacturing_price"))
    is_new = F.col("_before").isNull() & F.col("variant_id").isNull()
    return (
        moved.join(stored, "variant_sku", "left")
        .withColumn("previous_price", previous)
        .filter(is_new | ~F.col("previous_price").eqNullSafe(F.col("manufacturing_price")))
        .select(
            "feed_seq", "variant_id", "variant_sku", F.col("updated_at").alias("valid_from"), "previous_price", "manufacturing_price"
        )
    )


def pricing_report(
    stg_orders: DataFrame, stg_items: DataFrame, stg_variants: DataFrame, variant_costs: DataFrame
) -> DataFrame:
    """Prices charged per variant against its list price and its cost at the time.

    Only lines with a positive quantity count, each as often as its quantity.
    ``median_price`` is the smallest price charged for which at least half of the
    units cost that much or less. ``loss`` is what units sold below cost lost.
    """
    charged = stg_items.filter("quantity > 0")
    # The price charged travels in place of the line's revenue.
    priced = charged.withColumn("total_price", F.col("unit_price"))
    lines = cost_sold_lines(stg_orders, priced, stg_variants, variant_costs).withColumnRenamed("revenue", "price")
    below_cost = F.col("price") < F.col("unit_cost")
    per_price = lines.groupBy("variant_id", "price").agg(
        F.sum("quantity").alias("_units"),
        F.sum(F.when(below_cost, F.col("quantity")).otherwise(0)).alias("_below_cost"),
        F.sum(F.when(below_cost, F.col("quantity") * (F.col("unit_cost") - F.col("price"))).otherwise(0)).alias("_loss"),
    )
    up_to = Window.partitionBy("variant_id").orderBy("price")
    of_variant = Window.partitionBy("variant_id")
    half = F.col("_up_to") * 2 >= F.col("_all")
    per_variant = (
        per_price.withColumn("_up_to", F.sum("_units").over(up_to))
        .withColumn("_all", F.sum("_units").over(of_variant))
        .join(stg_variants.select("variant_id", F.col("selling_price").alias("list_price")), "variant_id")
        .groupBy("variant_id", "list_price")
        .agg(
            F.sum("_units").cast("bigint").alias("units"),
            F.min("price").alias("lowest_price"),
            F.min(F.when(half, F.col("price"))).alias("median_price"),
            F.max("price").alias("highest_price"),
            F.sum(F.when(F.col("price") < F.col("list_price"), F.col("_units")).otherwise(0)).cast("bigint").alias("units_below_list"),
            F.sum("_below_cost").cast("bigint").alias("units_below_cost"),
            F.sum("_loss").cast(MONEY).alias("loss"),
        )
    )
    return per_variant.select(
        "variant_id", "list_price", "units", "lowest_price", "median_price", "highest_price",
        "units_below_list", "units_below_cost", "loss",
    )


# -- reference SQL (DuckDB, source tables under their own names) ---------------------

COST_SOLD_LINES_SQL = """
WITH v AS (SELECT id, greatest(manufacturing_price, 0) AS price FROM product_variants
           WHERE product_id IN (SELECT id FROM products)),
c AS (SELECT variant_id, valid_from, arg_max(greatest(manufacturing_price, 0), id) AS cost FROM variant_costs
      WHERE manufacturing_price IS NOT NULL GROUP BY variant_id, valid_from),
l AS (SELECT i.id AS order_item_id, i.order_id, i.variant_id, o.order_date, i.quantity,
             CASE WHEN i.total_price < 0 THEN 0 ELSE i.total_price END AS revenue, v.price
      FROM order_items i JOIN shop_orders o ON o.id = i.order_id AND o.status IN ('paid', 'shipped')
      JOIN v ON v.id = i.variant_id)
SELECT l.order_item_id, l.order_id, l.variant_id, l.order_date, l.quantity, l.revenue,
       COALESCE(c.cost, l.price) AS unit_cost, l.quantity * COALESCE(c.cost, l.price) AS cost, c.cost IS NOT NULL AS dated
FROM l ASOF LEFT JOIN c ON c.variant_id = l.variant_id AND c.valid_from <= l.order_date
"""

COST_CHANGES_SQL = """
WITH f AS (SELECT u.feed_seq, v.id AS variant_id, u.variant_sku, u.updated_at AS valid_from, u.manufacturing_price,
                  v.manufacturing_price AS stored,
                  ROW_NUMBER() OVER w AS place, LAG(u.manufacturing_price) OVER w AS earlier
           FROM variant_updates u LEFT JOIN product_variants v ON v.variant_sku = u.variant_sku
           WHERE u.variant_sku IS NOT NULL
           WINDOW w AS (PARTITION BY u.variant_sku, v.id ORDER BY u.feed_seq))
SELECT feed_seq, variant_id, variant_sku, valid_from,
       CASE WHEN place = 1 THEN stored ELSE earlier END AS previous_price, manufacturing_price
FROM f WHERE (place = 1 AND variant_id IS NULL)
   OR manufacturing_price IS DISTINCT FROM CASE WHEN place = 1 THEN stored ELSE earlier END
"""

PRICING_REPORT_SQL = f"""
WITH c AS ({COST_SOLD_LINES_SQL}),
-- stored repeats of a line are alike, so one price for each line id will do
p AS (SELECT id, ANY_VALUE(CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END) AS price FROM order_items GROUP BY id),
l AS (SELECT c.*, p.price FROM c JOIN p ON p.id = c.order_item_id WHERE c.quantity > 0),
s AS (SELECT variant_id, price, SUM(SUM(quantity)) OVER (PARTITION BY variant_id ORDER BY price) AS up_to,
             SUM(SUM(quantity)) OVER (PARTITION BY variant_id) AS units FROM l GROUP BY variant_id, price),
m AS (SELECT variant_id, MIN(price) AS median_price FROM s WHERE up_to * 2 >= units GROUP BY variant_id)
SELECT l.variant_id, CAST(CASE WHEN v.selling_price < 0 THEN 0 ELSE v.selling_price END AS DECIMAL(10,2)) AS list_price,
       CAST(SUM(quantity) AS BIGINT) AS units, MIN(price) AS lowest_price, ANY_VALUE(m.median_price) AS median_price,
       MAX(price) AS highest_price,
       CAST(SUM(CASE WHEN price < greatest(v.selling_price, 0) THEN quantity ELSE 0 END) AS BIGINT) AS units_below_list,
       CAST(SUM(CASE WHEN price < unit_cost THEN quantity ELSE 0 END) AS BIGINT) AS units_below_cost,
       SUM(CASE WHEN price < unit_cost THEN quantity * (unit_cost - price) ELSE 0 END) AS loss
FROM l JOIN product_variants v ON v.id = l.variant_id JOIN m ON m.variant_id = l.variant_id
GROUP BY l.variant_id, v.selling_price
"""
