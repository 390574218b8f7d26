"""Customer segments by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import is_revenue_status
from orderlake.operators.marts import MONEY

SCORES = 5

# Rows that Spark's approximate percentiles hold; fewer rows than this are ranked exactly.
ACCURACY = 10_000


def buyers(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Last order, number of orders and revenue of every known customer with a
    dated paid or shipped order."""
    per_customer = (
        stg_orders.filter(is_revenue_status("status") & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_at"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("revenue"),
        )
    )
    return per_customer.join(stg_customers.select("customer_id"), "customer_id", "left_semi")


def values_at(df: DataFrame, wanted: list[tuple[str, int]]) -> list:
    """The exact value at each (column, place), with places counted from 1 in
    ascending order of the column.

    The value is boxed in rather than sorted for: approximate percentiles propose
    a value on either side, counting tells where the place lies, and only what is
    between remains. Each pass shrinks the box a few thousandfold, so three or four
    passes do for any table, and no task ever holds more than a sketch. The smallest
    value left is proposed too, so every pass gets nearer even where sketches round.
    """
    found: dict[int, object] = {}
    boxes = {i: (None, None, 0, df.count()) for i in range(len(wanted))}  # above, below, rows before, rows inside

    def inside(i: int) -> Column:
        above, below, _, _ = boxes[i]
        value = F.col(wanted[i][0])
        return (F.lit(True) if above is None else value > F.lit(above)) & (F.lit(True) if below is None else value < F.lit(below))

    while boxes:
        shares = {}
        for i, (_, _, before, rows) in boxes.items():
            share = (wanted[i][1] - before) / rows
            shares[i] = [min(1.0, max(0.0, share + slack / ACCURACY)) for slack in (-2, 2)]
        values = {i: F.when(inside(i), F.col(wanted[i][0])) for i in boxes}
        proposed = df.agg(
            *[F.concat(F.array(F.min(v)), F.percentile_approx(v, shares[i], ACCURACY)).alias(f"p{i}") for i, v in values.items()]
        ).first()
        counts = df.agg(
            *[
                F.array(*[F.count_if(c) for v in proposed[f"p{i}"] for c in (F.col(name) < F.lit(v), F.col(name) <= F.lit(v))]).alias(f"c{i}")
                for i, name in ((i, wanted[i][0]) for i in boxes)
            ]
        ).first()
        for i in list(boxes):
            above, below, before, rows = boxes[i]
            place, end = wanted[i][1], before + rows
            for value, less, up_to in zip(proposed[f"p{i}"], counts[f"c{i}"][::2], counts[f"c{i}"][1::2]):
                if less < place <= up_to:
                    found[i] = value
                elif place > up_to and up_to >= before:
                    above, before = value, up_to
                elif place <= less and less <= end:
                    below, end = value, less
            boxes[i] = (above, below, before, end - before)
            if i in found:
                del boxes[i]
    return [found[i] for i in range(len(wanted))]


def customer_segments(buyers: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 (best) by each of three measures.

    A score is 1 and the whole part of five times the share of buyers with a
    strictly smaller value, so equal values get equal scores. That score rises just
    above four values of each measure, which are all that is looked up; the
    buyers are neither sorted nor gathered. ``buyers`` is read several times and
    should be a stored table.
    """
    n = buyers.count()
    measures = {"recency_score": "last_order_at", "frequency_score": "orders", "value_score": "revenue"}
    # Score s + 1 needs at least s * n / 5 buyers below.
    places = [-(-s * n // SCORES) for s in range(1, SCORES)] if n else []
    # Times are compared as numbers, which need no time zone on their way here and back.
    numbers = buyers.withColumn("last_order_at", F.unix_micros("last_order_at"))
    limits = values_at(numbers, [(c, p) for c in measures.values() for p in places])
    scored = numbers
    for k, (score, measure) in enumerate(measures.items()):
        above = [(F.col(measure) > F.lit(v)).cast("int") for v in limits[k * len(places) : (k + 1) * len(places)]]
        scored = scored.withColumn(score, sum(above, F.lit(1)))
    return scored.withColumn("last_order_at", F.timestamp_micros("last_order_at"))


CUSTOMER_SEGMENTS_SQL = """
WITH b AS (SELECT customer_id, MAX(order_date) AS last_order_at, COUNT(*) AS orders,
                  CAST(COALESCE(SUM(CASE WHEN total_amount < 0 THEN 0 ELSE total_amount END), 0) AS DECIMAL(38,2)) AS revenue
           FROM shop_orders WHERE status IN ('paid', 'shipped') AND order_date IS NOT NULL
             AND customer_id IN (SELECT id FROM customers WHERE email IS NOT NULL) GROUP BY customer_id),
n AS (SELECT COUNT(*) AS n FROM b)
SELECT customer_id, last_order_at, orders, revenue,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_order_at) - 1) // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY revenue) - 1) // n AS INTEGER) AS value_score
FROM b, n
"""
