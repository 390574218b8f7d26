"""How likely each past buyer is to order again in a month to come.

Buyers are put into cells by how long ago they last bought and how often in the year
before. The share of a cell that bought in the months just past is its chance for the
next one, times the season: how much more buyers came back in the same month of the last
year than in the months before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import is_revenue_status, utc_date, utc_datetime, utc_instant
from orderlake.operators.forecast import month_number

# The last months, each of which is predicted from those before it to learn the shares.
LEARNED_FROM = 6
# A cell's share counts like so many buyers of the average chance in addition to its own.
PRIOR = 50
# Lower ends of the cells: months since the last order, and orders in the year before.
SINCE, OFTEN = (1, 2, 3, 4, 7, 13), (0, 1, 2, 3, 4, 6, 9, 13, 20)


def step(value: Column, ends: tuple[int, ...]) -> Column:
    """Which of the ranges that begin at ``ends`` a value lies in."""
    return sum((value >= end).cast("int") for end in ends[1:])


def buying_months(stg_customers: DataFrame, stg_orders: DataFrame, month_start) -> DataFrame:
    """Customers with ``months``: how many months before ``month_start`` they ordered, and how often."""
    start = utc_datetime(month_start)
    ago = F.lit(start.year * 12 + start.month) - month_number(utc_date("order_date"))
    before = stg_orders.filter(is_revenue_status("status") & (F.col("order_date") < utc_instant(month_start)))
    per_month = before.groupBy("customer_id", ago.alias("ago")).agg(F.count(F.lit(1)).alias("orders"))
    months = per_month.groupBy("customer_id").agg(F.collect_list(F.struct("ago", "orders")).alias("months"))
    return months.join(stg_customers.select("customer_id"), "customer_id")


def seen_from(buyers: DataFrame, ago: Column) -> DataFrame:
    """The buyers as they stood before the month that lies ``ago`` months back, with their
    cell and whether they ordered in it. Those who had not bought yet are left out."""
    known = buyers.withColumn("at", ago).withColumn("known", F.filter("months", lambda m: m["ago"] > F.col("at")))
    since = F.array_min(F.transform("known", lambda m: m["ago"])) - F.col("at")
    last_year = F.filter("known", lambda m: m["ago"] <= F.col("at") + 12)
    often = F.aggregate(last_year, F.lit(0).cast("long"), lambda n, m: n + m["orders"])
    again = F.exists("months", lambda m: m["ago"] == F.col("at"))
    return known.filter(F.size("known") > 0).select(
        "customer_id", "at", step(since, SINCE).alias("since"), step(often, OFTEN).alias("often"), again.alias("again")
    )


def predict_buyers(
    stg_customers: DataFrame, stg_orders: DataFrame, month_start="2025-12-01 00:00:00", stored=lambda df: df
) -> DataFrame:
    """Each customer who ordered before the month, with the probability of an order in it.

    Only orders dated before ``month_start`` are read. ``stored`` may write the buyers'
    months, which are read twice. There are at most as many shares as cells, so they are
    sent to every task. A shop without any earlier month gives everybody one chance in two.
    """
    buyers = stored(buying_months(stg_customers, stg_orders, month_start))
    looked_at = [ago for year in (0, 12) for ago in range(year, year + LEARNED_FROM + 1) if ago]
    past = seen_from(buyers, F.explode(F.array(*[F.lit(ago) for ago in looked_at])))
    cells = past.groupBy("at", "since", "often").agg(F.count_if("again").alias("again"), F.count(F.lit(1)).alias("n"))
    months = {row["at"]: (row["again"], row["n"]) for row in cells.groupBy("at").agg(F.sum("again").alias("again"), F.sum("n").alias("n")).collect()}

    def usual(first: int, last: int) -> float:
        again, n = (sum(counts[k] for ago, counts in months.items() if first <= ago <= last) for k in (0, 1))
        return (again + 1) / (n + 2)

    season = usual(12, 12) / usual(13, 12 + LEARNED_FROM)
    average = usual(1, LEARNED_FROM)
    recent = cells.filter(F.col("at") <= LEARNED_FROM).groupBy("since", "often").agg(F.sum("again").alias("again"), F.sum("n").alias("n"))
    shares = recent.select("since", "often", ((F.col("again") + average * PRIOR) / (F.col("n") + PRIOR)).alias("share"))
    probability = F.least(F.coalesce("share", F.lit(average)) * season, F.lit(1.0))
    return seen_from(buyers, F.lit(0)).join(F.broadcast(shares), ["since", "often"], "left").select(
        "customer_id", probability.alias("probability")
    )
