"""Merge customer accounts that belong to one email address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Trimmed from both ends of an email before it is compared: space, no-break
# space, tab and line breaks.
OUTER_SPACE = "\u0020\u00a0\t\r\n"

# Taken from the account inserted last; the others stay with the first.
PROFILE = ["full_name", "country", "age", "updated_at"]


def account_key(email: str) -> Column:
    """The email as accounts are told apart by: outer white space removed and A-Z
    read as a-z. NULL where the email is missing or blank."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    trimmed = F.translate(F.btrim(F.col(email), F.lit(OUTER_SPACE)), upper, lower)
    return F.when(trimmed != "", trimmed)


def merged_accounts(customers: DataFrame) -> DataFrame:
    """Keys with several accounts: the id that stays and the profile it takes."""
    return (
        customers.withColumn("_key", account_key("email"))
        .filter("_key IS NOT NULL")
        .groupBy("_key")
        .agg(
            F.min("id").alias("kept_customer_id"),
            F.max_by(F.struct(*PROFILE), "id").alias("profile"),
            F.count(F.lit(1)).alias("_accounts"),
        )
        .filter("_accounts > 1")
        .drop("_accounts")
    )


def departing_accounts(customers: DataFrame, merged: DataFrame) -> DataFrame:
    """Ids of the accounts that go, each with the id that stays."""
    return (
        customers.select(F.col("id").alias("customer_id"), account_key("email").alias("_key"))
        .join(merged.select("_key", "kept_customer_id"), "_key")
        .filter("customer_id <> kept_customer_id")
        .select("customer_id", "kept_customer_id")
    )


def customers_after(customers: DataFrame, merged: DataFrame, departing: DataFrame) -> DataFrame:
    """Customers without the accounts that go; those that stay take the last profile."""
    profiles = merged.select(F.col("kept_customer_id").alias("id"), "profile")
    stays = customers.join(departing.select(F.col("customer_id").alias("id")), "id", "left_anti")
    taken = {c: F.when(F.col("profile").isNotNull(), F.col(f"profile.{c}")).otherwise(F.col(c)).alias(c) for c in PROFILE}
    return stays.join(profiles, "id", "left").select(*[taken.get(c, F.col(c)) for c in customers.columns])


def orders_after(orders: DataFrame, departing: DataFrame) -> DataFrame:
    """Orders moved to the accounts that stay; no order is added or lost."""
    moved = orders.join(departing, "customer_id", "left")
    return moved.withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id")).select(orders.columns)


def merge_report(departing: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts that go, with the id that stays and the number of orders moved."""
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    return departing.join(per_customer, "customer_id", "left").select(
        "customer_id", "kept_customer_id", F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders_moved")
    )


MERGE_ACCOUNTS_SQL = """
WITH k AS (SELECT id, translate(trim(email, ' ' || chr(160) || chr(9) || chr(13) || chr(10)),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM customers),
m AS (SELECT id, MIN(id) OVER (PARTITION BY key) AS kept FROM k WHERE key <> '')
SELECT id AS customer_id, kept AS kept_customer_id,
       (SELECT COUNT(*) FROM shop_orders o WHERE o.customer_id = m.id) AS orders_moved
FROM m WHERE id <> kept
"""
