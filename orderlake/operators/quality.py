"""Declarative data-quality checks and the gate that stops bad data.

A check is an aggregate expression that counts offending rows. All checks of
one table are evaluated in a single ``agg`` (one scan, one shuffle at most),
then turned into report rows with ``inline``. Checks that need another table
(foreign keys, the variant size rule) pre-aggregate the child side per key
before the join, so a hot key arrives at the shuffle as one row per map task.
"""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.concurrency import run_together
from orderlake.functions.columns import (
    ACCEPTED_STATUSES,
    in_window,
    size_is_invalid,
)


class QualityGateError(RuntimeError):
    """Raised when a gating check failed; the message lists the failures."""


REPORT_SCHEMA = "table_name string, check_name string, column_name string, observed bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """One named check on one column.

    ``observed`` is an aggregate counting offending rows. A uniqueness check
    instead names ``duplicates_of``: its count of surplus duplicates is
    computed by grouping on that column, which avoids the row expansion
    Spark uses for several distinct counts in one aggregation.
    """

    check_name: str
    column_name: str
    observed: Column | None = None
    duplicates_of: str | None = None


def not_null(c: str) -> Check:
    """Count NULL values."""
    return Check("not_null", c, F.count_if(F.col(c).isNull()))


def unique(c: str) -> Check:
    """Surplus duplicates: non-NULL values minus distinct non-NULL values."""
    return Check("unique", c, duplicates_of=c)


def positive(c: str) -> Check:
    """Count values that are 0 or negative (NULLs not counted)."""
    return Check("positive", c, F.count_if(F.col(c) <= 0))


def min_value(c: str, bound: float) -> Check:
    """Count values below an inclusive minimum (NULLs not counted)."""
    return Check("min_value", c, F.count_if(F.col(c) < F.lit(bound)))


def accepted_values(c: str, values) -> Check:
    """Count non-NULL values outside a list, compared exactly."""
    return Check("accepted_values", c, F.count_if(~F.col(c).isin(*values)))


def regex(c: str, pattern: str) -> Check:
    """Count non-NULL values that do not match a Java regular expression."""
    return Check("regex", c, F.count_if(~F.col(c).rlike(pattern)))


def surplus_duplicates(df: DataFrame, column: str) -> int:
    """Non-NULL values of ``column`` minus its distinct non-NULL values.

    Counting per value is a partial aggregation; a value repeated many times
    reaches the shuffle as one row per task.
    """
    per_value = df.select(column).filter(F.col(column).isNotNull()).groupBy(column).count()
    value = per_value.agg(F.sum(F.col("count") - 1).alias("d")).first()["d"]
    return int(value or 0)


def observe_checks(df: DataFrame, table_name: str, checks: list[Check]) -> list[tuple]:
    """Evaluate ``checks`` on ``df`` and return report rows.

    All plain checks share one aggregation (one scan); each uniqueness check
    is one grouped count. These jobs are independent and are submitted
    together.
    """
    plain = [c for c in checks if c.duplicates_of is None]
    tasks = {}
    if plain:
        tasks["plain"] = lambda: df.agg(*[c.observed.cast("bigint").alias(f"c{i}") for i, c in enumerate(plain)]).first()
    for i, c in enumerate(checks):
        if c.duplicates_of is not None:
            tasks[f"u{i}"] = lambda col=c.duplicates_of: surplus_duplicates(df, col)
    results = run_together(tasks)
    rows = []
    p = 0
    for i, c in enumerate(checks):
        if c.duplicates_of is None:
            observed = results["plain"][p] or 0
            p += 1
        else:
            observed = results[f"u{i}"]
        rows.append((table_name, c.check_name, c.column_name, int(observed), int(observed) == 0))
    return rows


def write_metrics(checks: list[Check]) -> dict[str, Column]:
    """The plain checks of a suite as named aggregates that a write can
    observe in the same pass (see ``Lake.replace``)."""
    return {f"check{i}": c.observed.cast("bigint") for i, c in enumerate(checks) if c.duplicates_of is None}


def checks_after_write(written, table_name: str, checks: list[Check]) -> list[tuple]:
    """Report rows of a suite whose plain checks were observed while writing
    ``written`` (a ``Written``); only uniqueness checks read the written table
    again, one grouped count each, submitted together."""
    uniques = {
        f"check{i}": (lambda col=c.duplicates_of: surplus_duplicates(written.table, col))
        for i, c in enumerate(checks)
        if c.duplicates_of is not None
    }
    values = {**written.metrics, **run_together(uniques)}
    rows = []
    for i, c in enumerate(checks):
        observed = int(values[f"check{i}"] or 0)
        rows.append((table_name, c.check_name, c.column_name, observed, observed == 0))
    return rows


def evaluate_tables(suites: dict[str, tuple[DataFrame, list[Check]]]) -> DataFrame:
    """Evaluate several tables' checks as concurrent jobs; one report."""
    tasks = {name: (lambda n=name, d=df, c=checks: observe_checks(d, n, c)) for name, (df, checks) in suites.items()}
    results = run_together(tasks)
    spark = next(iter(suites.values()))[0].sparkSession
    return spark.createDataFrame([row for name in suites for row in results[name]], REPORT_SCHEMA)


def evaluate(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df`` now; one report row per check.

    The report has one row per check, so it is built on the driver from the
    counts; the data itself never leaves the executors.
    """
    return df.sparkSession.createDataFrame(observe_checks(df, table_name, checks), REPORT_SCHEMA)


# -- declared suites of the staging tables and the checked marts -------------


def staging_suites() -> dict[str, list[Check]]:
    """Declared and inherited column checks of each staging table."""
    return {
        "customers": [
            *[not_null(c) for c in ("customer_id", "email", "created_at", "updated_at")],
            unique("customer_id"),
            min_value("age", 0),
        ],
        "products": [
            *[not_null(c) for c in ("product_id", "name", "category", "sku", "created_at", "updated_at")],
            unique("product_id"),
            unique("sku"),
        ],
        "product_variants": [
            *[
                not_null(c)
                for c in (
                    "variant_id",
                    "product_id",
                    "variant_sku",
                    "manufacturing_price",
                    "selling_price",
                    "stock_quantity",
                    "is_active",
                    "created_at",
                    "updated_at",
                )
            ],
            unique("variant_id"),
            unique("variant_sku"),
            positive("product_id"),
        ],
        "orders": [
            *[not_null(c) for c in ("order_id", "customer_id", "order_date", "status", "total_amount")],
            unique("order_id"),
            positive("customer_id"),
            accepted_values("status", ACCEPTED_STATUSES),
            min_value("total_amount", 0),
        ],
        "order_items": [
            *[
                not_null(c)
                for c in ("order_item_id", "order_id", "variant_id", "quantity", "unit_price", "total_price", "created_at")
            ],
            unique("order_item_id"),
            positive("order_id"),
            positive("variant_id"),
            min_value("quantity", 1),
            min_value("unit_price", 0),
            min_value("total_price", 0),
        ],
    }


def mart_suites() -> dict[str, list[Check]]:
    """Declared checks of the three checked marts."""
    return {
        "sales_daily": [
            *[not_null(c) for c in ("sale_date", "orders_count", "items_count", "revenue")],
            Check("non_negative_revenue", "revenue", F.count_if(F.col("revenue") < 0)),
        ],
        "product_performance": [
            *[
                not_null(c)
                for c in ("product_id", "product_name", "category", "items_sold", "gross_revenue", "avg_item_price")
            ],
            Check(
                "non_negative_price",
                "avg_item_price",
                F.count_if((F.col("avg_item_price") < 0) | (F.col("gross_revenue") < 0)),
            ),
        ],
        "variant_profitability": [
            *[
                not_null(c)
                for c in (
                    "variant_id",
                    "variant_sku",
                    "product_id",
                    "items_sold",
                    "revenue",
                    "cost",
                    "profit",
                    "margin_pct",
                )
            ],
            unique("variant_id"),
        ],
    }


# Marts built from each staging table: a failed check on the table blocks them.
MARTS_OF_STAGING_TABLE = {
    "customers": ["customers_by_age", "customers_by_country"],
    "products": ["product_performance", "variant_profitability"],
    "product_variants": ["product_performance", "variant_profitability"],
    "orders": ["product_performance", "sales_daily", "variant_profitability"],
    "order_items": ["product_performance", "sales_daily", "variant_profitability"],
}


def variant_size_violations(raw_variants: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Raw variants paired with their product, flagged by the size rule.

    Orphan variants are not paired and so never counted.
    """
    products = raw_products.select(F.col("id").alias("product_id"), "category")
    return raw_variants.select("product_id", "size").join(products, "product_id").select(
        "category", size_is_invalid("category", "size").alias("invalid")
    )


def check_variant_sizes(raw_variants: DataFrame, raw_products: DataFrame) -> DataFrame:
    """One row: the number of raw variants whose size breaks their category's
    rule. This is the gate of the two product marts."""
    pairs = variant_size_violations(raw_variants, raw_products)
    return pairs.agg(F.count_if("invalid").cast("bigint").alias("invalid_count")).select(
        "invalid_count", (F.col("invalid_count") == 0).alias("passed")
    )


def invalid_sizes_by_category(raw_variants: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Invalid variants per category value (exact, NULL included), 0 included."""
    pairs = variant_size_violations(raw_variants, raw_products)
    return (
        pairs.groupBy("category")
        .agg(F.count_if("invalid").cast("bigint").alias("invalid"))
        .orderBy(F.asc_nulls_last("category"))
    )


def staging_report(staged, raw_variants: DataFrame, raw_products: DataFrame) -> DataFrame:
    """All 49 declared and inherited staging checks, one report row each.

    ``staged`` maps staging table names to DataFrames. The variant size rule
    reads raw variants and is reported on ``product_variants.size``. The
    tables' checks run as concurrent jobs.
    """
    suites = staging_suites()
    tasks = {name: (lambda n=name, d=df: observe_checks(d, n, suites[n])) for name, df in staged.items()}
    tasks["_sizes"] = lambda: check_variant_sizes(raw_variants, raw_products).first()["invalid_count"]
    results = run_together(tasks)
    rows = [row for name in staged for row in results[name]]
    invalid = int(results["_sizes"] or 0)
    rows.append(("product_variants", "variant_sizes", "size", invalid, invalid == 0))
    spark = raw_variants.sparkSession
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def mart_report(marts: dict[str, DataFrame]) -> DataFrame:
    """The 21 declared checks of the checked marts present in ``marts``."""
    suites = mart_suites()
    tasks = {name: (lambda n=name, d=df: observe_checks(d, n, suites[n])) for name, df in marts.items() if name in suites}
    results = run_together(tasks)
    rows = [row for name in tasks for row in results[name]]
    spark = next(iter(marts.values())).sparkSession
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def quality_gate(report: DataFrame) -> DataFrame:
    """Failed checks of a staging report with the marts each one blocks."""
    mapping = F.create_map(
        *[x for table, marts in MARTS_OF_STAGING_TABLE.items() for x in (F.lit(table), F.array(*map(F.lit, sorted(marts))))]
    )
    return report.filter(~F.col("passed")).select(
        "table_name",
        "check_name",
        "column_name",
        "observed",
        F.coalesce(mapping[F.col("table_name")], F.array().cast("array<string>")).alias("blocked_marts"),
    )


def enforce_gate(failed: DataFrame) -> None:
    """Raise ``QualityGateError`` when ``failed`` (from ``quality_gate``) has rows.

    There are at most as many rows as declared checks, and all are named.
    """
    rows = failed.collect()
    if rows:
        detail = "; ".join(f"{r.table_name}.{r.column_name} {r.check_name}={r.observed}" for r in rows)
        raise QualityGateError(f"quality gate failed: {detail}")


# -- checks over the source tables ---------------------------------------------

SOURCE_UNIQUE_COLUMNS = {
    "customers": ["id", "email"],
    "products": ["id", "sku"],
    "product_variants": ["id", "variant_sku"],
    "shop_orders": ["id"],
    "order_items": ["id"],
}
SOURCE_POSITIVE_COLUMNS = {
    "product_variants": ["product_id"],
    "shop_orders": ["customer_id"],
    "order_items": ["order_id", "variant_id"],
}
# Inclusive minimum of each numeric source column.
SOURCE_MINIMUMS = {
    "customers": {"age": 0.0},
    "shop_orders": {"total_amount": 0.0},
    "order_items": {"quantity": 1.0, "unit_price": 0.0, "total_price": 0.0},
    "product_variants": {"manufacturing_price": 0.0, "selling_price": 0.0, "stock_quantity": 0.0},
}
# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("product_variants", "product_id", "products", "id"),
    ("shop_orders", "customer_id", "customers", "id"),
    ("order_items", "order_id", "shop_orders", "id"),
    ("order_items", "variant_id", "product_variants", "id"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    """Stack report parts with the same columns."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _plain(report: DataFrame) -> DataFrame:
    return report.select("table_name", "column_name", "observed", "passed")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every given table."""
    suites = {name: (df, [not_null(c) for c in df.columns]) for name, df in tables.items()}
    return _plain(evaluate_tables(suites))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Surplus duplicates in the columns the source declares unique."""
    suites = {t: (tables[t], [unique(c) for c in cols]) for t, cols in SOURCE_UNIQUE_COLUMNS.items()}
    return _plain(evaluate_tables(suites))


def check_positive(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-positive values in reference columns (NULLs not counted)."""
    suites = {t: (tables[t], [positive(c) for c in cols]) for t, cols in SOURCE_POSITIVE_COLUMNS.items()}
    return _plain(evaluate_tables(suites))


def check_range(tables: dict[str, DataFrame]) -> DataFrame:
    """Values below each numeric column's inclusive minimum (NULLs not counted)."""
    suites = {t: (tables[t], [min_value(c, b) for c, b in bounds.items()]) for t, bounds in SOURCE_MINIMUMS.items()}
    report = evaluate_tables(suites)
    bound_of = F.create_map(
        *[x for t, bounds in SOURCE_MINIMUMS.items() for c, b in bounds.items() for x in (F.lit(f"{t}.{c}"), F.lit(float(b)))]
    )
    return report.select(
        "table_name",
        "column_name",
        bound_of[F.concat_ws(".", "table_name", "column_name")].cast("double").alias("min_value"),
        "observed",
        "passed",
    )


def check_accepted_values(orders: DataFrame) -> DataFrame:
    """Each non-NULL status outside the accepted list, with its row count."""
    return (
        orders.filter(F.col("status").isNotNull() & ~F.col("status").isin(*ACCEPTED_STATUSES))
        .groupBy("status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .orderBy(F.desc("row_count"), "status")
    )


# A whole value: local part, one '@', a domain with a '.' that has a character
# on each side; no '@' and no white space (incl. U+00A0) anywhere.
EMAIL_PATTERN = r"\A[^@\s\u00a0]+@[^@\s\u00a0]+\.[^@\s\u00a0]+\z"


def refund_report(orders: DataFrame) -> DataFrame:
    """Orders whose status is a value outside the accepted list, such as 'refunded',
    with their totals as stored. A missing status is no value."""
    return orders.filter(F.col("status").isNotNull() & ~F.col("status").isin(*ACCEPTED_STATUSES)).select(
        F.col("id").alias("order_id"), "customer_id", "order_date", "status", "total_amount"
    )


REFUND_REPORT_SQL = """
SELECT id AS order_id, customer_id, order_date, status, total_amount FROM shop_orders
WHERE status NOT IN ('pending', 'paid', 'cancelled', 'shipped')
"""


def check_email_format(customers: DataFrame) -> DataFrame:
    """Malformed non-NULL emails, and the NULL emails counted apart."""
    email = F.col("email")
    return customers.agg(
        F.count_if(email.isNotNull() & ~email.rlike(EMAIL_PATTERN)).cast("bigint").alias("observed"),
        F.count_if(email.isNull()).cast("bigint").alias("null_emails"),
    ).withColumn("passed", F.col("observed") == 0)


def check_primary_keys(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Per table: NULL ids and surplus duplicate ids."""
    def one(name: str, df: DataFrame):
        return lambda: observe_checks(df, name, [not_null(key), unique(key)])

    results = run_together({name: one(name, df) for name, df in tables.items()})
    rows = []
    for name in tables:
        nulls, dups = results[name][0][3], results[name][1][3]
        rows.append((name, nulls, dups, nulls == 0 and dups == 0))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, null_count bigint, duplicate_count bigint, passed boolean")


def orphan_count(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row: child rows whose non-NULL reference matches no parent key.

    The child side is first counted per key value, so a key that holds a large
    share of the child rows reaches the anti join as a single row.
    """
    per_key = child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(pk).alias("_key")).filter(F.col("_key").isNotNull())
    return per_key.join(keys, "_key", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans"))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan child rows for the four source relationships."""
    parts = []
    for child, fk, parent, pk in FOREIGN_KEYS:
        parts.append(
            orphan_count(tables[child], fk, tables[parent], pk).select(
                F.lit(child).alias("child_table"),
                F.lit(fk).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphans",
                (F.col("orphans") == 0).alias("passed"),
            )
        )
    return _union(parts)


def semi_join_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys`` (a one-column DataFrame).

    Adaptive execution picks the join from the measured size of the keys.
    """
    return df.join(keys, key, "left_semi")


def flag_keys(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df.key`` is in the one-column ``keys``."""
    marked = keys.select(F.col(keys.columns[0]).alias(key)).withColumn(flag, F.lit(True))
    return df.join(marked, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def orphan_lines_report(order_items: DataFrame, orders: DataFrame, variants: DataFrame) -> DataFrame:
    """Stored order lines (repeats included) whose order or variant does not exist.

    The unknown keys are found on the distinct key values first (small when
    orphans are rare), then the lines are flagged against them.
    """
    def unknown(col: str, parent: DataFrame) -> DataFrame:
        used = order_items.select(col).filter(F.col(col).isNotNull()).distinct()
        return used.join(parent.select(F.col("id").alias(col)), col, "left_anti")

    flagged = flag_keys(order_items, unknown("order_id", orders), "order_id", "unknown_order")
    flagged = flag_keys(flagged, unknown("variant_id", variants), "variant_id", "unknown_variant")
    return flagged.filter(F.col("unknown_order") | F.col("unknown_variant")).select(
        "id", "order_id", "variant_id", "unknown_order", "unknown_variant"
    )


ORPHAN_LINES_REPORT_SQL = """
SELECT i.id, i.order_id, i.variant_id,
       i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = i.order_id) AS unknown_order,
       i.variant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_variants v WHERE v.id = i.variant_id) AS unknown_variant
FROM order_items i
WHERE (i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = i.order_id))
   OR (i.variant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_variants v WHERE v.id = i.variant_id))
"""


def duplicate_line_report(order_items: DataFrame) -> DataFrame:
    """Line ids stored more than once, and whether all their copies are equal.

    Only the id column is shuffled to find repeated ids; the full rows of
    those few ids are then grouped twice: identical copies collapse first
    (NULLs group together), then the distinct versions are counted per id.
    """
    repeated = (
        order_items.select("id").filter(F.col("id").isNotNull()).groupBy("id").count().filter(F.col("count") > 1)
    ).select("id")
    rows = semi_join_keys(order_items, repeated, "id")
    versions = rows.groupBy(*order_items.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("id")
        .agg(F.sum("_copies").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("_versions"))
        .select("id", "copies", (F.col("_versions") == 1).alias("identical"))
    )


def check_sales_non_negative(sales_daily: DataFrame) -> DataFrame:
    """One row: days of a daily sales mart with negative revenue."""
    return sales_daily.agg(F.count_if(F.col("revenue") < 0).cast("bigint").alias("observed")).withColumn(
        "passed", F.col("observed") == 0
    )


def check_product_non_negative(product_performance: DataFrame) -> DataFrame:
    """One row: products with a negative average item price or revenue."""
    return product_performance.agg(
        F.count_if((F.col("avg_item_price") < 0) | (F.col("gross_revenue") < 0)).cast("bigint").alias("observed")
    ).withColumn("passed", F.col("observed") == 0)


def check_totals_match_items(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose header total differs from the sum of their stored lines.

    Lines are summed per order before the join; an order without lines (or
    with only NULL line totals) has an items total of 0. A NULL header total
    never matches.
    """
    sums = order_items.groupBy("order_id").agg(F.sum("total_price").alias("_sum"))
    joined = orders.select(F.col("id").alias("order_id"), "total_amount").join(sums, "order_id", "left")
    items_total = F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(38,2)")
    return joined.select("order_id", "total_amount", items_total.alias("items_total")).filter(
        F.col("total_amount").isNull() | (F.col("total_amount") != F.col("items_total"))
    )


def check_cancelled_zero_total(orders: DataFrame) -> DataFrame:
    """Cancelled orders that still carry a non-zero (or NULL) total."""
    cancelled = F.col("status") == F.lit("cancelled")
    nonzero = F.col("total_amount").isNull() | (F.col("total_amount") != 0)
    return orders.agg(
        F.count_if(cancelled).cast("bigint").alias("cancelled_orders"),
        F.count_if(cancelled & nonzero).cast("bigint").alias("observed"),
    ).withColumn("passed", F.col("observed") == 0)


def load_summary(customers, products, variants, orders, order_items, start, end) -> DataFrame:
    """Row counts of the catalogue and customers, and of one window's orders and lines."""
    window_orders = orders.filter(in_window("order_date", start, end)).select(F.col("id").alias("order_id"))
    items = order_items.join(window_orders, "order_id", "left_semi")
    parts = [
        customers.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("customers").alias("metric"), "row_count"),
        products.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("products").alias("metric"), "row_count"),
        variants.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("variants").alias("metric"), "row_count"),
        window_orders.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("orders").alias("metric"), "row_count"),
        items.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("items").alias("metric"), "row_count"),
    ]
    return _union(parts).select("metric", F.col("row_count").cast("bigint"))


def same_value(observed, expected) -> bool:
    """Whether two scalars are equal by value: 0.00 equals 0, and NULL only None."""
    if observed is None or expected is None:
        return observed is None and expected is None
    try:
        return Decimal(str(observed)) == Decimal(str(expected))
    except InvalidOperation:
        return str(observed) == str(expected)


def check_custom(spark, check_name: str, sql: str, expected) -> DataFrame:
    """Run a user-written scalar query and compare its value with ``expected``.

    The query may read any table or view of the session. Its value is the first
    column of its only row. A query without a row has no value and fails; one with
    several rows is an error, since it does not state which of them to judge.
    """
    rows = spark.sql(sql).take(2)
    if len(rows) > 1:
        raise ValueError(f"custom check {check_name}: the query returned more than one row")
    observed = rows[0][0] if rows else None
    report = (
        check_name,
        None if observed is None else str(observed),
        None if expected is None else str(expected),
        bool(rows) and same_value(observed, expected),
    )
    return spark.createDataFrame([report], "check_name string, observed string, expected string, passed boolean")


# -- reference SQL (DuckDB, source tables under their own names) ---------------------


def _source_columns(table: str) -> list[str]:
    from orderlake import schemas

    return [f.name for f in schemas.SOURCE_SCHEMAS[table].fields]


_CORE_SOURCES = ["customers", "products", "product_variants", "shop_orders", "order_items"]

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS observed, "
    f"COUNT(*) FILTER (WHERE \"{c}\" IS NULL) = 0 AS passed FROM {t}"
    for t in _CORE_SOURCES
    for c in _source_columns(t)
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT({c}) - COUNT(DISTINCT {c}) AS BIGINT) AS observed, "
    f"COUNT({c}) = COUNT(DISTINCT {c}) AS passed FROM {t}"
    for t, cols in SOURCE_UNIQUE_COLUMNS.items()
    for c in cols
)

CHECK_POSITIVE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} <= 0) AS BIGINT) AS observed, "
    f"COUNT(*) FILTER (WHERE {c} <= 0) = 0 AS passed FROM {t}"
    for t, cols in SOURCE_POSITIVE_COLUMNS.items()
    for c in cols
)

CHECK_RANGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({b} AS DOUBLE) AS min_value, "
    f"CAST(COUNT(*) FILTER (WHERE {c} < {b}) AS BIGINT) AS observed, COUNT(*) FILTER (WHERE {c} < {b}) = 0 AS passed FROM {t}"
    for t, bounds in SOURCE_MINIMUMS.items()
    for c, b in bounds.items()
)

CHECK_ACCEPTED_VALUES_SQL = """
SELECT status, CAST(COUNT(*) AS BIGINT) AS row_count FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('pending', 'paid', 'cancelled', 'shipped')
GROUP BY status ORDER BY row_count DESC, status
"""

CHECK_EMAIL_FORMAT_SQL = r"""
SELECT CAST(COUNT(*) FILTER (WHERE email IS NOT NULL
         AND NOT regexp_full_match(email, '[^@\s\x{00A0}\x{000B}]+@[^@\s\x{00A0}\x{000B}]+\.[^@\s\x{00A0}\x{000B}]+')) AS BIGINT) AS observed,
       CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_emails,
       COUNT(*) FILTER (WHERE email IS NOT NULL
         AND NOT regexp_full_match(email, '[^@\s\x{00A0}\x{000B}]+@[^@\s\x{00A0}\x{000B}]+\.[^@\s\x{00A0}\x{000B}]+')) = 0 AS passed
FROM customers
"""

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count, "
    f"CAST(COUNT(id) - COUNT(DISTINCT id) AS BIGINT) AS duplicate_count, "
    f"COUNT(*) FILTER (WHERE id IS NULL) = 0 AND COUNT(id) = COUNT(DISTINCT id) AS passed FROM {t}"
    for t in _CORE_SOURCES
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{fk}' AS child_column, '{parent}' AS parent_table, "
    f"CAST(COUNT(*) AS BIGINT) AS orphans, COUNT(*) = 0 AS passed FROM {child} c "
    f"WHERE c.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})"
    for child, fk, parent, pk in FOREIGN_KEYS
)

DUPLICATE_LINE_REPORT_SQL = """
WITH versions AS (
  SELECT id, order_id, variant_id, quantity, unit_price, total_price, created_at, COUNT(*) AS n
  FROM order_items GROUP BY ALL)
SELECT id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) = 1 AS identical
FROM versions WHERE id IS NOT NULL GROUP BY id HAVING SUM(n) > 1 ORDER BY id
"""

_SIZE_PAIRS_SQL = r"""
SELECT p.category,
       COALESCE(v.size IS NOT NULL AND p.category IS NOT NULL AND
         CASE WHEN p.category = 'shoes' THEN NOT regexp_full_match(v.size, '[0-9]+')
              ELSE v.size NOT IN ('S', 'M', 'L', 'XL') END, FALSE) AS invalid
FROM product_variants v JOIN products p ON p.id = v.product_id
"""

CHECK_VARIANT_SIZES_SQL = f"""
WITH pairs AS ({_SIZE_PAIRS_SQL})
SELECT CAST(COUNT(*) FILTER (WHERE invalid) AS BIGINT) AS invalid_count,
       COUNT(*) FILTER (WHERE invalid) = 0 AS passed
FROM pairs
"""

INVALID_SIZES_BY_CATEGORY_SQL = f"""
WITH pairs AS ({_SIZE_PAIRS_SQL})
SELECT category, CAST(COUNT(*) FILTER (WHERE invalid) AS BIGINT) AS invalid
FROM pairs GROUP BY category ORDER BY category NULLS LAST
"""

LOAD_SUMMARY_SQL = """
WITH w AS (SELECT id FROM shop_orders
           WHERE order_date BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' AND TIMESTAMPTZ '2025-06-30 23:59:59+00')
SELECT 'customers' AS metric, CAST(COUNT(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'variants', COUNT(*) FROM product_variants
UNION ALL SELECT 'orders', COUNT(*) FROM w
UNION ALL SELECT 'items', COUNT(*) FROM order_items WHERE order_id IN (SELECT id FROM w)
"""

CHECK_TOTALS_MATCH_ITEMS_SQL = """
WITH s AS (SELECT order_id, SUM(total_price) AS s FROM order_items GROUP BY order_id)
SELECT o.id AS order_id, o.total_amount, CAST(COALESCE(s.s, 0) AS DECIMAL(38,2)) AS items_total
FROM shop_orders o LEFT JOIN s ON s.order_id = o.id
WHERE o.total_amount IS NULL OR o.total_amount <> COALESCE(s.s, 0)
ORDER BY order_id
"""

CHECK_CANCELLED_ZERO_TOTAL_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled_orders,
       CAST(COUNT(*) FILTER (WHERE status = 'cancelled' AND (total_amount IS NULL OR total_amount <> 0)) AS BIGINT) AS observed,
       COUNT(*) FILTER (WHERE status = 'cancelled' AND (total_amount IS NULL OR total_amount <> 0)) = 0 AS passed
FROM shop_orders
"""


def _staging_report_specs() -> list[tuple[str, str, str, str]]:
    """(table, check, column, offending-row predicate or 'unique') per staging check."""
    specs = [
        *[("customers", "not_null", c, f"{c} IS NULL") for c in ("customer_id", "email", "created_at", "updated_at")],
        ("customers", "unique", "customer_id", "unique"),
        ("customers", "min_value", "age", "age < 0"),
        *[
            ("products", "not_null", c, f"{c} IS NULL")
            for c in ("product_id", "name", "category", "sku", "created_at", "updated_at")
        ],
        ("products", "unique", "product_id", "unique"),
        ("products", "unique", "sku", "unique"),
        *[
            ("product_variants", "not_null", c, f"{c} IS NULL")
            for c in (
                "variant_id", "product_id", "variant_sku", "manufacturing_price", "selling_price",
                "stock_quantity", "is_active", "created_at", "updated_at",
            )
        ],
        ("product_variants", "unique", "variant_id", "unique"),
        ("product_variants", "unique", "variant_sku", "unique"),
        ("product_variants", "positive", "product_id", "product_id <= 0"),
        *[("orders", "not_null", c, f"{c} IS NULL") for c in ("order_id", "customer_id", "order_date", "status", "total_amount")],
        ("orders", "unique", "order_id", "unique"),
        ("orders", "positive", "customer_id", "customer_id <= 0"),
        ("orders", "accepted_values", "status", "status NOT IN ('pending', 'paid', 'cancelled', 'shipped')"),
        ("orders", "min_value", "total_amount", "total_amount < 0"),
        *[
            ("order_items", "not_null", c, f"{c} IS NULL")
            for c in ("order_item_id", "order_id", "variant_id", "quantity", "unit_price", "total_price", "created_at")
        ],
        ("order_items", "unique", "order_item_id", "unique"),
        ("order_items", "positive", "order_id", "order_id <= 0"),
        ("order_items", "positive", "variant_id", "variant_id <= 0"),
        ("order_items", "min_value", "quantity", "quantity < 1"),
        ("order_items", "min_value", "unit_price", "unit_price < 0"),
        ("order_items", "min_value", "total_price", "total_price < 0"),
    ]
    return specs


def _check_select(table_sql: str, table: str, check: str, column: str, predicate: str) -> str:
    observed = (
        f"COUNT({column}) - COUNT(DISTINCT {column})"
        if predicate == "unique"
        else f"COUNT(*) FILTER (WHERE {predicate})"
    )
    return (
        f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name, "
        f"CAST({observed} AS BIGINT) AS observed, ({observed}) = 0 AS passed FROM {table_sql}"
    )


def _staging_report_sql() -> str:
    from orderlake.operators.staging import STAGED_TABLES_SQL

    rows = [_check_select(f"stg_{t}", t, chk, c, p) for t, chk, c, p in _staging_report_specs()]
    rows.append(
        f"SELECT 'product_variants', 'variant_sizes', 'size', CAST(COUNT(*) FILTER (WHERE invalid) AS BIGINT), "
        f"COUNT(*) FILTER (WHERE invalid) = 0 FROM ({_SIZE_PAIRS_SQL})"
    )
    return f"WITH {STAGED_TABLES_SQL}\n" + "\nUNION ALL\n".join(rows)


STAGING_CONTRACT_REPORT_SQL = _staging_report_sql()

_GATE_MARTS_SQL = " ".join(
    f"WHEN '{table}' THEN [{', '.join(repr(m) for m in sorted(ms))}]" for table, ms in MARTS_OF_STAGING_TABLE.items()
)

QUALITY_GATE_SQL = f"""
SELECT table_name, check_name, column_name, observed,
       CASE table_name {_GATE_MARTS_SQL} END AS blocked_marts
FROM ({STAGING_CONTRACT_REPORT_SQL}) WHERE NOT passed
"""
