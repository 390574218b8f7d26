"""Layer builds: raw copies, staging tables and marts, with checks and a gate.

``full_refresh_run`` is the whole batch pipeline. Each finished table is
recorded in a per-run log next to the lake, so a run that stopped half-way
can be resumed with the same ``run_id``: tables already written by that run
are kept, the rest are built. Every table is written with ``Lake.replace``,
which commits atomically, so a stop never leaves a half-written table behind
and a rerun never duplicates rows.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.quality import STAGING_CONTRACT_REPORT_SQL
from orderlake.operators.staging import STAGED_TABLES_SQL
from orderlake.functions.columns import outside_window
from orderlake.operators import datagen, maintenance, marts, quality
from orderlake.operators.staging import Staged
from orderlake.concurrency import run_together
from orderlake.plans.context import RELOAD_WINDOW, JobContext, order_buckets
from orderlake.sources.lake import Lake
from orderlake.sources.months import month_of

RAW_TABLES = list(schemas.RAW_TABLE_OF_SOURCE.values())
MART_TABLES = ["sales_daily", "product_performance", "variant_profitability", "customers_by_age", "customers_by_country"]
GATED_MARTS = ("product_performance", "variant_profitability")


def new_run_id() -> str:
    """A run id that sorts by start time."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


class RunLog:
    """Tables finished by one run, so that a resumed run skips them."""

    def __init__(self, lake: Lake, run_id: str | None):
        self.lake = lake
        self.run_id = run_id
        self.done = {}
        if run_id:
            for row in lake.logged_steps(run_id):
                self.done[(row["layer"], row["table_name"])] = row

    def get(self, layer: str, name: str) -> dict | None:
        """The logged row of a finished table, if any."""
        return self.done.get((layer, name))

    def record(self, layer: str, name: str, state: str, row_count, failed_checks=None, version: str = "") -> dict:
        """Log a finished table with the version written, and return its row."""
        row = {"layer": layer, "table_name": name, "state": state, "row_count": row_count, "failed_checks": failed_checks}
        row["version"] = version
        if self.run_id:
            self.lake.log_step(self.run_id, row)
        self.done[(layer, name)] = row
        return row

    def read(self, layer: str, name: str) -> DataFrame:
        """A table as this run wrote it, whatever other runs have written since."""
        return self.lake.read_version(layer, name, self.done[(layer, name)]["version"])


def _rows(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small report (one row per table) built from counts already known."""
    return spark.createDataFrame(rows, ddl)


def ingest_table(ctx: JobContext, source_name: str) -> DataFrame:
    """Full-refresh copy of one source table into the raw layer."""
    raw_name = schemas.RAW_TABLE_OF_SOURCE[source_name]
    return ctx.publish("raw", raw_name, ctx.source.table(source_name)).table


def build_raw_layer(ctx: JobContext, log: RunLog | None = None) -> list[dict]:
    """Copy the five source tables unchanged into raw tables."""
    log = log or RunLog(ctx.lake, None)

    def copy(source_name: str, raw_name: str):
        def run() -> dict:
            written = ctx.publish("raw", raw_name, ctx.source.table(source_name))
            return log.record("raw", raw_name, "built", written.rows, version=written.version)

        return run

    todo = {
        raw_name: copy(source_name, raw_name)
        for source_name, raw_name in schemas.RAW_TABLE_OF_SOURCE.items()
        if log.get("raw", raw_name) is None
    }
    run_together(todo)
    return [log.get("raw", raw_name) for raw_name in RAW_TABLES]


def build_staging_layer(ctx: JobContext, raw: dict[str, DataFrame], log: RunLog | None = None) -> list[dict]:
    """Write the five staging tables and run the staging checks on them.

    Staged order headers and lines are written bucketed by ``order_id`` so
    that the marts built from them join on it without a shuffle. Each table's
    plain checks are evaluated while it is written; uniqueness
    checks and the variant size rule (on raw variants) run as separate jobs,
    all submitted together. Failed checks are reported per table (the size
    rule counts for ``product_variants``) but do not stop this layer. A table
    finished by an earlier attempt of the same run is not written again; its
    checks are evaluated on the stored table.
    """
    log = log or RunLog(ctx.lake, None)
    staged = Staged.from_raw(**raw).items()
    suites = quality.staging_suites()

    def build(name: str, df: DataFrame):
        def run():
            if log.get("stg", name):
                done = log.get("stg", name)
                return done["row_count"], quality.observe_checks(log.read("stg", name), name, suites[name]), done["version"]
            # Order headers and lines are clustered by order_id, the key most
            # marts and checks join them on.
            buckets = ("order_id", order_buckets(ctx.spark)) if name in ("orders", "order_items") else None
            written, rows = ctx.publish_checked("stg", name, df, suites[name], bucket_by=buckets)
            return written.rows, rows, written.version

        return run

    tasks = {name: build(name, df) for name, df in staged.items()}
    tasks["_sizes"] = lambda: quality.check_variant_sizes(raw["product_variants"], raw["products"]).first()[
        "invalid_count"
    ]
    results = run_together(tasks)
    invalid = int(results.pop("_sizes") or 0)
    report_rows = [row for name in staged for row in results[name][1]]
    report_rows.append(("product_variants", "variant_sizes", "size", invalid, invalid == 0))
    report = ctx.spark.createDataFrame(report_rows, quality.REPORT_SCHEMA)
    ctx.publish("checks", f"staging_report_{log.run_id}" if log.run_id else "staging_report", report)
    failed: dict[str, int] = {}
    for table, _, _, _, passed in report_rows:
        failed[table] = failed.get(table, 0) + (0 if passed else 1)
    out = []
    for name in staged:
        rows, _, version = results[name]
        row = log.get("stg", name) or log.record("stg", name, "built", rows, failed.get(name, 0), version)
        out.append({**row, "failed_checks": failed.get(name, 0)})
    return out


def build_mart_layer(
    ctx: JobContext,
    staged: Staged,
    raw_variants: DataFrame,
    raw_products: DataFrame,
    log: RunLog | None = None,
    blocked: frozenset = frozenset(),
) -> list[dict]:
    """Build the marts; the variant size check gates the two product marts.

    Marts named in ``blocked`` (by a failed quality gate) are skipped too. A
    skipped mart is not written. Mart checks run on every written mart and
    are reported, but skip nothing. Independent marts are built together;
    the product mart is then rolled up from the written variant mart, so the
    order lines are read once for both.
    """
    log = log or RunLog(ctx.lake, None)
    invalid = quality.check_variant_sizes(raw_variants, raw_products).first()["invalid_count"]
    builders = {
        "sales_daily": lambda: marts.sales_daily(staged.orders, staged.order_items),
        "product_performance": lambda: (
            marts.product_performance_from_variants(log.read("mart", "variant_profitability"), staged.products)
            if (log.get("mart", "variant_profitability") or {}).get("state") == "built"
            else marts.product_performance(staged.orders, staged.order_items, staged.product_variants, staged.products)
        ),
        "variant_profitability": lambda: marts.variant_profitability(
            staged.orders, staged.order_items, staged.product_variants, staged.products
        ),
        "customers_by_age": lambda: marts.customers_by_age(staged.customers),
        "customers_by_country": lambda: marts.customers_by_country(staged.customers),
    }
    suites = quality.mart_suites()

    def build(name: str):
        def run() -> dict:
            if name in blocked or (name in GATED_MARTS and invalid > 0):
                return log.record("mart", name, "skipped", None, None)
            written, rows = ctx.publish_checked("mart", name, builders[name](), suites.get(name, []), run_id=log.run_id)
            failed = sum(1 for row in rows if not row[4])
            return log.record("mart", name, "built", written.rows, failed, written.version)

        return run

    first = [name for name in MART_TABLES if name != "product_performance"]
    run_together({name: build(name) for name in first if log.get("mart", name) is None})
    if log.get("mart", "product_performance") is None:
        build("product_performance")()
    return [log.get("mart", name) for name in MART_TABLES]


def gated_run(ctx: JobContext, raw: dict[str, DataFrame]) -> tuple[DataFrame, list[dict]]:
    """Write and check the staging tables, then build only the marts that no
    failed staging check blocks.

    Returns the failed checks (with the marts each one blocks) and the mart
    rows. Checked staging tables stay written and unrelated marts still build;
    turning the failures into a failed job is left to ``quality.enforce_gate``.
    """
    build_staging_layer(ctx, raw)
    failed = quality.quality_gate(ctx.lake.read("checks", "staging_report")).cache()
    blocked = frozenset(m for r in failed.select("blocked_marts").collect() for m in r["blocked_marts"])
    staged = Staged(**{name: ctx.lake.read("stg", name) for name in RAW_TABLES})
    mart_rows = build_mart_layer(ctx, staged, raw["product_variants"], raw["products"], blocked=blocked)
    return failed, mart_rows


def build_all_layers(ctx: JobContext, log: RunLog) -> list[tuple]:
    """Raw, staging and mart layers from the context's source tables; one row
    (layer, table_name, state, row_count) for each of the 15 tables."""
    raw_rows = build_raw_layer(ctx, log)
    raw = {name: log.read("raw", name) for name in RAW_TABLES}
    stg_rows = build_staging_layer(ctx, raw, log)
    staged = Staged(**{name: log.read("stg", name) for name in RAW_TABLES})
    mart_rows = build_mart_layer(ctx, staged, raw["product_variants"], raw["products"], log)
    return [
        (layer, r["table_name"], r["state"], r["row_count"])
        for layer, part in (("raw", raw_rows), ("stg", stg_rows), ("mart", mart_rows))
        for r in part
    ]


def full_refresh_run(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Raw, staging and mart layers in one run; resumable with ``run_id``.

    Returns one row per table of the run (15 rows): layer, table_name, state
    ('built' or 'skipped') and row_count (NULL when skipped).
    """
    ctx = JobContext(spark, source_dir)
    rows = build_all_layers(ctx, RunLog(ctx.lake, run_id or new_run_id()))
    return _rows(spark, rows, "layer string, table_name string, state string, row_count bigint")


def reload_months(
    ctx: JobContext, start, end, batch: tuple[DataFrame, DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Reload a window of orders from a batch of orders and lines, by default the
    re-delivered one; returns orders and lines.

    Only the months that the window touches are read and written, but for the largest
    ids in use. Both tables are made from one written map of ids, so they always agree,
    and the totals of the window are those of its new lines.
    """
    s = ctx.source
    orders, lines = ctx.months(start, end)
    next_orders, next_lines, id_map = maintenance.reload_window(
        orders.rows, lines.rows, *(batch or (s.reload_orders, s.reload_items)), start, end, in_use=(s.orders, s.order_items)
    )
    ctx.publish("source", "reload_id_map", id_map)
    written = orders.replace(next_orders, month_of("order_date"))
    # Lines of deleted orders are gone, so the orders left tell the month of every line.
    return written, lines.replace_lines(next_lines, next_orders)


def refresh_tables(ctx: JobContext, start, end) -> dict[str, DataFrame]:
    """Apply the three upsert feeds and reload the order window from the
    re-delivered batch, totals included; returns the five tables.

    Every step writes its table before the next one reads it, which cuts the
    lineage and makes each step restartable on its own. New ids are above all
    ids in use, also those of rows that point nowhere.
    """
    s = ctx.source

    def merge(name: str, upsert, references: DataFrame):
        table, feed = getattr(s, name), getattr(s, {"product_variants": "variant_updates"}.get(name, f"{name[:-1]}_updates"))
        return lambda: ctx.publish("source", name, upsert(table, feed, references)).table

    tables = run_together(
        {
            "customers": merge("customers", maintenance.upsert_customers, s.orders.select("customer_id")),
            "products": merge("products", maintenance.upsert_products, s.product_variants.select("product_id")),
            "product_variants": merge("product_variants", maintenance.upsert_variants, s.order_items.select("variant_id")),
        }
    )
    orders, items = reload_months(ctx, start, end)
    return {**tables, "orders": orders, "order_items": items}


def refresh_source_data(spark: SparkSession, source_dir: str, start=RELOAD_WINDOW[0], end=RELOAD_WINDOW[1]) -> DataFrame:
    """Bring the shop up to date from its feeds and the batch, and count the result."""
    ctx = JobContext(spark, source_dir)
    t = refresh_tables(ctx, start, end)
    summary = quality.load_summary(
        t["customers"], t["products"], t["product_variants"], t["orders"], t["order_items"], start, end
    )
    return ctx.publish("reports", "load_summary", summary).table


def window_counts(t: dict[str, DataFrame], start, end, value: str) -> DataFrame:
    """``load_summary`` of a window, the rows outside it and the invalid sizes, as ``value``."""
    counts = {
        "other_orders": t["orders"].filter(outside_window("order_date", start, end)),
        "other_items": maintenance.delete_window_items(t["order_items"], t["orders"], start, end),
        "invalid_sizes": quality.variant_size_violations(t["product_variants"], t["products"]).filter("invalid"),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(m).alias("metric"), "row_count") for m, df in counts.items()]
    summary = quality.load_summary(t["customers"], t["products"], t["product_variants"], t["orders"], t["order_items"], start, end)
    return reduce(DataFrame.unionByName, parts, summary).withColumnRenamed("row_count", value)


def generate_window(
    ctx: JobContext, start, end, customers: int | None, products: int | None, orders: int | None, seed: int, created_at
) -> DataFrame:
    """Fill a window of the shop with generated data and count rows before and after.

    Generated customers, products and variants have emails and skus of their own, which
    depend on the seed only, so a rerun overwrites them; it also replaces the window's
    orders with their lines. All other rows stay as they are.
    """
    s = ctx.source
    before = window_counts(ctx.raw, start, end, "before_count")
    before = ctx.publish("reports", "window_before", before).table
    customers, products, orders = (
        table.count() if n is None else n for n, table in ((customers, s.customers), (products, s.products), (orders, s.orders))
    )

    def feed(rows: DataFrame, key: str, value: Column) -> DataFrame:
        return rows.withColumn(key, value).withColumnRenamed("id", "feed_seq")

    people = feed(datagen.gen_customers(ctx.spark, customers, seed, created_at), "email", F.format_string(f"generated-{seed}-%d@example.com", "id"))
    goods = feed(datagen.gen_products(ctx.spark, products, seed, created_at), "sku", F.format_string(f"GENERATED-{seed}-%d", "id"))
    after = run_together(
        {
            "customers": lambda: ctx.publish(
                "source", "customers", maintenance.upsert_customers(s.customers, people, s.orders.select("customer_id"))
            ).table,
            "products": lambda: ctx.publish(
                "source", "products", maintenance.upsert_products(s.products, goods, s.product_variants.select("product_id"))
            ).table,
        }
    )
    variants = datagen.gen_variants(after["products"], seed, created_at)
    variants = feed(variants, "variant_sku", F.format_string(f"GENERATED-{seed}-%d", "id"))
    merged = maintenance.upsert_variants(s.product_variants, variants, s.order_items.select("variant_id"))
    after["product_variants"] = ctx.publish("source", "product_variants", merged).table

    made = ctx.publish("work", "generated_orders", datagen.gen_orders(after["customers"], orders, start, end, seed, created_at)).table
    lines = datagen.gen_order_items(made, after["product_variants"], 5, seed, created_at)
    lines = ctx.publish("work", "generated_lines", lines).table.withColumnsRenamed({"id": "batch_item_id", "order_id": "batch_order_id"})
    batch = made.withColumnRenamed("id", "batch_order_id"), lines.drop("total_price")
    after["orders"], after["order_items"] = reload_months(ctx, start, end, batch)
    return before.join(window_counts(after, start, end, "after_count"), "metric")


# What can have happened to an id since the raw layer was last written.
CHANGES = ("added", "deleted", "changed", "unchanged")


def changed_ids(raw: DataFrame, source: DataFrame) -> DataFrame:
    """One row: how many ids saw each of ``CHANGES``, and whether the tables ``differ``.

    All columns are compared, whatever the time of the last update says. Copies of a row
    count as one id, but a different number of copies makes the tables differ.
    """
    sides = [table.select("id", F.struct(*source.columns).alias(side)) for side, table in (("old", raw), ("new", source))]
    ids = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("id").agg(
        *[f(side).alias(f"{name}{side}") for side in ("old", "new") for name, f in (("", F.max), ("n_", F.count))]
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "deleted")
    change = change.when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("changed")
    return ids.select(change.alias("change"), (F.col("n_old") != F.col("n_new")).alias("copies")).agg(
        *[F.count_if(F.col("change") == c).alias(c) for c in CHANGES],
        F.coalesce(F.bool_or((F.col("change") != "unchanged") | F.col("copies")), F.lit(False)).alias("differ"),
    )


def sync_raw_layer(ctx: JobContext) -> DataFrame:
    """Make every raw table equal to its source table and count the ids by what happened to them.

    A raw table that is missing counts as empty; one that is equal already is not written.
    """

    def sync(source_name: str, raw_name: str):
        def run() -> list[tuple]:
            source, missing = ctx.source.table(source_name), not ctx.lake.exists("raw", raw_name)
            found = changed_ids(source.limit(0) if missing else ctx.lake.read("raw", raw_name), source).first()
            if missing or found["differ"]:
                ctx.publish("raw", raw_name, source)
            return [(raw_name, change, found[change]) for change in CHANGES]

        return run

    synced = run_together({raw: sync(source, raw) for source, raw in schemas.RAW_TABLE_OF_SOURCE.items()})
    return ctx.spark.createDataFrame([row for rows in synced.values() for row in rows], "table_name string, change string, row_count bigint")


# The marts whose figures a rebuild reports, and what names a row of each.
REPORTED_MARTS = {"sales_daily": "sale_date", "customers_by_age": "age_group", "customers_by_country": "country"}


def mart_figures(name: str, mart: DataFrame, value: str) -> DataFrame:
    """A mart as one row per item and measure: mart_name, item, measure and ``value``."""
    item = REPORTED_MARTS[name]
    measures = [c for c in mart.columns if c != item]
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(marts.MONEY).alias(value)) for m in measures])
    return mart.select(F.lit(name).alias("mart_name"), F.col(item).cast("string").alias("item"), F.inline(cells))


def refresh_and_rebuild(
    spark: SparkSession, source_dir: str, start=RELOAD_WINDOW[0], end=RELOAD_WINDOW[1], run_id: str | None = None
) -> DataFrame:
    """Bring the shop up to date, rebuild every layer from it and compare the marts.

    Returns each figure of the three ungated marts before and after, NULL where a
    mart has no such row. The layers are built as in ``full_refresh_run``, with its
    checks and its size gate on the two product marts.
    """
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    before = {
        "sales_daily": marts.sales_daily(st.orders, st.order_items),
        "customers_by_age": marts.customers_by_age(st.customers),
        "customers_by_country": marts.customers_by_country(st.customers),
    }
    # Kept apart from the updated tables, which a context of maintained tables would read instead.
    figures = [
        ctx.publish("reports", f"{name}_before", mart_figures(name, mart, "before_value")).table for name, mart in before.items()
    ]
    refresh_tables(ctx, start, end)
    updated = JobContext(spark, source_dir, maintained=True)
    log = RunLog(ctx.lake, run_id or new_run_id())
    build_all_layers(updated, log)
    figures += [mart_figures(name, log.read("mart", name), "after_value") for name in REPORTED_MARTS]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), figures)
    report = both.groupBy("mart_name", "item", "measure").agg(
        F.max("before_value").alias("before_value"), F.max("after_value").alias("after_value")
    )
    return ctx.publish("reports", "mart_changes", report).table


# -- reference SQL (DuckDB, source tables under their own names) ---------------------

BUILD_RAW_LAYER_SQL = """
SELECT 'customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'product_variants', COUNT(*) FROM product_variants
UNION ALL SELECT 'orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
"""


BUILD_STAGING_LAYER_SQL = f"""
WITH {STAGED_TABLES_SQL},
f AS (SELECT table_name, COUNT(*) FILTER (WHERE NOT passed) AS n FROM ({STAGING_CONTRACT_REPORT_SQL}) GROUP BY table_name),
c AS (SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM stg_customers
      UNION ALL SELECT 'products', COUNT(*) FROM stg_products
      UNION ALL SELECT 'product_variants', COUNT(*) FROM stg_product_variants
      UNION ALL SELECT 'orders', COUNT(*) FROM stg_orders
      UNION ALL SELECT 'order_items', COUNT(*) FROM stg_order_items)
SELECT c.table_name, CAST(c.row_count AS BIGINT) AS row_count, CAST(COALESCE(f.n, 0) AS BIGINT) AS failed_checks
FROM c LEFT JOIN f ON f.table_name = c.table_name
"""

REFRESH_SOURCE_DATA_SQL = """
WITH acc AS (SELECT batch_order_id FROM reload_orders
             WHERE order_date BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' AND TIMESTAMPTZ '2025-06-30 23:59:59+00')
SELECT 'customers' AS metric, CAST((SELECT COUNT(*) FROM customers) + (SELECT COUNT(DISTINCT email) FROM customer_updates u
       WHERE email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.email = u.email)) AS BIGINT) AS row_count
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products) + (SELECT COUNT(DISTINCT sku) FROM product_updates u
       WHERE sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = u.sku))
UNION ALL SELECT 'variants', (SELECT COUNT(*) FROM product_variants) + (SELECT COUNT(DISTINCT variant_sku) FROM variant_updates u
       WHERE variant_sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_variants v WHERE v.variant_sku = u.variant_sku))
UNION ALL SELECT 'orders', (SELECT COUNT(*) FROM acc)
UNION ALL SELECT 'items', (SELECT COUNT(*) FROM reload_items WHERE batch_order_id IN (SELECT batch_order_id FROM acc))
"""
