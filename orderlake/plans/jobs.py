"""Runnable jobs: each takes a Spark session and a source folder, does its work
on Spark, writes what it must write to the lake, and returns its result as a
DataFrame.

Jobs read the source tables with their declared schemas and derive staging
tables on the fly; marts and cleaned tables are written to the lake of that
source folder (see ``orderlake.sources.lake``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators import accounts, admission, baskets, costs, cube, datagen, forecast, kpis, maintenance, marts
from orderlake.operators import quality, reservations, returning, segments, trends
from orderlake.plans import pipeline, views
from orderlake.concurrency import run_together
from orderlake.functions.columns import utc_instant
from orderlake.plans.context import RELOAD_WINDOW, JobContext, mart_order
from orderlake.sources import ingest
from orderlake.sources.months import month_of

# When the feeds are taken to be loaded, for columns that record it.
FEED_LOAD_TIME = "2026-01-06 00:00:00"


# -- staging --------------------------------------------------------------------


def _publish_staging(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Write one staging table built from the source tables and return it."""
    ctx = JobContext(spark, source_dir)
    return ctx.publish("stg", name, ctx.staged.items()[name]).table


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the staged customers."""
    return _publish_staging(spark, source_dir, "customers")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the staged products."""
    return _publish_staging(spark, source_dir, "products")


def stg_product_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the staged variants of known products."""
    return _publish_staging(spark, source_dir, "product_variants")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the staged order headers."""
    return _publish_staging(spark, source_dir, "orders")


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the staged order lines."""
    return _publish_staging(spark, source_dir, "order_items")


# -- marts ------------------------------------------------------------------------


def sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders, lines and paid revenue; written as mart ``sales_daily``."""
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    return ctx.publish_mart("sales_daily", marts.sales_daily(st.orders, st.order_items))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and average price per product; written as a mart."""
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    df = marts.product_performance(st.orders, st.order_items, st.product_variants, st.products)
    return ctx.publish_mart("product_performance", df)


def variant_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost, profit and margin per variant; written as a mart."""
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    df = marts.variant_profitability(st.orders, st.order_items, st.product_variants, st.products)
    return ctx.publish_mart("variant_profitability", df)


def customers_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers per age band; written as a mart."""
    ctx = JobContext(spark, source_dir)
    return ctx.publish_mart("customers_by_age", marts.customers_by_age(ctx.staged.customers))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers per country; written as a mart."""
    ctx = JobContext(spark, source_dir)
    return ctx.publish_mart("customers_by_country", marts.customers_by_country(ctx.staged.customers))


def preview_sales_daily(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` days of the daily sales mart, oldest first."""
    st = JobContext(spark, source_dir).staged
    return marts.sales_daily(st.orders, st.order_items).orderBy(F.asc_nulls_last("sale_date")).limit(n)


# Columns of the marts' common preview; those that a mart lacks are NULL.
PREVIEW_COLUMNS = (
    "mart_name position sale_date orders_count items_count revenue product_id product_name category items_sold gross_revenue "
    "avg_item_price variant_id variant_sku cost profit margin_pct selling_price_below_cost age_group country total_customers"
).split()


def preview_marts(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of each mart in its own order, whatever the checks say."""
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    built = {
        "sales_daily": marts.sales_daily(st.orders, st.order_items),
        "product_performance": _product_performance(ctx),
        "variant_profitability": _variant_profitability(ctx),
        "customers_by_age": marts.customers_by_age(st.customers),
        "customers_by_country": marts.customers_by_country(st.customers),
    }

    def first_rows(name: str) -> DataFrame:
        order = mart_order(name)
        # Only the few rows that are left are numbered in one task.
        position = F.row_number().over(Window.orderBy(*order)).alias("position")
        return built[name].orderBy(*order).limit(n).select(F.lit(name).alias("mart_name"), position, "*")

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(first_rows, built)).select(PREVIEW_COLUMNS)


# -- checks -----------------------------------------------------------------------


def refund_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with a status outside the accepted list, with their totals."""
    return quality.refund_report(JobContext(spark, source_dir).source.orders)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every column of the five source tables."""
    return quality.check_not_null(JobContext(spark, source_dir).source_tables)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus duplicate values in the source columns declared unique."""
    return quality.check_unique(JobContext(spark, source_dir).source_tables)


def check_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-positive values in the source reference columns."""
    return quality.check_positive(JobContext(spark, source_dir).source_tables)


def check_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values below the inclusive minimum of each numeric source column."""
    return quality.check_range(JobContext(spark, source_dir).source_tables)


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order statuses outside the accepted list, with their row counts."""
    return quality.check_accepted_values(JobContext(spark, source_dir).source.orders)


def check_email_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer emails that are not shaped like an address."""
    return quality.check_email_format(JobContext(spark, source_dir).source.customers)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and repeated ids per source table."""
    return quality.check_primary_keys(JobContext(spark, source_dir).source_tables)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan child rows of the four source relationships."""
    return quality.check_foreign_keys(JobContext(spark, source_dir).source_tables)


def duplicate_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order line ids stored more than once and whether the copies are equal."""
    return quality.duplicate_line_report(JobContext(spark, source_dir).source.order_items)


def check_variant_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw variants whose size breaks their category's rule (the product marts' gate)."""
    src = JobContext(spark, source_dir).source
    return quality.check_variant_sizes(src.product_variants, src.products)


def invalid_sizes_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variants breaking the size rule, per category value."""
    src = JobContext(spark, source_dir).source
    return quality.invalid_sizes_by_category(src.product_variants, src.products)


def check_sales_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of the daily sales mart with negative revenue."""
    st = JobContext(spark, source_dir).staged
    return quality.check_sales_non_negative(marts.sales_daily(st.orders, st.order_items))


def check_product_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with negative revenue or a negative average item price."""
    st = JobContext(spark, source_dir).staged
    pp = marts.product_performance(st.orders, st.order_items, st.product_variants, st.products)
    return quality.check_product_non_negative(pp)


def load_summary(spark: SparkSession, source_dir: str, start=RELOAD_WINDOW[0], end=RELOAD_WINDOW[1]) -> DataFrame:
    """Catalogue and customer counts plus a window's orders and lines."""
    s = JobContext(spark, source_dir).source
    return quality.load_summary(
        s.customers, s.products, s.product_variants, s.orders, s.order_items, start, end
    )


def staging_contract_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All staging checks in one report, stored with the lake."""
    ctx = JobContext(spark, source_dir)
    report = quality.staging_report(ctx.staged.items(), ctx.source.product_variants, ctx.source.products)
    return ctx.publish("checks", "staging_report", report).table


def mart_contract_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The checks of the three checked marts, built whether or not gated.

    Each mart is written once, apart from the published ones, and checked as it is
    written. The product mart is rolled up from the variant mart.
    """
    ctx = JobContext(spark, source_dir)
    st, suites = ctx.staged, quality.mart_suites()

    def check(name: str, mart: DataFrame) -> list[tuple]:
        return ctx.publish_checked("work", name, mart, suites[name])[1]

    def check_product_marts() -> list[tuple]:
        found = check("variant_profitability", _variant_profitability(ctx))
        variants = ctx.lake.read("work", "variant_profitability")
        return found + check("product_performance", marts.product_performance_from_variants(variants, st.products))

    rows = run_together(
        {"sales": lambda: check("sales_daily", marts.sales_daily(st.orders, st.order_items)), "products": check_product_marts}
    )
    report = spark.createDataFrame(rows["sales"] + rows["products"], quality.REPORT_SCHEMA)
    return ctx.publish("checks", "mart_report", report).table


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed staging checks and the marts each one blocks.

    Writes and checks the staging tables, builds only the marts no failure
    blocks, and returns the failures; ``quality.enforce_gate`` (or the command
    line runner's exit status) turns them into a failed job.
    """
    ctx = JobContext(spark, source_dir)
    failed, _ = pipeline.gated_run(ctx, ctx.raw)
    return failed


def check_totals_match_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose header total differs from the sum of their lines."""
    s = JobContext(spark, source_dir).source
    return quality.check_totals_match_items(s.orders, s.order_items)


def check_cancelled_zero_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled orders that still carry a non-zero total."""
    return quality.check_cancelled_zero_total(JobContext(spark, source_dir).source.orders)


# -- KPIs -------------------------------------------------------------------------


def _product_performance(ctx: JobContext) -> DataFrame:
    """The product performance mart over the staged tables (not written)."""
    st = ctx.staged
    return marts.product_performance(st.orders, st.order_items, st.product_variants, st.products)


def _variant_profitability(ctx: JobContext) -> DataFrame:
    """The variant profitability mart over the staged tables (not written)."""
    st = ctx.staged
    return marts.variant_profitability(st.orders, st.order_items, st.product_variants, st.products)


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and line revenue per product, highest revenue first."""
    return kpis.revenue_by_product(_product_performance(JobContext(spark, source_dir)))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and product count per category."""
    return kpis.revenue_by_category(_product_performance(JobContext(spark, source_dir)))


def revenue_by_product_variant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and line revenue per sold variant."""
    return kpis.revenue_by_product_variant(_variant_profitability(JobContext(spark, source_dir)))


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header revenue of paid and shipped orders over their number."""
    return kpis.average_order_value(JobContext(spark, source_dir).staged.orders)


def units_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per paid or shipped order, counting orders without lines."""
    s = JobContext(spark, source_dir).source
    return kpis.units_per_order(s.orders, s.order_items)


def top_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten variants with the highest revenue."""
    return kpis.top_skus(_variant_profitability(JobContext(spark, source_dir)), 10)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of buying customers with two or more paid or shipped orders."""
    st = JobContext(spark, source_dir).staged
    return kpis.repeat_purchase_rate(st.customers, st.orders)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and first and last order per staged customer."""
    st = JobContext(spark, source_dir).staged
    return kpis.customer_lifetime_value(st.customers, st.orders)


def profitability_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variant profitability per UTC calendar month of the order."""
    st = JobContext(spark, source_dir).staged
    return kpis.profitability_over_time(st.orders, st.order_items, st.product_variants)


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers, paid and shipped orders and revenue per staged customer country."""
    st = JobContext(spark, source_dir).staged
    return kpis.revenue_by_country(st.customers, st.orders)


def cancel_rate_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, cancelled orders and the cancel rate per UTC order day."""
    return kpis.cancel_rate_by_day(JobContext(spark, source_dir).source.orders)


def stock_value_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active variants, units in stock and stock value at cost per category."""
    st = JobContext(spark, source_dir).staged
    return kpis.stock_value_by_category(st.product_variants, st.products)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, orders and revenue per first-order month cohort and order month."""
    st = JobContext(spark, source_dir).staged
    return kpis.customer_cohorts(st.customers, st.orders)


def orphan_lines_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order or variant does not exist."""
    s = JobContext(spark, source_dir).source
    return quality.orphan_lines_report(s.order_items, s.orders, s.product_variants)


def approx_daily_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid orders and an estimate of distinct buyers per UTC day."""
    return kpis.approx_daily_buyers(JobContext(spark, source_dir).source.orders)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of paid order totals per month."""
    return kpis.approx_order_value_quantiles(JobContext(spark, source_dir).staged.orders)


def late_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC order day with late orders: orders, late orders and the largest delay."""
    return kpis.late_orders_by_day(JobContext(spark, source_dir).source.orders)


def mart_revenue_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Laws the marts must satisfy, with both sides and whether they hold."""
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    return kpis.mart_revenue_consistency(
        _product_performance(ctx),
        _variant_profitability(ctx),
        marts.customers_by_age(st.customers),
        marts.customers_by_country(st.customers),
        st.customers,
    )


# -- analyses ---------------------------------------------------------------------


def cost_sold_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold order lines at the unit cost in force on their order date."""
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    return costs.cost_sold_lines(st.orders, st.order_items, st.product_variants, ctx.source.variant_costs)


def pricing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices charged per variant against its list price and its cost at the time."""
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    return costs.pricing_report(st.orders, st.order_items, st.product_variants, ctx.source.variant_costs)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, with how much more often than by chance."""
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    contents = baskets.order_contents(st.orders, st.order_items, st.product_variants)
    return baskets.bought_together(ctx.publish("work", "order_contents", contents).table)


def restock_forecast(spark: SparkSession, source_dir: str, month_start: str = "2025-12-01 00:00:00") -> DataFrame:
    """Units every active variant is expected to sell in a month, and what its stock lacks."""
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    return forecast.restock_forecast(
        st.orders, st.order_items, st.product_variants, month_start,
        stored=lambda df: ctx.publish("work", "monthly_units", df).table,
    )


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units and revenue by month, country and category, with every subtotal."""
    st = JobContext(spark, source_dir).staged
    return cube.revenue_cube(st.orders, st.order_items, st.customers, st.product_variants, st.products)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers scored by how recently, how often and for how much they bought."""
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    return segments.customer_segments(ctx.publish("work", "buyers", segments.buyers(st.customers, st.orders)).table)


def sales_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per category and day, with the trend of the last four weeks."""
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    days = trends.category_days(st.orders, st.order_items, st.product_variants, st.products)
    return trends.sales_trends(ctx.publish("work", "category_days", days).table)


def predict_buyers(spark: SparkSession, source_dir: str, month_start: str = "2025-12-01 00:00:00") -> DataFrame:
    """How likely every past buyer is to order in a month."""
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    return returning.predict_buyers(
        st.customers, st.orders, month_start, stored=lambda df: ctx.publish("work", "buying_months", df).table
    )


def reserve_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Give the stock out to pending orders, oldest first; write the units of every
    line and return which orders can ship complete."""
    ctx = JobContext(spark, source_dir)
    st = ctx.staged
    waiting = ctx.publish("work", "waiting_lines", reservations.waiting_lines(st.orders, st.order_items)).table
    reserved = ctx.publish("reports", "reserved_lines", reservations.reserve_lines(waiting, st.product_variants)).table
    return reservations.shippable_orders(st.orders, reserved)


# -- table maintenance ------------------------------------------------------------


def load_valid_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rows that fit together as the ``valid`` tables; return the
    quarantine of all others with their reasons."""
    ctx = JobContext(spark, source_dir)
    tables = ctx.source_tables
    accepted, quarantined = {}, []

    def load(name: str):
        def run():
            rejected = ctx.publish("quarantine", f"shop_{name}", admission.rejections(name, tables[name], accepted)).table
            return ctx.publish("valid", name, admission.admitted(name, tables[name], rejected)).table, rejected

        return run

    for names in admission.ORDER_OF_LOADING:
        loaded = run_together({name: load(name) for name in names})
        accepted |= {name: table for name, (table, _) in loaded.items()}
        quarantined += [rejected.select(F.lit(name).alias("table_name"), "row_id", "reasons") for name, (_, rejected) in loaded.items()]
    return reduce(DataFrame.unionByName, quarantined)


def merge_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge accounts of one email, move their orders and report the accounts that go."""
    ctx = JobContext(spark, source_dir)
    s = ctx.source
    merged = ctx.publish("work", "merged_accounts", accounts.merged_accounts(s.customers)).table
    departing = ctx.publish("work", "departing_accounts", accounts.departing_accounts(s.customers, merged)).table
    written = run_together(
        {
            "report": lambda: ctx.publish("reports", "merged_accounts", accounts.merge_report(departing, s.orders)),
            "customers": lambda: ctx.publish("source", "customers", accounts.customers_after(s.customers, merged, departing)),
            "orders": lambda: ctx.publish("source", "orders", accounts.orders_after(s.orders, departing)),
        }
    )
    return written["report"].table


def record_cost_changes(spark: SparkSession, source_dir: str, entered_at: str = FEED_LOAD_TIME) -> DataFrame:
    """Find the cost changes a variant feed brings and add them to the cost history.

    Run before ``upsert_variants``, which overwrites the old costs. New variants
    are entered under the id that it will give them.
    """
    ctx = JobContext(spark, source_dir)
    s = ctx.source
    changes = ctx.publish("reports", "cost_changes", costs.cost_changes(s.variant_updates, s.product_variants)).table
    entries = changes.join(maintenance.new_variant_ids(s.product_variants, s.variant_updates), "variant_sku").select(
        F.struct("feed_seq", F.coalesce("variant_id", "new_id").alias("variant_id")).alias("entry"), "valid_from", "manufacturing_price"
    )
    last = s.variant_costs.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")).first()["id"]
    added = entries.join(datagen.dense_index(entries, "entry"), "entry").select(
        (F.col("idx") + F.lit(last + 1)).alias("id"),
        "entry.variant_id",
        "valid_from",
        "manufacturing_price",
        utc_instant(entered_at).alias("created_at"),
    )
    ctx.append("variant_costs", added)
    return changes


def upsert_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the customer feed by email; write the next customers table and
    quarantine feed rows without an email."""
    ctx = JobContext(spark, source_dir)
    s = ctx.source
    written = run_together(
        {
            "quarantine": lambda: ctx.publish(
                "quarantine", "customer_updates", maintenance.rejected_feed_rows(s.customer_updates, ["email"])
            ),
            "customers": lambda: ctx.publish(
                "source", "customers", maintenance.upsert_customers(s.customers, s.customer_updates)
            ),
        }
    )
    return written["customers"].table


def upsert_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the product feed by sku; write the next products table and
    quarantine feed rows without a sku."""
    ctx = JobContext(spark, source_dir)
    s = ctx.source
    written = run_together(
        {
            "quarantine": lambda: ctx.publish(
                "quarantine", "product_updates", maintenance.rejected_feed_rows(s.product_updates, ["sku"])
            ),
            "products": lambda: ctx.publish("source", "products", maintenance.upsert_products(s.products, s.product_updates)),
        }
    )
    return written["products"].table


def upsert_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the variant feed by variant_sku; write the next variants table."""
    ctx = JobContext(spark, source_dir)
    s = ctx.source
    merged = maintenance.upsert_variants(s.product_variants, s.variant_updates)
    return ctx.publish("source", "product_variants", merged).table


def delete_window_orders(spark: SparkSession, source_dir: str, start=RELOAD_WINDOW[0], end=RELOAD_WINDOW[1]) -> DataFrame:
    """Delete the orders of a window and, in the same job, their lines."""
    ctx = JobContext(spark, source_dir)
    orders, lines = ctx.months(start, end)
    kept_lines = maintenance.delete_window_items(lines.rows, orders.rows, start, end)
    written = run_together(
        {
            "orders": lambda: orders.replace(maintenance.delete_window(orders.rows, start, end), month_of("order_date")),
            "items": lambda: lines.replace_lines(kept_lines, orders.rows),
        }
    )
    return written["orders"]


def delete_window_items(spark: SparkSession, source_dir: str, start=RELOAD_WINDOW[0], end=RELOAD_WINDOW[1]) -> DataFrame:
    """Lines left after the orders of a window were deleted."""
    orders, lines = JobContext(spark, source_dir).months(start, end)
    return lines.replace_lines(maintenance.delete_window_items(lines.rows, orders.rows, start, end), orders.rows)


def reload_window_orders(spark: SparkSession, source_dir: str, start=RELOAD_WINDOW[0], end=RELOAD_WINDOW[1]) -> DataFrame:
    """Orders after reloading a window from the re-delivered batch."""
    return pipeline.reload_months(JobContext(spark, source_dir), start, end)[0]


def reload_window_items(spark: SparkSession, source_dir: str, start=RELOAD_WINDOW[0], end=RELOAD_WINDOW[1]) -> DataFrame:
    """Order lines after reloading a window from the re-delivered batch."""
    return pipeline.reload_months(JobContext(spark, source_dir), start, end)[1]


def backfill_order_totals(spark: SparkSession, source_dir: str, start=RELOAD_WINDOW[0], end=RELOAD_WINDOW[1]) -> DataFrame:
    """Orders with the totals of a window set from their stored lines."""
    orders, lines = JobContext(spark, source_dir).months(start, end)
    return orders.replace(maintenance.backfill_order_totals(orders.rows, lines.rows, start, end), month_of("order_date"))


def cascade_delete_products(spark: SparkSession, source_dir: str, category: str = "bags") -> DataFrame:
    """Delete the products of a discontinued category with their variants,
    refusing products whose variants were sold; returns the per-product report."""
    ctx = JobContext(spark, source_dir)
    s = ctx.source
    report, products, variants = maintenance.cascade_delete(
        s.products, s.product_variants, s.order_items, F.col("category") == F.lit(category)
    )
    written = run_together(
        {
            "report": lambda: ctx.publish("reports", "cascade_delete_products", report),
            "products": lambda: ctx.publish("source", "products", products),
            "variants": lambda: ctx.publish("source", "product_variants", variants),
        }
    )
    return written["report"].table.orderBy("product_id")


def append_reload_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the re-delivered batch to the orders as new rows with new ids. The
    orders that are there already are neither read nor copied, but for their largest id."""
    ctx = JobContext(spark, source_dir)
    s = ctx.source
    return ctx.append("shop_orders", maintenance.batch_as_new_orders(s.orders, s.reload_orders), month_of("order_date"))


def assign_reload_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """A new order id above all existing ones for every re-delivered order."""
    s = JobContext(spark, source_dir).source
    return maintenance.reload_order_ids(s.reload_orders, s.orders)


def derive_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-delivered lines with their derived total price."""
    return maintenance.derive_line_totals(JobContext(spark, source_dir).source.reload_items)


def conform_variant_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variant feed rows shaped to the variants schema; incomplete rows are quarantined."""
    ctx = JobContext(spark, source_dir)
    conformed, quarantine = maintenance.conform_variant_updates(ctx.source.variant_updates, FEED_LOAD_TIME)
    ctx.publish("quarantine", "variant_updates", quarantine)
    return conformed


def orders_in_interval(spark: SparkSession, source_dir: str, start=RELOAD_WINDOW[0], end=RELOAD_WINDOW[1]) -> DataFrame:
    """Orders of a window only (an interval-limited run)."""
    return maintenance.orders_in_interval(JobContext(spark, source_dir).source.orders, start, end)


# -- generators -------------------------------------------------------------------

GENERATED_AT = "2026-01-01 00:00:00"


def gen_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many seeded customers as the shop has, with ids above its largest id."""
    s = JobContext(spark, source_dir).source
    bounds = s.customers.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).first()
    return datagen.gen_customers(spark, bounds["n"], 42, GENERATED_AT, first_id=(bounds["m"] or 0) + 1)


def gen_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many seeded products as the catalogue has, with ids above its largest id."""
    s = JobContext(spark, source_dir).source
    bounds = s.products.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).first()
    return datagen.gen_products(spark, bounds["n"], 42, GENERATED_AT, first_id=(bounds["m"] or 0) + 1)


def gen_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded variants for every product of the catalogue."""
    return datagen.gen_variants(JobContext(spark, source_dir).source.products, 42, GENERATED_AT)


def gen_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many seeded orders as the shop has, inside the reload window."""
    s = JobContext(spark, source_dir).source
    n = s.orders.count()
    return datagen.gen_orders(s.customers, n, *RELOAD_WINDOW, seed=42, created_at=GENERATED_AT)


def gen_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded lines with distinct variants for every order."""
    s = JobContext(spark, source_dir).source
    return datagen.gen_order_items(s.orders, s.product_variants, 5, 42, GENERATED_AT)


def inject_size_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variants with 5% of sizes corrupted to the wrong kind."""
    s = JobContext(spark, source_dir).source
    return datagen.inject_size_faults(s.product_variants, s.products, 5.0, 42)


def generate_shop_window(
    spark: SparkSession,
    source_dir: str,
    start="2025-10-01 00:00:00",
    end="2025-10-31 23:59:59",
    customers: int | None = None,
    products: int | None = None,
    orders: int | None = None,
    seed: int = datagen.DEFAULT_SEED,
) -> DataFrame:
    """Fill a window with generated orders, for generated and existing customers and
    products alike; compare the shop before and after. Numbers that are not given are
    those of the shop."""
    return pipeline.generate_window(
        JobContext(spark, source_dir), start, end, customers, products, orders, seed, GENERATED_AT
    )


# -- layers and runs --------------------------------------------------------------


def ingest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-refresh copy of the source customers into the raw layer."""
    return pipeline.ingest_table(JobContext(spark, source_dir), "customers")


def ingest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-refresh copy of the source products into the raw layer."""
    return pipeline.ingest_table(JobContext(spark, source_dir), "products")


def ingest_product_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-refresh copy of the source variants into the raw layer."""
    return pipeline.ingest_table(JobContext(spark, source_dir), "product_variants")


def ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-refresh copy of the source order headers into raw ``orders``."""
    return pipeline.ingest_table(JobContext(spark, source_dir), "shop_orders")


def ingest_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-refresh copy of the source order lines, after the orders load."""
    ctx = JobContext(spark, source_dir)
    if not ctx.lake.exists("raw", "orders"):
        pipeline.ingest_table(ctx, "shop_orders")
    return pipeline.ingest_table(ctx, "order_items")


def build_raw_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the five source tables into raw tables; one row count per table."""
    rows = pipeline.build_raw_layer(JobContext(spark, source_dir))
    return spark.createDataFrame([(r["table_name"], r["row_count"]) for r in rows], "table_name string, row_count bigint")


def build_staging_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the five staging tables and report each one's failed checks."""
    ctx = JobContext(spark, source_dir)
    rows = pipeline.build_staging_layer(ctx, ctx.raw)
    return spark.createDataFrame(
        [(r["table_name"], r["row_count"], r["failed_checks"]) for r in rows],
        "table_name string, row_count bigint, failed_checks bigint",
    )


def build_mart_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the five marts, skipping the product marts when the size gate fails."""
    ctx = JobContext(spark, source_dir)
    rows = pipeline.build_mart_layer(ctx, ctx.staged, ctx.source.product_variants, ctx.source.products)
    return spark.createDataFrame(
        [(r["table_name"], r["state"], r["row_count"], r["failed_checks"]) for r in rows],
        "mart_name string, state string, row_count bigint, failed_checks bigint",
    )


def sync_raw_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Make the raw tables equal to the source, deletions included; report what changed."""
    return pipeline.sync_raw_layer(JobContext(spark, source_dir))


def full_refresh_run(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Raw, staging and mart layers in one run (15 rows, one per table); the id
    of a stopped run resumes it."""
    return pipeline.full_refresh_run(spark, source_dir, run_id)


def refresh_source_data(spark: SparkSession, source_dir: str, start=RELOAD_WINDOW[0], end=RELOAD_WINDOW[1]) -> DataFrame:
    """Upsert the three feeds, reload the order window and count the result."""
    return pipeline.refresh_source_data(spark, source_dir, start, end)


def refresh_and_rebuild(spark: SparkSession, source_dir: str, start=RELOAD_WINDOW[0], end=RELOAD_WINDOW[1]) -> DataFrame:
    """Bring the shop up to date, rebuild all layers from it and compare the marts."""
    return pipeline.refresh_and_rebuild(spark, source_dir, start, end)


INCREMENTAL_FIRST_LOAD_BEFORE = "2025-07-01 00:00:00"


def incremental_ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep a raw copy of the orders current from rows updated since the last load."""
    ctx = JobContext(spark, source_dir)
    return ingest.incremental_orders(ctx.lake, ctx.source.orders, INCREMENTAL_FIRST_LOAD_BEFORE)


# Example analysis over the layer views: paid revenue and orders per staged country.
ADHOC_EXAMPLE_SQL = """
SELECT c.country, COUNT(*) AS orders, SUM(o.total_amount) AS revenue
FROM stg_orders o JOIN stg_customers c ON c.customer_id = o.customer_id
WHERE o.status IN ('paid', 'shipped')
GROUP BY c.country
ORDER BY revenue DESC NULLS LAST, c.country
"""


def adhoc_query(spark: SparkSession, source_dir: str, sql: str = ADHOC_EXAMPLE_SQL) -> DataFrame:
    """Run user SQL over the raw_*, stg_* and mart_* views of a source folder."""
    views.register_layer_views(JobContext(spark, source_dir))
    return spark.sql(sql)


# Example of a custom check: nobody should have paid for an order that is worth nothing.
PAID_FOR_NOTHING_SQL = "SELECT COUNT(*) FROM stg_orders WHERE status = 'paid' AND total_amount = 0"


def check_custom(spark: SparkSession, source_dir: str, sql: str = PAID_FOR_NOTHING_SQL, expected=0) -> DataFrame:
    """Evaluate a user-written scalar query over the layer views against ``expected``."""
    views.register_layer_views(JobContext(spark, source_dir))
    return quality.check_custom(spark, "paid_for_nothing", sql, expected)
