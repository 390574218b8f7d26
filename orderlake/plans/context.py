"""What a job needs: the source tables, the staged views of them and the lake
that receives its output."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import quality, staging
from orderlake.sources.lake import Lake, Written
from orderlake.sources.months import Months, months_between, parts_of_months
from orderlake.sources.tables import SourceTables, source_path

# The order window that the shop re-delivers and reloads (UTC, both ends included).
RELOAD_WINDOW = ("2025-06-01 00:00:00", "2025-06-30 23:59:59")

# Setting for the number of buckets of the staged order headers and lines.
ORDER_BUCKETS_CONF = "orderlake.lake.orderBuckets"


# With this setting, jobs start from the tables that maintenance jobs have written.
MAINTAINED_CONF = "orderlake.tables.maintained"


# Source tables that maintenance jobs change, and the lake table each is kept as.
MAINTAINED_AS = {**schemas.RAW_TABLE_OF_SOURCE, "variant_costs": "variant_costs"}


class MaintainedTables(SourceTables):
    """The shop after upserts, deletes and reloads: each of these tables as the last
    maintenance job left it, or as the source has it if none has changed it."""

    def __init__(self, spark: SparkSession, source_dir: str, lake: Lake):
        super().__init__(spark, source_dir)
        self.lake = lake

    def table(self, name: str) -> DataFrame:
        kept_as = MAINTAINED_AS.get(name)
        if kept_as and self.lake.exists("source", kept_as):
            return self.lake.read("source", kept_as)
        return super().table(name)


class StagedSource(staging.Staged):
    """Staging tables of a shop; each source table is opened when it is first needed."""

    def __init__(self, source: SourceTables):
        self.source = source

    @cached_property
    def customers(self) -> DataFrame:
        return staging.stg_customers(self.source.customers)

    @cached_property
    def products(self) -> DataFrame:
        return staging.stg_products(self.source.products)

    @cached_property
    def product_variants(self) -> DataFrame:
        return staging.stg_product_variants(self.source.product_variants, self.source.products)

    @cached_property
    def orders(self) -> DataFrame:
        return staging.stg_orders(self.source.orders)

    @cached_property
    def order_items(self) -> DataFrame:
        return staging.stg_order_items(self.source.order_items)


def order_buckets(spark: SparkSession) -> int:
    """Buckets for tables clustered by ``order_id``: the setting above, else
    the session's shuffle partition count (Spark's default of 200 when that
    setting is not a number). Orders and lines must use the same number for
    their join to skip the shuffle."""
    value = spark.conf.get(ORDER_BUCKETS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def mart_order(name: str) -> list[Column]:
    """Output order of each mart."""
    orders = {
        "sales_daily": [F.asc_nulls_last("sale_date")],
        "product_performance": [F.desc_nulls_last("gross_revenue"), F.asc("product_id")],
        "variant_profitability": [F.desc_nulls_last("profit"), F.asc("variant_id")],
        "customers_by_age": [F.desc("total_customers"), F.asc("age_group")],
        "customers_by_country": [F.desc("total_customers"), F.asc("country")],
    }
    return orders[name]


class JobContext:
    """Source tables of one source folder, their staged form and the lake.

    With ``maintained``, or the setting of that name, the source tables are those
    that maintenance jobs have left.
    """

    def __init__(self, spark: SparkSession, source_dir: str, maintained: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.lake = Lake.for_source(spark, source_dir)
        self.maintained = maintained or (spark.conf.get(MAINTAINED_CONF, None) or "false").lower() == "true"
        self.source = MaintainedTables(spark, source_dir, self.lake) if self.maintained else SourceTables(spark, source_dir)

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        """The five core source tables under their raw names."""
        s = self.source
        return {
            "customers": s.customers,
            "products": s.products,
            "product_variants": s.product_variants,
            "orders": s.orders,
            "order_items": s.order_items,
        }

    @cached_property
    def source_tables(self) -> dict[str, DataFrame]:
        """The five core source tables under their source names."""
        s = self.source
        return {
            "customers": s.customers,
            "products": s.products,
            "product_variants": s.product_variants,
            "shop_orders": s.orders,
            "order_items": s.order_items,
        }

    @cached_property
    def staged(self) -> StagedSource:
        """Staging tables derived lazily from the source tables."""
        return StagedSource(self.source)

    def months(self, start, end) -> tuple[Months, Months]:
        """The orders and lines of the months that a window touches, or both whole
        tables unless maintenance has left both stored by month."""
        window = months_between(start, end)
        tables = {"orders": self.source.orders, "order_items": self.source.order_items}
        by_month = self.maintained and all(parts_of_months(self.lake.parts("source", name), window) for name in tables)
        orders, lines = (Months(self.lake, "source", name, window, whole, by_month) for name, whole in tables.items())
        return orders, lines

    def append(self, source_name: str, rows: DataFrame, part: Column | None = None) -> DataFrame:
        """Add rows to a source table as maintenance keeps it; returns the whole table.

        The rows that are there already are not copied: the new version refers to them,
        even where they still lie in the source folder.
        """
        name = MAINTAINED_AS[source_name]
        if self.maintained and self.lake.exists("source", name):
            return self.lake.append("source", name, rows, part)
        folder = self.source_dir if "://" in self.source_dir else os.path.abspath(self.source_dir.removeprefix("file:"))
        there = {"all": source_path(folder, source_name)}
        return self.lake.replace_parts("source", name, rows, F.lit("added") if part is None else part, there)

    def publish_mart(self, name: str, df: DataFrame) -> DataFrame:
        """Replace mart ``name``, check it and return it in its own order.

        The mart's declared checks are evaluated while it is written (plain
        checks) or on the written table (uniqueness); the report is stored
        with the lake.
        """
        self.publish_checked("mart", name, df, quality.mart_suites().get(name, []))
        return self.lake.read("mart", name).orderBy(*mart_order(name))

    def publish(self, layer: str, name: str, df: DataFrame) -> Written:
        """Replace table ``layer.name`` in the lake with ``df``."""
        return self.lake.replace(layer, name, df)

    def publish_checked(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        checks: list,
        bucket_by: tuple[str, int] | None = None,
        run_id: str | None = None,
    ) -> tuple[Written, list[tuple]]:
        """Replace ``layer.name`` and evaluate ``checks`` on what was written;
        returns the write and the report rows (stored as ``checks.<layer>_<name>``,
        with the run id behind it, if any, so that later runs leave the report alone)."""
        written = self.lake.replace(layer, name, df, metrics=quality.write_metrics(checks), bucket_by=bucket_by)
        rows = quality.checks_after_write(written, name, checks) if checks else []
        if rows:
            report = self.spark.createDataFrame(rows, quality.REPORT_SCHEMA)
            self.lake.replace("checks", f"{layer}_{name}_{run_id}" if run_id else f"{layer}_{name}", report)
        return written, rows
