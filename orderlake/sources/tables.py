"""Reading the shop's source tables with their declared schemas.

The source is a folder of Parquet tables, one per table name
(``<folder>/<name>.parquet``). A JDBC reader is provided for a live shop
database; it splits the read on the numeric key so that every executor pulls
its own id range.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas


def source_path(source_dir: str, name: str) -> str:
    """Where a source table lies."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared, all-nullable schema.

    Passing the schema skips inference and makes a changed file fail loudly
    instead of silently changing types. Filters and projections applied later
    are pushed into the Parquet scan by Catalyst.
    """
    return spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    *,
    partition_column: str = "id",
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Full-refresh read of a source table over JDBC, split on its key.

    ``lower_bound``/``upper_bound`` only shape the id ranges of the
    ``num_partitions`` parallel reads; no row is filtered out. Columns are cast
    to the declared schema so the raw layer looks the same whichever reader
    filled it.
    """
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    declared = schemas.SOURCE_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


class SourceTables:
    """Lazy access to the source tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        """One source table by its source name."""
        return read_source_table(self.spark, self.source_dir, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def product_variants(self) -> DataFrame:
        return self.table("product_variants")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def customer_updates(self) -> DataFrame:
        return self.table("customer_updates")

    @cached_property
    def product_updates(self) -> DataFrame:
        return self.table("product_updates")

    @cached_property
    def variant_updates(self) -> DataFrame:
        return self.table("variant_updates")

    @cached_property
    def reload_orders(self) -> DataFrame:
        return self.table("reload_orders")

    @cached_property
    def reload_items(self) -> DataFrame:
        return self.table("reload_items")

    @cached_property
    def variant_costs(self) -> DataFrame:
        return self.table("variant_costs")
