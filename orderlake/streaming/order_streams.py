"""Structured Streaming jobs for orders and lines that keep arriving.

Both jobs read the source tables as file streams in stored order, keep their
progress in a checkpoint folder and can be stopped and restarted at any point:
a restart resumes from the last committed micro-batch.

State lives in the RocksDB state store (on local disk of the executors,
snapshotted to the checkpoint), which keeps large key sets off the JVM heap.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.columns import clamp_at_zero, is_revenue_status, utc_date
from orderlake.session import ROCKSDB_PROVIDER
from orderlake.sources.lake import Lake

_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

# Version of the streaming plans below. Checkpoints, sinks and state tables
# live under names that carry it, so a changed plan starts from fresh
# checkpoints instead of failing on state written by the old plan.
PLAN_VERSION = "v3"


@contextmanager
def _rocksdb(spark: SparkSession) -> Iterator[None]:
    """Start a query with its state in RocksDB (off-heap, spilled to local disk and
    snapshotted to the checkpoint) rather than in executor heap maps. A query keeps
    the settings it started with; the session gets its own back."""
    before = spark.conf.get(_PROVIDER_CONF, None)
    spark.conf.set(_PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER_CONF)
        else:
            spark.conf.set(_PROVIDER_CONF, before)


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table's Parquet files, with its declared schema.

    The table may be one file or a folder of part files. Part files that are added
    later are picked up by the next batch; files that were read are not read again.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern that only the path itself matches: streams accept a single file only through a pattern.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(spark: SparkSession, writer, available_now: bool, interval: str = "1 minute"):
    """Drain what is available and stop, or keep running on a fixed interval."""
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    with _rocksdb(spark):
        query = writer.trigger(**trigger).start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_order_items(
    lines: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True
):
    """Append order lines to a raw Parquet table, each line id written once.

    ``dropDuplicates`` keeps every seen id in the state store, so a repeated
    line is dropped however far apart its copies arrive. Nothing else is
    filtered: late rows and rows with bad values are kept. The Parquet sink
    commits each micro-batch exactly once through its metadata log.
    """
    writer = (
        lines.dropDuplicates(["id"])
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _run(lines.sparkSession, writer, available_now)


def _day_events(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One event per order and one per (line, dated order) match.

    Order events carry the order count and the order's revenue contribution
    (its clamped total when paid or shipped, else 0). Line events come from a
    stream-stream inner join on order_id that keeps both sides in state, so a
    line is matched whether it arrives before or after its order. Lines of
    orders without a date never match, as in the batch mart.
    """
    o = orders.select(
        F.col("id").alias("order_id"),
        utc_date("order_date").alias("sale_date"),
        F.when(is_revenue_status("status"), clamp_at_zero("total_amount", "decimal(12,2)"))
        .otherwise(F.lit(0).cast("decimal(12,2)"))
        .alias("rev"),
    )
    order_events = o.select(
        "sale_date", F.lit(1).alias("orders"), F.lit(0).alias("items"), "rev"
    )
    dated = o.filter(F.col("sale_date").isNotNull()).select(F.col("order_id").alias("o_id"), "sale_date")
    line_events = (
        lines.select(F.col("order_id").alias("l_oid"))
        .join(dated, F.expr("l_oid = o_id"))
        .select("sale_date", F.lit(0).alias("orders"), F.lit(1).alias("items"), F.lit(None).cast("decimal(12,2)").alias("rev"))
    )
    return order_events.unionByName(line_events)


_STATE_TABLE = ("stream", f"sales_daily_state_{PLAN_VERSION}")


def _batch_version(batch_id: int) -> str:
    """What the version names of all attempts at a batch start with."""
    return f"v{batch_id:020d}-"


def _merge_day_totals(lake: Lake):
    """foreachBatch handler: add a micro-batch's per-day totals to the stored ones.

    Batch ``n`` writes version ``n`` of the per-day table from version
    ``n - 1``. Each attempt at a batch has a folder of its own and only committed
    ones are read, so whatever a killed attempt left behind does no harm, and a
    batch that Spark replays after its commit is applied once. Days already emitted are updated when late
    rows arrive; the table holds one row per day. The previous version is
    addressed by name, so a long-running stream never lists its versions.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if lake.committed_version(*_STATE_TABLE, _batch_version(batch_id)):
            return
        delta = batch.groupBy("sale_date").agg(
            F.sum("orders").cast("bigint").alias("orders_count"),
            F.sum("items").cast("bigint").alias("items_count"),
            F.sum("rev").cast("decimal(38,2)").alias("rev_sum"),
            F.count("rev").cast("bigint").alias("rev_n"),
        )
        previous = lake.committed_version(*_STATE_TABLE, _batch_version(batch_id - 1)) if batch_id else None
        if previous:
            delta = lake.read_version(*_STATE_TABLE, previous).unionByName(delta)
        elif lake.exists(*_STATE_TABLE):
            delta = lake.read(*_STATE_TABLE).unionByName(delta)
        merged = delta.groupBy("sale_date").agg(
            F.sum("orders_count").cast("bigint").alias("orders_count"),
            F.sum("items_count").cast("bigint").alias("items_count"),
            F.sum("rev_sum").cast("decimal(38,2)").alias("rev_sum"),
            F.sum("rev_n").cast("bigint").alias("rev_n"),
        )
        lake.replace(*_STATE_TABLE, merged.coalesce(1), version=_batch_version(batch_id) + uuid.uuid4().hex[:8])

    return apply


def maintain_sales_daily(
    orders: DataFrame, lines: DataFrame, lake: Lake, checkpoint_path: str, available_now: bool = True
):
    """Start the continuous daily sales mart over order and line streams."""
    writer = (
        _day_events(orders, lines)
        .writeStream.foreachBatch(_merge_day_totals(lake))
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _run(orders.sparkSession, writer, available_now)


def sales_daily_view(lake: Lake) -> DataFrame:
    """The daily sales mart as maintained by the stream so far."""
    spark = lake.spark
    if not lake.exists(*_STATE_TABLE):
        return spark.createDataFrame(
            [], "sale_date date, orders_count bigint, items_count bigint, revenue decimal(38,2)"
        )
    state = lake.read(*_STATE_TABLE)
    return (
        state.filter(F.col("orders_count") > 0)
        .select(
            "sale_date",
            "orders_count",
            "items_count",
            F.when(F.col("rev_n") > 0, F.coalesce(F.col("rev_sum"), F.lit(0))).cast("decimal(38,2)").alias("revenue"),
        )
        .orderBy(F.asc_nulls_last("sale_date"))
    )


def start_order_items_ingest(spark: SparkSession, source_dir: str, available_now: bool = True):
    """Start (or resume) streaming the source order lines into the lake's raw
    lines table; returns the streaming query and the table's folder."""
    lake = Lake.for_source(spark, source_dir)
    lines = read_table_stream(spark, f"{source_dir}/order_items.parquet", schemas.ORDER_ITEMS)
    sink = lake.path("raw", f"order_items_stream_{PLAN_VERSION}")
    query = ingest_order_items(lines, sink, lake.path("_streams", f"order_items_ingest_{PLAN_VERSION}"), available_now)
    return query, sink


def start_sales_daily(spark: SparkSession, source_dir: str, available_now: bool = True):
    """Start (or resume) the continuous daily sales mart over the source's
    order and line files; returns the streaming query and the lake."""
    lake = Lake.for_source(spark, source_dir)
    orders = read_table_stream(spark, f"{source_dir}/shop_orders.parquet", schemas.ORDERS)
    lines = read_table_stream(spark, f"{source_dir}/order_items.parquet", schemas.ORDER_ITEMS)
    query = maintain_sales_daily(orders, lines, lake, lake.path("_streams", f"sales_daily_{PLAN_VERSION}"), available_now)
    return query, lake


def stream_ingest_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the source order lines into the lake's raw lines table and return it."""
    _, sink = start_order_items_ingest(spark, source_dir)
    return spark.read.schema(schemas.ORDER_ITEMS).parquet(sink)


def stream_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the order and line streams into the continuous daily mart and return it."""
    _, lake = start_sales_daily(spark, source_dir)
    return sales_daily_view(lake)


# Reference SQL (DuckDB): the raw lines table after the whole source was streamed.
STREAM_INGEST_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_items"
