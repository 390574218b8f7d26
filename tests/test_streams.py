"""Streaming jobs: restarts resume without loss or doubles, repeats are
dropped, and late or early arrivals still end in the batch result."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import marts
from orderlake.operators.staging import stg_order_items, stg_orders
from orderlake.sources.lake import Lake
from orderlake.sources.tables import SourceTables
from orderlake.streaming import order_streams


def _chunks(df, folder, n, order_col):
    """Write ``df`` as ``n`` Parquet files, one per slice of ``order_col``, so a
    stream reading one file per trigger sees them arrive in that order."""
    ordered = df.withColumn("_slice", F.ntile(n).over(Window.orderBy(order_col)))
    files = []
    for i in range(1, n + 1):
        out = f"{folder}/part{i:03d}"
        ordered.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(out)
        files += [f"{out}/{f}" for f in sorted(os.listdir(out)) if f.endswith(".parquet")]
    return files


def _deliver(part: str, folder: str, name: str) -> None:
    """Make one prepared Parquet file appear in a stream's input folder."""
    os.rename(part, f"{folder}/{name}.parquet")


@pytest.fixture
def fresh(scratch):
    return tempfile.mkdtemp(prefix="stream-", dir=scratch)


def _as_parts(df, path, n):
    """Write a table as a folder of ``n`` part files."""
    df.repartition(n).write.parquet(path)


def test_streams_read_folders_of_part_files_and_files_added_later(spark, sf0001, fresh):
    s = SourceTables(spark, sf0001)
    early, late = F.col("id") % 3 > 0, F.col("id") % 3 == 0
    src = f"{fresh}/shop"
    _as_parts(s.orders.filter(early), f"{src}/shop_orders.parquet", 3)
    _as_parts(s.order_items.filter(early), f"{src}/order_items.parquet", 4)
    order_streams.stream_sales_daily(spark, src)
    assert order_streams.stream_ingest_order_items(spark, src).count() == s.order_items.filter(early).distinct().count()
    s.orders.filter(late).write.mode("append").parquet(f"{src}/shop_orders.parquet")
    s.order_items.filter(late).write.mode("append").parquet(f"{src}/order_items.parquet")
    assert _rows(order_streams.stream_ingest_order_items(spark, src)) == _rows(s.order_items.distinct())
    expected = marts.sales_daily(stg_orders(s.orders), stg_order_items(s.order_items))
    assert _rows(order_streams.stream_sales_daily(spark, src)) == _rows(expected)


def test_sales_stream_restarts_after_an_attempt_died_before_its_commit(spark, sf0001, fresh):
    s = SourceTables(spark, sf0001)
    src = f"{fresh}/shop"
    _as_parts(s.orders, f"{src}/shop_orders.parquet", 2)
    _as_parts(s.order_items, f"{src}/order_items.parquet", 2)
    lake = Lake.for_source(spark, src)
    # what a killed attempt at the first batch leaves: a label and part files, but no commit marker
    dead = f"{lake.path(*order_streams._STATE_TABLE)}/{order_streams._batch_version(0)}dead"
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(dead)
    lake._create_text(f"{dead}/_TAG", "")
    expected = marts.sales_daily(stg_orders(s.orders), stg_order_items(s.order_items))
    assert _rows(order_streams.stream_sales_daily(spark, src)) == _rows(expected)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_drops_repeats_across_batches_and_restarts(spark, sf001, fresh):
    items = SourceTables(spark, sf001).order_items
    src = f"{fresh}/in"
    os.makedirs(src)
    parts = _chunks(items, f"{fresh}/stage", 6, "created_at")
    sink, ckpt = f"{fresh}/sink", f"{fresh}/ckpt"
    # Deliver the files in two rounds with a restart in between.
    for i, part in enumerate(parts):
        _deliver(part, src, f"p{i:03d}")
        if i in (2, 5):
            lines = order_streams.read_table_stream(spark, src, schemas.ORDER_ITEMS, max_files_per_trigger=1)
            order_streams.ingest_order_items(lines, sink, ckpt)
    got = spark.read.schema(schemas.ORDER_ITEMS).parquet(sink)
    assert got.count() == got.select("id").distinct().count() == items.select("id").distinct().count()
    assert _rows(got) == _rows(items.distinct())


def test_stream_sales_daily_equals_batch_with_lines_before_orders(spark, sf001, fresh):
    src = SourceTables(spark, sf001)
    orders_dir, lines_dir = f"{fresh}/orders", f"{fresh}/lines"
    # Lines are delivered in full before most orders arrive, and orders arrive
    # by creation time, so late orders update days already emitted.
    lines_parts = _chunks(src.order_items, f"{fresh}/stage_lines", 3, "id")
    order_parts = _chunks(src.orders, f"{fresh}/stage_orders", 4, "created_at")
    os.makedirs(orders_dir)
    os.makedirs(lines_dir)
    lake = Lake(spark, f"{fresh}/lake")
    ckpt = f"{fresh}/ckpt"

    def run():
        o = order_streams.read_table_stream(spark, orders_dir, schemas.ORDERS, max_files_per_trigger=1)
        li = order_streams.read_table_stream(spark, lines_dir, schemas.ORDER_ITEMS, max_files_per_trigger=1)
        order_streams.maintain_sales_daily(o, li, lake, ckpt)

    for i, p in enumerate(lines_parts):
        _deliver(p, lines_dir, f"p{i}")
    _deliver(order_parts[0], orders_dir, "p0")
    run()
    for i, p in enumerate(order_parts[1:], start=1):
        _deliver(p, orders_dir, f"p{i}")
    run()  # restart: resumes from the checkpoint
    run()  # nothing new: nothing changes
    expected = marts.sales_daily(stg_orders(src.orders), stg_order_items(src.order_items))
    assert _rows(order_streams.sales_daily_view(lake)) == _rows(expected)


def test_continuous_mode_keeps_up_and_stops(spark, sf0001, fresh):
    import shutil

    src = f"{fresh}/src"
    os.makedirs(src)
    for name in ("shop_orders", "order_items"):
        shutil.copy(f"{sf0001}/{name}.parquet", src)
    query, lake = order_streams.start_sales_daily(spark, src, available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    s = SourceTables(spark, src)
    expected = marts.sales_daily(stg_orders(s.orders), stg_order_items(s.order_items))
    assert _rows(order_streams.sales_daily_view(lake)) == _rows(expected)
