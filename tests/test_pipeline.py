"""Layer runs: the gate skips the product marts, reruns and resumed runs give
the same tables, and table replaces are safe."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from orderlake.operators import datagen
from orderlake.plans import jobs, pipeline
from orderlake.plans.context import JobContext
from orderlake.sources.ingest import incremental_load, read_cursor
from orderlake.sources.lake import Lake


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _copy_source(src: str, dst: str) -> None:
    os.makedirs(dst)
    for name in ("customers", "products", "product_variants", "shop_orders", "order_items"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), dst)


def test_gate_skips_only_product_marts(spark, sf001, scratch):
    """Sizes of the wrong kind stop both product marts; the others are built."""
    folder = tempfile.mkdtemp(prefix="gate-", dir=scratch)
    _copy_source(sf001, f"{folder}/clean")
    ctx = JobContext(spark, f"{folder}/clean")
    rows = pipeline.build_mart_layer(ctx, ctx.staged, ctx.source.product_variants, ctx.source.products)
    states = {r["table_name"]: r["state"] for r in rows}
    assert states["product_performance"] == states["variant_profitability"] == "skipped"
    assert states["sales_daily"] == states["customers_by_age"] == states["customers_by_country"] == "built"
    assert not ctx.lake.exists("mart", "product_performance")
    assert ctx.lake.exists("mart", "sales_daily")


def test_gate_passes_on_repaired_sizes(spark, sf001, scratch):
    folder = tempfile.mkdtemp(prefix="gate-ok-", dir=scratch)
    ctx = JobContext(spark, sf001)
    ctx.lake = Lake(spark, folder)
    fixed = datagen.gen_variants(ctx.source.products)
    rows = pipeline.build_mart_layer(ctx, ctx.staged, fixed, ctx.source.products)
    assert all(r["state"] == "built" for r in rows)


def test_full_refresh_is_repeatable_and_resumable(spark, sf001, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch)
    _copy_source(sf001, f"{folder}/src")
    source = f"{folder}/src"
    first = _rows(pipeline.full_refresh_run(spark, source, "run-a"))
    assert len(first) == 15
    tables = {(layer, name): _rows(JobContext(spark, source).lake.read(layer, name)) for layer, name, state, _ in first if state == "built"}
    # A rerun gives the same report and the same tables.
    assert _rows(pipeline.full_refresh_run(spark, source, "run-b")) == first
    # A run that stopped after the raw layer resumes: raw tables are kept, the
    # rest is built, and the result is the same.
    ctx = JobContext(spark, source)
    log = pipeline.RunLog(ctx.lake, "run-c")
    pipeline.build_raw_layer(ctx, log)
    slot_before = ctx.lake.current_path("raw", "orders")
    assert _rows(pipeline.full_refresh_run(spark, source, "run-c")) == first
    assert ctx.lake.current_path("raw", "orders") == slot_before
    for (layer, name), rows in tables.items():
        assert _rows(ctx.lake.read(layer, name)) == rows, (layer, name)


def test_resumed_run_goes_on_from_its_own_tables(spark, sf0001, scratch):
    """Another run that writes between stop and resume leaves no trace in the first."""
    folder = tempfile.mkdtemp(prefix="resume-", dir=scratch)
    _copy_source(sf0001, f"{folder}/src")
    ctx = JobContext(spark, f"{folder}/src")
    pipeline.build_raw_layer(ctx, pipeline.RunLog(ctx.lake, "first"))
    ctx.lake.replace("raw", "orders", ctx.source.orders.limit(0))
    rows = {(r.layer, r.table_name): r.row_count for r in pipeline.full_refresh_run(spark, ctx.source_dir, "first").collect()}
    assert rows["stg", "orders"] == rows["raw", "orders"] == ctx.source.orders.count() > 0
    assert ctx.lake.exists("checks", "mart_sales_daily_first")


def test_marts_see_maintained_tables(spark, sf0001, scratch):
    """Upserts and a reload add up and reach the marts; without the setting jobs read the source."""
    folder = tempfile.mkdtemp(prefix="maintained-", dir=scratch)
    shutil.copytree(sf0001, f"{folder}/src")
    source, session = f"{folder}/src", spark.newSession()
    session.conf.set("orderlake.tables.maintained", "true")
    customers = jobs.upsert_customers(session, source).filter("email IS NOT NULL").count()
    jobs.reload_window_orders(session, source)
    jobs.backfill_order_totals(session, source)
    total = lambda s: jobs.customers_by_country(s, source).agg(F.sum("total_customers")).first()[0]
    assert total(session) == customers > total(spark)
    june = "sale_date BETWEEN '2025-06-01' AND '2025-06-30'"
    orders = lambda s: jobs.sales_daily(s, source).filter(june).agg(F.sum("orders_count")).first()[0]
    reloaded = JobContext(spark, source).source.reload_orders.filter("order_date < '2025-07-01'").count()
    assert orders(session) == reloaded != orders(spark)


def test_daily_sales_need_only_orders_and_lines(spark, sf0001, scratch):
    folder = tempfile.mkdtemp(prefix="two-tables-", dir=scratch)
    for name in ("shop_orders", "order_items"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder)
    assert jobs.sales_daily(spark, folder).count() > 0


def test_lake_replace_from_own_contents(spark, scratch):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-", dir=scratch))
    assert not lake.exists("t", "n")
    lake.replace("t", "n", spark.range(5), tag="first")
    lake.replace("t", "n", lake.read("t", "n").withColumn("id", F.col("id") + 10), tag="second")
    assert sorted(r.id for r in lake.read("t", "n").collect()) == [10, 11, 12, 13, 14]
    assert lake.tag("t", "n") == "second"


def test_lake_ignores_an_uncommitted_version(spark, scratch):
    """A version folder without the commit marker (a write that died) is not
    current; the previous version stays readable."""
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-", dir=scratch))
    lake.replace("t", "n", spark.range(3), tag="ok")
    torn = f"{lake.path('t', 'n')}/v99999999999999999999-dead"
    spark.range(100).write.parquet(torn)
    os.remove(f"{torn}/_SUCCESS")
    assert lake.read("t", "n").count() == 3 and lake.tag("t", "n") == "ok"


def test_incremental_restart_from_cursor(spark, sf001, scratch):
    from orderlake.sources.tables import SourceTables

    lake = Lake(spark, tempfile.mkdtemp(prefix="inc-", dir=scratch))
    orders = SourceTables(spark, sf001).orders
    first = incremental_load(lake, orders, "o", first_load_before="2025-07-01 00:00:00")
    cursor = read_cursor(lake, "o")
    again = incremental_load(lake, orders, "o", first_load_before="2025-07-01 00:00:00")
    assert read_cursor(lake, "o") == cursor
    assert _rows(first) == _rows(again) == _rows(orders)


def test_lake_append_keeps_rows(spark, scratch):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-", dir=scratch))
    lake.replace("t", "n", spark.range(3))
    lake.append("t", "n", spark.range(2))
    assert lake.read("t", "n").count() == 5
    lake.append("t", "n", spark.range(2))
    assert lake.read("t", "n").count() == 7


def test_quality_gate_builds_only_unblocked_marts(spark, sf001, scratch):
    folder = tempfile.mkdtemp(prefix="qgate-", dir=scratch)
    _copy_source(sf001, f"{folder}/src")
    ctx = JobContext(spark, f"{folder}/src")
    failed, mart_rows = pipeline.gated_run(ctx, ctx.raw)
    blocked = {m for r in failed.collect() for m in r["blocked_marts"]}
    assert blocked
    for row in mart_rows:
        assert (row["state"] == "skipped") == (row["table_name"] in blocked or row["table_name"] in pipeline.GATED_MARTS)
        assert ctx.lake.exists("mart", row["table_name"]) == (row["state"] == "built")
    # The checked staging tables stay written.
    assert all(ctx.lake.exists("stg", name) for name in pipeline.RAW_TABLES)


def test_product_mart_rolled_up_from_variants_equals_direct(spark, sf001):
    from orderlake.operators import marts

    st = JobContext(spark, sf001).staged
    vp = marts.variant_profitability(st.orders, st.order_items, st.product_variants, st.products)
    direct = marts.product_performance(st.orders, st.order_items, st.product_variants, st.products)
    assert _rows(marts.product_performance_from_variants(vp, st.products)) == _rows(direct)


def test_staged_orders_and_lines_join_without_shuffle(spark, sf001, scratch):
    """Staged headers and lines are bucketed alike by order_id, so the paid
    lines' semi join plans no exchange below the join."""
    from orderlake.operators import marts
    from orderlake.operators.staging import Staged

    folder = tempfile.mkdtemp(prefix="bucket-", dir=scratch)
    _copy_source(sf001, f"{folder}/src")
    ctx = JobContext(spark, f"{folder}/src")
    pipeline.build_staging_layer(ctx, ctx.raw)
    st = Staged(**{n: ctx.lake.read("stg", n) for n in pipeline.RAW_TABLES})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sold = marts.sold_lines(st.orders, st.order_items)
        plan = sold._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert sold.count() == marts.sold_lines(ctx.staged.orders, ctx.staged.order_items).count()
        # Daily sales: the only exchanges left are those of the small per-day
        # aggregation, none below the join.
        daily = marts.sales_daily(st.orders, st.order_items)
        plan = daily._jdf.queryExecution().executedPlan().toString()
        below_join = plan[plan.index("SortMergeJoin"):]
        assert "Exchange" not in below_join
        assert _rows(daily) == _rows(marts.sales_daily(ctx.staged.orders, ctx.staged.order_items))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))


def test_preview_table_orders_and_limits(spark, scratch):
    from orderlake.plans.views import preview_table

    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-", dir=scratch))
    lake.replace("mart", "m", spark.range(25).withColumn("v", (F.col("id") * 7) % 25))
    rows = preview_table(lake, "mart", "m", [F.desc("v")], 10).collect()
    assert [r["v"] for r in rows] == list(range(24, 14, -1))


def test_bucketed_tables_read_from_a_new_session(spark, sf001, scratch):
    """The bucket spec travels with the files: another session (with an empty
    catalog) reads the staged tables with the same rows."""
    folder = tempfile.mkdtemp(prefix="bucket-read-", dir=scratch)
    _copy_source(sf001, f"{folder}/src")
    ctx = JobContext(spark, f"{folder}/src")
    pipeline.build_staging_layer(ctx, ctx.raw)
    other = Lake(spark.newSession(), ctx.lake.root)
    for name in ("orders", "order_items"):
        assert _rows(other.read("stg", name)) == _rows(ctx.lake.read("stg", name))


def test_incremental_lines_by_creation_time(spark, sf001, scratch):
    from orderlake.sources.ingest import incremental_order_items
    from orderlake.sources.tables import SourceTables

    lake = Lake(spark, tempfile.mkdtemp(prefix="inc-lines-", dir=scratch))
    items = SourceTables(spark, sf001).order_items
    first = incremental_order_items(lake, items, first_load_before="2025-01-01 00:00:00")
    assert _rows(first) == _rows(items.distinct())
    assert _rows(incremental_order_items(lake, items)) == _rows(items.distinct())


def test_maintenance_rewrites_only_the_months_touched(spark, sf0001, scratch):
    """Deleting, reloading and backfilling June leaves the files of all other months alone
    and gives the same tables as working on whole ones."""
    session = spark.newSession()
    session.conf.set("orderlake.lake.root", tempfile.mkdtemp(prefix="months-", dir=scratch))
    session.conf.set("orderlake.tables.maintained", "true")
    whole = [_rows(job(spark, sf0001).drop("id", "order_id")) for job in (jobs.reload_window_orders, jobs.reload_window_items)]
    jobs.delete_window_orders(session, sf0001)
    lake = JobContext(session, sf0001).lake
    before = {name: lake.parts("source", name) for name in ("orders", "order_items")}
    assert len(before["orders"]) > 20 and not any(p.startswith("2025-06") for p in before["orders"])
    orders, items = jobs.reload_window_orders(session, sf0001), jobs.reload_window_items(session, sf0001)
    jobs.backfill_order_totals(session, sf0001)
    assert [_rows(t.drop("id", "order_id")) for t in (orders, items)] == whole
    for name, parts in before.items():
        after = lake.parts("source", name)
        assert {p: f for p, f in after.items() if not p.startswith("2025-06")} == parts and len(after) > len(parts)


def test_another_month_can_be_reloaded(spark, sf0001):
    """Of the batch, only orders dated in the chosen window are taken."""
    july = ("2025-07-01 00:00:00", "2025-07-31 23:59:59")
    in_july = "order_date BETWEEN '2025-07-01' AND '2025-07-31 23:59:59'"
    source = JobContext(spark, sf0001).source
    orders = jobs.reload_window_orders(spark, sf0001, *july)
    assert orders.filter(in_july).count() == source.reload_orders.filter(in_july).count()
    assert orders.filter(f"NOT {in_july} OR order_date IS NULL").exceptAll(source.orders).count() == 0


def test_an_incremental_load_leaves_other_months_alone(spark, scratch):
    from datetime import datetime

    lake = Lake(spark, tempfile.mkdtemp(prefix="inc-months-", dir=scratch))
    day = lambda month: datetime(2025, month, 5)
    table = lambda *rows: spark.createDataFrame(rows, "id int, order_date timestamp, updated_at timestamp")
    first = [(1, day(1), day(1)), (2, day(2), day(2)), (3, day(3), day(3))]
    incremental_load(lake, table(*first), "o", month_column="order_date")
    before = lake.parts("raw", "o")
    moved = (2, day(4), day(6))
    found = incremental_load(lake, table(first[0], moved, first[2]), "o", month_column="order_date")
    assert _rows(found) == _rows(table(first[0], moved, first[2]))
    after = lake.parts("raw", "o")
    assert {p[:7] for p in after} == {"2025-01", "2025-03", "2025-04"}
    assert [before[p] for p in before if p.startswith("2025-01")] == [after[p] for p in after if p.startswith("2025-01")]


def test_an_append_copies_nothing(spark, sf0001, scratch):
    session = spark.newSession()
    session.conf.set("orderlake.lake.root", tempfile.mkdtemp(prefix="append-", dir=scratch))
    found = jobs.append_reload_orders(session, sf0001)
    ctx = JobContext(session, sf0001)
    added = ctx.source.reload_orders.count()
    assert found.count() == ctx.source.orders.count() + added
    session.conf.set("orderlake.tables.maintained", "true")
    assert jobs.append_reload_orders(session, sf0001).count() == ctx.source.orders.count() + 2 * added
    assert ctx.lake.parts("source", "orders")["all"] == f"{sf0001}/shop_orders.parquet"


def test_mart_report_equals_the_checks_of_the_marts(spark, sf0001):
    report = {(r["table_name"], r["check_name"], r["column_name"]): r["observed"] for r in jobs.mart_contract_report(spark, sf0001).collect()}
    assert len(report) == 21
    products = jobs.product_performance(spark, sf0001)
    assert report["product_performance", "not_null", "category"] == products.filter("category IS NULL").count()
    days = jobs.sales_daily(spark, sf0001)
    assert report["sales_daily", "not_null", "sale_date"] == days.filter("sale_date IS NULL").count()
