"""Incremental ingestion: keep a raw copy current from rows changed since the
last load, merged by key, with the cursor stored next to the copy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import utc_instant
from orderlake.operators.maintenance import merge_by_key
from orderlake.sources.lake import Lake
from orderlake.sources.months import Months, month_of


def _max(df: DataFrame, column: str):
    return df.agg(F.max(column).alias("m")).first()["m"]


def _encode(value: dt.datetime | None) -> str:
    if value is None:
        return ""
    if value.tzinfo is None:
        value = value.astimezone()
    return value.astimezone(dt.timezone.utc).isoformat()


def read_cursor(lake: Lake, name: str) -> dt.datetime | None:
    """The stored cursor of an incremental copy, or None before the first load.

    The cursor is kept as the label of the copy's committed contents, so the
    data and its cursor are committed together.
    """
    tag = lake.tag("raw", name)
    return dt.datetime.fromisoformat(tag) if tag else None


def incremental_load(
    lake: Lake,
    source: DataFrame,
    name: str,
    *,
    key: str = "id",
    month_column: str = "created_at",
    cursor_column: str = "updated_at",
    first_load_before=None,
) -> DataFrame:
    """Bring the raw copy ``raw.<name>`` up to date and return it.

    * First run (no stored copy): load the rows with ``cursor_column`` before
      ``first_load_before`` (all rows when it is None), one per key; the
      cursor becomes the greatest loaded value.
    * Every run: read only source rows at or after the cursor (an inclusive
      bound pushed into the scan), merge them by ``key`` (a loaded key is
      replaced, a new key inserted), then advance the cursor. Only months that
      lose or gain a row are written again.

    Each load commits the copy and its cursor together; a stopped run restarts
    from the last committed cursor, and the merge by key makes re-reading rows
    at the bound harmless. Rows deleted at the source are not detected.
    """
    raw = ("raw", name)
    if not lake.exists(*raw):
        first = source
        if first_load_before is not None:
            first = source.filter(F.col(cursor_column) < utc_instant(first_load_before))
        # The copy holds one row per key from the start (the latest one).
        first = merge_by_key(first.limit(0), first, key, cursor_column)
        lake.replace_parts(*raw, first, month_of(month_column), {}, tag=_encode(_max(first, cursor_column)))
    cursor = read_cursor(lake, name)
    incoming = source if cursor is None else source.filter(F.col(cursor_column) >= F.lit(cursor))
    # The copy's greatest value is the stored cursor, so the new cursor only
    # needs the incoming rows (a pushed-down range scan), and data and cursor
    # are committed together.
    newest = _max(incoming, cursor_column)
    copy = lake.read(*raw)
    replaced = copy.select(key, month_column).join(incoming.select(key), key, "left_semi")
    touched = incoming.select(month_of(month_column).alias("m")).union(replaced.select(month_of(month_column))).distinct()
    months = Months(lake, *raw, [row["m"] for row in touched.collect()], copy)  # one row for each month
    merged = merge_by_key(months.rows, incoming, key, cursor_column)
    return months.replace(merged, month_of(month_column), tag=_encode(newest if newest is not None else cursor))


def incremental_orders(lake: Lake, source_orders: DataFrame, first_load_before=None) -> DataFrame:
    """Incremental raw copy of the order headers, keyed by id, cursor ``updated_at``."""
    return incremental_load(
        lake, source_orders, "orders_incremental", month_column="order_date", first_load_before=first_load_before
    )


def incremental_order_items(lake: Lake, source_items: DataFrame, first_load_before=None) -> DataFrame:
    """Incremental raw copy of the order lines, keyed by line id.

    Lines carry no update time, so the cursor is ``created_at``; a line
    stored twice is kept once, as the merge is by key.
    """
    return incremental_load(
        lake, source_items, "order_items_incremental", cursor_column="created_at", first_load_before=first_load_before
    )
