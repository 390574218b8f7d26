"""Table maintenance: upserts, window deletes and reloads, total backfills,
cascading deletes and id assignment.

Parquet tables have no row-level DML, so every operator returns the table's
*next state* as a DataFrame; the caller writes it (see ``Lake.replace``).

New ids are derived from a unique, non-NULL sequence already carried by the
incoming rows (``feed_seq``, ``batch_order_id``, ``batch_item_id``):
``new_id = max(existing id) + 1 + (seq - min(seq))``. That is distinct, above
every existing id, needs no sort or single-partition window, and is a pure
function of the data, so a recomputed task after an executor loss produces the
same ids as the first attempt (which ``monotonically_increasing_id`` or a
``row_number`` over a shuffle would not guarantee). Gaps are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.concurrency import run_together
from orderlake.functions.columns import in_window, outside_window, utc_instant
from orderlake.operators.quality import semi_join_keys


def _scalar(df: DataFrame, expr: Column, default: int = 0):
    """An aggregate value (a bound such as a maximum id) on the driver; a
    struct of several aggregates comes back as a tuple of ints."""
    value = df.agg(expr.alias("v")).first()["v"]
    if isinstance(value, tuple):
        return tuple(default if v is None else int(v) for v in value)
    return default if value is None else int(value)


def _scalars(queries: dict[str, tuple[DataFrame, Column]], default: int = 0) -> dict[str, int]:
    """Several independent bounds, computed by concurrent jobs."""
    return run_together({name: (lambda d=d, e=e: _scalar(d, e, default)) for name, (d, e) in queries.items()})


def ids_from_sequence(seq: str | Column, base: int, seq_min: int) -> Column:
    """Ids above ``base`` derived from a unique sequence whose minimum is ``seq_min``."""
    seq = F.col(seq) if isinstance(seq, str) else seq
    return (F.lit(base + 1 - seq_min) + seq).cast("bigint")


def assign_ids(df: DataFrame, existing: DataFrame, seq: str, id_col: str = "id", existing_id: str = "id") -> DataFrame:
    """Add ``id_col`` to ``df``: distinct ids above every id of ``existing``.

    ``seq`` must be unique and non-NULL in ``df``; which row gets which id
    follows its order.
    """
    base = _scalar(existing, F.max(existing_id))
    seq_min = _scalar(df, F.min(seq))
    return df.withColumn(id_col, ids_from_sequence(seq, base, seq_min))


def collapse_feed(feed: DataFrame, key: str, last_cols: list[str], first_cols: list[str], seq: str) -> DataFrame:
    """One row per non-NULL key: the values of its last and first feed rows.

    ``max_by``/``min_by`` over the sequence are partial aggregates, so a key
    repeated many times costs one row per map task in the shuffle.
    """
    return (
        feed.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max_by(F.struct(*[F.col(c) for c in last_cols]), F.col(seq)).alias("_last"),
            F.min_by(F.struct(*[F.col(c) for c in first_cols]), F.col(seq)).alias("_first"),
            F.min(seq).alias("_first_seq"),
        )
    )


def insert_bounds(
    target: DataFrame, feed: DataFrame, key: str, seq: str = "feed_seq", id_col: str = "id", references: DataFrame | None = None
) -> tuple[int, int]:
    """The largest id in use and the smallest feed number: with these,
    ``ids_from_sequence`` of a new key's first feed number is its id."""
    queries = {"base": (target, F.max(id_col)), "seq_min": (feed.filter(F.col(key).isNotNull()), F.min(seq))}
    if references is not None:
        queries["used"] = (references, F.max(references.columns[0]))
    bounds = _scalars(queries)
    return max(bounds["base"], bounds.get("used", 0)), bounds["seq_min"]


def upsert(
    target: DataFrame,
    feed: DataFrame,
    key: str,
    update_cols: list[str],
    insert_first_cols: list[str],
    *,
    seq: str = "feed_seq",
    id_col: str = "id",
    insert_defaults: dict[str, Column] | None = None,
    references: DataFrame | None = None,
) -> DataFrame:
    """Merge ``feed`` into ``target`` by ``key`` and return the merged table.

    * Feed rows with a NULL key are ignored (see ``rejected_feed_rows``).
    * Per key, the feed row with the largest ``seq`` is the last row, the one
      with the smallest is the first row.
    * Every target row whose key equals a feed key takes ``update_cols`` from
      the last row; an incoming NULL overwrites. Other columns stay.
    * A key matching no target row adds one row: ``update_cols`` from the last
      row, ``insert_first_cols`` from the first row (``insert_defaults`` fill
      their NULLs), and a new id above every existing id and, if given, above
      every id in ``references`` (one column), so that no row that points nowhere
      comes to point at a new one.

    Applying the same feed twice gives the same rows as applying it once.
    """
    insert_defaults = insert_defaults or {}
    collapsed = collapse_feed(feed, key, update_cols, insert_first_cols, seq).withColumn("_hit", F.lit(True))
    columns = target.columns

    merged = target.join(collapsed.select(key, "_last", "_hit"), key, "left")
    updated = merged.select(
        *[
            F.when(F.col("_hit"), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) if c in update_cols else F.col(c)
            for c in columns
        ]
    )

    # Feed keys already present. Only the target's key column takes part.
    present = semi_join_keys(target.select(key).filter(F.col(key).isNotNull()), collapsed.select(key), key).distinct()
    fresh = collapsed.join(present, key, "left_anti")
    base, seq_min = insert_bounds(target, feed, key, seq, id_col, references)

    def insert_value(c: str) -> Column:
        if c == id_col:
            return ids_from_sequence("_first_seq", base, seq_min)
        if c == key:
            return F.col(key)
        if c in update_cols:
            return F.col(f"_last.{c}")
        if c in insert_first_cols:
            value = F.col(f"_first.{c}")
            return F.coalesce(value, insert_defaults[c]) if c in insert_defaults else value
        return F.lit(None)

    inserted = fresh.select(*[insert_value(c).cast(target.schema[c].dataType).alias(c) for c in columns])
    return updated.unionByName(inserted)


def rejected_feed_rows(feed: DataFrame, required: list[str]) -> DataFrame:
    """Feed rows with a NULL in any required column (kept in a quarantine)."""
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return feed.filter(missing)


def new_variant_ids(variants: DataFrame, feed: DataFrame) -> DataFrame:
    """The id that ``upsert_variants`` gives to each sku if it is new."""
    base, seq_min = insert_bounds(variants, feed, "variant_sku")
    first = feed.filter("variant_sku IS NOT NULL").groupBy("variant_sku").agg(F.min("feed_seq").alias("_first"))
    return first.select("variant_sku", ids_from_sequence("_first", base, seq_min).alias("new_id"))


def upsert_customers(customers: DataFrame, feed: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """Customers merged by exact email: profile fields overwritten, new emails added."""
    return upsert(
        customers,
        feed,
        "email",
        ["full_name", "country", "age", "updated_at"],
        ["created_at"],
        references=references,
    )


def upsert_products(products: DataFrame, feed: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """Products merged by exact sku: name and category overwritten, new skus added."""
    return upsert(products, feed, "sku", ["name", "category", "updated_at"], ["created_at"], references=references)


def upsert_variants(variants: DataFrame, feed: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """Variants merged by exact variant_sku; a new variant takes product, active
    flag (NULL becomes true) and creation time from its first feed row."""
    return upsert(
        variants,
        feed,
        "variant_sku",
        ["color", "size", "manufacturing_price", "selling_price", "stock_quantity", "updated_at"],
        ["product_id", "is_active", "created_at"],
        insert_defaults={"is_active": F.lit(True)},
        references=references,
    )


def delete_window(orders: DataFrame, start, end, column: str = "order_date") -> DataFrame:
    """Orders after deleting those dated inside the closed window; NULL dates stay."""
    return orders.filter(outside_window(column, start, end))


def window_order_ids(orders: DataFrame, start, end) -> DataFrame:
    """Ids (as ``order_id``) of the orders dated inside the closed window."""
    return orders.filter(in_window("order_date", start, end)).select(F.col("id").alias("order_id"))


def delete_window_items(order_items: DataFrame, orders: DataFrame, start, end) -> DataFrame:
    """Lines after the cascade of a window delete; lines of unknown orders stay."""
    kept = order_items.join(window_order_ids(orders, start, end), "order_id", "left_anti")
    return kept.select(*order_items.columns)


def backfill_order_totals(orders: DataFrame, order_items: DataFrame, start, end) -> DataFrame:
    """Set in-window orders' totals to the sum of their stored line totals.

    Only lines of in-window orders are aggregated (a semi join first), so the
    shuffle is proportional to the window, not the table. Orders without lines
    keep their total; ``updated_at`` is not touched.
    """
    in_w = window_order_ids(orders, start, end)
    sums = (
        order_items.join(in_w, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.coalesce(F.sum("total_price"), F.lit(0)).alias("_sum"))
    )
    joined = orders.join(sums, orders["id"] == sums["order_id"], "left")
    new_total = F.when(
        F.coalesce(in_window("order_date", start, end), F.lit(False)) & F.col("_sum").isNotNull(),
        F.col("_sum").cast("decimal(12,2)"),
    ).otherwise(F.col("total_amount"))
    return joined.select(*[new_total.alias(c) if c == "total_amount" else orders[c] for c in orders.columns])


def derive_line_totals(items: DataFrame) -> DataFrame:
    """Add ``total_price = quantity × unit_price`` as decimal(12,2), exactly,
    right after ``unit_price``."""
    total = (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)").alias("total_price")
    columns = [c for c in items.columns if c != "total_price"]
    at = columns.index("unit_price") + 1 if "unit_price" in columns else len(columns)
    return items.select(*columns[:at], total, *columns[at:])


def reload_window(
    orders: DataFrame,
    order_items: DataFrame,
    batch_orders: DataFrame,
    batch_items: DataFrame,
    start,
    end,
    in_use: tuple[DataFrame, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Repeatable reload of one order window from a re-delivered batch.

    Returns ``(orders, order_items, id_map)`` after the reload:

    * orders dated in the window and their lines are removed;
    * batch orders dated in the window are appended with new ids above every
      existing order id and every order id referenced by a line; batch orders
      outside the window are rejected;
    * batch lines of accepted batch orders are appended under the new order
      ids, with new line ids and derived totals; other batch lines are rejected;
    * appended orders with lines get the sum of their line totals.

    Rerunning with the same batch replaces the window again instead of adding
    to it.

    ``orders`` and ``order_items`` may be limited to months that hold the window;
    ``in_use`` are then the whole tables, above whose ids new ones start.
    """
    all_orders, all_items = in_use or (orders, order_items)
    accepted = batch_orders.filter(in_window("order_date", start, end))
    accepted_lines = batch_items.join(accepted.select("batch_order_id"), "batch_order_id", "left_semi")
    # New order ids go above every order id in use, including ids that old
    # lines reference without a matching order, so no appended order adopts
    # an old line.
    bounds = _scalars(
        {
            "orders": (all_orders, F.max("id")),
            # One scan of the lines for both of their bounds.
            "lines_max": (all_items, F.struct(F.max("order_id").alias("o"), F.max("id").alias("i"))),
            "batch": (accepted, F.min("batch_order_id")),
            "lines": (accepted_lines, F.min("batch_item_id")),
        }
    )
    referenced, item_base = bounds["lines_max"]
    order_base = max(bounds["orders"], referenced)
    batch_min, line_min = bounds["batch"], bounds["lines"]
    id_map = accepted.select(
        "batch_order_id", ids_from_sequence("batch_order_id", order_base, batch_min).alias("order_id")
    )

    lines = batch_items.join(id_map, "batch_order_id")
    new_lines = derive_line_totals(lines).select(
        ids_from_sequence("batch_item_id", item_base, line_min).alias("id"),
        "order_id",
        "variant_id",
        "quantity",
        "unit_price",
        "total_price",
        "created_at",
    )
    line_totals = new_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.coalesce(F.sum("total_price"), F.lit(0)).alias("_sum")
    )
    new_orders = (
        accepted.join(id_map, "batch_order_id")
        .join(line_totals, "order_id", "left")
        .select(
            F.col("order_id").alias("id"),
            "customer_id",
            "order_date",
            "status",
            F.when(F.col("_lines") > 0, F.col("_sum").cast("decimal(12,2)"))
            .otherwise(F.col("total_amount"))
            .alias("total_amount"),
            "created_at",
            "updated_at",
        )
    )
    next_orders = delete_window(orders, start, end).unionByName(new_orders)
    next_items = delete_window_items(order_items, orders, start, end).unionByName(
        new_lines.select(*order_items.columns)
    )
    return next_orders, next_items, id_map


def batch_as_new_orders(orders: DataFrame, batch_orders: DataFrame) -> DataFrame:
    """Batch orders shaped as order rows with new ids above every existing id."""
    bounds = _scalars({"base": (orders, F.max("id")), "seq_min": (batch_orders, F.min("batch_order_id"))})
    return batch_orders.select(
        ids_from_sequence("batch_order_id", bounds["base"], bounds["seq_min"]).alias("id"),
        *[c for c in orders.columns if c != "id"],
    )


def append_orders(orders: DataFrame, batch_orders: DataFrame) -> DataFrame:
    """Orders with the batch appended as new rows; nothing is matched or removed."""
    return orders.unionByName(batch_as_new_orders(orders, batch_orders))


def delete_customers(customers: DataFrame, orders: DataFrame, doomed: Column) -> tuple[DataFrame, DataFrame]:
    """Delete customers matching ``doomed`` unless they have orders.

    Orders keep their customer, so a customer with at least one order cannot
    be deleted. Returns ``(report, customers)``: one report row per candidate
    (customer_id, deleted, blocking_orders) and the table after the delete.
    Orders are counted per customer before the join, so a customer with a
    large share of all orders reaches the join as one row per task.
    """
    candidates = customers.filter(doomed).select(F.col("id").alias("customer_id")).filter(F.col("customer_id").isNotNull())
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    report = candidates.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("blocking_orders"),
    ).select("customer_id", (F.col("blocking_orders") == 0).alias("deleted"), "blocking_orders")
    deleted = report.filter("deleted").select(F.col("customer_id").alias("id"))
    return report, customers.join(deleted, "id", "left_anti")


def conform_schema(df: DataFrame, schema, load_time, flag_defaults: dict[str, bool] | None = None) -> DataFrame:
    """Shape rows to a table schema, as the source database does on insert.

    Present columns are cast to the schema's types; omitted timestamp columns
    get ``load_time``; omitted boolean columns named in ``flag_defaults`` get
    that value (e.g. ``is_active`` true); other omitted columns are NULL.
    Columns not in the schema are dropped.
    """
    from pyspark.sql import types as T

    flag_defaults = {"is_active": True, **(flag_defaults or {})}
    t = utc_instant(load_time)
    out = []
    for field in schema.fields:
        if field.name in df.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.TimestampType):
            out.append(t.alias(field.name))
        elif field.name in flag_defaults:
            out.append(F.lit(flag_defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)


def reload_order_ids(batch_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """A new order id for every batch order, above all existing order ids."""
    return assign_ids(batch_orders, orders, "batch_order_id", id_col="order_id").select(
        "batch_order_id", "order_id"
    )


def cascade_delete(
    products: DataFrame, variants: DataFrame, order_items: DataFrame, doomed: Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete products matching ``doomed`` together with their variants.

    A variant that appears on an order line cannot be deleted, so its
    product's delete is refused and the product keeps all its variants.
    Returns ``(report, products, variants)``: one report row per candidate
    product (product_id, deleted, variants_removed, blocking_lines) and the two
    tables after the delete.

    Lines are counted per variant before the join, so a best-selling variant
    reaches the join as one row per map task.
    """
    candidates = products.filter(doomed).select(F.col("id").alias("product_id")).filter(F.col("product_id").isNotNull())
    cand_variants = variants.join(candidates, "product_id", "left_semi").select(
        F.col("id").alias("variant_id"), "product_id"
    )
    per_variant = order_items.groupBy("variant_id").agg(F.count(F.lit(1)).alias("_lines"))
    blocking = (
        per_variant.join(cand_variants, "variant_id").groupBy("product_id").agg(F.sum("_lines").alias("_blocking"))
    )
    n_variants = cand_variants.groupBy("product_id").agg(F.count(F.lit(1)).alias("_variants"))
    report = (
        candidates.join(n_variants, "product_id", "left")
        .join(blocking, "product_id", "left")
        .select(
            "product_id",
            F.coalesce(F.col("_blocking"), F.lit(0)).cast("bigint").alias("blocking_lines"),
            F.coalesce(F.col("_variants"), F.lit(0)).cast("bigint").alias("_variants"),
        )
        .select(
            "product_id",
            (F.col("blocking_lines") == 0).alias("deleted"),
            F.when(F.col("blocking_lines") == 0, F.col("_variants")).otherwise(F.lit(0)).cast("bigint").alias(
                "variants_removed"
            ),
            "blocking_lines",
        )
    )
    deleted = report.filter("deleted").select(F.col("product_id").alias("id"))
    next_products = products.join(deleted, "id", "left_anti")
    next_variants = variants.join(deleted.select(F.col("id").alias("product_id")), "product_id", "left_anti")
    return report, next_products, next_variants


def conform_variant_updates(feed: DataFrame, load_time) -> tuple[DataFrame, DataFrame]:
    """Shape variant feed rows to the variants schema.

    Returns ``(conformed, quarantine)``. Rows missing a required column
    (product_id, variant_sku, either price, stock) go to the quarantine.
    Conformed rows keep their values; a NULL active flag becomes true and a
    NULL creation or update time becomes ``load_time``.
    """
    required = ["product_id", "variant_sku", "manufacturing_price", "selling_price", "stock_quantity"]
    quarantine = rejected_feed_rows(feed, required)
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    t = utc_instant(load_time)
    conformed = feed.filter(complete).select(
        F.col("feed_seq").cast("bigint"),
        F.col("product_id").cast("bigint"),
        F.col("variant_sku").cast("string"),
        F.col("color").cast("string"),
        F.col("size").cast("string"),
        F.col("manufacturing_price").cast("decimal(10,2)"),
        F.col("selling_price").cast("decimal(10,2)"),
        F.col("stock_quantity").cast("int"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        F.coalesce(F.col("created_at"), t).alias("created_at"),
        F.coalesce(F.col("updated_at"), t).alias("updated_at"),
    )
    return conformed, quarantine


def orders_in_interval(orders: DataFrame, start, end, all_time: bool = False, column: str = "order_date") -> DataFrame:
    """Orders of a closed interval (NULL dates excluded), or all of them."""
    if all_time:
        return orders
    return orders.filter(in_window(column, start, end))


def merge_by_key(current: DataFrame, incoming: DataFrame, key: str = "id", order_col: str = "updated_at") -> DataFrame:
    """Replace rows of ``current`` by ``incoming`` rows with the same key and
    insert new keys. When a key repeats in ``incoming``, its latest row wins."""
    latest = (
        incoming.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in incoming.columns]), F.col(order_col)).alias("_row"))
        .select("_row.*")
    )
    return current.join(latest.select(key), key, "left_anti").unionByName(latest.select(*current.columns))


# -- reference SQL (DuckDB, source tables under their own names) ---------------------
# The reload window of the shop's re-delivered batch, both ends included.
_IN_WINDOW = "{col} BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' AND TIMESTAMPTZ '2025-06-30 23:59:59+00'"


def _in_window_sql(col: str) -> str:
    return _IN_WINDOW.format(col=col)


UPSERT_CUSTOMERS_SQL = """
WITH c AS (
  SELECT email, arg_max({{'full_name': full_name, 'country': country, 'age': age, 'updated_at': updated_at}}, feed_seq) AS l,
         arg_min(created_at, feed_seq) AS first_created, MIN(feed_seq) AS first_seq
  FROM customer_updates WHERE email IS NOT NULL GROUP BY email),
base AS (SELECT COALESCE(MAX(id), 0) AS m FROM customers),
smin AS (SELECT MIN(first_seq) AS s FROM c)
SELECT t.id,
       CASE WHEN c.email IS NULL THEN t.full_name ELSE c.l.full_name END AS full_name, t.email,
       CASE WHEN c.email IS NULL THEN t.country ELSE c.l.country END AS country,
       CASE WHEN c.email IS NULL THEN t.age ELSE c.l.age END AS age, t.created_at,
       CASE WHEN c.email IS NULL THEN t.updated_at ELSE c.l.updated_at END AS updated_at
FROM customers t LEFT JOIN c ON c.email = t.email
UNION ALL
SELECT base.m + 1 + c.first_seq - smin.s, c.l.full_name, c.email, c.l.country, c.l.age, c.first_created, c.l.updated_at
FROM c, base, smin WHERE NOT EXISTS (SELECT 1 FROM customers t WHERE t.email = c.email)
""".format()

UPSERT_PRODUCTS_SQL = """
WITH c AS (
  SELECT sku, arg_max({{'name': name, 'category': category, 'updated_at': updated_at}}, feed_seq) AS l,
         arg_min(created_at, feed_seq) AS first_created, MIN(feed_seq) AS first_seq
  FROM product_updates WHERE sku IS NOT NULL GROUP BY sku),
base AS (SELECT COALESCE(MAX(id), 0) AS m FROM products),
smin AS (SELECT MIN(first_seq) AS s FROM c)
SELECT t.id,
       CASE WHEN c.sku IS NULL THEN t.name ELSE c.l.name END AS name,
       CASE WHEN c.sku IS NULL THEN t.category ELSE c.l.category END AS category, t.sku, t.created_at,
       CASE WHEN c.sku IS NULL THEN t.updated_at ELSE c.l.updated_at END AS updated_at
FROM products t LEFT JOIN c ON c.sku = t.sku
UNION ALL
SELECT base.m + 1 + c.first_seq - smin.s, c.l.name, c.l.category, c.sku, c.first_created, c.l.updated_at
FROM c, base, smin WHERE NOT EXISTS (SELECT 1 FROM products t WHERE t.sku = c.sku)
""".format()

UPSERT_VARIANTS_SQL = """
WITH c AS (
  SELECT variant_sku,
         arg_max({{'color': color, 'size': size, 'mp': manufacturing_price, 'sp': selling_price,
                   'stock': stock_quantity, 'updated_at': updated_at}}, feed_seq) AS l,
         arg_min({{'product_id': product_id, 'is_active': is_active, 'created_at': created_at}}, feed_seq) AS f,
         MIN(feed_seq) AS first_seq
  FROM variant_updates WHERE variant_sku IS NOT NULL GROUP BY variant_sku),
base AS (SELECT COALESCE(MAX(id), 0) AS m FROM product_variants),
smin AS (SELECT MIN(first_seq) AS s FROM c)
SELECT t.id, t.product_id, t.variant_sku,
       CASE WHEN c.variant_sku IS NULL THEN t.color ELSE c.l.color END AS color,
       CASE WHEN c.variant_sku IS NULL THEN t.size ELSE c.l.size END AS size,
       CASE WHEN c.variant_sku IS NULL THEN t.manufacturing_price ELSE c.l.mp END AS manufacturing_price,
       CASE WHEN c.variant_sku IS NULL THEN t.selling_price ELSE c.l.sp END AS selling_price,
       CASE WHEN c.variant_sku IS NULL THEN t.stock_quantity ELSE c.l.stock END AS stock_quantity,
       t.is_active, t.created_at,
       CASE WHEN c.variant_sku IS NULL THEN t.updated_at ELSE c.l.updated_at END AS updated_at
FROM product_variants t LEFT JOIN c ON c.variant_sku = t.variant_sku
UNION ALL
SELECT base.m + 1 + c.first_seq - smin.s, c.f.product_id, c.variant_sku, c.l.color, c.l.size, c.l.mp, c.l.sp, c.l.stock,
       COALESCE(c.f.is_active, TRUE), c.f.created_at, c.l.updated_at
FROM c, base, smin WHERE NOT EXISTS (SELECT 1 FROM product_variants t WHERE t.variant_sku = c.variant_sku)
""".format()

DELETE_WINDOW_ORDERS_SQL = f"SELECT * FROM shop_orders WHERE NOT COALESCE({_in_window_sql('order_date')}, FALSE)"

DELETE_WINDOW_ITEMS_SQL = f"""
SELECT * FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = i.order_id AND {_in_window_sql('o.order_date')})
"""

BACKFILL_ORDER_TOTALS_SQL = f"""
WITH w AS (SELECT id FROM shop_orders WHERE {_in_window_sql('order_date')}),
s AS (SELECT order_id, COALESCE(SUM(total_price), 0) AS s FROM order_items
      WHERE order_id IN (SELECT id FROM w) GROUP BY order_id)
SELECT o.id, o.customer_id, o.order_date, o.status,
       CASE WHEN s.order_id IS NOT NULL THEN CAST(s.s AS DECIMAL(12,2)) ELSE o.total_amount END AS total_amount,
       o.created_at, o.updated_at
FROM shop_orders o LEFT JOIN s ON s.order_id = o.id
"""

_RELOAD_CTES_SQL = f"""
acc AS (SELECT * FROM reload_orders WHERE {_in_window_sql('order_date')}),
ob AS (SELECT GREATEST((SELECT COALESCE(MAX(id), 0) FROM shop_orders),
                       (SELECT COALESCE(MAX(order_id), 0) FROM order_items)) AS m),
ib AS (SELECT COALESCE(MAX(id), 0) AS m FROM order_items),
bm AS (SELECT MIN(batch_order_id) AS s FROM acc),
idmap AS (SELECT acc.batch_order_id, ob.m + 1 + acc.batch_order_id - bm.s AS order_id FROM acc, ob, bm),
lines AS (SELECT i.batch_item_id, m.order_id, i.variant_id, i.quantity, i.unit_price,
                 CAST(i.quantity * i.unit_price AS DECIMAL(12,2)) AS total_price, i.created_at
          FROM reload_items i JOIN idmap m ON m.batch_order_id = i.batch_order_id),
lm AS (SELECT MIN(batch_item_id) AS s FROM lines),
tot AS (SELECT order_id, COUNT(*) AS n, COALESCE(SUM(total_price), 0) AS s FROM lines GROUP BY order_id)
"""

RELOAD_WINDOW_ORDERS_SQL = f"""
WITH {_RELOAD_CTES_SQL}
SELECT * FROM shop_orders WHERE NOT COALESCE({_in_window_sql('order_date')}, FALSE)
UNION ALL
SELECT m.order_id, a.customer_id, a.order_date, a.status,
       CASE WHEN t.n > 0 THEN CAST(t.s AS DECIMAL(12,2)) ELSE a.total_amount END, a.created_at, a.updated_at
FROM acc a JOIN idmap m ON m.batch_order_id = a.batch_order_id LEFT JOIN tot t ON t.order_id = m.order_id
"""

RELOAD_WINDOW_ITEMS_SQL = f"""
WITH {_RELOAD_CTES_SQL}
SELECT * FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = i.order_id AND {_in_window_sql('o.order_date')})
UNION ALL
SELECT ib.m + 1 + l.batch_item_id - lm.s, l.order_id, l.variant_id, l.quantity, l.unit_price, l.total_price, l.created_at
FROM lines l, ib, lm
"""

CASCADE_DELETE_PRODUCTS_SQL = """
WITH cand AS (SELECT id AS product_id FROM products WHERE category = 'bags'),
cv AS (SELECT id AS variant_id, product_id FROM product_variants WHERE product_id IN (SELECT product_id FROM cand)),
nv AS (SELECT product_id, COUNT(*) AS n FROM cv GROUP BY product_id),
bl AS (SELECT cv.product_id, COUNT(*) AS n FROM order_items i JOIN cv ON cv.variant_id = i.variant_id GROUP BY cv.product_id)
SELECT c.product_id, COALESCE(bl.n, 0) = 0 AS deleted,
       CAST(CASE WHEN COALESCE(bl.n, 0) = 0 THEN COALESCE(nv.n, 0) ELSE 0 END AS BIGINT) AS variants_removed,
       CAST(COALESCE(bl.n, 0) AS BIGINT) AS blocking_lines
FROM cand c LEFT JOIN nv ON nv.product_id = c.product_id LEFT JOIN bl ON bl.product_id = c.product_id
ORDER BY c.product_id
"""

APPEND_RELOAD_ORDERS_SQL = """
SELECT * FROM shop_orders
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM shop_orders) + 1 + batch_order_id - (SELECT MIN(batch_order_id) FROM reload_orders),
       customer_id, order_date, status, total_amount, created_at, updated_at
FROM reload_orders
"""

ASSIGN_RELOAD_ORDER_IDS_SQL = """
SELECT batch_order_id,
       (SELECT COALESCE(MAX(id), 0) FROM shop_orders) + 1 + batch_order_id - (SELECT MIN(batch_order_id) FROM reload_orders)
         AS order_id
FROM reload_orders
"""

DERIVE_LINE_TOTALS_SQL = """
SELECT batch_item_id, batch_order_id, variant_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(12,2)) AS total_price, created_at
FROM reload_items
"""

CONFORM_VARIANT_UPDATES_SQL = """
SELECT feed_seq, product_id, variant_sku, color, size, manufacturing_price, selling_price, stock_quantity,
       COALESCE(is_active, TRUE) AS is_active,
       COALESCE(created_at, TIMESTAMPTZ '2026-01-06 00:00:00+00') AS created_at,
       COALESCE(updated_at, TIMESTAMPTZ '2026-01-06 00:00:00+00') AS updated_at
FROM variant_updates
WHERE product_id IS NOT NULL AND variant_sku IS NOT NULL AND manufacturing_price IS NOT NULL
  AND selling_price IS NOT NULL AND stock_quantity IS NOT NULL
"""

ORDERS_IN_INTERVAL_SQL = f"SELECT * FROM shop_orders WHERE {_in_window_sql('order_date')}"

INCREMENTAL_INGEST_ORDERS_SQL = "SELECT * FROM shop_orders"
