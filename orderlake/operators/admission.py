"""Admit only rows that fit together: consistent tables and a quarantine with reasons.

Tables are judged parents first. A child row needs an accepted parent, so a
rejected row takes its descendants with it. Rejections are narrow rows of
(row_id, reasons); the accepted rows are the input without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.maintenance import derive_line_totals

# For each source table: columns that may not be NULL, columns that name a row of
# another table, and the column whose values may not repeat.
RULES = {
    "customers": (["full_name", "email", "country", "age"], {}, "email"),
    "products": (["name", "category"], {}, "sku"),
    "product_variants": (["is_active"], {"product_id": "products"}, "variant_sku"),
    "shop_orders": (["order_date", "status"], {"customer_id": "customers"}, None),
    "order_items": ([], {"order_id": "shop_orders", "variant_id": "product_variants"}, None),
}

# Tables that can be judged together, once those before them are.
ORDER_OF_LOADING = [["customers", "products"], ["product_variants", "shop_orders"], ["order_items"]]


def any_of(tests: list[Column]) -> Column:
    found = F.lit(False)
    for test in tests:
        found = found | test
    return found


def rejections(name: str, rows: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """Rows of table ``name`` that its rules reject: ``row_id`` and sorted ``reasons``.

    ``accepted`` holds the accepted rows of the tables that it refers to.
    'not_null', 'negative_age' and 'unknown_parent' are judged row by row. Of the
    rows without such a reason that share a unique value, the smallest id stays
    and the others are each a 'duplicate'.
    """
    required, parents, unique = RULES[name]
    judged = rows
    for column, parent in parents.items():
        known = accepted[parent].select(F.col("id").alias(column), F.lit(True).alias(f"_{column}"))
        judged = judged.join(known, column, "left")
    reasons = {
        "negative_age": F.coalesce(F.col("age") < 0, F.lit(False)) if "age" in rows.columns else F.lit(False),
        "not_null": any_of([F.col(c).isNull() for c in required]),
        "unknown_parent": any_of([F.col(f"_{c}").isNull() for c in parents]),
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(reason)) for reason, test in reasons.items()]))
    judged = judged.select(F.col("id").alias("row_id"), *([unique] if unique else []), found.alias("reasons"))
    rejected = judged.filter(F.size("reasons") > 0).select("row_id", "reasons")
    if unique is None:
        return rejected.distinct()
    sound = judged.filter((F.size("reasons") == 0) & F.col(unique).isNotNull())
    first = sound.groupBy(unique).agg(F.min("row_id").alias("row_id"))
    repeated = sound.join(first.select("row_id"), "row_id", "left_anti")
    return rejected.unionByName(repeated.select("row_id", F.array(F.lit("duplicate")).alias("reasons")))


def admitted(name: str, rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows that were not rejected; order lines once each, with a total that fits."""
    kept = rows.join(rejected.select(F.col("row_id").alias("id")), "id", "left_anti").select(rows.columns)
    return derive_line_totals(kept.dropDuplicates(["id"])) if name == "order_items" else kept


LOAD_VALID_SHOP_SQL = """
WITH
c0 AS (SELECT *, list_filter([CASE WHEN age < 0 THEN 'negative_age' END,
         CASE WHEN full_name IS NULL OR email IS NULL OR country IS NULL OR age IS NULL THEN 'not_null' END], lambda x: x IS NOT NULL) AS r FROM customers),
c1 AS (SELECT id, CASE WHEN len(r) = 0 AND id > MIN(id) FILTER (len(r) = 0) OVER (PARTITION BY email) THEN ['duplicate'] ELSE r END AS r FROM c0),
p0 AS (SELECT *, list_filter([CASE WHEN name IS NULL OR category IS NULL THEN 'not_null' END], lambda x: x IS NOT NULL) AS r FROM products),
p1 AS (SELECT id, CASE WHEN len(r) = 0 AND id > MIN(id) FILTER (len(r) = 0) OVER (PARTITION BY sku) THEN ['duplicate'] ELSE r END AS r FROM p0),
v0 AS (SELECT *, list_filter([CASE WHEN is_active IS NULL THEN 'not_null' END,
         CASE WHEN NOT EXISTS (SELECT 1 FROM p1 WHERE p1.id = product_id AND len(p1.r) = 0) THEN 'unknown_parent' END], lambda x: x IS NOT NULL) AS r
       FROM product_variants),
v1 AS (SELECT id, CASE WHEN len(r) = 0 AND id > MIN(id) FILTER (len(r) = 0) OVER (PARTITION BY variant_sku) THEN ['duplicate'] ELSE r END AS r FROM v0),
o1 AS (SELECT id, list_filter([CASE WHEN order_date IS NULL OR status IS NULL THEN 'not_null' END,
         CASE WHEN NOT EXISTS (SELECT 1 FROM c1 WHERE c1.id = customer_id AND len(c1.r) = 0) THEN 'unknown_parent' END], lambda x: x IS NOT NULL) AS r
       FROM shop_orders),
i1 AS (SELECT DISTINCT id, ['unknown_parent'] AS r FROM order_items
       WHERE NOT EXISTS (SELECT 1 FROM o1 WHERE o1.id = order_id AND len(o1.r) = 0)
          OR NOT EXISTS (SELECT 1 FROM v1 WHERE v1.id = variant_id AND len(v1.r) = 0))
SELECT 'customers' AS table_name, id AS row_id, r AS reasons FROM c1 WHERE len(r) > 0
UNION ALL SELECT 'products', id, r FROM p1 WHERE len(r) > 0
UNION ALL SELECT 'product_variants', id, r FROM v1 WHERE len(r) > 0
UNION ALL SELECT 'shop_orders', id, r FROM o1 WHERE len(r) > 0
UNION ALL SELECT 'order_items', id, r FROM i1
"""
