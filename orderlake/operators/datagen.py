"""Seeded test-data generators as distributed Spark jobs.

Every random draw is a hash of (seed, row key, field name), so a row's values
depend only on its key and the seed: never on partitioning, task order or
retries. Picking "a uniformly random customer" or "the i-th variant" needs a
dense index 0..n-1 over the candidates, built by ``dense_index`` without a
single-partition sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    COLORS,
    LETTER_SIZES,
    SHOE_CATEGORY,
    SHOE_SIZES,
    epoch_seconds,
    utc_instant,
)

DEFAULT_SEED = 42
_UNIT = float(1 << 53)


def draw(seed: int, *parts) -> Column:
    """A 64-bit hash of the seed and the given columns or literals."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.xxhash64(F.lit(seed), *cols)


def uniform_int(h: Column, low: int, high: int) -> Column:
    """An integer in [low, high] from a hash."""
    return F.lit(low) + F.pmod(h, F.lit(high - low + 1))


def uniform_unit(h: Column) -> Column:
    """A double in [0, 1) from a hash."""
    return F.pmod(h, F.lit(1 << 53)) / F.lit(_UNIT)


def pick(values, h: Column) -> Column:
    """One of ``values``, uniformly, from a hash."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def dense_index(df: DataFrame, key: str, index: str = "idx") -> DataFrame:
    """Map each (unique, non-NULL) ``key`` to its rank 0..n-1 in key order.

    Range-partition and sort by key, count rows per partition, and add each
    partition's running offset to the row's position inside it. The offsets
    table has one row per partition, so broadcasting it is bounded by the
    partition count, not by the data. Ranks do not depend on how the ranges
    were cut, so the result is the same under any partitioning.
    """
    ordered = (
        df.select(key)
        .filter(F.col(key).isNotNull())
        .repartitionByRange(key)
        .sortWithinPartitions(key)
        .select(key, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    )
    per_partition = ordered.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    offsets = per_partition.select(
        "_p",
        "_m0",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return ordered.join(F.broadcast(offsets), "_p").select(
        key, (F.col("_off") + F.col("_m") - F.col("_m0")).cast("bigint").alias(index)
    )


def gen_variants(products: DataFrame, seed: int = DEFAULT_SEED, created_at="2026-01-01 00:00:00") -> DataFrame:
    """One to four priced, sized variants for every product.

    Sizes follow the product's category (numeric for shoes, letters
    otherwise); cost is 10.00..80.00 and the list price is cost × 1.2..2.0,
    rounded to cents; stock is 0..200.
    """
    t = utc_instant(created_at)
    base = products.filter(F.col("id").isNotNull()).select(F.col("id").alias("product_id"), "category")
    slots = base.select(
        "product_id",
        "category",
        F.explode(F.sequence(F.lit(0), uniform_int(draw(seed, F.col("product_id"), "variants"), 0, 3))).alias("slot"),
    )
    vid = (F.col("product_id") * 4 + F.col("slot") + 1).cast("bigint")
    cost_cents = uniform_int(draw(seed, vid, "cost"), 1000, 8000)
    cost = (cost_cents / 100).cast("decimal(10,2)")
    markup = F.lit(1.2) + F.lit(0.8) * uniform_unit(draw(seed, vid, "markup"))
    letters = _letters(draw(seed, vid, "sku"), 2)
    size = F.when(F.col("category") == SHOE_CATEGORY, pick(SHOE_SIZES, draw(seed, vid, "size"))).otherwise(
        pick(LETTER_SIZES, draw(seed, vid, "size"))
    )
    return slots.select(
        vid.alias("id"),
        F.col("product_id").cast("bigint"),
        F.format_string("VAR-%d-%s", vid, letters).alias("variant_sku"),
        pick(COLORS, draw(seed, vid, "color")).alias("color"),
        size.alias("size"),
        cost.alias("manufacturing_price"),
        F.round(cost.cast("double") * markup, 2).cast("decimal(10,2)").alias("selling_price"),
        uniform_int(draw(seed, vid, "stock"), 0, 200).cast("int").alias("stock_quantity"),
        F.lit(True).alias("is_active"),
        t.alias("created_at"),
        t.alias("updated_at"),
    )


# Made-up name parts and countries for generated customers and products.
FIRST_NAMES = ("Ada", "Ben", "Cleo", "Dev", "Eli", "Fay", "Gus", "Hana", "Ivo", "Jun", "Kai", "Lea")
LAST_NAMES = ("Berg", "Costa", "Dietz", "Ekman", "Fujita", "Gomez", "Haas", "Ivanova", "Jansen", "Kowal")
COUNTRIES = ("Germany", "France", "Spain", "Italy", "Poland", "Sweden", "Portugal", "Austria", "Netherlands")
PRODUCT_WORDS = ("Aurora", "Breeze", "Cobalt", "Drift", "Ember", "Fjord", "Granite", "Harbor", "Indigo", "Juniper")


def _letters(h: Column, n: int) -> Column:
    alphabet = [chr(c) for c in range(ord("A"), ord("Z") + 1)]
    return F.concat(*[pick(alphabet, F.xxhash64(h, F.lit(i))) for i in range(n)])


def gen_customers(
    spark, n: int, seed: int = DEFAULT_SEED, created_at="2026-01-01 00:00:00", first_id: int = 1
) -> DataFrame:
    """``n`` customers with ids ``first_id``.., a name, a unique email built
    from the id, a country and an age uniform in 18..70."""
    t = utc_instant(created_at)
    i = F.col("id")
    return spark.range(first_id, first_id + n).select(
        i.alias("id"),
        F.concat_ws(" ", pick(FIRST_NAMES, draw(seed, i, "first")), pick(LAST_NAMES, draw(seed, i, "last"))).alias(
            "full_name"
        ),
        F.format_string("customer%d@example.com", i).alias("email"),
        pick(COUNTRIES, draw(seed, i, "country")).alias("country"),
        uniform_int(draw(seed, i, "age"), 18, 70).cast("int").alias("age"),
        t.alias("created_at"),
        t.alias("updated_at"),
    )


def gen_products(
    spark, n: int, seed: int = DEFAULT_SEED, created_at="2026-01-01 00:00:00", first_id: int = 1
) -> DataFrame:
    """``n`` products: one of the five categories, a name '<Word> <category>'
    and a unique sku 'SKU-<id>-<two letters>'."""
    from orderlake.functions.columns import CATEGORIES

    t = utc_instant(created_at)
    i = F.col("id")
    category = pick(CATEGORIES, draw(seed, i, "category"))
    return spark.range(first_id, first_id + n).select(
        i.alias("id"),
        F.concat_ws(" ", pick(PRODUCT_WORDS, draw(seed, i, "word")), category).alias("name"),
        category.alias("category"),
        F.format_string("SKU-%d-%s", i, _letters(draw(seed, i, "sku"), 2)).alias("sku"),
        t.alias("created_at"),
        t.alias("updated_at"),
    )


# Order status mix: (status, probability), in cumulative order.
STATUS_MIX = (("pending", 0.2), ("paid", 0.5), ("cancelled", 0.1), ("shipped", 0.2))


def gen_orders(
    customers: DataFrame,
    n: int,
    start,
    end,
    seed: int = DEFAULT_SEED,
    created_at="2026-01-01 00:00:00",
) -> DataFrame:
    """``n`` orders with ids 1..n for uniformly drawn existing customers, dated
    at a whole second inside the closed window, with the status mix above and
    zero totals."""
    spark = customers.sparkSession
    t = utc_instant(created_at)
    people = dense_index(customers, "id", "_cidx")
    m = people.count()
    start_s, end_s = epoch_seconds(start), epoch_seconds(end)
    u = uniform_unit(draw(seed, F.col("id"), "status"))
    status, acc = None, 0.0
    for name, p in STATUS_MIX[:-1]:
        acc += p
        status = (F.when(u < acc, name) if status is None else status.when(u < acc, name))
    status = status.otherwise(STATUS_MIX[-1][0])
    orders = spark.range(1, n + 1).select(
        F.col("id"),
        F.pmod(draw(seed, F.col("id"), "customer"), F.lit(max(m, 1))).alias("_cidx"),
        F.timestamp_seconds(uniform_int(draw(seed, F.col("id"), "date"), start_s, end_s)).alias("order_date"),
        status.alias("status"),
    )
    return orders.join(people.withColumnRenamed("id", "customer_id"), "_cidx").select(
        "id",
        "customer_id",
        "order_date",
        "status",
        F.lit(0).cast("decimal(12,2)").alias("total_amount"),
        t.alias("created_at"),
        t.alias("updated_at"),
    )


def gen_order_items(
    orders: DataFrame,
    variants: DataFrame,
    max_items: int = 5,
    seed: int = DEFAULT_SEED,
    created_at="2026-01-01 00:00:00",
) -> DataFrame:
    """1..max_items lines per order with pairwise distinct variants.

    An order draws a line count k and a start position s; its lines take the
    variants at positions s, s+1, ..., s+k-1 (mod the variant count) of the
    dense variant index, which are distinct as long as k does not exceed the
    number of variants.
    """
    t = utc_instant(created_at)
    catalogue = dense_index(variants, "id", "_vidx")
    nv = catalogue.count()
    if nv == 0:
        return orders.sparkSession.createDataFrame(
            [],
            "id bigint, order_id bigint, variant_id bigint, quantity int, unit_price decimal(10,2), "
            "total_price decimal(12,2), created_at timestamp",
        )
    per_order = min(max_items, nv)
    o = F.col("order_id")
    lines = orders.filter(F.col("id").isNotNull()).select(F.col("id").alias("order_id")).select(
        "order_id",
        F.pmod(draw(seed, o, "start"), F.lit(nv)).alias("_start"),
        F.explode(F.sequence(F.lit(0), uniform_int(draw(seed, o, "lines"), 0, per_order - 1))).alias("_i"),
    )
    lines = lines.withColumn("_vidx", F.pmod(F.col("_start") + F.col("_i"), F.lit(nv)))
    quantity = uniform_int(draw(seed, o, F.col("_i"), "quantity"), 1, 3).cast("int")
    price = (uniform_int(draw(seed, o, F.col("_i"), "price"), 2000, 20000) / 100).cast("decimal(10,2)")
    return (
        lines.join(catalogue.withColumnRenamed("id", "variant_id"), "_vidx")
        .select(
            (o * max_items + F.col("_i") + 1).cast("bigint").alias("id"),
            "order_id",
            "variant_id",
            quantity.alias("quantity"),
            price.alias("unit_price"),
            t.alias("created_at"),
        )
        .withColumn("total_price", (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)"))
        .select("id", "order_id", "variant_id", "quantity", "unit_price", "total_price", "created_at")
    )


def inject_size_faults(
    variants: DataFrame, products: DataFrame, percent: float = 5.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Give a ``percent`` share of eligible variants a size of the wrong kind.

    Eligible variants belong to an existing product with a non-NULL category.
    A picked shoe gets a letter size; any other picked variant a shoe size, so
    every picked row breaks the size rule. Other columns stay unchanged.
    """
    cats = products.select(F.col("id").alias("_pid"), F.col("category").alias("_category"))
    joined = variants.join(cats, variants["product_id"] == cats["_pid"], "left")
    vid = F.col("id")
    picked = F.col("_category").isNotNull() & (uniform_unit(draw(seed, vid, "fault")) < F.lit(percent / 100.0))
    wrong = F.when(F.col("_category") == SHOE_CATEGORY, pick(LETTER_SIZES, draw(seed, vid, "fault_size"))).otherwise(
        pick(SHOE_SIZES, draw(seed, vid, "fault_size"))
    )
    return joined.select(
        *[F.when(picked, wrong).otherwise(F.col("size")).alias("size") if c == "size" else variants[c] for c in variants.columns]
    )
