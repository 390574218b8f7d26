"""Declared schemas of the source tables and the incoming feeds.

Every column is nullable: the cleaning and checking jobs must see bad values
rather than have the reader reject them.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "decimal(10,2)": T.DecimalType(10, 2),
    "decimal(12,2)": T.DecimalType(12, 2),
    "decimal(38,2)": T.DecimalType(38, 2),
}


def schema(ddl: str) -> T.StructType:
    """Build an all-nullable StructType from 'name type, name type, ...'."""
    fields = []
    for part in re.split(r",(?![^()]*\))", ddl):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


CUSTOMERS = schema(
    "id bigint, full_name string, email string, country string, age int, "
    "created_at timestamp, updated_at timestamp"
)
PRODUCTS = schema(
    "id bigint, name string, category string, sku string, created_at timestamp, updated_at timestamp"
)
PRODUCT_VARIANTS = schema(
    "id bigint, product_id bigint, variant_sku string, color string, size string, "
    "manufacturing_price decimal(10,2), selling_price decimal(10,2), stock_quantity int, "
    "is_active boolean, created_at timestamp, updated_at timestamp"
)
ORDERS = schema(
    "id bigint, customer_id bigint, order_date timestamp, status string, "
    "total_amount decimal(12,2), created_at timestamp, updated_at timestamp"
)
ORDER_ITEMS = schema(
    "id bigint, order_id bigint, variant_id bigint, quantity int, unit_price decimal(10,2), "
    "total_price decimal(12,2), created_at timestamp"
)
CUSTOMER_UPDATES = schema(
    "feed_seq bigint, full_name string, email string, country string, age int, "
    "created_at timestamp, updated_at timestamp"
)
PRODUCT_UPDATES = schema(
    "feed_seq bigint, name string, category string, sku string, created_at timestamp, updated_at timestamp"
)
VARIANT_UPDATES = schema(
    "feed_seq bigint, product_id bigint, variant_sku string, color string, size string, "
    "manufacturing_price decimal(10,2), selling_price decimal(10,2), stock_quantity int, "
    "is_active boolean, created_at timestamp, updated_at timestamp"
)
RELOAD_ORDERS = schema(
    "batch_order_id bigint, customer_id bigint, order_date timestamp, status string, "
    "total_amount decimal(12,2), created_at timestamp, updated_at timestamp"
)
RELOAD_ITEMS = schema(
    "batch_item_id bigint, batch_order_id bigint, variant_id bigint, quantity int, "
    "unit_price decimal(10,2), created_at timestamp"
)

VARIANT_COSTS = schema(
    "id bigint, variant_id bigint, valid_from timestamp, manufacturing_price decimal(10,2), created_at timestamp"
)

# Source table name -> declared schema. The order headers are stored as
# ``shop_orders`` in the source and become the raw ``orders`` table.
SOURCE_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "product_variants": PRODUCT_VARIANTS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "customer_updates": CUSTOMER_UPDATES,
    "product_updates": PRODUCT_UPDATES,
    "variant_updates": VARIANT_UPDATES,
    "reload_orders": RELOAD_ORDERS,
    "reload_items": RELOAD_ITEMS,
    "variant_costs": VARIANT_COSTS,
}

# The five core source tables and the raw table each one becomes.
RAW_TABLE_OF_SOURCE = {
    "customers": "customers",
    "products": "products",
    "product_variants": "product_variants",
    "shop_orders": "orders",
    "order_items": "order_items",
}
