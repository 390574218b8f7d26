"""Session views over every layer, for ad hoc SQL and custom checks."""

from __future__ import annotations

from orderlake.operators import marts
from orderlake.plans.context import JobContext


def register_layer_views(ctx: JobContext) -> list[str]:
    """Register ``raw_<table>``, ``stg_<table>`` and ``mart_<name>`` temp views.

    Views are lazy plans over the source folder, so a query only reads the
    tables and columns it names; nothing has to be built first.
    """
    st = ctx.staged
    layer_views = {f"raw_{name}": df for name, df in ctx.raw.items()}
    layer_views.update({f"stg_{name}": df for name, df in st.items().items()})
    layer_views.update(
        {
            "mart_sales_daily": marts.sales_daily(st.orders, st.order_items),
            "mart_product_performance": marts.product_performance(
                st.orders, st.order_items, st.product_variants, st.products
            ),
            "mart_variant_profitability": marts.variant_profitability(
                st.orders, st.order_items, st.product_variants, st.products
            ),
            "mart_customers_by_age": marts.customers_by_age(st.customers),
            "mart_customers_by_country": marts.customers_by_country(st.customers),
        }
    )
    for name, df in layer_views.items():
        df.createOrReplaceTempView(name)
    return sorted(layer_views)


def preview_table(lake, layer: str, name: str, order: list, n: int = 10):
    """The first ``n`` rows of a lake table in the given order."""
    return lake.read(layer, name).orderBy(*order).limit(n)
