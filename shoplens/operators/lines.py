"""The order-line fact: order_items joined to their order header and product.

Both joins are inner, so lines of unknown orders or products drop out, and repeated
rows count each time (lines have no key). Header revenue (``gross_amount``) is left
out on purpose: summing it after this join would count an order once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.functions.measures import month_label, status_in, year_label
from shoplens.sources.tables import Shop


# Key under which a job stores lines it has already joined and written once.
MATERIALIZED = "_order_lines"


def order_lines(shop: Shop, statuses: tuple[str, ...] | None = None) -> DataFrame:
    """Lines with order date, status, customer, product name, category and cost.

    The status filter is applied to the headers before the join, so it reaches the
    Parquet scan. Products are small and fixed in size, so Spark's size-checked
    broadcast join picks them up; orders join on ``order_id`` by shuffle. When a job
    has written the joined lines once (see :func:`materialize_lines`), they are read
    from there instead.
    """
    if MATERIALIZED in shop.frames:
        lines = shop.frames[MATERIALIZED]
        return lines if statuses is None else lines.filter(status_in(statuses))
    orders = shop.orders.select("order_id", "customer_id", "order_date", "order_status")
    if statuses is not None:
        orders = orders.filter(status_in(statuses))
    items = shop.items.select("order_id", "product_id", "quantity", "unit_price", "item_total")
    products = shop.products.select("product_id", "product_name", "category", "cost_price")
    return (
        items.join(orders, "order_id")
        .join(products, "product_id")
        .withColumn("month", month_label("order_date"))
        .withColumn("year", year_label("order_date"))
    )


def materialize_lines(shop: Shop, path: str) -> DataFrame:
    """Join the lines once, write them to ``path`` and use that table from now on.

    The written table cuts the lineage (a lost executor re-reads it instead of
    re-running the join) and lets every report of a job aggregate without a shuffle
    join of its own.
    """
    shop.frames.pop(MATERIALIZED, None)
    order_lines(shop).write.mode("overwrite").parquet(path)
    shop.frames[MATERIALIZED] = shop.spark.read.parquet(path)
    return shop.frames[MATERIALIZED]
