"""Market baskets: which products are bought together in delivered orders.

Products in too few baskets cannot be in a frequent pair and are dropped first. The rest
are paired within each order and counted, so the counts are at most one per pair of
catalog products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import REALIZED, status_in
from shoplens.operators.ranking import with_total
from shoplens.sources.tables import Shop

MIN_BASKETS = 20


def basket_products(shop: Shop) -> DataFrame:
    """Each product once per delivered order that holds it."""
    delivered = shop.orders.filter(status_in(REALIZED)).select("order_id")
    return shop.items.select("order_id", "product_id").join(delivered, "order_id").distinct()


def product_pair_affinity(shop: Shop, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Unordered product pairs found together in at least ``min_baskets`` delivered
    orders, with support, confidence (a -> b) and lift."""
    held = basket_products(shop)
    orders = held.agg(F.countDistinct("order_id").alias("_n"))
    singles = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_baskets")).filter(F.col("_baskets") >= min_baskets)
    kept = held.join(singles, "product_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"), F.col("_baskets").alias("_na"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"), F.col("_baskets").alias("_nb"))
    pairs = (a.join(b, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b", "_na", "_nb")
             .agg(F.count(F.lit(1)).alias("together")).filter(F.col("together") >= min_baskets))
    together = F.col("together").cast("double")
    return with_total(pairs, orders).select(
        "product_a", "product_b", "together",
        (together / F.col("_n")).alias("support"),
        (together / F.col("_na")).alias("confidence_ab"),
        (together * F.col("_n") / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift"),
    )


PRODUCT_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i
           JOIN shop_orders o ON o.order_id = i.order_id WHERE o.order_status = 'Delivered'),
     n AS (SELECT count(DISTINCT order_id) AS n FROM b),
     s AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
     p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS t FROM b x
           JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.a AS product_a, p.b AS product_b, p.t AS together, p.t / n.n AS support,
       p.t / sa.c AS confidence_ab, p.t * n.n / (sa.c * sb.c) AS lift
FROM p, n, s sa, s sb WHERE sa.product_id = p.a AND sb.product_id = p.b
"""
