"""Product launches: how a new product's revenue relates to its category's other products.

A launch is compared over two windows of ``WINDOW_MONTHS`` calendar months: the months
just before the launch month, and the launch month with the months after it. Revenue
is delivered line revenue. Only launches whose two windows lie wholly inside the months
that have delivered lines are reported, so before and after always cover the same
number of observed months.

The lines are reduced once to one row per (category, product, month); everything after
that works on this table, whose size is bounded by the catalog times the months, not by
the number of lines. Each launch is expanded into its window months with ``explode`` and
joined to the per-month revenue on equal keys, so no range or cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import REALIZED, month_index, money, pct, status_in
from shoplens.functions.sql_text import SQL_LINES, sql_pct
from shoplens.operators.lines import order_lines
from shoplens.sources.tables import Shop

# Months in each window before and after a launch.
WINDOW_MONTHS = 3


def product_cannibalisation_by_launch(shop: Shop) -> DataFrame:
    """Per launched product: its revenue in the launch window, the revenue of the other
    products of its category in the months before and in the launch window, and the
    percentage change of the latter."""
    w = WINDOW_MONTHS
    monthly = (
        order_lines(shop, REALIZED)
        .groupBy("category", "product_id", month_index("order_date").alias("_m"))
        .agg(F.sum("item_total").alias("_rev"))
    )
    category_monthly = monthly.groupBy("category", "_m").agg(F.sum("_rev").alias("_cat_rev"))
    # a month is over once orders of its last day are delivered
    delivered = shop.orders.filter(status_in(REALIZED)).agg(
        F.min(month_index("order_date")).alias("lo"), (month_index(F.date_add(F.max("order_date"), 1)) - 1).alias("hi"))
    bounds = delivered.select(F.struct("lo", "hi").alias("b")).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")

    launch = month_index("launch_date")
    launches = shop.products.select(
        "product_id", "product_name", "category", F.date_format("launch_date", "yyyy-MM").alias("launch_month"),
        launch.alias("_launch"),
    ).filter((F.col("_launch") - w >= lo) & (F.col("_launch") + (w - 1) <= hi))
    months = launches.select(
        "product_id", "category", F.explode(F.sequence(F.lit(-w), F.lit(w - 1))).alias("_offset"), "_launch",
    ).withColumn("_m", F.col("_launch") + F.col("_offset"))

    cat = category_monthly.withColumnRenamed("category", "_cat_key")
    own = monthly.select(F.col("product_id").alias("_own_id"), F.col("_m").alias("_own_m"), F.col("_rev").alias("_own"))
    joined = (
        months.join(cat, (months["category"] == cat["_cat_key"]) & (months["_m"] == cat["_m"]), "left")
        .join(own, (months["product_id"] == own["_own_id"]) & (months["_m"] == own["_own_m"]), "left")
    )
    own_rev = F.coalesce(F.col("_own"), F.lit(0))
    others = F.coalesce(F.col("_cat_rev"), F.lit(0)) - own_rev
    after = F.col("_offset") >= 0
    per_launch = joined.groupBy(months["product_id"]).agg(
        F.sum(F.when(after, own_rev).otherwise(0)).alias("_new"),
        F.sum(F.when(~after, others).otherwise(0)).alias("_before"),
        F.sum(F.when(after, others).otherwise(0)).alias("_after"),
    )
    return launches.join(per_launch, "product_id").select(
        "product_id", "product_name", "category", "launch_month",
        money("_new").alias("new_product_revenue"),
        money("_before").alias("others_revenue_before"),
        money("_after").alias("others_revenue_after"),
        pct(F.col("_after") - F.col("_before"), "_before").alias("others_change_pct"),
    )


PRODUCT_CANNIBALISATION_BY_LAUNCH_SQL = f"""
WITH m AS (SELECT category, product_id, year(order_date) * 12 + month(order_date) AS mi, sum(item_total) AS rev
           FROM ({SQL_LINES}) l WHERE order_status = 'Delivered' GROUP BY 1, 2, 3),
     d AS (SELECT min(order_date) AS first, max(order_date) + 1 AS after FROM shop_orders WHERE order_status = 'Delivered'),
     b AS (SELECT year(first) * 12 + month(first) AS lo, year(after) * 12 + month(after) - 1 AS hi FROM d),
     k AS (SELECT p.product_id, p.product_name, p.category, p.launch_date,
                  year(p.launch_date) * 12 + month(p.launch_date) AS lm
           FROM products p, b
           WHERE year(p.launch_date) * 12 + month(p.launch_date) - {WINDOW_MONTHS} >= b.lo
             AND year(p.launch_date) * 12 + month(p.launch_date) + {WINDOW_MONTHS - 1} <= b.hi),
     s AS (SELECT k.*,
                  coalesce((SELECT sum(rev) FROM m WHERE m.product_id = k.product_id
                            AND m.mi BETWEEN k.lm AND k.lm + {WINDOW_MONTHS - 1}), 0) AS new_rev,
                  coalesce((SELECT sum(rev) FROM m WHERE m.category = k.category AND m.product_id <> k.product_id
                            AND m.mi BETWEEN k.lm - {WINDOW_MONTHS} AND k.lm - 1), 0) AS before_rev,
                  coalesce((SELECT sum(rev) FROM m WHERE m.category = k.category AND m.product_id <> k.product_id
                            AND m.mi BETWEEN k.lm AND k.lm + {WINDOW_MONTHS - 1}), 0) AS after_rev
           FROM k)
SELECT product_id, product_name, category, strftime(launch_date, '%Y-%m') AS launch_month,
       CAST(new_rev AS DOUBLE) AS new_product_revenue, CAST(before_rev AS DOUBLE) AS others_revenue_before,
       CAST(after_rev AS DOUBLE) AS others_revenue_after,
       {sql_pct('after_rev - before_rev', 'before_rev')} AS others_change_pct
FROM s
"""
