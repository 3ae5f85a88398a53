"""How customers go on after a first purchase: when they order again, and which categories they add."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import ACTIVE, status_in
from shoplens.functions.sql_text import SQL_LINES
from shoplens.operators.lines import order_lines
from shoplens.operators.ranking import with_total
from shoplens.session import checkpointed
from shoplens.sources.tables import Shop


def second_order_curve(shop: Shop) -> DataFrame:
    """Share of first-time buyers that have ordered again after so many days, by first category.

    Customers who haven't come back yet count only for the days they have had (Kaplan-Meier).
    Each customer's order days and each category's waits are bounded by the calendar, so the
    windows stay small whatever the number of orders.
    """
    orders = shop.orders.filter(status_in(ACTIVE)).select("order_id", "customer_id", "order_date")
    known = orders.where(F.col("customer_id").isNotNull())
    visits = known.groupBy("customer_id").agg(F.slice(F.array_sort(F.collect_set("order_date")), 1, 2).alias("days"))
    start, back = F.col("days")[0], F.get("days", F.lit(1))
    waits = with_total(visits, orders.agg(F.max("order_date").alias("latest"))).select(
        "customer_id", start.alias("order_date"), back.isNotNull().alias("returned"),
        F.datediff(F.coalesce(back, "latest"), start).cast("long").alias("days"))
    first = known.join(waits, ["customer_id", "order_date"]).join(shop.items.select("order_id", "product_id"), "order_id")
    categories = first.join(shop.products.select("product_id", "category"), "product_id").select("category", "customer_id", "days", "returned").distinct()

    counts = categories.groupBy("category", "days").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("returned"), 1)).alias("returned"))
    longer = Window.partitionBy("category").orderBy(F.desc("days"))
    shorter = Window.partitionBy("category").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    curve = counts.withColumn("at_risk", F.sum("n").over(longer)).where("returned > 0")
    return curve.select("category", "days", "at_risk", "returned",
                        (100 * (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter))).alias("returned_pct"))


SECOND_ORDER_CURVE_SQL = """
WITH o AS (SELECT order_id, customer_id, order_date FROM shop_orders WHERE order_status IN ('Delivered', 'In Transit')),
     s AS (SELECT customer_id, min(order_date) AS start FROM o WHERE customer_id IS NOT NULL GROUP BY 1),
     b AS (SELECT s.customer_id, start, min(order_date) AS back FROM s LEFT JOIN o ON o.customer_id = s.customer_id AND order_date > start GROUP BY 1, 2),
     c AS (SELECT DISTINCT category, b.customer_id, back IS NOT NULL AS again, coalesce(back, (SELECT max(order_date) FROM o)) - start AS wait
           FROM b JOIN o ON o.customer_id = b.customer_id AND order_date = start
           JOIN order_items i ON i.order_id = o.order_id JOIN products p ON p.product_id = i.product_id),
     d AS (SELECT category, wait AS days, count(*) AS returned FROM c WHERE again GROUP BY 1, 2),
     r AS (SELECT d.*, (SELECT count(*) FROM c WHERE c.category = d.category AND wait >= days) AS at_risk FROM d)
SELECT category, CAST(days AS BIGINT) AS days, at_risk, returned,
       100 * (1 - product(1 - returned / at_risk) OVER (PARTITION BY category ORDER BY days)) AS returned_pct
FROM r
"""

#: A path is reported if one in so many customers follows it.
ONE_IN = 50


def category_adoption_paths(shop: Shop) -> DataFrame:
    """Sequences in which customers add categories, followed by at least 2% of all customers.

    A customer's history is the list of days on which they bought from a category for the first
    time, each with the categories new on that day. Frequent sequences in these histories come
    from PrefixSpan; a sequence that takes two categories from one day is no path. Paths are no
    longer than the number of categories, and every beginning of a path is in the result too.
    """
    lines = order_lines(shop, ACTIVE).where(F.col("customer_id").isNotNull())
    adopted = lines.groupBy("customer_id", "category").agg(F.min("order_date").alias("day"))
    days = adopted.groupBy("customer_id", "day").agg(F.array_sort(F.collect_set("category")).alias("new"))
    histories = days.groupBy("customer_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("day", "new"))), lambda d: d["new"]).alias("sequence"))
    histories = checkpointed(histories.select("sequence"))
    customers, longest = histories.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
    # Slightly below the share, so that rounding can't lose a path exactly at the limit.
    miner = PrefixSpan(minSupport=(1 - 1e-9) / ONE_IN, maxPatternLength=longest or 1, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(histories).where(F.forall("sequence", lambda s: F.size(s) == 1))
    found = found.where(F.col("freq") * ONE_IN >= customers).select(F.flatten("sequence").alias("steps"), F.col("freq").alias("customers"))
    before = found.select(F.col("steps").alias("_before"), F.col("customers").alias("_came"))
    paths = found.where(F.size("steps") > 1).join(before, F.slice("steps", 1, F.size("steps") - 1) == F.col("_before"))
    return paths.select(F.array_join("steps", " > ").alias("path"), F.size("steps").alias("path_length"), "customers",
                        (100 * F.col("customers") / F.col("_came")).alias("next_pct"))


CATEGORY_ADOPTION_PATHS_SQL = f"""
WITH RECURSIVE l AS ({SQL_LINES}),
     a AS (SELECT customer_id, category, min(order_date) AS day FROM l
           WHERE order_status IN ('Delivered', 'In Transit') AND customer_id IS NOT NULL GROUP BY 1, 2),
     f AS (SELECT customer_id, category AS path, 1 AS path_length, CAST(NULL AS VARCHAR) AS beginning, day FROM a
           UNION ALL SELECT f.customer_id, path || ' > ' || category, path_length + 1, path, a.day
           FROM f JOIN a ON a.customer_id = f.customer_id AND a.day > f.day),
     n AS (SELECT path, path_length, beginning, count(*) AS customers FROM f GROUP BY 1, 2, 3)
SELECT n.path, n.path_length, n.customers, 100 * n.customers / b.customers AS next_pct
FROM n JOIN n b ON b.path = n.beginning
WHERE 50 * n.customers >= (SELECT count(DISTINCT customer_id) FROM a)
"""
