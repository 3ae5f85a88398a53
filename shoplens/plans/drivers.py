"""Why revenue and returns move: yearly change by units, prices and range, and weeks with bad batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import ELIGIBLE, REALIZED
from shoplens.functions.sql_text import SQL_LINES
from shoplens.operators.lines import order_lines
from shoplens.operators.ranking import with_total
from shoplens.sources.tables import Shop


def revenue_change_drivers(shop: Shop) -> DataFrame:
    """Each category's yearly change in delivered revenue, split into units, prices and range.

    Lines are summed per product and year first. Each sum then counts twice, for its own year
    and as the year before of the next one, so two years of a product meet without a join.
    Products with units in both years have a volume and a price effect; the revenue that all
    others gain or lose is the range effect. The three add up to the change.
    """
    lines = order_lines(shop, REALIZED).where(F.col("item_total").isNotNull())
    sums = lines.groupBy("product_id", "category", F.year("order_date").alias("year")).agg(
        F.sum("quantity").alias("units"), F.sum("item_total").cast("double").alias("revenue"))
    years = sums.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    twice = sums.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("year", F.col("year") + F.col("later"))
    of = lambda value, later: F.coalesce(F.sum(F.when(F.col("later") == later, F.col(value))), F.lit(0))
    pairs = twice.groupBy("product_id", "category", "year").agg(
        of("units", 0).alias("units"), of("revenue", 0).alias("revenue"),
        of("units", 1).alias("prev_units"), of("revenue", 1).alias("prev_revenue"))
    stayed = (F.col("units") > 0) & (F.col("prev_units") > 0)
    at_old_price = F.col("prev_revenue") * F.col("units") / F.when(stayed, F.col("prev_units"))
    total = lambda condition, effect: F.coalesce(F.sum(F.when(condition, effect)), F.lit(0.0))
    return (with_total(pairs, years).where("year > first_year AND year <= last_year").groupBy("category", "year").agg(
        F.sum("prev_revenue").alias("prev_revenue"), F.sum("revenue").alias("revenue"),
        total(stayed, at_old_price - F.col("prev_revenue")).alias("volume_effect"),
        total(stayed, F.col("revenue") - at_old_price).alias("price_effect"),
        total(~stayed, F.col("revenue") - F.col("prev_revenue")).alias("range_effect")))


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH l AS ({SQL_LINES}),
     s AS (SELECT product_id, category, year(order_date) AS y, sum(quantity) AS units, CAST(sum(item_total) AS DOUBLE) AS revenue
           FROM l WHERE order_status = 'Delivered' AND item_total IS NOT NULL GROUP BY ALL),
     n AS (SELECT coalesce(a.category, b.category) AS category, coalesce(a.y, b.y + 1) AS y,
                  coalesce(a.units, 0) AS u, coalesce(a.revenue, 0) AS r, coalesce(b.units, 0) AS pu, coalesce(b.revenue, 0) AS pr
           FROM s a FULL JOIN s b ON a.product_id = b.product_id AND a.y = b.y + 1),
     e AS (SELECT *, CASE WHEN u > 0 AND pu > 0 THEN (u - pu) * (pr / pu) ELSE 0 END AS v,
                  CASE WHEN u > 0 AND pu > 0 THEN (r / u - pr / pu) * u ELSE 0 END AS p,
                  CASE WHEN u > 0 AND pu > 0 THEN 0 ELSE r - pr END AS g
           FROM n WHERE y > (SELECT min(y) FROM s) AND y <= (SELECT max(y) FROM s))
SELECT category, CAST(y AS INT) AS year, sum(pr) AS prev_revenue, sum(r) AS revenue,
       sum(v) AS volume_effect, sum(p) AS price_effect, sum(g) AS range_effect
FROM e GROUP BY 1, 2
"""

#: A week stands out with this many returned lines, and this many standard deviations above the usual.
LEAST_RETURNED, DEVIATIONS = 5, 3


def bad_batch_weeks(shop: Shop) -> DataFrame:
    """Weeks in which far more of a product's lines came back than its usual rate lets expect.

    A product's usual rate p is over all weeks. Of a week's n lines, more than
    n * p + 3 * sqrt(n * p * (1 - p)) must have come back. Both sides are compared as whole
    numbers, multiplied out, so a week exactly at the limit never gets in by rounding.
    """
    lines = order_lines(shop, ELIGIBLE).withColumn("week_start", F.to_date(F.date_trunc("week", "order_date")))
    weeks = lines.groupBy("product_id", "product_name", "week_start").agg(
        F.count(F.lit(1)).alias("eligible_lines"), F.count(F.when(F.col("order_status") == "Returned", 1)).alias("returned_lines"))
    product = Window.partitionBy("product_id")
    whole = lambda c: c.cast("decimal(19,0)")
    n, back = whole(F.col("eligible_lines")), whole(F.col("returned_lines"))
    lines_of, back_of = whole(F.sum("eligible_lines").over(product)), whole(F.sum("returned_lines").over(product))
    w = weeks.select("*", n.alias("n"), back.alias("back"), lines_of.alias("all_lines"), back_of.alias("all_back"))
    above = whole(F.expr("back * all_lines - n * all_back"))
    limit = DEVIATIONS**2 * whole(F.expr("n * all_back")) * whole(F.expr("all_lines - all_back"))
    return w.where((F.col("returned_lines") >= LEAST_RETURNED) & (above > 0) & (above * above > limit)).select(
        "product_id", "week_start", "product_name", "eligible_lines", "returned_lines",
        (F.col("eligible_lines") * (F.col("all_back").cast("double") / F.col("all_lines").cast("double"))).alias("expected_lines"))


BAD_BATCH_WEEKS_SQL = f"""
WITH l AS ({SQL_LINES}),
     w AS (SELECT product_id, product_name, CAST(date_trunc('week', order_date) AS DATE) AS week_start, count(*) AS n,
                  count(*) FILTER (order_status = 'Returned') AS r
           FROM l WHERE order_status IN ('Delivered', 'Returned') GROUP BY ALL),
     t AS (SELECT product_id AS pid, CAST(sum(n) AS HUGEINT) AS tn, CAST(sum(r) AS HUGEINT) AS tr FROM w GROUP BY 1)
SELECT product_id, week_start, product_name, n AS eligible_lines, r AS returned_lines, n * (CAST(tr AS DOUBLE) / tn) AS expected_lines
FROM w JOIN t ON pid = product_id
WHERE r >= 5 AND r * tn > n * tr AND (r * tn - n * tr) * (r * tn - n * tr) > 9 * n * tr * (tn - tr)
"""
