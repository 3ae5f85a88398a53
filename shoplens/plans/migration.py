"""How customers move between RFM segments from quarter to quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import ACTIVE, int_div, status_in
from shoplens.operators.ranking import ntile_from_position, positions, with_total
from shoplens.plans.customers import rfm_label
from shoplens.session import checkpointed
from shoplens.sources.tables import Shop


def _quarter(day: Column) -> Column:
    """Quarters since year 0."""
    return (F.year(day) * 4 + F.quarter(day) - 1).cast("int")


def _last_day(quarter: Column) -> Column:
    return F.last_day(F.make_date(int_div(quarter, F.lit(4)).cast("int"), (quarter % 4 * 3 + 3).cast("int"), F.lit(1)))


def quarterly_metrics(shop: Shop) -> DataFrame:
    """Each customer at the end of every quarter since their first active order: last order
    date, number of orders and amount up to then.

    Orders are summed per customer and quarter first, and the sums then run along the quarters.
    These rows are stored; quarters without an order are filled in each time they are read.
    """
    known = shop.customers.select("customer_id").distinct()
    active = shop.orders.filter(status_in(ACTIVE)).join(known, "customer_id", "left_semi")
    per_quarter = active.groupBy("customer_id", _quarter(F.col("order_date")).alias("quarter")).agg(
        F.max("order_date").alias("latest"), F.count(F.lit(1)).alias("orders"), F.sum("gross_amount").alias("amount"))
    order = Window.partitionBy("customer_id").orderBy("quarter")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    running = checkpointed(per_quarter.filter(F.col("quarter").isNotNull()).select(
        "customer_id", "quarter", "latest", F.sum("orders").over(so_far).alias("orders"), F.sum("amount").over(so_far).alias("amount"),
        (F.lead("quarter").over(order) - 1).alias("until")))
    # The last quarter counts only if the orders reach its end.
    finished = running.agg((_quarter(F.date_add(F.max("latest"), 1)) - 1).alias("finished"))
    filled = with_total(running, finished).filter(F.col("quarter") <= F.col("finished"))
    return filled.withColumn("quarter", F.explode(F.sequence("quarter", F.least("until", "finished")))).drop("until", "finished")


def _quintile_starts(m: DataFrame, sizes: DataFrame, metric: str) -> DataFrame:
    """One row per quarter: with which metric and customer its quintiles 2 to 5 start, NULL for empty ones."""
    ranked = positions(m.select("quarter", metric, "customer_id"), [F.col(metric).asc_nulls_first(), F.col("customer_id").asc()],
                       "_position", within=["quarter"])
    tile = ntile_from_position("_position", "_n")
    starts = ranked.join(sizes, "quarter").filter(tile > ntile_from_position(F.col("_position") - 1, "_n"))
    return starts.groupBy("quarter").agg(
        *[F.min(F.when(tile == k, F.struct(metric, "customer_id"))).alias(f"_{metric}_{k}") for k in range(2, 6)])


def rfm_segment_migration(shop: Shop) -> DataFrame:
    """Number of customers per quarter end, segment at the quarter end before, and segment.

    Quintiles are taken in every snapshot at once: positions come from range partitions over
    snapshot and score, so no snapshot has to fit in one task. Only the metric that is ranked
    moves between tasks. Where each quintile starts then gives every customer's score in place.
    """
    m = quarterly_metrics(shop)
    # one row per snapshot, as are the starts of its quintiles
    sizes = F.broadcast(m.groupBy("quarter").agg(F.count(F.lit(1)).alias("_n")))
    scored = m
    for score, metric in (("r_score", "latest"), ("f_score", "orders"), ("m_score", "amount")):
        reached = [F.coalesce((F.struct(metric, "customer_id") >= F.col(f"_{metric}_{k}")).cast("int"), F.lit(0)) for k in range(2, 6)]
        scored = scored.join(F.broadcast(_quintile_starts(m, sizes, metric)), "quarter").withColumn(score, sum(reached, F.lit(1)))
    labelled = scored.select("customer_id", "quarter", rfm_label().alias("to_segment"))
    before = F.lag("to_segment").over(Window.partitionBy("customer_id").orderBy("quarter"))
    moves = labelled.withColumn("from_segment", before).groupBy("quarter", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    return moves.select(_last_day(F.col("quarter")).alias("snapshot_date"), "from_segment", "to_segment", "customers")


RFM_SEGMENT_MIGRATION_SQL = """
WITH a AS (SELECT o.customer_id, order_date, gross_amount FROM shop_orders o
           WHERE order_status IN ('Delivered', 'In Transit') AND o.customer_id IN (SELECT customer_id FROM customers)),
     d AS (SELECT CAST(unnest(generate_series(date_trunc('quarter', (SELECT min(order_date) FROM a)),
                                              (SELECT max(order_date) FROM a), INTERVAL 3 MONTH)) AS DATE) AS q),
     s AS (SELECT CAST(q + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS snap FROM d),
     m AS (SELECT snap, customer_id, max(order_date) AS r, count(*) AS f, sum(gross_amount) AS m
           FROM s JOIN a ON order_date <= snap WHERE snap <= (SELECT max(order_date) FROM a) GROUP BY 1, 2),
     t AS (SELECT snap, customer_id, ntile(5) OVER (PARTITION BY snap ORDER BY r, customer_id) AS r,
                  ntile(5) OVER (PARTITION BY snap ORDER BY f, customer_id) AS f,
                  ntile(5) OVER (PARTITION BY snap ORDER BY m NULLS FIRST, customer_id) AS m FROM m),
     l AS (SELECT snap, customer_id, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r <= 2 AND f >= 4 THEN 'At Risk'
                                          WHEN r >= 4 AND f <= 2 THEN 'New/Promising' ELSE 'Needs Attention' END AS seg FROM t),
     p AS (SELECT snap, lag(seg) OVER (PARTITION BY customer_id ORDER BY snap) AS prev, seg FROM l)
SELECT snap AS snapshot_date, prev AS from_segment, seg AS to_segment, count(*) AS customers FROM p GROUP BY 1, 2, 3
"""
