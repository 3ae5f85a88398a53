"""How each month's delivered revenue still changes after month end.

The table holds one row per order month and month of knowledge, as the status feed stood at
that month's end. It is partitioned by month of knowledge, and every partition carries a stamp
of all events and orders that it rests on. A later run rewrites the partitions whose stamp is no
longer right, which are those that new events arrived in; a run that stopped half way leaves
partitions with old stamps, so the next one does them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import money, month_label
from shoplens.operators.ranking import with_total
from shoplens.session import checkpointed
from shoplens.sources.files import matching
from shoplens.sources.tables import Shop

_TABLE = "month string, delivered_orders long, revenue decimal(38,2), before decimal(38,2), stamp decimal(38,0), known_at string"


def _known_events(shop: Shop) -> DataFrame:
    """Per order and month of knowledge, the latest of the events that arrived in it.

    Events that arrived before the order's own month count from that month on. Copies of an
    event fall together.
    """
    orders = shop.orders.select("order_id", month_label().alias("month"), "gross_amount")
    events = shop.status_log.select("order_id", "event_time", "event_id", "status", month_label("ingested_at").alias("arrived"))
    return events.join(orders, "order_id").groupBy("order_id", "month", "gross_amount", F.greatest("month", "arrived").alias("known_at")).agg(
        F.max(F.struct("event_time", "event_id", "status")).alias("event"))


def _stamps(shop: Shop, known: DataFrame, months: DataFrame) -> DataFrame:
    """Per month of knowledge a sum over all orders and events up to its end, in any order."""
    total = lambda *c: F.sum(F.xxhash64(*c).cast("decimal(38,0)")).alias("stamp")
    facts = known.groupBy("known_at").agg(total("order_id", "event")).unionByName(
        shop.orders.groupBy(month_label().alias("known_at")).agg(total("order_id", "gross_amount")))
    sums = months.select("known_at").distinct().join(facts.groupBy("known_at").agg(F.sum("stamp").alias("stamp")), "known_at", "full_outer")
    # one row per calendar month
    so_far = Window.partitionBy(F.lit(0)).orderBy("known_at")
    return sums.select("known_at", F.sum("stamp").over(so_far).alias("stamp"))


def _restated(known: DataFrame, months: DataFrame) -> DataFrame:
    """Delivered orders and their revenue per order month, at the end of each month of knowledge.

    Every order adds to the months in which it starts or stops being delivered; running totals
    of these changes are the figures.
    """
    order = Window.partitionBy("order_id").orderBy("known_at")
    delivered = (F.max("event").over(order)["status"].eqNullSafe("Delivered")).cast("int")
    states = known.select("order_id", "month", "gross_amount", "known_at", delivered.alias("now"))
    moves = states.withColumn("move", F.col("now") - F.coalesce(F.lag("now").over(order), F.lit(0))).where("move != 0")
    sums = moves.groupBy("month", "known_at").agg(
        F.sum("move").alias("orders"), F.sum(F.coalesce("gross_amount", F.lit(0)) * F.col("move")).alias("amount"))
    so_far = Window.partitionBy("month").orderBy("known_at")
    total = lambda c, kind: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind)
    rows = months.join(sums, ["month", "known_at"], "left").select(
        "month", "known_at", total("orders", "long").alias("delivered_orders"), total("amount", "decimal(38,2)").alias("revenue"))
    return rows.withColumn("before", F.lag("revenue").over(so_far))


def restate_monthly_revenue(shop: Shop, table: str) -> DataFrame:
    """Bring the restatement table at ``table`` up to date and return it.

    change is NULL in an order month's first month of knowledge. Months without a delivered
    order have 0. An empty feed or an empty order table gives an empty result.
    """
    spark = shop.spark
    last = shop.status_log.agg(F.date_trunc("month", F.max("ingested_at")).cast("date").alias("last"))
    starts = with_total(shop.orders.select(F.trunc("order_date", "month").alias("start")).distinct(), last).where("start <= last")
    months = checkpointed(starts.select(month_label("start").alias("month"), F.explode(F.expr("sequence(start, last, interval 1 month)")).alias("at"))
                          .select("month", month_label("at").alias("known_at")))
    known = checkpointed(_known_events(shop))
    stamps = checkpointed(_stamps(shop, known, months).join(months.select("known_at").distinct(), "known_at", "left_semi"))

    read = lambda: spark.read.schema(_TABLE).parquet(table)
    stale = stamps
    if matching(spark, f"{table}/known_at=*"):
        stale = stamps.join(read().select("known_at", "stamp").distinct(), ["known_at", "stamp"], "left_anti")
    # a short list of calendar months
    redo = [r["known_at"] for r in stale.collect()]
    if redo:
        rows = _restated(known, months).where(F.col("known_at").isin(redo)).join(stamps, "known_at")
        (rows.select("month", "delivered_orders", "revenue", "before", "stamp", "known_at").repartition("known_at")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("known_at").parquet(table))
    elif stamps.isEmpty():
        return spark.createDataFrame([], "month string, known_at string, delivered_orders long, realized_revenue double, change double")
    return read().join(stamps, ["known_at", "stamp"], "left_semi").select(
        "month", "known_at", "delivered_orders", money("revenue").alias("realized_revenue"),
        money(F.col("revenue") - F.col("before")).alias("change"))


RESTATE_MONTHLY_REVENUE_SQL = """
WITH e AS (SELECT DISTINCT event_id, order_id, status, event_time, date_trunc('month', ingested_at) AS arrived FROM order_status_log),
     m AS (SELECT DISTINCT date_trunc('month', order_date) AS month FROM shop_orders),
     k AS (SELECT month, unnest(generate_series(CAST(month AS TIMESTAMP), CAST((SELECT max(arrived) FROM e) AS TIMESTAMP), INTERVAL 1 MONTH)) AS known_at FROM m),
     s AS (SELECT known_at, e.order_id, arg_max(status, (event_time, event_id)) AS status
           FROM (SELECT DISTINCT known_at FROM k) JOIN e ON arrived <= known_at GROUP BY 1, 2),
     d AS (SELECT date_trunc('month', order_date) AS month, known_at, count(*) AS n, sum(gross_amount) AS revenue
           FROM s JOIN shop_orders o ON o.order_id = s.order_id WHERE status = 'Delivered' GROUP BY 1, 2),
     r AS (SELECT k.month, k.known_at, coalesce(n, 0) AS n, coalesce(revenue, 0) AS revenue
           FROM k LEFT JOIN d ON d.month = k.month AND d.known_at = k.known_at)
SELECT strftime(month, '%Y-%m') AS month, strftime(known_at, '%Y-%m') AS known_at, n AS delivered_orders, CAST(revenue AS DOUBLE) AS realized_revenue,
       CAST(revenue - lag(revenue) OVER (PARTITION BY month ORDER BY known_at) AS DOUBLE) AS change
FROM r
"""
