"""The status history of orders: which status each order had from when to when.

The store keeps the events that count, each with the end of the period it opens. An update
finds the orders with new events and writes all of their events anew as the next version; a
reader takes each order from the latest version that has it. An event that arrives late thus
corrects the periods it falls into, and no other order is written. Every so often a version
holds all orders, so readers never need more than a few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.plans.incremental import complete_versions, write_version
from shoplens.session import checkpointed

#: Every how many versions all orders are written.
WHOLE_EVERY = 16


def _counting_events(events: DataFrame) -> DataFrame:
    """One event per order and time: that with the highest event_id. Copies fall together."""
    last = events.groupBy("order_id", "event_time").agg(F.max(F.struct("event_id", "status")).alias("e"))
    return last.select("order_id", "event_time", "e.event_id", "e.status")


def _with_periods(events: DataFrame) -> DataFrame:
    """Add whether an event opens a period, and when the next one opens."""
    order = Window.partitionBy("order_id").orderBy("event_time")
    later = Window.partitionBy("order_id").orderBy(F.desc("event_time")).rowsBetween(Window.unboundedPreceding, -1)
    opens = (F.row_number().over(order) == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(order))
    return events.withColumn("opens", opens).withColumn(
        "valid_to", F.last(F.when(F.col("opens"), F.col("event_time")), ignorenulls=True).over(later))


def _stored(spark: SparkSession, store: str) -> DataFrame | None:
    """The latest events of every order, or None before the first update."""
    versions = complete_versions(spark, store)
    if not versions:
        return None
    whole = versions[-1] - (versions[-1] - 1) % WHOLE_EVERY
    rows = spark.read.option("basePath", store).parquet(*[f"{store}/v={v}" for v in versions if v >= whole])
    if versions[-1] == whole:
        return rows.drop("v")
    latest = rows.groupBy("order_id").agg(F.max("v").alias("v"))
    return rows.join(latest, ["order_id", "v"]).drop("v")


def update_status_history(feed: DataFrame, store: str) -> DataFrame:
    """Bring the history in ``store`` up to date with a feed and return it.

    The feed may hold all events or only those since the last update, in any order and with
    copies. Nothing is written if it brings nothing new. An update that stops half way leaves
    the version before in force.
    """
    spark, new = feed.sparkSession, _counting_events(feed)
    known = _stored(spark, store)
    if known is None:
        write_version(_with_periods(new), store)
        return read_status_history(spark, store)
    old = known.select("order_id", "event_time", F.col("event_id").alias("old_id"))
    news = checkpointed(new.join(old, ["order_id", "event_time"], "left").where("old_id IS NULL OR event_id > old_id").drop("old_id"))
    if not news.isEmpty():
        if complete_versions(spark, store)[-1] % WHOLE_EVERY:
            known = known.join(news.select("order_id").distinct(), "order_id", "left_semi")
        events = known.select(*news.columns).unionByName(news)
        write_version(_with_periods(_counting_events(events)), store)
    return read_status_history(spark, store)


def read_status_history(spark: SparkSession, store: str) -> DataFrame:
    """Each order's periods: order_id, status, valid_from and valid_to, which is NULL for the last."""
    return _stored(spark, store).where("opens").select("order_id", "status", F.col("event_time").alias("valid_from"), "valid_to")


def statuses_at(history: DataFrame, moment: str) -> DataFrame:
    """The status that each order had at a moment; orders without one yet are left out."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("order_id", "status")


ORDER_STATUS_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT event_id, order_id, status, event_time FROM order_status_log),
     l AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY order_id, event_time ORDER BY event_id DESC) = 1),
     p AS (SELECT * FROM l QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY event_time))
SELECT order_id, status, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY order_id ORDER BY event_time) AS valid_to
FROM p
"""
