"""Structured Streaming over the order status feed.

A redelivered event repeats its row exactly. Each query:

* drops redeliveries with ``dropDuplicates`` on ``event_id`` where copies would count. No watermark is used:
  a watermark would drop a genuine event that arrives after much newer ones, and
  the result must not depend on arrival order. The seen ids live in the state store
  (RocksDB, on local disk and checkpointed), partitioned by ``event_id``;
* keeps what it needs in Spark's state store (per day and status, or per order),
  with event time used only as data, so events that happened long ago still count;
* writes each micro-batch through ``foreachBatch`` into its own ``batch_id``
  partition. A replay after a restart from the checkpoint rewrites the same
  partition, so nothing is counted twice, and the result is read as the latest row
  per key over all batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.measures import money
from shoplens.operators.ranking import with_total
from shoplens.session import lasting_dir
from shoplens.sources.files import matching
from shoplens.sources.tables import SCHEMAS

FEED = "order_status_log"
LATE_AFTER_HOURS = 24
MICROS_PER_HOUR = 3600.0 * 1_000_000
SLOW_DELIVERY_HOURS = 120
OVERDUE_HOURS = 120
# What ends a shipment, whatever happened to the parcel.
CLOSING = ("Delivered", "Returned", "Cancelled")


def read_feed(spark: SparkSession, folder: str, names: str = f"{FEED}*.parquet",
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The status feed in ``folder`` as a stream.

    ``names`` matches single files, tables that Spark wrote as folders of part files, or
    both. A feed that matches nothing raises FileNotFoundError.
    """
    if not matching(spark, f"{folder}/{names}"):
        raise FileNotFoundError(f"no status feed matches {folder}/{names}")
    reader = spark.readStream.schema(SCHEMAS[FEED])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{names}")


def distinct_events(feed: DataFrame) -> DataFrame:
    """Each event once per ``event_id``, whatever the order and timing of copies."""
    return feed.dropDuplicates(["event_id"])


def hours_between(start: str, end: str) -> Column:
    """Hours from one zone-less time to another; the session's time zone plays no part."""
    gap = F.col(end) - F.col(start)
    part = lambda unit: F.extract(F.lit(unit), gap)
    whole = (part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return (whole.cast("long") * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")) / MICROS_PER_HOUR


def run_to_table(stream: DataFrame, table: str, checkpoint: str, mode: str = "update") -> None:
    """Run ``stream`` over everything available, writing each batch to
    ``table/batch_id=N`` (replaced if the batch is replayed)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    q = (stream.writeStream.outputMode(mode).foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).start())
    try:
        q.processAllAvailable()
    finally:
        q.stop()


def latest_per_key(spark: SparkSession, table: str, keys: list[str], values: list[str]) -> DataFrame:
    """For update-mode output: each key's row from the most recent batch."""
    t = spark.read.parquet(table)
    best = t.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])


class FeedQuery:
    """Where one streaming query over one feed folder keeps its checkpoint and output."""

    def __init__(self, spark: SparkSession, name: str, folder: str, state_dir: str | None = None):
        self.spark = spark
        tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
        base = state_dir or f"{lasting_dir(spark)}/shoplens/streams/{name}/{tag}"
        self.table = f"{base}/table"
        self.checkpoint = f"{base}/checkpoint"

    def run(self, stream: DataFrame, mode: str = "update") -> None:
        run_to_table(stream, self.table, self.checkpoint, mode)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _has_output(spark: SparkSession, table: str) -> bool:
    """Whether any batch has been written."""
    return bool(matching(spark, f"{table}/batch_id=*/_SUCCESS"))


# ---------------------------------------------------------------- queries


def status_daily_counts(spark: SparkSession, folder: str, state_dir: str | None = None,
                        feed: DataFrame | None = None) -> DataFrame:
    """Distinct events per day (of event time, so late events count on their day) and status."""
    q = FeedQuery(spark, "status_daily_counts", folder, state_dir)
    events = distinct_events(feed if feed is not None else read_feed(spark, folder))
    agg = events.groupBy(F.to_date("event_time").alias("event_date"), "status").agg(
        F.count(F.lit(1)).alias("events"))
    q.run(agg)
    if not _has_output(spark, q.table):
        return _empty(spark, "event_date date, status string, events bigint")
    return latest_per_key(spark, q.table, ["event_date", "status"], ["events"])


STATUS_DAILY_COUNTS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, status, count(DISTINCT event_id) AS events
FROM order_status_log GROUP BY 1, 2
"""


def late_events(spark: SparkSession, folder: str, state_dir: str | None = None,
                feed: DataFrame | None = None) -> DataFrame:
    """Quarantine of events that arrived more than 24 hours after they happened."""
    q = FeedQuery(spark, "late_events", folder, state_dir)
    lag = hours_between("event_time", "ingested_at")
    # few events are late, so only their ids are kept to drop redeliveries
    events = distinct_events((feed if feed is not None else read_feed(spark, folder)).filter(lag > LATE_AFTER_HOURS))
    late = events.select("event_id", "order_id", "status", "event_time", lag.alias("lateness_hours"))
    q.run(late, mode="append")
    if not _has_output(spark, q.table):
        return _empty(spark, "event_id bigint, order_id bigint, status string, event_time timestamp_ntz, "
                             "lateness_hours double")
    return spark.read.parquet(q.table).drop("batch_id")


LATE_EVENTS_SQL = """
SELECT DISTINCT event_id, order_id, status, event_time,
       (epoch_us(ingested_at) - epoch_us(event_time)) / 3600000000.0 AS lateness_hours
FROM order_status_log WHERE epoch_us(ingested_at) - epoch_us(event_time) > 86400000000
"""


def order_latest_status(spark: SparkSession, folder: str, state_dir: str | None = None,
                        feed: DataFrame | None = None) -> DataFrame:
    """Latest status per order (latest event time, then highest event id) and its event count.

    A late event replaces the status only when it happened later, because the state
    keeps the maximum of (event_time, event_id) rather than the last arrival.
    """
    q = FeedQuery(spark, "order_latest_status", folder, state_dir)
    events = distinct_events(feed if feed is not None else read_feed(spark, folder))
    agg = events.groupBy("order_id").agg(
        F.max(F.struct("event_time", "event_id", "status")).alias("latest"),
        F.count(F.lit(1)).alias("events"))
    q.run(agg.select("order_id", "latest.status", "latest.event_time", "events"))
    if not _has_output(spark, q.table):
        return _empty(spark, "order_id bigint, status string, event_time timestamp_ntz, events bigint")
    return latest_per_key(spark, q.table, ["order_id"], ["status", "event_time", "events"])


ORDER_LATEST_STATUS_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_status_log),
     r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn,
                  count(*) OVER (PARTITION BY order_id) AS n FROM e)
SELECT order_id, status, event_time, n AS events FROM r WHERE rn = 1
"""


def delivered_revenue_by_day(spark: SparkSession, folder: str, orders: DataFrame,
                             state_dir: str | None = None, feed: DataFrame | None = None) -> DataFrame:
    """Orders reaching delivery per day, with their header value.

    The state keeps each order's earliest delivery, so a late event that happened earlier
    moves the order to its own day. Order headers are joined when the result is read, so a
    header may arrive after its events.
    """
    q = FeedQuery(spark, "delivered_revenue_by_day", folder, state_dir)
    events = feed if feed is not None else read_feed(spark, folder)  # a minimum ignores copies
    q.run(events.filter(F.col("status") == "Delivered").groupBy("order_id").agg(F.min("event_time").alias("delivered_at")))
    if not _has_output(spark, q.table):
        return _empty(spark, "delivery_date date, delivered_orders bigint, delivered_value double")
    latest = latest_per_key(spark, q.table, ["order_id"], ["delivered_at"]).join(
        orders.select("order_id", "gross_amount"), "order_id")
    return latest.groupBy(F.to_date("delivered_at").alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), money(F.sum("gross_amount")).alias("delivered_value"))


DELIVERED_REVENUE_BY_DAY_SQL = """
WITH d AS (SELECT order_id, min(event_time) AS t FROM order_status_log WHERE status = 'Delivered' GROUP BY 1)
SELECT CAST(d.t AS DATE) AS delivery_date, count(*) AS delivered_orders,
       CAST(sum(o.gross_amount) AS DOUBLE) AS delivered_value
FROM d JOIN shop_orders o ON o.order_id = d.order_id GROUP BY 1
"""


def shipping_durations(spark: SparkSession, folder: str, state_dir: str | None = None,
                       feed: DataFrame | None = None) -> DataFrame:
    """Hours from first shipment to first delivery per order, summarised per delivery week."""
    q = FeedQuery(spark, "shipping_durations", folder, state_dir)
    events = feed if feed is not None else read_feed(spark, folder)  # a minimum ignores copies
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "Shipped", F.col("event_time"))).alias("shipped_at"),
        F.min(F.when(F.col("status") == "Delivered", F.col("event_time"))).alias("delivered_at"))
    q.run(per_order)
    if not _has_output(spark, q.table):
        return _empty(spark, "week_start date, orders bigint, mean_hours double, max_hours double, slow_orders bigint")
    latest = latest_per_key(spark, q.table, ["order_id"], ["shipped_at", "delivered_at"])
    done = latest.filter(F.col("shipped_at").isNotNull() & F.col("delivered_at").isNotNull()
                         & (F.col("delivered_at") >= F.col("shipped_at")))
    hours = hours_between("shipped_at", "delivered_at")
    week = F.to_date(F.date_trunc("week", F.col("delivered_at")))
    return done.withColumn("_h", hours).groupBy(week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("_h").alias("mean_hours"), F.max("_h").alias("max_hours"),
        F.count(F.when(F.col("_h") > SLOW_DELIVERY_HOURS, 1)).alias("slow_orders"))


SHIPPING_DURATIONS_SQL = """
WITH p AS (SELECT order_id, min(CASE WHEN status = 'Shipped' THEN event_time END) AS s,
                  min(CASE WHEN status = 'Delivered' THEN event_time END) AS d
           FROM order_status_log GROUP BY 1),
     h AS (SELECT d, (epoch_us(d) - epoch_us(s)) / 3600000000.0 AS hours FROM p
           WHERE s IS NOT NULL AND d IS NOT NULL AND d >= s)
SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS orders, avg(hours) AS mean_hours,
       max(hours) AS max_hours, count(CASE WHEN hours > 120 THEN 1 END) AS slow_orders
FROM h GROUP BY 1
"""



def overdue_shipments(spark: SparkSession, folder: str, orders: DataFrame, state_dir: str | None = None,
                      feed: DataFrame | None = None) -> DataFrame:
    """Parcels shipped more than 120 hours ago and not heard of since, with the order's value.

    The state keeps, per order, its first shipment, whether any event closed it and when it was
    last heard of. "Now" is the latest arrival in the whole feed, so it is taken from the state when
    the result is read, as are the headers: an order without one keeps its row.
    """
    q = FeedQuery(spark, "overdue_shipments", folder, state_dir)
    events = feed if feed is not None else read_feed(spark, folder)  # minima and maxima ignore copies
    q.run(events.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "Shipped", F.col("event_time"))).alias("shipped_at"),
        F.max(F.col("status").isin(*CLOSING)).alias("closed"), F.max("ingested_at").alias("heard_at")))
    if not _has_output(spark, q.table):
        return _empty(spark, "order_id bigint, customer_id bigint, shipped_at timestamp_ntz, hours_open double, gross_amount double")
    latest = latest_per_key(spark, q.table, ["order_id"], ["shipped_at", "closed", "heard_at"])
    waiting = with_total(latest.filter(F.col("shipped_at").isNotNull() & ~F.col("closed")), latest.agg(F.max("heard_at").alias("now")))
    late = waiting.withColumn("hours_open", hours_between("shipped_at", "now")).filter(F.col("hours_open") > OVERDUE_HOURS)
    return late.join(orders.select("order_id", "customer_id", "gross_amount"), "order_id", "left").select(
        "order_id", "customer_id", "shipped_at", "hours_open", money("gross_amount").alias("gross_amount"))


OVERDUE_SHIPMENTS_SQL = """
WITH s AS (SELECT order_id, min(CASE WHEN status = 'Shipped' THEN event_time END) AS shipped_at,
                  count(CASE WHEN status IN ('Delivered', 'Returned', 'Cancelled') THEN 1 END) AS closed
           FROM order_status_log GROUP BY 1),
     h AS (SELECT order_id, shipped_at, (epoch_us((SELECT max(ingested_at) FROM order_status_log)) - epoch_us(shipped_at)) / 3600000000.0 AS hours_open
           FROM s WHERE shipped_at IS NOT NULL AND closed = 0)
SELECT h.order_id, o.customer_id, h.shipped_at, h.hours_open, CAST(o.gross_amount AS DOUBLE) AS gross_amount
FROM h LEFT JOIN shop_orders o ON o.order_id = h.order_id WHERE h.hours_open > 120
"""
