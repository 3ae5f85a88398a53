"""Approximate aggregates for dashboards that need bounded memory per group.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch; both
merge partial sketches across tasks, so a month with billions of orders keeps a
fixed-size state. Heavy products come from a frequent-items sketch of fixed size per task.
Distinct customers over any span of months come from one stored sketch per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import ACTIVE, REALIZED, month_label, status_in
from shoplens.operators.ranking import with_total
from shoplens.sources.files import matching
from shoplens.sources.tables import Shop

# Relative standard deviation of the distinct-count sketch: 0.5%, so the 3% bound is
# six standard deviations away.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile sketch: error at most n/QUANTILE_ACCURACY ranks.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE_PCT = 1.0
# Products that a frequent-items sketch tracks. A count is off by at most 3.5 / 16384 of all
# lines (the sketch rounds its size up to a power of two): 0.02 percentage points.
TRACKED_PRODUCTS = 10_000
# A product this little below the share, in percentage points, may be one of the heavy ones.
SHARE_MARGIN_PCT = 0.05
# Log2 of the registers of a stored sketch: 32 KB, and a standard error of 0.6%.
SPAN_REGISTERS = 15


def approx_distinct_customers_by_month(shop: Shop) -> DataFrame:
    """Approximate distinct customers with an active order, per month."""
    o = shop.orders.filter(status_in(ACTIVE) & F.col("customer_id").isNotNull())
    return o.groupBy(month_label().alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers_estimate")
    )


def approx_order_value_quantiles(shop: Shop) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivered order value per month."""
    o = shop.orders.filter(status_in(REALIZED) & F.col("gross_amount").isNotNull())
    q = F.percentile_approx("gross_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = o.groupBy(month_label().alias("month")).agg(q.alias("_q"))
    return g.select("month", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_heavy_products(shop: Shop, share_pct: float = HEAVY_SHARE_PCT, tracked: int = TRACKED_PRODUCTS) -> DataFrame:
    """Products holding at least ``share_pct`` percent of all order lines.

    Each task keeps a sketch of its most frequent products, whose size doesn't grow with the
    lines or the catalog, and the sketches are merged. All products of that share are found;
    one just below it may be, too.
    """
    least = share_pct - SHARE_MARGIN_PCT
    most = int(100 / least) + 1  # no more products than that can have the share
    sketch = shop.items.agg(F.call_function("approx_top_k", F.col("product_id"), F.lit(most), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("total"))
    found = sketch.select(F.explode("top").alias("t"), "total")
    share = F.col("t.count") * 100.0 / F.col("total")
    return found.select(F.col("t.item").alias("product_id"), share.alias("line_share_estimate")).filter(F.col("line_share_estimate") >= least)


def refresh_monthly_customers(orders: DataFrame, store: str) -> None:
    """Keep one record per month of the distinct customers with an active order.

    A record holds a sketch and a checksum of the month's customers. Only months whose checksum
    changed are read again and replaced; a month left without orders gets an empty record.
    """
    spark = orders.sparkSession
    active = orders.filter(status_in(ACTIVE) & F.col("customer_id").isNotNull()).select(month_label().alias("month"), "customer_id")
    now = active.groupBy("month").agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64("customer_id").cast("decimal(38,0)"))).alias("checksum"))
    if matching(spark, f"{store}/month=*"):
        old = spark.read.parquet(store).select(F.col("month").cast("string").alias("month"), F.col("checksum").alias("old"))
        now = now.join(old, "month", "full").filter(~F.col("checksum").eqNullSafe(F.col("old"))).drop("old")
    # months are bounded by the calendar
    changed = [tuple(r) for r in now.collect()]
    if not changed:
        return
    changed = F.broadcast(spark.createDataFrame(changed, "month string, checksum string"))
    records = active.join(changed.select("month"), "month", "left_semi").groupBy("month").agg(F.hll_sketch_agg("customer_id", SPAN_REGISTERS).alias("sketch"))
    (changed.join(records, "month", "left").repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(store))


def distinct_customers_by_span(shop: Shop, store: str) -> DataFrame:
    """Approximate distinct customers with an active order, for every span of months.

    Spans are answered from the stored records alone: for each first month the sketches of the
    months after it are merged one by one.
    """
    refresh_monthly_customers(shop.orders, store)
    empty = shop.spark.createDataFrame([], "from_month string, to_month string, customers_estimate double")
    if not matching(shop.spark, f"{store}/month=*"):
        return empty
    records = shop.spark.read.parquet(store).filter(F.col("sketch").isNotNull()).select(F.col("month").cast("string").alias("to_month"), "sketch")
    months = [r["to_month"] for r in records.select("to_month").distinct().collect()]
    firsts = F.filter(F.array(*[F.lit(m) for m in sorted(months)]), lambda m: m <= F.col("to_month"))
    spans = records.withColumn("from_month", F.explode(firsts))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("from_month", "to_month", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("customers_estimate"))
