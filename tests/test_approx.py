"""Sketches against exact counts, and which monthly records a later run replaces."""

import os

from pyspark.sql import functions as F

from shoplens.plans import approx
from shoplens.sources.tables import Shop


def test_heavy_products_of_a_skewed_table(spark):
    # product k takes about 30 / k percent of the lines, among very many rare ones
    lines = spark.range(200_000).select(F.pmod(F.xxhash64("id"), F.lit(10**9)).alias("h"))
    product = F.when(F.col("h") % 10 < 7, (10**9 / (F.col("h") + 1)).cast("long")).otherwise(F.col("h"))
    items = lines.select(product.alias("product_id")).cache()
    exact = {r.product_id: r["count"] / 2000 for r in items.groupBy("product_id").count().where("count > 1000").collect()}
    got = {r.product_id: r.line_share_estimate for r in approx.approx_heavy_products(Shop.from_frames(spark, order_items=items), tracked=2000).collect()}
    assert {p for p, s in exact.items() if s >= 1} <= set(got) <= {p for p, s in exact.items() if s >= 0.9}
    assert all(abs(got[p] - exact[p]) < 0.1 for p in got) and len(got) > 3


def _exact_spans(orders):
    by_month = {}
    for r in orders.where("order_status IN ('Delivered', 'In Transit') AND customer_id IS NOT NULL").select(
            F.date_format("order_date", "yyyy-MM").alias("m"), "customer_id").distinct().collect():
        by_month.setdefault(r.m, set()).add(r.customer_id)
    months, out = sorted(by_month), {}
    for k, a in enumerate(months):
        seen = set()
        for b in months[k:]:
            seen |= by_month[b]
            out[a, b] = len(seen)
    return out


def test_spans_from_stored_months(spark, data_dir, tmp_path):
    orders = Shop.read(spark, os.path.join(data_dir, "sf0.01")).orders
    store = str(tmp_path / "store")
    later = orders.where("date_format(order_date, 'yyyy-MM') <> '2023-02'").withColumn(
        "customer_id", F.when(F.date_format("order_date", "yyyy-MM") == "2024-03", F.col("customer_id") + 10**6).otherwise(F.col("customer_id")))
    files = lambda: {f.path: f.modificationTime for f in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(store).select("path", "modificationTime").collect()}
    before = None
    for some in (orders, later):
        got = {(r.from_month, r.to_month): r.customers_estimate for r in approx.distinct_customers_by_span(Shop.from_frames(spark, shop_orders=some), store).collect()}
        want = _exact_spans(some)
        assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.03 * n for k, n in want.items())
        if before is not None:
            assert {p.split("month=")[1][:7] for p in files().items() - before.items() for p in p[:1]} == {"2023-02", "2024-03"}
        before = files()
