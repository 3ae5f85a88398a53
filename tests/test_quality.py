"""Data-quality checks: splits keep every row once; cleaning is idempotent."""

import os

from pyspark.sql import functions as F

from shoplens.plans import approx
from shoplens.sources.tables import Shop


def _root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_approximate_reports_stay_within_bounds(spark, data_dir):
    shop = Shop.read(spark, os.path.join(data_dir, "sf0.01"))
    est = {r.month: r.customers_estimate for r in approx.approx_distinct_customers_by_month(shop).collect()}
    active = shop.orders.filter(F.col("order_status").isin("Delivered", "In Transit") & F.col("customer_id").isNotNull())
    exact = {r.month: r.n for r in active.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.03 * exact[m] for m in exact)

    q = {r.month: r for r in approx.approx_order_value_quantiles(shop).collect()}
    delivered = shop.orders.filter((F.col("order_status") == "Delivered") & F.col("gross_amount").isNotNull())
    values = {}
    for r in delivered.select(F.date_format("order_date", "yyyy-MM").alias("m"), F.col("gross_amount").cast("double")
                              .alias("v")).collect():
        values.setdefault(r.m, []).append(r.v)
    for m, vs in values.items():
        n = len(vs)
        for level, got in ((0.5, q[m].p50), (0.9, q[m].p90), (0.99, q[m].p99)):
            below = sum(1 for v in vs if v <= got)
            assert got in vs and (level - 0.01) * n <= below <= (level + 0.01) * n + 1

    heavy = {r.product_id: r.line_share_estimate for r in approx.approx_heavy_products(shop).collect()}
    total = shop.items.count()
    shares = {r.product_id: 100.0 * r["count"] / total for r in shop.items.groupBy("product_id").count().collect()}
    assert all(p in heavy for p, s in shares.items() if s >= 1.0)
    assert all(shares[p] >= 0.9 and abs(heavy[p] - shares[p]) <= 0.1 for p in heavy)
