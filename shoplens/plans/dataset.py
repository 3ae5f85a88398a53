"""One consistent clean dataset from the raw exports, published as a whole.

Rejections pass from table to table: the lines, returns and reviews of a rejected order are
rejected with it. All tables of a run lie in one new version folder, under the names that
:class:`Shop` reads, and a version counts only once its report is written. A run that stops
half way leaves the version before in use, and the next run replaces what it left.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import quality, reviews
from shoplens.plans.incremental import MERGE_ORDER_STATUS_UPDATES_SQL, merged_status
from shoplens.session import work_dir
from shoplens.sources.files import matching
from shoplens.sources.tables import Shop, table_path

TABLES = ("customers", "products", "shop_orders", "order_items", "product_returns", "reviews")
COPY = "copy"


def _refer_to(rows: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Add a reason to rows whose product, or whose order if they name one, isn't in the clean tables."""
    p = products.select("product_id", F.lit(True).alias("_p"))
    o = orders.select("order_id", F.lit(True).alias("_o"))
    reason = F.when(F.col("_p").isNull(), "unknown_product").when(F.col("order_id").isNotNull() & F.col("_o").isNull(), "unknown_or_rejected_order")
    checked = rows.join(p, "product_id", "left").join(o, "order_id", "left")
    return checked.withColumn("reason", F.coalesce("reason", reason)).select(*rows.columns)


class _Version:
    """The tables of one version: clean rows under the table's name, the others in quarantine."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, name: str, checked: DataFrame) -> DataFrame:
        """Write rows that have a ``reason`` to quarantine, copies included, and the others as clean.

        Both are read from one written copy of the checked rows, so the checks and their joins run once.
        """
        columns = [c for c in checked.columns if c != "reason"]
        once = f"{work_dir(self.spark)}/checked-{name}-{uuid4().hex}"
        checked.write.parquet(once)
        checked = self.spark.read.schema(checked.schema).parquet(once)
        checked.filter(F.col("reason").isNull()).select(*columns).write.mode("overwrite").parquet(table_path(self.path, name))
        checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(table_path(f"{self.path}/quarantine", name))
        return self.spark.read.parquet(table_path(self.path, name))

    def counts(self, name: str) -> DataFrame:
        clean = self.spark.read.parquet(table_path(self.path, name)).select(F.lit(None).cast("string").alias("reason"))
        rest = self.spark.read.parquet(table_path(f"{self.path}/quarantine", name)).select("reason")
        count = lambda c: F.count(F.when(c, 1))
        return clean.unionByName(rest).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("input_rows"), count(F.col("reason") == COPY).alias("copies"),
            count(F.col("reason") != COPY).alias("rejected_rows"), count(F.col("reason").isNull()).alias("clean_rows"))


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the versions under ``root`` whose report, written last, is there."""
    return sorted(int(re.search(r"/v=(\d+)/report/_SUCCESS$", f)[1]) for f in matching(spark, f"{root}/v=*/report/_SUCCESS"))


def clean_dataset(spark: SparkSession, root: str) -> Shop | None:
    """The tables of the latest complete version under ``root``, for any report to run on."""
    versions = published_versions(spark, root)
    return Shop.read(spark, f"{root}/v={versions[-1]}") if versions else None


def publish_clean_dataset(shop: Shop, root: str) -> DataFrame:
    """Clean the six tables and publish them as the next version; return its row counts per table.

    Orders first take their latest status from the status feed. Customers and products keep all
    rows and are standardised. Orders and lines are held to the checks of
    :mod:`shoplens.plans.quality`; lines of rejected orders go with them. Of a return that was
    exported several times one row stays, and so does the first of a review's submissions.
    """
    spark, none = shop.spark, F.lit(None).cast("string").alias("reason")
    versions = published_versions(spark, root)
    version = _Version(spark, f"{root}/v={versions[-1] + 1 if versions else 1}")
    version.write("customers", quality.standardised_customers(shop.customers).select("*", none))
    products = version.write("products", shop.products.withColumn("category", quality.title_words(F.col("category"))).select("*", none))

    current = Shop.from_frames(spark, customers=shop.customers, products=shop.products, order_items=shop.items,
                               shop_orders=merged_status(shop.orders, shop.status_log))
    status = F.when(F.col("reject_reason").isNull(), F.col("status")).otherwise(F.col("order_status"))
    orders = version.write("shop_orders", quality.check_orders(current).withColumn("order_status", status).select(
        *shop.orders.columns, F.col("reject_reason").alias("reason")))
    kept = orders.select("order_id", F.lit(True).alias("_kept"))
    lines = quality.check_order_items(current).join(kept, "order_id", "left")
    version.write("order_items", lines.select(*shop.items.columns, F.coalesce(
        "reject_reason", F.when(F.col("_kept").isNull(), "rejected_order")).alias("reason")))

    # Rows equal in return_id are copies of each other.
    columns = shop.returns.columns
    grouped = shop.returns.groupBy("return_id").agg(F.min(F.struct(*columns)).alias("r"), F.count(F.lit(1)).alias("n"))
    numbered = grouped.select("r.*", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("k"))
    version.write("product_returns", _refer_to(numbered.select(*columns, F.when(F.col("k") > 1, COPY).alias("reason")), products, orders))
    repeats = reviews.duplicate_reviews(shop).select("review_id", F.lit(COPY).alias("reason"))
    version.write("reviews", _refer_to(shop.reviews.join(repeats, "review_id", "left").select(*shop.reviews.columns, "reason"), products, orders))

    report = f"{version.path}/report"
    counts = [version.counts(t) for t in TABLES]
    whole = counts[0]
    for c in counts[1:]:
        whole = whole.unionByName(c)
    whole.write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)


PUBLISH_CLEAN_DATASET_SQL = f"""
WITH m AS ({MERGE_ORDER_STATUS_UPDATES_SQL}),
     current_orders AS (SELECT s.* EXCLUDE (order_status), m.order_status FROM shop_orders s JOIN m ON m.order_id = s.order_id),
     v AS ({quality.VALIDATE_ORDERS_SQL.replace("FROM shop_orders o", "FROM current_orders o")}),
     good AS (SELECT order_id FROM v WHERE reject_reason IS NULL),
     d AS ({reviews.DUPLICATE_REVIEWS_SQL}),
     r AS (SELECT DISTINCT * FROM product_returns),
     w AS (SELECT * FROM reviews WHERE review_id NOT IN (SELECT review_id FROM d)),
     c AS (SELECT 'customers' AS table_name, count(*) AS input_rows, 0 AS copies, 0 AS rejected_rows FROM customers
           UNION ALL SELECT 'products', count(*), 0, 0 FROM products
           UNION ALL SELECT 'shop_orders', count(*), 0, count(reject_reason) FROM v
           UNION ALL SELECT 'order_items', count(*), 0, count(CASE WHEN order_id IN (FROM good) AND product_id IN (SELECT product_id FROM products)
                     AND quantity > 0 AND unit_price IS NOT NULL AND item_total IS NOT NULL THEN NULL ELSE 1 END) FROM order_items
           UNION ALL SELECT 'product_returns', (SELECT count(*) FROM product_returns), (SELECT count(*) FROM product_returns) - count(*),
                     count(CASE WHEN product_id IN (SELECT product_id FROM products) AND order_id IN (FROM good) THEN NULL ELSE 1 END) FROM r
           UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews), (SELECT count(*) FROM d),
                     count(CASE WHEN product_id IN (SELECT product_id FROM products) AND (order_id IS NULL OR order_id IN (FROM good)) THEN NULL ELSE 1 END) FROM w)
SELECT *, input_rows - copies - rejected_rows AS clean_rows FROM c
"""
