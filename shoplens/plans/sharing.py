"""A copy of the shop's data for outside analysts.

Names, free text and rare customer profiles are left out and all ids of persons, orders, returns
and reviews are replaced, alike in all tables. Everything that the sales reports add up stays.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import col_of
from shoplens.plans.dataset import TABLES, published_versions
from shoplens.plans.quality import CLEAN_CUSTOMERS_SQL, standardised_customers
from shoplens.sources.tables import Shop, table_path

PROFILE = ("city", "state", "age_group", "gender")
#: Every profile that is published belongs to at least so many customers.
LEAST_CUSTOMERS = 10
#: Ids that are replaced, and what is left out of each table.
REPLACED = ("customer_id", "order_id", "return_id", "review_id")
LEFT_OUT = {"customers": ("customer_name", "signup_date"), "product_returns": ("return_reason",), "reviews": ("title", "review_text")}


def new_id(old: Column | str, key: str) -> Column:
    """A 64-bit id in place of another; no two are the same, and only the key leads back.

    The halves of the number are mixed in four rounds with SHA-256 under the key, which is a
    permutation of all 64-bit numbers, so no table of old and new ids is needed. NULL stays NULL.
    """
    left, right = F.shiftrightunsigned(col_of(old), 32), col_of(old).bitwiseAND(0xFFFFFFFF)
    for turn in range(4):
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(turn), right.cast("string")), 256)
        left, right = right, left.bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"))
    return F.shiftleft(left, 32).bitwiseOR(right)


def common_profiles(customers: DataFrame) -> DataFrame:
    """Customers with the parts of their profile blanked that fewer than ten share.

    City, state, age group and gender are blanked in turn, each for all customers of a present
    combination that is too rare. This is settled on the distinct combinations, which are few
    next to the customers.
    """
    found = customers.groupBy(*PROFILE).agg(F.count(F.lit(1)).alias("_n"))
    found = found.select("_n", *[F.col(c).alias(f"_{c}") for c in PROFILE], *PROFILE)
    for part in PROFILE:
        alike = F.sum("_n").over(Window.partitionBy(*PROFILE))
        found = found.withColumn("_alike", alike).withColumn(part, F.when(F.col("_alike") >= LEAST_CUSTOMERS, F.col(part))).drop("_alike")
    c, f = customers.alias("c"), found.alias("f")
    same = [F.col(f"c.{p}").eqNullSafe(F.col(f"f._{p}")) for p in PROFILE]
    return c.join(f, same).select(*[F.col(f"{'f' if n in PROFILE else 'c'}.{n}").alias(n) for n in customers.columns])


def shared_dataset(spark: SparkSession, root: str) -> Shop | None:
    """The tables of the latest complete copy under ``root``, for any report that needs no left-out column."""
    versions = published_versions(spark, root)
    if not versions:
        return None
    return Shop.from_frames(spark, **{t: spark.read.parquet(table_path(f"{root}/v={versions[-1]}", t)) for t in TABLES})


def publish_shareable_dataset(shop: Shop, root: str) -> DataFrame:
    """Publish the copy as the next version under ``root``; return its customer profiles.

    Each profile has its number of customers and of their orders. Every version has a new random
    key, which is kept nowhere. Rows are written in the order of their new ids, so that their
    place doesn't tell the old ones. A version counts once its report is written, so a run that
    stops half way leaves the one before in use, and the next run replaces what it left.
    """
    spark, key = shop.spark, secrets.token_hex(32)
    versions = published_versions(spark, root)
    path = f"{root}/v={versions[-1] + 1 if versions else 1}"
    for name in TABLES:
        rows = common_profiles(standardised_customers(shop.customers)) if name == "customers" else shop.table(name)
        ids = [c for c in rows.columns if c in REPLACED]
        rows = rows.withColumns({c: new_id(c, f"{key}:{c}") for c in ids}).drop(*LEFT_OUT.get(name, ()))
        (rows.orderBy(ids[0]) if ids else rows).write.mode("overwrite").parquet(table_path(path, name))

    written = lambda name: spark.read.parquet(table_path(path, name))
    orders = written("shop_orders").groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    written("customers").join(orders, "customer_id", "left").groupBy(*PROFILE).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders")).write.mode("overwrite").parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/report")


def _sql_blanked(part: str, before: str) -> str:
    values = ", ".join(f"CASE WHEN count(*) OVER (PARTITION BY {', '.join(PROFILE)}) >= 10 THEN {c} END AS {c}" if c == part else c for c in PROFILE)
    return f"SELECT customer_id, {values} FROM {before}"


PUBLISH_SHAREABLE_DATASET_SQL = f"""
WITH c0 AS ({CLEAN_CUSTOMERS_SQL}),
     c1 AS ({_sql_blanked('city', 'c0')}), c2 AS ({_sql_blanked('state', 'c1')}),
     c3 AS ({_sql_blanked('age_group', 'c2')}), c4 AS ({_sql_blanked('gender', 'c3')}),
     o AS (SELECT customer_id, count(*) AS n FROM shop_orders GROUP BY 1)
SELECT city, state, age_group, gender, count(*) AS customers, CAST(coalesce(sum(n), 0) AS BIGINT) AS orders
FROM c4 LEFT JOIN o ON o.customer_id = c4.customer_id GROUP BY 1, 2, 3, 4
"""
