"""The restatement table: its figures, and which months a later run writes."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplens.plans import restatement
from shoplens.sources.tables import SCHEMAS, Shop
from shoplens.testing import compare

ROOTS = [d for d in (os.path.join(os.environ["TEST_DATA_DIR"], n) for n in ("sf0.001", "odd")) if os.path.isdir(d)]


def _written(table):
    return {p.parent.name: p.name for p in Path(table).glob("known_at=*/*.parquet")}


@pytest.mark.parametrize("root", ROOTS, ids=os.path.basename)
def test_only_months_with_new_events_are_written(spark, root, tmp_path):
    table, shop = str(tmp_path / "restated"), Shop.read(spark, root)
    early = shop.status_log.where("ingested_at < '2024-11-01'")
    before = restatement.restate_monthly_revenue(Shop.from_frames(spark, shop_orders=shop.orders, order_status_log=early), table).collect()
    first = _written(table)
    shuffled = Shop.from_frames(spark, shop_orders=shop.orders, order_status_log=shop.status_log.orderBy(F.rand(3)))
    ok, msg = compare(restatement.restate_monthly_revenue(shuffled, table), restatement.RESTATE_MONTHLY_REVENUE_SQL, root)
    assert ok, msg
    second = _written(table)
    assert {k: second[k] for k in first} == first and len(second) > len(first)
    after = {(r.month, r.known_at): r for r in restatement.restate_monthly_revenue(shop, table).collect()}
    assert all(after[r.month, r.known_at] == r for r in before)
    assert _written(table) == second


def test_a_changed_order_restates_its_months(spark, data_dir, tmp_path):
    root, table = os.path.join(data_dir, "sf0.001"), str(tmp_path / "restated")
    shop = Shop.read(spark, root)
    dearer = shop.orders.withColumn("gross_amount", F.when(F.col("order_date") < "2024-06-01", F.col("gross_amount")).otherwise(
        F.col("gross_amount") + 1).cast("decimal(18,2)"))
    restatement.restate_monthly_revenue(Shop.from_frames(spark, shop_orders=dearer, order_status_log=shop.status_log), table)
    first = _written(table)
    ok, msg = compare(restatement.restate_monthly_revenue(shop, table), restatement.RESTATE_MONTHLY_REVENUE_SQL, root)
    assert ok, msg
    assert {k for k, f in _written(table).items() if first[k] == f} == {k for k in first if k < "known_at=2024-06"}


def test_an_empty_feed_gives_no_rows(spark, data_dir, tmp_path):
    shop = Shop.read(spark, os.path.join(data_dir, "sf0.001"))
    none = spark.createDataFrame([], SCHEMAS["order_status_log"])
    empty = restatement.restate_monthly_revenue(Shop.from_frames(spark, shop_orders=shop.orders, order_status_log=none), str(tmp_path / "t"))
    assert empty.collect() == []
