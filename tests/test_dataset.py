"""The clean dataset: its counts, what a stopped run leaves, and reports that run on it."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import dataset, revenue
from shoplens.sources.tables import Shop
from shoplens.testing import compare

ROOTS = [d for d in (os.path.join(os.environ["TEST_DATA_DIR"], n) for n in ("sf0.001", "odd")) if os.path.isdir(d)]


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("root", ROOTS, ids=os.path.basename)
def test_counts_add_up(spark, root, tmp_path):
    report = dataset.publish_clean_dataset(Shop.read(spark, root), str(tmp_path / "data"))
    ok, msg = compare(report, dataset.PUBLISH_CLEAN_DATASET_SQL, root)
    assert ok, msg
    clean = dataset.clean_dataset(spark, str(tmp_path / "data"))
    for r in report.collect():
        assert r.input_rows == r.copies + r.rejected_rows + r.clean_rows
        assert clean.table(r.table_name).count() == r.clean_rows


def test_a_stopped_run_leaves_the_version_before(spark, data_dir, tmp_path, monkeypatch):
    shop, root = Shop.read(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path / "data")
    assert dataset.clean_dataset(spark, root) is None
    first = _rows(dataset.publish_clean_dataset(shop, root))
    before = _rows(revenue.revenue_by_month(dataset.clean_dataset(spark, root)))
    fewer = Shop.from_frames(spark, **{t: shop.table(t) for t in ("customers", "products", "order_items", "product_returns", "reviews", "order_status_log")},
                             shop_orders=shop.orders.where("order_id % 2 = 0"))
    with monkeypatch.context() as patched:
        patched.setattr(dataset, "_refer_to", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            dataset.publish_clean_dataset(fewer, root)
    assert _rows(revenue.revenue_by_month(dataset.clean_dataset(spark, root))) == before
    assert _rows(dataset.publish_clean_dataset(shop, root)) == first  # one copy of each table, nothing of the stopped run
    assert _rows(revenue.revenue_by_month(dataset.clean_dataset(spark, root))) == before


def test_rows_are_checked_once(spark, tmp_path):
    checks = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def reason(order_id):
        checks.add(1)
        return "odd" if order_id % 2 else None

    version = dataset._Version(spark, str(tmp_path / "v=1"))
    clean = version.write("shop_orders", spark.range(6).select(F.col("id").alias("order_id"), reason("id").alias("reason")))
    assert _rows(clean) == [(0,), (2,), (4,)] and checks.value == 6
    assert version.counts("shop_orders").first()[1:] == (6, 0, 3, 3)
