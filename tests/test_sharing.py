"""The copy for outside analysts: profiles, ids, what is left out, and reports that still add up."""

import os

import pytest

from shoplens.plans import sharing
from shoplens.sources.tables import Shop

ROOTS = [d for d in (os.path.join(os.environ["TEST_DATA_DIR"], n) for n in ("sf0.001", "odd")) if os.path.isdir(d)]


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_ids_follow_the_key(spark):
    ids = spark.range(-500, 500).select("id", sharing.new_id("id", "a").alias("a"), sharing.new_id("id", "b").alias("b")).collect()
    assert len({r.a for r in ids}) == 1000
    assert not any(r.a in (r.b, r.id) for r in ids)
    assert spark.sql("SELECT CAST(NULL AS BIGINT) AS id").select(sharing.new_id("id", "a")).first()[0] is None


def test_a_stopped_run_leaves_the_copy_before(spark, data_dir, tmp_path, monkeypatch):
    shop, out = Shop.read(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path / "shared")
    assert sharing.shared_dataset(spark, out) is None
    sharing.publish_shareable_dataset(shop, out)
    before = _rows(sharing.shared_dataset(spark, out).orders)
    broken = Shop.from_frames(spark, **{t: shop.table(t) for t in sharing.TABLES if t != "reviews"})
    with pytest.raises(KeyError):
        sharing.publish_shareable_dataset(broken, out)
    assert _rows(sharing.shared_dataset(spark, out).orders) == before
    sharing.publish_shareable_dataset(shop, out)
    assert sharing.shared_dataset(spark, out).orders.count() == shop.orders.count()
