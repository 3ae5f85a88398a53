"""The status-feed streams against plain SQL over the whole feed, whatever the
arrival order, the cut into batches, or a restart from the checkpoint."""

import os

import pyarrow.parquet as pq
import pytest

from shoplens.sources.tables import Shop
from shoplens.streaming import status_feed as sf
from shoplens.testing import compare

QUERIES = ["status_daily_counts", "late_events", "order_latest_status", "delivered_revenue_by_day",
           "shipping_durations", "overdue_shipments"]


def _split_feed(src_root, dest, parts, shuffle_seed=None, only=None):
    table = pq.read_table(os.path.join(src_root, "order_status_log.parquet"))
    if shuffle_seed is not None:
        import numpy as np

        order = np.random.default_rng(shuffle_seed).permutation(table.num_rows)
        table = table.take(order)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        if only is not None and i not in only:
            continue
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"order_status_log_{i:03d}.parquet"))


def _run(spark, name, folder, root, state):
    feed = sf.read_feed(spark, folder, max_files_per_trigger=1)
    if name in ("delivered_revenue_by_day", "overdue_shipments"):
        return getattr(sf, name)(spark, folder, Shop.read(spark, root).orders, state_dir=state, feed=feed)
    return getattr(sf, name)(spark, folder, state_dir=state, feed=feed)


@pytest.mark.parametrize("name", QUERIES)
def test_shuffled_arrival_in_batches(spark, data_dir, tmp_path, name):
    root = os.path.join(data_dir, "sf0.001")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    _split_feed(root, str(feed_dir), parts=4, shuffle_seed=7)
    df = _run(spark, name, str(feed_dir), root, str(tmp_path / "state"))
    ok, msg = compare(df, getattr(sf, f"{name.upper()}_SQL"), root)
    assert ok, msg


def test_restart_from_checkpoint_counts_once(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    state = str(tmp_path / "state")
    _split_feed(root, str(feed_dir), parts=5, only={0, 1, 2})
    _run(spark, "status_daily_counts", str(feed_dir), root, state)
    # more files arrive; the same query resumes from its checkpoint
    _split_feed(root, str(feed_dir), parts=5, only={3, 4})
    df = _run(spark, "status_daily_counts", str(feed_dir), root, state)
    ok, msg = compare(df, sf.STATUS_DAILY_COUNTS_SQL, root)
    assert ok, msg
    # a rerun with nothing new changes nothing
    again = _run(spark, "status_daily_counts", str(feed_dir), root, state)
    ok, msg = compare(again, sf.STATUS_DAILY_COUNTS_SQL, root)
    assert ok, msg


@pytest.mark.parametrize("name", QUERIES)
def test_feed_written_by_spark_as_a_folder(spark, data_dir, tmp_path, name):
    root, folder = os.path.join(data_dir, "sf0.001"), str(tmp_path / "tables")
    spark.read.parquet(f"{root}/order_status_log.parquet").repartition(3).write.parquet(f"{folder}/order_status_log.parquet")
    ok, msg = compare(_run(spark, name, folder, root, str(tmp_path / "state")), getattr(sf, f"{name.upper()}_SQL"), root)
    assert ok, msg


def test_missing_feed_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        sf.status_daily_counts(spark, str(tmp_path), state_dir=str(tmp_path / "state"))


def test_headers_may_arrive_after_their_events(spark, data_dir, tmp_path):
    root, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")
    orders = Shop.read(spark, root).orders
    sf.delivered_revenue_by_day(spark, root, orders.filter("order_id % 2 = 0"), state_dir=state)
    ok, msg = compare(sf.delivered_revenue_by_day(spark, root, orders, state_dir=state), sf.DELIVERED_REVENUE_BY_DAY_SQL, root)
    assert ok, msg


def test_hours_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    # clocks go forward in Berlin between these times
    sql = "SELECT TIMESTAMP_NTZ '2024-03-30 12:00:00' AS a, TIMESTAMP_NTZ '2024-03-31 12:30:00' AS b"
    try:
        for z in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", z)
            row = spark.sql(sql).select(sf.hours_between("a", "b"), sf.hours_between("b", "a")).first()
            assert tuple(row) == (24.5, -24.5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
