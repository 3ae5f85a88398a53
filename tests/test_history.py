"""The status history against plain SQL, for whole and late feeds, and what an update writes."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shoplens.plans import history
from shoplens.sources.tables import SCHEMAS, Shop
from shoplens.testing import compare

T0 = datetime(2024, 5, 1)


def _feed(spark, rows):
    """Made-up events (event_id, order_id, status, hours after T0)."""
    return spark.createDataFrame([(e, o, s, T0 + timedelta(hours=h), T0, "shop", None) for e, o, s, h in rows], SCHEMAS["order_status_log"])


def _periods(df, order_id):
    hour = lambda t: t and (t - T0).total_seconds() / 3600
    return sorted((hour(r.valid_from), hour(r.valid_to), r.status) for r in df.where(F.col("order_id") == order_id).collect())


def test_parts_of_a_feed_in_any_order(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "WHOLE_EVERY", 3)
    root = os.path.join(data_dir, "sf0.001")
    feed = Shop.read(spark, root).status_log
    for part in (3, 0, 4, 2, 1):
        # some events come twice
        got = history.update_status_history(feed.where(F.crc32(F.col("event_id").cast("string")) % 5 <= part if part == 2 else
                                                       F.crc32(F.col("event_id").cast("string")) % 5 == part), str(tmp_path / "store"))
    ok, msg = compare(got, history.ORDER_STATUS_HISTORY_SQL, root)
    assert ok, msg
    assert history.statuses_at(got, "2100-01-01").count() == feed.select("order_id").distinct().count()


def test_late_events_correct_only_their_orders(spark, tmp_path):
    store = str(tmp_path / "store")
    first = [(1, 7, "Shipped", 0), (2, 7, "Shipped", 5), (3, 8, "Shipped", 1), (4, 8, "Delivered", 9)]
    history.update_status_history(_feed(spark, first), store)
    assert not os.path.exists(f"{store}/v=2")
    history.update_status_history(_feed(spark, first[:2]), store)
    assert not os.path.exists(f"{store}/v=2")  # nothing new
    # what happened between two equal statuses splits their period; of equal times the higher id counts
    late = history.update_status_history(_feed(spark, [(9, 7, "Cancelled", 2), (6, 7, "Returned", 2), (0, 8, "Returned", 9)]), store)
    assert _periods(late, 7) == [(0, 2, "Shipped"), (2, 5, "Cancelled"), (5, None, "Shipped")]
    assert _periods(late, 8) == [(1, 9, "Shipped"), (9, None, "Delivered")]
    assert {r.order_id for r in spark.read.parquet(f"{store}/v=2").collect()} == {7}
