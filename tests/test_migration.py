"""Moves between RFM segments on a small made-up shop."""

from datetime import date
from decimal import Decimal

from shoplens.plans import migration
from shoplens.sources.tables import SCHEMAS, Shop
from shoplens.testing import duckdb_rows, normalise


def test_only_the_ranked_metric_is_sorted(spark, tmp_path, monkeypatch):
    """Fewer customers than quintiles at first, ties, nulls, repeated rows, guests and unknown ids."""
    customers = [(i, None, None, None, None, None, None) for i in [*range(1, 13), 5]]
    orders = [(100 * i + k, i, date(2023, 1 + (i // 4 * 3 + 5 * k) % 12, 1 + i), "Delivered" if i % 5 else "In Transit",
               None if i % 3 == 0 else Decimal(10 * (i % 4) - k), None, None) for i in range(1, 13) for k in range(1 + i % 3)]
    orders += [orders[4], (1, None, date(2023, 2, 1), "Delivered", Decimal(5), None, None), (2, 99, date(2024, 6, 1), "Delivered", Decimal(5), None, None),
               (3, 2, None, "Delivered", Decimal(500), None, None), (4, 3, date(2022, 11, 5), "Cancelled", Decimal(5), None, None),
               (5, 7, date(2024, 2, 9), "Delivered", Decimal(5), None, None)]
    for name, rows in (("customers", customers), ("shop_orders", orders)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    ranked, positions = [], migration.positions
    monkeypatch.setattr(migration, "positions", lambda df, *a, **b: ranked.append(df.columns) or positions(df, *a, **b))
    got = migration.rfm_segment_migration(Shop.read(spark, str(tmp_path)))
    assert ranked == [["quarter", metric, "customer_id"] for metric in ("latest", "orders", "amount")]
    columns, want = duckdb_rows(migration.RFM_SEGMENT_MIGRATION_SQL, str(tmp_path), ("customers", "shop_orders"))
    assert got.columns == columns and len(want) > 8
    assert normalise(map(tuple, got.collect())) == normalise(want)


def test_no_active_order_gives_no_move(spark):
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("customers", "shop_orders")}
    assert migration.rfm_segment_migration(Shop.from_frames(spark, **tables)).count() == 0
