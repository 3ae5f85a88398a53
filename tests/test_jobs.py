"""Module jobs: inputs are checked before any write, every output equals its report,
and a rerun leaves exactly one copy of each output."""

import os
import re
import shutil
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.plans import jobs, revenue
from shoplens.sources.tables import SCHEMAS, SchemaMismatch, Shop
from shoplens.testing import compare


@pytest.mark.parametrize("status", ["Delivered", "Cancelled"])
def test_revenue_reports_add_up_shared_sums(spark, tmp_path, monkeypatch, status):
    """Also with nulls, unknown and repeated ids, and without any delivered order."""
    day = date(2023, 12, 31)
    customer = (1, "Ada", "Pune", "MH", "Female", "18-24", None)
    order = (11, 1, day, status, Decimal("9.50"), Decimal(1), None)
    rows = {"customers": [customer, customer, (2, None, None, None, None, None, None), (3, "Bo", None, "GA", "Male", "18-24", None)],
            "products": [(3, "s", "Soap", "Bath", None, Decimal(2), Decimal(8), None), (3, "s", "Soap", "Gift", None, Decimal(2), Decimal(8), None),
                         (4, "t", None, None, None, None, None, None)],
            "shop_orders": [order, order, (12, 1, date(2024, 1, 1), status, None, Decimal(1), None), (13, None, day, status, Decimal(7), None, None),
                            (14, 99, None, status, Decimal(5), None, None), (15, 2, None, status, Decimal(5), None, None),
                            (16, 3, day, status, None, None, None), (17, 3, day, "Returned", Decimal(90), None, None)],
            "order_items": [(11, 3, 1, Decimal(8), Decimal(8)), (11, 3, 1, Decimal(8), Decimal(8)), (12, 4, 1, None, None), (13, 3, 2, None, Decimal(6)),
                            (14, 4, 1, None, Decimal(5)), (15, 77, 1, None, Decimal(5)), (17, 3, 1, None, Decimal(90)), (88, 3, 1, None, Decimal(1))]}
    for name, some in rows.items():
        spark.createDataFrame(some, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    read, write = {}, jobs.write_table
    monkeypatch.setattr(jobs, "write_table", lambda df, path: read.update({os.path.basename(path): df.inputFiles()}) or write(df, path))
    out = tmp_path / "out"
    jobs.revenue_analysis_job(spark, str(tmp_path), str(out))
    assert {name for name, files in read.items() if any("/_base/revenue/" not in f for f in files)} == {"revenue_top_customer_by_year"}
    shop = Shop.read(spark, str(tmp_path))
    for name, report in jobs.REVENUE_OUTPUTS.items():
        written = spark.read.parquet(str(out / name))
        assert sorted(map(repr, written.collect())) == sorted(map(repr, report(shop).collect())), name


def test_job_fails_before_writing_on_schema_mismatch(spark, data_dir, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    src = os.path.join(data_dir, "sf0.001")
    for t in ("products", "order_items"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), root / f"{t}.parquet")
    # orders written with a column of the wrong type
    bad = spark.read.parquet(os.path.join(src, "shop_orders.parquet"))
    bad.withColumn("gross_amount", bad["gross_amount"].cast("double")).write.parquet(str(root / "shop_orders.parquet"))
    out = tmp_path / "out"
    with pytest.raises(SchemaMismatch):
        jobs.profitability_analysis_job(spark, str(root), str(out))
    assert not out.exists()


def test_enriched_lines_are_partitioned_by_month(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    path = str(tmp_path / "lines")
    df = jobs.write_enriched_order_lines(Shop.read(spark, root), path)
    ok, msg = compare(df, jobs.ENRICHED_ORDER_LINES_SQL, root)
    assert ok, msg
    fewer = Shop.read(spark, root).orders.filter("order_date >= '2023-01-01'")
    shop = Shop.from_frames(spark, shop_orders=fewer, order_items=Shop.read(spark, root).items, products=Shop.read(spark, root).products)
    df = jobs.write_enriched_order_lines(shop, path)
    assert df.agg({"month": "min"}).first()[0] >= "2023-01"
    months = sorted(p for p in os.listdir(path) if p.startswith("month="))
    assert len(months) == df.select("month").distinct().count()


def test_only_changed_months_are_written(spark, data_dir, tmp_path, monkeypatch):
    root, path = os.path.join(data_dir, "sf0.001"), str(tmp_path / "lines")
    shop = Shop.read(spark, root)
    jobs.write_enriched_order_lines(shop, path)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(path) if "month=" in d for f in names if f.endswith(".parquet")}
    month_of = lambda found: {f.split("month=")[1][:7] for f in found}
    first = files()
    jobs.write_enriched_order_lines(shop, path)
    assert files() == first
    more = shop.items.withColumn("quantity", F.when(F.col("order_id") == order_in(shop, "2023-05"), F.col("quantity") + 1).otherwise(F.col("quantity")))
    changed = Shop.from_frames(spark, shop_orders=shop.orders, products=shop.products, order_items=more)
    got = jobs.write_enriched_order_lines(changed, path)
    assert month_of(files() ^ first) == {"2023-05"}
    assert sorted(map(repr, got.collect())) == sorted(map(repr, jobs.enriched_lines(changed).collect()))
    # a run that stops after the month was written, and orders that change back meanwhile
    with monkeypatch.context() as patched:
        versions = iter([jobs.write_version, None])
        patched.setattr(jobs, "write_version", lambda *a: next(versions)(*a))
        with pytest.raises(TypeError):
            jobs.write_enriched_order_lines(shop, path)
    got = jobs.write_enriched_order_lines(changed, path)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, jobs.enriched_lines(changed).collect()))


def test_first_checksums_come_from_the_written_months(spark, tmp_path, monkeypatch):
    """The lines are joined once then, also with nulls, repeated lines and unknown orders and products."""
    rows = {"products": [(3, "s", "Soap", "Bath", None, Decimal("2.10"), None, None), (4, "t", None, None, None, None, None, None)],
            "shop_orders": [(11, 1, date(2023, 12, 31), "Delivered", None, None, None), (12, None, date(2024, 1, 1), None, None, None, None)],
            "order_items": [(11, 3, 3, None, Decimal("8.05")), (11, 3, 3, None, Decimal("8.05")), (11, 4, 1, None, Decimal(0)), (12, 3, None, None, None),
                            (12, 77, 1, None, Decimal(5)), (88, 3, 1, None, Decimal(1))]}
    for name, some in rows.items():
        spark.createDataFrame(some, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    read, checksums, path = [], jobs._month_checksums, str(tmp_path / "lines")
    monkeypatch.setattr(jobs, "_month_checksums", lambda lines: read.append(lines.inputFiles()) or checksums(lines))
    shop = Shop.read(spark, str(tmp_path))
    first = sorted(map(repr, jobs.write_enriched_order_lines(shop, path).collect()))
    assert first == sorted(map(repr, jobs.enriched_lines(shop).collect())) and len(first) == 4
    assert all("/lines/month=" in f for f in read[0])
    files = sorted(tmp_path.glob("lines/month=*/*.parquet"))
    assert sorted(map(repr, jobs.write_enriched_order_lines(shop, path).collect())) == first
    assert not any("/lines/" in f for f in read[1]) and sorted(tmp_path.glob("lines/month=*/*.parquet")) == files
    none = Shop.from_frames(spark, products=shop.products, shop_orders=shop.orders, order_items=shop.items.limit(0))
    assert jobs.write_enriched_order_lines(none, path).count() == 0
    assert jobs.write_enriched_order_lines(none, path).count() == 0


def order_in(shop, month):
    """An order of that month with lines of known products."""
    return jobs.enriched_lines(shop).where(F.col("month") == month).agg(F.min("order_id")).first()[0]
