"""State outlives the session: a second application goes on where the first one stopped."""

import json
import subprocess
import sys
from pathlib import Path

RUN = """
import json, sys
from pyspark.sql import SparkSession, functions as F
from shoplens import catalog
from shoplens.session import SESSION_CONF

folder, state, table = sys.argv[1:]
builder = SparkSession.builder.master("local[2]").config("spark.checkpoint.dir", state).config("spark.sql.shuffle.partitions", "2")
for k, v in SESSION_CONF.items():
    builder = builder.config(k, v)
spark = builder.getOrCreate()
counts = catalog.stream_status_daily_counts(spark, folder)
months = catalog.refresh_monthly_revenue_incremental(spark, folder)
history = catalog.order_status_history(spark, folder)
print("RESULT", json.dumps([counts.agg(F.sum("events")).first()[0], months.count(), history.count()]))
"""


def _run(folder, state):
    out = subprocess.run([sys.executable, "-c", RUN, str(folder), str(state), ""], capture_output=True, text=True, timeout=300,
                         cwd=Path(__file__).resolve().parents[1], check=False)
    assert "RESULT" in out.stdout, out.stderr[-3000:]
    return json.loads(out.stdout.split("RESULT")[1])


def test_a_second_session_reads_only_what_is_new(spark, data_dir, tmp_path):
    source, folder, state = f"{data_dir}/sf0.001", tmp_path / "tables", tmp_path / "state"
    feed = spark.read.parquet(f"{source}/order_status_log.parquet")
    spark.read.parquet(f"{source}/shop_orders.parquet").write.parquet(f"{folder}/shop_orders.parquet")
    feed.where("event_id % 3 > 0").coalesce(1).write.parquet(f"{folder}/order_status_log.parquet")
    first = _run(folder, state)
    batches = lambda: sorted(state.glob("shoplens/streams/status_daily_counts/*/table/batch_id=*"))
    versions = lambda: sorted(p.name for p in state.glob("shoplens/order_status_history/*/v=*"))
    months = lambda: {p for p in state.glob("shoplens/monthly_revenue_store/*/table/month=*/*.parquet")}
    assert (len(batches()), versions(), len(months())) == (1, ["v=1"], first[1])
    written = months()
    feed.where("event_id % 3 = 0").coalesce(1).write.mode("append").parquet(f"{folder}/order_status_log.parquet")
    second = _run(folder, state)
    assert second[0] == feed.select("event_id").distinct().count() and second[2] > first[2]
    assert len(batches()) == 2 and versions() == ["v=1", "v=2"]
    new = spark.read.parquet(str(batches()[1]))
    assert new.count() < spark.read.parquet(str(batches()[0])).count() + 1
    assert months() == written  # no order changed, so no month was written again
