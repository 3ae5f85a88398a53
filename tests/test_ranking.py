"""Distributed ranking operators against brute force on small frames with ties and NULLs."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators.ranking import best_per_group, ntile_from_position, positions, running_total_desc


def _values(seed, n, distinct, nulls=True):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        v = None if nulls and rnd.random() < 0.1 else Decimal(rnd.randint(-5, distinct)) / 4
        rows.append((i, v))
    return rows


def test_running_total_desc_matches_range_frame(spark):
    rows = _values(1, 300, 20)
    df = spark.createDataFrame(rows, "id bigint, v decimal(18,2)")
    got = {r.id: r.run for r in running_total_desc(df, "v", "run", partitions=8).collect()}
    total = sum(v for _, v in rows if v is not None)
    for i, v in rows:
        want = total if v is None else sum(w for _, w in rows if w is not None and w >= v)
        assert got[i] == want, (i, v)


def test_running_total_on_one_hot_value(spark):
    rows = [(i, Decimal("7.00") if i % 3 else Decimal(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, v decimal(18,2)")
    got = {r.id: r.run for r in running_total_desc(df, "v", "run", partitions=16).collect()}
    for i, v in rows:
        assert got[i] == sum(w for _, w in rows if w >= v)


def _brute_positions(rows, nulls_first):
    def key(r):
        i, v = r
        null_rank = (0 if v is None else 1) if nulls_first else (1 if v is None else 0)
        return (null_rank, v if v is not None else 0, i)

    return {i: p + 1 for p, (i, _) in enumerate(sorted(rows, key=key))}


def test_positions_nulls_first_and_last(spark):
    rows = _values(2, 250, 6)
    df = spark.createDataFrame(rows, "id bigint, v decimal(18,2)")
    for nulls_first in (True, False):
        key = F.col("v").asc_nulls_first() if nulls_first else F.col("v").asc_nulls_last()
        got = {r.id: r.pos for r in positions(df, [key, F.col("id")], "pos", partitions=8).collect()}
        assert got == _brute_positions(rows, nulls_first)


def test_positions_split_a_hot_key(spark):
    # two thirds of the rows share one key; the id tiebreak still spreads them out
    rows = [(i, Decimal("1.00") if i % 3 else Decimal(i)) for i in range(600)]
    df = spark.createDataFrame(rows, "id bigint, v decimal(18,2)")
    got = {r.id: r.pos for r in positions(df, [F.col("v"), F.col("id")], "pos", partitions=6).collect()}
    assert got == _brute_positions(rows, True)


def test_ntile_matches_sql_definition(spark):
    for n in (1, 3, 4, 5, 7, 12, 23):
        df = spark.range(1, n + 1).withColumn("n", F.lit(n).cast("bigint"))
        got = [r.t for r in df.select(ntile_from_position("id", "n").alias("t")).orderBy("id").collect()]
        q, r = divmod(n, 5)
        want = []
        for tile in range(1, 6):
            want += [tile] * (q + 1 if tile <= r else q)
        assert got == want, n


def test_best_per_group_ties_and_nulls(spark):
    rows = [("a", 1, Decimal("5")), ("a", 2, Decimal("5")), ("a", 3, None),
            ("b", 4, None), ("b", 5, None), ("c", 6, Decimal("-1")), ("c", 7, Decimal("2"))]
    df = spark.createDataFrame(rows, "g string, id bigint, v decimal(18,2)")
    got = {r.g: r.id for r in best_per_group(df, ["g"], "v", "id").collect()}
    assert got == {"a": 1, "b": 4, "c": 7}
