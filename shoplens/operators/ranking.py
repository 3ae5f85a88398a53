"""Ranking operators: winners per group, top-k, shares of a total, tiers and global order.

Spark runs a window without ``partitionBy`` in one task. The running totals and
n-tiles here run over customers or products, which grow with the data, so they are
built from range partitions instead:

1. rows are range-partitioned on the sort key and sorted within each partition, and
   the result is checkpointed so its partitioning is fixed;
2. each partition is totalled (or counted), and prefix sums are taken over that
   table of one row per partition;
3. the partition offsets are broadcast back and added to the position or running
   sum inside each partition.

Ties and hot keys cannot pile up in one task: running totals first collapse rows to
one row per distinct value, and positions break ties by a unique id, which the range
partitioner uses to split a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import col_of, int_div
from shoplens.session import checkpointed



def best_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreak_col: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per group: the row with the highest ``value_col`` (NULL last), ties by
    the smaller ``tiebreak_col``. ``carry`` columns are returned from the winning row.

    Written as ``min`` over a struct, so it is a partial (map-side) aggregate: a group
    with millions of candidates never has to sit in one window partition.
    """
    key = F.struct(
        F.col(value_col).isNull().alias("_null_last"),
        (-F.col(value_col)).alias("_neg_value"),
        F.col(tiebreak_col).alias("_tiebreak"),
        *[F.col(c).alias(c) for c in dict.fromkeys([value_col, tiebreak_col, *carry])],
    )
    best = df.groupBy(*group_cols).agg(F.min(key).alias("_best"))
    fields = list(dict.fromkeys([value_col, tiebreak_col, *carry]))
    return best.select(*group_cols, *[F.col(f"_best.{c}").alias(c) for c in fields])


def top_k(df: DataFrame, k: int, value_col: str, tiebreak: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the highest ``value_col`` (NULL last), ties by ``tiebreak``.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own k
    rows and only those are merged.
    """
    order = [F.col(value_col).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]]
    return df.orderBy(*order).limit(k)


def grand_total(df: DataFrame, value_col: str, alias: str) -> DataFrame:
    """One-row frame holding the sum of ``value_col``."""
    return df.agg(F.sum(value_col).alias(alias))


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach each column of a one-row aggregate to every row.

    The values are scalar subqueries: Spark computes the aggregate once (merging
    subqueries over the same plan) and inlines the values, with no join.
    """
    return df.select("*", *[total.select(c).scalar().alias(c) for c in total.columns])


def tier(value: Column, total: Column, cuts: Sequence[tuple[Column, str]], otherwise: str) -> Column:
    """First label whose ``share * total`` the value reaches; ``otherwise`` if none (or NULL)."""
    expr = None
    for share, label in cuts:
        cond = value >= share * total
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def positions(df: DataFrame, order: Sequence[Column], out_col: str, partitions: int | None = None,
              within: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in the total order ``order``
    (which must break all ties, e.g. end with a unique id), counted anew in each group of
    the ``within`` columns.

    The rows are range-partitioned on the full sort key, so a key shared by a third
    of all rows is still split across partitions by the tiebreak, then sorted within
    each partition and checkpointed, which fixes the partitioning. A row's position is
    its partition's offset (from a table with one row per partition and group in it) plus
    its index inside the partition.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*[F.col(c).asc() for c in within], *order]
    ranged = checkpointed(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order))
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_seq", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = ranged.groupBy("_pid", *within).agg(F.count(F.lit(1)).alias("_size"), F.min("_seq").alias("_start"))
    # few rows per partition: a window over them is cheap, and they are safe to broadcast
    before = Window.partitionBy(*within).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *within, (F.coalesce(F.sum("_size").over(before), F.lit(0).cast("bigint")) - F.col("_start")).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), ["_pid", *within])
        .withColumn(out_col, (F.col("_offset") + F.col("_seq") + 1).cast("bigint"))
        .drop("_pid", "_seq", "_offset")
    )


def running_total_desc(df: DataFrame, value_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows whose value is at least this
    row's (ties included, as a RANGE frame). A NULL value ranks last: its running sum
    is the grand total of the non-NULL values.

    Rows are first collapsed to one row per distinct value, so ties and hot values
    cost one row; the distinct values are then ordered across partitions as in
    :func:`positions`, and each partition adds the total of the partitions before it.
    The input is read three times (values, grand total, final join), so it is
    checkpointed first, in the session's checkpoint folder.
    """
    df = checkpointed(df)
    distinct = df.filter(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.sum(value_col).alias("_w"))
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(value_col).desc()]
    ranged = checkpointed(distinct.repartitionByRange(n_parts, *order).sortWithinPartitions(*order))
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
    zero = F.lit(0).cast(ranged.schema["_w"].dataType)
    sums = ranged.groupBy("_pid").agg(F.sum("_w").alias("_psum"))
    offsets = sums.withColumn(
        "_offset",
        F.coalesce(F.sum("_psum").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), zero),
    ).select("_pid", "_offset")
    inner = F.sum("_w").over(Window.partitionBy("_pid").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0))
    running = (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, F.col("_offset") + inner)
        .select(value_col, out_col)
    )
    total = grand_total(df, value_col, "_grand")
    return (
        with_total(df.join(running, value_col, "left"), total)
        .withColumn(out_col, F.when(F.col(value_col).isNull(), F.col("_grand")).otherwise(F.col(out_col)))
        .drop("_grand")
    )


def ntile_from_position(position: Column | str, n: Column | str, tiles: int = 5) -> Column:
    """Tile of a 1-based position among n rows, as SQL ``ntile``: with q = n div t and
    r = n mod t, the first r tiles hold q+1 rows and the rest q."""
    i, total = col_of(position), col_of(n)
    q = int_div(total, F.lit(tiles))
    r = total % tiles
    big = (q + 1) * r
    return F.when(i <= big, int_div(i - 1, q + 1) + 1).otherwise(
        int_div(i - 1 - r, F.nullif(q, F.lit(0))) + 1
    ).cast("bigint")
