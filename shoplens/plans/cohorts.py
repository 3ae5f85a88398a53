"""Cohorts: sizes and retention of customers grouped by the month of their first
active (delivered or in-transit) order.

Retention only depends on calendar months, so active orders are first reduced to
distinct (customer, month) pairs: a customer contributes at most one row per month
however many orders they place, and every later step works on that small table.
The month offset is 12*(years apart) + (months apart), so 31 December to 1 January
is one month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import ACTIVE, month_index, month_label, pct, status_in
from shoplens.sources.tables import Shop


def _customer_months(shop: Shop) -> DataFrame:
    """Distinct (customer_id, month index) of active orders with a known customer,
    with the customer's first month and the offset from it."""
    cm = (
        shop.orders.filter(status_in(ACTIVE) & F.col("customer_id").isNotNull())
        .select("customer_id", month_index("order_date").alias("_m"))
        .distinct()
    )
    cm = cm.withColumn("_first_m", F.min("_m").over(Window.partitionBy("customer_id")))
    return cm.withColumn("cohort_month", month_text(F.col("_first_m"))).withColumn(
        "months_since_first", (F.col("_m") - F.col("_first_m")).cast("bigint")
    )


def month_text(index: F.Column) -> F.Column:
    """'yyyy-MM' of a month index (12*year + month)."""
    return F.format_string("%04d-%02d", F.floor((index - 1) / 12).cast("int"), ((index - 1) % 12 + 1).cast("int"))


def cohort_sizes(shop: Shop) -> DataFrame:
    """Customers per month of their first active order. Guest orders form one group
    (size 0) whose month still appears, as in a plain group-by over customer ids."""
    first = shop.orders.filter(status_in(ACTIVE)).groupBy("customer_id").agg(
        F.min("order_date").alias("_first")
    )
    return first.groupBy(month_label("_first").alias("cohort_month")).agg(
        F.count("customer_id").alias("cohort_size")
    )


def cohort_retention_exact_month(shop: Shop) -> DataFrame:
    """Share of each cohort active exactly n calendar months after its first order;
    cells without activity are absent."""
    cm = _customer_months(shop)
    cells = cm.groupBy("cohort_month", "months_since_first").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = cells.filter(F.col("months_since_first") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    j = cells.join(size, "cohort_month", "left")
    return j.select("cohort_month", "cohort_size", "months_since_first", "active_customers",
                    pct("active_customers", "cohort_size").alias("retention_pct"))


def cohort_retention_to_date(shop: Shop) -> DataFrame:
    """Share of each cohort whose latest active order is at least n months after the
    first, for every offset n seen in any cohort (0 where a cohort is too young).

    Instead of joining customers to the offset axis on ``last >= n`` (customers x
    offsets rows), customers are counted per (cohort, last offset) and summed from the
    highest offset down within each cohort; every last offset lies on the axis, so this
    equals the range join while touching only cohorts x offsets rows.
    """
    cm = _customer_months(shop)
    last = cm.groupBy("customer_id", "cohort_month").agg(F.max("months_since_first").alias("_last"))
    hist = last.groupBy("cohort_month", F.col("_last").alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    sizes = last.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # the offsets seen in any cohort, as one sorted array (at most one per calendar month)
    axis = cm.agg(F.array_sort(F.collect_set("months_since_first"))).scalar()
    grid = sizes.select("*", F.explode(axis).alias("months_since_first"))
    g = grid.join(hist, ["cohort_month", "months_since_first"], "left")
    w = Window.partitionBy("cohort_month").orderBy(F.col("months_since_first").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    g = g.withColumn("retained_customers", F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(w).cast("bigint"))
    return g.select("cohort_month", "cohort_size", "months_since_first", "retained_customers",
                    pct("retained_customers", "cohort_size").alias("retention_pct"))
