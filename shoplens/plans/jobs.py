"""End-to-end jobs: read the raw tables, build the shared bases once, write every report.

Each module job

1. reads all its inputs with their declared schemas, so a changed file fails the job
   before anything is written;
2. writes the joined order lines (and the delivered revenue summed from them and the orders,
   or the per-customer metrics) once to its output folder and reads every report from there;
3. overwrites each output as its own Parquet table, so a rerun after a stop replaces
   any partial output and a finished run leaves exactly one copy of each;
4. returns one row per output with its row count.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.measures import money
from shoplens.operators.lines import materialize_lines, order_lines
from shoplens.plans import cohorts, customers, profitability, quality, returns, revenue
from shoplens.plans.incremental import latest_version, write_version
from shoplens.sources.tables import Shop

Report = Callable[[Shop], DataFrame]

REVENUE_OUTPUTS: dict[str, Report] = {
    "summary_monthly_revenue": revenue.summary_monthly_revenue,
    "summary_product_revenue": revenue.summary_product_revenue,
    "summary_customer_revenue": revenue.summary_customer_revenue,
    "summary_overall_revenue": revenue.summary_overall_revenue,
    "revenue_total": revenue.revenue_total,
    "revenue_by_year": revenue.revenue_by_year,
    "revenue_by_month": revenue.revenue_by_month,
    "revenue_cumulative": revenue.revenue_cumulative,
    "revenue_product_tiers": revenue.revenue_product_tiers,
    "revenue_top_products": revenue.revenue_top_products,
    "revenue_best_product_by_year": revenue.revenue_best_product_by_year,
    "revenue_best_product_by_month": revenue.revenue_best_product_by_month,
    "revenue_mom_growth": revenue.revenue_mom_growth,
    "revenue_by_category": revenue.revenue_by_category,
    "revenue_top_categories": revenue.revenue_top_categories,
    "revenue_best_category_by_year": revenue.revenue_best_category_by_year,
    "revenue_best_category_by_month": revenue.revenue_best_category_by_month,
    "revenue_category_share": revenue.revenue_category_share,
    "revenue_customer_tiers": revenue.revenue_customer_tiers,
    "revenue_top_customers": revenue.revenue_top_customers,
    "revenue_top_customer_by_year": revenue.revenue_top_customer_by_year,
    "revenue_top_customer_by_month": revenue.revenue_top_customer_by_month,
    "revenue_by_gender": revenue.revenue_by_gender,
    "revenue_by_age_group": revenue.revenue_by_age_group,
    "aov_by_year": revenue.aov_by_year,
    "aov_by_month": revenue.aov_by_month,
    "avg_item_value_by_product": revenue.avg_item_value_by_product,
    "avg_item_value_by_category": revenue.avg_item_value_by_category,
    "aov_by_customer": revenue.aov_by_customer,
    "aov_by_gender": revenue.aov_by_gender,
    "aov_by_age_group": revenue.aov_by_age_group,
}

PROFITABILITY_OUTPUTS: dict[str, Report] = {
    "summary_product_margin": profitability.summary_product_margin,
    "margin_by_product": profitability.margin_by_product,
    "margin_by_month": profitability.margin_by_month,
    "profit_concentration": profitability.profit_concentration,
    "margin_by_category": profitability.margin_by_category,
    "low_margin_products": profitability.low_margin_products,
    "low_margin_categories": profitability.low_margin_categories,
    "underperforming_products": profitability.underperforming_products,
    "product_return_profit": profitability.product_return_profit,
}

RETURN_OUTPUTS: dict[str, Report] = {
    "summary_product_returns": returns.summary_product_returns,
    "returns_overall": returns.returns_overall,
    "returns_by_product": returns.returns_by_product,
    "returns_top_loss_products": returns.returns_top_loss_products,
    "returns_by_category": returns.returns_by_category,
    "returns_category_loss_share": returns.returns_category_loss_share,
    "returns_by_month": returns.returns_by_month,
    "returns_mom_trend": returns.returns_mom_trend,
    "returns_by_year": returns.returns_by_year,
}

CUSTOMER_OUTPUTS: dict[str, Report] = {
    "summary_customer_metrics": customers.summary_customer_metrics,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "customer_rfm_segments": customers.customer_rfm_segments,
    "customer_churn_risk": customers.customer_churn_risk,
    "cohort_sizes": cohorts.cohort_sizes,
    "cohort_retention_exact_month": cohorts.cohort_retention_exact_month,
    "cohort_retention_to_date": cohorts.cohort_retention_to_date,
    "customer_top_spenders": customers.customer_top_spenders,
    "customer_frequency_segments": customers.customer_frequency_segments,
    "revenue_new_vs_returning": customers.revenue_new_vs_returning,
    "customer_pareto": customers.customer_pareto,
    "customer_category_preference": customers.customer_category_preference,
}

MODULE_INPUTS = {
    "revenue": ("shop_orders", "order_items", "products", "customers"),
    "profitability": ("shop_orders", "order_items", "products"),
    "returns": ("shop_orders", "order_items", "products"),
    "customers": ("shop_orders", "order_items", "products", "customers"),
}


def write_table(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df`` and return its row count."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def _result(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "output string, row_count bigint")


# Outputs of one job written at the same time. Each report is a separate Spark job
# whose last stages have few tasks; submitting several at once keeps the other
# executor slots busy instead of idling behind one report's final stage.
CONCURRENT_OUTPUTS = 8


def write_outputs(shop: Shop, outputs: dict[str, Report], out_dir: str) -> list[tuple[str, int]]:
    """Write every report to ``out_dir/<name>``, several at once; return the row counts
    in the order the outputs are listed."""
    def write_one(name: str, report: Report) -> int:
        return write_table(report(shop), f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=CONCURRENT_OUTPUTS) as pool:
        futures = [(name, pool.submit(write_one, name, report)) for name, report in outputs.items()]
        return [(name, future.result()) for name, future in futures]


def run_module(shop: Shop, inputs: tuple[str, ...], outputs: dict[str, Report], out_dir: str,
               metrics: bool = False, sums: bool = False) -> DataFrame:
    """Check inputs, write the shared bases, then write every output of a module."""
    shop.check(*inputs)
    materialize_lines(shop, f"{out_dir}/_base/order_lines")
    if sums:
        revenue.materialize_revenue(shop, f"{out_dir}/_base/revenue")
    if metrics:
        customers.materialize_customer_metrics(shop, f"{out_dir}/_base/customer_metrics")
    return _result(shop.spark, write_outputs(shop, outputs, out_dir))


def revenue_analysis_job(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """The four revenue summaries and the 27 revenue reports."""
    return run_module(Shop.read(spark, path), MODULE_INPUTS["revenue"], REVENUE_OUTPUTS, out_dir, sums=True)


def profitability_analysis_job(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """The monthly product margin summary and the eight profitability reports."""
    return run_module(Shop.read(spark, path), MODULE_INPUTS["profitability"], PROFITABILITY_OUTPUTS, out_dir)


def return_rate_analysis_job(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """The monthly product return summary and the eight return reports."""
    return run_module(Shop.read(spark, path), MODULE_INPUTS["returns"], RETURN_OUTPUTS, out_dir)


def customer_segmentation_job(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Per-customer metrics and the eleven customer reports."""
    return run_module(Shop.read(spark, path), MODULE_INPUTS["customers"], CUSTOMER_OUTPUTS, out_dir,
                      metrics=True)


# ---------------------------------------------------------------- single-table writers


def _enriched(lines: DataFrame) -> DataFrame:
    cost = F.col("quantity") * F.col("cost_price")
    return lines.select(
        "order_id", "product_id", "quantity", money("item_total").alias("item_total"), "order_date",
        "order_status", "product_name", "category", "month", money(cost).alias("line_cost"),
        money(F.col("item_total") - cost).alias("line_profit"),
    )


def enriched_lines(shop: Shop) -> DataFrame:
    """Order lines with date, status, product attributes, month and line profit."""
    return _enriched(order_lines(shop))


ENRICHED_COLUMNS = ["order_id", "product_id", "quantity", "item_total", "order_date", "order_status",
                    "product_name", "category", "month", "line_cost", "line_profit"]


def _month_checksums(lines: DataFrame) -> DataFrame:
    """One row per month: how many lines it has and a checksum that any change in them alters."""
    total = F.sum(F.xxhash64(*ENRICHED_COLUMNS).cast("decimal(38,0)"))
    return lines.groupBy("month").agg(F.concat_ws(":", F.count(F.lit(1)), total).alias("checksum"))


def write_enriched_order_lines(shop: Shop, path: str) -> DataFrame:
    """Bring the table at ``path`` up to date with the enriched lines, partitioned by month.

    Only months whose lines changed are written. Checksums of what each month holds lie in a
    hidden folder of the table. Those of changed months are taken out before the months are
    written and put back afterwards, so a run that stops half way leaves them to the next one.
    If a month has no line left, the whole table is written anew without it. Without checksums
    to compare with, it is written at once and the checksums are taken from it, so that the
    lines are joined once. Rows are gathered by month before writing, in even parts, so that a
    month has few files; amounts are worked out after that, which leaves less to move.
    """
    spark, lines, sums = shop.spark, order_lines(shop), f"{path}/_checksums"
    schema = _enriched(lines).schema

    def table() -> DataFrame:
        return spark.read.schema(schema).parquet(path).select(*ENRICHED_COLUMNS)

    def write(some: DataFrame, mode: str) -> None:
        (_enriched(some.hint("rebalance", "month")).write.mode("overwrite")
         .option("partitionOverwriteMode", mode).partitionBy("month").parquet(path))

    def checksums(some: DataFrame) -> dict[str, str]:
        # months are bounded by the calendar
        return {r["month"]: r["checksum"] for r in _month_checksums(some).collect()}

    def keep(some: dict[str, str | None]) -> None:
        write_version(spark.createDataFrame(list(some.items()), "month string, checksum string").coalesce(1), sums)

    stored = latest_version(spark, sums)
    held = {r["month"]: r["checksum"] for r in spark.read.parquet(stored).collect()} if stored else {}
    if not held:
        write(lines, "static")
        keep(checksums(table()))
        return table()
    now = checksums(_enriched(lines))
    changed = sorted(m for m, checksum in now.items() if held.get(m) != checksum)
    if held.keys() - now.keys():
        write(lines, "static")
        keep(now)
    elif changed:
        keep({m: None if m in changed else checksum for m, checksum in now.items()})
        write(lines.filter(F.col("month").isin(changed)), "dynamic")
        keep(now)
    return table()


def write_customer_profiles(shop: Shop, path: str) -> DataFrame:
    """Write the customer profile snapshot and return the written table."""
    customers.customer_profile_snapshot(shop).write.mode("overwrite").parquet(path)
    return shop.spark.read.parquet(path)


def write_order_checks(shop: Shop, out_dir: str) -> DataFrame:
    """Write clean orders (canonical status) and quarantined orders with their reason;
    return the per-order verdicts read back from the two tables."""
    clean, quarantine = quality.split_orders(shop)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    spark = shop.spark
    c = spark.read.parquet(f"{out_dir}/clean").select(
        "order_id", F.col("order_status").alias("status"), F.lit(None).cast("string").alias("reject_reason"))
    q = spark.read.parquet(f"{out_dir}/quarantine").select(
        "order_id", quality.canonical_status(F.col("order_status")).alias("status"), "reject_reason")
    return c.unionByName(q)


def write_order_item_checks(shop: Shop, out_dir: str) -> DataFrame:
    """Write passing lines unchanged and rejected lines with their reason; return the
    count of lines per reason read back from the two tables."""
    clean, quarantine = quality.split_order_items(shop)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    spark = shop.spark
    c = spark.read.parquet(f"{out_dir}/clean").select(F.lit(None).cast("string").alias("reject_reason"))
    q = spark.read.parquet(f"{out_dir}/quarantine").select("reject_reason")
    return c.unionByName(q).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("line_count"))


def write_clean_customers(shop: Shop, path: str) -> DataFrame:
    """Write the standardised customer table and return it."""
    quality.clean_customers(shop).write.mode("overwrite").parquet(path)
    return shop.spark.read.parquet(path)


ENRICHED_ORDER_LINES_SQL = """
SELECT i.order_id, i.product_id, i.quantity, CAST(i.item_total AS DOUBLE) AS item_total, o.order_date,
       o.order_status, p.product_name, p.category, strftime(o.order_date, '%Y-%m') AS month,
       CAST(i.quantity * p.cost_price AS DOUBLE) AS line_cost,
       CAST(i.item_total - i.quantity * p.cost_price AS DOUBLE) AS line_profit
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id JOIN products p ON p.product_id = i.product_id
"""
