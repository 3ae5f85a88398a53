"""Runnable queries: each takes a SparkSession and the folder holding the shop's
Parquet tables, and returns the query's DataFrame.

These are thin entry points over the plan functions, which take a :class:`Shop`. Reports that
are read from the top, such as leaders and trends, come sorted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import (
    approx,
    basket,
    cohorts,
    customers,
    dataset,
    drivers,
    finance,
    habits,
    history,
    incremental,
    jobs,
    launches,
    migration,
    models,
    profitability,
    quality,
    restatement,
    return_risk,
    returns,
    revenue,
    reviews,
    sharing,
)
from shoplens.session import lasting_dir, work_dir
from shoplens.sources.tables import Shop
from shoplens.streaming import status_feed


# revenue


def summary_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.summary_monthly_revenue(Shop.read(spark, path))


def summary_product_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.summary_product_revenue(Shop.read(spark, path))


def summary_customer_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.summary_customer_revenue(Shop.read(spark, path))


def summary_overall_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.summary_overall_revenue(Shop.read(spark, path))


def revenue_total(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_total(Shop.read(spark, path))


def revenue_by_year(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_year(Shop.read(spark, path))


def revenue_by_month(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_month(Shop.read(spark, path))


def revenue_cumulative(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_cumulative(Shop.read(spark, path))


def revenue_mom_growth(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_mom_growth(Shop.read(spark, path))


def aov_by_year(spark: SparkSession, path: str) -> DataFrame:
    return revenue.aov_by_year(Shop.read(spark, path))


def aov_by_month(spark: SparkSession, path: str) -> DataFrame:
    return revenue.aov_by_month(Shop.read(spark, path))


def revenue_product_tiers(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_product_tiers(Shop.read(spark, path)).orderBy(F.desc("realized_revenue"))


def revenue_top_products(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_top_products(Shop.read(spark, path)).orderBy(F.desc("realized_revenue"))


def revenue_best_product_by_year(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_best_product_by_year(Shop.read(spark, path))


def revenue_best_product_by_month(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_best_product_by_month(Shop.read(spark, path)).orderBy("month")


def revenue_by_category(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_category(Shop.read(spark, path)).orderBy(F.desc("realized_revenue"))


def revenue_top_categories(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_top_categories(Shop.read(spark, path)).orderBy(F.desc("realized_revenue"))


def revenue_best_category_by_year(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_best_category_by_year(Shop.read(spark, path))


def revenue_best_category_by_month(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_best_category_by_month(Shop.read(spark, path))


def revenue_category_share(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_category_share(Shop.read(spark, path)).orderBy(F.desc("revenue_share_pct"))


def state_revenue_by_month(spark: SparkSession, path: str) -> DataFrame:
    return revenue.state_revenue_by_month(Shop.read(spark, path))


def shipping_fee_elasticity(spark: SparkSession, path: str) -> DataFrame:
    return revenue.shipping_fee_elasticity(Shop.read(spark, path))


def product_cannibalisation_by_launch(spark: SparkSession, path: str) -> DataFrame:
    return launches.product_cannibalisation_by_launch(Shop.read(spark, path))


def avg_item_value_by_product(spark: SparkSession, path: str) -> DataFrame:
    return revenue.avg_item_value_by_product(Shop.read(spark, path))


def avg_item_value_by_category(spark: SparkSession, path: str) -> DataFrame:
    return revenue.avg_item_value_by_category(Shop.read(spark, path))


def revenue_customer_tiers(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_customer_tiers(Shop.read(spark, path)).orderBy(F.desc("realized_revenue"))


def revenue_top_customers(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_top_customers(Shop.read(spark, path)).orderBy(F.desc("realized_revenue"))


def revenue_top_customer_by_year(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_top_customer_by_year(Shop.read(spark, path))


def revenue_top_customer_by_month(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_top_customer_by_month(Shop.read(spark, path))


def revenue_by_gender(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_gender(Shop.read(spark, path)).orderBy(F.desc("realized_revenue"))


def revenue_by_age_group(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_age_group(Shop.read(spark, path)).orderBy(F.desc("realized_revenue"))


def aov_by_customer(spark: SparkSession, path: str) -> DataFrame:
    return revenue.aov_by_customer(Shop.read(spark, path))


def aov_by_gender(spark: SparkSession, path: str) -> DataFrame:
    return revenue.aov_by_gender(Shop.read(spark, path))


def aov_by_age_group(spark: SparkSession, path: str) -> DataFrame:
    return revenue.aov_by_age_group(Shop.read(spark, path))


def category_monthly_pivot(spark: SparkSession, path: str) -> DataFrame:
    return revenue.category_monthly_pivot(Shop.read(spark, path))


def revenue_rollup_year_category(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_rollup_year_category(Shop.read(spark, path))


# profitability


def summary_product_margin(spark: SparkSession, path: str) -> DataFrame:
    return profitability.summary_product_margin(Shop.read(spark, path)).orderBy(F.desc("gross_profit"))


def margin_by_product(spark: SparkSession, path: str) -> DataFrame:
    return profitability.margin_by_product(Shop.read(spark, path))


def margin_by_month(spark: SparkSession, path: str) -> DataFrame:
    return profitability.margin_by_month(Shop.read(spark, path)).orderBy("month")


def margin_by_category(spark: SparkSession, path: str) -> DataFrame:
    return profitability.margin_by_category(Shop.read(spark, path)).orderBy(F.desc("margin_pct"))


def profit_concentration(spark: SparkSession, path: str) -> DataFrame:
    return profitability.profit_concentration(Shop.read(spark, path)).orderBy(F.desc("gross_profit"))


def low_margin_products(spark: SparkSession, path: str) -> DataFrame:
    return profitability.low_margin_products(Shop.read(spark, path))


def low_margin_categories(spark: SparkSession, path: str) -> DataFrame:
    return profitability.low_margin_categories(Shop.read(spark, path))


def underperforming_products(spark: SparkSession, path: str) -> DataFrame:
    return profitability.underperforming_products(Shop.read(spark, path))


def product_return_profit(spark: SparkSession, path: str) -> DataFrame:
    return profitability.product_return_profit(Shop.read(spark, path)).orderBy(F.desc("return_rate_pct"))


# returns


def summary_product_returns(spark: SparkSession, path: str) -> DataFrame:
    return returns.summary_product_returns(Shop.read(spark, path))


def returns_overall(spark: SparkSession, path: str) -> DataFrame:
    return returns.returns_overall(Shop.read(spark, path))


def returns_by_product(spark: SparkSession, path: str) -> DataFrame:
    return returns.returns_by_product(Shop.read(spark, path))


def returns_by_category(spark: SparkSession, path: str) -> DataFrame:
    return returns.returns_by_category(Shop.read(spark, path)).orderBy(F.desc("revenue_loss_pct"))


def returns_by_month(spark: SparkSession, path: str) -> DataFrame:
    return returns.returns_by_month(Shop.read(spark, path))


def returns_by_year(spark: SparkSession, path: str) -> DataFrame:
    return returns.returns_by_year(Shop.read(spark, path)).orderBy("year")


def returns_top_loss_products(spark: SparkSession, path: str) -> DataFrame:
    return returns.returns_top_loss_products(Shop.read(spark, path)).orderBy("revenue_loss_rank")


def returns_category_loss_share(spark: SparkSession, path: str) -> DataFrame:
    return returns.returns_category_loss_share(Shop.read(spark, path)).orderBy(F.desc("pct_of_total_loss"))


def returns_mom_trend(spark: SparkSession, path: str) -> DataFrame:
    return returns.returns_mom_trend(Shop.read(spark, path)).orderBy("month")


def return_reasons_by_category(spark: SparkSession, path: str) -> DataFrame:
    return returns.return_reasons_by_category(Shop.read(spark, path))


def ingredient_return_rate(spark: SparkSession, path: str) -> DataFrame:
    return returns.ingredient_return_rate(Shop.read(spark, path))


def returns_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return returns.returns_reconciliation(Shop.read(spark, path))


# customers


def summary_customer_metrics(spark: SparkSession, path: str) -> DataFrame:
    return customers.summary_customer_metrics(Shop.read(spark, path)).orderBy(F.desc("total_revenue"))


def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_lifetime_value(Shop.read(spark, path))


def customer_rfm_segments(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_rfm_segments(Shop.read(spark, path))


def customer_churn_risk(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_churn_risk(Shop.read(spark, path))


def customer_top_spenders(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_top_spenders(Shop.read(spark, path)).orderBy(F.desc("total_revenue"))


def customer_frequency_segments(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_frequency_segments(Shop.read(spark, path)).orderBy(F.desc("customer_count"))


def revenue_new_vs_returning(spark: SparkSession, path: str) -> DataFrame:
    return customers.revenue_new_vs_returning(Shop.read(spark, path)).orderBy("order_month")


def customer_pareto(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_pareto(Shop.read(spark, path))


def customer_category_preference(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_category_preference(Shop.read(spark, path))


def customer_inter_order_gaps(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_inter_order_gaps(Shop.read(spark, path))


def customer_repeat_purchase_interval_by_category(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_repeat_purchase_interval_by_category(Shop.read(spark, path))


def customer_profile_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return jobs.write_customer_profiles(Shop.read(spark, path), _out(spark, "customer_profiles", path))


# cohorts


def cohort_sizes(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_sizes(Shop.read(spark, path)).orderBy("cohort_month")


def cohort_retention_exact_month(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_retention_exact_month(Shop.read(spark, path)).orderBy("cohort_month", "months_since_first")


def cohort_retention_to_date(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_retention_to_date(Shop.read(spark, path)).orderBy("cohort_month", "months_since_first")


# helpers


def _out(spark: SparkSession, name: str, path: str) -> str:
    """A stable output folder per query and input folder, under the shared work folder."""
    tag = hashlib.sha1(path.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/shoplens/{name}/{tag}"


def _kept(spark: SparkSession, name: str, path: str) -> str:
    """The same for tables that a later session goes on from."""
    tag = hashlib.sha1(path.encode()).hexdigest()[:12]
    return f"{lasting_dir(spark)}/shoplens/{name}/{tag}"


# module jobs


def revenue_analysis_job(spark: SparkSession, path: str) -> DataFrame:
    return jobs.revenue_analysis_job(spark, path, _out(spark, "revenue_analysis_job", path))


def profitability_analysis_job(spark: SparkSession, path: str) -> DataFrame:
    return jobs.profitability_analysis_job(spark, path, _out(spark, "profitability_analysis_job", path))


def return_rate_analysis_job(spark: SparkSession, path: str) -> DataFrame:
    return jobs.return_rate_analysis_job(spark, path, _out(spark, "return_rate_analysis_job", path))


def customer_segmentation_job(spark: SparkSession, path: str) -> DataFrame:
    return jobs.customer_segmentation_job(spark, path, _out(spark, "customer_segmentation_job", path))


def enriched_order_lines(spark: SparkSession, path: str) -> DataFrame:
    return jobs.write_enriched_order_lines(Shop.read(spark, path), _kept(spark, "enriched_order_lines", path))


# data quality


def validate_orders(spark: SparkSession, path: str) -> DataFrame:
    return jobs.write_order_checks(Shop.read(spark, path), _out(spark, "validated_orders", path))


def validate_order_items(spark: SparkSession, path: str) -> DataFrame:
    return jobs.write_order_item_checks(Shop.read(spark, path), _out(spark, "validated_order_items", path))


def clean_customers(spark: SparkSession, path: str) -> DataFrame:
    return jobs.write_clean_customers(Shop.read(spark, path), _out(spark, "clean_customers", path))


def order_amount_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return quality.order_amount_reconciliation(Shop.read(spark, path))


# reviews and baskets


def product_rating_summary(spark: SparkSession, path: str) -> DataFrame:
    return reviews.product_rating_summary(Shop.read(spark, path))


def duplicate_reviews(spark: SparkSession, path: str) -> DataFrame:
    return reviews.duplicate_reviews(Shop.read(spark, path))


def review_helpfulness_ranking(spark: SparkSession, path: str) -> DataFrame:
    return reviews.review_helpfulness_ranking(Shop.read(spark, path))


def rating_vs_return_rate(spark: SparkSession, path: str) -> DataFrame:
    return reviews.rating_vs_return_rate(Shop.read(spark, path))


def product_pair_affinity(spark: SparkSession, path: str) -> DataFrame:
    return basket.product_pair_affinity(Shop.read(spark, path))


# approximate aggregates


def approx_distinct_customers_by_month(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(Shop.read(spark, path))


def approx_order_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_order_value_quantiles(Shop.read(spark, path))


def approx_heavy_products(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_heavy_products(Shop.read(spark, path))


# incremental maintenance


def refresh_monthly_revenue_incremental(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.read(spark, path)
    return incremental.refresh_monthly_revenue(shop.orders, _kept(spark, "monthly_revenue_store", path))


def merge_order_status_updates(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.read(spark, path)
    merged = incremental.merge_status_feed(spark, _kept(spark, "orders_with_status", path), shop.status_log, shop.orders)
    return merged.select("order_id", "order_status", "updated_at")


# the status feed read as a stream


def stream_status_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    Shop.read(spark, path).check("order_status_log")
    return status_feed.status_daily_counts(spark, path)


def stream_late_events(spark: SparkSession, path: str) -> DataFrame:
    Shop.read(spark, path).check("order_status_log")
    return status_feed.late_events(spark, path)


def stream_order_latest_status(spark: SparkSession, path: str) -> DataFrame:
    Shop.read(spark, path).check("order_status_log")
    return status_feed.order_latest_status(spark, path)


def stream_delivered_revenue_by_day(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.read(spark, path)
    shop.check("order_status_log")
    return status_feed.delivered_revenue_by_day(spark, path, shop.orders)


def stream_shipping_durations(spark: SparkSession, path: str) -> DataFrame:
    Shop.read(spark, path).check("order_status_log")
    return status_feed.shipping_durations(spark, path)


def stream_overdue_shipments(spark: SparkSession, path: str) -> DataFrame:
    shop = Shop.read(spark, path)
    shop.check("order_status_log")
    return status_feed.overdue_shipments(spark, path, shop.orders)


def order_status_history(spark: SparkSession, path: str) -> DataFrame:
    return history.update_status_history(Shop.read(spark, path).status_log, _kept(spark, "order_status_history", path))


def distinct_customers_by_span(spark: SparkSession, path: str) -> DataFrame:
    return approx.distinct_customers_by_span(Shop.read(spark, path), _kept(spark, "monthly_customers", path))


def clean_dataset_job(spark: SparkSession, path: str) -> DataFrame:
    return dataset.publish_clean_dataset(Shop.read(spark, path), _kept(spark, "clean_dataset", path))


def revenue_restatement_job(spark: SparkSession, path: str) -> DataFrame:
    return restatement.restate_monthly_revenue(Shop.read(spark, path), _kept(spark, "revenue_restatement", path))


def shareable_dataset_job(spark: SparkSession, path: str) -> DataFrame:
    return sharing.publish_shareable_dataset(Shop.read(spark, path), _kept(spark, "shareable_dataset", path))


# what moves revenue and returns, and how customers go on


def revenue_change_drivers(spark: SparkSession, path: str) -> DataFrame:
    return drivers.revenue_change_drivers(Shop.read(spark, path)).orderBy("category", "year")


def bad_batch_weeks(spark: SparkSession, path: str) -> DataFrame:
    return drivers.bad_batch_weeks(Shop.read(spark, path))


def second_order_curve(spark: SparkSession, path: str) -> DataFrame:
    return habits.second_order_curve(Shop.read(spark, path)).orderBy("category", "days")


def category_adoption_paths(spark: SparkSession, path: str) -> DataFrame:
    return habits.category_adoption_paths(Shop.read(spark, path)).orderBy(F.desc("customers"), "path")


# what the shop keeps


def monthly_income_statement(spark: SparkSession, path: str) -> DataFrame:
    return finance.monthly_income_statement(Shop.read(spark, path))


def refund_audit(spark: SparkSession, path: str) -> DataFrame:
    return finance.refund_audit(Shop.read(spark, path))


def discount_profitability(spark: SparkSession, path: str) -> DataFrame:
    return finance.discount_profitability(Shop.read(spark, path))


def rfm_segment_migration(spark: SparkSession, path: str) -> DataFrame:
    return migration.rfm_segment_migration(Shop.read(spark, path))


# learned models


def review_sentiment_classifier(spark: SparkSession, path: str) -> DataFrame:
    return models.review_sentiment_classifier(Shop.read(spark, path))


def customer_churn_model(spark: SparkSession, path: str) -> DataFrame:
    return models.customer_churn_model(Shop.read(spark, path))


def customer_kmeans_segments(spark: SparkSession, path: str) -> DataFrame:
    return models.customer_kmeans_segments(Shop.read(spark, path))


def product_recommendations(spark: SparkSession, path: str) -> DataFrame:
    return models.product_recommendations(Shop.read(spark, path))


def clv_forecast(spark: SparkSession, path: str) -> DataFrame:
    return models.clv_forecast(Shop.read(spark, path))


def monthly_demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    return models.monthly_demand_forecast(Shop.read(spark, path))


def order_return_risk_model(spark: SparkSession, path: str) -> DataFrame:
    return return_risk.order_return_risk_model(Shop.read(spark, path))
