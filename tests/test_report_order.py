"""Reports that are read from the top come in that order."""

import os

import pytest

from shoplens import catalog

#: Columns that each report is sorted by, and whether the largest comes first.
ORDER = {
    "summary_product_margin": [("gross_profit", True)],
    "summary_customer_metrics": [("total_revenue", True)],
    "revenue_product_tiers": [("realized_revenue", True)],
    "revenue_top_products": [("realized_revenue", True)],
    "revenue_best_product_by_month": [("month", False)],
    "revenue_by_category": [("realized_revenue", True)],
    "revenue_top_categories": [("realized_revenue", True)],
    "revenue_category_share": [("revenue_share_pct", True)],
    "revenue_customer_tiers": [("realized_revenue", True)],
    "revenue_top_customers": [("realized_revenue", True)],
    "revenue_by_gender": [("realized_revenue", True)],
    "revenue_by_age_group": [("realized_revenue", True)],
    "margin_by_month": [("month", False)],
    "profit_concentration": [("gross_profit", True)],
    "margin_by_category": [("margin_pct", True)],
    "product_return_profit": [("return_rate_pct", True)],
    "returns_top_loss_products": [("revenue_loss_rank", False)],
    "returns_by_category": [("revenue_loss_pct", True)],
    "returns_category_loss_share": [("pct_of_total_loss", True)],
    "returns_mom_trend": [("month", False)],
    "returns_by_year": [("year", False)],
    "cohort_sizes": [("cohort_month", False)],
    "cohort_retention_exact_month": [("cohort_month", False), ("months_since_first", False)],
    "cohort_retention_to_date": [("cohort_month", False), ("months_since_first", False)],
    "customer_top_spenders": [("total_revenue", True)],
    "customer_frequency_segments": [("customer_count", True)],
    "revenue_new_vs_returning": [("order_month", False)],
}


@pytest.mark.parametrize("name", ORDER)
def test_report_is_sorted(spark, data_dir, name):
    rows = getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.001")).collect()
    keys = [tuple(((r[c] is not None, r[c] if r[c] is not None else 0) if not down else (r[c] is None, -r[c] if r[c] is not None else 0)) for c, down in ORDER[name]) for r in rows]
    assert keys == sorted(keys) and rows
