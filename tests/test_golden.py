"""Hand-sized shop with worked-out answers for the reports' edge cases."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from shoplens.plans import basket, cohorts, revenue
from shoplens.sources.tables import SCHEMAS, Shop

CUSTOMERS = [
    (1, "Ash", "Alton", "North", "Female", "18-24"),
    (2, "Bo", "Brook", "North", "Male", "25-34"),
    (3, "Ash", "Corby", "South", "Female", "25-34"),
    (4, "Cy", "Dover", "South", "Male", "35-44"),
    (5, "Di", "Epsom", "South", "Female", "35-44"),
    (6, "Em", "Frome", "North", "Male", "18-24"),
]
PRODUCTS = [
    (1, "Glow Serum", "Serum", "40.00"),
    (2, "Glow Serum", "Serum", "90.00"),
    (3, "Balm", "Lip Care", "12.00"),
    (4, "Sample", "Gift", "1.00"),
    (5, "Bulk Kit", "Kit", "900.00"),
]
ORDERS = [
    (101, 1, "2023-12-31", "Delivered", "200.00"),
    (102, 1, "2024-01-01", "Delivered", "100.00"),
    (103, 1, "2024-04-30", "In Transit", "100.00"),
    (104, 2, "2023-12-05", "Cancelled", "100.00"),
    (105, 2, "2024-01-31", "Delivered", "100.00"),
    (106, 3, "2024-01-30", "Delivered", "50.00"),
    (107, 3, "2024-01-30", "Delivered", "50.00"),
    (108, 4, "2024-04-10", "Delivered", "11000.00"),
    (109, 4, "2024-02-10", "Returned", "100.00"),
    (110, 5, "2024-04-15", "Returned", "200.00"),
]
ITEMS = [
    (101, 1, 2, "100.00", "200.00"), (102, 2, 1, "100.00", "100.00"), (103, 1, 1, "100.00", "90.00"),
    (104, 1, 1, "100.00", "100.00"), (105, 1, 1, "100.00", "100.00"), (105, 4, 1, "0.00", "0.00"),
    (106, 3, 5, "10.00", "50.00"), (107, 3, 5, "10.00", "50.00"), (108, 5, 11, "1000.00", "11000.00"),
    (109, 1, 1, "100.00", "100.00"), (110, 2, 2, "100.00", "200.00"),
]


@pytest.fixture(scope="module")
def shop(spark):
    cust = spark.createDataFrame([(*c, date(2023, 1, 1)) for c in CUSTOMERS], SCHEMAS["customers"])
    prod = spark.createDataFrame(
        [(p, f"SKU{p}", n, c, None, D(cost), D("1.00"), date(2020, 1, 1)) for p, n, c, cost in PRODUCTS],
        SCHEMAS["products"])
    orders = spark.createDataFrame(
        [(o, c, date.fromisoformat(d), s, D(a), D("0.00"), datetime(2024, 5, 1)) for o, c, d, s, a in ORDERS],
        SCHEMAS["shop_orders"])
    items = spark.createDataFrame([(o, p, q, D(u), D(t)) for o, p, q, u, t in ITEMS], SCHEMAS["order_items"])
    return Shop.from_frames(spark, customers=cust, products=prod, shop_orders=orders, order_items=items)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_total_counts_each_order_once(shop):
    assert rows(revenue.revenue_total(shop), "overall_revenue", "overall_orders") == [(11500.0, 6)]


def test_growth_uses_previous_month_present(shop):
    got = rows(revenue.revenue_mom_growth(shop), "month", "realized_revenue", "mom_growth_pct")
    assert got == [("2023-12", 200.0, None), ("2024-01", 300.0, 50.0), ("2024-04", 11000.0, 3566.67)]


def test_product_tiers_reach_every_tier(shop):
    got = {(r.product_name, r.realized_revenue): r.perfomance_tier for r in revenue.revenue_product_tiers(shop).collect()}
    assert got[("Bulk Kit", 11000.0)] == "Hero Product"
    assert got[("Glow Serum", 300.0)] == "Core Performer"
    assert got[("Glow Serum", 100.0)] == "Niche"
    assert got[("Balm", 100.0)] == "Niche"
    assert got[("Sample", 0.0)] == "Slow Mover"


def test_cohorts(shop):
    assert rows(cohorts.cohort_sizes(shop), "cohort_month", "cohort_size") == [
        ("2023-12", 1), ("2024-01", 2), ("2024-04", 1)]
    exact = cohorts.cohort_retention_exact_month(shop)
    assert exact.count() == 5
    assert rows(exact.filter("cohort_month = '2023-12'"), "months_since_first") == [(0,), (1,), (4,)]
    to_date = cohorts.cohort_retention_to_date(shop)
    assert to_date.count() == 9
    assert to_date.filter("retained_customers = 0").count() == 4


def test_cohort_percentages(shop):
    exact = rows(cohorts.cohort_retention_exact_month(shop), "cohort_month", "months_since_first", "retention_pct")
    assert exact == [("2023-12", 0, 100.0), ("2023-12", 1, 100.0), ("2023-12", 4, 100.0), ("2024-01", 0, 100.0), ("2024-04", 0, 100.0)]
    to_date = rows(cohorts.cohort_retention_to_date(shop), "cohort_month", "months_since_first", "retention_pct")
    assert to_date == [(m, n, 100.0 if n == 0 or m == "2023-12" else 0.0) for m in ("2023-12", "2024-01", "2024-04") for n in (0, 1, 4)]


MEASURES = ("returned_orders", "eligible_orders", "returned_orders_pct", "revenue_loss_pct")


def test_pairs_bought_together(spark):
    order = lambda o, status="Delivered": (o, 1, date(2024, 1, 1), status, D("1.00"), D("0.00"), datetime(2024, 5, 1))
    line = lambda o, p: (o, p, 1, D("1.00"), D("1.00"))
    orders = spark.createDataFrame([order(1), order(2), order(3), order(4), order(5, "Returned")], SCHEMAS["shop_orders"])
    held = [(1, 7), (1, 8), (1, 8), (1, 9), (2, 7), (2, 8), (3, 7), (4, 8), (5, 7), (5, 9)]
    items = spark.createDataFrame([line(*h) for h in held], SCHEMAS["order_items"])
    got = basket.product_pair_affinity(Shop.from_frames(spark, shop_orders=orders, order_items=items), min_baskets=2).collect()
    # 7 and 8 are each in three of four baskets, twice together; 9 is in one basket only
    assert [(r.product_a, r.product_b, r.together, r.support) for r in got] == [(7, 8, 2, 0.5)]
    assert got[0].confidence_ab == pytest.approx(2 / 3) and got[0].lift == pytest.approx(8 / 9)
