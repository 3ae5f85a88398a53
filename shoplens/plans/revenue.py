"""Revenue: trends, leaders and average order value over delivered orders.

Two revenues exist and are never mixed up: header revenue (``gross_amount`` of an
order) and line revenue (``item_total`` of its lines). Order-level reports aggregate
headers; product and category reports aggregate lines. Every report here counts only
orders whose status is exactly ``Delivered``.

Each report on its own aggregates at the grain it needs straight from the raw tables,
and customer reports reduce orders to one row per customer (and period) before joining
the customer dimension. A job that writes all reports sums the raw tables once (see
:func:`materialize_revenue`) and adds those sums up. Money stays decimal until the
output, where it becomes DOUBLE, so both ways give the same amounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import REALIZED, month_label, money, pct, ratio, status_in, year_label
from shoplens.functions.sql_text import SQL_LINES, sql_month, sql_pct, sql_ratio, sql_year
from shoplens.operators.lines import order_lines
from shoplens.operators.ranking import best_per_group, grand_total, tier, top_k, with_total
from shoplens.sources.tables import Shop

PRODUCT_TIERS = ((Decimal("0.10"), "Hero Product"), (Decimal("0.02"), "Core Performer"), (Decimal("0.005"), "Niche"))
CUSTOMER_TIERS = ((Decimal("0.01"), "VIP"), (Decimal("0.003"), "High Value"), (Decimal("0.001"), "Regular"))


def delivered_orders(shop: Shop) -> DataFrame:
    return shop.orders.filter(status_in(REALIZED))


def delivered_lines(shop: Shop) -> DataFrame:
    return order_lines(shop, REALIZED)


# Keys under which a job keeps delivered revenue that it has already summed and written once.
ORDER_SUMS = "_order_revenue_by_month"
LINE_SUMS = "_line_revenue_by_month_and_product"
CUSTOMER_SUMS = {(): "_revenue_by_customer", ("month",): "_revenue_by_customer_and_month"}


def _added_up(sums: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Stored counts and revenue per combination of fewer keys. Without any row the count is 0."""
    return sums.groupBy(*keys).agg(
        F.coalesce(F.sum(count), F.lit(0)).alias(count), F.sum("realized_revenue").alias("realized_revenue"))


def _header_by(shop: Shop, *periods: str) -> DataFrame:
    """Delivered order count and decimal header revenue per period ('month', 'year' or none)."""
    if ORDER_SUMS in shop.frames:
        return _added_up(shop.frames[ORDER_SUMS], periods, "total_orders")
    labels = {"month": month_label(), "year": year_label()}
    return delivered_orders(shop).groupBy(*[labels[p].alias(p) for p in periods]).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("gross_amount").alias("realized_revenue"))


def _header_total(shop: Shop) -> DataFrame:
    """One row with all delivered header revenue as ``_t``."""
    if ORDER_SUMS in shop.frames:
        return grand_total(shop.frames[ORDER_SUMS], "realized_revenue", "_t")
    return grand_total(delivered_orders(shop), "gross_amount", "_t")


def _lines_by(shop: Shop, *keys: str) -> DataFrame:
    """Delivered line count and decimal line revenue per combination of periods and product columns."""
    if LINE_SUMS in shop.frames:
        return _added_up(shop.frames[LINE_SUMS], keys, "total_items")
    return delivered_lines(shop).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_items"), F.sum("item_total").alias("realized_revenue"))


def _customer_header_by(shop: Shop, periods: tuple[str, ...]) -> DataFrame:
    """Delivered orders reduced to (periods..., customer_id) before the customer join,
    then inner-joined to customers so guests and unknown ids drop out."""
    if CUSTOMER_SUMS.get(periods) in shop.frames:
        return shop.frames[CUSTOMER_SUMS[periods]]
    labels = {"month": month_label(), "year": year_label()}
    orders = delivered_orders(shop).filter(F.col("customer_id").isNotNull())
    per = orders.groupBy(*[labels[p].alias(p) for p in periods], "customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("gross_amount").alias("realized_revenue")
    )
    return per.join(shop.customers.hint("merge"), "customer_id")


def materialize_revenue(shop: Shop, path: str) -> None:
    """Sum delivered revenue once, write the sums under ``path`` and add every later report up from them.

    The sums are per month, per month and product, and per customer with and without the month.
    Those per customer are stored apart, already joined with the customers, since a customer
    rarely orders twice a month: adding months up would move as many rows as the orders have.
    """
    for name in (ORDER_SUMS, LINE_SUMS, *CUSTOMER_SUMS.values()):
        shop.frames.pop(name, None)
    sums = {
        ORDER_SUMS: _header_by(shop, "month", "year"),
        LINE_SUMS: _lines_by(shop, "month", "year", "product_id", "product_name", "category"),
        **{name: _customer_header_by(shop, periods).drop("signup_date") for periods, name in CUSTOMER_SUMS.items()},
    }
    for name, df in sums.items():
        df.write.mode("overwrite").parquet(f"{path}/{name.strip('_')}")
        shop.frames[name] = shop.spark.read.parquet(f"{path}/{name.strip('_')}")


# ---------------------------------------------------------------- summaries


def summary_monthly_revenue(shop: Shop) -> DataFrame:
    """Delivered order count and header revenue per month."""
    m = _header_by(shop, "month")
    return m.select("month", "total_orders", money("realized_revenue").alias("realized_revenue"))


SUMMARY_MONTHLY_REVENUE_SQL = f"""
SELECT {sql_month()} AS month, count(*) AS total_orders,
       CAST(sum(gross_amount) AS DOUBLE) AS realized_revenue
FROM shop_orders WHERE order_status = 'Delivered' GROUP BY 1
"""


def summary_product_revenue(shop: Shop) -> DataFrame:
    """Delivered line count and line revenue per month and product."""
    keys = ["month", "product_id", "product_name", "category"]
    return _lines_by(shop, *keys).select(
        *keys, F.col("total_items").alias("item_counts"), money("realized_revenue").alias("realized_revenue"))


SUMMARY_PRODUCT_REVENUE_SQL = f"""
SELECT {sql_month()} AS month, product_id, product_name, category, count(*) AS item_counts,
       CAST(sum(item_total) AS DOUBLE) AS realized_revenue
FROM ({SQL_LINES}) l WHERE order_status = 'Delivered' GROUP BY 1, 2, 3, 4
"""


def summary_customer_revenue(shop: Shop) -> DataFrame:
    """Delivered order count and header revenue per month and customer, with attributes."""
    return _customer_header_by(shop, ("month",)).select(
        "month", "customer_id", "customer_name", "city", "state", "gender", "age_group",
        "total_orders", money("realized_revenue").alias("realized_revenue"),
    )


SUMMARY_CUSTOMER_REVENUE_SQL = f"""
SELECT {sql_month('o.order_date')} AS month, c.customer_id, c.customer_name, c.city, c.state,
       c.gender, c.age_group, count(*) AS total_orders,
       CAST(sum(o.gross_amount) AS DOUBLE) AS realized_revenue
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'Delivered' GROUP BY 1, 2, 3, 4, 5, 6, 7
"""


def summary_overall_revenue(shop: Shop) -> DataFrame:
    """Grand total of delivered header revenue and order count; always one row."""
    t = _header_by(shop)
    return t.select(
        money("realized_revenue").alias("overall_revenue"),
        F.col("total_orders").alias("overall_orders"),
    )


SUMMARY_OVERALL_REVENUE_SQL = """
SELECT CAST(sum(gross_amount) AS DOUBLE) AS overall_revenue, count(*) AS overall_orders
FROM shop_orders WHERE order_status = 'Delivered'
"""

# ---------------------------------------------------------------- trend reports


def revenue_total(shop: Shop) -> DataFrame:
    """Total realized revenue and number of delivered orders."""
    return summary_overall_revenue(shop)


REVENUE_TOTAL_SQL = SUMMARY_OVERALL_REVENUE_SQL


def revenue_by_year(shop: Shop) -> DataFrame:
    """Delivered order count and header revenue per calendar year."""
    y = _header_by(shop, "year")
    return y.select("year", "total_orders", money("realized_revenue").alias("realized_revenue"))


REVENUE_BY_YEAR_SQL = f"""
SELECT {sql_year()} AS year, count(*) AS total_orders,
       CAST(sum(gross_amount) AS DOUBLE) AS realized_revenue
FROM shop_orders WHERE order_status = 'Delivered' GROUP BY 1
"""


def revenue_by_month(shop: Shop) -> DataFrame:
    """Delivered order count and header revenue per month."""
    return summary_monthly_revenue(shop)


REVENUE_BY_MONTH_SQL = SUMMARY_MONTHLY_REVENUE_SQL


def revenue_cumulative(shop: Shop) -> DataFrame:
    """Running total of monthly header revenue, with no yearly reset.

    The window runs over months (a few dozen rows), so one partition is fine.
    """
    m = _header_by(shop, "month")
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select(
        "month",
        money("realized_revenue").alias("realized_revenue"),
        money(F.sum("realized_revenue").over(w)).alias("cumulative_revenue"),
    )


REVENUE_CUMULATIVE_SQL = f"""
SELECT month, CAST(rev AS DOUBLE) AS realized_revenue,
       CAST(sum(rev) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           AS cumulative_revenue
FROM (SELECT {sql_month()} AS month, sum(gross_amount) AS rev FROM shop_orders
      WHERE order_status = 'Delivered' GROUP BY 1) m
"""


def revenue_mom_growth(shop: Shop) -> DataFrame:
    """Growth of monthly header revenue over the previous month present (not calendar)."""
    m = _header_by(shop, "month")
    prev = F.lag("realized_revenue").over(Window.orderBy("month"))
    m = m.withColumn("prev", prev)
    return m.select(
        "month",
        money("realized_revenue").alias("realized_revenue"),
        money("prev").alias("prev_month_revenue"),
        pct(F.col("realized_revenue") - F.col("prev"), F.col("prev")).alias("mom_growth_pct"),
    )


REVENUE_MOM_GROWTH_SQL = f"""
SELECT month, CAST(rev AS DOUBLE) AS realized_revenue, CAST(prev AS DOUBLE) AS prev_month_revenue,
       {sql_pct('rev - prev', 'prev')} AS mom_growth_pct
FROM (SELECT month, rev, lag(rev) OVER (ORDER BY month) AS prev
      FROM (SELECT {sql_month()} AS month, sum(gross_amount) AS rev FROM shop_orders
            WHERE order_status = 'Delivered' GROUP BY 1) m) g
"""


def aov_by_year(shop: Shop) -> DataFrame:
    """Delivered header revenue per delivered order, per year (not a mean of months)."""
    y = _header_by(shop, "year")
    return y.select(
        "year", ratio("realized_revenue", "total_orders").alias("avg_order_val"), "total_orders"
    )


AOV_BY_YEAR_SQL = f"""
SELECT {sql_year()} AS year, {sql_ratio('sum(gross_amount)', 'count(*)')} AS avg_order_val,
       count(*) AS total_orders
FROM shop_orders WHERE order_status = 'Delivered' GROUP BY 1
"""


def aov_by_month(shop: Shop) -> DataFrame:
    """Delivered header revenue per delivered order, per month."""
    m = _header_by(shop, "month")
    return m.select(
        "month", ratio("realized_revenue", "total_orders").alias("avg_order_val"), "total_orders"
    )


AOV_BY_MONTH_SQL = f"""
SELECT {sql_month()} AS month, {sql_ratio('sum(gross_amount)', 'count(*)')} AS avg_order_val,
       count(*) AS total_orders
FROM shop_orders WHERE order_status = 'Delivered' GROUP BY 1
"""

# ---------------------------------------------------------------- products and categories


def _product_revenue(shop: Shop, periods: tuple[str, ...] = ()) -> DataFrame:
    return _lines_by(shop, *periods, "product_id", "product_name")


def _category_revenue(shop: Shop, periods: tuple[str, ...] = ()) -> DataFrame:
    return _lines_by(shop, *periods, "category")


def revenue_product_tiers(shop: Shop) -> DataFrame:
    """Tier each product by line revenue as a share of total delivered header revenue."""
    p = with_total(_product_revenue(shop), _header_total(shop))
    label = tier(F.col("realized_revenue"), F.col("_t"),
                 [(F.lit(s), name) for s, name in PRODUCT_TIERS], "Slow Mover")
    return p.select(
        "product_name",
        F.col("total_items").alias("total_items_ordered"),
        money("realized_revenue").alias("realized_revenue"),
        label.alias("perfomance_tier"),
    )


REVENUE_PRODUCT_TIERS_SQL = f"""
WITH p AS (SELECT product_id, product_name, count(*) AS n, sum(item_total) AS rev
           FROM ({SQL_LINES}) l WHERE order_status = 'Delivered' GROUP BY 1, 2),
     t AS (SELECT sum(gross_amount) AS t FROM shop_orders WHERE order_status = 'Delivered')
SELECT product_name, n AS total_items_ordered, CAST(rev AS DOUBLE) AS realized_revenue,
       CASE WHEN rev >= 0.10 * t THEN 'Hero Product' WHEN rev >= 0.02 * t THEN 'Core Performer'
            WHEN rev >= 0.005 * t THEN 'Niche' ELSE 'Slow Mover' END AS perfomance_tier
FROM p, t
"""


def revenue_top_products(shop: Shop) -> DataFrame:
    """The ten products with the highest delivered line revenue (ties: smaller id)."""
    top = top_k(_product_revenue(shop), 10, "realized_revenue", ["product_id"])
    return top.select("product_name", money("realized_revenue").alias("realized_revenue"))


REVENUE_TOP_PRODUCTS_SQL = f"""
SELECT product_name, CAST(rev AS DOUBLE) AS realized_revenue
FROM (SELECT product_id, product_name, sum(item_total) AS rev FROM ({SQL_LINES}) l
      WHERE order_status = 'Delivered' GROUP BY 1, 2) p
ORDER BY rev DESC NULLS LAST, product_id LIMIT 10
"""


def revenue_best_product_by_year(shop: Shop) -> DataFrame:
    """Highest-revenue product of each year."""
    best = best_per_group(_product_revenue(shop, ("year",)), ["year"], "realized_revenue",
                          "product_id", carry=["product_name"])
    return best.select("year", "product_name", money("realized_revenue").alias("realized_revenue"))


def _sql_best(period: str, entity: str, cols: str) -> str:
    return f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {period}
                               ORDER BY rev DESC NULLS LAST, {entity}) AS rn
  FROM g) r WHERE rn = 1
"""


REVENUE_BEST_PRODUCT_BY_YEAR_SQL = f"""
WITH g AS (SELECT {sql_year()} AS year, product_id, product_name, sum(item_total) AS rev
           FROM ({SQL_LINES}) l WHERE order_status = 'Delivered' GROUP BY 1, 2, 3)
{_sql_best('year', 'product_id', 'year, product_name, CAST(rev AS DOUBLE) AS realized_revenue')}
"""


def revenue_best_product_by_month(shop: Shop) -> DataFrame:
    """Name of the highest-revenue product of each month."""
    best = best_per_group(_product_revenue(shop, ("month",)), ["month"], "realized_revenue",
                          "product_id", carry=["product_name"])
    return best.select("month", "product_name")


REVENUE_BEST_PRODUCT_BY_MONTH_SQL = f"""
WITH g AS (SELECT {sql_month()} AS month, product_id, product_name, sum(item_total) AS rev
           FROM ({SQL_LINES}) l WHERE order_status = 'Delivered' GROUP BY 1, 2, 3)
{_sql_best('month', 'product_id', 'month, product_name')}
"""


def revenue_by_category(shop: Shop) -> DataFrame:
    """Delivered line count and line revenue per category as stored."""
    c = _category_revenue(shop)
    return c.select("category", "total_items", money("realized_revenue").alias("realized_revenue"))


REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS total_items, CAST(sum(item_total) AS DOUBLE) AS realized_revenue
FROM ({SQL_LINES}) l WHERE order_status = 'Delivered' GROUP BY 1
"""


def revenue_top_categories(shop: Shop) -> DataFrame:
    """The five categories with the highest delivered line revenue."""
    top = top_k(_category_revenue(shop), 5, "realized_revenue", ["category"])
    return top.select("category", "total_items", money("realized_revenue").alias("realized_revenue"))


REVENUE_TOP_CATEGORIES_SQL = f"""
SELECT category, count(*) AS total_items, CAST(sum(item_total) AS DOUBLE) AS realized_revenue
FROM ({SQL_LINES}) l WHERE order_status = 'Delivered' GROUP BY 1
ORDER BY sum(item_total) DESC NULLS LAST, category LIMIT 5
"""


def revenue_best_category_by_year(shop: Shop) -> DataFrame:
    """Highest-revenue category of each year."""
    best = best_per_group(_category_revenue(shop, ("year",)), ["year"], "realized_revenue",
                          "category", carry=["total_items"])
    return best.select("year", "category", "total_items",
                       money("realized_revenue").alias("realized_revenue"))


REVENUE_BEST_CATEGORY_BY_YEAR_SQL = f"""
WITH g AS (SELECT {sql_year()} AS year, category, count(*) AS total_items, sum(item_total) AS rev
           FROM ({SQL_LINES}) l WHERE order_status = 'Delivered' GROUP BY 1, 2)
{_sql_best('year', 'category', 'year, category, total_items, CAST(rev AS DOUBLE) AS realized_revenue')}
"""


def revenue_best_category_by_month(shop: Shop) -> DataFrame:
    """Highest-revenue category of each month."""
    best = best_per_group(_category_revenue(shop, ("month",)), ["month"], "realized_revenue",
                          "category", carry=["total_items"])
    return best.select("month", "category", "total_items",
                       money("realized_revenue").alias("realized_revenue"))


REVENUE_BEST_CATEGORY_BY_MONTH_SQL = f"""
WITH g AS (SELECT {sql_month()} AS month, category, count(*) AS total_items, sum(item_total) AS rev
           FROM ({SQL_LINES}) l WHERE order_status = 'Delivered' GROUP BY 1, 2)
{_sql_best('month', 'category', 'month, category, total_items, CAST(rev AS DOUBLE) AS realized_revenue')}
"""


def revenue_category_share(shop: Shop) -> DataFrame:
    """Each category's percentage of all delivered line revenue."""
    c = _category_revenue(shop)
    c = with_total(c, grand_total(c, "realized_revenue", "_t"))
    return c.select(
        "category",
        money("realized_revenue").alias("realized_revenue"),
        pct("realized_revenue", "_t").alias("revenue_share_pct"),
    )


REVENUE_CATEGORY_SHARE_SQL = f"""
WITH c AS (SELECT category, sum(item_total) AS rev FROM ({SQL_LINES}) l
           WHERE order_status = 'Delivered' GROUP BY 1)
SELECT category, CAST(rev AS DOUBLE) AS realized_revenue,
       {sql_pct('rev', '(SELECT sum(rev) FROM c)')} AS revenue_share_pct
FROM c
"""


def avg_item_value_by_product(shop: Shop) -> DataFrame:
    """Delivered line revenue per line (not per unit), by product."""
    p = _product_revenue(shop)
    return p.select("product_id", "product_name",
                    ratio("realized_revenue", "total_items").alias("avg_item_value"), "total_items")


AVG_ITEM_VALUE_BY_PRODUCT_SQL = f"""
SELECT product_id, product_name, {sql_ratio('sum(item_total)', 'count(*)')} AS avg_item_value,
       count(*) AS total_items
FROM ({SQL_LINES}) l WHERE order_status = 'Delivered' GROUP BY 1, 2
"""


def avg_item_value_by_category(shop: Shop) -> DataFrame:
    """Delivered line revenue per line, by category."""
    c = _category_revenue(shop)
    return c.select("category", ratio("realized_revenue", "total_items").alias("avg_item_value"),
                    "total_items")


AVG_ITEM_VALUE_BY_CATEGORY_SQL = f"""
SELECT category, {sql_ratio('sum(item_total)', 'count(*)')} AS avg_item_value, count(*) AS total_items
FROM ({SQL_LINES}) l WHERE order_status = 'Delivered' GROUP BY 1
"""

# ---------------------------------------------------------------- customers


def _customer_totals(shop: Shop) -> DataFrame:
    return _customer_header_by(shop, ())


def revenue_customer_tiers(shop: Shop) -> DataFrame:
    """Tier each customer by header revenue as a share of all delivered revenue
    (guests and unknown customers count in the total)."""
    c = with_total(_customer_totals(shop), _header_total(shop))
    label = tier(F.col("realized_revenue"), F.col("_t"),
                 [(F.lit(s), name) for s, name in CUSTOMER_TIERS], "Low Value")
    return c.select(
        F.col("customer_name").alias("full_name"), "total_orders",
        money("realized_revenue").alias("realized_revenue"), label.alias("performance_tier"),
    )


_SQL_CUSTOMER_TOTALS = """
SELECT c.customer_id, c.customer_name, c.gender, c.age_group, count(*) AS n, sum(o.gross_amount) AS rev
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'Delivered' GROUP BY 1, 2, 3, 4
"""

REVENUE_CUSTOMER_TIERS_SQL = f"""
WITH c AS ({_SQL_CUSTOMER_TOTALS}),
     t AS (SELECT sum(gross_amount) AS t FROM shop_orders WHERE order_status = 'Delivered')
SELECT customer_name AS full_name, n AS total_orders, CAST(rev AS DOUBLE) AS realized_revenue,
       CASE WHEN rev >= 0.01 * t THEN 'VIP' WHEN rev >= 0.003 * t THEN 'High Value'
            WHEN rev >= 0.001 * t THEN 'Regular' ELSE 'Low Value' END AS performance_tier
FROM c, t
"""


def revenue_top_customers(shop: Shop) -> DataFrame:
    """The ten customers with the highest delivered header revenue."""
    top = top_k(_customer_totals(shop), 10, "realized_revenue", ["customer_id"])
    return top.select("customer_id", "customer_name", "total_orders",
                      money("realized_revenue").alias("realized_revenue"))


REVENUE_TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, n AS total_orders, CAST(rev AS DOUBLE) AS realized_revenue
FROM ({_SQL_CUSTOMER_TOTALS}) c ORDER BY rev DESC NULLS LAST, customer_id LIMIT 10
"""


def revenue_top_customer_by_year(shop: Shop) -> DataFrame:
    """Highest-revenue customer of each year."""
    best = best_per_group(_customer_header_by(shop, ("year",)), ["year"], "realized_revenue",
                          "customer_id", carry=["customer_name", "total_orders"])
    return best.select("year", "customer_name", "total_orders",
                       money("realized_revenue").alias("realized_revenue"))


REVENUE_TOP_CUSTOMER_BY_YEAR_SQL = f"""
WITH g AS (SELECT {sql_year('o.order_date')} AS year, c.customer_id, c.customer_name,
                  count(*) AS n, sum(o.gross_amount) AS rev
           FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
           WHERE o.order_status = 'Delivered' GROUP BY 1, 2, 3)
{_sql_best('year', 'customer_id', 'year, customer_name, n AS total_orders, CAST(rev AS DOUBLE) AS realized_revenue')}
"""


def revenue_top_customer_by_month(shop: Shop) -> DataFrame:
    """Name of the highest-revenue customer of each month."""
    best = best_per_group(_customer_header_by(shop, ("month",)), ["month"], "realized_revenue",
                          "customer_id", carry=["customer_name"])
    return best.select("month", "customer_name")


REVENUE_TOP_CUSTOMER_BY_MONTH_SQL = f"""
WITH g AS (SELECT {sql_month('o.order_date')} AS month, c.customer_id, c.customer_name,
                  sum(o.gross_amount) AS rev
           FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
           WHERE o.order_status = 'Delivered' GROUP BY 1, 2, 3)
{_sql_best('month', 'customer_id', 'month, customer_name')}
"""


def _by_attribute(shop: Shop, attr: str) -> DataFrame:
    """Delivered orders and revenue per customer attribute; orders are reduced to one
    row per customer before the join, then rolled up by the attribute."""
    return _customer_totals(shop).groupBy(attr).agg(
        F.sum("total_orders").alias("total_orders"), F.sum("realized_revenue").alias("realized_revenue")
    )


def revenue_by_gender(shop: Shop) -> DataFrame:
    """Delivered order count and header revenue per gender as stored."""
    g = _by_attribute(shop, "gender")
    return g.select("gender", "total_orders", money("realized_revenue").alias("realized_revenue"))


REVENUE_BY_GENDER_SQL = """
SELECT c.gender, count(*) AS total_orders, CAST(sum(o.gross_amount) AS DOUBLE) AS realized_revenue
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'Delivered' GROUP BY 1
"""


def revenue_by_age_group(shop: Shop) -> DataFrame:
    """Delivered order count and header revenue per age group as stored."""
    g = _by_attribute(shop, "age_group")
    return g.select("age_group", F.col("total_orders").alias("order_count"),
                    money("realized_revenue").alias("realized_revenue"))


REVENUE_BY_AGE_GROUP_SQL = """
SELECT c.age_group, count(*) AS order_count, CAST(sum(o.gross_amount) AS DOUBLE) AS realized_revenue
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'Delivered' GROUP BY 1
"""


def aov_by_customer(shop: Shop) -> DataFrame:
    """Delivered header revenue per order, per customer."""
    c = _customer_totals(shop)
    return c.select("customer_id", "customer_name",
                    ratio("realized_revenue", "total_orders").alias("avg_order_val"), "total_orders")


AOV_BY_CUSTOMER_SQL = f"""
SELECT customer_id, customer_name, {sql_ratio('rev', 'n')} AS avg_order_val, n AS total_orders
FROM ({_SQL_CUSTOMER_TOTALS}) c
"""


def aov_by_gender(shop: Shop) -> DataFrame:
    """Delivered header revenue per order, per gender as stored."""
    g = _by_attribute(shop, "gender")
    return g.select("gender", ratio("realized_revenue", "total_orders").alias("avg_order_val"),
                    "total_orders")


AOV_BY_GENDER_SQL = f"""
SELECT c.gender, {sql_ratio('sum(o.gross_amount)', 'count(*)')} AS avg_order_val, count(*) AS total_orders
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'Delivered' GROUP BY 1
"""


def aov_by_age_group(shop: Shop) -> DataFrame:
    """Delivered header revenue per order, per age group as stored."""
    g = _by_attribute(shop, "age_group")
    return g.select("age_group", ratio("realized_revenue", "total_orders").alias("avg_order_val"),
                    "total_orders")


AOV_BY_AGE_GROUP_SQL = f"""
SELECT c.age_group, {sql_ratio('sum(o.gross_amount)', 'count(*)')} AS avg_order_val, count(*) AS total_orders
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'Delivered' GROUP BY 1
"""

# ---------------------------------------------------------------- reshaped views


MAIN_CATEGORIES = ("serum", "moisturizer", "cleanser", "sunscreen")


def category_monthly_pivot(shop: Shop) -> DataFrame:
    """Delivered line revenue per month, one column per main category plus the rest.

    A conditional sum per column (a pivot with fixed columns) needs one pass and no
    second shuffle; empty cells are 0.
    """
    lines = delivered_lines(shop).withColumn("_cat", F.lower(F.trim("category")))
    zero = F.lit(Decimal("0.00"))
    cols = [
        money(F.coalesce(F.sum(F.when(F.col("_cat") == c, F.col("item_total"))), zero)).alias(c)
        for c in MAIN_CATEGORIES
    ]
    other = F.coalesce(
        F.sum(F.when(~F.coalesce(F.col("_cat").isin(*MAIN_CATEGORIES), F.lit(False)), F.col("item_total"))),
        zero,
    )
    return lines.groupBy("month").agg(*cols, money(other).alias("other_revenue"))


CATEGORY_MONTHLY_PIVOT_SQL = f"""
SELECT {sql_month()} AS month,
  CAST(coalesce(sum(CASE WHEN lower(trim(category)) = 'serum' THEN item_total END), 0) AS DOUBLE) AS serum,
  CAST(coalesce(sum(CASE WHEN lower(trim(category)) = 'moisturizer' THEN item_total END), 0) AS DOUBLE) AS moisturizer,
  CAST(coalesce(sum(CASE WHEN lower(trim(category)) = 'cleanser' THEN item_total END), 0) AS DOUBLE) AS cleanser,
  CAST(coalesce(sum(CASE WHEN lower(trim(category)) = 'sunscreen' THEN item_total END), 0) AS DOUBLE) AS sunscreen,
  CAST(coalesce(sum(CASE WHEN category IS NULL OR lower(trim(category)) NOT IN
       ('serum', 'moisturizer', 'cleanser', 'sunscreen') THEN item_total END), 0) AS DOUBLE) AS other_revenue
FROM ({SQL_LINES}) l WHERE order_status = 'Delivered' GROUP BY 1
"""


def revenue_rollup_year_category(shop: Shop) -> DataFrame:
    """Delivered line revenue by year and category, with year subtotals and a grand total.

    ``rollup`` produces all three levels from one partial aggregation; ``grouping``
    tells a subtotal row from a genuine NULL category.
    """
    lines = delivered_lines(shop)
    r = lines.rollup("year", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("item_total").alias("realized_revenue"),
        F.grouping("category").alias("_gc"),
    )
    return r.select(
        "year", "category", (F.col("_gc") == 1).alias("is_subtotal"), "lines",
        money("realized_revenue").alias("realized_revenue"),
    )


REVENUE_ROLLUP_YEAR_CATEGORY_SQL = f"""
SELECT year, category, grouping(category) = 1 AS is_subtotal, count(*) AS lines,
       CAST(sum(item_total) AS DOUBLE) AS realized_revenue
FROM (SELECT {sql_year()} AS year, category, item_total FROM ({SQL_LINES}) l
      WHERE order_status = 'Delivered') d
GROUP BY ROLLUP (year, category)
"""


def state_revenue_by_month(shop: Shop) -> DataFrame:
    """Delivered orders and header revenue per month and customer state, with each
    state's percentage of the month's delivered revenue.

    Orders are first reduced to one row per (month, customer), so guest checkouts,
    however many, reach the customer join as one row per month. Guests, ids missing
    from ``customers`` and customers without a state form the NULL state, so the
    shares of a month add up to 100. The month total is a window over the small
    aggregated result.
    """
    orders = delivered_orders(shop)
    per_customer = orders.groupBy(month_label().alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("gross_amount").alias("realized_revenue")
    )
    states = per_customer.join(shop.customers.select("customer_id", "state").hint("merge"), "customer_id", "left")
    s = states.groupBy("month", "state").agg(
        F.sum("total_orders").alias("total_orders"), F.sum("realized_revenue").alias("realized_revenue")
    )
    month_total = F.sum("realized_revenue").over(Window.partitionBy("month"))
    return s.select(
        "month", "state", "total_orders", money("realized_revenue").alias("realized_revenue"),
        pct("realized_revenue", month_total).alias("month_share_pct"),
    )


STATE_REVENUE_BY_MONTH_SQL = f"""
WITH s AS (SELECT {sql_month('o.order_date')} AS month, c.state, count(*) AS n, sum(o.gross_amount) AS rev
           FROM shop_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
           WHERE o.order_status = 'Delivered' GROUP BY 1, 2)
SELECT month, state, n AS total_orders, CAST(rev AS DOUBLE) AS realized_revenue,
       {sql_pct('rev', 'sum(rev) OVER (PARTITION BY month)')} AS month_share_pct
FROM s
"""


def shipping_band(fee: Column) -> Column:
    """'free' for a zero fee, else the whole-unit band it falls in, such as '4-5'."""
    low = F.floor(fee).cast("bigint")
    return F.when(fee == 0, F.lit("free")).otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 1).cast("string")))


def shipping_fee_elasticity(shop: Shop) -> DataFrame:
    """Orders placed per month and shipping-fee band, the band's share of the month's
    orders, and basket size (lines, units and line revenue per order), to judge
    free-shipping thresholds.

    Every order counts whatever its status, since the fee is shown at checkout. Lines
    are reduced to one row per order before the join with the headers, so the join
    is one-to-one on ``order_id``; an order without lines counts with an empty basket
    and lines of unknown orders drop out.
    """
    baskets = shop.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"), F.sum("item_total").alias("_value")
    )
    orders = shop.orders.select("order_id", month_label().alias("month"),
                                shipping_band(F.col("shipping_fee")).alias("shipping_band"))
    j = orders.join(baskets, "order_id", "left")
    g = j.groupBy("month", "shipping_band").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("_lines"),
        F.coalesce(F.sum("_units"), F.lit(0)).alias("_units"),
        F.sum("_value").alias("_value"),
    )
    month_orders = F.sum("orders").over(Window.partitionBy("month"))
    return g.select(
        "month", "shipping_band", "orders", pct("orders", month_orders).alias("month_order_share_pct"),
        ratio("_lines", "orders").alias("avg_lines_per_order"),
        ratio("_units", "orders").alias("avg_units_per_order"),
        ratio("_value", "orders").alias("avg_basket_value"),
    )


SHIPPING_FEE_ELASTICITY_SQL = f"""
WITH b AS (SELECT order_id, count(*) AS nl, sum(quantity) AS nu, sum(item_total) AS v
           FROM order_items GROUP BY 1),
     g AS (SELECT {sql_month('o.order_date')} AS month,
                  CASE WHEN o.shipping_fee = 0 THEN 'free'
                       ELSE CAST(CAST(floor(o.shipping_fee) AS BIGINT) AS VARCHAR) || '-' ||
                            CAST(CAST(floor(o.shipping_fee) AS BIGINT) + 1 AS VARCHAR) END AS shipping_band,
                  count(*) AS n, coalesce(sum(b.nl), 0) AS nl, coalesce(sum(b.nu), 0) AS nu, sum(b.v) AS v
           FROM shop_orders o LEFT JOIN b ON b.order_id = o.order_id GROUP BY 1, 2)
SELECT month, shipping_band, n AS orders, {sql_pct('n', 'sum(n) OVER (PARTITION BY month)')} AS month_order_share_pct,
       {sql_ratio('nl', 'n')} AS avg_lines_per_order, {sql_ratio('nu', 'n')} AS avg_units_per_order,
       {sql_ratio('v', 'n')} AS avg_basket_value
FROM g
"""
