"""What the shop keeps: the monthly income statement, refunds that exceed purchases, and discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import ACTIVE, REALIZED, int_div, money, month_label, pct, status_in
from shoplens.functions.sql_text import SQL_LINES, sql_pct
from shoplens.operators.lines import order_lines
from shoplens.sources.tables import Shop

_TERMS = ("product_sales", "cost_of_goods", "shipping_income", "refunds")


def _facts(rows: DataFrame, **terms: F.Column) -> DataFrame:
    """Rows in one common form: the order and what they add to each term."""
    nothing = F.lit(0).cast("decimal(18,2)")
    return rows.select("order_id", *[terms.get(t, nothing).cast("decimal(28,2)").alias(t) for t in _TERMS])


def monthly_income_statement(shop: Shop) -> DataFrame:
    """Sales, cost of goods, shipping income and refunds of delivered orders by order month.

    Lines, fees and refunds have three different grains. They are put under each other and
    summed per order, so none multiplies another, and only these sums meet the order's month.
    """
    delivered = shop.orders.filter(status_in(REALIZED))
    cost = shop.products.select("product_id", "cost_price")
    lines = _facts(shop.items.join(cost, "product_id", "left"), product_sales=F.col("item_total"),
                   cost_of_goods=F.col("quantity") * F.col("cost_price"))
    refunds = _facts(shop.returns.dropDuplicates(["return_id"]), refunds=F.col("refund_amount"))
    fees = _facts(delivered, shipping_income=F.col("shipping_fee"))
    per_order = lines.unionByName(refunds).unionByName(fees).groupBy("order_id").agg(*[F.sum(t).alias(t) for t in _TERMS])
    months = per_order.join(delivered.select("order_id", month_label().alias("month")), "order_id").groupBy("month")
    t = months.agg(*[F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in _TERMS])
    kept = F.col("product_sales") + F.col("shipping_income") - F.col("cost_of_goods") - F.col("refunds")
    return t.select("month", *[money(c).alias(c) for c in ("product_sales", "shipping_income", "cost_of_goods", "refunds")],
                    money(kept).alias("net_contribution"))


MONTHLY_INCOME_STATEMENT_SQL = """
WITH o AS (SELECT order_id, strftime(order_date, '%Y-%m') AS month, shipping_fee FROM shop_orders WHERE order_status = 'Delivered'),
     s AS (SELECT month, sum(item_total) AS sales, sum(quantity * cost_price) AS cost
           FROM o JOIN order_items i ON i.order_id = o.order_id LEFT JOIN products p ON p.product_id = i.product_id GROUP BY 1),
     f AS (SELECT month, sum(shipping_fee) AS fees FROM o GROUP BY 1),
     r AS (SELECT month, sum(refund_amount) AS refunds FROM o JOIN (SELECT DISTINCT * FROM product_returns) r ON r.order_id = o.order_id GROUP BY 1)
SELECT f.month, CAST(coalesce(sales, 0) AS DOUBLE) AS product_sales, CAST(coalesce(fees, 0) AS DOUBLE) AS shipping_income,
       CAST(coalesce(cost, 0) AS DOUBLE) AS cost_of_goods, CAST(coalesce(refunds, 0) AS DOUBLE) AS refunds,
       CAST(coalesce(sales, 0) + coalesce(fees, 0) - coalesce(cost, 0) - coalesce(refunds, 0) AS DOUBLE) AS net_contribution
FROM f LEFT JOIN s ON s.month = f.month LEFT JOIN r ON r.month = f.month
"""


def refund_audit(shop: Shop) -> DataFrame:
    """Returned items for which more units or more money went back than were bought or paid.

    Both tables are summed per order and product before they meet. An unknown price on any line
    makes the paid amount unknown, since it proves nothing.
    """
    back = shop.returns.dropDuplicates(["return_id"]).groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("returned_units"), F.sum("refund_amount").alias("refunded"))
    bought = shop.items.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("bought_units"), F.sum("item_total").alias("paid"),
        F.count(F.when(F.col("item_total").isNull(), 1)).alias("unpriced"), F.lit(True).alias("bought"))
    j = back.join(bought, ["order_id", "product_id"], "left").withColumn("paid", F.when(F.col("unpriced") == 0, F.col("paid")))
    problem = (F.when(F.col("bought").isNull(), "not_bought").when(F.col("returned_units") > F.col("bought_units"), "too_many_units")
               .when(F.col("refunded") > F.col("paid"), "over_refunded"))
    return j.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        "order_id", "product_id", "bought_units", "returned_units", money("paid").alias("paid"), money("refunded").alias("refunded"), "problem")


REFUND_AUDIT_SQL = """
WITH r AS (SELECT order_id, product_id, sum(quantity) AS returned_units, sum(refund_amount) AS refunded
           FROM (SELECT DISTINCT * FROM product_returns) GROUP BY 1, 2),
     b AS (SELECT order_id, product_id, sum(quantity) AS bought_units,
                  CASE WHEN count(*) = count(item_total) THEN sum(item_total) END AS paid FROM order_items GROUP BY 1, 2),
     j AS (SELECT r.order_id, r.product_id, CAST(bought_units AS BIGINT) AS bought_units, CAST(returned_units AS BIGINT) AS returned_units, paid, refunded,
                  CASE WHEN b.order_id IS NULL THEN 'not_bought' WHEN returned_units > bought_units THEN 'too_many_units'
                       WHEN refunded > paid THEN 'over_refunded' END AS problem
           FROM r LEFT JOIN b ON b.order_id = r.order_id AND b.product_id = r.product_id)
SELECT order_id, product_id, bought_units, returned_units, CAST(paid AS DOUBLE) AS paid, CAST(refunded AS DOUBLE) AS refunded, problem
FROM j WHERE problem IS NOT NULL
"""


def discount_profitability(shop: Shop) -> DataFrame:
    """Lines, units, revenue and margin per category and depth of discount, in steps of ten percent.

    The discount against the list price is rounded to whole percents by integer division, so
    the rounding of decimals can't move a line to another step.
    """
    lines = order_lines(shop, ACTIVE).join(shop.products.select("product_id", "list_price"), "product_id")
    full = F.col("quantity") * F.col("list_price")
    off = (full - F.col("item_total")) * 100
    # half away from zero; discounts of 0 or less all count as none
    percent = int_div(off * 2 + full, full * 2)
    step = F.when((F.col("quantity") > 0) & (F.col("list_price") > 0) & F.col("item_total").isNotNull(),
                  F.when(off <= 0, 0).otherwise(int_div(percent + 9, F.lit(10)) * 10))
    g = lines.withColumn("discount_up_to", step.cast("int")).groupBy("category", "discount_up_to").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"), F.sum("item_total").alias("revenue"),
        F.sum(F.col("quantity") * F.col("cost_price")).alias("cost"))
    profit = F.col("revenue") - F.col("cost")
    return g.select("category", "discount_up_to", "line_count", "units", money("revenue").alias("revenue"), money(profit).alias("gross_profit"),
                    pct(profit, "revenue").alias("margin_pct"))


DISCOUNT_PROFITABILITY_SQL = f"""
WITH l AS ({SQL_LINES}),
     d AS (SELECT l.*, CASE WHEN quantity > 0 AND list_price > 0
                  THEN CAST(10000 * quantity * list_price AS HUGEINT) - CAST(10000 * item_total AS HUGEINT) END AS off,
                  CAST(10000 * quantity * list_price AS HUGEINT) AS whole
           FROM l JOIN (SELECT product_id AS pid, list_price FROM products) ON pid = product_id
           WHERE order_status IN ('Delivered', 'In Transit')),
     s AS (SELECT *, CASE WHEN off <= 0 THEN 0 WHEN off > 0 THEN 10 * (((200 * off + whole) // (2 * whole) + 9) // 10) END AS step FROM d)
SELECT category, CAST(step AS INT) AS discount_up_to, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(item_total) AS DOUBLE) AS revenue, CAST(sum(item_total) - sum(quantity * cost_price) AS DOUBLE) AS gross_profit,
       {sql_pct('sum(item_total) - sum(quantity * cost_price)', 'sum(item_total)')} AS margin_pct
FROM s GROUP BY 1, 2
"""
