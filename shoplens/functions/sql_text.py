"""Text fragments for the plain-SQL statements that state what reports return.

Each report module keeps, beside its DataFrame code, a SQL statement over the raw
tables (registered as views under their own names) that computes the same result in
a different way: plain joins, windows and grouping, without the distributed
rewrites. Tests run those statements in DuckDB and compare. These helpers give the
statements the same exact rounding as :mod:`shoplens.functions.measures`.
"""

from __future__ import annotations


def sql_scaled(x: str) -> str:
    """An exact decimal (at most 4 places) or integer as a HUGEINT in ten-thousandths."""
    return f"CAST(({x}) * 10000 AS HUGEINT)"


def sql_ratio(num: str, den: str) -> str:
    """num/den rounded half away from zero to 2 places, DOUBLE; NULL if den is 0 or NULL."""
    a, b = sql_scaled(num), sql_scaled(den)
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(sign({a}) * sign({b}) * "
        f"((200 * abs({a}) + abs({b})) // (2 * abs({b}))) AS DOUBLE) / 100 END)"
    )


def sql_pct(num: str, den: str) -> str:
    """100*num/den rounded half away from zero to 2 places."""
    return sql_ratio(f"100 * ({num})", den)


def sql_month(d: str = "order_date") -> str:
    return f"strftime({d}, '%Y-%m')"


def sql_year(d: str = "order_date") -> str:
    return f"strftime({d}, '%Y')"


SQL_LINES = """
    SELECT i.order_id, i.product_id, i.quantity, i.unit_price, i.item_total,
           o.order_date, o.order_status, o.customer_id,
           p.product_name, p.category, p.cost_price
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN products p ON p.product_id = i.product_id
"""
