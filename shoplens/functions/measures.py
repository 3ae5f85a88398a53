"""Column helpers shared by all reports: status populations, periods and exact ratios.

Money stays DECIMAL(18,2) through every sum and comparison, so totals do not depend
on how rows are partitioned. Ratios are computed in whole hundredths by integer
division and only then turned into doubles, which rounds half away from zero
exactly, without the double rounding of decimal division followed by ``round``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status populations, compared with the stored text exactly.
REALIZED = ("Delivered",)
ACTIVE = ("Delivered", "In Transit")
RETURNED = ("Returned",)
ELIGIBLE = ("Delivered", "Returned")
SHIPPED = ("Delivered", "In Transit", "Returned")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_in(statuses: tuple[str, ...], column: str = "order_status") -> Column:
    return F.col(column).isin(*statuses)


def month_label(date_col: Column | str = "order_date") -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(col_of(date_col), "yyyy-MM")


def year_label(date_col: Column | str = "order_date") -> Column:
    """Four-digit year of a date, as text."""
    return F.date_format(col_of(date_col), "yyyy")


def month_index(date_col: Column | str) -> Column:
    """Months since year 0: 12*year + month, so differences are calendar-month offsets."""
    d = col_of(date_col)
    return (F.year(d) * 12 + F.month(d)).cast("bigint")


def dec(value: str) -> Column:
    """An exact decimal literal; a float literal would turn the expression into a double."""
    return F.lit(Decimal(value))


def money(c: Column | str) -> Column:
    """Output form of an amount: DOUBLE."""
    return col_of(c).cast("double")


def _sign(c: Column) -> Column:
    return F.when(c < 0, F.lit(-1)).otherwise(F.lit(1))


def int_div(a: Column, b: Column) -> Column:
    """Integral division (SQL ``div``); NULL when b is NULL."""
    return F.call_function("div", a, b)


def ratio_hundredths(num: Column | str, den: Column | str) -> Column:
    """num/den in whole hundredths, rounded half away from zero; NULL if den is 0 or NULL.

    Exact for decimal or integral inputs: q = (200|a| + |b|) div 2|b|, signed.
    """
    a, b = col_of(num), col_of(den)
    safe_b = F.nullif(F.abs(b), F.lit(0))
    q = int_div(F.abs(a) * 200 + F.abs(b), safe_b * 2)
    return (_sign(a) * _sign(b)).cast("bigint") * q


def ratio(num: Column | str, den: Column | str) -> Column:
    """num/den rounded half away from zero to 2 places, as DOUBLE; NULL if den is 0 or NULL."""
    return ratio_hundredths(num, den).cast("double") / 100


def pct(num: Column | str, den: Column | str) -> Column:
    """100*num/den rounded half away from zero to 2 places, as DOUBLE."""
    return ratio(col_of(num) * 100, den)


def pct_decimal(num: Column | str, den: Column | str) -> Column:
    """Like :func:`pct` but as DECIMAL(38,2), for later exact arithmetic."""
    return (ratio_hundredths(col_of(num) * 100, den).cast("decimal(38,0)") / 100).cast(
        "decimal(38,2)"
    )
