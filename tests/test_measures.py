"""Exact rounding of ratios: half away from zero, NULL on a zero or NULL denominator."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from shoplens.functions.measures import pct, ratio


def _expected(a: Decimal, b: Decimal):
    if b == 0:
        return None
    return float((a / b).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_ratio_cases(spark):
    df = spark.createDataFrame(
        [(Decimal("2.01"), Decimal("2.00")), (Decimal("-2.01"), Decimal("2.00")),
         (Decimal("1.00"), Decimal("0.00")), (None, Decimal("1.00")), (Decimal("1.00"), None)],
        "a decimal(18,2), b decimal(18,2)",
    )
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    assert got == [1.01, -1.01, None, None, None]


def test_pct_counts(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (0, 0), (1, 8)], "a bigint, b bigint")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [33.33, 66.67, None, 12.5]


money = st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False, allow_infinity=False)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=40))
def test_ratio_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(18,2), b decimal(18,2)")
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    assert got == [_expected(a, b) for a, b in pairs]
    assert all(g is None or str(g) != "-0.0" for g in got)


def test_no_negative_zero(spark):
    df = spark.createDataFrame([(Decimal("-0.001"), Decimal("5"))], "a decimal(18,3), b decimal(18,2)")
    (v,) = df.select(ratio("a", "b")).first()
    assert str(v) == "0.0"


def test_ratio_stays_exact_at_ties(spark):
    # 0.125 and 0.135 are exact ties in decimal but not in binary floating point
    df = spark.createDataFrame([(Decimal("1.25"), Decimal("10")), (Decimal("1.35"), Decimal("10"))],
                               "a decimal(18,2), b decimal(18,2)")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [0.13, 0.14]
