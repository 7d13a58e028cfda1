"""Exact money arithmetic: half-up rounding at the same steps as the books."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tieout.functions import invert_rate, minor_to_amount, money

Q8 = Decimal("0.00000001")
Q2 = Decimal("0.01")


def _half_up(x: Decimal, q: Decimal) -> Decimal:
    return x.quantize(q, rounding=ROUND_HALF_UP)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**12)), min_size=1, max_size=40))
def test_value_and_inverse_round_half_up(spark, rows):
    df = spark.createDataFrame(rows, "minor long, units long").select(
        "minor", (F.col("units").cast("decimal(20,0)") / F.lit(10**8)).cast("decimal(18,8)").alias("units"))
    out = df.select(
        "minor", "units", minor_to_amount("minor").alias("amount"), invert_rate("units").alias("inv"),
    ).select("*", money(F.col("amount") * F.col("inv")).alias("eur")).collect()
    for r in out:
        assert r["amount"] == Decimal(r["minor"]) / 100
        expected_inv = _half_up(Decimal(1) / r["units"], Q8)
        assert r["inv"] == expected_inv
        assert r["eur"] == _half_up(r["amount"] * expected_inv, Q2)


def test_zero_and_null_rates_have_no_inverse(spark):
    df = spark.createDataFrame([(Decimal(0),), (None,)], "u decimal(18,8)")
    assert [r[0] for r in df.select(invert_rate("u")).collect()] == [None, None]


def test_half_cent_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.005"),), (Decimal("-0.005"),), (Decimal("0.0049"),)], "x decimal(18,4)")
    assert [r[0] for r in df.select(money("x")).collect()] == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.00")]


def test_minor_units_of_any_size_stay_exact(spark):
    minor = [None, 0, 1, -1, 99, -12345, 10**18 - 1, 1 - 10**18]
    got = spark.createDataFrame([(m,) for m in minor], "minor long").select(minor_to_amount("minor").alias("amount"))
    assert got.schema["amount"].dataType.simpleString() == "decimal(18,2)"
    assert [r.amount for r in got.collect()] == [None if m is None else Decimal(m).scaleb(-2) for m in minor]
