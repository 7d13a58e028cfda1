"""Column expressions shared by every operator."""

from tieout.functions.dates import date_lit, days_between, utc_date, utc_iso, utc_ts_lit
from tieout.functions.money import (
    MONEY,
    RATE,
    count_int,
    dec,
    invert_rate,
    minor_to_amount,
    money,
    only,
    ratio8,
    round_minor,
    single,
    strict_sum,
    sum_or_zero,
    value_in_eur,
    within,
)

__all__ = [
    "MONEY",
    "RATE",
    "count_int",
    "date_lit",
    "days_between",
    "dec",
    "invert_rate",
    "minor_to_amount",
    "money",
    "only",
    "ratio8",
    "round_minor",
    "single",
    "strict_sum",
    "sum_or_zero",
    "utc_date",
    "utc_iso",
    "utc_ts_lit",
    "value_in_eur",
    "within",
]
