"""Reconciliation policy: the thresholds every control applies."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """Settings of one reconciliation run.

    ``as_of``: entities dated after this day are not judged.
    ``tolerance``: largest absolute EUR difference that still counts as a match.
    ``settlement_window_days``: an unsettled event younger than this is pending.
    ``bank_window_days``: a paid settlement without receipt younger than this is pending.
    ``fx_outlier_ratio``: largest accepted relative gap between PSP and reference rate.
    """

    as_of: date = date(2026, 1, 31)
    tolerance: Decimal = Decimal("0.01")
    settlement_window_days: int = 5
    bank_window_days: int = 2
    fx_outlier_ratio: Decimal = Decimal("0.03")


DEFAULT_POLICY = Policy()
