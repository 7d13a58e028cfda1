"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_lit(d: date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def utc_ts_lit(t: datetime) -> Column:
    """A UTC timestamp literal (naive datetimes are read as UTC)."""
    micros = int((t.replace(tzinfo=None) - datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def days_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in days as int (NULL if either is NULL)."""
    return F.datediff(later, earlier).cast("int")


def utc_iso(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]Z`` in UTC; the fraction only when microseconds are non-zero."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    in_day = micros - day * F.lit(MICROS_PER_DAY)
    secs = F.floor(in_day / F.lit(1_000_000))
    frac = in_day - secs * F.lit(1_000_000)
    hh = F.lpad(F.floor(secs / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor((secs % 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("string"), 2, "0")
    d = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    frac_txt = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(d, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, frac_txt, F.lit("Z")))
