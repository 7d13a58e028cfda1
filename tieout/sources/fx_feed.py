"""Reference exchange rates: the central-bank feed, its checks and the all-or-nothing load.

The feed is a saved SDMX CSV (UTF-8, possibly with a byte-order mark) with the
columns KEY, FREQ, CURRENCY, CURRENCY_DENOM, EXR_TYPE, EXR_SUFFIX, TIME_PERIOD,
OBS_VALUE. Only daily (D) spot (SP00) average (A) rates against EUR are
accepted; a line with any other series attribute fails the read.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions import date_lit, invert_rate, utc_ts_lit
from tieout.sources.store import latest_version, publish, read_version

FEED_COLUMNS = ["KEY", "FREQ", "CURRENCY", "CURRENCY_DENOM", "EXR_TYPE", "EXR_SUFFIX", "TIME_PERIOD", "OBS_VALUE"]
# Series attributes a feed line must carry.
REQUIRED_SERIES = {"FREQ": "D", "CURRENCY_DENOM": "EUR", "EXR_TYPE": "SP00", "EXR_SUFFIX": "A"}
# Currencies with reference rates (foreign units per EUR).
SUPPORTED_CURRENCIES = ("USD", "GBP", "PLN", "SEK")
BOM = "\ufeff"


def read_fx_feed(spark: SparkSession, path: str) -> DataFrame:
    """(rate_date, currency, units_per_eur) per feed line; empty OBS_VALUE is NULL."""
    raw = spark.read.option("header", True).option("encoding", "UTF-8").option("mode", "FAILFAST").csv(path)
    renamed = raw.toDF(*[c.lstrip(BOM) for c in raw.columns])
    if renamed.columns != FEED_COLUMNS:
        raise ValueError(f"feed columns {renamed.columns} are not {FEED_COLUMNS}")
    bad = F.lit(False)
    for c, v in REQUIRED_SERIES.items():
        bad = bad | ~F.col(c).eqNullSafe(F.lit(v))
    guard = F.when(bad, F.raise_error(F.concat(
        F.lit("feed line is not a daily EUR spot rate: "), F.coalesce(F.col("KEY"), F.lit("")))))
    period = F.col("TIME_PERIOD")
    rate_date = F.when(period.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(period, "yyyy-MM-dd"))
    value = F.col("OBS_VALUE")
    units = F.when(value.rlike(r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"), value.try_cast("decimal(18,8)"))
    bad_value = (period.isNull() | rate_date.isNull()) | (value.isNotNull() & units.isNull())
    value_guard = F.when(bad_value, F.raise_error(F.concat(
        F.lit("unparsable feed line: "), F.coalesce(F.col("KEY"), F.lit("")), F.lit(" "),
        F.coalesce(period, F.lit("")), F.lit(" "), F.coalesce(value, F.lit(""))))).cast("boolean")
    return renamed.filter(F.coalesce(guard.cast("boolean"), value_guard, F.lit(True))).select(
        rate_date.alias("rate_date"), F.col("CURRENCY").alias("currency"), units.alias("units_per_eur"))


def check_fx_observations(fx: DataFrame) -> DataFrame:
    """Observations that would block a rate load, one row per observation and reason:
    REPEATED_KEY (every copy of a repeated date and currency), UNSUPPORTED_CURRENCY,
    NON_POSITIVE_RATE (NULL, zero or negative). An empty input gives one EMPTY row."""
    obs = fx.select("rate_date", "currency", F.col("units_per_eur").cast("decimal(18,8)").alias("units_per_eur"))
    counted = obs.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("rate_date", "currency")))
    copies = F.col("_copies")
    reasons = F.array(
        F.when(copies > 1, F.lit("REPEATED_KEY")),
        F.when(~F.coalesce(F.col("currency").isin(*SUPPORTED_CURRENCIES), F.lit(False)), F.lit("UNSUPPORTED_CURRENCY")),
        F.when(~F.coalesce(F.col("units_per_eur") > 0, F.lit(False)), F.lit("NON_POSITIVE_RATE")),
    )
    failures = counted.select("rate_date", "currency", "units_per_eur",
                              F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    # One extra row when the input is empty: an aggregate over no rows still yields a row.
    empty = obs.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 0).select(
        F.lit(None).cast("date").alias("rate_date"), F.lit(None).cast("string").alias("currency"),
        F.lit(None).cast("decimal(18,8)").alias("units_per_eur"), F.lit("EMPTY").alias("reason"))
    return failures.unionByName(empty)


def fx_window(fx: DataFrame, start: date, end: date, lookback_days: int = 7) -> DataFrame:
    """Rates dated in [start - lookback, end], inverted to EUR per unit (half-up, 8 places)."""
    lo = F.date_sub(date_lit(start), lookback_days)
    return fx.filter(F.col("rate_date").between(lo, date_lit(end))).select(
        "rate_date", "currency", F.col("units_per_eur").cast("decimal(18,8)").alias("units_per_eur"),
        invert_rate("units_per_eur").alias("eur_per_unit"))


def feed_batch_id(spark: SparkSession, feed_path: str) -> str:
    """``FX-`` plus the first 16 hex digits of the feed file's SHA-256."""
    row = spark.read.format("binaryFile").load(feed_path).select(F.sha2("content", 256).alias("h")).orderBy("h").first()
    if row is None:
        raise FileNotFoundError(feed_path)
    return "FX-" + row["h"][:16]


def replace_rates(rates: DataFrame, store_root: str) -> tuple[str | None, DataFrame]:
    """Replace the rate table below ``store_root`` whole, but only if every observation passes.

    ``rates`` has ``rate_date, currency, units_per_eur`` and lineage. Returns the new version's folder, or None
    if the load was refused and the last version stays current, and the failures.
    """
    failures = check_fx_observations(rates)
    if not failures.isEmpty():
        return None, failures
    table = rates.select("rate_date", "currency", "units_per_eur", invert_rate("units_per_eur").alias("eur_per_unit"), "_loaded_at", "_batch_id")
    return publish(rates.sparkSession, store_root, {"fx_rates": table}), failures


def current_rates(spark: SparkSession, store_root: str) -> DataFrame | None:
    """The rate table as last replaced; None before the first successful load."""
    version = latest_version(spark, store_root)
    return read_version(spark, version, "fx_rates") if version else None


def load_fx_reference_rates(spark: SparkSession, feed_path: str, target_root: str,
                            loaded_at: datetime | None = None) -> tuple[str | None, DataFrame]:
    """Load a saved feed file: :func:`replace_rates` with one batch id, from the file's hash, and one load time."""
    loaded_at = loaded_at or datetime.now(timezone.utc)
    return replace_rates(read_fx_feed(spark, feed_path).select(
        "*", utc_ts_lit(loaded_at.astimezone(timezone.utc)).alias("_loaded_at"), F.lit(feed_batch_id(spark, feed_path)).alias("_batch_id")), target_root)
