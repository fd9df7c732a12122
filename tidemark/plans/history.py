"""History backfill: the daily history table and the minute history table.

Daily vendor bars become the daily history. For the minute history, the year of daily bars
before each symbol's first real minute bar is expanded into 1,440 synthetic minutes per day
and unioned with the real minute bars of the tracking fund, rescaled to spot prices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import date_key, day_start
from tidemark.session import work_dir
from tidemark.sources.files import record_run
from tidemark.sources.tables import path_exists, read_table

TODAY = dt.date(2025, 7, 1)
BACKFILL_DAYS = 365
MINUTES_PER_DAY = 1440
PROXY_FACTOR = 10.0
BATCH_ROWS = 50_000
NIGHTLY_RUNS = [dt.date(2025, 5, 30), dt.date(2025, 6, 13), dt.date(2025, 6, 30)]
MINUTE_COLUMNS = ["symbol", "datetime", "open_price", "high_price", "low_price", "close_price", "volume"]


def daily_history(daily: DataFrame) -> DataFrame:
    """Daily bars as history rows: midnight time, yyyymmdd key, hour 0, price = close."""
    return daily.select(
        "symbol",
        date_key("bar_date").alias("date_id"),
        F.col("bar_date").cast("date").alias("date"),
        F.lit(0).alias("hour"),
        F.col("close").alias("price"),
        F.col("open").alias("open_price"),
        F.col("close").alias("close_price"),
        F.round("volume").cast("bigint").alias("volume"),
        day_start("bar_date").alias("datetime"),
    )


def select_backfill_range(daily: DataFrame, minutes: DataFrame, today: dt.date = TODAY,
                          days: int = BACKFILL_DAYS) -> DataFrame:
    """Daily bars in the ``days`` before each symbol's first minute bar (or before ``today``)."""
    first = minutes.groupBy("symbol").agg(F.min("bar_time").cast("date").alias("_first_minute_day"))
    end = F.date_sub(F.coalesce(F.col("_first_minute_day"), F.lit(today)), 1)
    day = F.col("bar_date").cast("date")
    return (
        daily.join(first, "symbol", "left")
        .where((day >= F.date_sub(end, days)) & (day <= end))
        .select(*daily.columns)
    )


def upsample(daily: DataFrame) -> DataFrame:
    """Each daily bar as 1,440 minute rows with the day's prices and an even share of volume."""
    minute = F.explode(F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1))).alias("_minute")
    expanded = daily.select("*", minute)
    return expanded.select(
        "symbol",
        F.timestamp_add("MINUTE", F.col("_minute"), day_start("bar_date")).alias("datetime"),
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("close").alias("close_price"),
        (F.col("volume") / MINUTES_PER_DAY).alias("volume"),
    )


def rescale_proxy(minutes: DataFrame, factor: float = PROXY_FACTOR) -> DataFrame:
    """Fund minute bars as spot prices: OHLC times ``factor``, volume unchanged."""
    return minutes.select(
        "symbol",
        F.col("bar_time").alias("datetime"),
        (F.col("open") * factor).alias("open_price"),
        (F.col("high") * factor).alias("high_price"),
        (F.col("low") * factor).alias("low_price"),
        (F.col("close") * factor).alias("close_price"),
        F.col("volume").cast("double").alias("volume"),
    )


def minute_history(daily: DataFrame, minutes: DataFrame) -> DataFrame:
    """Synthetic minutes of the backfill year plus the rescaled real minutes, repeats kept."""
    both = upsample(select_backfill_range(daily, minutes)).unionByName(rescale_proxy(minutes))
    return both.withColumns({"date": F.col("datetime").cast("date"), "hour": F.hour("datetime")})


def duplicate_counts(df: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """Rows, distinct timestamps and rows repeating an earlier timestamp, per series.

    Two grouped aggregations (per timestamp, then per series) instead of a distinct count, so
    a large series is combined map-side.
    """
    per_ts = df.groupBy(*keys, ts).agg(F.count(F.lit(1)).alias("_rows"))
    return per_ts.groupBy(*keys).agg(
        F.sum("_rows").cast("bigint").alias("bars"), F.count(F.lit(1)).alias("distinct_minutes")
    ).withColumn("duplicates", F.col("bars") - F.col("distinct_minutes"))


def append_table(df: DataFrame, path: str, batch_rows: int = BATCH_ROWS) -> None:
    """Append to a Parquet table, creating it when absent, in files of at most ``batch_rows``."""
    df.write.mode("append").option("maxRecordsPerFile", batch_rows).parquet(path)


def load_new_days(daily: DataFrame, path: str, run_day: dt.date) -> None:
    """Append the days up to ``run_day`` that the stored daily history lacks.

    Per symbol, these are all days after the last one that earlier runs stored. The rows of a run have
    a partition of their own (``loaded_on``), so a run that broke off or is repeated replaces its own
    rows and nothing else.
    """
    day = F.col("bar_date").cast("date")
    new = daily.where(day <= F.lit(run_day))
    if path_exists(daily.sparkSession, path):
        stored = daily.sparkSession.read.parquet(path).where(F.col("loaded_on") < F.lit(run_day))
        last = stored.groupBy("symbol").agg(F.max("date").alias("_last"))
        new = new.join(last, "symbol", "left").where(F.col("_last").isNull() | (day > F.col("_last")))
    (
        daily_history(new).withColumn("loaded_on", F.lit(run_day)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("loaded_on").parquet(path)
    )


# ------------------------------------------------------------------ jobs over the raw tables


def backfill_daily_history(spark: SparkSession, root: str) -> DataFrame:
    """Append the vendor's daily bars to the stored daily history; returns the appended rows."""
    return record_run(daily_history(read_table(spark, root, "daily_bars")), "daily_history")


def nightly_history_load(spark: SparkSession, root: str, run_days: list[dt.date] | None = None) -> DataFrame:
    """The stored daily history after three nightly loads, each adding only the days it lacked."""
    path = f"{work_dir(spark, 'nightly-history')}/daily"
    for run_day in run_days or NIGHTLY_RUNS:
        load_new_days(read_table(spark, root, "daily_bars"), path, run_day)
    return spark.read.parquet(path)


def backfill_range(spark: SparkSession, root: str, today: dt.date = TODAY) -> DataFrame:
    """The daily bars to expand into minutes for each symbol."""
    return select_backfill_range(read_table(spark, root, "daily_bars"),
                                 read_table(spark, root, "minute_bars", ["symbol", "bar_time"]), today)


def upsample_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The backfill year's daily bars expanded into minutes."""
    return upsample(backfill_range(spark, root))


def backfill_minute_history(spark: SparkSession, root: str) -> DataFrame:
    """Append synthetic and real minutes to the stored minute history; returns the appended rows.

    How many of them repeat a timestamp of their symbol is appended to ``minute_history_repeats``.
    """
    minutes = minute_history(read_table(spark, root, "daily_bars"), read_table(spark, root, "minute_bars"))
    stored = record_run(minutes, "minute_history")
    record_run(duplicate_counts(stored, ["symbol"], "datetime"), "minute_history_repeats")
    return stored


def backfill_job(spark: SparkSession, root: str, history_root: str) -> DataFrame:
    """Append the daily and minute history tables under ``history_root`` and return the
    duplicate count per minute timestamp of the minute history."""
    history_root = history_root.rstrip("/")
    daily, minutes = read_table(spark, root, "daily_bars"), read_table(spark, root, "minute_bars")
    append_table(daily_history(daily), f"{history_root}/daily")
    append_table(minute_history(daily, minutes), f"{history_root}/minute")
    stored = spark.read.parquet(f"{history_root}/minute")
    return duplicate_counts(stored, ["symbol"], "datetime")


def minute_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars repeating an earlier bar's timestamp, per symbol."""
    return duplicate_counts(read_table(spark, root, "minute_bars", ["symbol", "bar_time"]), ["symbol"], "bar_time")


def time_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Years covered (newest first), first and last bar, and bar count per symbol."""
    daily = read_table(spark, root, "daily_bars", ["symbol", "bar_date"])
    return daily.groupBy("symbol").agg(
        F.sort_array(F.collect_set(F.year("bar_date")), asc=False).alias("years"),
        F.min("bar_date").alias("first_bar"),
        F.max("bar_date").alias("last_bar"),
        F.count(F.lit(1)).alias("bars"),
    )
