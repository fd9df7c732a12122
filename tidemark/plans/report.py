"""The technical report over the fact, and the batch job that loads the star tables.

The report's moving averages are taken over the whole fact before the period filter; candles,
KPIs, correlations and statistics use the filtered period only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import wall_clock_literal
from tidemark.plans.market import FactBuild, normalize_bars
from tidemark.operators.stats import correlation_matrix as pairwise_correlations
from tidemark.operators.timeseries import candles
from tidemark.session import materialize, work_dir
from tidemark.sources.files import csv_snapshot, file_profile
from tidemark.sources.store import StarStore
from tidemark.sources.tables import read_table, table_path

PERIOD_YEAR = 2025
PERIOD_START = dt.datetime(2025, 5, 1)
PERIOD_END = dt.datetime(2025, 5, 20)
STAT_COLUMNS = ["price", "volume", "index_price", "rate", "change_pct", "change_abs"]
RUN_DATES = [dt.date(2025, 5, 20), dt.date(2025, 6, 10)]


def period_filter(df: DataFrame, year: int = PERIOD_YEAR, start: dt.datetime = PERIOD_START,
                  end: dt.datetime = PERIOD_END, whole_end_day: bool = False) -> DataFrame:
    """Rows of ``year`` with ``start <= date_id <= end``. By default the end day keeps only its
    midnight slot; ``whole_end_day`` keeps all of its slots."""
    upper = F.col("date_id") < wall_clock_literal(end + dt.timedelta(days=1)) if whole_end_day else F.col("date_id") <= wall_clock_literal(end)
    return df.where((F.year("date_id") == year) & (F.col("date_id") >= wall_clock_literal(start)) & upper)


def with_moving_averages(fact: DataFrame) -> DataFrame:
    """Trailing 7-row and 30-row mean prices per ticker (null unless all rows have a price).

    The fact holds at most one 186-slot calendar per ticker, so a per-ticker window is bounded.
    """
    w = Window.partitionBy("ticker_symbol").orderBy("date_id")
    out = fact
    for n in (7, 30):
        frame = w.rowsBetween(1 - n, 0)
        out = out.withColumn(f"ma_{n}", F.when(F.count("price").over(frame) == n, F.avg("price").over(frame)))
    return out


def kpis(period: DataFrame) -> DataFrame:
    """Last price, change, index and rate per ticker, and the change over the period."""
    last = F.max_by(F.struct("date_id", "price", "change_pct", "index_price", "rate"), "date_id")
    first = F.min_by(F.struct("price"), "date_id")
    agg = period.groupBy("ticker_symbol").agg(last.alias("l"), first.alias("f"))
    change = F.try_divide(F.col("l.price") - F.col("f.price"), F.col("f.price")) * 100
    return agg.select(
        "ticker_symbol",
        F.col("l.date_id").alias("last_date"),
        F.col("l.price").alias("last_price"),
        F.col("l.change_pct").alias("last_change_pct"),
        F.col("l.index_price").alias("last_index_price"),
        F.col("l.rate").alias("last_rate"),
        change.alias("period_change_pct"),
    )


def column_stats(period: DataFrame, cols: list[str] = STAT_COLUMNS) -> DataFrame:
    """Count, moments and exact quartiles of each numeric fact column per ticker, in long form.

    One aggregation does: a ticker has one calendar of rows at most.
    """
    long = period.unpivot("ticker_symbol", cols, "column_name", "value")
    stats = long.groupBy("ticker_symbol", "column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.percentile("value", [0.25, 0.5, 0.75]).alias("q"), F.max("value").alias("max"),
    )
    quartiles = [F.col("q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])]
    return stats.select("ticker_symbol", "column_name", "n", "mean", "std", "min", *quartiles, "max")


# ------------------------------------------------------------------ jobs over the raw tables


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 7- and 30-row price means per ticker, kept for the report period."""
    fact = FactBuild(spark, root).fact
    return period_filter(with_moving_averages(fact)).select("ticker_symbol", "date_id", "price", "ma_7", "ma_30")


def synthetic_candles(spark: SparkSession, root: str) -> DataFrame:
    """Candles from the period's prices: previous price as open, 5-row high and low."""
    period = period_filter(FactBuild(spark, root).fact)
    return candles(period, ["ticker_symbol"], "date_id", "price").select(
        "ticker_symbol", "date_id", "open", "high", "low", "close"
    )


def kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: latest values in the report period and the change over it."""
    return kpis(period_filter(FactBuild(spark, root).fact))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of price, index price and rate per ticker."""
    period = period_filter(FactBuild(spark, root).fact)
    return pairwise_correlations(period, ["ticker_symbol"], ["price", "index_price", "rate"])


def describe_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max per fact column and ticker."""
    return column_stats(period_filter(FactBuild(spark, root).fact))


def load_runs(spark: SparkSession, root: str, store_root: str, run_dates: list[dt.date]) -> StarStore:
    """Build the fact and dimensions for each run date in turn and upsert them."""
    store = StarStore(spark, store_root)
    for run_date in run_dates:
        store.upsert(*FactBuild(spark, root, run_date).write(work_dir(spark, "fact")))
    return store


def upsert_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after merging the 2025-05-20 and 2025-06-10 runs by key."""
    store = load_runs(spark, root, work_dir(spark, "star"), RUN_DATES)
    return store.table("fact")


def star_join(store: StarStore) -> DataFrame:
    fact, dates = store.table("fact"), store.table("dim_date")
    return fact.join(dates, "date_id", "inner").select(
        "ticker_symbol", "date_id", "price", "index_price", "rate", "change_pct", "year", "quarter"
    )


def star_report_join(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact joined to the date dimension: the report's base rows."""
    return star_join(load_runs(spark, root, work_dir(spark, "star"), RUN_DATES))


def land_feeds(spark: SparkSession, root: str, landing: str, as_of: dt.date) -> None:
    """Land the raw feeds of a run as headed CSV per run date: the day's asset bars, and of the index
    bars and policy rates the latest snapshot taken by then."""
    csv_snapshot(normalize_bars(read_table(spark, root, "bar_snapshots").where(F.col("run_date") == F.lit(as_of))), f"{landing}/asset_bars")
    for feed in ("index_bars", "policy_rates"):
        taken = read_table(spark, root, feed).where(F.col("run_date") <= F.lit(as_of))
        latest = taken.agg(F.max("run_date")).first()[0]
        csv_snapshot(taken.where(F.col("run_date") == F.lit(latest)), f"{landing}/{feed}")


def etl_run(spark: SparkSession, root: str, lake_root: str, as_of: dt.date) -> StarStore:
    """The whole batch job for one run date: land the raw feeds, write the fact and dimensions under
    the run date, and upsert them into the star store."""
    lake_root = lake_root.rstrip("/")
    land_feeds(spark, root, f"{lake_root}/raw", as_of)
    store = StarStore(spark, f"{lake_root}/star")
    store.upsert(*FactBuild(spark, root, as_of).write(f"{lake_root}/processed"))
    return store


def asset_star_etl(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch job for both run dates and return the stored fact."""
    lake = work_dir(spark, "etl")
    store = None
    for run_date in RUN_DATES:
        store = etl_run(spark, root, lake, run_date)
    return store.table("fact")


def technical_report(spark: SparkSession, root: str) -> DataFrame:
    """All report figures in one long table: section, ticker, slot or pair, metric and value."""
    store = load_runs(spark, root, work_dir(spark, "report"), [RUN_DATES[0]])
    base = star_join(store).join(store.table("fact").select("ticker_symbol", "date_id", "volume", "change_abs"),
                                 ["ticker_symbol", "date_id"])
    averaged = period_filter(with_moving_averages(base))
    period = materialize(period_filter(base), "report-period")
    parts = [
        averaged.select(F.lit("moving_average").alias("section"), "ticker_symbol", F.col("date_id").cast("string").alias("item"),
                        F.lit("ma_7").alias("metric"), F.col("ma_7").alias("value")),
        averaged.select(F.lit("moving_average"), "ticker_symbol", F.col("date_id").cast("string"), F.lit("ma_30"), "ma_30"),
    ]
    cndl = candles(period, ["ticker_symbol"], "date_id", "price")
    for m in ("open", "high", "low", "close"):
        parts.append(cndl.select(F.lit("candle"), "ticker_symbol", F.col("date_id").cast("string"), F.lit(m), F.col(m)))
    k = kpis(period)
    for m in ("last_price", "last_change_pct", "last_index_price", "last_rate", "period_change_pct"):
        parts.append(k.select(F.lit("kpi"), "ticker_symbol", F.col("last_date").cast("string"), F.lit(m), F.col(m)))
    corr = pairwise_correlations(period, ["ticker_symbol"], ["price", "index_price", "rate"])
    parts.append(corr.select(F.lit("correlation"), "ticker_symbol", F.concat_ws("~", "col_a", "col_b"), F.lit("corr"), "corr"))
    stats = column_stats(period)
    for m in ("n", "mean", "std", "min", "q25", "q50", "q75", "max"):
        parts.append(stats.select(F.lit("statistics"), "ticker_symbol", "column_name", F.lit(m), F.col(m).cast("double")))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def profile_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Size, rows and columns of every landed file: the raw Parquet table and the CSV snapshots
    the batch job lands from it."""
    lake = work_dir(spark, "profile")
    typed = normalize_bars(read_table(spark, root, "bar_snapshots"))
    csv_snapshot(typed, f"{lake}/raw/asset_bars")
    csv_files = file_profile(spark, f"{lake}/raw/asset_bars", "csv")
    parquet_files = file_profile(spark, table_path(root, "bar_snapshots"), "parquet")
    return parquet_files.unionByName(csv_files)
