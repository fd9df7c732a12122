"""Asset bars, index bars and policy rates aligned into a star schema.

The fact table holds one row per ticker and 4-hour slot of a 30-day calendar ending on the run
date: the asset's price and volume, the stock index's price, the policy rate in force and the
change since the first price of the run. The date and market dimensions describe its slots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import calendar_parts, floor_hours, month_start, wall_clock, wall_clock_literal
from tidemark.operators.timeseries import calendar_spine, change_from_first, forward_fill, interpolate_linear
from tidemark.session import work_dir
from tidemark.sources.files import csv_snapshot, parquet_snapshot
from tidemark.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 5, 20)
DEFAULT_INDEX = "IDX500"
DEFAULT_RATE = "PR-NA"
GRID_DAYS = 30
STEP_HOURS = 4
FACT_COLUMNS = ["ticker_symbol", "date_id", "price", "volume", "index_price", "rate", "change_pct", "change_abs"]


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def grid_bounds(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """First and last slot of the 30-day, 4-hour calendar ending on ``as_of`` (186 slots)."""
    start = dt.datetime.combine(as_of - dt.timedelta(days=GRID_DAYS), dt.time(0))
    end = dt.datetime.combine(as_of, dt.time(24 - STEP_HOURS))
    return start, end


# ------------------------------------------------------------------ typed inputs


def normalize_bars(snapshots: DataFrame, *more: Column) -> DataFrame:
    """Type landed asset bars: wall-clock bar time, 4-hour slot, zero-filled volume, and ``more`` columns."""
    bar_ts = wall_clock("raw_date")
    return snapshots.select(
        "run_date",
        "ticker_symbol",
        "source_name",
        bar_ts.alias("bar_ts"),
        floor_hours(bar_ts, STEP_HOURS).alias("slot_ts"),
        F.when(~F.isnan("open_price"), F.col("open_price")).alias("open_price"),
        "close_price",
        F.coalesce(F.col("volume"), F.lit(0)).cast("bigint").alias("volume"),
        F.trim("ingestion_timestamp").try_cast("timestamp_ntz").alias("ingested_at"),
        *more,
    )


def latest_bars(typed: DataFrame, slot: str = "slot_ts") -> DataFrame:
    """One current bar per ticker and ``slot``: greatest run_date, then ingestion time, then values.

    One grouped aggregation: the winner is the maximum of an ordered struct (nulls lowest) and
    ``versions`` counts distinct (run_date, close_price) pairs, so a hot key is combined
    map-side and never sorted in one task.
    """
    slotted = typed.where(F.col(slot).isNotNull())
    order = ["run_date", "ingested_at", "close_price", "open_price", "volume"]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], "open_price", "close_price",
                          "volume", "run_date"))
    agg = slotted.groupBy("ticker_symbol", slot).agg(
        best.alias("_b"), F.count_distinct(F.struct("run_date", "close_price")).alias("versions")
    )
    return agg.select(
        "ticker_symbol", slot, F.col("_b.open_price").alias("open_price"), F.col("_b.close_price").alias("price"),
        F.col("_b.volume").alias("volume"), F.col("_b.run_date").alias("run_date"), "versions",
    )


def resample_index(index_bars: DataFrame) -> DataFrame:
    """Hourly index bars to 4-hour buckets: mean price, summed volume (0 when all null)."""
    bars = index_bars.distinct().withColumn("bar_ts", wall_clock("date")).where(F.col("bar_ts").isNotNull())
    return bars.groupBy("index_symbol", floor_hours("bar_ts", STEP_HOURS).alias("slot_ts")).agg(
        F.avg("index_price").alias("index_price"),
        F.coalesce(F.sum("index_volume"), F.lit(0)).cast("bigint").alias("index_volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def rate_snapshot(rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Per zone, the rates of the latest snapshot taken on or before ``as_of``."""
    eligible = rates.where(F.col("run_date") <= F.lit(as_of))
    chosen = eligible.groupBy("rate_code").agg(F.max("run_date").alias("snapshot_date"))
    picked = eligible.join(chosen, "rate_code").where(F.col("run_date") == F.col("snapshot_date"))
    return picked.select("rate_code", month_start("rate_month").alias("month_start"), "rate", "snapshot_date")


# ------------------------------------------------------------------ fact and dimensions


def market_grid(index_4h: DataFrame, rates: DataFrame, as_of: dt.date, index_symbol: str, rate_code: str) -> DataFrame:
    """The calendar with the filled index price and volume and the carried-forward rate.

    One series of 186 slots, shared by all tickers.
    """
    start, end = grid_bounds(as_of)
    one = index_4h.sparkSession.range(1).select(F.lit(1).alias("_grid"))
    grid = calendar_spine(one, start, end, STEP_HOURS, "date_id")
    idx = index_4h.where(F.col("index_symbol") == index_symbol).select(
        F.col("slot_ts").alias("date_id"), "index_price", F.col("index_volume").cast("double").alias("index_volume")
    )
    rate = rate_snapshot(rates, as_of).where(F.col("rate_code") == rate_code).select("month_start", "rate")
    staged = grid.join(idx, "date_id", "left").join(F.broadcast(rate), month_start("date_id") == F.col("month_start"), "left")
    staged = forward_fill(staged, ["_grid"], "pos", ["rate"])
    staged = interpolate_linear(staged, ["_grid"], "pos", ["index_price", "index_volume"])
    return staged.select("pos", "date_id", "index_price", "index_volume", "rate")


def fact_prices(
    bars: DataFrame,
    grid: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Align the current bars to the calendar, fill gaps and measure change from the first price."""
    start, end = grid_bounds(as_of)
    on_grid = bars.where(
        (F.col("run_date") <= F.lit(as_of)) & (F.col("slot_ts") >= wall_clock_literal(start)) & (F.col("slot_ts") <= wall_clock_literal(end))
    )
    tickers = on_grid.select("ticker_symbol").distinct()
    spine = calendar_spine(tickers, start, end, STEP_HOURS, "date_id")
    priced = spine.join(
        on_grid.select("ticker_symbol", F.col("slot_ts").alias("date_id"), "price", F.col("volume").cast("double").alias("volume")),
        ["ticker_symbol", "date_id"],
        "left",
    )
    filled = interpolate_linear(priced, ["ticker_symbol"], "pos", ["price", "volume"])
    with_market = filled.join(F.broadcast(grid.drop("pos")), "date_id", "left").where(F.col("price").isNotNull())
    return with_market.withColumns(change_from_first(with_market, ["ticker_symbol"], "date_id", "price")).select(*FACT_COLUMNS)


def dim_date(fact: DataFrame) -> DataFrame:
    """Calendar parts of every slot kept in the fact."""
    parts = calendar_parts("date_id")
    return fact.select("date_id").distinct().select("date_id", *[v.alias(k) for k, v in parts.items()])


def dim_market(fact: DataFrame, grid: DataFrame) -> DataFrame:
    """Filled index volume per kept slot, numbered 1.. in time order.

    The numbering window has no partition key; it runs over the distinct slots of one run,
    which are at most one calendar (186 rows).
    """
    kept = fact.select("date_id").distinct().join(grid.select("date_id", "index_volume"), "date_id", "left")
    return kept.select(
        F.row_number().over(Window.orderBy("date_id")).cast("int").alias("market_id"), "date_id", "index_volume"
    )


def check_fact(fact: DataFrame) -> DataFrame:
    """Fail when a fact column is missing or no row survived."""
    missing = [c for c in FACT_COLUMNS if c not in fact.columns]
    if missing:
        raise ValueError(f"fact lacks columns {missing}")
    if fact.limit(1).count() == 0:
        raise ValueError("no fact row survived the alignment")
    return fact


class FactBuild:
    """Inputs and outputs of one fact build for a run date."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF,
                 index_symbol: str = DEFAULT_INDEX, rate_code: str = DEFAULT_RATE):
        self.as_of = _as_date(as_of)
        snapshots = read_table(spark, root, "bar_snapshots").where(F.col("run_date") <= F.lit(self.as_of))
        self.bars = latest_bars(normalize_bars(snapshots))
        index_4h = resample_index(read_table(spark, root, "index_bars"))
        rates = read_table(spark, root, "policy_rates")
        self.grid = market_grid(index_4h, rates, self.as_of, index_symbol, rate_code)
        self.fact = fact_prices(self.bars, self.grid, self.as_of)

    def write(self, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Write the fact and its date and market dimensions under the run date, replacing that run,
        and return them as stored. Fails when no row survived."""
        spark = self.fact.sparkSession

        def stored(df: DataFrame, name: str) -> DataFrame:
            return spark.read.parquet(parquet_snapshot(df, f"{root.rstrip('/')}/{name}", self.as_of))

        fact = check_fact(stored(self.fact, "fact"))
        return fact, stored(dim_date(fact), "dim_date"), stored(dim_market(fact, self.grid), "dim_market")

    def dim_date(self) -> DataFrame:
        return dim_date(self.fact)

    def dim_market(self) -> DataFrame:
        return dim_market(self.fact, self.grid)


# ------------------------------------------------------------------ jobs over the raw tables


def normalize_asset_bars(spark: SparkSession, root: str) -> DataFrame:
    """Typed asset bars, one row per landed snapshot row; also written as headed CSV per run date."""
    typed = normalize_bars(read_table(spark, root, "bar_snapshots"))
    csv_snapshot(typed, f"{work_dir(spark, 'asset-bars')}/typed")
    return typed


def latest_asset_bars(spark: SparkSession, root: str) -> DataFrame:
    """One current bar per ticker and 4-hour slot over all snapshots."""
    return latest_bars(normalize_bars(read_table(spark, root, "bar_snapshots")))


def resample_index_4h(spark: SparkSession, root: str) -> DataFrame:
    """Hourly index bars resampled to 4-hour buckets per index."""
    return resample_index(read_table(spark, root, "index_bars"))


def select_rate_snapshot(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The policy-rate snapshot in force on ``as_of``, as month-start rates per zone."""
    return rate_snapshot(read_table(spark, root, "policy_rates"), _as_date(as_of))


def build_fact_prices(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The aligned, gap-filled fact for one run date, written with its dimensions under that date."""
    return FactBuild(spark, root, as_of).write(work_dir(spark, "fact"))[0]


def build_dim_date(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The date dimension of one fact build."""
    return FactBuild(spark, root, as_of).dim_date()


def build_dim_market(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The market dimension of one fact build."""
    return FactBuild(spark, root, as_of).dim_market()


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: slots whose close was revised between snapshots, and the largest revision.

    A slot is revised when its snapshots carry more than one distinct non-null close; the
    revision is the spread between its highest and lowest close.
    """
    typed = normalize_bars(read_table(spark, root, "bar_snapshots")).where(F.col("slot_ts").isNotNull())
    per_slot = typed.groupBy("ticker_symbol", "slot_ts").agg(
        F.count_distinct("close_price").alias("_closes"),
        (F.max("close_price") - F.min("close_price")).alias("_spread"),
        F.count_distinct("run_date").alias("_snapshots"),
    )
    return per_slot.groupBy("ticker_symbol").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(F.col("_snapshots") > 1).alias("slots_in_several_snapshots"),
        F.count_if(F.col("_closes") > 1).alias("revised_slots"),
        F.max(F.when(F.col("_closes") > 1, F.col("_spread"))).alias("max_revision"),
    )
