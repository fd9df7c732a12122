"""How prices moved after the news, and when policy rates moved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import month_shift
from tidemark.operators.asof import as_of_join
from tidemark.plans.history import daily_history
from tidemark.plans.market import DEFAULT_AS_OF, rate_snapshot
from tidemark.plans.news import STORE_KEY, news_impact_job
from tidemark.plans.ticks import valid_ticks
from tidemark.plans.trend import monthly_means
from tidemark.session import materialize
from tidemark.sources.tables import read_table

SYMBOL = "AUX-SPOT"


def change_pct(new: Column, old: Column) -> Column:
    """Change in percent; null when a side is null or the old value is 0."""
    return F.try_divide(new - old, old) * 100


def price_reaction(articles: DataFrame, ticks: DataFrame) -> DataFrame:
    """Articles with the price at publication, 4 and 24 hours later, and the changes between."""
    at = F.col("published_at")
    out = as_of_join(articles, at, ticks, "tick_ts", "price", "price_at", ties=["msg_offset"])
    for hours in (4, 24):
        moment = F.timestamp_add("HOUR", F.lit(hours), at)
        out = as_of_join(out, moment, ticks, "tick_ts", "price", f"price_{hours}h", ties=["msg_offset"], later=True)
        out = out.withColumn(f"change_{hours}h_pct", change_pct(F.col(f"price_{hours}h"), F.col("price_at")))
    return out


def rate_moves(monthly: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly price changes per symbol, rate and whether the rate rose, fell or held that month.

    A month is compared with the calendar month before it; one that lacks a price or rate in either
    month doesn't count.
    """

    def with_previous(df: DataFrame, keys: list[str], month: str, value: str) -> DataFrame:
        before = df.select(*keys, month_shift(month, 1).alias("month"), F.col(value).alias("previous"))
        return df.select(*keys, F.col(month).cast("date").alias("month"), value).join(before, [*keys, "month"])

    prices = with_previous(monthly, ["symbol"], "year_month", "close_price")
    prices = prices.select("symbol", "month", change_pct(F.col("close_price"), F.col("previous")).alias("change")).where("change IS NOT NULL")
    steps = with_previous(rates, ["rate_code"], "month_start", "rate").where("rate IS NOT NULL AND previous IS NOT NULL")
    move = F.when(F.col("rate") > F.col("previous"), "rise").when(F.col("rate") < F.col("previous"), "cut").otherwise("hold")
    moved = prices.join(steps.select("rate_code", "month", move.alias("rate_move")), "month")
    return moved.groupBy("symbol", "rate_code", "rate_move").agg(
        F.count("*").alias("months"), F.avg("change").alias("mean_change_pct"), F.avg((F.col("change") > 0).cast("double")).alias("up_share")
    )


# ------------------------------------------------------------------ jobs over the raw tables


def news_price_reaction(spark: SparkSession, root: str, symbol: str = SYMBOL) -> DataFrame:
    """How the spot price moved after each stored article."""
    articles = news_impact_job(spark, root).select(*STORE_KEY, "source", "impact")
    ticks = materialize(valid_ticks(spark, root).where(F.col("symbol") == symbol).select("tick_ts", "msg_offset", "price"), "spot-ticks")
    return price_reaction(articles, ticks).select(
        *STORE_KEY, "source", "impact", "price_at", "price_4h", "price_24h", "change_4h_pct", "change_24h_pct"
    )


def price_by_rate_move(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How each symbol's monthly price moved when a policy rate rose, fell or held."""
    monthly = monthly_means(daily_history(read_table(spark, root, "daily_bars")))
    return rate_moves(monthly, rate_snapshot(read_table(spark, root, "policy_rates"), as_of))
