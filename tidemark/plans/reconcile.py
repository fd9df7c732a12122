"""Compare the vendor's four-hour bars with the platform's own ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc_wall_clock, zoned_instant
from tidemark.plans.market import STEP_HOURS, latest_bars, normalize_bars
from tidemark.plans.reaction import change_pct
from tidemark.plans.ticks import valid_ticks
from tidemark.sources.tables import read_table

BAR = ["ticker_symbol", "bar_start"]


def tick_summaries(bars: DataFrame, ticks: DataFrame, hours: int = STEP_HOURS) -> DataFrame:
    """Number, last, lowest and highest price of the ticks in each bar that has any.

    Bars may start at any time and overlap. Ticks are first summed up by symbol and time, then meet
    the bars in blocks as long as a bar, of which every bar touches two at most.
    """
    seconds = hours * 3600
    times = ticks.groupBy(F.col("symbol").alias("ticker_symbol"), "tick_ts").agg(
        F.count("*").alias("n"), F.min("price").alias("low"), F.max("price").alias("high"),
        F.max_by("price", F.struct("msg_offset", "msg_partition", "topic")).alias("last"),
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    times = times.withColumn("block", F.floor(F.timestamp_diff("SECOND", epoch, F.col("tick_ts")) / seconds))
    first = F.floor(F.unix_seconds("bar_start") / seconds)
    begin = utc_wall_clock("bar_start")
    spans = bars.select(*BAR, begin.alias("begin"), F.explode(F.array(first, first + 1)).alias("block"))
    inside = (F.col("tick_ts") >= F.col("begin")) & (F.col("tick_ts") < F.timestamp_add("HOUR", F.lit(hours), F.col("begin")))
    return spans.join(times, ["ticker_symbol", "block"]).where(inside).groupBy(*BAR).agg(
        F.sum("n").alias("ticks"), F.max_by("last", "tick_ts").alias("tick_close"),
        F.min("low").alias("tick_low"), F.max("high").alias("tick_high"),
    )


def reconcile_vendor_bars(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each vendor bar beside the ticks of the same four hours.

    Bars whose time has no UTC offset name no instant and are left out.
    """
    typed = normalize_bars(read_table(spark, root, "bar_snapshots"), zoned_instant("raw_date").alias("bar_start"))
    bars = latest_bars(typed, "bar_start").select(*BAR, F.col("price").alias("vendor_close"))
    found = bars.join(tick_summaries(bars, valid_ticks(spark, root)), BAR, "left")
    return found.select(
        *BAR, "vendor_close", F.coalesce("ticks", F.lit(0)).alias("ticks"), "tick_close", "tick_low", "tick_high",
        change_pct(F.col("vendor_close"), F.col("tick_close")).alias("diff_pct"),
    )
