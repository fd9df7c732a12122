"""When the tick stream was down, and what of those times still came in later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_wall_clock
from tidemark.operators.asof import as_of_join
from tidemark.plans.ticks import decode_ticks, distinct_records
from tidemark.session import materialize
from tidemark.sources.tables import read_table

SILENT_SECONDS = 240
PARTITION = ["topic", "msg_partition"]


def find_silences(records: DataFrame, seconds: int = SILENT_SECONDS) -> DataFrame:
    """The times between successive records of a topic partition that are over ``seconds`` apart.

    Two records in the same span of ``seconds`` are never that far apart, so the first and last record
    of every span are enough: what is sorted grows with the time covered, not with the traffic.
    """
    spans = records.groupBy(*PARTITION, F.floor(F.unix_micros("msg_time") / (seconds * 1_000_000)).alias("span")).agg(
        F.min("msg_time").alias("first"), F.max("msg_time").alias("silent_from")
    )
    silent_to = F.lead("first").over(Window.partitionBy(*PARTITION).orderBy("span"))
    length = (F.unix_micros("silent_to") - F.unix_micros("silent_from")) / 1_000_000
    found = spans.withColumn("silent_to", silent_to).withColumn("silent_seconds", length)
    return found.where(F.col("silent_seconds") > seconds).select(*PARTITION, "silent_from", "silent_to", "silent_seconds")


def late_ticks(records: DataFrame, seconds: int = SILENT_SECONDS) -> DataFrame:
    """Distinct valid ticks that arrived over ``seconds`` after their own time."""
    arrived = utc_wall_clock("msg_time")
    late = decode_ticks(records).where(F.col("valid") & (arrived > F.timestamp_add("SECOND", F.lit(seconds), F.col("tick_ts"))))
    return distinct_records(late.select(*PARTITION, "msg_offset", "tick_ts"))


def count_recovered(silences: DataFrame, late: DataFrame) -> DataFrame:
    """``silences`` with the number of late ticks whose own time lies inside each.

    Silences of a partition never overlap, so a tick can only lie in the last one that began before it.
    """
    begun = silences.select(
        *PARTITION, utc_wall_clock("silent_from").alias("begun"), F.struct("silent_from", "silent_to").alias("silence")
    )
    placed = as_of_join(late, F.col("tick_ts"), begun, "begun", "silence", "silence", keys=PARTITION)
    inside = (F.col("tick_ts") > utc_wall_clock("silence.silent_from")) & (F.col("tick_ts") < utc_wall_clock("silence.silent_to"))
    counts = placed.where(inside).groupBy(*PARTITION, F.col("silence.silent_from").alias("silent_from")).agg(F.count("*").alias("recovered"))
    return silences.join(counts, [*PARTITION, "silent_from"], "left").select(
        *silences.columns, F.coalesce("recovered", F.lit(0)).alias("recovered_ticks")
    )


def tick_stream_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every silence of over four minutes, with the ticks of that time that arrived later."""
    records = read_table(spark, root, "tick_messages")
    return count_recovered(materialize(find_silences(records), "silences"), late_ticks(records))
