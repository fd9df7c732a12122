"""First forecasters from minute history, against plain least squares."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F
from tidemark.functions.time import zoned_instant
from tidemark.plans import outages

START = dt.datetime(2025, 5, 30)


def test_silences_lie_between_records_over_four_minutes_apart(spark):
    seconds = [0, 100, 340, 581, 581, 1_000, 5_000]  # 240 seconds apart is no silence, 241 is one
    rows = [("t", 0, dt.datetime.fromtimestamp(1_750_000_000 + s, dt.timezone.utc)) for s in seconds]
    records = spark.createDataFrame(rows, "topic string, msg_partition int, msg_time timestamp")
    found = outages.find_silences(records).select(F.unix_seconds("silent_from") - 1_750_000_000, "silent_seconds").collect()
    assert sorted(map(tuple, found)) == [(340, 241.0), (581, 419.0), (1_000, 4_000.0)]


def test_only_times_with_an_offset_are_instants(spark):
    texts = {
        " 2025-04-08 04:00:00-04:00 ": 1744099200, "2025-04-08T04:00Z": 1744084800, "2025-04-08 04:00:00+0530": 1744065000,
        "2025-04-08 04:00:00": None, "2025-04-08": None, "2025-04-08 04:00:00-19:00": None, "2025-02-30 04:00:00Z": None, "x": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_seconds(zoned_instant("t")).alias("at")).collect()
    assert {r.t: r["at"] for r in rows} == texts
