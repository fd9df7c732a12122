"""As-of joins against a plain search of the whole series, on made-up rows."""

import datetime as dt
import random

import pytest

from tidemark.operators.asof import as_of_join
from pyspark.sql import functions as F

START = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("later", [False, True])
def test_as_of_join_equals_a_plain_search(spark, later):
    draw = random.Random(11)

    def moment(): return START + dt.timedelta(minutes=draw.choice([draw.randint(0, 300), draw.randint(4000, 4100), draw.randint(0, 9000)]))

    ticks = [(draw.choice("ab"), moment(), i, draw.choice([None, 1.0 * i, 2.0 * i])) for i in range(150)]
    rows = [(draw.choice("abc"), draw.choice([None, moment(), moment(), moment()]), i // 2) for i in range(200)]
    rows += rows[:5]

    def nearest(key, at):
        fits = [(t, n, p) for k, t, n, p in ticks if k == key and at is not None and (t >= at if later else t <= at)]
        return (min(fits) if later else max(fits))[2] if fits else None

    series = spark.createDataFrame([*ticks, ("a", None, 999, 5.0)], "key string, ts timestamp_ntz, n int, price double")
    found = as_of_join(spark.createDataFrame(rows, "key string, at timestamp_ntz, id int"), F.col("at"), series, "ts", "price",
                       "price", keys=["key"], ties=["n"], later=later)
    assert found.columns == ["key", "at", "id", "price"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((k, at, i, nearest(k, at))) for k, at, i in rows)
