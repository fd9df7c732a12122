"""As-of joins: the nearest earlier or later row of a series for each row of a table.

The series is cut into buckets of time. A row finds its match among the rows of its own bucket, or
else in the nearest bucket that has any; the latter comes from a table of one row per bucket. So one
series spreads over as many tasks as it has buckets, and no two rows are ever paired to be compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour(time: Column) -> Column:
    """Hours since 1970 of a zone-less time."""
    return F.datediff(time.cast("date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour(time)


def as_of_join(rows: DataFrame, at: Column, series: DataFrame, time: str, value: str, name: str,
               keys: Sequence[str] = (), ties: Sequence[str] = (), later: bool = False) -> DataFrame:
    """``rows`` with ``name``: the ``value`` of the latest row of ``series`` at or before ``at``.

    With ``later``, it is the earliest row at or after ``at``. ``keys`` are columns of both sides that
    must be equal. Among equal times, the greatest ``ties`` count as latest and the smallest as
    earliest. Rows without a time or a match get a null; each row gives one row.
    """
    keys = list(keys)
    pick = F.min_by if later else F.max_by
    # One row per time is left; all rows of the same time but one can never be the nearest.
    order = F.struct(time, *ties)
    points = series.where(F.col(time).isNotNull()).groupBy(*keys, time).agg(pick(F.struct(F.col(value).alias("v")), order).alias("_point"))
    points = points.select(*keys, F.col(time).alias("_time"), "_point", F.lit(None).alias("_row"))
    staged = rows.select(*keys, at.alias("_time"), F.lit(None).alias("_point"), F.struct(*rows.columns).alias("_row"))
    both = points.unionByName(staged).withColumn("_bucket", _hour(F.col("_time")))

    # In order of search, points come before the rows of the same time.
    direction = F.col("_time").desc() if later else F.col("_time").asc()
    so_far = Window.partitionBy(*keys, "_bucket").orderBy(direction, F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    near = both.withColumn("_near", F.last("_point", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())

    # Whatever lies beyond the bucket: its last point in order of search, carried on over empty buckets.
    buckets = both.where(F.col("_time").isNotNull()).groupBy(*keys, "_bucket").agg(pick("_point", F.when(F.col("_point").isNotNull(), F.col("_time"))).alias("_end"))
    before = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc() if later else F.col("_bucket").asc()).rowsBetween(Window.unboundedPreceding, -1)
    far = buckets.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_b"), F.last("_end", ignorenulls=True).over(before).alias("_far"))
    same = F.col("_bucket") == F.col("_b")
    for k in keys:
        same &= F.col(k) == F.col(f"_k_{k}")
    found = F.when(F.col("_time").isNotNull(), F.coalesce("_near", "_far")["v"])
    return near.join(far, same, "left").select("_row.*", found.alias(name))
