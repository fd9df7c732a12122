"""Keyed merges and latest-row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (nulls lowest).

    Implemented as a grouped ``max`` of a struct, so the work is combined map-side and a hot
    key never has to be sorted in one task.
    """
    keys = list(keys)
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in keep]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed merge: keys of ``source`` take all of its values (nulls included), new keys are
    added and the other target rows stay. ``source`` must hold each key once."""
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))
