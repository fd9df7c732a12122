"""Summary statistics per series: exact quantiles, describe tables, correlations.

Exact quantiles use a distributed selection instead of sorting a series in one task:
values are first reduced to (value, multiplicity) pairs, spread into value bins scaled to each
series' range, and only the few bins that hold the wanted ranks are ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BINS = 4096


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(group, value, multiplicity) rows; null and NaN values keep their own rows, so groups
    whose values are all missing stay visible. Combined map-side, and much smaller than the
    input whenever values repeat (prices have a fixed number of decimals)."""
    return df.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_m"))


def _present(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("_v").isNotNull() & ~F.isnan(F.col("_v")))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``p * (n - 1)`` of the sorted
    non-null values of each group. One row per group with at least one non-null value."""
    return quantiles_from_counts(value_counts(df, keys, value), keys, probs, names, bins)


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str],
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """``exact_quantiles`` over a ``value_counts`` table."""
    keys = list(keys)
    values = _present(counts)
    bounds = values.groupBy(*keys).agg(
        F.sum("_m").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    span = F.col("_hi") - F.col("_lo")
    # One row per group: adaptive execution broadcasts it when its measured size is small.
    binned = values.join(bounds, keys).withColumn(
        "_bin",
        F.when(span > 0, F.least(F.lit(bins - 1), F.floor((F.col("_v") - F.col("_lo")) / span * bins)))
        .otherwise(F.lit(0))
        .cast("int"),
    )
    per_bin = binned.groupBy(*keys, "_bin").agg(F.sum("_m").alias("_bin_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_bin_start", F.coalesce(F.sum("_bin_rows").over(earlier), F.lit(0)))

    wanted = F.array(*[F.lit(float(p)) for p in probs])
    targets = (
        bounds.select(*keys, "_n", F.posexplode(wanted).alias("_q", "_p"))
        .withColumn("_at", F.col("_p") * (F.col("_n") - 1))
        .withColumn("_k0", F.floor("_at").cast("bigint"))
        .withColumn("_frac", F.col("_at") - F.col("_k0"))
        .withColumn("_k1", F.least(F.col("_k0") + 1, F.col("_n") - 1))
    )
    ranks = targets.select(
        *keys, "_q", "_frac", F.explode(F.array(F.struct(F.lit(0).alias("_side"), F.col("_k0").alias("_k")),
                                               F.struct(F.lit(1).alias("_side"), F.col("_k1").alias("_k")))).alias("_r")
    ).select(*keys, "_q", "_frac", "_r._side", "_r._k")
    located = ranks.join(per_bin, keys).where(
        (F.col("_k") >= F.col("_bin_start")) & (F.col("_k") < F.col("_bin_start") + F.col("_bin_rows"))
    ).select(*keys, "_q", "_frac", "_side", "_k", "_bin", "_bin_start")

    wanted_bins = located.select(*keys, "_bin").distinct()
    in_bins = binned.join(wanted_bins, keys + ["_bin"], "left_semi")
    before_v = Window.partitionBy(*keys, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    in_bins = in_bins.withColumn("_before", F.coalesce(F.sum("_m").over(before_v), F.lit(0)))
    picked = located.join(in_bins.select(*keys, "_bin", "_v", "_m", "_before"), keys + ["_bin"]).where(
        (F.col("_k") >= F.col("_bin_start") + F.col("_before"))
        & (F.col("_k") < F.col("_bin_start") + F.col("_before") + F.col("_m"))
    )
    out = picked.groupBy(*keys).agg(
        *[
            (
                F.max(F.when((F.col("_q") == i) & (F.col("_side") == 0), F.col("_v")))
                + (
                    F.max(F.when((F.col("_q") == i) & (F.col("_side") == 1), F.col("_v")))
                    - F.max(F.when((F.col("_q") == i) & (F.col("_side") == 0), F.col("_v")))
                )
                * F.max(F.when(F.col("_q") == i, F.col("_frac")))
            ).alias(name)
            for i, name in enumerate(names)
        ]
    )
    return out


def describe(df: DataFrame, keys: Sequence[str], value: str, bins: int = DEFAULT_BINS) -> DataFrame:
    """n, mean, sample std, min, exact quartiles and max of ``value`` per group (nulls ignored).

    Moments come from one grouped aggregation of the input (combined map-side); quartiles from
    the distributed selection. Groups whose values are all null keep their row with n = 0.
    """
    keys = list(keys)
    moments = df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quartiles = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75], ["q25", "q50", "q75"], bins)
    joined = moments.join(quartiles, keys, "left")
    return joined.select(
        *keys,
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def correlation_matrix(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations per group, one row per ordered pair.

    A pair with fewer than two complete rows or zero variance on them gets a null
    correlation instead of an error.
    """
    keys = list(keys)
    aggs = []
    for a in cols:
        for b in cols:
            corr = F.try_divide(
                F.regr_sxy(F.col(b), F.col(a)),
                F.sqrt(F.regr_sxx(F.col(b), F.col(a)) * F.regr_syy(F.col(b), F.col(a))),
            )
            aggs.append(
                F.struct(
                    F.lit(a).alias("col_a"),
                    F.lit(b).alias("col_b"),
                    F.when(F.regr_count(F.col(b), F.col(a)) >= 2, corr).alias("corr"),
                    F.regr_count(F.col(b), F.col(a)).alias("pairs"),
                )
            )
    wide = df.groupBy(*keys).agg(F.array(*aggs).alias("_cells"))
    return wide.select(*keys, F.inline("_cells"))
