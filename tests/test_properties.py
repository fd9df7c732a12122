"""Property tests of the operators against pandas and NumPy on generated series."""

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidemark.operators.stats import correlation_matrix, exact_quantiles
from tidemark.operators.timeseries import interpolate_linear
from tidemark.plans.market import latest_bars, normalize_bars
from tidemark.sources.tables import read_table

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
maybe_value = st.one_of(st.none(), st.floats(-1e4, 1e4, allow_nan=False).map(lambda x: round(x, 3)))


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not math.isnan(b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(st.lists(maybe_value, min_size=1, max_size=40))
def test_interpolation_matches_pandas(spark, values):
    df = spark.createDataFrame([("k", i, v) for i, v in enumerate(values)], "k string, pos int, v double")
    got = [r.v for r in interpolate_linear(df, ["k"], "pos", ["v"]).orderBy("pos").collect()]
    want = pd.Series(values, dtype="float64").interpolate(method="linear", limit_direction="forward").tolist()
    assert all(close(a, b) for a, b in zip(got, want))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), maybe_value), min_size=1, max_size=60), st.integers(1, 9))
def test_exact_quantiles_match_numpy(spark, rows, bins):
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", probs, ["p0", "p25", "p50", "p75", "p100"], bins).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v"]).dropna()
    assert set(got) == set(pdf.k)
    for k, group in pdf.groupby("k"):
        want = np.quantile(group.v.to_numpy(), probs)
        assert all(close(a, b) for a, b in zip([got[k].p0, got[k].p25, got[k].p50, got[k].p75, got[k].p100], want))


@SETTINGS
@given(st.lists(st.tuples(maybe_value, maybe_value), min_size=1, max_size=30))
def test_correlation_matches_pairwise_complete_pearson(spark, pairs):
    df = spark.createDataFrame([("k", x, y) for x, y in pairs], "k string, x double, y double")
    cell = {(r.col_a, r.col_b): r for r in correlation_matrix(df, ["k"], ["x", "y"]).collect()}[("x", "y")]
    both = [(x, y) for x, y in pairs if x is not None and y is not None]
    assert cell.pairs == len(both)
    if len(both) < 2:
        assert cell.corr is None
        return
    x, y = np.array(both).T
    sxx, syy = ((x - x.mean()) ** 2).sum(), ((y - y.mean()) ** 2).sum()
    if sxx == 0 or syy == 0:
        assert cell.corr is None
    else:
        want = ((x - x.mean()) * (y - y.mean())).sum() / math.sqrt(sxx * syy)
        assert math.isclose(cell.corr, want, rel_tol=1e-6, abs_tol=1e-9)


def test_results_ignore_input_partitioning(spark, sf001):
    snapshots = read_table(spark, sf001, "bar_snapshots")
    one = sorted(tuple(r) for r in latest_bars(normalize_bars(snapshots.coalesce(1))).collect())
    many = sorted(tuple(r) for r in latest_bars(normalize_bars(snapshots.repartition(13, F.rand(seed=5)))).collect())
    assert one == many
