"""Hand-built cases for the operators, including odd rows."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tidemark.functions.time import floor_hours, wall_clock
from tidemark.operators.joins import merge_upsert
from tidemark.operators.stats import correlation_matrix, describe, exact_quantiles
from tidemark.operators.timeseries import forward_fill, interpolate_linear
from tidemark.plans.logs import cut_utf8, error_summary
from tidemark.plans.news import parse_replies
from tidemark.plans.ticks import decode_ticks
from tidemark.plans.trend import balanced_weights


def test_wall_clock_drops_offset_and_rejects_junk(spark):
    df = spark.createDataFrame([("2025-04-08 04:00:00-04:00",), ("2025-04-03",), (" 2025-04-03 ",), ("x",), ("",), (None,),
                                ("N/A",), ("2025-02-30",)], "t string")
    got = [r[0] for r in df.select(wall_clock("t")).collect()]
    assert got == [dt.datetime(2025, 4, 8, 4), dt.datetime(2025, 4, 3), dt.datetime(2025, 4, 3), None, None, None, None, None]


def test_floor_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 5, 1, 23, 59),), (dt.datetime(2025, 5, 1, 4, 0),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(floor_hours("t", 4)).collect()] == [dt.datetime(2025, 5, 1, 20), dt.datetime(2025, 5, 1, 4)]


def test_interpolate_and_forward_fill(spark):
    rows = [("a", i, v) for i, v in enumerate([None, 1.0, None, None, 4.0, None])]
    df = spark.createDataFrame(rows, "k string, pos int, v double")
    filled = interpolate_linear(df, ["k"], "pos", ["v"]).orderBy("pos")
    assert [r.v for r in filled.collect()] == [None, 1.0, 2.0, 3.0, 4.0, 4.0]
    carried = forward_fill(df, ["k"], "pos", ["v"]).orderBy("pos")
    assert [r.v for r in carried.collect()] == [None, 1.0, 1.0, 1.0, 4.0, 4.0]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0), ("b", None), ("c", None)],
                               "k string, v double")
    got = {r.k: (r.q25, r.q50, r.q75) for r in exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).collect()}
    assert got == {"a": (1.75, 2.5, 4.75), "b": (5.0, 5.0, 5.0)}
    stats = {r.k: r for r in describe(df, ["k"], "v").collect()}
    assert stats["c"].n == 0 and stats["c"].q50 is None and stats["b"].std is None


def test_exact_quantiles_match_numpy_with_few_bins(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.normal(100, 5, 2000), 2)
    keys = np.where(np.arange(2000) < 1500, "hot", "cold")
    pdf = pd.DataFrame({"k": keys, "v": values})
    df = spark.createDataFrame(pdf)
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", [0.1, 0.5, 0.9], ["a", "b", "c"], bins=7).collect()}
    for key in ("hot", "cold"):
        want = np.quantile(pdf[pdf.k == key].v, [0.1, 0.5, 0.9])
        assert np.allclose([got[key].a, got[key].b, got[key].c], want)


def test_correlation_constant_column_is_null(spark):
    rows = [("t", 1.0, 2.0, 5.0), ("t", 2.0, None, 5.0), ("t", 3.0, 5.0, 5.0), ("t", 7.0, 6.0, 5.0)]
    df = spark.createDataFrame(rows, "k string, x double, y double, c double")
    cells = {(r.col_a, r.col_b): r for r in correlation_matrix(df, ["k"], ["x", "y", "c"]).collect()}
    assert math.isclose(cells[("x", "y")].corr, 0.891042, abs_tol=1e-6) and cells[("x", "y")].pairs == 3
    assert cells[("x", "c")].corr is None and cells[("c", "c")].corr is None
    assert math.isclose(cells[("y", "x")].corr, cells[("x", "y")].corr)


def test_merge_upsert_source_nulls_win(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    merged = merge_upsert(target, source, ["k"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a"), (2, None), (3, "c")]
    again = merge_upsert(merged, source, ["k"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_balanced_weights(spark):
    rows = [("s", i, lab, "train") for i, lab in enumerate([1, 1, 1, 0])] + [("s", 9, 0, "test")]
    df = spark.createDataFrame(rows, "symbol string, i int, label int, split string")
    got = {r.label: r.weight for r in balanced_weights(df).collect()}
    assert math.isclose(got[1], 2 / 3) and math.isclose(got[0], 2.0)


def test_decode_ticks_shapes_and_bad_payloads(spark):
    # Payloads are made up for the test.
    rows = [
        ('{"Datetime": "2025-05-08 10:00:00+00:00", "Price": 1.5, "Close": 9.0, "High": 2.0, "Low": 1.0, "Open": 1.2}', "A"),
        ('{"timestamp": 1736000000123, "price": 12.5}', "A"),
        ('{"Datetime": "2025-05-08 10:00:00+00:00", "Price": "3.1"}', "A"),
        ('{"Datetime": "08/05/2025 10:00", "Price": 3.1}', "A"),
        ('{"Datetime": "2025-05-08 10:00:00", "Price": 3.1, "Close": "x"}', None),
        ('{"Datetime": "2025-05-08 10:00', "A"),
        ("", "A"),
        ("hello", "A"),
        ('{"Datetime": null, "Price": null}', "A"),
    ]
    df = spark.createDataFrame(rows, "value string, msg_key string")
    got = [(r.valid, r.tick_ts, r.price, r.close, r.symbol) for r in decode_ticks(df).collect()]
    assert got[0] == (True, dt.datetime(2025, 5, 8, 10), 1.5, 9.0, "A")
    assert got[1] == (True, dt.datetime(2025, 1, 4, 14, 13, 20, 123000), 12.5, None, "A")
    assert got[4] == (True, dt.datetime(2025, 5, 8, 10), 3.1, None, None)
    assert all(g[0] is False and g[1] is None and g[2] is None for g in got[2:4] + got[5:])


def test_parse_replies_classes(spark):
    # Reply bodies are made up for the test.
    good = '{"candidates": [{"content": {"parts": [{"text": "  Up\\t on   demand.\\n"}]}}]}'
    rows = [(1, 200, good), (2, 429, good), (3, 200, '{"candidates": ['), (4, 200, '{"candidates": []}'),
            (5, 200, '{"candidates": [{"content": {"parts": [{"text": "   "}]}}]}')]
    df = spark.createDataFrame(rows, "reply_id long, http_status int, body string")
    got = {r.reply_id: (r.impact, r.error_class) for r in parse_replies(df).collect()}
    assert got == {1: ("Up on demand.", None), 2: (None, "http_429"), 3: (None, "bad_json"), 4: (None, "no_answer"),
                   5: (None, "no_answer")}


def test_log_errors_and_utf8_cut(spark):
    lines = spark.createDataFrame([("a", 1, "ok"), ("a", 2, "errors=3"), ("a", 3, "IllegalStateException"), ("b", 1, "fine")],
                                  "log string, line_no long, line string")
    got = {r.log: (r.lines, r.error_lines, r.has_error) for r in error_summary(lines).collect()}
    assert got == {"a": (3, 2, True), "b": (1, 0, False)}
    text = "x" * 1899 + "é" + "tail"
    assert spark.createDataFrame([(text,)], "text string").select(cut_utf8(F.col("text"))).first()[0] == "x" * 1899


def test_alert_excerpts_end_with_a_whole_character(spark):
    texts = ["", "short", "a" * 1899 + "é", "a" * 1898 + "€" * 3, "a" * 1897 + "😀" * 2, "€" * 900, None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", cut_utf8(F.col("text")).alias("cut"))
    expected = {i: t if t is None else t.encode()[:1900].decode("utf-8", "ignore") for i, t in enumerate(texts)}
    assert {r.i: r.cut for r in rows.collect()} == expected
