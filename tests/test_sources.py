"""Readers, writers and small helpers on rows the tests build."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tidemark.functions.time import partition_parts
from tidemark.operators.timeseries import drop_incomplete, order_by_time
from tidemark.plans.report import period_filter
from tidemark.sources.files import csv_scan, csv_snapshot, json_scan, json_to_parquet
from tidemark.sources.vendor import VENDOR_BARS, conform_feed


def test_partition_parts_are_integers(spark):
    df = spark.createDataFrame([("2025-05-08 10:00:00+00:00",), ("bad",), (None,)], "t string")
    got = [tuple(r) for r in df.select(*[v.alias(k) for k, v in partition_parts("t").items()]).collect()]
    assert got == [(2025, 5, 8), (None, None, None), (None, None, None)]


def test_conform_vendor_bars(spark):
    df = spark.createDataFrame([("2025-04-08 04:00:00-04:00", 1.0, 2.0, 0.5, 1.5, 10.0)],
                               "`date` string, `1. open` double, `2. high` double, `3. low` double, `4. close` double, `5. volume` double")
    out = conform_feed(df, VENDOR_BARS, "date").collect()[0]
    assert out.bar_ts == dt.datetime(2025, 4, 8, 4) and (out.open, out.high, out.low, out.close, out.volume) == (1.0, 2.0, 0.5, 1.5, 10.0)


def test_period_filter_end_day(spark):
    ts = [dt.datetime(2025, 5, 20, h) for h in (0, 4, 20)] + [dt.datetime(2024, 5, 2)]
    df = spark.createDataFrame([(t,) for t in ts], "date_id timestamp_ntz")
    assert period_filter(df).count() == 1
    assert period_filter(df, whole_end_day=True).count() == 3


def test_drop_incomplete_and_order(spark):
    df = spark.createDataFrame([(3, 1.0), (1, None), (2, 2.0)], "t int, v double")
    assert [r.t for r in drop_incomplete(df, ["v"]).collect()] == [3, 2]
    assert [r.t for r in order_by_time(df, "t", limit=2).collect()] == [1, 2]


def test_csv_snapshot_round_trip(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame([(dt.date(2025, 5, 8), "A", 1.5), (dt.date(2025, 5, 9), "B", None)],
                               "run_date date, ticker string, price double")
    csv_snapshot(df, root)
    back = csv_scan(spark, root, "ticker string, price double, run_date date")
    assert sorted(tuple(r) for r in back.collect()) == [("A", 1.5, dt.date(2025, 5, 8)), ("B", None, dt.date(2025, 5, 9))]


def test_json_scan_sets_corrupt_lines_aside_and_reads_arrays(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    # Lines are made up for the test: an object, an array of two objects and a truncated line.
    with open(f"{folder}/a.json", "w") as fh:
        fh.write('{"title": "a"}\n[{"title": "b"}, {"title": "c"}]\n{"title": "d"\n')
    df = json_scan(spark, folder, "title string, _corrupt_record string").cache()
    assert sorted(r.title for r in df.where("_corrupt_record IS NULL").collect()) == ["a", "b", "c"]
    assert df.where("_corrupt_record IS NOT NULL").count() == 1
    with open(f"{folder}/b.json", "w") as fh:
        fh.write('[\n  {"title": "e"},\n  {"title": "f"}\n]\n')
    multi = json_scan(spark, f"{folder}/b.json", "title string, _corrupt_record string", multi_line=True)
    assert sorted(r.title for r in multi.collect()) == ["e", "f"]
    converted = json_to_parquet(spark, f"{folder}/b.json", f"{folder}/parquet", multi_line=True)
    assert converted.count() == 2


def test_cluster_settings_scale_with_cores():
    from tidemark.session import cluster_settings

    conf = cluster_settings(1000)
    assert conf["spark.sql.shuffle.partitions"] == "3000" and conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
