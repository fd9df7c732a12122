"""Stores keep what they hold: loads touch their own months, broken lists are errors, reads stay short."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from tidemark.sources.store import KeyedStore, StarStore

FACT = "ticker_symbol string, date_id timestamp_ntz, price double"
DATES = "date_id timestamp_ntz, day int"
MARKET = "market_id int, date_id timestamp_ntz, index_volume double"


def load(spark, store, *days, price=1.0):
    times = [dt.datetime(2025, month, day, 4) for month, day in days]
    store.upsert(
        spark.createDataFrame([("A", t, price) for t in times], FACT),
        spark.createDataFrame([(t, t.day) for t in times], DATES),
        spark.createDataFrame([(i, t, price) for i, t in enumerate(times, 1)], MARKET),
    )


def files(root, table):
    return {f for f in glob.glob(f"{root}/{table}/**/*.parquet", recursive=True)}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_load_leaves_other_months_alone(spark):
    root = tempfile.mkdtemp(prefix="star-")
    store = StarStore(spark, root)
    assert store.version() is None and store.table("fact") is None
    load(spark, store, (1, 30), (2, 1), (2, 2))
    before = store.commits.latest()[1]
    load(spark, store, (2, 2), (3, 1), price=5.0)
    after = store.commits.latest()[1]
    assert {k for k in after if before.get(k) == after[k]} == {f"{t}/2025-01" for t in ("fact", "dim_date", "dim_market")}
    assert [(r[1].month, r[1].day, r[2]) for r in rows(store.table("fact"))] == [(1, 30, 1.0), (2, 1, 1.0), (2, 2, 5.0), (3, 1, 5.0)]
    assert [(r[0], r[1].month, r[2]) for r in rows(store.table("dim_market"))] == [(1, 1, 1.0), (2, 2, 1.0), (3, 2, 5.0), (4, 3, 5.0)]


@pytest.mark.parametrize("damage", ["not a list", "", None])
def test_a_broken_commit_list_is_an_error_and_no_row_is_lost(spark, damage):
    root = tempfile.mkdtemp(prefix="star-")
    store = StarStore(spark, root)
    load(spark, store, (1, 30), (2, 1))
    stored, listed = files(root, "fact"), f"{root}/_commits/00000001.json"
    content = open(listed).read()
    if damage is None:
        os.rename(listed, f"{root}/list-kept-aside")
    else:
        with open(listed, "w") as file:  # deliberately corrupted for this test
            file.write(damage)
        os.unlink(f"{root}/_commits/.00000001.json.crc")
    for use in (store.version, lambda: store.table("fact"), lambda: load(spark, store, (2, 2))):
        with pytest.raises(Exception):
            use()
    assert files(root, "fact") == stored
    with open(listed, "w") as file:
        file.write(content)
    if os.path.exists(f"{root}/_commits/.00000001.json.crc"):
        os.unlink(f"{root}/_commits/.00000001.json.crc")
    assert store.table("fact").count() == 2


def test_a_load_that_broke_off_is_invisible_and_can_be_repeated(spark, monkeypatch):
    store = StarStore(spark, tempfile.mkdtemp(prefix="star-"))
    load(spark, store, (1, 30))
    with monkeypatch.context() as broken:
        broken.setattr(store.commits, "record", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            load(spark, store, (1, 30), (1, 31), price=7.0)
    assert [r[2] for r in rows(store.table("fact"))] == [1.0]
    load(spark, store, (1, 30), (1, 31), price=7.0)
    assert [r[2] for r in rows(store.table("fact"))] == [7.0, 7.0]


def test_a_second_load_at_the_same_time_fails(spark):
    store = StarStore(spark, tempfile.mkdtemp(prefix="star-"))
    load(spark, store, (1, 30))
    with pytest.raises(ValueError, match="another load"):
        store.commits.record(1, {})


def test_keyed_stores_read_the_snapshot_and_later_runs(spark):
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="keyed-"), ["k"], ["at"], fold_after=3)

    def write(run, *values):
        store.append(spark.createDataFrame(list(values), "k string, at int, v string"), run)

    write("run-1", ("a", 1, "old"), ("a", 2, "new"), (None, 1, "no key"))
    write("run-2", ("b", 1, "b"), ("a", 1, "late"))
    write("run-2", ("b", 1, "b"))
    expected = {("a", 2, "new"), ("b", 1, "b"), (None, 1, "no key")}
    assert store.runs() == ["run-1", "run-2"] and {tuple(r) for r in store.table().collect()} == expected
    write("run-3", ("a", 2, "new"))
    write("run-4", ("c", 1, None))
    assert store.runs() == ["snapshot"]
    write("run-5", ("c", 2, "c"))
    assert store.runs() == ["run-5", "snapshot"]
    assert {tuple(r) for r in store.table().collect()} == expected | {("c", 2, "c")}
