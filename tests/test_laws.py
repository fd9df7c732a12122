"""Laws of the jobs: idempotent merges and landings, restartable streams, conservation, and
brute-force checks of the jobs that have no reference SQL."""

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tidemark.plans import history, logs, market, news, ticks
from tidemark.sources.store import StarStore, merge_market
from tidemark.sources.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_applying_a_run_twice_changes_nothing(spark, sf001):
    store = StarStore(spark, tempfile.mkdtemp(prefix="star-"))
    build = market.FactBuild(spark, sf001, dt.date(2025, 5, 20))
    store.upsert(build.fact, build.dim_date(), build.dim_market())
    once = rows(store.table("fact"))
    store.upsert(build.fact, build.dim_date(), build.dim_market())
    assert rows(store.table("fact")) == once
    assert store.version() == 2


def test_market_ids_are_kept_and_new_dates_numbered_after_the_maximum(spark):
    t = [dt.datetime(2025, 1, 1, h) for h in (0, 4, 8)]
    target = spark.createDataFrame([(1, t[0], 1.0), (2, t[1], 2.0)], "market_id int, date_id timestamp_ntz, index_volume double")
    source = spark.createDataFrame([(1, t[1], 9.0), (2, t[2], 3.0)], "market_id int, date_id timestamp_ntz, index_volume double")
    got = rows(merge_market(target, source))
    assert got == [(1, t[0], 1.0), (2, t[1], 9.0), (3, t[2], 3.0)]


def test_landing_twice_gives_the_same_rows_and_keeps_other_days(spark, sf001):
    base = tempfile.mkdtemp(prefix="landing-")
    flat = news.flatten_pages(read_table(spark, sf001, "news_pages"))
    news.land(flat, base)
    first, _ = news.read_landed(spark, base)
    first_rows = rows(first.drop("fetched_at"))
    news.land(flat, base)
    again, _ = news.read_landed(spark, base)
    assert rows(again.drop("fetched_at")) == first_rows
    one_day = news.landing_rows(flat).agg(F.min(F.struct("year", "month", "day")).alias("d")).first().d
    day_rows = news.landing_rows(flat).where(
        (F.col("year") == one_day.year) & (F.col("month") == one_day.month) & (F.col("day") == one_day.day)
    ).drop("year", "month", "day").limit(1)
    news.land(day_rows, base)
    after, _ = news.read_landed(spark, base)
    kept = after.where(~((F.col("year") == one_day.year) & (F.col("month") == one_day.month) & (F.col("day") == one_day.day)))
    before = first.where(~((F.col("year") == one_day.year) & (F.col("month") == one_day.month) & (F.col("day") == one_day.day)))
    assert rows(kept.drop("fetched_at")) == rows(before.drop("fetched_at"))
    assert after.count() == before.count() + 1


def test_upsampling_conserves_daily_volume(spark, sf001):
    daily = history.backfill_range(spark, sf001)
    minutes = history.upsample(daily)
    per_day = minutes.groupBy("symbol", F.to_date("datetime").alias("d")).agg(F.sum("volume").alias("v"), F.count("*").alias("n"))
    days = daily.groupBy("symbol", F.to_date("bar_date").alias("d")).agg(F.sum("volume").alias("v"), F.count("*").alias("n"))
    a = {(r.symbol, r.d): (r.v, r.n) for r in per_day.collect()}
    b = {(r.symbol, r.d): (r.v, r.n * 1440) for r in days.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][1] == b[k][1]
        assert (a[k][0] is None and b[k][0] is None) or math.isclose(a[k][0], b[k][0], rel_tol=1e-9)


def test_enrichment_calls_the_injected_client_only_for_unanswered_articles(spark, sf001):
    # The client below is made up for the test: it answers every prompt with a fixed sentence.
    def factory():
        def client(prompt):
            return 200, '{"candidates": [{"content": {"parts": [{"text": " Stub impact. "}]}}]}'
        return client

    flat = news.flatten_pages(read_table(spark, sf001, "news_pages"))
    replies = read_table(spark, sf001, "model_replies")
    out = news.enrich(flat, replies, factory, calls_per_second=1000)
    replayed = news.enrich(flat, replies)
    got = {(r.response_id, r.position): (r.impact, r.error_class) for r in out.collect()}
    base = {(r.response_id, r.position): (r.impact, r.error_class, r.url) for r in replayed.collect()}
    for k, (impact, error, url) in base.items():
        if impact is not None:
            assert got[k] == (impact, None)
        elif url is not None:
            assert got[k] == ("Stub impact.", None)


def test_a_failing_client_never_stops_the_job(spark, sf001):
    # The client below is made up for the test: every call raises.
    def factory():
        def client(prompt):
            raise TimeoutError("model did not answer")
        return client

    flat = news.flatten_pages(read_table(spark, sf001, "news_pages")).limit(5)
    empty = read_table(spark, sf001, "model_replies").limit(0)
    out = news.enrich(flat, empty, factory, calls_per_second=1000).collect()
    assert all(r.impact is None for r in out)
    assert all(r.error_class in ("http_0", "not_requested") for r in out)


def test_approximate_quartiles_are_within_one_percent_of_rank(spark, sf001):
    approx = {r.symbol: r for r in ticks.approx_tick_quartiles(spark, sf001).collect()}
    prices = ticks.valid_ticks(spark, sf001).select("symbol", "price").toPandas()
    for symbol, group in prices.groupby("symbol"):
        values = np.sort(group.price.to_numpy())
        n = len(values)
        row = approx[symbol]
        assert row.n == n and row.min == values[0] and row.max == values[-1]
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert q in values
            lo, hi = np.searchsorted(values, q, "left") + 1, np.searchsorted(values, q, "right")
            target = math.ceil(p * n)
            assert min(abs(target - lo), abs(target - hi)) <= 0.01 * n or lo <= target <= hi


def test_log_context_matches_a_brute_force_scan(spark, sf001):
    got = {r.log: r for r in logs.log_error_context(spark, sf001).collect()}
    pdf = read_table(spark, sf001, "job_logs").toPandas().sort_values(["log", "line_no"])
    for log, group in pdf.groupby("log"):
        bad = group.line.str.lower().str.contains("error|exception|traceback")
        if not bad.any():
            assert log not in got
            continue
        errs = group.line_no[bad].to_numpy()
        keep = group[group.line_no.map(lambda n: bool(np.any(np.abs(errs - n) <= 20)))]
        text = "\n".join(keep.line)
        excerpt = text.encode("utf-8")[:1900].decode("utf-8", "ignore")
        row = got[log]
        assert row.first_error == errs.min() and row.kept_lines == len(keep) and row.excerpt == excerpt


def test_trend_models_report_held_out_accuracy_and_score_the_latest_sequence(spark, sf001):
    from tidemark.plans import trend

    pipe = trend.trend_pipeline(spark, sf001)
    fits = {r.symbol: r for r in trend.fit_classifiers(pipe.split, pipe.weights).collect()}
    split = pipe.split.groupBy("symbol").pivot("split", ["train", "validation", "test"]).count().collect()
    for r in split:
        if not r.train:
            assert r.symbol not in fits
            continue
        f = fits[r.symbol]
        assert (f.train_rows, f.validation_rows, f.test_rows) == (r.train or 0, r.validation or 0, r.test or 0)
        assert (f.accuracy is None) == (f.test_rows == 0)
        assert f.accuracy is None or 0.0 <= f.accuracy <= 1.0
    scored = trend.score_next(trend.last_sequences(pipe.scaled), trend.fit_classifiers(pipe.split, pipe.weights),
                              dt.date(2025, 6, 30)).collect()
    assert scored and all(0.0 <= r.trend_probability <= 1.0 for r in scored)
    assert all(r.prediction_date == dt.date(2025, 7, 1) for r in scored)
    assert all(r.predicted_trend == ("up" if r.trend_probability >= 0.5 else "down") for r in scored)


def _split_files(spark, source_root, table, parts):
    """Write a table as ``parts`` files in offset order; return their paths in that order."""
    import glob

    out = tempfile.mkdtemp(prefix=f"{table}-parts-")
    read_table(spark, source_root, table).repartitionByRange(parts, "msg_offset").write.mode("overwrite").parquet(out)
    return sorted(glob.glob(f"{out}/part-*.parquet"))


def test_rerunning_the_news_job_changes_nothing(spark, sf001):
    base = tempfile.mkdtemp(prefix="news-job-")
    first = rows(news.run_news_job(spark, sf001, base).table().drop("run"))
    store = news.run_news_job(spark, sf001, base)
    assert store.version() == 2
    assert rows(store.table().drop("run")) == first
    store.fold()
    assert rows(store.table().drop("run")) == first


def test_the_model_is_asked_once_per_unanswered_url(spark, sf001):
    calls = spark.sparkContext.accumulator(0)

    # The client below is made up for the test: it counts calls and answers with a fixed sentence.
    def factory():
        def client(prompt):
            calls.add(1)
            return 200, '{"candidates": [{"content": {"parts": [{"text": "Counted."}]}}]}'
        return client

    flat = news.flatten_pages(read_table(spark, sf001, "news_pages"))
    replies = read_table(spark, sf001, "model_replies")
    answered = news.parse_replies(replies).where("impact IS NOT NULL").select(F.col("article_url").alias("url"))
    pending = flat.where("url IS NOT NULL").join(answered, "url", "left_anti").select("url").distinct().count()
    out = news.enrich(flat, replies, factory, calls_per_second=1000)
    out.count()
    out.collect()
    assert calls.value == pending


def test_backfill_job_appends_history_tables_and_reports_duplicates(spark, sf001):
    base = tempfile.mkdtemp(prefix="history-")
    report = {r.symbol: r for r in history.backfill_job(spark, sf001, base).collect()}
    minutes = history.backfill_minute_history(spark, sf001)
    want = {r.symbol: r for r in history.duplicate_counts(minutes, ["symbol"], "datetime").collect()}
    assert report.keys() == want.keys()
    assert all(tuple(report[k]) == tuple(want[k]) for k in want)
    assert spark.read.parquet(f"{base}/daily").count() == read_table(spark, sf001, "daily_bars").count()
    files = [f for f in os.listdir(f"{base}/minute") if f.endswith(".parquet")]
    assert len(files) >= minutes.count() // history.BATCH_ROWS
