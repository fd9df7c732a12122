"""Backtested predictions use the past alone, and stored tables grow from run to run."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.plans import history, trend
from tidemark.sources.tables import SCHEMAS, read_table


def small_history(spark, root):
    daily = read_table(spark, root, "daily_bars")
    symbol = daily.agg(F.min("symbol")).first()[0]
    return history.daily_history(daily.where((F.col("symbol") == symbol) & (F.col("bar_date") >= F.lit("2023-09-01"))))


def test_backtests_repeat_the_monthly_job_on_the_past(spark, sf001):
    past = small_history(spark, sf001)
    runs = {r.run_month: r for r in trend.backtest(past).collect()}
    assert len(runs) > 8
    month = sorted(runs)[-4]
    known = past.where(F.col("date") < F.add_months(F.lit(month), 1))
    pipe = trend.TrendPipeline(trend.monthly_means(known))
    models = trend.fit_classifiers(pipe.split, pipe.weights)
    alone = trend.score_next(trend.last_sequences(pipe.scaled), models, month).first()
    assert abs(alone.trend_probability - runs[month].trend_probability) < 1e-9
    assert (alone.prediction_date, alone.predicted_trend) == (runs[month].prediction_date, runs[month].predicted_trend)
    assert models.first().train_rows == runs[month].train_rows

    later = F.col("date") >= F.add_months(F.lit(month), 1)
    changed = past.withColumn("close_price", F.when(later, F.col("close_price") * 9).otherwise(F.col("close_price")))
    for r in trend.backtest(changed).where(F.col("run_month") <= F.lit(month)).collect():
        assert r.trend_probability == runs[r.run_month].trend_probability

    closes = {r[0].date(): r[1] for r in past.groupBy(F.date_trunc("month", "datetime").alias("m")).agg(F.avg("close_price")).collect()}
    months = sorted(closes)
    for m, r in runs.items():
        after = months[months.index(m) + 1 :][:1]
        assert r.actual_trend == (("up" if closes[after[0]] > closes[m] else "down") if after else None)


def test_stored_tables_keep_the_rows_of_every_run(spark, sf001):
    small = os.path.join(os.path.dirname(sf001), "sf0.001")
    jobs = {"daily_history": history.backfill_daily_history, "minute_history": history.backfill_minute_history, "trend_predictions": trend.predict_next_trend}
    for table, job in jobs.items():
        first = job(spark, small)
        returned, before = first.count(), spark.table(table).count()
        again = job(spark, small)
        assert returned == again.count() > 0
        assert spark.table(table).count() == before + returned
        assert first.count() == returned


def test_nightly_loads_neither_double_nor_lose_days(spark, sf001):
    small = os.path.join(os.path.dirname(sf001), "sf0.001")
    nights = history.NIGHTLY_RUNS
    once = history.nightly_history_load(spark, small)
    repeated = history.nightly_history_load(spark, small, [nights[0], nights[1], nights[1], nights[0], nights[2], nights[2]])
    assert once.exceptAll(repeated).isEmpty() and repeated.exceptAll(once).isEmpty()
    whole = history.daily_history(read_table(spark, small, "daily_bars")).where(F.col("date") <= F.lit(dt.date(2025, 6, 30)))
    assert once.drop("loaded_on").exceptAll(whole).isEmpty() and once.count() == whole.count()


def test_each_model_of_a_backtest_is_fitted_once(spark):
    bars = [("A", dt.datetime(2023 + m // 12, m % 12 + 1, 5), *[10.0 + m * 7 % 5] * 4, 100.0) for m in range(16)]
    daily = spark.createDataFrame(bars, SCHEMAS["daily_bars"])
    found = trend.backtest(history.daily_history(daily))
    assert "FlatMapGroupsInPandas" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert not found.isEmpty()
