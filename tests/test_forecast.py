"""Saved models: forecasts, hold-out errors and trend coefficients against plain versions."""

import math

import numpy as np
from pyspark.sql import functions as F

from tidemark.plans import news, trend
from tidemark.session import work_dir


def smallest_fit(x, y):
    """The least-squares fit with the smallest weights, whatever its intercept."""
    weights = np.linalg.pinv(x - x.mean(0), rcond=1e-10) @ (y - y.mean())
    return weights, y.mean() - x.mean(0) @ weights


def examples(prices):
    at = range(30, len(prices) - 30)
    return np.array([prices[i - 30 : i][::-1] for i in at]).reshape(-1, 30), np.array([prices[i + 30] for i in at])


def test_saved_trend_models_are_where_the_runs_say_and_give_the_predictions(spark, sf001):
    base = work_dir(spark, "trend-test")
    models = {r.symbol: r for r in trend.train_and_load(spark, sf001, base).collect()}
    recorded = spark.read.parquet(f"{base}/runs").collect()
    assert {r.series_key for r in recorded} == models.keys()
    assert all(spark.read.parquet(r.model_path).first().run_id == r.run_id for r in recorded[:3])
    latest = {r.symbol: np.ravel(r.sequence) for r in trend.latest_sequence(spark, sf001).collect()}
    for r in trend.predict_next_trend(spark, sf001).collect():
        odds = models[r.symbol].intercept + np.dot(models[r.symbol].coefficients, latest[r.symbol])
        assert math.isclose(r.trend_probability, 1 / (1 + math.exp(-odds)), rel_tol=1e-6, abs_tol=1e-12)


def test_lines_that_are_no_json_stay_as_text(spark):
    # lines made up for the test: a cut one, an array with a number in it, plain text and a whole one
    lines = ['{"id": 1, "ti', '[{"id": "a", "title": "t"}, 3]', "x", '{"title": null, "id": 5}']
    records, corrupt = news.decode_article_lines(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert {r.value for r in corrupt.collect()} == {lines[0], lines[2]}
    assert {(r.id, r.title) for r in records.select("id", "title", F.lit(1)).collect()} == {("a", "t"), ("5", None)}
