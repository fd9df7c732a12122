"""Monthly trend features and a per-symbol up/down classifier.

Daily history is reduced to monthly means with 3-month averages and volatility; each month is
labelled by whether the next month's mean close is higher; six-month windows of min-max scaled
features predict the label of the month after them. Every window here runs over a symbol's
monthly rows, which the calendar bounds (a few hundred per symbol).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import month_shift, month_start
from tidemark.operators.models import fit_logistic, predict_logistic
from tidemark.plans.history import backfill_daily_history, daily_history
from tidemark.plans.runs import saved_models
from tidemark.session import materialize, ship_package, work_dir
from tidemark.sources.files import record_run
from tidemark.sources.tables import read_table

FEATURES = ["open_price", "close_price", "volume", "close_price_ma3", "volume_ma3", "close_price_volatility"]
WINDOW_MONTHS = 6
AS_OF = dt.date(2025, 6, 30)


def monthly_means(history: DataFrame) -> DataFrame:
    """Monthly means with 3-month averages and volatility; nulls filled by the symbol mean."""
    return roll_months(raw_months(history))


def raw_months(history: DataFrame) -> DataFrame:
    """Monthly means of open, close and volume."""
    return history.groupBy("symbol", month_start("datetime").alias("year_month")).agg(
        F.avg("open_price").alias("open_price"),
        F.avg("close_price").alias("close_price"),
        F.avg("volume").alias("volume"),
    )


def roll_months(monthly: DataFrame) -> DataFrame:
    """Add 3-month averages and volatility, and fill nulls by the symbol's mean over all given months."""
    w3 = Window.partitionBy("symbol").orderBy("year_month").rowsBetween(-2, 0)
    rolled = monthly.withColumns(
        {
            "close_price_ma3": F.when(F.count("close_price").over(w3) == 3, F.avg("close_price").over(w3)),
            "volume_ma3": F.when(F.count("volume").over(w3) == 3, F.avg("volume").over(w3)),
            "close_price_volatility": F.when(F.count("close_price").over(w3) == 3, F.stddev_samp("close_price").over(w3)),
        }
    )
    whole = Window.partitionBy("symbol")
    return rolled.withColumns({c: F.coalesce(F.col(c), F.avg(c).over(whole)) for c in FEATURES}).select(
        "symbol", "year_month", *FEATURES
    )


def label_trend(monthly: DataFrame) -> DataFrame:
    """1 when the next month's close is strictly higher, else 0; the last month is dropped."""
    nxt = F.lead("close_price").over(Window.partitionBy("symbol").orderBy("year_month"))
    return (
        monthly.withColumn("_next", nxt)
        .where(F.col("_next").isNotNull())
        .withColumn("trend", (F.col("_next") > F.col("close_price")).cast("int"))
        .drop("_next")
    )


def scale_bounds(labelled: DataFrame) -> DataFrame:
    """Per-symbol minimum and maximum of each feature over the labelled months."""
    return labelled.groupBy("symbol").agg(
        *[F.min(c).alias(f"{c}_min") for c in FEATURES], *[F.max(c).alias(f"{c}_max") for c in FEATURES]
    )


def apply_scaling(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Scale the six features to [0, 1] with kept bounds (a constant feature gives 0)."""
    scaled = []
    for c in FEATURES:
        lo, hi = F.col(f"{c}_min"), F.col(f"{c}_max")
        scaled.append(F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0)))
    return df.join(bounds, "symbol").withColumn("features", F.array(*scaled)).drop(*bounds.columns[1:])


def sequences(scaled: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Windows of ``months`` consecutive scaled rows labelled with the trend of the next row."""
    w = Window.partitionBy("symbol").orderBy("year_month")
    frame = w.rowsBetween(-months, -1)
    staged = scaled.withColumns(
        {
            "sequence": F.collect_list("features").over(frame),
            "end_month": F.lag("year_month").over(w),
            "label": F.col("trend"),
        }
    )
    return staged.where(F.size("sequence") == months).select("symbol", "end_month", "sequence", "label")


def split_chronologically(seqs: DataFrame, train: float = 0.8, validation: float = 0.1) -> DataFrame:
    """First floor(0.8 n) sequences train (their last tenth validates), the rest test."""
    w = Window.partitionBy("symbol").orderBy("end_month")
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    staged = seqs.withColumns({"_i": F.row_number().over(w), "_t": F.floor(n * train)})
    fit_rows = F.floor(F.col("_t") * (1 - validation))
    split = (
        F.when(F.col("_i") > F.col("_t"), F.lit("test"))
        .when(F.col("_i") <= fit_rows, F.lit("train"))
        .otherwise(F.lit("validation"))
    )
    return staged.withColumn("split", split).drop("_i", "_t")


def balanced_weights(split: DataFrame) -> DataFrame:
    """weight = n / (k * n_c) over each symbol's training and validation rows."""
    training = split.where(F.col("split").isin("train", "validation"))
    per = training.groupBy("symbol", "label").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("symbol")
    return per.select(
        "symbol",
        "label",
        "rows",
        (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).alias("weight"),
    )


FIT_SCHEMA = (
    "symbol string, train_rows bigint, validation_rows bigint, test_rows bigint, accuracy double, "
    "validation_accuracy double, coefficients array<double>, intercept double"
)


def _fit_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
    x = np.array([np.concatenate([np.asarray(m, dtype=float) for m in s]) for s in pdf["sequence"]])
    y = pdf["label"].to_numpy(dtype=float)
    w = pdf["weight"].fillna(1.0).to_numpy(dtype=float)
    split = pdf["split"].to_numpy()
    tr, va, te = split == "train", split == "validation", split == "test"
    coef, intercept = fit_logistic(x[tr], y[tr], w[tr])

    def accuracy(mask):
        if not mask.any():
            return None
        p = predict_logistic(x[mask], coef, intercept)
        return float(np.mean((p >= 0.5).astype(float) == y[mask]))

    return pd.DataFrame(
        {
            "symbol": [pdf["symbol"].iloc[0]],
            "train_rows": [int(tr.sum())],
            "validation_rows": [int(va.sum())],
            "test_rows": [int(te.sum())],
            "accuracy": [accuracy(te)],
            "validation_accuracy": [accuracy(va)],
            "coefficients": [coef.tolist()],
            "intercept": [intercept],
        }
    )


def fit_classifiers(split: DataFrame, weights: DataFrame) -> DataFrame:
    """One weighted logistic model per symbol with at least one training sequence.

    Grouped by symbol with ``applyInPandas``; a group holds one symbol's monthly sequences.
    """
    ship_package(split.sparkSession)
    has_train = split.where(F.col("split") == "train").select("symbol").distinct()
    rows = split.join(has_train, "symbol", "left_semi").join(weights.select("symbol", "label", "weight"),
                                                             ["symbol", "label"], "left")
    return rows.groupBy("symbol").applyInPandas(_fit_symbol, FIT_SCHEMA)


def last_sequences(scaled: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """The latest ``months`` scaled rows of each symbol, oldest first."""
    w = Window.partitionBy("symbol").orderBy(F.col("year_month").desc())
    latest = scaled.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= months)
    grouped = latest.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("year_month", "features"))).alias("_rows"), F.max("year_month").alias("last_month")
    )
    return grouped.where(F.size("_rows") == months).select(
        "symbol", "last_month", F.transform("_rows", lambda r: r["features"]).alias("sequence")
    )


def score_next(latest: DataFrame, models: DataFrame, as_of: dt.date) -> DataFrame:
    """Up probability of each symbol's latest sequence and the call for the month after ``as_of``."""
    joined = latest.join(models.select("symbol", "coefficients", "intercept"), "symbol")
    dot = F.aggregate(
        F.zip_with(F.flatten("sequence"), "coefficients", lambda x, w: x * w), F.lit(0.0), lambda acc, v: acc + v
    )
    p = 1.0 / (1.0 + F.exp(-(dot + F.col("intercept"))))
    return joined.select(
        "symbol",
        month_shift(F.lit(as_of), 1).alias("prediction_date"),
        F.when(p >= 0.5, F.lit("up")).otherwise(F.lit("down")).alias("predicted_trend"),
        p.alias("trend_probability"),
    )


class TrendPipeline:
    """The chain from monthly means to scaled sequences, split and weights."""

    def __init__(self, monthly: DataFrame):
        self.monthly = monthly
        self.labelled = label_trend(self.monthly)
        self.bounds = scale_bounds(self.labelled)
        self.scaled = apply_scaling(self.labelled, self.bounds).select("symbol", "year_month", "features", "trend")
        self.sequences = sequences(self.scaled)
        self.split = split_chronologically(self.sequences)
        self.weights = balanced_weights(self.split)


def trend_pipeline(spark: SparkSession, root: str) -> TrendPipeline:
    return TrendPipeline(monthly_means(daily_history(read_table(spark, root, "daily_bars"))))


def backtest(history: DataFrame) -> DataFrame:
    """The trend prediction made at the end of every month, each from the months up to then alone.

    Every run is a series of its own, named by run month and symbol, that holds a copy of the months it
    may see; the whole chain from gap filling to scoring then works on runs as it does on symbols. The
    copies are monthly rows, so their number is bounded by the calendar and not by the prices.
    """
    months = materialize(raw_months(history), "monthly-means")
    runs = months.select("symbol", F.col("year_month").alias("run_month"))
    name = F.concat(F.date_format(F.col("run_month").cast("date"), "yyyy-MM-dd"), "symbol").alias("symbol")
    seen = months.join(runs, "symbol").where(F.col("year_month") <= F.col("run_month"))
    # Written once: the chain reads these rows many times.
    pipe = TrendPipeline(materialize(roll_months(seen.select(name, "year_month", "open_price", "close_price", "volume")), "months-by-run"))
    split = materialize(pipe.split, "sequences-by-run")
    models = materialize(fit_classifiers(split, balanced_weights(split)), "models-by-run")  # two joins read them
    scored = score_next(last_sequences(pipe.scaled), models.where("train_rows > 0"), AS_OF).join(models.select("symbol", "train_rows"), "symbol")

    following = F.lead("close_price").over(Window.partitionBy("symbol").orderBy("year_month"))
    came = F.when(following > F.col("close_price"), "up").when(following.isNotNull(), "down")
    actual = months.select("symbol", F.col("year_month").cast("date").alias("run_month"), came.alias("actual_trend"))
    found = scored.withColumns({"run_month": F.substring("symbol", 1, 10).cast("date"), "symbol": F.expr("substring(symbol, 11)")})
    return found.join(actual, ["symbol", "run_month"]).select(
        "symbol", "run_month", month_shift("run_month", 1).alias("prediction_date"), "train_rows", "trend_probability", "predicted_trend", "actual_trend"
    )


# ------------------------------------------------------------------ jobs over the raw tables


def monthly_features(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means of the daily history with 3-month averages and volatility."""
    return trend_pipeline(spark, root).monthly


def trend_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each month labelled up (1) or down (0) by the next month's mean close."""
    return trend_pipeline(spark, root).labelled


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of up and down months per symbol."""
    labelled = trend_pipeline(spark, root).labelled
    counts = labelled.groupBy("symbol", "trend").agg(F.count(F.lit(1)).alias("months"))
    return counts.withColumn("share", F.col("months") / F.sum("months").over(Window.partitionBy("symbol")))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """The six monthly features of each symbol scaled to [0, 1]."""
    return trend_pipeline(spark, root).scaled


def sliding_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Six-month windows of scaled features labelled with the following month's trend."""
    return trend_pipeline(spark, root).sequences


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's sequences split by time into train, validation and test."""
    return trend_pipeline(spark, root).split.select("symbol", "end_month", "split")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights per symbol from the training sequences."""
    return trend_pipeline(spark, root).weights


def train_models(spark: SparkSession, root: str, model_root: str, runs_path: str) -> DataFrame:
    """Fit, save each model with its scaling bounds under a timestamped folder, and append a run
    row per symbol. Symbols without a training sequence are listed beside the models; the job fails
    when no symbol has one."""
    pipe = trend_pipeline(spark, root)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    run_id = F.md5(F.concat_ws("|", F.lit(stamp), "symbol"))
    fits = materialize(fit_classifiers(pipe.split, pipe.weights).withColumn("run_id", run_id), "trend-fits")
    if fits.isEmpty():
        raise ValueError("no symbol has a training sequence")
    untrained = pipe.monthly.select("symbol").distinct().join(fits, "symbol", "left_anti")
    untrained.write.parquet(f"{model_root.rstrip('/')}/untrained/{stamp}")
    fits.join(pipe.bounds, "symbol").write.partitionBy("symbol").parquet(f"{model_root.rstrip('/')}/trend/{stamp}")
    fits.select(
        "run_id",
        F.col("symbol").alias("series_key"),
        F.lit("trend").alias("model_kind"),
        "accuracy",
        F.lit(WINDOW_MONTHS).alias("window_size"),
        F.lit(1).alias("target_shift"),
        F.current_timestamp().alias("created_at"),
        F.concat(F.lit(f"{model_root.rstrip('/')}/trend/{stamp}/symbol="), "symbol").alias("model_path"),
    ).write.mode("append").parquet(runs_path)
    return fits


def train_trend_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: split sizes and the test accuracy of its weighted classifier."""
    base = work_dir(spark, "trend")
    fits = train_models(spark, root, f"{base}/models", f"{base}/runs")
    return fits.select("symbol", "train_rows", "validation_rows", "test_rows", "accuracy")


def latest_sequence(spark: SparkSession, root: str) -> DataFrame:
    """The last six scaled months of each symbol, the input of the next prediction."""
    return last_sequences(trend_pipeline(spark, root).scaled)


def train_and_load(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Train and save the classifiers under ``base``, and read them back from their files."""
    train_models(spark, root, f"{base}/models", f"{base}/runs")
    return saved_models(spark.read.parquet(f"{base}/runs"), f"{base}/models/trend")


def predict_next_trend(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Score each symbol's latest sequence with its saved model and scaling bounds, and append the
    call to the predictions table."""
    base = work_dir(spark, "predictions")
    models = train_and_load(spark, root, base)
    labelled = trend_pipeline(spark, root).labelled
    bounds = models.select("symbol", *[f"{c}_{end}" for end in ("min", "max") for c in FEATURES])
    predictions = score_next(last_sequences(apply_scaling(labelled, bounds)), models, as_of)
    return record_run(predictions, "trend_predictions")


def trend_model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """The saved trend model of each symbol: scaling bounds, coefficients and intercept."""
    models = train_and_load(spark, root, work_dir(spark, "trend"))
    bounds = [F.array(*[f"{c}_{end}" for c in FEATURES]).alias(f"feature_{end}") for end in ("min", "max")]
    return models.select("symbol", *bounds, "coefficients", "intercept")


def backtest_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """The monthly trend job replayed over the stored history, each run against what came after it.

    The predictions are appended to the ``trend_backtests`` table.
    """
    return record_run(backtest(backfill_daily_history(spark, root)), "trend_backtests")
