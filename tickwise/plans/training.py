"""Jobs over stored chart responses: bar history, training examples and models."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import bars as bar_ops
from tickwise.operators import features, svm
from tickwise.plans.ticks import load_stored_model
from tickwise.plans.ticks import ticks as decoded_ticks
from tickwise.session import prepare_session, run_dir, shared_dir, stored
from tickwise.sources import tables

DEFAULT_END_DAY = "2026-03-08"
DEFAULT_MODEL = "trend-svm-01"


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return tables.read_table(spark, base_dir, "bar_responses")


def bar_history(
    spark: SparkSession, base_dir: str, end_day: str = DEFAULT_END_DAY, days: int = 30
) -> DataFrame:
    """Minute bars of the last ``days`` days per symbol: symbol, day, pos, minute, average."""
    return bar_ops.load_bars(responses(spark, base_dir), end_day, days)


def forward_label(spark: SparkSession, base_dir: str, horizon: int = 10) -> DataFrame:
    """Bars labelled 1 when the average ``horizon`` bars later is strictly higher."""
    return features.forward_label(bar_history(spark, base_dir), horizon)


def rolling_features(spark: SparkSession, base_dir: str, lookback: int = 30) -> DataFrame:
    """Trailing mean, variance and trend of each bar's last ``lookback`` bars."""
    return features.rolling_features(bar_history(spark, base_dir), lookback)


def training_set(
    spark: SparkSession, base_dir: str, end_day: str = DEFAULT_END_DAY,
    lookback: int = 30, horizon: int = 10,
) -> DataFrame:
    """Training examples: trailing features, normalised features and forward label."""
    return features.training_set(bar_history(spark, base_dir, end_day), lookback, horizon)


def training_set_first_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-frame examples: every row of a symbol carries the features of its first
    30 bars (the fixed-frame training variant), with each bar's forward label."""
    return features.training_set_first_frame(bar_history(spark, base_dir))


def cv_folds(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Stratified, unshuffled cross-validation folds of the training examples."""
    return features.cv_folds(training_set(spark, base_dir), k)


def _scored(examples: DataFrame, model: svm.SigmoidModel) -> DataFrame:
    return svm.predict(examples, model, features.NORMALISED, normalise=False)


def batch_predict(spark: SparkSession, base_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Training examples scored with a stored model: symbol, day, pos, decision, prediction."""
    model = load_stored_model(spark, base_dir, model_name)
    return _scored(training_set(spark, base_dir), model).select(
        "symbol", "day", "pos", "decision", "prediction"
    )


def model_store(spark: SparkSession, base_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Save a stored model to a folder, load it back in a separate session and score
    the training examples with the loaded model."""
    model = load_stored_model(spark, base_dir, model_name)
    path = os.path.join(run_dir(spark, "model_store"), model_name)
    svm.save_model(spark, model, path)
    other = spark.newSession()
    loaded = svm.read_model(other, path, model_name)
    return _scored(training_set(spark, base_dir), loaded).select(
        "symbol", "day", "pos", "decision", "prediction"
    )


def model_scoring_job(spark: SparkSession, base_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Write a stored model's predictions for all training examples to a table."""
    model = load_stored_model(spark, base_dir, model_name)
    scored = _scored(training_set(spark, base_dir), model).select(
        "symbol", "day", "pos", "label", "decision", "prediction"
    )
    path = os.path.join(run_dir(spark, "model_scoring"), "predictions")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bar_history_refresh(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the newest successful response of each symbol and day into a minute-bar
    table partitioned by day, and return the table.

    Newer responses replace the rows of their day; running again changes nothing.
    """
    path = table or os.path.join(run_dir(spark, "bar_history"), "bars")
    bar_ops.refresh_bar_table(spark, responses(spark, base_dir), path)
    return bar_ops.read_bar_table(spark, path)


def tick_bar_job(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Minute bars built from the collected ticks, for training without chart responses.

    The table is partitioned by day. Running again adds the bars that new ticks change,
    late ones included. Columns: symbol, day, minute, average, high, low, open, close, ticks."""
    path = table or os.path.join(run_dir(spark, "tick_bars"), "bars")
    bar_ops.update_tick_bars(spark, decoded_ticks(spark, base_dir), path)
    return bar_ops.read_tick_bars(spark, path)


def _fitted_scores(examples: DataFrame, model: svm.SigmoidModel) -> DataFrame:
    return _scored(examples, model).select("symbol", "day", "pos", "label", "decision", "prediction")


def svm_fit(spark: SparkSession, base_dir: str, c: float = 8.0, gamma: float = 2.0) -> DataFrame:
    """Fit a sigmoid-kernel classifier (penalty ``c``, kernel scale ``gamma``) on the
    training examples; in-sample decision and prediction per example. The fitted
    model (weighted vectors and intercept) is written to the shared folder."""
    from tickwise.operators import svm_fit as fitting

    examples = training_set(spark, base_dir)
    model = fitting.fit(examples, c, gamma, name="svm-fit")
    svm.save_model(spark, model, os.path.join(run_dir(spark, "svm_fit"), model.name))
    return _fitted_scores(examples, model)


def walk_forward_evaluation(
    spark: SparkSession, base_dir: str, c: float = 8.0, gamma: float = 0.125, end_day: str = DEFAULT_END_DAY
) -> DataFrame:
    """How well the classifier predicts each day's bars when it has only seen earlier days.

    A plain accuracy over the training examples flatters a model, since neighbouring bars
    share most of their frames. Columns: day, train_examples, test_examples, up_share
    (share of the day's examples that went up) and accuracy.
    """
    from tickwise.operators import svm_fit as fitting

    examples = features.training_set(bar_history(spark, base_dir, end_day), with_label_day=True)
    return fitting.walk_forward(examples, c, gamma)


def saved_models(spark: SparkSession) -> str:
    """The folder where the trainer saves models, each under its name."""
    return os.path.join(shared_dir(spark), "models")


def _search(spark: SparkSession, base_dir: str, end_day: str, name: str):
    from tickwise.operators import svm_fit as fitting

    examples = stored(training_set(spark, base_dir, end_day), "examples")
    rows, (gamma, c), weights, z = fitting.grid_search(features.with_folds(examples))
    model = fitting.to_model(name, z, weights, gamma, c)
    path = os.path.join(saved_models(spark), name)
    svm.save_model(spark, model, path)
    table = spark.createDataFrame(
        [(g, cc, acc, (g, cc) == (gamma, c)) for g, cc, acc in rows],
        "gamma double, c double, mean_accuracy double, best boolean",
    )
    return table, examples, path


def svm_grid_search(spark: SparkSession, base_dir: str, end_day: str = DEFAULT_END_DAY) -> DataFrame:
    """Five-fold cross-validated accuracy of each (gamma, C) of the grid; the best
    pair is refit on all examples and saved."""
    table, _, _ = _search(spark, base_dir, end_day, "trend-svm-search")
    return table


def trend_model_training(
    spark: SparkSession, base_dir: str, model_name: str = "trend-svm", end_day: str = DEFAULT_END_DAY
) -> DataFrame:
    """The trainer: examples from stored chart responses, grid search, refit, save
    under ``model_name``, then in-sample predictions of the saved model."""
    _, examples, path = _search(spark, base_dir, end_day, model_name)
    # The stream job loads the model from this folder; read it back the same way.
    model = svm.read_model(spark.newSession(), path, model_name)
    return _scored(examples, model).select("symbol", "day", "pos", "label", "prediction")
