"""Jobs that watch the feed and what was published from it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions import encode
from tickwise.operators import audits, correlation, decode, drift, features, quotes, scoring, stats, svm, trades, watchlist
from tickwise.plans import ticks as tick_plans
from tickwise.plans import training, watch
from tickwise.session import run_dir
from tickwise.sources import sinks, tables


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def published_stats_audit(spark: SparkSession, base_dir: str, limit: float = 0.01) -> DataFrame:
    """Recompute each published statistics message from the ticks, and say whether its average agrees."""
    ticks = tick_plans.ticks(spark, base_dir)
    sent = decode.route_messages(tables.read_table(spark, base_dir, "stat_messages"))
    return _stored(audits.audit_stats(sent, ticks, limit), run_dir(spark, "stats-audit"))


def feed_gap_job(spark: SparkSession, base_dir: str, min_gap: str = "30 seconds") -> DataFrame:
    """Stretches in which a watched symbol got no ticks, with the polls made meanwhile and
    how many of them gave no tick."""
    responses = tables.read_table(spark, base_dir, "quote_responses")
    good = quotes.ingest_quotes(responses).select(F.col("seq").alias("request_id"), F.lit(False).alias("failed"))
    polls = responses.select("request_id", "symbol", "requested_at").dropDuplicates(["request_id"])
    polls = polls.join(good, "request_id", "left").withColumn("failed", F.coalesce("failed", F.lit(True)))
    intervals = watch.materialised_intervals(spark, base_dir)
    return _stored(audits.feed_gaps(intervals, tick_plans.ticks(spark, base_dir), polls, min_gap), run_dir(spark, "feed-gaps"))


def window_correction_job(
    spark: SparkSession, base_dir: str, size: str = "30 seconds", slide: str = "10 seconds", topic: str = schemas.WINDOW_TOPIC
) -> DataFrame:
    """Publish right statistics for windows that got ticks after they had first been
    published, to a folder of ``topic``, and return them."""
    found = stats.window_corrections(tick_plans.arrived_ticks(spark, base_dir), size, slide)
    value = encode.window_stats_value(*[F.col(c) for c in ("symbol", "window_end", "variance", "average", "trend")], F.lit(None).cast("int"))
    path = os.path.join(run_dir(spark, "window-corrections"), topic)
    sinks.write_messages(found.withColumn("value", value), topic, "parquet", path)
    return spark.read.parquet(path).select(*found.columns)


def model_backtest_job(
    spark: SparkSession, base_dir: str, size: str = "30 seconds", slide: str = "10 seconds", horizon: int = 10
) -> DataFrame:
    """How well each stored model foresaw the tick ``horizon`` places ahead, over all windows.

    Columns: model_name, windows, evaluable, up_share, score (said up and was right) and
    accuracy, as shares of the evaluable windows."""
    names = [r[0] for r in tables.read_table(spark, base_dir, "svm_models").select("model_name").distinct().collect()]
    windows = tick_plans.window_moments(spark, base_dir, size, slide)
    said = []
    for name in sorted(names):
        decision = tick_plans.load_stored_model(spark, base_dir, name).decision(svm.normalised())
        said.append(F.struct(F.lit(name).alias("model_name"), (decision > 0).cast("int").alias("prediction")))
    folder = run_dir(spark, "backtest")
    windows = _stored(
        windows.select(
            "symbol", "window_end", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
            F.lit(None).cast("int").alias("prediction"), F.array(*said).alias("said"),
        ),
        f"{folder}/windows",
    )
    aligned = scoring.align(windows.drop("said"), tick_plans.ticks(spark, base_dir), horizon).drop("prediction")
    each = aligned.join(windows.select("offset", F.inline("said")), "offset")
    return _stored(scoring.score_models(each), f"{folder}/models")


def feature_drift_job(spark: SparkSession, base_dir: str, size: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    """How far the features that the stream job gives the classifier are, day by day, from
    those of its training examples. A growing distance says that a model no longer fits.

    Columns: day, feature (average, variance or trend), windows, training_mean, window_mean and
    distance, the area between both distributions."""
    names = dict(zip(features.FEATURES, features.NORMALISED))
    given = tick_plans.window_features(spark, base_dir, size, slide)
    counts = drift.value_counts(training.training_set(spark, base_dir), given, names)
    return drift.distances(_stored(counts, run_dir(spark, "feature-drift")))


def signal_trades_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What someone would have gained who followed the published predictions: bought when a
    symbol's prediction turned to 1, and sold when it turned back to 0.

    Columns: symbol, trade_no, bought_at, buy_price, sold_at, sell_price, gain (a share)."""
    sent = decode.route_messages(tables.read_table(spark, base_dir, "stat_messages").where(F.col("topic") == schemas.WINDOW_TOPIC))
    found = trades.follow_predictions(sent, tick_plans.ticks(spark, base_dir))
    return _stored(found, run_dir(spark, "signal-trades"))


def symbol_correlation_job(spark: SparkSession, base_dir: str, end_day: str = training.DEFAULT_END_DAY, days: int = 30) -> DataFrame:
    """Which symbols move together, by the correlation of their price changes from minute to minute.

    Columns: symbol_a, symbol_b, minutes (in which both changed), correlation."""
    folder = run_dir(spark, "correlations")
    changes = _stored(correlation.minute_changes(training.bar_history(spark, base_dir, end_day, days)), f"{folder}/changes")
    return _stored(correlation.correlations(changes), f"{folder}/pairs")


def tick_recovery_job(spark: SparkSession, base_dir: str, topic: str = schemas.TICK_TOPIC) -> DataFrame:
    """Publish ticks that the tick topic lacks, taken from the stored quote responses.

    A quote of a watched symbol is missing if the topic has no tick of the symbol within half
    a poll interval of it. Messages go to a folder of ``topic`` with the quote's time; once they have
    landed, nothing is missing any more. Columns: seq, symbol, ts, price."""
    sent = watchlist.gate(watch.quote_ingest(spark, base_dir), watch.materialised_intervals(spark, base_dir))
    lost = audits.missing_ticks(sent, tick_plans.ticks(spark, base_dir))
    value = encode.tick_value(F.col("symbol"), F.col("price"), F.col("ts"))
    messages = lost.select(
        "*", F.col("ts").alias("timestamp"), F.lit(0).alias("timestamp_type"),
        F.encode("symbol", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
    )
    path = os.path.join(run_dir(spark, "tick-recovery"), topic)
    sinks.write_messages(messages, topic, "parquet", path)
    return spark.read.parquet(path).select(*lost.columns)
