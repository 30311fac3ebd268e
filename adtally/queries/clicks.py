"""Queries for click model training, evaluation and scoring."""

import sys
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import timestamp_literal
from adtally.ml import drift, evaluation, features
from adtally.ml.prediction import score_requests
from adtally.ml.registry import ModelRegistry
from adtally.ml.training import BoostingParams, train_click_model, train_on_cells
from adtally.queries.common import BATCH_CUTOFF
from adtally.schemas import FEATURE_LAYOUT, PREDICTION_REQUESTS, PREDICTIONS
from adtally.scratch import checkpoint, new_scratch_path
from adtally.session import run_concurrently
from adtally.sources.dataset import read_events, read_table, table_path
from adtally.sources.parquet import read_parquet, stream_parquet, write_parquet
from adtally.streaming.replay import prepare_stream_source
from adtally.streaming.runner import await_streams
from adtally.streaming.scoring import serve_predictions

# Default start of the holdout period. Events at or after this time are excluded from training.
HOLDOUT_START = datetime(2025, 11, 7, tzinfo=UTC)


def click_features(spark: SparkSession, folder: str) -> DataFrame:
    """Label and one-hot encode each event, persisting the feature layout for later scoring."""
    events = read_events(spark, folder)
    layout_path = new_scratch_path(spark, "feature-layout")
    write_parquet(features.feature_layout(events), layout_path)
    return features.one_hot_slots(
        events, read_parquet(spark, layout_path, FEATURE_LAYOUT)
    )


def click_model_train(
    spark: SparkSession, folder: str, *, version: str = "v1"
) -> DataFrame:
    """Train on all events, save and reload the model, and return each event's click probability."""
    events = read_events(spark, folder)
    model = _create_registry_with_model(events, version).load(version)
    return model.score(features.build_examples(events)).select(
        "event_id",
        "label",
        "click_probability",
        F.lit(model.version).alias("model_version"),
    )


def click_predict(
    spark: SparkSession, folder: str, *, version: str = "v1"
) -> DataFrame:
    """Score all prediction requests with the saved model."""
    model = _create_registry_with_model(read_events(spark, folder), version).load(
        version
    )
    return score_requests(model, read_table(spark, folder, "prediction_requests"))


def stream_click_predict(
    spark: SparkSession, folder: str, *, version: str = "v1"
) -> DataFrame:
    """Score prediction requests in streaming micro-batches and return the stored predictions."""
    registry = _create_registry_with_model(read_events(spark, folder), version)
    requests_path = table_path(folder, "prediction_requests")
    source_dir, files_per_batch = prepare_stream_source(
        spark, requests_path, PREDICTION_REQUESTS
    )
    requests = stream_parquet(spark, source_dir, PREDICTION_REQUESTS, files_per_batch)
    output_dir = new_scratch_path(spark, "answers")
    checkpoint_dir = new_scratch_path(spark, "progress")
    await_streams(
        serve_predictions(
            registry, requests, output_dir, checkpoint_dir, version=version
        )
    )
    return read_parquet(spark, output_dir, PREDICTIONS).drop("predicted_ctr")


def click_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved model's feature importances."""
    return (
        _create_registry_with_model(read_events(spark, folder), "v1")
        .load()
        .feature_importance()
    )


def click_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-feature drift between training events and prediction requests."""
    requests = read_table(spark, folder, "prediction_requests")
    return drift.feature_drift(read_events(spark, folder), requests)


def click_model_retrain(
    spark: SparkSession, folder: str, *, cutoff: datetime = BATCH_CUTOFF
) -> DataFrame:
    """Train v1 on arrivals up to ``cutoff`` and v2 on all events, then reload and summarize both."""
    events = read_events(spark, folder)
    training_sets = {
        "v1": events.filter(F.col("created_at") <= timestamp_literal(cutoff)),
        "v2": events,
    }
    training_tasks = [
        partial(train_click_model, train_df) for train_df in training_sets.values()
    ]
    registry = ModelRegistry(spark, new_scratch_path(spark, "models"))
    for version, model in zip(training_sets, run_concurrently(spark, *training_tasks)):
        registry.publish(model, version)

    def summarize_model(version: str) -> DataFrame:
        model = registry.load(version)
        train_stats = model.trained_on
        return evaluation.log_loss(model, training_sets[version]).select(
            F.lit(version).alias("model_version"),
            F.lit(train_stats.events).cast("long").alias("training_events"),
            F.lit(train_stats.clicks).cast("long").alias("training_clicks"),
            F.timestamp_micros(F.lit(train_stats.newest_micros).cast("long")).alias(
                "trained_through"
            ),
            F.lit(model.layout.count()).alias("feature_count"),
            F.lit(version == registry.current_version()).alias("is_current"),
            "log_loss",
        )

    v1_df, v2_df = run_concurrently(
        spark, lambda: summarize_model("v1"), lambda: summarize_model("v2")
    )
    return v1_df.union(v2_df).filter(F.col("training_events") > 0)


def click_model_holdout(
    spark: SparkSession, folder: str, *, start: datetime = HOLDOUT_START
) -> DataFrame:
    """Score events at or after ``start`` with a model trained on earlier events.

    The holdout ROC AUC and log loss are printed to standard error;
    :func:`click_model_scorecard` returns them as a DataFrame.
    """
    train_df, holdout_df = _split_train_holdout(read_events(spark, folder), start)
    model = train_click_model(train_df)
    metrics = evaluation.evaluate_model(model, holdout_df).first()
    print(
        f"Held out: ROC AUC {metrics.roc_auc}, log loss {metrics.log_loss}",
        file=sys.stderr,
    )
    scored = model.score(features.build_examples(holdout_df)).filter(
        F.lit(model.trained_on.events > 0)
    )
    return scored.select("event_id", "label", "click_probability")


def click_model_scorecard(
    spark: SparkSession, folder: str, *, start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return ROC AUC, log loss and calibration for holdout events at or after ``start``."""
    train_df, holdout_df = _split_train_holdout(read_events(spark, folder), start)
    return evaluation.evaluate_model(train_click_model(train_df), holdout_df)


def click_model_calibration(
    spark: SparkSession, folder: str, *, start: datetime = HOLDOUT_START
) -> DataFrame:
    """Compare predicted and observed click rates from ``start`` onward, in 1% probability bins."""
    train_df, holdout_df = _split_train_holdout(read_events(spark, folder), start)
    return evaluation.calibration(train_click_model(train_df), holdout_df)


def click_model_rounds(
    spark: SparkSession,
    folder: str,
    *,
    start: datetime = HOLDOUT_START,
    trees: int = 50,
) -> DataFrame:
    """Return training and holdout loss every ten boosting rounds, for tuning the tree count."""
    is_holdout = (F.col("event_time") >= timestamp_literal(start)).alias("held_out")
    events = read_events(spark, folder)
    bin_edges = features.price_borders(events.filter(~is_holdout))
    cells = checkpoint(features.count_cells(events, bin_edges, is_holdout))
    model = train_on_cells(
        cells.filter("NOT held_out"),
        bin_edges,
        BoostingParams(trees, depth=2, step=0.1),
    )
    return evaluation.learning_curve(model, cells, list(range(10, trees + 1, 10)))


def campaign_expected_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign's actual clicks with the clicks predicted for its inventory."""
    events = read_events(spark, folder)
    return evaluation.expected_clicks(train_click_model(events), events)


def _create_registry_with_model(events: DataFrame, version: str) -> ModelRegistry:
    registry = ModelRegistry(
        events.sparkSession, new_scratch_path(events.sparkSession, "models")
    )
    registry.publish(train_click_model(events), version)
    return registry


def _split_train_holdout(
    events: DataFrame, start: datetime
) -> tuple[DataFrame, DataFrame]:
    is_training = F.col("event_time") < timestamp_literal(start)
    return events.filter(is_training), events.filter(~is_training)
