"""Streaming click prediction."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adtally.ml.prediction import score_requests
from adtally.ml.registry import ModelRegistry
from adtally.streaming.runner import start_parquet_append


def serve_predictions(
    registry: ModelRegistry,
    requests: DataFrame,
    path: str,
    progress: str,
    every: str | None = None,
    version: str | None = None,
) -> StreamingQuery:
    """Score each request and append the prediction to the table at ``path``.

    The model is loaded once when the query starts. ``version`` defaults to the current version.
    """
    return start_parquet_append(
        score_requests(registry.load(version), requests), path, progress, every
    )
