"""Batch and streaming scoring of prediction requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.ml.features import CATEGORY_COLUMNS, NUMERIC_COLUMNS
from adtally.ml.model import ClickModel


def is_scorable() -> Column:
    """Check that a request has no null features, a finite price and an hour from 0 to 23."""
    scorable = (F.abs("bid_price") < float("inf")) & F.col("hour_of_day").between(0, 23)
    for name in CATEGORY_COLUMNS:
        scorable &= F.col(name).isNotNull()
    return scorable


def score_requests(model: ClickModel, requests: DataFrame) -> DataFrame:
    """Return one row per request, with status ``scored``, or ``rejected`` and null scores.

    See :func:`is_scorable` for the validation rules. An unseen category matches no known category.

    ``click_probability`` is the share of clicks among events with the same features.
    ``predicted_ctr`` converts it to clicks per impression: the odds of a click, divided by the
    share of impressions among non-click training events.
    """
    is_valid = is_scorable()
    # Score rejected requests too, with placeholder values, so the input is scanned only once.
    sanitized = {
        name: F.when(is_valid, F.col(name)).otherwise(0) for name in NUMERIC_COLUMNS
    }
    scored = model.score(requests.withColumns({"usable": is_valid, **sanitized}))

    stats = model.trained_on
    impression_share = (
        stats.impressions / (stats.events - stats.clicks) if stats.impressions else 1.0
    )
    output_cols = {
        "click_probability": F.col("click_probability"),
        "predicted_ctr": F.exp("log_odds") / impression_share,
        "model_version": F.lit(model.version).cast("string"),
    }
    return scored.select(
        "request_id",
        F.when(F.col("usable"), "scored").otherwise("rejected").alias("status"),
        *[
            F.when(F.col("usable"), column).alias(name)
            for name, column in output_cols.items()
        ],
    )
