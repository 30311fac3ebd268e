"""Measure feature drift between the click model's training data and its scoring requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.ml.features import (
    CELL_COLUMNS,
    bucketize_price,
    build_examples,
    price_borders,
)
from adtally.ml.prediction import is_scorable
from adtally.scratch import stage


def feature_drift(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute per-feature drift between the training ``events`` and the scorable ``requests``.

    ``distance`` is the total variation distance: the fraction of requests whose value would have to
    change for the distributions to match. It is null if either side is empty. ``unseen_requests``
    counts requests with a value that appears in no event. Prices are compared using the model's
    bins, plus underflow and overflow bins for prices outside the training range.
    """
    price_bin = _price_bin(events)
    request_values_df = _feature_values(requests.filter(is_scorable()), price_bin, True)
    combined_df = _feature_values(build_examples(events), price_bin, False).union(
        request_values_df
    )
    counts_df = stage(
        combined_df.groupBy("feature", "value").agg(
            F.count_if(~F.col("is_request")).alias("seen"),
            F.count_if("is_request").alias("asked"),
        )
    )
    single_feature_df = counts_df.filter(F.col("feature") == "hour_of_day")
    n_examples, n_requests = (
        F.lit(total or 0)
        for total in single_feature_df.agg(F.sum("seen"), F.sum("asked")).first()
    )
    frequency_diff = F.abs(
        F.try_divide("seen", n_examples) - F.try_divide("asked", n_requests)
    )
    return counts_df.groupBy("feature").agg(
        F.sum("asked").alias("requests"),
        F.sum(F.when(F.col("seen") == 0, F.col("asked")).otherwise(0)).alias(
            "unseen_requests"
        ),
        (F.sum(frequency_diff) / 2).alias("distance"),
    )


def _price_bin(events: DataFrame) -> Column:
    bin_edges = price_borders(events)
    price = F.col("bid_price")
    [min_price] = build_examples(events).agg(F.min(price)).first()
    return (
        F.when(price < F.lit(min_price), float("-inf"))
        .when(price > bin_edges[-1], float("inf"))
        .otherwise(bucketize_price(bin_edges))
    )


def _feature_values(df: DataFrame, price_bin: Column, is_request: bool) -> DataFrame:
    string_cols = [F.col(name).cast("string") for name in CELL_COLUMNS]
    features_df = df.withColumn("bid_price", price_bin).select(*string_cols)
    values_df = features_df.unpivot([], features_df.columns, "feature", "value")
    return values_df.withColumn("is_request", F.lit(is_request))
