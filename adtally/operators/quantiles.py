"""Exact percentiles for groups of any size, using histogram refinement instead of a full sort."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.numbers import log_scale_bucket, integer_divide
from adtally.operators.joins import join_group_columns
from adtally.scratch import stage


def exact_percentiles(
    df: DataFrame,
    key: str,
    column: str,
    percentiles: Mapping[str, int],
    max_buckets: int = 100_000,
) -> DataFrame:
    """Compute exact percentiles of an integer ``column`` per ``key``.

    ``percentiles`` maps each output column name to a percentile. Percentile p of n values is the
    value at ascending rank ceil(p * n / 100).

    The first scan counts values in buckets about 1% wide and finds the bucket containing each
    target rank. Later scans subdivide only those buckets until they are small enough to count
    individual values, usually on the second scan. No task sorts more than ``max_buckets`` rows
    per group.
    """
    values = df.select(key, F.col(column).alias("value"))
    percentile_map = F.create_map(
        *[F.lit(x) for item in percentiles.items() for x in item]
    )
    group_size = F.sum("size").over(Window.partitionBy(key))
    buckets = (
        _histogram(values, [key], log_scale_bucket(F.col("value"), per_doubling=64))
        .withColumn("group_size", group_size)
        .select("*", F.explode(percentile_map).alias("name", "percent"))
        .withColumn(
            "place", integer_divide(F.col("group_size") * F.col("percent") + 99, 100)
        )
    )

    span = F.col("high") - F.col("low")
    step = F.when(F.col("size") <= max_buckets, 1).otherwise(
        integer_divide(span, max_buckets) + 1
    )
    converged = False
    while not converged:
        ranges = stage(_find_rank_buckets(buckets, key).withColumn("step", step))
        converged = ranges.filter(F.col("step") > 1).isEmpty()
        candidates = join_group_columns(values, ranges, key).filter(
            "value BETWEEN low AND high"
        )
        sub_bucket = integer_divide(F.col("value") - F.col("low"), F.col("step"))
        buckets = _histogram(candidates, [key, "name", "place"], sub_bucket)

    aggs = [
        F.min(F.when(F.col("name") == name, F.col("low"))).alias(name)
        for name in percentiles
    ]
    return _find_rank_buckets(buckets, key).groupBy(key).agg(*aggs)


def _histogram(values: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    return values.groupBy(*keys, bucket.alias("bucket")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_rank_buckets(buckets: DataFrame, key: str) -> DataFrame:
    """Return the bucket containing each target rank, with ``place`` as the rank within it."""
    window = Window.partitionBy(key, "name").orderBy("low")
    preceding_count = F.sum("size").over(window) - F.col("size")
    return (
        buckets.withColumn("place", F.col("place") - preceding_count)
        .filter(F.col("place").between(1, F.col("size")))
        .select(key, "name", "place", "size", "low", "high")
    )
