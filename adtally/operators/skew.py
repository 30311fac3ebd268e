"""Skew detection for hot keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_HOT_KEYS = 10_000
_SAMPLE_ROWS_PER_TASK = 100


def build_hot_key_condition(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> Column:
    """Build a predicate matching the most frequent keys that exceed roughly ``rows_per_task`` rows.

    Hot keys are estimated from a sample, but the predicate only chooses between two exact plans.
    With no hot keys it is constant false, so the optimizer prunes the hot-key branch.
    """
    fraction = min(_SAMPLE_ROWS_PER_TASK / rows_per_task, 1.0)
    counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(F.xxhash64(*keys)).count()
    )
    hot_keys = counts.filter(F.col("count") > rows_per_task * fraction).orderBy(
        F.desc("count")
    )
    hashes = ", ".join(
        f"{key_hash}L" for key_hash, _ in hot_keys.limit(_MAX_HOT_KEYS).collect()
    )
    return F.expr(f"xxhash64({', '.join(keys)}) IN ({hashes})" if hashes else "false")
