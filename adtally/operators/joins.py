"""Skew-tolerant joins of group-level aggregates back to their rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_group_columns(
    df: DataFrame, groups: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups``, which has only one or a few rows per join key.

    Spark broadcasts ``groups`` if it is small. Otherwise adaptive query execution can split a
    skewed key, but only if the join shares its partitioning with no upstream or downstream
    operator. A null-safe join uses its own partitioning expressions, so it always qualifies.
    """
    aliases = {key: f"_{key}" for key in keys}
    conditions = [F.equal_null(*key_pair) for key_pair in aliases.items()]
    return df.join(groups.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
