"""Distributed alternatives to window functions for groups too large for a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.joins import join_group_columns
from adtally.scratch import checkpoint, stage


def number_rows(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order_by``, per ``within`` group if given.

    Rows are numbered within each partition after a distributed sort. Only one summary row per
    partition is collected to the driver to convert those numbers to global positions.
    """
    sorted_df = checkpoint(
        df.orderBy(*within, *order_by).withColumns(
            {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (stats[-1][0] + 1 if stats else 1)
    for (part_id, min_row_id, _), start in zip(
        stats, accumulate((s[2] for s in stats), initial=1)
    ):
        offsets[part_id] = start - min_row_id
    position = F.col("_row") + F.get(F.lit(offsets), F.col("_part"))
    numbered = sorted_df.select(*df.columns, position.alias("position"))
    if not within:
        return numbered
    group_starts = stage(
        numbered.groupBy(*within).agg(F.min("position").alias("_start"))
    )
    return join_group_columns(numbered, group_starts, *within).select(
        *df.columns, (F.col("position") - F.col("_start") + 1).alias("position")
    )


def running_sum(df: DataFrame, order_by: Sequence[str], column: str) -> DataFrame:
    """Add the cumulative sum (``reached``) and grand total (``total``) of an integer ``column``.

    Rows are summed within each partition after a distributed sort by ``order_by``. Only one sum
    per partition is collected to the driver to compute each partition's starting offset.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_part", F.spark_partition_id())
    )
    part_sums = dict(sorted_df.groupBy("_part").agg(F.sum(column)).collect())
    part_ids = range(max(part_sums, default=0) + 1)
    *offsets, total = accumulate(
        (part_sums.get(part_id, 0) for part_id in part_ids), initial=0
    )
    window = Window.partitionBy("_part").orderBy(*order_by)
    local_sum = F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sum = local_sum + F.get(F.lit(offsets), F.col("_part"))
    return sorted_df.select(
        *df.columns,
        cumulative_sum.alias("reached"),
        F.lit(total).cast("long").alias("total")
    )


def with_previous_row(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``previous``, the preceding row by ``order_by`` as a struct (null for the first row)."""
    numbered = number_rows(df, order_by)
    shifted = numbered.select(
        (F.col("position") + 1).alias("position"),
        F.struct(*df.columns).alias("previous"),
    )
    return numbered.join(shifted, "position", "left").drop("position")
