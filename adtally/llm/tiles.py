"""Blockwise comparison of rows in large groups, without materialising a row per pair."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import join_group_columns
from adtally.workers import ship_library

# Sum loads as exact decimals so that a retried task produces the same block assignment.
_LOAD_TYPE = "decimal(18, 9)"


def map_tiles(
    df: DataFrame,
    row_load: Column,
    compare_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to tiles of bounded size that cover each candidate pair exactly once.

    Each row has an ``id``, a bucket (``shelf``) and a target bucket (``other``), which may be the
    same. It is paired with the rows in the target bucket that target its own bucket. Each side is
    hash-partitioned into blocks, and ``row_load`` is the fraction of a block that a row takes up.
    A tile contains either two blocks, flagged ``on_left`` and ``on_right``, or a single block with
    both flags set.
    """
    ship_library(df.sparkSession)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare_fn(tile)

    n_blocks = F.ceil(F.sum(row_load.cast(_LOAD_TYPE))).cast("long")
    block_counts_df = df.groupBy("shelf", "other").agg(n_blocks.alias("blocks"))
    bucket_pairs_df = block_counts_df.join(
        block_counts_df.toDF("other", "shelf", "other_blocks"), ["shelf", "other"]
    )
    own_block = F.struct("shelf", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    other_block = F.struct(F.col("other").alias("shelf"), "block")
    return (
        join_group_columns(df, bucket_pairs_df, "shelf", "other")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
        .select(
            *(name for name in df.columns if name != "shelf"),
            (own_block <= other_block).alias("on_left"),
            (own_block >= other_block).alias("on_right"),
            F.least(own_block, other_block).alias("left_block"),
            F.greatest(own_block, other_block).alias("right_block"),
        )
        .groupBy("left_block", "right_block")
        .applyInArrow(compare_tile, schema)
    )
