"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.scratch import stage, workspace
from adtally.session import defaulting

StageFn = Callable[[DataFrame], DataFrame]

_STAGING_SETTINGS = {
    # Each step is materialised to shared storage, so its shuffle files can be deleted when it ends.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows contain whole documents, so the default batch sizes are too large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def staging_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply Spark settings for document-sized rows, unless set in the session."""
    return defaulting(spark, _STAGING_SETTINGS)


@contextmanager
def staging(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a function that materialises a DataFrame to a staging table that is removed on exit."""
    with workspace(spark) as staging_dir, staging_settings(spark):
        yield partial(stage, folder=staging_dir)


def text_or_empty(text_col: str) -> Column:
    """Return ``text_col`` with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_col), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix for temporary columns that no column name in ``df`` starts with."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def join_annotations(
    df: DataFrame,
    annotations_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join ``annotations_df`` to ``df`` without column name collisions.

    ``join_keys`` maps key columns of ``annotations_df`` to expressions on ``df``, compared with
    null-safe equality. The non-key annotation columns are added, replacing any existing columns of
    the same name. No other step shares the join's partitioning, so adaptive query execution can
    split a skewed key.
    """
    prefix = unused_column_prefix(df)
    prefixed_df = annotations_df.toDF(
        *(prefix + name for name in annotations_df.columns)
    )
    join_conditions = [
        F.equal_null(expr, prefix + name) for name, expr in join_keys.items()
    ]
    joined_df = df.join(prefixed_df, join_conditions, how)
    new_cols = {
        name: F.col(prefix + name)
        for name in annotations_df.columns
        if name not in join_keys
    }
    return (joined_df.withColumns(new_cols) if new_cols else joined_df).drop(
        *prefixed_df.columns
    )
