"""Exact deduplication of documents by text content."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import (
    join_annotations,
    unused_column_prefix,
    lower_ascii,
    staging,
    text_or_empty,
)
from adtally.operators.joins import join_group_columns
from adtally.scratch import stage

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def hash_128(content: Column) -> Column:
    return F.unhex(F.md5(content))


def normalise_text(text_col: str, ignore_case: bool) -> Column:
    """Replace null text with an empty string and, if ``ignore_case``, lowercase ASCII letters."""
    return (
        lower_ascii(text_or_empty(text_col)) if ignore_case else text_or_empty(text_col)
    )


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ignore_case: bool = False,
    keep: Literal["smallest", "largest"] = "smallest",
    content_hash: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Add ``keep_id`` (the id retained for the row's text), ``group_size`` and ``kept``.

    Rows are grouped by ``content_hash``. Only groups with multiple rows are compared byte for byte,
    which prevents hash collisions from merging different texts. Groups are counted by partial
    aggregation and are never collected into a single task.

    Null and empty texts are equal. Rows that share an id are one document: each counts towards
    ``group_size``, and all get the same annotations (if their texts differ, a group that retains
    the id takes precedence). A row with a null id is kept and forms its own group.
    """
    content = normalise_text(text_col, ignore_case)
    groups_df = _find_duplicate_groups(
        docs, id_col, content, _KEEP_AGGREGATES[keep], content_hash
    ).drop("repeats")
    annotated_df = join_annotations(docs, groups_df, {"id": F.col(id_col)}).withColumns(
        {
            "keep_id": F.coalesce("keep_id", id_col),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )
    return annotated_df.withColumn("kept", F.equal_null(id_col, "keep_id"))


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ignore_case: bool = False,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with their original columns.

    Repeated rows are returned only once.
    """
    content = normalise_text(text_col, ignore_case)
    groups_df = _find_duplicate_groups(
        docs, id_col, content, _KEEP_AGGREGATES[keep], hash_128
    )
    join_keys = {"id": F.col(id_col)}
    is_kept = F.col("id") == F.col("keep_id")
    is_repeated = F.col("repeats") > 1
    unique_df = join_annotations(
        docs, groups_df.filter(~is_kept | is_repeated).select("id"), join_keys, "anti"
    )
    repeated_ids_df = groups_df.filter(is_kept & is_repeated).select("id")
    if repeated_ids_df.isEmpty():
        return unique_df
    dedup_col = unused_column_prefix(docs)
    repeated_df = join_annotations(docs, repeated_ids_df, join_keys, "semi").withColumn(
        dedup_col, content
    )
    return unique_df.union(repeated_df.dropDuplicates([dedup_col]).drop(dedup_col))


def _find_duplicate_groups(
    docs: DataFrame,
    id_col: str,
    content: Column,
    keep_agg: Callable[[str], Column],
    content_hash: Callable[[Column], Column],
) -> DataFrame:
    """Return ``keep_id``, ``group_size`` and ``repeats`` for each id with a duplicate hash."""
    hashed_df = (
        docs.select(F.col(id_col).alias("id"), content.alias("content"))
        .filter(F.col("id").isNotNull())
        .withColumn("hash", content_hash(F.col("content")))
    )
    with staging(docs.sparkSession) as stage_fn:
        duplicate_hashes_df = stage_fn(
            hashed_df.groupBy("hash").count().filter("count > 1").select("hash")
        )
        candidates_df = stage_fn(
            join_group_columns(hashed_df, duplicate_hashes_df, "hash")
        )
        groups_df = candidates_df.groupBy("hash", "content").agg(
            keep_agg("id").alias("keep_id"), F.count("*").alias("group_size")
        )
        annotation = F.struct(
            (F.col("id") != F.col("keep_id")).alias("goes"), "keep_id", "group_size"
        )
        return stage(
            join_group_columns(candidates_df, groups_df, "hash", "content")
            .groupBy("id")
            .agg(F.min(annotation).alias("marks"), F.count("*").alias("repeats"))
            .select("id", "marks.keep_id", "marks.group_size", "repeats")
        )
