"""Ingestion audits: log completeness and accuracy, and consumer and producer health."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import utc_hour
from adtally.functions.measures import sum_where
from adtally.functions.numbers import ratio, single_bit_mask
from adtally.operators.joins import join_group_columns
from adtally.operators.ordering import with_previous_row
from adtally.scratch import stage

STATUSES = ("success", "skipped", "failed", "manual")


def latest_logged_offsets(log: DataFrame) -> DataFrame:
    """Return the highest logged offset of each topic partition as ``kafka_offset``."""
    return (
        _partition_offsets(log)
        .groupBy("kafka_partition")
        .agg(F.max("offset").alias("kafka_offset"))
    )


def audit_ingestion_log(log: DataFrame, events: DataFrame) -> DataFrame:
    """Validate the ingestion log against ``events``, returning one row per log row and finding.

    A row with status ``success`` or ``manual`` marks its event as stored. The findings are
    ``no_event_id`` (marked as stored without an id), ``unknown_event`` (an id that is not in
    ``events``) and ``claimed_again`` (marked as stored by both this row and an earlier one).

    Only ids are shuffled, and only those with a finding are joined back to the log.
    """
    is_stored = F.col("status").isin("success", "manual")
    rows_with_id = log.filter(F.col("event_id").isNotNull())
    known_ids = events.select("event_id")
    flagged_ids = stage(
        rows_with_id.groupBy("event_id")
        .agg(
            F.min(F.when(is_stored, F.col("log_id"))).alias("first"),
            F.count_if(is_stored).alias("n"),
        )
        .join(known_ids.withColumn("known", F.lit(True)), "event_id", "left")
        .filter(F.col("known").isNull() | (F.col("n") > 1))
    )
    findings = F.array(
        F.when(F.col("known").isNull(), "unknown_event"),
        F.when(is_stored & (F.col("log_id") > F.col("first")), "claimed_again"),
    )
    id_findings = rows_with_id.join(flagged_ids, "event_id").withColumn(
        "finding", F.explode(F.array_compact(findings))
    )
    missing_id_findings = log.filter(is_stored & F.col("event_id").isNull()).withColumn(
        "finding", F.lit("no_event_id")
    )
    columns = ["log_id", "finding", "event_id", "status"]
    return id_findings.select(*columns).union(missing_id_findings.select(*columns))


def filter_to_offset_gaps(
    messages: DataFrame, log: DataFrame, folder: str | None = None
) -> DataFrame:
    """Return the ``messages`` that fall within the :func:`offset_gaps` of ``log``.

    Filtering to each partition's offset bounds and anti-joining the log avoids a range join.
    """
    logged_offsets = _partition_offsets(log).withColumnRenamed("offset", "kafka_offset")
    offset_bounds = logged_offsets.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last")
    )
    return (
        join_group_columns(messages, stage(offset_bounds, folder), "kafka_partition")
        .filter(F.col("kafka_offset").between(F.col("first"), F.col("last")))
        .join(logged_offsets, ["kafka_partition", "kafka_offset"], "left_anti")
        .select(*messages.columns)
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Find the missing offset ranges between each partition's first and last logged offset.

    Offsets are packed into 64-bit bitmaps before the shuffle. The contiguous ranges in the bitmaps
    are then ordered with a distributed sort rather than in one task per topic partition.
    """
    offset = F.col("offset")
    bitmaps = (
        _partition_offsets(log)
        .groupBy("kafka_partition", offset.bitwiseAND(~63).alias("base"))
        .agg(F.bit_or(single_bit_mask(offset)).alias("logged"))
    )

    def find_boundary_bits(neighbour_mask: Column) -> Column:
        boundary_mask = F.col("logged").bitwiseAND(F.bitwise_not(neighbour_mask))
        return F.filter(
            F.sequence(F.lit(0), F.lit(63)), lambda i: F.bit_get(boundary_mask, i) == 1
        )

    range_bounds = F.arrays_zip(
        find_boundary_bits(F.shiftleft("logged", 1)).alias("first"),
        find_boundary_bits(F.shiftrightunsigned("logged", 1)).alias("last"),
    )
    logged_ranges = bitmaps.select(
        "kafka_partition", "base", F.inline(range_bounds)
    ).select(
        "kafka_partition",
        *[(F.col("base") + F.col(c)).alias(c) for c in ("first", "last")],
    )
    return (
        with_previous_row(logged_ranges, ["kafka_partition", "first"])
        .filter(F.col("kafka_partition") == F.col("previous.kafka_partition"))
        .select(
            "kafka_partition",
            (F.col("previous.last") + 1).alias("first_missing"),
            (F.col("first") - 1).alias("last_missing"),
        )
        .filter(F.col("first_missing") <= F.col("last_missing"))
        .withColumn(
            "missing_messages", F.col("last_missing") - F.col("first_missing") + 1
        )
    )


def ingestion_health(log: DataFrame) -> DataFrame:
    """Compute status counts, failure rate and the top error per topic partition and UTC hour.

    Rows without a partition, such as manual ones, are grouped under partition -1.
    """
    keys = [
        F.coalesce("kafka_partition", F.lit(-1)).alias("kafka_partition"),
        utc_hour("processed_at").alias("processed_hour"),
    ]
    error = F.when(F.col("status") == "failed", F.col("error_message")).alias("error")
    outcome_counts = log.groupBy(*keys, "status", error).count()

    status_counts = {
        status: sum_where(F.col("status") == status, "count") for status in STATUSES
    }
    return outcome_counts.groupBy("kafka_partition", "processed_hour").agg(
        F.sum("count").alias("log_rows"),
        *[count.alias(f"{status}_rows") for status, count in status_counts.items()],
        ratio(status_counts["failed"], F.sum("count")).alias("failure_rate"),
        _most_frequent("error").alias("top_error"),
    )


def rejections_by_publisher(submissions: DataFrame) -> DataFrame:
    """Compute each publisher's rejection rate and most frequent validation problems.

    Submissions without a publisher are grouped under null.
    """
    problem_counts = submissions.groupBy("publisher_id", "problems").count()
    rejected_count = sum_where(F.col("problems").isNotNull(), "count")
    return problem_counts.groupBy("publisher_id").agg(
        F.sum("count").alias("submitted"),
        rejected_count.alias("rejected"),
        ratio(rejected_count, F.sum("count")).alias("rejection_rate"),
        _most_frequent("problems").alias("top_problems"),
    )


def _most_frequent(column: str) -> Column:
    """Return the non-null ``column`` value with the highest ``count``, or the lowest such value."""
    return F.min(F.when(F.col(column).isNotNull(), F.struct(-F.col("count"), column)))[
        column
    ]


def _partition_offsets(log: DataFrame) -> DataFrame:
    return log.select("kafka_partition", F.col("kafka_offset").alias("offset")).dropna()
