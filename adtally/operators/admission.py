"""Deduplication by event id. A stored event takes precedence, then the first valid submission."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.schemas import SOURCE_METADATA_FIELDS
from adtally.scratch import stage


def filter_new_events(
    batch: DataFrame, stored: DataFrame, folder: str | None = None
) -> DataFrame:
    """Return ``batch`` events whose id is not in ``stored``, staging matched ids in ``folder``."""
    existing_ids = (
        stored.select("event_id").join(batch, "event_id", "left_semi").distinct()
    )
    return batch.join(stage(existing_ids, folder), "event_id", "left_anti")


def find_missing_events(
    stored: DataFrame, events: DataFrame, folder: str | None = None
) -> DataFrame:
    """Like :func:`filter_new_events`, for a full log of ``events`` that are nearly all stored.

    Only ids are compared; full rows are then fetched for the few that are missing.
    """
    stored_ids = stored.select("event_id").distinct()
    missing_ids = stage(
        events.select("event_id").join(stored_ids, "event_id", "left_anti"), folder
    )
    return events.join(missing_ids, "event_id", "left_semi")


def classify_submissions(
    submissions: DataFrame,
    stored: DataFrame,
    arrival_order: Sequence[str],
    folder: str | None = None,
) -> DataFrame:
    """Add an ``outcome`` to valid submissions, given the ``stored`` events that may share an id.

    * ``new``: the first submission, by ``arrival_order``, of an id that is not in the log;
    * ``repeat``: a later duplicate of a new submission;
    * ``already_stored``: the id is already in the log from a different source record;
    * ``replayed``: the same submission was written to the log by an earlier attempt;
    * ``displaced``: no id was supplied, and the derived id collides with another event's id.

    For the first two, ``kept_offset`` is the ``source_offset`` of the id's new submission.

    Only conflicting ids are staged in ``folder`` and joined back. They are found by aggregation
    instead of a window, so an id heavily duplicated by a faulty producer does not cause task skew.
    """
    arrival = F.struct(*arrival_order)
    source_metadata = F.struct(*SOURCE_METADATA_FIELDS)
    is_derived = F.col("supplied_id").isNull()
    submitted_ids = submissions.select(
        "event_id", F.when(~is_derived, arrival).alias("first")
    )
    conflicting_ids = (
        submitted_ids.unionByName(
            stored.select("event_id", source_metadata.alias("holder")), True
        )
        .groupBy("event_id")
        .agg(
            F.count("*").alias("parties"),
            F.min("first").alias("first"),
            F.min("holder").alias("holder"),
        )
        .filter(F.col("parties") > 1)
    )
    first_arrival = F.coalesce("first", arrival)
    outcome = (
        F.when(F.col("holder") == source_metadata, "replayed")
        .when(is_derived & (F.isnotnull("holder") | F.isnotnull("first")), "displaced")
        .when(F.col("holder").isNotNull(), "already_stored")
        .when(first_arrival == arrival, "new")
        .otherwise("repeat")
    )
    return submissions.join(stage(conflicting_ids, folder), "event_id", "left").select(
        *submissions.columns,
        outcome.alias("outcome"),
        F.when(F.col("holder").isNull(), first_arrival["source_offset"]).alias(
            "kept_offset"
        ),
    )
