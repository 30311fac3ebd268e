"""Normalize payloads, topic messages and manual requests into one validated schema.

A *submission* is one attempt to add an event. Its columns are

* ``source``, ``source_partition``, ``source_offset`` and ``received_at``: source metadata;
* ``supplied_id``: the producer's event id in lower case, if there is one;
* ``event_id``: the supplied id, or else one derived from the source metadata; null if invalid;
* the ten producer fields, cast to the event log's types;
* ``problems`` and ``original``: the validation errors and the raw input, both null if valid.

A derived id never depends on content, so identical payloads remain separate events, while a
retried task or a replayed batch assigns a submission the same id again.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import JSON_TIME_OPTIONS
from adtally.functions.identifiers import digest_to_uuid, uuid5_digest
from adtally.functions.oversized_json import simplify_if_oversized
from adtally.functions.parsing import (
    UNPARSED_FIELD,
    parse_json_fields,
    json_number,
    json_string,
)
from adtally.operators.validation import (
    VALIDATED_FIELDS,
    validate_fields,
    parse_error_map,
)
from adtally.schemas import SOURCE_METADATA_FIELDS, PRODUCER_FIELDS
from adtally.workers import ship_library

_ID_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:adtally:event")
_UNREADABLE_BODY_ERROR = "body: unreadable"


def is_valid() -> Column:
    return F.col("problems").isNull()


def from_payloads(payloads: DataFrame, source: str = "feed") -> DataFrame:
    """Build submissions from a payload feed. Feeds sharing a log need distinct ``source`` names."""
    raw_json = F.to_json(F.struct(*VALIDATED_FIELDS), {"ignoreNullFields": "false"})
    validated = validate_fields(payloads, original=raw_json)
    return _build_submissions(
        validated, source, F.lit(0), F.col("payload_id"), F.col("received_at")
    )


def from_messages(messages: DataFrame) -> DataFrame:
    """Build submissions from topic messages, deduplicating redeliveries of the same offset."""
    deduplicated = messages.select(
        "kafka_partition",
        "kafka_offset",
        "published_at",
        F.col("message_value").alias("body"),
    ).distinct()
    source_metadata = (
        F.col("kafka_partition"),
        F.col("kafka_offset"),
        F.col("published_at"),
    )
    return _build_submissions(
        _validate_json(deduplicated, VALIDATED_FIELDS), "topic", *source_metadata
    )


def from_manual_requests(requests: DataFrame) -> DataFrame:
    """Build submissions from manual JSON requests. An ``event_id`` in the body is ignored."""
    validated = _validate_json(requests, PRODUCER_FIELDS)
    return _build_submissions(
        validated, "manual", F.lit(0), F.col("request_id"), F.col("received_at")
    )


def reassign_colliding_ids(submissions: DataFrame, has_collision: Column) -> DataFrame:
    """Assign a new id, derived from the current one, to rows matching ``has_collision``."""
    digest = F.when(has_collision, uuid5_digest(_ID_NAMESPACE, F.col("event_id")))
    hashed = submissions.withColumn("digest", digest)
    return hashed.withColumn(
        "event_id", F.coalesce(digest_to_uuid("digest"), "event_id")
    )


def build_quarantine_rows(submissions: DataFrame) -> DataFrame:
    """Return invalid submissions as quarantine rows with the raw input and per-field errors."""
    field_errors = parse_error_map(F.col("problems")).alias("faults")
    return submissions.filter(~is_valid()).select(
        *SOURCE_METADATA_FIELDS, "original", field_errors
    )


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize events to JSON messages keyed by id. :func:`decode_messages` reads them back."""
    return events.select(
        F.col("event_id").alias("message_key"),
        F.to_json(F.struct(*VALIDATED_FIELDS), JSON_TIME_OPTIONS).alias(
            "message_value"
        ),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Deserialize messages, with an ``outcome`` of ``unreadable``, ``invalid`` or ``valid``.

    Event fields are null unless the message is valid.
    """
    is_unreadable = F.col("problems") == _UNREADABLE_BODY_ERROR
    outcome = (
        F.when(is_valid(), "valid")
        .when(is_unreadable, "unreadable")
        .otherwise("invalid")
    )
    return from_messages(messages).select(
        F.col("source_partition").alias("kafka_partition"),
        F.col("source_offset").alias("kafka_offset"),
        outcome.alias("outcome"),
        F.col("supplied_id").alias("event_id"),
        *[F.when(is_valid(), F.col(name)).alias(name) for name in PRODUCER_FIELDS],
    )


def _build_submissions(
    validated: DataFrame,
    source: str,
    partition: Column,
    offset: Column,
    received_at: Column,
) -> DataFrame:
    source_key = F.concat_ws(
        "/", F.lit(source), partition, offset, F.unix_micros(received_at)
    )
    supplied_id = F.when(is_valid(), F.col("event_id"))
    digest = F.when(
        is_valid() & F.isnull("event_id"), uuid5_digest(_ID_NAMESPACE, source_key)
    )
    return validated.withColumn("digest", digest).select(
        F.lit(source).alias("source"),
        partition.cast("long").alias("source_partition"),
        offset.alias("source_offset"),
        received_at.alias("received_at"),
        supplied_id.alias("supplied_id"),
        F.coalesce(supplied_id, digest_to_uuid("digest")).alias("event_id"),
        *PRODUCER_FIELDS,
        "problems",
        "original",
    )


def _validate_json(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse ``field_names`` from the JSON in ``body`` and validate them as payload fields."""
    columns = {
        name: F.lit(None).cast("string")
        for name in VALIDATED_FIELDS
        if name not in field_names
    }
    type_mismatch_conditions = {}
    for name in field_names:
        path = f"object.{name}"
        columns[name] = json_number(path) if name == "bid_price" else json_string(path)
        is_present = f"if(isnull({path}), isnotnull(object.{UNPARSED_FIELD}), NOT is_variant_null({path}))"
        type_mismatch_conditions[name] = f"isnull({name}) AND {is_present}"
    ship_library(df.sparkSession)
    parsed = (
        df.withColumn("parsable", simplify_if_oversized(F.col("body")))
        .withColumn("object", parse_json_fields(F.col("parsable"), field_names))
        .withColumns(columns)
    )
    errors = F.when(F.isnull("object"), _UNREADABLE_BODY_ERROR).otherwise(
        F.col("problems")
    )
    return validate_fields(parsed, F.col("body"), type_mismatch_conditions).withColumn(
        "problems", errors
    )
