"""Validation rules that an event must pass to be written to the event log.

No other constraints apply: prices may be zero or negative, strings may be empty, and device types
and regions are free text.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import utc_date
from adtally.functions.parsing import parse_instant, parse_price, parse_uuid
from adtally.schemas import PRODUCER_FIELDS

VALIDATED_FIELDS = ("event_id", *PRODUCER_FIELDS)

# Allowed values of the two enum fields. Matching is case- and whitespace-sensitive.
ALLOWED_VALUES = {
    "event_type": ("impression", "click", "bid"),
    "content_type": ("ctv", "mobile", "desktop"),
}

# Maximum length of each free-text field, in code points.
MAX_LENGTH = {
    "campaign_id": 50,
    "advertiser_id": 50,
    "publisher_id": 50,
    "device_id": 100,
    "device_type": 50,
    "geo_region": 50,
}

_PARSERS = {
    "event_id": parse_uuid,
    "event_time": parse_instant,
    "bid_price": parse_price,
}


def coerce_payloads(payloads: DataFrame) -> DataFrame:
    """Cast each payload's event id, event time and bid price to the event log's types.

    Unparsable values become null and are listed in ``malformed``. Missing values are not listed.
    """
    malformed = [
        F.when(F.expr(_get_error_conditions(name)["malformed"]), name)
        for name in sorted(_PARSERS)
    ]
    return _add_typed_columns(payloads).select(
        "payload_id",
        _get_typed_column("event_id"),
        _get_typed_column("event_time"),
        utc_date("typed_event_time").alias("event_date"),
        _get_typed_column("bid_price"),
        F.concat_ws(",", *malformed).alias("malformed"),
    )


def validate_fields(
    df: DataFrame,
    original: Column,
    type_mismatch_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate and cast the raw :data:`VALIDATED_FIELDS`; add ``problems`` and ``original``.

    Both are null for a valid row. Otherwise ``problems`` lists every invalid field, for example
    ``event_type: not_allowed, bid_price: missing``, and ``original`` is evaluated on the raw row.
    ``type_mismatch_conditions`` maps fields to SQL conditions that detect a wrong input type.
    """
    error_exprs = []
    for name in VALIDATED_FIELDS:
        conditions = {
            "wrong_type": (type_mismatch_conditions or {}).get(name, "false"),
            **_get_error_conditions(name),
        }
        cases = [
            f"WHEN {condition} THEN '{name}: {error_code}'"
            for error_code, condition in conditions.items()
        ]
        error_exprs.append(f"CASE {' '.join(cases)} END")

    # This array is a whole-stage codegen boundary, which keeps each generated method small enough
    # to be JIT-compiled. If fused with adjacent operators, the checks would run interpreted.
    error_summary = F.expr(
        f"array_join(array_compact(array({', '.join(error_exprs)})), ', ')"
    )
    has_errors = F.col("listed") != ""
    return (
        _add_typed_columns(df)
        .withColumn("listed", error_summary)
        .withColumns(
            {
                **{name: _get_typed_column(name) for name in _PARSERS},
                "problems": F.when(has_errors, F.col("listed")),
                "original": F.when(has_errors, original),
            }
        )
        .drop("listed", *[f"typed_{name}" for name in _PARSERS])
    )


def parse_error_map(errors: Column) -> Column:
    """Parse a ``problems`` string into a map from field name to error code."""
    return F.str_to_map(errors, F.lit(", "), F.lit(": "))


def _get_error_conditions(name: str) -> dict[str, str]:
    """Map each of a field's possible error codes to the SQL condition that detects it."""
    conditions = {"missing": f"{name} IS NULL"} if name in PRODUCER_FIELDS else {}
    if name in ALLOWED_VALUES:
        conditions["not_allowed"] = (
            f"{name} NOT IN ({', '.join(map(repr, ALLOWED_VALUES[name]))})"
        )
    elif name in MAX_LENGTH:
        conditions["too_long"] = f"length({name}) > {MAX_LENGTH[name]}"
    else:
        conditions["malformed"] = f"{name} IS NOT NULL AND typed_{name} IS NULL"
    return conditions


def _add_typed_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"typed_{name}": parse(F.col(name)) for name, parse in _PARSERS.items()}
    )


def _get_typed_column(name: str) -> Column:
    return F.col(f"typed_{name}").alias(name)
