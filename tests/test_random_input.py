"""Fuzz tests that compare parsing results with Python's standard library parsers.

All inputs, including the deliberately corrupted text, are synthetic.
"""

import json
import math
import random
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from adtally import schemas
from adtally.operators.submissions import decode_messages
from adtally.operators.validation import (
    ALLOWED_VALUES,
    VALIDATED_FIELDS,
    MAX_LENGTH,
    coerce_payloads,
)
from tests.support import make_producer_fields, make_df, message, payload, rows, uid

NUM_CASES = 20_000

JSON_VALUES = [
    *("null", "true", "0", "-0", "-0.0", "7", "1E2", "25e-5", "1e999", "1" + "0" * 40),
    *(
        "0." + "0" * 50 + "1",
        "1.23455",
        "999999.99995",
        '""',
        '"1"',
        '"null"',
        '"\\u0000"',
    ),
    *(
        '"\\ud83d\\udcfa"',
        '"\\/"',
        "[]",
        "{}",
        '[{"a":[1]}]',
        '{"a":1,"a":2}',
        '[{"":1,"":1}]',
    ),
    '{"a":{"b":1,"b":2},"c":3}',
]


def corrupt_text(rng: random.Random, text: str, alphabet: str) -> str:
    """Return ``text`` with up to two characters deleted, inserted or replaced."""
    for _ in range(rng.randrange(3)):
        index = rng.choice(
            [0, len(text), rng.randrange(len(text)), rng.randrange(len(text))]
        )
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randrange(2) :]
        )
    return text


def price_of(value: float) -> Decimal | None:
    if not abs(value) < 10**7:
        return None
    rounded = Decimal(repr(value)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**6 else None


def instant_of(text: str) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    try:
        timestamp = datetime.fromisoformat(
            text if re.fullmatch(pattern, text, re.ASCII) else ""
        )
    except ValueError:
        return None
    timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return timestamp if abs(timestamp.utcoffset()) < timedelta(hours=16) else None


def parse_field(name: str, value: object) -> object:
    """Convert a JSON field to its event log type, or return ``None`` if it fails validation."""
    if name == "bid_price":
        return price_of(value) if isinstance(value, float) else None
    if not isinstance(value, str):
        return None
    if name == "event_time":
        return instant_of(value)
    if name == "event_id":
        is_uuid = re.fullmatch(
            "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", value.lower()
        )
        return value.lower() if is_uuid else None
    is_valid = (
        value in ALLOWED_VALUES[name]
        if name in ALLOWED_VALUES
        else len(value) <= MAX_LENGTH[name]
    )
    return value if is_valid else None


def decoded(text: str) -> tuple:
    nulls = (None,) * len(VALIDATED_FIELDS)
    try:
        fields = json.loads(text, parse_int=float)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "unreadable", *nulls
    values = [parse_field(name, fields.get(name)) for name in VALIDATED_FIELDS]
    required = values if fields.get("event_id") is not None else values[1:]
    return ("invalid", *nulls) if None in required else ("valid", *values)


def coerce_values(spark, field: str, values: list) -> list:
    payloads = [
        payload(payload_id, **{field: value}) for payload_id, value in enumerate(values)
    ]
    coerced_df = coerce_payloads(make_df(spark, schemas.PAYLOADS, payloads))
    return [value for _, value in rows(coerced_df, "payload_id", field)]


def find_mismatches(inputs: list, actual: list, reference_fn) -> list:
    pairs = zip(inputs, actual, strict=True)
    return [
        (value, result) for value, result in pairs if result != reference_fn(value)
    ][:5]


def test_prices_at_and_near_ties_round_half_up_from_shortest_repr(spark):
    rng = random.Random(1)
    ties = [
        (rng.randrange(10 ** rng.randint(1, 10)) * 10 + 5) / 10**5
        for _ in range(NUM_CASES)
    ]
    prices = [
        rng.choice([-1, 1]) * math.nextafter(tie, rng.choice([0, tie, math.inf]))
        for tie in ties
    ]
    prices += [odd * 2.0**power for odd in range(1, 64, 2) for power in range(-30, 21)]
    assert (
        find_mismatches(prices, coerce_values(spark, "bid_price", prices), price_of)
        == []
    )


def test_timestamp_parsing_matches_reference_parser(spark):
    rng = random.Random(2)
    dates = ["2024-02-29", "2025-12-31", "1900-02-28", "1582-10-10"]
    suffixes = ["", "Z", ".5Z", ".123456", "+15:59", "-00:00", ".000001-09:30"]
    timestamps = [
        corrupt_text(
            rng,
            f"{rng.choice(dates)}T23:59:59{rng.choice(suffixes)}",
            "0123469 TZz+-:.\n٣",
        )
        for _ in range(NUM_CASES)
    ]
    assert (
        find_mismatches(
            timestamps, coerce_values(spark, "event_time", timestamps), instant_of
        )
        == []
    )


def test_message_decoding_matches_strict_json_parser(spark):
    rng, bodies = random.Random(3), []
    for _ in range(NUM_CASES):
        fields = {
            name: json.dumps(value)
            for name, value in make_producer_fields(event_id=uid(0xA)).items()
        }
        fields[rng.choice([*fields, *["extra"] * 9])] = rng.choice(JSON_VALUES)
        pairs = rng.sample(sorted(fields.items()), len(fields))
        text = "{" + ",".join(f'"{name}":{value}' for name, value in pairs) + "}"
        # A lone surrogate is not valid Unicode text, so don't corrupt bodies with surrogate escapes.
        bodies.append(
            text
            if "\\ud" in text
            else corrupt_text(rng, text, '{}[]",:\\ \n\t\f\0/-.e0é')
        )
    messages_df = make_df(
        spark, schemas.MESSAGES, map(message, range(NUM_CASES), bodies)
    )
    actual = [row[2:] for row in rows(decode_messages(messages_df))]
    assert {outcome for outcome, *_ in actual} == {"valid", "invalid", "unreadable"}
    assert find_mismatches(bodies, actual, decoded) == []
