import json
import random
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adtally import schemas
from adtally.functions.identifiers import digest_to_uuid, uuid5_digest
from adtally.functions.oversized_json import simplify_json
from adtally.operators import submissions
from adtally.operators.validation import coerce_payloads
from adtally.session import overriding
from tests.support import (
    parse_utc,
    make_json_body,
    collect_dicts,
    make_df,
    message,
    payload,
    rows,
    uid,
)

COERCION_CASES = {
    "event_time": {
        "2026-03-01T23:30:00-08:00": parse_utc("2026-03-02 07:30"),
        "2026-03-01 10:00:00": parse_utc("10:00"),
        "2026-03-01T10:00:00.000001Z": parse_utc("10:00:00.000001"),
        "2026-03-01T15:59:00+15:59": parse_utc("00:00"),
        "2024-02-29T00:00:00Z": parse_utc("2024-02-29 00:00"),
        "2026-02-29T00:00:00Z": None,
        "0000-01-01T00:00:00Z": None,
        "2026-03-01T24:00:00Z": None,
        "2026-03-01T10:00Z": None,
        "2026-03-01T10:00:00z": None,
        "2026-03-01T10:00:00+0100": None,
        "2026-03-01T10:00:00Z\n": None,
        "٢٠٢٦-03-01T10:00:00Z": None,
        "now": None,
        "": None,
    },
    "bid_price": {
        1.23455: Decimal("1.2346"),
        -1.23455: Decimal("-1.2346"),
        5e-5: Decimal("0.0001"),
        999999.99994: Decimal("999999.9999"),
        999999.99995: None,
        float("nan"): None,
        float("-inf"): None,
    },
    "event_id": {
        uid(0xABC).upper(): uid(0xABC),
        f" {uid(1)}": None,
        uid(1)[:-1] + "g": None,
    },
}

# Synthetic malformed and edge-case message bodies, keyed by expected decoding outcome.
BODIES_BY_OUTCOME = {
    "valid": [
        f" \n{make_json_body()}\t",
        make_json_body(event_id=None, unknown={"nested": [1, {"a": None}]}),
        make_json_body(bid_price=3),
        make_json_body().replace("1.0", "1E-2"),
        make_json_body().replace("geo_region", "geo\\u005fregion"),
        '{"geo_region": "earlier", ' + make_json_body()[1:],
        make_json_body(unknown="?").replace('"?"', "9" * 1500),
        make_json_body(unknown="?").replace(
            '"?"', "[" * 12_000 + '{"a": "]"}' + "]" * 12_000
        ),
        make_json_body().replace("1.0", "1." + "0" * 1500),
        make_json_body(**{"n" * 60_000: 1}),
    ],
    "invalid": [
        "{}",
        make_json_body(campaign_id=7),
        make_json_body(device_id=True),
        make_json_body(geo_region={"name": "coast"}),
        make_json_body(bid_price="1.0"),
        make_json_body(event_id=5),
        make_json_body().replace("1.0", "1e400"),
        make_json_body().replace("1.0", "9" * 1500),
        make_json_body().replace('"coast"', "[" * 1200 + "]" * 1200),
        make_json_body().replace("campaign_id", "Campaign_Id"),
    ],
    "unreadable": [
        None,
        "",
        "null",
        make_json_body(unknown="?").replace('"?"', "[" * 1200 + "1 2" + "]" * 1200),
        make_json_body(unknown="?").replace('"?"', "[" * 1200 + "]" * 1199),
        make_json_body(unknown="?").replace('"?"', "0" * 1500),
        "7",
        make_json_body()[:-1],
        f"[{make_json_body()}]",
        make_json_body() + "x",
        make_json_body() + "]",
        make_json_body() + make_json_body(),
        f"{make_json_body()},{make_json_body()}",
        make_json_body() + ',{"event_id":1}]',
        make_json_body().replace('"', "'"),
        make_json_body().replace("1.0", "NaN"),
        make_json_body()[:-1] + ",}",
        make_json_body().replace("coast", "tab\tinside"),
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("field", COERCION_CASES)
def test_type_coercion_is_strict(spark, field, ansi):
    cases = {**COERCION_CASES[field], None: None}
    payloads = [payload(i, **{field: value}) for i, value in enumerate(cases)]
    with overriding(spark, {"spark.sql.ansi.enabled": ansi}):
        coerced_df = coerce_payloads(make_df(spark, schemas.PAYLOADS, payloads))
        assert [
            row[1:] for row in rows(coerced_df, "payload_id", field, "malformed")
        ] == [
            (expected, field if expected is None and raw is not None else "")
            for raw, expected in cases.items()
        ]


def test_quarantine_row_lists_all_errors_and_preserves_original_payload(spark):
    invalid = payload(
        1, event_type="view", campaign_id=None, device_id="x" * 101, bid_price=1e6
    )
    edge_case = payload(2, bid_price=-1.0, campaign_id="", geo_region="📺" * 50)
    validated_df = submissions.from_payloads(
        make_df(spark, schemas.PAYLOADS, [invalid, edge_case])
    )
    [quarantine_row] = collect_dicts(submissions.build_quarantine_rows(validated_df))
    assert dict(quarantine_row["faults"]) == {
        "event_type": "not_allowed",
        "campaign_id": "missing",
        "device_id": "too_long",
        "bid_price": "malformed",
    }
    assert '"event_type":"view","campaign_id":null' in quarantine_row["original"]


@pytest.mark.parametrize("outcome", BODIES_BY_OUTCOME)
def test_decode_messages_requires_single_json_object_matching_schema(spark, outcome):
    bodies = BODIES_BY_OUTCOME[outcome]
    messages_df = make_df(
        spark, schemas.MESSAGES, [message(n, body) for n, body in enumerate(bodies)]
    )
    decoded = rows(submissions.decode_messages(messages_df), "kafka_offset", "outcome")
    assert [(bodies[offset], actual) for offset, actual in decoded] == [
        (b, outcome) for b in bodies
    ]


def test_simplify_json_accepts_only_well_formed_objects():
    def empty_if_container(value):
        return type(value)() if isinstance(value, list | dict) else value

    rng, accepted_count = random.Random(1), 0
    tokens = [
        *"{}[],: ",
        '"a"',
        '"b":',
        '"c":[',
        "]}",
        "-1.5e3",
        "01",
        "null",
        '"\\x"',
        "{}",
        "[1]",
    ]
    for _ in range(40_000):
        text = (
            rng.choice(['{"k":', ""])
            + "".join(rng.choices(tokens, k=rng.randrange(7)))
            + "}"
        )
        try:
            expected = {
                key: empty_if_container(value)
                for key, value in json.loads(text).items()
            }
        except ValueError:
            expected = None
        assert json.loads(simplify_json(text) or "null") == expected, text
        accepted_count += expected is not None
    assert accepted_count > 100


def test_derived_ids_match_standard_uuid5(spark):
    names_df = spark.range(200).select(F.concat(F.lit("é/"), "id").alias("name"))
    hashed_df = names_df.withColumn(
        "digest", uuid5_digest(uuid.NAMESPACE_DNS, names_df.name)
    )
    for name, derived_id in rows(hashed_df.select("name", digest_to_uuid("digest"))):
        assert derived_id == str(uuid.uuid5(uuid.NAMESPACE_DNS, name))
