"""Small input tables with many ties, boundary values and invalid records.

All data, including the deliberately malformed messages, is synthetic.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import parse_utc, uid

CAMPAIGNS = ["cmp-0000001"] * 4 + [
    "",
    " ",
    "A",
    "a",
    "a ",
    "é",
    "é",
    "￮",
    "📺",
    'q"\\/=,%',
]
DEVICES = (
    ["0" * 36] * 6 + ["", "D", "d", "d ", "x" * 100] + [f"unit-{n}" for n in range(12)]
)
PRICES = [
    "0",
    "-3",
    "0.0025",
    "1.0001",
    "1",
    "2.5",
    "-0.0001",
    "999999.9999",
    "-999999.9999",
]
DAYS = [
    "10-17",
    "10-18",
    "10-24",
    "10-25",
    "10-30",
    "10-31",
    "11-01",
    "11-02",
    "11-04",
    "11-07",
]
TIMES_OF_DAY = [
    "00:00",
    "03:59:59.999999",
    "04:00",
    "05:30",
    "06:30",
    "18:00",
    "23:59:59.999999",
]
LAGS = [timedelta(0)] * 3 + [
    timedelta(microseconds=-1),
    timedelta(hours=1),
    timedelta(days=7),
]

VALID_TIMESTAMPS = [
    "2025-11-01T00:00:00",
    "2025-11-01 23:30:00-08:00",
    "2025-11-02T05:29:59.999999+05:30",
    "2024-02-29T12:00:00.5Z",
    "2025-10-18T00:00:00+15:59",
    "1969-12-31T23:59:59.999999Z",
]
INVALID_VALUES = {
    "event_id": ["", "retry-17", uid(1) + "\n", uid(1).replace("-", "")],
    "event_time": [
        None,
        "",
        "2025-02-29T00:00:00Z",
        "2025-11-01T24:00:00Z",
        "2025-11-01T10:00:60Z",
        "2025-11-01T10:00:00+16:00",
        "2025-11-01T10:00:00.1234567Z",
        "2025-11-01T10:00:00Z\n",
        " 2025-11-01T10:00:00Z",
        "2025-11-01",
    ],
    "event_type": [None, "Click", "click ", ""],
    "campaign_id": [None, "📺" * 51],
    "content_type": [None, "CTV"],
    "device_id": [None, "x" * 101],
    "bid_price": [None, 999999.99995, -1e6, 1e300],
}
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    "{",
    "{} {}",
    "{}]",
    "{'a': 1}",
    "{}",
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def maybe_null(value):
        return value if rng.random() < 0.8 else None

    def make_dimensions() -> dict:
        return {
            "event_type": pick(["impression", "impression", "click", "bid"]),
            "campaign_id": pick(CAMPAIGNS),
            "advertiser_id": pick(["", "acme", "Acme"]),
            "publisher_id": pick(["", "P", "p", "￮", "📺", "news", "film", "kids"]),
            "content_type": pick(["ctv", "mobile", "desktop"]),
            "device_id": pick(DEVICES),
            "device_type": pick(["", "tv", "TV", "a=b"]),
            "geo_region": pick(["", "null", "coast"]),
        }

    def make_event(n: int) -> dict:
        time = parse_utc(f"2025-{pick(DAYS)} {pick(TIMES_OF_DAY)}")
        fields = {"event_time": time, "bid_price": Decimal(pick(PRICES))}
        return {
            "event_id": uid(n),
            **make_dimensions(),
            **fields,
            "created_at": time + pick(LAGS),
        }

    def make_payload() -> dict:
        event_id = uid(pick([10, 11, 0xABC, 0xABD, 0xABE, rng.randrange(5000, 5040)]))
        record = {
            "event_id": pick([None, None, event_id, event_id.upper()]),
            "event_time": pick(VALID_TIMESTAMPS),
            "bid_price": pick(
                [1.23455, -1.23455, 0.00005, 999999.99994, 2, 0.0, 1e-30]
            ),
            **make_dimensions(),
        }
        while rng.random() < 0.3:
            field = pick(list(INVALID_VALUES))
            record[field] = pick(INVALID_VALUES[field])
        return record

    def make_body() -> str | None:
        overrides = [{}] * 8 + [{"campaign_id": 7}, {"bid_price": "1"}, {"event_id": 5}]
        overrides += [
            {"geo_region": ["coast"]},
            {"extra": {"deep": [1]}},
            {"created_at": "x"},
        ]
        text = json.dumps(
            make_payload() | pick(overrides),
            indent=pick([None, 2]),
            ensure_ascii=pick([0, 1]),
        )
        malformed = [
            pick(MALFORMED_BODIES),
            pick(MALFORMED_BODIES),
            text[:-9],
            f"[{text}]",
            text + "x",
        ]
        return pick([text] * 12 + malformed)

    events = [make_event(n) for n in range(1, 500)]
    events += [{**pick(events[:9]), "event_id": uid(n)} for n in range(500, 520)]
    max_bid = {
        **make_event(0),
        "bid_price": Decimal("999999.9999"),
        "event_type": "bid",
    }
    events += [
        {**max_bid, "campaign_id": "huge", "event_id": uid(n)} for n in range(600, 701)
    ]

    loaded = [
        row for row in events if row["created_at"] <= parse_utc("2025-10-31 18:00")
    ][10:]
    loaded[:5] = [{**row, "geo_region": "moved"} for row in loaded[:5]]
    loaded.append(
        {
            **max(events, key=lambda e: e["created_at"]),
            "created_at": parse_utc("2025-10-01"),
        }
    )
    loaded += [make_event(n) for n in range(900, 905)]
    loaded += rng.choices(loaded, k=30)

    messages = [
        {
            "kafka_partition": partition,
            "kafka_offset": 2**32 + offset,
            "published_at": parse_utc(
                f"2025-11-{pick(['08', '09', '10'])} {pick(TIMES_OF_DAY)}"
            ),
            "message_value": make_body(),
        }
        for partition in (0, 1, 2, 7)
        for offset in range(60)
    ]
    offsets = {
        0: range(2**32 - 200, 2**32 + 20),
        1: range(2**32, 2**32 + 300),
        5: range(-70, 70),
    }
    consumer_log = [
        {
            "log_id": 3 * n,
            "kafka_partition": maybe_null(partition := pick(list(offsets))),
            "kafka_offset": maybe_null(pick(offsets[partition])),
            "event_id": maybe_null(uid(rng.randrange(450, 560))),
            "processed_at": parse_utc(f"2025-11-06 {pick(TIMES_OF_DAY)}"),
            "status": maybe_null(
                pick(["success", "failed", "failed", "skipped", "manual", "Success"])
            ),
            "error_message": maybe_null(pick(["", "late", "Late", "two\nlines"])),
        }
        for n in range(400)
    ]

    def make_counts(*columns: str) -> dict:
        return {name: rng.randrange(3) for name in columns}

    prior_keys = [
        (c, d) for c in [*sorted(set(CAMPAIGNS)), "gone"] for d in ["09-30", *DAYS[:4]]
    ]
    daily = [
        {
            "campaign_id": campaign,
            "event_date": date.fromisoformat(f"2025-{day}"),
            **make_counts("impressions", "clicks", "unique_devices", "ctv_impressions"),
            **{
                name: Decimal(pick(PRICES)) for name in ("total_spend", "avg_bid_price")
            },
            "ctr": Decimal("0.5"),
            "updated_at": parse_utc(f"2025-10-25 {pick(TIMES_OF_DAY[:3])}"),
        }
        for campaign, day in rng.sample(prior_keys, 30)
    ]
    hourly = [
        {
            "campaign_id": campaign,
            "event_hour": parse_utc(f"2025-{day} {hour}"),
            **make_counts("impressions", "clicks"),
            "spend": Decimal(pick(PRICES)),
        }
        for campaign, day in rng.sample(prior_keys, 30)
        for hour in rng.sample(["00:00", "04:00", "23:00"], pick([1, 2]))
    ]

    def make_date() -> date | None:
        return pick(
            [None, date.min, date.max, *[date.fromisoformat(f"2025-{d}") for d in DAYS]]
        )

    arrival_times = [parse_utc(f"2025-11-{day} 12:00") for day in ("08", "09")]
    payloads = [
        {"payload_id": 7 * n - 50, "received_at": pick(arrival_times), **make_payload()}
        for n in range(300)
    ]
    for row, price in zip(payloads, ["nan", "inf", "-inf"]):
        row["bid_price"] = float(price)

    tables = {
        "ad_events": events,
        "warehouse_events": loaded,
        "event_payloads": payloads,
        "topic_messages": messages + rng.choices(messages, k=20),
        "manual_requests": [
            {"request_id": n, "received_at": pick(arrival_times), "body": make_body()}
            for n in range(80)
        ],
        "consumer_log": consumer_log,
        "prior_daily": daily,
        "prior_hourly": hourly,
        "report_requests": [
            {
                "request_id": request_id,
                "report": pick(["list", "list", "list", "detail", "List"]),
                "campaign_id": maybe_null(pick([*CAMPAIGNS, "gone", "%", "unknown"])),
                "start_date": pick([None, make_date()]),
                "end_date": pick([None, make_date()]),
                "content_type": pick([None, None, "ctv", "mobile", "CTV"]),
                "page_limit": pick([None, None, 0, -1, 1, 3, 2**31 - 1]),
                "page_offset": pick([None, None, 0, -1, 1, 3, 2**31 - 1]),
            }
            for request_id in range(90)
        ],
        "prediction_requests": [
            {
                "request_id": request_id,
                "requested_at": pick(arrival_times),
                "content_type": maybe_null(pick(["ctv", "radio"])),
                "device_type": pick(["", "tv", "unseen"]),
                "geo_region": maybe_null("coast"),
                "bid_price": pick(
                    [2.5, 2.5, -1e308, 1e308, float("nan"), float("inf"), None]
                ),
                "hour_of_day": pick([0, 4, 23, 23, 24, -1, None]),
            }
            for request_id in range(80)
        ],
    }
    retained = [
        {
            "kafka_partition": partition,
            "kafka_offset": offset,
            "published_at": pick(arrival_times),
            "message_value": make_body(),
        }
        for partition, offset_range in offsets.items()
        for offset in rng.sample(
            range(offset_range.start - 9, offset_range.stop + 9), 110
        )
    ]
    tables["retained_messages"] = retained + rng.choices(retained, k=20)
    for table in tables.values():
        rng.shuffle(table)
    return tables
