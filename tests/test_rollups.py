from datetime import date
from decimal import Decimal

import pytest
from adtally.operators import rollups
from tests.support import parse_utc, collect_dicts, event, make_events_df, rows

MARCH_1 = date(2026, 3, 1)


def compute_daily_row(spark, *events) -> dict:
    [row] = collect_dicts(rollups.campaign_daily(make_events_df(spark, *events)))
    return row


def test_daily_rollup_computes_all_metrics(spark):
    assert compute_daily_row(
        spark,
        event("10:00", price="2.5", device_id="a"),
        event("10:05", price="3", device_id="b"),
        event("10:10", "click", price="2", device_id="c"),
        event("11:00", price="1.5", device_id="a", content_type="mobile"),
    ) == {
        "campaign_id": "spring",
        "event_date": MARCH_1,
        "impressions": 3,
        "clicks": 1,
        "ctr": Decimal("0.3333"),
        "total_spend": Decimal("9"),
        "avg_bid_price": Decimal("2.25"),
        "unique_devices": 3,
        "ctv_impressions": 2,
    }


def test_bid_only_day_has_spend_and_devices_but_null_ctr(spark):
    row = compute_daily_row(spark, event("10:00", "bid", price="4"))
    assert (row["impressions"], row["ctr"]) == (0, None)
    assert (row["total_spend"], row["unique_devices"]) == (4, 1)


@pytest.mark.parametrize(
    ("clicks", "impressions", "ctr"),
    [(1, 2, "0.5"), (0, 3, "0"), (2, 1, "2"), (1, 32, "0.0313")],
)
def test_ctr_rounds_half_up_and_can_exceed_one(spark, clicks, impressions, ctr):
    events = [event(event_type="click")] * clicks + [event()] * impressions
    assert compute_daily_row(spark, *events)["ctr"] == Decimal(ctr)


@pytest.mark.parametrize(
    ("prices", "mean"),
    [(["1.0001"] * 10_000 + ["1"] * 10_001, "1"), (["-0.0001", "0"], "-0.0001")],
    ids=["just-under-a-tie", "negative-tie"],
)
def test_avg_bid_price_avoids_double_rounding(spark, prices, mean):
    events = [event(price=price) for price in prices]
    assert compute_daily_row(spark, *events)["avg_bid_price"] == Decimal(mean)


def test_hourly_windows_are_half_open_and_sparse_including_pre_epoch(spark):
    times = ["10:59:59.999999", "11:00", "14:30", "1969-12-31 23:59:59.999999"]
    hourly_df = rollups.campaign_hourly(make_events_df(spark, *map(event, times)))
    assert rows(hourly_df, "event_hour") == [
        (parse_utc(start),) for start in ("1969-12-31 23:00", "10:00", "11:00", "14:00")
    ]


def test_daily_rollup_in_local_timezone_handles_dst_end(spark):
    times = ["11-02 03:59:59", "11-02 04:00", "11-03 04:59:59", "11-03 05:00"]
    events_df = make_events_df(spark, *[event(f"2025-{time}") for time in times])
    local_daily_df = rollups.campaign_daily(events_df, "America/New_York")
    assert rows(local_daily_df, "event_date", "impressions") == [
        (date(2025, 11, 1), 1),
        (date(2025, 11, 2), 2),
        (date(2025, 11, 3), 1),
    ]


def test_shared_campaign_is_counted_for_each_advertiser(spark):
    events_df = make_events_df(
        spark,
        event(),
        event(advertiser_id="zenith"),
        event(event_type="bid", campaign_id="fall"),
    )
    summary_df = rollups.advertiser_daily(events_df)
    assert rows(summary_df, "advertiser_id", "total_campaigns") == [
        ("acme", 2),
        ("zenith", 1),
    ]
