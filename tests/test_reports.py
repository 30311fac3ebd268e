from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adtally.functions.labels import format_share
from adtally.operators import breakdowns, listing, reports, series
from adtally.operators.rollups import campaign_daily, campaign_hourly, publisher_daily
from tests.support import parse_utc, column, collect_dicts, event, make_events_df, rows


@pytest.fixture(scope="module")
def events(spark):
    return make_events_df(
        spark,
        event("2026-03-02 09:00", price="5", device_id="a", content_type="mobile"),
        event("10:00", device_id="a", publisher_id="film"),
        event("10:10", device_id="b", publisher_id="film"),
        event("13:00", "click", device_id="a", publisher_id="kids"),
        event(
            "10:00", "bid", price="-1234.5", campaign_id="Zulu", advertiser_id="zenith"
        ),
        event("10:00", price="0.0025", campaign_id=""),
        event("2026-03-02 10:00", price="0.0025", campaign_id=""),
    )


@pytest.fixture(scope="module")
def daily(events):
    return campaign_daily(events)


def test_campaign_list_sorts_by_code_point_and_rounds_spend_after_summing(daily):
    assert [
        tuple(row.values()) for row in collect_dicts(reports.campaign_list(daily))
    ] == [
        (1, "", 2, 0, 0, Decimal("0.01")),
        (2, "Zulu", 0, 0, None, Decimal("-1234.5")),
        (3, "spring", 3, 1, Decimal("0.3333"), 8),
    ]
    assert column(reports.campaign_ids(daily), "campaign_id") == ["", "Zulu", "spring"]


def test_campaign_detail_weights_days_equally_and_counts_device_days(daily):
    assert collect_dicts(reports.campaign_detail(daily, "spring")) == [
        {
            "campaign_id": "spring",
            "start_date": date(2026, 3, 1),
            "end_date": date(2026, 3, 2),
            "impressions": 3,
            "clicks": 1,
            "ctr": Decimal("0.3333"),
            "total_spend": 8,
            "avg_daily_bid_price": 3,
            "total_device_days": 3,
            "ctv_impressions": 2,
        }
    ]


@pytest.mark.parametrize("unknown", ["SPRING", "spring ", "%"])
def test_unknown_campaign_raises_lookup_error(events, daily, unknown):
    hourly_df = campaign_hourly(events)
    for report_df in (
        reports.campaign_detail(daily, unknown),
        series.hourly_series(hourly_df, unknown),
    ):
        with pytest.raises(LookupError):
            reports.require_campaign_exists(report_df, unknown)


def test_empty_string_is_a_valid_campaign_id(daily):
    detail_df = reports.require_campaign_exists(reports.campaign_detail(daily, ""), "")
    assert column(detail_df, "campaign_id") == [""]


def test_kpi_label_formatting(daily):
    kpis_df = reports.campaign_kpis(reports.campaign_detail(daily))
    assert rows(kpis_df, "campaign_id", "ctr_label", "spend_label", "ctv_label") == [
        ("", "0.00%", "$0.01", "100.0%"),
        ("Zulu", None, "$-1,234.50", "0%"),
        ("spring", "33.33%", "$8.00", "66.7%"),
    ]


def test_format_share_matches_python_float_rounding(spark):
    denominators = [*range(1, 300), 400, 800, 2000, 4000, 20_000]
    shares_df = (
        spark.range(1)
        .select(F.explode(F.lit(denominators)).alias("whole"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), "whole")))
        .withColumn("text", format_share(F.col("part"), F.col("whole")))
    )
    mismatches = [
        row for row in rows(shares_df) if row[2] != str(round(row[1] / row[0] * 100, 1))
    ]
    assert mismatches == []


def test_ctv_split_returns_both_segments_only_for_campaigns_with_impressions(daily):
    assert rows(reports.ctv_split(reports.campaign_detail(daily))) == [
        ("", "CTV", 2),
        ("", "Non-CTV", 0),
        ("spring", "CTV", 2),
        ("spring", "Non-CTV", 1),
    ]


def test_single_campaign_series_is_sorted_by_hour_ascending(events):
    hours = column(
        series.hourly_series(campaign_hourly(events), "spring"), "event_hour"
    )
    assert hours == [
        parse_utc("10:00"),
        parse_utc("13:00"),
        parse_utc("2026-03-02 09:00"),
    ]


def test_rolling_window_drops_events_after_24_hours(events):
    filled_df = series.fill_hourly_gaps(campaign_hourly(events), "")
    assert [
        row[1:]
        for row in rows(filled_df, "event_hour", "has_events", "impressions_24h")
    ] == [
        (True, 1),
        *[(False, 1)] * 23,
        (True, 1),
    ]


def test_compares_selected_campaigns_on_requested_metric(events):
    comparison_df = series.compare_campaigns(
        campaign_hourly(events), ["Zulu", ""], "spend"
    )
    assert rows(comparison_df) == [
        (parse_utc("10:00"), "Zulu", Decimal("-1234.5"), "", Decimal("0.0025")),
        (parse_utc("2026-03-02 10:00"), "Zulu", None, "", Decimal("0.0025")),
    ]


def test_campaign_filters_are_optional_and_date_range_is_inclusive(events, daily):
    assert rows(listing.filter_campaigns(events)) == rows(
        reports.campaign_totals(daily)
    )
    filtered_df = listing.filter_campaigns(
        events, date(2026, 3, 2), date(2026, 3, 2), "mobile"
    )
    assert rows(filtered_df) == [("spring", 1, 0, 0, 5)]


@pytest.mark.parametrize(
    ("size", "skip", "positions"),
    [
        (None, 0, [1, 2, 3]),
        (1, 1, [2]),
        (5, 2, [3]),
        (0, 0, []),
        (-1, 0, []),
        (2, -1, []),
    ],
)
def test_pagination(daily, size, skip, positions):
    assert (
        column(listing.paginate(reports.campaign_list(daily), size, skip), "position")
        == positions
    )


def test_publishers_are_sorted_by_requested_metric(events):
    def rank_publishers(metric):
        ranked_df = breakdowns.campaign_publishers(
            publisher_daily(events), "spring", metric
        )
        return column(ranked_df, "publisher_id")

    assert rank_publishers("spend") == ["news", "film", "kids"]
    assert (
        rank_publishers("impressions")
        == rank_publishers("ctr")
        == ["film", "news", "kids"]
    )
    with pytest.raises(ValueError, match="sort_by"):
        rank_publishers("clicks")


def test_advertiser_report_filters_by_advertiser_id(events):
    report_df = breakdowns.advertiser_campaigns(events, "acme")
    assert rows(report_df, "campaign_id", "total_spend", "advertiser_spend") == [
        ("", Decimal("0.01"), Decimal("8.01")),
        ("spring", 8, Decimal("8.01")),
    ]
