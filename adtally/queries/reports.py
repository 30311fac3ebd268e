"""Reporting queries for the campaign dashboard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import breakdowns, listing, reports, segments, series
from adtally.operators.rollups import campaign_daily, campaign_hourly, publisher_daily
from adtally.plans.refresh import refresh_daily
from adtally.queries.common import create_store_with_events
from adtally.sources.dataset import read_events, read_table


def campaign_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime campaign totals from the stored daily rollup, ordered by campaign id."""
    store = create_store_with_events(spark, folder)
    refresh_daily(store)
    return reports.campaign_list(store.daily.read())


def campaign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return sorted campaign ids for the campaign selector."""
    return reports.campaign_ids(campaign_daily(read_events(spark, folder)))


def campaign_detail(
    spark: SparkSession, folder: str, *, campaign_id: str | None = None
) -> DataFrame:
    """Return lifetime metrics from the daily rollup for one campaign or all campaigns."""
    return reports.campaign_detail(
        campaign_daily(read_events(spark, folder)), campaign_id
    )


def campaign_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign's five KPIs with their display labels."""
    return reports.campaign_kpis(campaign_detail(spark, folder))


def ctv_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each campaign's impressions into connected TV (CTV) and non-CTV."""
    return reports.ctv_split(campaign_detail(spark, folder))


def campaign_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return results for all single-campaign report requests from the stored rollups."""
    return reports.look_up_campaigns(
        read_table(spark, folder, "report_requests"),
        read_table(spark, folder, "prior_daily"),
        read_table(spark, folder, "prior_hourly"),
    )


def campaign_list_filtered(
    spark: SparkSession,
    folder: str,
    *,
    start_date: date | None = date(2025, 10, 27),
    end_date: date | None = date(2025, 11, 5),
    content_type: str | None = "ctv",
) -> DataFrame:
    """Return campaign totals for a date range and content type; ``None`` disables a filter."""
    return listing.filter_campaigns(
        read_events(spark, folder), start_date, end_date, content_type
    )


def campaign_list_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return results for all list requests, applying each request's filters and pagination."""
    requests = read_table(spark, folder, "report_requests")
    return listing.answer_list_requests(requests, read_events(spark, folder))


def hourly_series(
    spark: SparkSession, folder: str, *, campaign_id: str | None = None
) -> DataFrame:
    """Return active hours from the stored hourly rollup for one campaign or all campaigns."""
    return series.hourly_series(read_table(spark, folder, "prior_hourly"), campaign_id)


def hourly_series_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled hourly chart series with a rolling 24-hour window and cumulative spend."""
    return series.fill_hourly_gaps(campaign_hourly(read_events(spark, folder)))


def campaign_comparison(
    spark: SparkSession, folder: str, *, campaign_ids: Sequence[str] | None = None
) -> DataFrame:
    """Compare hourly impressions for the given campaigns, defaulting to the top three."""
    events = read_events(spark, folder)
    selected_ids = campaign_ids or series.get_top_campaign_ids(
        campaign_daily(events), 3
    )
    return series.compare_campaigns(campaign_hourly(events), selected_ids)


def campaign_publishers(
    spark: SparkSession,
    folder: str,
    *,
    campaign_id: str | None = None,
    sort_by: str | None = None,
) -> DataFrame:
    """Rank each campaign's publishers by three metrics from the publisher rollup."""
    rollup = publisher_daily(read_events(spark, folder))
    return breakdowns.campaign_publishers(rollup, campaign_id, sort_by)


def advertiser_campaigns(
    spark: SparkSession, folder: str, *, advertiser_id: str | None = None
) -> DataFrame:
    """Return each advertiser's campaigns with advertiser-level totals."""
    return breakdowns.advertiser_campaigns(read_events(spark, folder), advertiser_id)


def campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign's bids, impressions, clicks and actual impression cost."""
    return breakdowns.campaign_funnel(read_events(spark, folder))


def top_campaigns_daily(
    spark: SparkSession, folder: str, *, count: int = 10
) -> DataFrame:
    """Return the top campaigns by spend for each day."""
    return breakdowns.top_campaigns_daily(
        campaign_daily(read_events(spark, folder)), count
    )


def segment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery and reach by content type, device type, region and hour, with all subtotals."""
    return segments.segment_breakdown(read_events(spark, folder))
