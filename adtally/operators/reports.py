"""Lifetime campaign reports, built from rollups rather than raw events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.labels import (
    format_count,
    format_dollars,
    format_percent,
    format_share,
)
from adtally.functions.numbers import mean_price, ratio, round_to_cents
from adtally.operators.ordering import number_rows


class UnknownCampaignError(LookupError):
    """Raised when a report is requested for a campaign that has no rows."""


def filter_by_campaign(df: DataFrame, campaign_id: str | None) -> DataFrame:
    """Return the rows that exactly match ``campaign_id``, or all rows if it is ``None``."""
    return df if campaign_id is None else df.filter(F.col("campaign_id") == campaign_id)


def require_campaign_exists(report: DataFrame, campaign_id: str) -> DataFrame:
    """Return a single campaign's report, or raise :class:`UnknownCampaignError` if it is empty."""
    if report.isEmpty():
        raise UnknownCampaignError(f"No data for campaign {campaign_id!r}")
    return report


def campaign_ids(daily: DataFrame) -> DataFrame:
    """Return the sorted ids of all campaigns that have data, for use in a campaign selector."""
    return daily.select("campaign_id").distinct().orderBy("campaign_id")


def campaign_list_aggregates(spend_column: str) -> list[Column]:
    """Build the campaign list aggregates. Spend is rounded to cents only after summing."""
    return [
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        ratio(F.sum("clicks"), F.sum("impressions")).alias("overall_ctr"),
        round_to_cents(F.sum(spend_column)).alias("total_spend"),
    ]


def campaign_totals(daily: DataFrame) -> DataFrame:
    """Aggregate impressions, clicks, CTR and spend per campaign over all dates in ``daily``."""
    return daily.groupBy("campaign_id").agg(*campaign_list_aggregates("total_spend"))


def campaign_list(daily: DataFrame) -> DataFrame:
    """Return :func:`campaign_totals`, sorted and numbered by campaign id."""
    return order_by_campaign_id(campaign_totals(daily))


def order_by_campaign_id(campaigns: DataFrame) -> DataFrame:
    """Sort by campaign id and prepend a ``position`` column. Expects one row per campaign."""
    return number_rows(campaigns, ["campaign_id"]).select(
        "position", *campaigns.columns
    )


def campaign_detail(daily: DataFrame, campaign_id: str | None = None) -> DataFrame:
    """Build the full lifetime report for one campaign, or for every campaign by default.

    ``avg_daily_bid_price`` weights every day equally, regardless of volume. ``total_device_days``
    counts a device once per active day, so it is not the campaign's reach.
    """
    filtered_daily = filter_by_campaign(daily, campaign_id)
    return filtered_daily.groupBy("campaign_id").agg(
        F.min("event_date").alias("start_date"),
        F.max("event_date").alias("end_date"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        ratio(F.sum("clicks"), F.sum("impressions")).alias("ctr"),
        round_to_cents(F.sum("total_spend")).alias("total_spend"),
        mean_price(F.sum("avg_bid_price"), F.count("*")).alias("avg_daily_bid_price"),
        F.sum("unique_devices").alias("total_device_days"),
        F.sum("ctv_impressions").alias("ctv_impressions"),
    )


def campaign_overview(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return :func:`campaign_detail` with each campaign's number of active hours."""
    hour_counts = hourly.groupBy("campaign_id").agg(F.count("*").alias("active_hours"))
    return (
        campaign_detail(daily)
        .join(hour_counts, "campaign_id", "left")
        .fillna(0, "active_hours")
    )


def campaign_kpis(detail: DataFrame) -> DataFrame:
    """Return the five dashboard KPIs and their formatted labels for each row of ``detail``."""
    ctr_pct = round_to_cents(F.col("ctr") * 100)
    ctv_share = format_share(F.col("ctv_impressions"), F.col("impressions"))
    return detail.select(
        "campaign_id",
        "impressions",
        "clicks",
        ctr_pct.alias("ctr_pct"),
        "total_spend",
        ctv_share.cast("double").alias("ctv_pct"),
        format_count(F.col("impressions")).alias("impressions_label"),
        format_count(F.col("clicks")).alias("clicks_label"),
        format_percent(ctr_pct).alias("ctr_label"),
        format_dollars(F.col("total_spend")).alias("spend_label"),
        format_percent(ctv_share).alias("ctv_label"),
    )


def ctv_split(detail: DataFrame) -> DataFrame:
    """Unpivot each campaign with impressions into a connected TV (CTV) row and a non-CTV row."""
    ctv_count = F.coalesce("ctv_impressions", F.lit(0))
    segments = [
        ctv_count.alias("CTV"),
        (F.col("impressions") - ctv_count).alias("Non-CTV"),
    ]
    with_impressions = detail.filter(F.col("impressions") > 0)
    return with_impressions.unpivot("campaign_id", segments, "segment", "impressions")


def look_up_campaigns(
    requests: DataFrame, daily: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Answer each ``detail`` request, flagging which of the two rollups contain its campaign."""
    lookups = requests.filter(F.col("report") == "detail").select(
        "request_id", "campaign_id"
    )
    details = campaign_detail(daily.join(lookups, "campaign_id", "left_semi"))
    hour_counts = (
        hourly.join(lookups, "campaign_id", "left_semi").groupBy("campaign_id").count()
    )
    return (
        lookups.join(details, "campaign_id", "left")
        .join(hour_counts, "campaign_id", "left")
        .select(
            "request_id",
            F.col("start_date").isNotNull().alias("detail_found"),
            F.col("count").isNotNull().alias("hourly_found"),
            *details.columns,
        )
    )
