"""Delivery metrics broken down by publisher, advertiser, event type and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import (
    click_rate,
    delivery_aggregates,
    is_impression,
    delivery_rollup_aggregates,
)
from adtally.functions.numbers import ratio, round_to_cents
from adtally.operators.joins import join_group_columns
from adtally.operators.reports import filter_by_campaign
from adtally.schemas import AMOUNT
from adtally.scratch import stage

PUBLISHER_ORDERS = ("spend", "impressions", "ctr")


def campaign_publishers(
    publisher_daily: DataFrame,
    campaign_id: str | None = None,
    sort_by: str | None = None,
) -> DataFrame:
    """Rank each campaign's publishers by every lifetime metric in :data:`PUBLISHER_ORDERS`.

    Ranking is descending, with null CTRs last and ties broken by lowest publisher id.
    If ``sort_by`` is given, the result is also sorted by that ranking.
    """
    if sort_by not in (None, *PUBLISHER_ORDERS):
        raise ValueError(f"sort_by must be one of {PUBLISHER_ORDERS}, not {sort_by!r}")

    def rank_by(metric: str) -> Column:
        rank_window = Window.partitionBy("campaign_id").orderBy(
            F.desc(metric), "publisher_id"
        )
        return (
            F.row_number().over(rank_window).cast("long").alias(f"position_by_{metric}")
        )

    keys = ["campaign_id", "publisher_id"]
    ranked = (
        filter_by_campaign(publisher_daily, campaign_id)
        .groupBy(*keys)
        .agg(*delivery_rollup_aggregates())
        .select(*keys, "impressions", "clicks", click_rate().alias("ctr"), "spend")
        .select("*", *map(rank_by, PUBLISHER_ORDERS))
    )
    return (
        ranked
        if sort_by is None
        else ranked.orderBy("campaign_id", f"position_by_{sort_by}")
    )


def lifetime_breakdowns(
    publisher_daily: DataFrame, advertiser_daily: DataFrame
) -> DataFrame:
    """Aggregate lifetime delivery per campaign and publisher, and per advertiser.

    ``report`` identifies the breakdown and ``owner_id`` its campaign or advertiser. Advertiser rows
    have an empty ``publisher_id``. ``campaign_days`` counts the (campaign, day) pairs with events.
    """
    columns = [
        "report",
        "owner_id",
        "publisher_id",
        "campaigns",
        "impressions",
        "clicks",
        "spend",
    ]
    publishers = publisher_daily.selectExpr(
        "'publisher'", "campaign_id", "publisher_id", "1L", *columns[4:]
    )
    advertisers = advertiser_daily.selectExpr(
        "'advertiser'",
        "advertiser_id",
        "''",
        *(f"total_{name}" for name in columns[3:]),
    )
    grouped = publishers.union(advertisers).toDF(*columns).groupBy(*columns[:3])
    totals = grouped.agg(
        F.count("*").alias("active_days"),
        F.sum("campaigns").alias("campaign_days"),
        *delivery_rollup_aggregates(),
    )
    return totals.select(
        *totals.drop("spend").columns, click_rate().alias("ctr"), "spend"
    )


def advertiser_campaigns(
    events: DataFrame, advertiser_id: str | None = None
) -> DataFrame:
    """Return campaign metrics alongside advertiser totals, for one advertiser or all of them.

    This aggregates raw events because a campaign can have several advertisers. It appears under
    each of them, with that advertiser's events only.
    """
    if advertiser_id is not None:
        events = events.filter(F.col("advertiser_id") == advertiser_id)
    campaigns = events.groupBy("advertiser_id", "campaign_id").agg(
        *delivery_aggregates()
    )
    advertiser_totals = (
        campaigns.groupBy("advertiser_id")
        .agg(F.count("*").alias("advertiser_campaigns"), *delivery_rollup_aggregates())
        .select(
            "advertiser_id",
            "advertiser_campaigns",
            F.col("impressions").alias("advertiser_impressions"),
            F.col("clicks").alias("advertiser_clicks"),
            click_rate().alias("advertiser_ctr"),
            round_to_cents(F.col("spend")).alias("advertiser_spend"),
        )
    )
    campaign_metrics = campaigns.select(
        "advertiser_id",
        "campaign_id",
        "impressions",
        "clicks",
        click_rate().alias("ctr"),
        round_to_cents(F.col("spend")).alias("total_spend"),
    )
    return join_group_columns(campaign_metrics, advertiser_totals, "advertiser_id")


def campaign_funnel(events: DataFrame) -> DataFrame:
    """Compute each campaign's bid-to-click funnel and impression costs.

    Spend in the rollups sums the CPM price of every event. ``media_cost`` is the billable amount:
    the sum of impression prices divided by 1,000. Like CTR, ``impressions_per_bid`` is a ratio of
    counts without matching individual events, so it can exceed 1.
    """
    totals = events.groupBy("campaign_id").agg(
        F.count_if(F.col("event_type") == "bid").alias("bids"),
        *delivery_aggregates(),
        F.sum(F.when(is_impression(), F.col("bid_price")).otherwise(0)).alias("paid"),
    )
    return totals.select(
        "campaign_id",
        "bids",
        "impressions",
        "clicks",
        ratio(F.col("impressions"), F.col("bids")).alias("impressions_per_bid"),
        click_rate().alias("ctr"),
        round_to_cents(F.col("spend")).alias("total_spend"),
        round_to_cents(F.col("paid") / 1000).alias("media_cost"),
        ratio(F.col("paid"), F.col("impressions")).alias("cost_per_thousand"),
        ratio(F.col("paid"), F.col("clicks") * 1000).alias("cost_per_click"),
    )


def top_campaigns_daily(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` campaigns by spend, with spend share and day-over-day change.

    ``daily`` is computed once, for both the ranking and the totals. Spark keeps only the top rows
    of each partition before the ranking shuffle, so no task receives all of a day's campaigns.
    """
    spend = stage(
        daily.select("campaign_id", "event_date", F.col("total_spend").alias("spend"))
    )
    daily_totals = spend.groupBy("event_date").agg(F.sum("spend").alias("day_spend"))

    campaign_window = Window.partitionBy("campaign_id").orderBy(
        F.unix_date("event_date")
    )
    prev_day_spend = F.coalesce(
        F.max("spend").over(campaign_window.rangeBetween(-1, -1)), F.lit(0)
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("spend"), "campaign_id"
    )
    top_campaigns = (
        spend.withColumn("spend_change", (F.col("spend") - prev_day_spend).cast(AMOUNT))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
    )
    return top_campaigns.join(daily_totals, "event_date").select(
        "event_date",
        F.col("position").cast("long"),
        "campaign_id",
        "spend",
        ratio(F.col("spend"), F.col("day_spend")).alias("spend_share"),
        "spend_change",
    )
