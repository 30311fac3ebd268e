"""Time series built from the hourly rollup.

Windows run over one row per campaign and hour, so their size is bounded by the time range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.clock import epoch_hour, hour_start
from adtally.operators.reports import filter_by_campaign
from adtally.schemas import AMOUNT

_HOURS_PER_CHUNK = 4096


def hourly_series(hourly: DataFrame, campaign_id: str | None = None) -> DataFrame:
    """Return the active hours of one or all campaigns, numbered chronologically as ``position``."""
    window = Window.partitionBy("campaign_id").orderBy("event_hour")
    hours = filter_by_campaign(hourly, campaign_id)
    series = hours.withColumn("position", F.row_number().over(window).cast("long"))
    return series if campaign_id is None else series.orderBy("event_hour")


def fill_hourly_gaps(hourly: DataFrame, campaign_id: str | None = None) -> DataFrame:
    """Zero-fill the missing hours between each campaign's first and last active hour.

    ``impressions_24h`` covers the current and 23 preceding hours; ``spend_to_date`` is cumulative.
    """
    window = Window.partitionBy("campaign_id").orderBy("active_hour")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    intervals = (
        filter_by_campaign(hourly, campaign_id)
        .withColumn("active_hour", epoch_hour("event_hour"))
        .withColumns(
            {
                "quiet_until": F.coalesce(
                    F.lead("active_hour").over(window) - 1, "active_hour"
                ),
                "shown": F.sum("impressions").over(cumulative_window),
                "spend_to_date": F.sum("spend").over(cumulative_window).cast(AMOUNT),
            }
        )
    )
    # A gap can span centuries, so explode it in chunks to avoid building one huge array.
    starts = F.sequence("active_hour", "quiet_until", F.lit(_HOURS_PER_CHUNK))
    chunk = F.sequence(
        "hour", F.least(F.col("hour") + (_HOURS_PER_CHUNK - 1), "quiet_until")
    )
    hours = intervals.withColumn("hour", F.explode(starts)).withColumn(
        "hour", F.explode(chunk)
    )
    has_events = F.col("hour") == F.col("active_hour")
    total_24h_ago = F.lag("shown", 24, 0).over(
        Window.partitionBy("campaign_id").orderBy("hour")
    )
    return hours.select(
        "campaign_id",
        hour_start(F.col("hour")).alias("event_hour"),
        *[
            F.when(has_events, F.col(measure)).otherwise(0).alias(measure)
            for measure in ("impressions", "clicks", "spend")
        ],
        has_events.alias("has_events"),
        (F.col("shown") - total_24h_ago).alias("impressions_24h"),
        "spend_to_date",
    )


def get_top_campaign_ids(rollup: DataFrame, count: int) -> list[str | None]:
    """Return the top ``count`` campaign ids by impressions, breaking ties by lowest id.

    The list is padded with ``None`` if there are fewer campaigns.
    """
    totals = rollup.groupBy("campaign_id").agg(
        F.sum("impressions").alias("impressions")
    )
    top_campaigns = totals.orderBy(F.desc("impressions"), "campaign_id").take(count)
    return [row.campaign_id for row in top_campaigns] + [None] * (
        count - len(top_campaigns)
    )


def compare_campaigns(
    hourly: DataFrame, campaign_ids: Sequence[str | None], measure: str = "impressions"
) -> DataFrame:
    """Pivot the hourly series of ``campaign_ids`` into side-by-side columns.

    A campaign's measure is null for hours in which it had no events.
    """
    aggs, columns = [], []
    for index, campaign_id in enumerate(campaign_ids, 1):
        campaign_literal = F.lit(campaign_id).cast("string")
        campaign_measure = F.when(
            F.col("campaign_id") == campaign_literal, F.col(measure)
        )
        aggs.append(F.max(campaign_measure).alias(f"{measure}_{index}"))
        columns += [campaign_literal.alias(f"campaign_{index}"), f"{measure}_{index}"]
    filtered_hourly = hourly.filter(F.col("campaign_id").isin(*campaign_ids))
    return (
        filtered_hourly.groupBy("event_hour").agg(*aggs).select("event_hour", *columns)
    )
