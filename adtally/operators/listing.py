"""Filtering and pagination for the campaign list.

These reports read raw events because the daily rollup does not include the content type.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import day_start, utc_date
from adtally.functions.measures import delivery_aggregates
from adtally.operators.joins import join_group_columns
from adtally.operators.ordering import number_rows
from adtally.operators.reports import campaign_totals, campaign_list_aggregates
from adtally.operators.rollups import campaign_daily
from adtally.operators.timeline import get_distinct_dates
from adtally.scratch import stage


def filter_campaigns(
    events: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    content_type: str | None = None,
) -> DataFrame:
    """Return campaign totals, optionally filtered by inclusive UTC date range and content type."""
    if start_date is not None:
        events = events.filter(F.col("event_time") >= day_start(F.lit(start_date)))
    if end_date is not None:
        events = events.filter(
            F.col("event_time") < day_start(F.date_add(F.lit(end_date), 1))
        )
    if content_type is not None:
        events = events.filter(F.col("content_type") == content_type)
    return campaign_totals(campaign_daily(events))


def paginate(report: DataFrame, limit: int | None = None, offset: int = 0) -> DataFrame:
    """Skip ``offset`` rows by ``position`` and return the next ``limit`` rows (all if ``None``)."""
    return report.filter(_is_on_page(F.lit(limit), F.lit(offset)))


def _is_on_page(limit: Column, offset: Column) -> Column:
    offset = F.coalesce(offset, F.lit(0))
    page_position = F.col("position") - offset
    return (
        (offset >= 0)
        & (page_position >= 1)
        & (limit.isNull() | (page_position <= limit))
    )


def answer_list_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Answer a batch of ``list`` requests, each with its own filters and pagination, in one scan.

    Events are pre-aggregated by campaign, date and content type. Requests with identical filters
    share one list, and each date range is exploded into dates so that it can use an equi-join.
    """
    list_requests = requests.filter(F.col("report") == "list").select(
        "request_id",
        "page_limit",
        "page_offset",
        F.struct("start_date", "end_date", "content_type").alias("filters"),
    )
    day = utc_date("event_time").alias("event_date")
    totals = stage(
        events.groupBy("campaign_id", "content_type", day).agg(*delivery_aggregates())
    )

    def is_in_range(day: Column) -> Column:
        start_date = F.col("filters.start_date")
        end_date = F.col("filters.end_date")
        return day.between(F.coalesce(start_date, day), F.coalesce(end_date, day))

    event_dates = F.lit(get_distinct_dates(totals)).cast("array<date>")
    distinct_filters = list_requests.groupBy("filters").agg(
        F.min("request_id").alias("list_id")
    )
    filter_dates = distinct_filters.select(
        "list_id",
        F.col("filters.content_type").alias("only_content"),
        F.explode(F.filter(event_dates, is_in_range)).alias("event_date"),
    )
    campaign_lists = (
        join_group_columns(totals, stage(filter_dates), "event_date")
        .filter(F.col("content_type") == F.coalesce("only_content", "content_type"))
        .groupBy("list_id", "campaign_id")
        .agg(*campaign_list_aggregates("spend"))
    )
    return (
        number_rows(campaign_lists, ["campaign_id"], within=["list_id"])
        .join(
            stage(list_requests.join(distinct_filters, "filters").drop("filters")),
            "list_id",
        )
        .filter(_is_on_page(F.col("page_limit"), F.col("page_offset")))
        .select("request_id", "position", *campaign_lists.drop("list_id").columns)
    )
