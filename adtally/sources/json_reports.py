"""Read and write reports as JSON Lines, preserving exact numbers and microsecond timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from adtally.functions.clock import JSON_TIME_OPTIONS, day_start
from adtally.schemas import DAILY, HOURLY, TIMESTAMP, TEXT

CAMPAIGN_DOCUMENT = StructType(
    [
        StructField("campaign_id", TEXT),
        StructField("daily", ArrayType(DAILY[1:])),
        StructField("hourly", ArrayType(HOURLY[1:])),
    ]
)


def export_json(report_df: DataFrame, path: str) -> None:
    """Write a report to a new directory, one JSON object per row, including null fields."""
    report_df.write.options(ignoreNullFields="false", **JSON_TIME_OPTIONS).json(path)


def import_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by :func:`export_json`, failing on malformed records."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **JSON_TIME_OPTIONS)
        .json(path)
    )


def build_campaign_documents(daily_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Build one :data:`CAMPAIGN_DOCUMENT` per campaign, with daily and hourly metrics oldest first.

    Document size scales with campaign duration, not event volume.
    """

    def build_section(rollup_df: DataFrame, name: str) -> DataFrame:
        entry = F.struct(*CAMPAIGN_DOCUMENT[name].dataType.elementType.names)
        return rollup_df.select("campaign_id", entry.alias(name))

    entries = build_section(daily_df, "daily").unionByName(
        build_section(hourly_df, "hourly"), True
    )
    return entries.groupBy("campaign_id").agg(
        *[
            F.sort_array(F.collect_list(name)).alias(name)
            for name in ("daily", "hourly")
        ]
    )


def explode_documents(documents: DataFrame) -> DataFrame:
    """Return one row per daily or hourly entry, with its 1-based ``position`` in its ``section``."""

    def build_entry(section: str, metrics: Column, index: Column) -> Column:
        is_daily = section == "daily"
        bucket_start = (
            day_start(metrics["event_date"]) if is_daily else metrics["event_hour"]
        )
        return F.struct(
            F.lit(section).alias("section"),
            (index + 1).cast("long").alias("position"),
            bucket_start.alias("bucket_start"),
            metrics["impressions"].alias("impressions"),
            metrics["clicks"].alias("clicks"),
            metrics["total_spend" if is_daily else "spend"].alias("spend"),
            (metrics["updated_at"] if is_daily else F.lit(None).cast(TIMESTAMP)).alias(
                "updated_at"
            ),
        )

    daily_entries = F.transform(
        "daily", lambda metrics, index: build_entry("daily", metrics, index)
    )
    hourly_entries = F.transform(
        "hourly", lambda metrics, index: build_entry("hourly", metrics, index)
    )
    return documents.select(
        "campaign_id", F.inline(F.concat(daily_entries, hourly_entries))
    )
