"""Read input tables stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from adtally import schemas

TABLES = {
    "ad_events": schemas.EVENTS,
    "event_payloads": schemas.PAYLOADS,
    "topic_messages": schemas.MESSAGES,
    "retained_messages": schemas.MESSAGES,
    "manual_requests": schemas.MANUAL_REQUESTS,
    "consumer_log": schemas.CONSUMER_LOG,
    "warehouse_events": schemas.EVENTS,
    "prior_daily": schemas.DAILY,
    "prior_hourly": schemas.HOURLY,
    "prediction_requests": schemas.PREDICTION_REQUESTS,
    "report_requests": schemas.REPORT_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of :data:`TABLES` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``ad_events`` table from ``folder``."""
    return read_table(spark, folder, "ad_events")
