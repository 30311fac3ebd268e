"""The tables of a single deployment, stored under one root directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally import schemas
from adtally.functions.clock import Span
from adtally.operators.reports import filter_by_campaign
from adtally.sources.files import Journal
from adtally.sources.id_index import IdIndex
from adtally.sources.log_table import LogTable
from adtally.sources.rollup_table import RollupTable


class Store:
    """Fact tables in ``raw/``, derived tables in ``rollups/`` and checkpoints in ``progress/``.

    Creating a store performs no I/O; each table is created on its first write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        raw_dir = f"{self.root}/raw"
        rollups_dir = f"{self.root}/rollups"

        self.events = LogTable(
            spark,
            f"{raw_dir}/events",
            schemas.LOGGED_EVENTS,
            "event_time",
            sort_by=["campaign_id", "event_time"],
        )
        self.event_ids = IdIndex(spark, f"{raw_dir}/event_ids", self.events)
        self.quarantine = LogTable(
            spark, f"{raw_dir}/quarantine", schemas.QUARANTINE, "received_at"
        )
        self.ingestion_log = LogTable(
            spark, f"{raw_dir}/ingestion_log", schemas.INGESTION_LOG, "received_at"
        )

        self.daily = RollupTable(
            spark,
            f"{rollups_dir}/campaign_metrics",
            schemas.DAILY,
            ["campaign_id", "event_date"],
        )
        self.hourly = RollupTable(
            spark,
            f"{rollups_dir}/hourly_stats",
            schemas.HOURLY,
            ["campaign_id", "event_hour"],
        )
        self.publishers = RollupTable(
            spark,
            f"{rollups_dir}/publisher_metrics",
            schemas.PUBLISHER_DAILY,
            ["campaign_id", "publisher_id", "event_date"],
        )
        self.advertisers = RollupTable(
            spark,
            f"{rollups_dir}/advertiser_summary",
            schemas.ADVERTISER_DAILY,
            ["advertiser_id", "event_date"],
        )
        self.held_back = RollupTable(
            spark, f"{rollups_dir}/held_back", schemas.REJECTED_DAILY, self.daily.keys
        )
        self.device_sketches = RollupTable(
            spark,
            f"{rollups_dir}/device_sketches",
            schemas.DEVICE_SKETCHES,
            ["campaign_id", "event_date"],
        )

    def events_between(
        self, start: datetime, end: datetime, campaign_id: str | None = None
    ) -> DataFrame:
        """Return events with an event time from ``start`` (inclusive) to ``end`` (exclusive).

        The time range prunes date partitions, and the campaign filter skips row groups within them.
        """
        events = self.events.during(Span.half_open(start, end)).select(
            *schemas.EVENTS.names
        )
        return filter_by_campaign(events, campaign_id)

    def reserve_log_ids(self, count: int) -> int:
        """Reserve ``count`` consecutive ingestion log IDs and return the first."""
        reservations = Journal(self.spark, self.progress("log_ids"))
        last_number = reservations.last_number()
        if last_number:
            first_id = reservations.read(last_number)["next"]
        else:
            first_id = (
                self.ingestion_log.read().agg(F.max("log_id")).first()[0] or 0
            ) + 1
        reservations.add({"next": first_id + count}, after=last_number)
        return first_id

    def progress(self, job_name: str) -> str:
        """Return the checkpoint directory for the given job."""
        return f"{self.root}/progress/{job_name}"
