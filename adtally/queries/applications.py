"""Whole applications, from raw input to served figures."""

from collections import Counter
from datetime import datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import utc_date
from adtally.operators.breakdowns import lifetime_breakdowns
from adtally.operators.reports import campaign_overview, campaign_list_aggregates
from adtally.operators.timeline import filter_by_arrival_time
from adtally.plans.ingest import Receipt, append_payloads
from adtally.plans.refresh import CAMPAIGN_TABLES, refresh
from adtally.queries.common import (
    BATCH_CUTOFF,
    RUN_TIME,
    create_empty_store,
    create_store_with_events,
    create_store_with_rollups,
)
from adtally.schemas import AMOUNT, CAMPAIGN_FACTS, PAYLOADS
from adtally.scratch import new_scratch_path
from adtally.session import run_concurrently
from adtally.sources.dataset import read_events, read_table
from adtally.sources.parquet import read_parquet, stream_parquet, write_parquet
from adtally.sources.rollup_table import RollupTable
from adtally.sources.store import Store
from adtally.streaming.ingest import consume_topic, ingest_feed
from adtally.streaming.replay import (
    Delivery,
    stage_deliveries,
    split_into_batches,
    replay,
)
from adtally.streaming.rollups import maintain_daily, maintain_hourly, maintain_rollups
from adtally.streaming.runner import await_streams, running


def feed_to_reports(
    spark: SparkSession, folder: str, *, now: datetime = RUN_TIME
) -> DataFrame:
    """Load the payloads, refresh both rollups, and report every campaign from the rollups."""
    store = create_store_with_rollups(spark, folder)
    append_payloads(store, read_table(spark, folder, "event_payloads"), now)
    refresh(store, now, tables=CAMPAIGN_TABLES)
    return campaign_overview(store.daily.read(), store.hourly.read())


def feed_to_breakdowns(
    spark: SparkSession, folder: str, *, now: datetime = RUN_TIME
) -> DataFrame:
    """Refresh all rollups before and after loading the payloads; report publishers, advertisers."""
    store = create_store_with_events(spark, folder)
    refresh(store, now)
    append_payloads(store, read_table(spark, folder, "event_payloads"), now)
    refresh(store, now)
    return lifetime_breakdowns(store.publishers.read(), store.advertisers.read())


def topic_to_publisher_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The publisher table, with a consumer filling the log while three rollups follow it."""
    store = create_store_with_events(spark, folder)
    messages = read_table(spark, folder, "topic_messages")

    def consume() -> None:
        replay(
            messages,
            "published_at",
            f"{store.root}/inbox",
            partial(consume_topic, store),
        )

    def catch_up() -> None:
        await_streams(*maintain_rollups(store))

    run_concurrently(spark, consume, catch_up)
    catch_up()
    return store.publishers.read()


def refresh_with_live_readers(
    spark: SparkSession,
    folder: str,
    *,
    every: str = "30 seconds",
    cut: datetime = BATCH_CUTOFF,
) -> DataFrame:
    """The campaign lists that a reader was served while the rollups were refreshed twice.

    Two permanent streams refresh the earlier daily and hourly tables at the interval ``every``:
    first with the arrivals up to ``cut`` and then with the rest. A reader asks both tables for
    their campaign totals before, again and again meanwhile, and afterwards. Each answer names the
    table version that it came from, and ``in_every_answer`` says whether a row was in all the
    answers from that version, exactly once. A half-applied upsert would make it false.
    """
    inbox = new_scratch_path(spark, "arrivals")
    events = read_events(spark, folder)
    groups = [
        filter_by_arrival_time(events, None, until=cut),
        filter_by_arrival_time(events, cut),
    ]
    facts = [
        group.select(*CAMPAIGN_FACTS.names) for group in groups if not group.isEmpty()
    ]
    arrivals = stage_deliveries(spark, facts, inbox)
    store = create_store_with_rollups(spark, folder, events=inbox)
    served = f"{store.root}/served"
    answers = Counter()
    spend_columns = {store.daily: "total_spend", store.hourly: "spend"}

    def ask(table: RollupTable) -> DataFrame:
        version = table.version()
        answers[source := f"{table.name}/{version}"] += 1
        totals = (
            table.read(version)
            .groupBy("campaign_id")
            .agg(*campaign_list_aggregates(spend_columns[table]))
        )
        about = {
            "table_name": table.name,
            "table_version": version,
            "answer": answers[source],
        }
        return totals.select(
            *(F.lit(value).alias(name) for name, value in about.items()), "*"
        )

    def report() -> DataFrame:
        return ask(store.daily).union(ask(store.hourly))

    def deliver_next() -> None:
        if arrivals:
            arrivals.pop(0)()

    opened_before = report()
    deliver_next()
    with running(
        maintain_daily(store, every), maintain_hourly(store, every)
    ) as streams:
        for refreshes in range(1, len(facts) + 1):
            while min(table.version() for table in spend_columns) <= refreshes:
                write_parquet(report(), served)
                for stream in streams:
                    stream.awaitTermination(1)
            deliver_next()
        write_parquet(opened_before.union(report()), served)

    asked = F.map_from_arrays(F.lit([*answers]), F.lit([*answers.values()]))
    all_answers = F.sequence(
        F.lit(1), asked[F.concat_ws("/", "table_name", "table_version")]
    )
    is_whole = F.sort_array(F.collect_list("answer")) == all_answers
    rows = read_parquet(spark, served, opened_before.schema)
    return rows.groupBy(*rows.drop("answer").columns).agg(
        is_whole.alias("in_every_answer")
    )


def stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """A recovery drill: stop the feed between a write and its record, restart, and compare tables.

    The restarted feed gets the unrecorded batch a second time, while the rollups follow the log.
    Each campaign-day shows its daily figures beside its events in the log and its hourly sums.
    """
    store = create_empty_store(spark)
    inbox = f"{store.root}/inbox"
    feed = stream_parquet(spark, inbox, PAYLOADS)
    payloads = read_table(spark, folder, "event_payloads")
    batches = stage_deliveries(spark, split_into_batches(payloads, "payload_id"), inbox)
    middle = len(batches) // 2

    def ingest(pending: list[Delivery]) -> None:
        for deliver in pending:
            deliver()
            await_streams(ingest_feed(store, feed))

    def restart_feed() -> None:
        await_streams(ingest_feed(store, feed))
        ingest(batches[middle + 1 :])

    def catch_up() -> None:
        await_streams(maintain_daily(store), maintain_hourly(store))

    ingest(batches[:middle])
    batches[middle]()
    _ingest_without_commit(store, feed)
    run_concurrently(spark, restart_feed, catch_up)
    catch_up()
    return _join_log_and_rollups(store)


class PlannedStop(Exception):
    """Ends a stream on purpose in a recovery drill."""


def _ingest_without_commit(store: Store, feed: DataFrame) -> None:
    def stop(_receipt: Receipt) -> None:
        raise PlannedStop

    try:
        await_streams(ingest_feed(store, feed, on_batch=stop))
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise


def _join_log_and_rollups(store: Store) -> DataFrame:
    logged = (
        store.events.read()
        .groupBy("campaign_id", utc_date("event_time").alias("event_date"))
        .agg(F.count("*").alias("logged_events"))
    )
    hours = (
        store.hourly.read()
        .groupBy("campaign_id", utc_date("event_hour").alias("event_date"))
        .agg(
            F.sum("impressions").alias("hourly_impressions"),
            F.sum("spend").cast(AMOUNT).alias("hourly_spend"),
        )
    )
    keys = store.daily.keys
    figures = ["impressions", "clicks", "total_spend", "unique_devices"]
    days = store.daily.read().select(*keys, *figures)
    return days.join(logged, keys, "left").join(hours, keys, "left")
