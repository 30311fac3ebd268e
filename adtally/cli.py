"""Run the library's jobs from a shell or a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from adtally import schemas
from adtally.functions.clock import Span
from adtally.ml.prediction import score_requests
from adtally.ml.registry import UnknownModelError
from adtally.operators import breakdowns, listing, reports, series
from adtally.plans import ingest, refresh
from adtally.plans.database import export_rollup, import_events
from adtally.plans.warehouse import TASKS, Warehouse, repair_warehouse, run_warehouse
from adtally.queries.catalog import QUERIES
from adtally.session import MissingSettingError, build_session
from adtally.sources import topic
from adtally.sources.arrivals import ArrivalTracker
from adtally.sources.jdbc import Database, JdbcTable
from adtally.sources.json_reports import export_json
from adtally.sources.parquet import stream_parquet
from adtally.sources.store import Store
from adtally.streaming.ingest import consume_topic, ingest_feed
from adtally.streaming.rollups import maintain_rollups
from adtally.streaming.runner import await_streams

_ADOPTABLE_TABLES = ("events", "ingestion_log", "daily", "hourly")

_INPUTS = {
    "payloads": (schemas.PAYLOADS, ingest.append_payloads),
    "messages": (schemas.MESSAGES, ingest.consume_messages),
    "manual": (schemas.MANUAL_REQUESTS, ingest.insert_manually),
}

# Maps each report name to its source table and report function.
_REPORTS = {
    "list": ("daily", reports.campaign_list),
    "detail": ("daily", reports.campaign_detail),
    "kpis": (
        "daily",
        lambda daily: reports.campaign_kpis(reports.campaign_detail(daily)),
    ),
    "ctv": ("daily", lambda daily: reports.ctv_split(reports.campaign_detail(daily))),
    "hourly": ("hourly", series.hourly_series),
    "publishers": ("publishers", breakdowns.campaign_publishers),
}

# Errors with self-explanatory messages, reported without a traceback.
_USER_ERRORS = (
    MissingSettingError,
    UnknownModelError,
    refresh.RollupValidationError,
    reports.UnknownCampaignError,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except _USER_ERRORS as exc:
        raise SystemExit(str(exc)) from exc
    if result is None:
        return
    if args.parquet:
        result.write.parquet(args.parquet)
    elif args.json:
        export_json(result, args.json)
    else:
        result.show(truncate=False)


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a store from existing Parquet tables without moving them."""
    store = Store(spark, args.store)
    for table in _ADOPTABLE_TABLES:
        if path := getattr(args, table):
            getattr(store, table).adopt(path)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one batch of Parquet input to the event log."""
    schema, job = _INPUTS[args.kind]
    store = Store(spark, args.store)
    print(job(store, spark.read.schema(schema).parquet(args.path)))


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replay messages missing from the ingestion log and report unrecoverable offsets."""
    messages = spark.read.schema(schemas.MESSAGES).parquet(args.messages)
    return ingest.replay_gaps(Store(spark, args.store), messages)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files in a store's logs."""
    store = Store(spark, args.store)
    for log in (store.events, store.ingestion_log, store.quarantine):
        print(f"{log.path}: {len(log.compact())} days rewritten")
    if args.ids:
        store.event_ids.compact()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the daily, hourly, publisher and advertiser rollups."""
    store = Store(spark, args.store)
    if args.touched:
        overlap = timedelta(minutes=args.settle_minutes)
        refresh.refresh_incremental(
            store, overlap=overlap, tables=refresh.REPORTING_TABLES
        )
    else:
        refresh.refresh(store, strict=args.strict)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest from a folder or from Kafka, and keep the rollups up to date."""
    store = Store(spark, args.store)
    trigger_interval = args.every
    ingest_queries = []
    if args.payloads:
        payloads = stream_parquet(spark, args.payloads, schemas.PAYLOADS)
        ingest_queries = [ingest_feed(store, payloads, trigger_interval)]
    elif args.messages:
        messages = topic.FolderTopic(spark, args.messages).subscribe()
        ingest_queries = [consume_topic(store, messages, trigger_interval)]
    elif args.kafka:
        ingest_queries = [
            consume_topic(store, topic.subscribe(spark, *args.kafka), trigger_interval)
        ]
    if trigger_interval is None:
        await_streams(*ingest_queries)
    await_streams(*ingest_queries, *maintain_rollups(store, trigger_interval))


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a report from the stored rollups."""
    table, report_fn = _REPORTS[args.name]
    rollup = getattr(Store(spark, args.store), table).read()
    if args.campaign is not None:
        campaign_rollup = reports.filter_by_campaign(rollup, args.campaign)
        rollup = reports.require_campaign_exists(campaign_rollup, args.campaign)
    return report_fn(rollup)


def _campaigns(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List campaigns filtered by date range and content type, with pagination."""
    date_range = args.start_date, args.end_date
    events = Store(spark, args.store).events.during(Span.of_days(*date_range))
    totals = listing.filter_campaigns(events, content_type=args.content_type)
    return listing.paginate(
        reports.order_by_campaign_id(totals), args.limit, args.offset
    )


def _advertiser(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show an advertiser's per-campaign breakdown and overall totals."""
    return breakdowns.advertiser_campaigns(
        Store(spark, args.store).events.read(), args.id
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new events from a database table to the event log."""
    database = Database.from_session(spark)
    column_mapping = dict(args.column)
    source = JdbcTable(spark, database, args.table, stored_names=column_mapping)
    import_events(
        Store(spark, args.store), source, timedelta(minutes=args.settle_minutes)
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a rollup's changed days into a database table."""
    store = Store(spark, args.store)
    database = Database.from_session(spark)
    rollup = getattr(store, args.rollup)
    export_rollup(store, rollup, database, args.table, dict(args.column), args.narrow)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract a store's new events, then load, rebuild, archive and retrain."""
    cutoff = datetime.now(UTC) - timedelta(minutes=args.settle_minutes)
    warehouse = Warehouse(spark, args.warehouse)
    tracker = ArrivalTracker(
        Store(spark, args.store).events, warehouse.progress("source_arrivals")
    )
    run_warehouse(warehouse, tracker.after(warehouse.mark()), args.tasks, cutoff)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all warehouse tasks on the events that earlier runs missed."""
    events = Store(spark, args.store).events.read()
    repair_warehouse(Warehouse(spark, args.warehouse), events)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a date range of a store's daily rollup from a warehouse's archive."""
    archive = Warehouse(spark, args.warehouse).archive
    refresh.backfill_days(Store(spark, args.store), archive, args.first, args.last)


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a Parquet table of requests with a warehouse's click model."""
    model = Warehouse(spark, args.warehouse).models.load(args.version)
    requests = spark.read.schema(schemas.PREDICTION_REQUESTS).parquet(args.requests)
    return score_requests(model, requests)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    return QUERIES[args.name](spark, args.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                path_arg, help="a path on any file system that Spark reads"
            )
        return subparser

    adopt_cmd = add_command("adopt", _adopt, "store")
    for table in _ADOPTABLE_TABLES:
        adopt_cmd.add_argument(f"--{table.replace('_', '-')}", metavar="PATH")

    ingest_cmd = add_command("ingest", _ingest, "store")
    ingest_cmd.add_argument("kind", choices=_INPUTS)
    ingest_cmd.add_argument("path")

    replay_cmd = add_command("replay", _replay, "store", "messages")

    compact_cmd = add_command("compact", _compact, "store")
    compact_cmd.add_argument(
        "--ids", action="store_true", help="the id index too; pause ingestion"
    )

    refresh_cmd = add_command("refresh", _refresh, "store")
    mode = refresh_cmd.add_mutually_exclusive_group()
    mode.add_argument(
        "--strict", action="store_true", help="publish nothing if a rule is broken"
    )
    mode.add_argument(
        "--touched", action="store_true", help="only campaign-days with new arrivals"
    )

    stream_cmd = add_command("stream", _stream, "store")
    stream_cmd.add_argument(
        "--every", help="such as '30 seconds'; without it, catch up and end"
    )
    source = stream_cmd.add_mutually_exclusive_group()
    source.add_argument("--payloads", metavar="FOLDER")
    source.add_argument("--messages", metavar="FOLDER")
    source.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))

    report_cmd = add_command("report", _report, "store")
    report_cmd.add_argument("name", choices=_REPORTS)
    report_cmd.add_argument(
        "--campaign", help="only this campaign; fails if it is unknown"
    )

    campaigns_cmd = add_command("campaigns", _campaigns, "store")
    for date_arg in ("--start-date", "--end-date"):
        campaigns_cmd.add_argument(
            date_arg, type=date.fromisoformat, help="a UTC day, included"
        )
    campaigns_cmd.add_argument("--content-type")
    campaigns_cmd.add_argument(
        "--limit", type=int, help="the size of the page; by default all"
    )
    campaigns_cmd.add_argument(
        "--offset", type=int, default=0, help="how many campaigns to skip"
    )

    advertiser_cmd = add_command("advertiser", _advertiser, "store")
    advertiser_cmd.add_argument("id")

    import_cmd = add_command("import", _import, "store")
    export_cmd = add_command("export", _export, "store")
    import_cmd.add_argument("table")
    export_cmd.add_argument("rollup", choices=refresh.REPORTING_TABLES)
    export_cmd.add_argument("--table", help="by default named like the rollup's folder")
    export_cmd.add_argument(
        "--narrow",
        action="store_true",
        help="hold back daily rows that smaller columns refuse",
    )

    add_command("repair", _repair, "store", "warehouse")

    warehouse_cmd = add_command("warehouse", _warehouse, "store", "warehouse")
    warehouse_cmd.add_argument("--tasks", nargs="+", choices=TASKS, default=TASKS)

    backfill_cmd = add_command("backfill", _backfill, "store", "warehouse")
    for date_arg in ("first", "last"):
        backfill_cmd.add_argument(
            date_arg, type=date.fromisoformat, help="a UTC day, included"
        )

    predict_cmd = add_command("predict", _predict, "warehouse", "requests")
    predict_cmd.add_argument("--version", help="by default the current one")

    query_cmd = add_command("query", _query, "folder")
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    query_cmd.epilog = "\n".join(
        f"{name:28}{q.__doc__.splitlines()[0]}" for name, q in QUERIES.items()
    )

    for incremental_cmd in (refresh_cmd, warehouse_cmd, import_cmd):
        incremental_cmd.add_argument(
            "--settle-minutes",
            type=int,
            default=10,
            help="how long an ingestion batch can take",
        )
    for database_cmd in (import_cmd, export_cmd):
        database_cmd.add_argument(
            "--column", nargs=2, action="append", default=[], metavar=("OURS", "THEIRS")
        )
    for result_cmd in (
        replay_cmd,
        report_cmd,
        campaigns_cmd,
        advertiser_cmd,
        predict_cmd,
        query_cmd,
    ):
        output = result_cmd.add_mutually_exclusive_group()
        output.add_argument(
            "--parquet", metavar="FOLDER", help="write the result, not a preview"
        )
        output.add_argument("--json", metavar="FOLDER", help="the same as JSON lines")
    return parser
