import pytest

from adtally.cli import main
from adtally.session import overriding
from adtally.sources.dataset import table_path
from adtally.sources.jdbc import JdbcTable, trial_database
from adtally.sources.store import Store
from tests.support import (
    parse_utc,
    column,
    corrupt_parquet_files,
    event,
    make_events_df,
    payload,
    rows,
    write_dataset,
)


@pytest.fixture
def inputs(tmp_path):
    request = {
        "request_id": 1,
        "requested_at": parse_utc("12:00"),
        "content_type": "ctv",
        "device_type": "tv_panel",
        "geo_region": "coast",
        "bid_price": 1.0,
        "hour_of_day": 10,
    }
    folder = write_dataset(
        tmp_path / "inputs",
        ad_events=[event(), event(event_type="click")],
        event_payloads=[payload(1), payload(2, event_type="view")],
        prediction_requests=[request],
    )
    return lambda name: table_path(folder, name)


def test_file_ingestion_to_report_end_to_end(spark, store, inputs, tmp_path, capsys):
    main(["adopt", store.root, "--events", inputs("ad_events")])
    main(["ingest", store.root, "payloads", inputs("event_payloads")])
    main(["refresh", store.root, "--strict"])
    main(["report", store.root, "kpis", "--campaign", "spring"])
    stdout = capsys.readouterr().out
    assert "appended=1, replayed=0, skipped=0, rejected=1" in stdout
    assert "50.00%" in stdout

    main(["report", store.root, "list", "--json", str(tmp_path / "list")])
    assert column(spark.read.json(str(tmp_path / "list")), "total_impressions") == [2]
    with pytest.raises(SystemExit, match="No data for campaign 'fall'"):
        main(["report", store.root, "hourly", "--campaign", "fall"])


def test_batch_refresh_populates_publisher_report(spark, store, inputs, tmp_path):
    main(["ingest", store.root, "payloads", inputs("event_payloads")])
    main(["compact", store.root, "--ids"])
    main(["refresh", store.root])
    report_path = str(tmp_path / "publishers")
    main(
        [
            "report",
            store.root,
            "publishers",
            "--campaign",
            "spring",
            "--parquet",
            report_path,
        ]
    )
    assert rows(spark.read.parquet(report_path), "publisher_id", "impressions") == [
        ("news", 1)
    ]
    assert rows(store.advertisers.read(), "advertiser_id", "total_impressions") == [
        ("acme", 1)
    ]


def test_stream_to_warehouse_and_prediction_end_to_end(spark, store, inputs, tmp_path):
    warehouse_path = str(tmp_path / "warehouse")
    predictions_path = str(tmp_path / "answers")
    main(["adopt", store.root, "--events", inputs("ad_events")])
    main(["stream", store.root, "--payloads", inputs("event_payloads")])
    assert rows(store.publishers.read(), "impressions", "clicks") == [(2, 1)]

    main(["warehouse", store.root, warehouse_path, "--settle-minutes", "0"])
    main(
        [
            "predict",
            warehouse_path,
            inputs("prediction_requests"),
            "--parquet",
            predictions_path,
        ]
    )
    [probability] = column(spark.read.parquet(predictions_path), "click_probability")
    assert probability == pytest.approx(1 / 3, abs=0.01)

    store.daily.replace(store.daily.read().filter("false"))
    main(["backfill", store.root, warehouse_path, "2026-03-01", "2026-03-01"])
    assert rows(store.daily.read(), "impressions", "clicks") == [(2, 1)]


def test_warehouse_load_skips_already_processed_files(spark, store, tmp_path):
    warehouse = Store(spark, str(tmp_path / "warehouse"))
    for day in ("2026-01-01", "2026-01-02", "2026-01-03"):
        store.events.append(make_events_df(spark, event(day)))
        if day == "2026-01-03":
            corrupt_parquet_files(tmp_path / "store/raw/events/utc_date=2026-01-01")
        main(["warehouse", store.root, warehouse.root, "--tasks", "load"])
    assert warehouse.events.read().count() == 3


@pytest.mark.parametrize(
    ("command", "argument", "refusal"),
    [
        ("predict", "requests", "No model at all"),
        ("export", "daily", "spark.adtally.jdbc.url"),
    ],
)
def test_missing_prerequisite_exits_with_error_message(
    store, command, argument, refusal
):
    with pytest.raises(SystemExit, match=refusal):
        main([command, store.root, argument])


def test_campaign_filters_pagination_and_advertiser_lookup(spark, store, tmp_path):
    excluded = [
        event("2026-02-28", campaign_id="old"),
        event(campaign_id="", content_type="mobile"),
    ]
    matching = [event(campaign_id=name, advertiser_id=name) for name in "cab"]
    store.events.append(make_events_df(spark, *matching, *excluded))
    page_path = str(tmp_path / "page")
    advertiser_path = str(tmp_path / "own")
    filters = ["--start-date", "2026-03-01", "--content-type", "ctv"]
    main(
        [
            "campaigns",
            store.root,
            *filters,
            "--offset",
            "1",
            "--limit",
            "9",
            "--parquet",
            page_path,
        ]
    )
    assert rows(spark.read.parquet(page_path), "position", "campaign_id") == [
        (2, "b"),
        (3, "c"),
    ]
    main(["advertiser", store.root, "acme", "--parquet", advertiser_path])
    assert rows(spark.read.parquet(advertiser_path), "campaign_id") == [("",), ("old",)]


def test_jdbc_import_and_export_end_to_end(spark, store):
    with trial_database(spark) as database:
        JdbcTable(spark, database, "events", stored_names={"event_time": "at"}).append(
            make_events_df(spark, event(), event("11:00"))
        )
        with overriding(spark, {"spark.adtally.jdbc.url": database.url}):
            main(["import", store.root, "events", "--column", "event_time", "at"])
            main(["refresh", store.root, "--touched"])
            main(["export", store.root, "hourly"])
        assert column(spark.read.jdbc(database.url, "hourly_stats"), "impressions") == [
            1,
            1,
        ]


@pytest.mark.usefixtures("spark")
def test_named_query_prints_preview(tmp_path, capsys):
    main(["query", write_dataset(tmp_path, ad_events=[event()]), "campaign_ids"])
    assert "spring" in capsys.readouterr().out
