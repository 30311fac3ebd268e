"""Test the physical plan properties that determine how jobs scale on a large cluster."""

import re

import pytest

from adtally.plans.refresh import REPORTING_TABLES, compute_rollups
from adtally.plans.warehouse import Warehouse
from adtally.queries.catalog import QUERIES
from adtally.session import overriding
from tests.support import get_physical_plan

# (expected file scans, maximum shuffles) for reports that execute as a single plan.
BUDGETS = {
    "campaign_daily": (1, 2),
    "campaign_hourly": (1, 1),
    "publisher_daily": (1, 1),
    "advertiser_daily": (1, 2),
    "approx_unique_devices": (1, 1),
    "campaign_detail": (1, 3),
    "campaign_kpis": (1, 2),
    "campaign_reach": (1, 2),
    "hourly_series_filled": (1, 2),
    "click_attribution": (1, 1),
    "events_coerce": (1, 0),
    "message_decode": (1, 1),
    "warehouse_reconcile": (2, 1),
}


@pytest.fixture
def plan(spark, sample):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample))


@pytest.mark.parametrize("name", BUDGETS)
def test_report_stays_within_scan_and_shuffle_budget(plan, name):
    plan_text, (expected_scans, max_shuffles) = plan(name), BUDGETS[name]
    assert plan_text.count("FileScan") == expected_scans
    assert plan_text.count("Exchange") <= max_shuffles
    # The only Python UDF allowed receives just the messages that might exceed JVM parser limits.
    assert not re.search(
        r"SinglePartition|Cartesian|NestedLoop|Python(?! \[simplify\(CASE)", plan_text
    )


def test_attribution_scans_event_log_without_staging(plan):
    assert "ad_events.parquet" in plan("click_attribution")


def test_rebuild_deduplicates_once_for_all_rollups(spark, sample, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.events.adopt(f"{sample}/warehouse_events.parquet")
    events_df = warehouse.distinct_events(str(tmp_path / "staged"))
    for rollup_df in compute_rollups(warehouse, events_df, REPORTING_TABLES).values():
        assert all("/staged/" in path for path in rollup_df.inputFiles())
        assert get_physical_plan(rollup_df).count(
            "FileScan"
        ) == 1 and "Join" not in get_physical_plan(rollup_df)


def test_rollups_prune_unused_columns(plan):
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan("campaign_hourly"))[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "event_time",
        "event_type",
        "campaign_id",
        "bid_price",
    ]


@pytest.mark.parametrize(
    ("name", "column"),
    [("campaign_list_filtered", "content_type")],
)
def test_filters_are_pushed_down_to_file_scan(plan, name, column):
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan(name))[1]
    assert f"EqualTo({column}," in pushed_filters
    assert "GreaterThanOrEqual(event_time," in pushed_filters


@pytest.mark.parametrize("name", ["events_defaults", "message_decode"])
def test_validation_codegen_stays_below_jit_method_size_limit(
    spark, sample, capsys, name
):
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        QUERIES[name](spark, sample).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_message_decode_validates_once_and_parses_fields_once(spark, sample, capsys):
    QUERIES["message_decode"](spark, sample).explain("formatted")
    schema_types = re.findall(r"from_json\((\w+)", capsys.readouterr().out)
    assert schema_types == ["ArrayType", "StructField"]
