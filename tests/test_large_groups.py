"""Force the large-group code paths on small tables and compare with brute-force results."""

import random

import pytest
from pyspark.sql import functions as F

from adtally.operators import estimates
from adtally.operators.attribution import attribute_clicks
from adtally.operators.audiences import publisher_overlap
from adtally.operators.breakdowns import advertiser_campaigns
from adtally.operators.joins import join_group_columns
from adtally.operators.ordering import number_rows
from adtally.operators.quantiles import exact_percentiles
from adtally.operators.segments import segment_breakdown
from adtally.operators.skew import build_hot_key_condition
from adtally.queries import load_expected_sql
from adtally.queries.catalog import QUERIES
from adtally.session import overriding
from adtally.sources.dataset import read_events
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_table,
    column,
    event,
    make_events_df,
    get_physical_plan,
    rows,
    run_sql,
    write_dataset,
)


@pytest.fixture(autouse=True)
def many_small_partitions(spark):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    }
    with overriding(spark, conf):
        yield


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=2)
    )


def make_large_group(spark, num_rows, device_expr):
    """Build ``num_rows`` impressions over three days; ``device_expr`` maps ``id`` to a device ID."""
    base_df = make_events_df(spark, event()).withColumn(
        "id", F.explode(F.sequence(F.lit(0), F.lit(num_rows - 1)))
    )
    event_time = F.col("event_time") + F.make_dt_interval(F.col("id") % 3)
    return base_df.withColumns(
        {"device_id": device_expr.cast("string"), "event_time": event_time}
    )


def collect_with_skew_join(df) -> list:
    """Collect ``df`` with low AQE skew thresholds and assert that the plan uses a skew join."""
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with overriding(df.sparkSession, skew_conf):
        result = df.collect()
    assert "skew=true" in get_physical_plan(df)
    return result


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(300).select(
        F.greatest(F.col("id") % 7, F.lit(4)).alias("group"), "id"
    )
    assert rows(number_rows(df, ["id"]), "id", "position") == [
        (n, n + 1) for n in range(300)
    ]
    numbered = rows(number_rows(df, ["id"], within=["group"]))
    for group in (4, 5, 6):
        positions = [row[2] for row in numbered if row[0] == group]
        assert positions == list(range(1, len(positions) + 1))


def test_hot_key_condition_matches_only_skewed_key(spark):
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    hot_key_df = df.filter(build_hot_key_condition(df, ["key"], rows_per_task=5_000))
    assert rows(hot_key_df.groupBy("key").count()) == [(None, 20_000)]


@pytest.mark.parametrize("rows_per_task", [1, 3, 25])
def test_attribution_propagates_impressions_across_slices(
    spark, awkward, rows_per_task
):
    attributed_df = attribute_clicks(read_events(spark, awkward), rows_per_task)
    assert_same_table(
        attributed_df.toArrow(),
        run_sql(awkward, load_expected_sql("click_attribution")),
    )


def test_hot_device_is_counted_once_per_segment(spark, awkward):
    segments_df = segment_breakdown(read_events(spark, awkward), rows_per_task=60)
    assert_same_table(
        segments_df.toArrow(), run_sql(awkward, load_expected_sql("segment_breakdown"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "click_attribution",
        "incremental_refresh",
        "ingestion_audit",
        "repeated_payloads",
        "warehouse_rebuild",
        "warehouse_repair",
    ],
)
def test_results_are_unchanged_without_auto_broadcast(spark, awkward, name):
    assert_same_table(
        QUERIES[name](spark, awkward).toArrow(),
        run_sql(awkward, load_expected_sql(name)),
    )


def test_hot_advertiser_uses_skew_join_when_totals_are_not_broadcast(spark):
    row_id = F.col("id").cast("string")
    advertiser_expr = F.when(F.col("id") % 3 == 0, "dominant").otherwise(row_id)
    events_df = make_large_group(spark, 9000, F.lit(0)).withColumns(
        {"campaign_id": row_id, "advertiser_id": advertiser_expr}
    )
    assert len(collect_with_skew_join(advertiser_campaigns(events_df))) == 9000


def test_skew_join_applies_when_followed_by_group_by_on_join_key(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    weights_df = spark.range(9000).selectExpr("id AS key", "2 AS weight")
    joined_df = join_group_columns(
        spark.range(9000).select(join_key, "id"), weights_df, "key"
    )
    totals = dict(
        collect_with_skew_join(joined_df.groupBy("key").agg(F.expr("sum(id * weight)")))
    )
    assert (len(totals), totals[0]) == (6001, 2 * sum(range(0, 9000, 3)))


def test_publisher_overlap_aggregates_across_device_blocks(spark, awkward):
    overlap_df = publisher_overlap(read_events(spark, awkward), block_devices=2)
    assert_same_table(
        overlap_df.toArrow(), run_sql(awkward, load_expected_sql("publisher_overlap"))
    )


def test_percentiles_are_exact_after_repeated_bucket_splits(spark):
    rng = random.Random(3)
    groups = {
        "clustered": [10**12 + rng.randrange(300) for _ in range(400)],
        "spread": [rng.randrange(-(10**17), 10**17) for _ in range(101)],
        "constant": [-5] * 50,
        "single": [0],
    }
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "k string, v long"
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    assert rows(exact_percentiles(df, "k", "v", percentiles, max_buckets=4)) == [
        (
            key,
            *[
                sorted(values)[-(-p * len(values) // 100) - 1]
                for p in percentiles.values()
            ],
        )
        for key, values in sorted(groups.items())
    ]


def test_estimates_above_sketch_size_are_within_tolerance_and_ignore_duplicates(spark):
    events_df = make_large_group(spark, 90_000, F.col("id") % 40_000)
    baseline = rows(
        estimates.estimated_campaign_daily(events_df), "event_date", "unique_devices"
    )
    assert [devices for _, devices in baseline] == pytest.approx([30_000] * 3, rel=0.05)

    with_duplicates_df = estimates.estimated_campaign_daily(
        events_df.union(events_df).repartition(5)
    )
    assert rows(with_duplicates_df, "event_date", "unique_devices") == baseline

    reach_df = estimates.reach_by_period(estimates.device_sketches(events_df))
    lifetime_reach = column(
        reach_df.filter("period_kind = 'lifetime'"), "unique_devices"
    )
    assert lifetime_reach == pytest.approx([40_000], rel=0.05)


def test_detects_heavy_hitter_just_above_threshold(spark):
    row_id = F.col("id")
    device_expr = (
        F.when(row_id % 3 == 1, -1).when(row_id % 990 == 0, -2).otherwise(row_id)
    )
    heavy_hitters_df = estimates.heavy_devices(
        make_large_group(spark, 50_000, device_expr).repartition(4)
    )
    assert rows(heavy_hitters_df) == [("-1", 16_667, 50_000), ("-2", 51, 50_000)]
