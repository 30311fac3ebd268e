"""End-to-end query tests on sample, edge-case and empty datasets."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pytest

from adtally.ml.features import price_borders
from adtally.queries import load_expected_sql
from adtally.queries.catalog import QUERIES
from adtally.sources.dataset import read_events
from tests.awkward import make_edge_case_tables
from tests.support import run_sql, write_dataset

# Queries with no single exact result. Each has a dedicated test below.
APPROXIMATE_QUERIES = {
    "approx_price_quantiles",
    "approx_reach_merge",
    "campaign_expected_clicks",
    "click_feature_drift",
    "click_feature_importance",
    "click_model_calibration",
    "click_model_holdout",
    "click_model_retrain",
    "click_model_rounds",
    "click_model_scorecard",
    "click_model_train",
    "click_predict",
    "message_encode",
    "stream_click_predict",
    "stream_hourly_closed",
}

# Per-query settings that affect wait times but not results.
SETTINGS = {"refresh_with_live_readers": {"every": "1 second"}}

HOLDOUT_FILTER = "event_time >= TIMESTAMPTZ '2025-11-07 00:00:00Z'"
SCORABLE_FILTER = """content_type || device_type || geo_region IS NOT NULL
    AND isfinite(bid_price) AND hour_of_day BETWEEN 0 AND 23"""


def area_under_curve(positives: list[float], negatives: list[float]) -> float:
    """Compute ROC AUC: the probability that a click outscores a non-click, with ties as 0.5."""
    negatives = sorted(negatives)
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


@pytest.fixture(scope="module")
def folders(sample, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample,
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]


@pytest.fixture(scope="module")
def runs(spark, folders):
    """Run a query on all datasets concurrently, since small jobs leave most cores idle."""

    def run_query(name: str, folder: str):
        return QUERIES[name](spark, folder, **SETTINGS.get(name, {})).toArrow()

    @cache
    def run_on_all_datasets(name: str) -> dict[str, Future]:
        with ThreadPoolExecutor() as pool:
            return {
                folder: pool.submit(run_query, name, folder)
                for folder in folders.values()
            }

    return run_on_all_datasets


@pytest.fixture
def query(runs, folder):
    return lambda name: runs(name)[folder].result().to_pylist()


@pytest.fixture
def sql(folder):
    return lambda statement: [
        tuple(row.values()) for row in run_sql(folder, statement).to_pylist()
    ]


def test_price_quantile_rank_error_is_within_half_a_percent(query, sql):
    groups = sql(
        "SELECT publisher_id, content_type, list(bid_price) FROM ad_events GROUP BY ALL"
    )
    actual = {
        (r["publisher_id"], r["content_type"]): r
        for r in query("approx_price_quantiles")
    }
    assert len(actual) == len(groups)
    for *key, prices in groups:
        row, prices, count = actual[tuple(key)], sorted(prices), len(prices)
        assert (row["total_events"], row["min_price"]) == (count, prices[0])
        assert row["max_price"] == prices[-1]
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) * count / 100), 1)
            max_rank = math.ceil((percentile + 0.5) * count / 100)
            assert row[f"p{percentile}_price"] in prices[min_rank - 1 : max_rank]


def test_merged_sketches_estimate_reach_per_period(query, sql):
    expected = sql(f"""
        SELECT campaign_id, kind,
            min(if(kind = 'lifetime', event_date, date_trunc(unit, event_date)))::DATE,
            count(DISTINCT event_date), count(DISTINCT device_id)
        FROM ({load_expected_sql("dated_events")}),
            (VALUES ('week', 'week'), ('month', 'month'), ('lifetime', NULL)) periods(kind, unit)
        GROUP BY campaign_id, kind, date_trunc(unit, event_date)""")
    actual = sorted(tuple(row.values()) for row in query("approx_reach_merge"))
    assert [row[:4] for row in actual] == sorted(row[:4] for row in expected)
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in sorted(expected)], rel=0.05
    )


def test_message_encoding_round_trips(query, folder):
    events = run_sql(folder, "SELECT * EXCLUDE created_at FROM ad_events").to_pylist()
    messages, decoded = query("message_encode"), {}
    for message in messages:
        fields = json.loads(message["message_value"], parse_float=Decimal)
        fields["event_time"] = datetime.fromisoformat(fields["event_time"])
        decoded[message["message_key"]] = fields
    assert len(messages) == len(events)
    assert decoded == {event["event_id"]: event for event in events}
    partitions = [message["kafka_partition"] for message in messages]
    assert sum(partitions.count(partition) for partition in range(3)) == len(messages)
    assert (
        max(partitions.count(partition) for partition in range(3)) <= len(messages) / 2
    )


def test_closed_hourly_windows_count_on_time_events_exactly_once(query, sql):
    bounds = sql(f"""
        WITH judged AS (
            SELECT *, max(event_time) OVER () AS newest,
                event_time + INTERVAL 2 HOUR > max(event_time) OVER (ORDER BY created_at) AS on_time
            FROM ({load_expected_sql("dated_events")})
        )
        SELECT campaign_id, timezone('UTC', event_hour), count(*) FILTER (on_time), count(*),
            sum(bid_price)
        FROM judged WHERE event_hour + INTERVAL 3 HOUR <= newest GROUP BY ALL""")
    result = query("stream_hourly_closed")
    emitted = {(row["campaign_id"], row["event_hour"]): row for row in result}
    assert len(emitted) == len(result)
    for campaign_id, hour, on_time_count, total_count, spend in bounds:
        row = emitted.pop((campaign_id, hour), {"counted_events": 0})
        assert on_time_count <= row["counted_events"] <= total_count
        assert row["counted_events"] < total_count or row["spend"] == spend
    assert not emitted


def test_trained_model_scores_depend_only_on_features(query, sql):
    scored = {row["event_id"]: row for row in query("click_model_train")}
    events = sql("""
        SELECT event_id, (event_type = 'click')::INT, content_type, device_type, geo_region,
            bid_price, hour(timezone('UTC', event_time))
        FROM ad_events""")
    assert len(scored) == len(events)
    scores_by_features = defaultdict(set)
    for event_id, label, *features in events:
        assert (scored[event_id]["label"], scored[event_id]["model_version"]) == (
            label,
            "v1",
        )
        scores_by_features[tuple(features)].add(scored[event_id]["click_probability"])
    assert all(
        len(scores) == 1 and 0 < min(scores) < 1
        for scores in scores_by_features.values()
    )
    expected_clicks = sum(row["click_probability"] for row in scored.values())
    assert expected_clicks == pytest.approx(sum(event[1] for event in events), rel=0.01)


def test_batch_and_streaming_predictions_match(query, sql):
    batch_rows = sorted(query("click_predict"), key=lambda row: row["request_id"])
    assert [(row["request_id"], row["status"]) for row in batch_rows] == sql(f"""
        SELECT request_id, if({SCORABLE_FILTER}, 'scored', 'rejected')
        FROM prediction_requests ORDER BY request_id""")
    scores = [
        tuple(row.values())[2:] for row in batch_rows if row["status"] == "scored"
    ]
    assert all(
        0 <= prob <= 1 and ctr >= 0 and version == "v1" for prob, ctr, version in scores
    )
    assert [ctr for _, ctr, _ in sorted(scores)] == sorted(ctr for _, ctr, _ in scores)
    assert {tuple(r.values())[2:] for r in batch_rows if r["status"] != "scored"} <= {
        (None,) * 3
    }

    stream_rows = sorted(
        query("stream_click_predict"), key=lambda row: row["request_id"]
    )
    assert len(stream_rows) == len(batch_rows)
    for stream_row, batch_row in zip(stream_rows, batch_rows):
        del batch_row["predicted_ctr"]
        assert stream_row == pytest.approx(batch_row, abs=1e-12)


def test_every_feature_has_an_importance(query, sql):
    result = query("click_feature_importance")
    categorical = sql("""
        SELECT DISTINCT name || '=' || value, name
        FROM (UNPIVOT ad_events ON content_type, device_type, geo_region)""")
    numeric = [("bid_price", "bid_price"), ("hour_of_day", "hour_of_day")]
    features = [(row["feature"], row["source_column"]) for row in result]
    assert sorted(features) == sorted(categorical + numeric)
    assert min(row["importance"] for row in result) >= 0
    assert sum(row["importance"] for row in result) == pytest.approx(
        1 if categorical else 0
    )


def test_feature_drift_compares_event_and_request_distributions(
    spark, folder, query, sql
):
    bin_edges = price_borders(read_events(spark, folder))
    price_bin = f"len(list_filter({bin_edges}::DOUBLE[], lambda border: border < bid_price::DOUBLE))"
    price_bin = f"if(bid_price::DOUBLE < (SELECT min(bid_price)::DOUBLE FROM ad_events), -1, {price_bin})"
    shared_columns = f"content_type, device_type, geo_region, {price_bin}"
    events = sql(
        f"SELECT {shared_columns}, hour(timezone('UTC', event_time)) FROM ad_events"
    )
    requests = sql(
        f"SELECT {shared_columns}, hour_of_day FROM prediction_requests WHERE {SCORABLE_FILTER}"
    )
    features = ["content_type", "device_type", "geo_region", "bid_price", "hour_of_day"]
    result = {
        row.pop("feature"): tuple(row.values()) for row in query("click_feature_drift")
    }
    for feature, *samples in zip(features, zip(*events), zip(*requests)):
        event_counts, request_counts = map(Counter, samples)
        unseen_count = sum(
            request_counts[value]
            for value in request_counts.keys() - event_counts.keys()
        )
        diffs = [
            abs(event_counts[v] / len(events) - request_counts[v] / len(requests))
            for v in event_counts | request_counts
        ]
        assert result.pop(feature) == pytest.approx(
            (len(requests), unseen_count, sum(diffs) / 2)
        )
    assert not result


def test_retraining_keeps_both_versions(query, sql):
    result = sorted(tuple(row.values()) for row in query("click_model_retrain"))
    assert [row[:-1] for row in result] == sql("""
        SELECT name, count(*), count(*) FILTER (event_type = 'click'), max(created_at),
            2 + count(DISTINCT content_type) + count(DISTINCT device_type)
                + count(DISTINCT geo_region),
            name = 'v2'
        FROM ad_events, (VALUES ('v1'), ('v2')) versions(name)
        WHERE name = 'v2' OR created_at <= TIMESTAMPTZ '2025-11-01 00:00:00Z'
        GROUP BY name ORDER BY name""")
    for _, events, clicks, *_, log_loss in result:
        base_rate = clicks / events
        assert (
            0
            < log_loss
            < -base_rate * math.log(base_rate)
            - (1 - base_rate) * math.log(1 - base_rate)
        )


def test_scorecard_matches_holdout_scores(query, sql):
    scored, [scorecard] = query("click_model_holdout"), query("click_model_scorecard")
    assert sorted((row["event_id"], row["label"]) for row in scored) == sql(
        f"SELECT event_id, (event_type = 'click')::INT FROM ad_events WHERE {HOLDOUT_FILTER} ORDER BY 1"
    )
    positives = [row["click_probability"] for row in scored if row["label"]]
    negatives = [row["click_probability"] for row in scored if not row["label"]]
    assert (scorecard["total_events"], scorecard["clicks"]) == (
        len(scored),
        len(positives),
    )
    if scored:
        total_loss = -sum(map(math.log, positives)) - sum(
            math.log(1 - prob) for prob in negatives
        )
        assert scorecard["roc_auc"] == pytest.approx(
            area_under_curve(positives, negatives)
        )
        assert scorecard["log_loss"] == pytest.approx(total_loss / len(scored))


def test_holdout_auc_is_comparable_to_best_single_feature_baseline(spark, sample):
    largest_dataset = str(Path(sample).with_name("sf0.1"))
    baseline = run_sql(
        largest_dataset,
        f"""
        SELECT event_type = 'click' AS clicked, share FROM ad_events JOIN (
            SELECT content_type, avg((event_type = 'click')::INT) AS share
            FROM ad_events WHERE NOT {HOLDOUT_FILTER} GROUP BY 1
        ) USING (content_type) WHERE {HOLDOUT_FILTER}""",
    ).to_pylist()
    scores_by_label = [
        [r["share"] for r in baseline if r["clicked"] == label]
        for label in (True, False)
    ]
    scorecard = QUERIES["click_model_scorecard"](spark, largest_dataset).first()
    assert scorecard.roc_auc >= area_under_curve(*scores_by_label) - 0.02


def test_calibration_bins_aggregate_holdout_scores(query):
    bins = defaultdict(list)
    for row in query("click_model_holdout"):
        bins[math.floor(row["click_probability"] * 100)].append(row)
    result = {
        row.pop("band"): tuple(row.values()) for row in query("click_model_calibration")
    }
    assert result.keys() == bins.keys()
    for bin_id, scored in bins.items():
        count = len(scored)
        clicks = sum(row["label"] for row in scored)
        predicted = sum(row["click_probability"] for row in scored)
        assert result[bin_id] == pytest.approx(
            (count, clicks, predicted / count, clicks / count)
        )


def test_training_loss_decreases_over_rounds(query, sql):
    curve = sorted(query("click_model_rounds"), key=lambda row: row["rounds"])
    [split_sizes] = sql(
        f"SELECT count(*) FILTER (NOT {HOLDOUT_FILTER}), count(*) FILTER ({HOLDOUT_FILTER}) FROM ad_events"
    )
    assert [row["rounds"] for row in curve] == (
        [10, 20, 30, 40, 50] if all(split_sizes) else []
    )
    assert all(
        (row["training_events"], row["holdout_events"]) == split_sizes for row in curve
    )
    train_losses = [row["training_log_loss"] for row in curve]
    assert all(
        later <= earlier + 0.001
        for earlier, later in zip(train_losses, train_losses[1:])
    )
    best = sorted(curve, key=lambda row: row["holdout_log_loss"])[:1]
    assert [row for row in curve if row["is_best"]] == best


def test_total_expected_clicks_match_actual_clicks(query, sql):
    result = sorted(tuple(row.values()) for row in query("campaign_expected_clicks"))
    assert [row[:3] for row in result] == sql("""
        SELECT campaign_id, count(*), count(*) FILTER (event_type = 'click')
        FROM ad_events GROUP BY 1 ORDER BY 1""")
    for _, events, clicks, expected_clicks, click_index in result:
        assert 0 < expected_clicks < events
        assert click_index == pytest.approx(clicks / expected_clicks)
    assert sum(row[3] for row in result) == pytest.approx(
        sum(row[2] for row in result), rel=0.01
    )
