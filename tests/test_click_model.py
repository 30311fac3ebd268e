from dataclasses import replace
from math import ceil

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from adtally import schemas
from adtally.ml import drift, evaluation, features, training
from adtally.ml.prediction import score_requests
from adtally.ml.registry import ModelRegistry
from adtally.ml.training import BoostingParams, train_click_model
from adtally.session import overriding
from tests.support import column, collect_dicts, event, make_events_df, make_df, rows

SIGNALS = {
    "content_type": "content_type = 'mobile'",
    "geo_region": "geo_region = ''",
    "bid_price": "bid_price > 6",
    "hour_of_day": "hour >= 18",
}


def make_events_with_signal(
    spark, signal: str, seed: int = 0, rates=(0.2, 0.02), size: int = 30_000
):
    """Generate events with click rate ``rates[0]`` where ``signal`` is true, else ``rates[1]``."""

    def hash_bucket(salt, num_buckets):
        return F.pmod(
            F.xxhash64("id", F.lit(f"{salt}{seed}")), F.lit(num_buckets)
        ).cast("int")

    def choose_value(salt, *values):
        return F.get(F.lit(list(values)), hash_bucket(salt, len(values)))

    base_df = make_events_df(spark, event("00:00")).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(size)))
    )
    randomized_df = base_df.withColumns(
        {
            "content_type": choose_value("content", "ctv", "mobile", "desktop"),
            "device_type": choose_value("device", "tv", "TV", "phone"),
            "geo_region": choose_value("region", "", "coast", "hills", "plains"),
            "bid_price": (hash_bucket("price", 800) / 100).cast(schemas.PRICE),
            "hour": hash_bucket("hour", 24),
            "event_time": F.col("event_time")
            + F.make_dt_interval(F.lit(0), hash_bucket("hour", 24)),
        }
    )
    is_click = hash_bucket("label", 10**6) / 10**6 < F.when(
        F.expr(signal), rates[0]
    ).otherwise(rates[1])
    other_type = choose_value("type", "impression", "impression", "impression", "bid")
    return randomized_df.withColumn(
        "event_type", F.when(is_click, "click").otherwise(other_type)
    )


def collect_scores(model, events) -> list[tuple]:
    return rows(model.score(features.build_examples(events)), "id", "click_probability")


@pytest.fixture(scope="module")
def events(spark):
    return make_events_with_signal(spark, SIGNALS["content_type"])


@pytest.fixture(scope="module")
def model(events):
    return train_click_model(events)


@pytest.mark.parametrize("source", SIGNALS)
def test_model_learns_injected_signal_and_generalizes(spark, source):
    model = train_click_model(make_events_with_signal(spark, SIGNALS[source]))
    importances = dict(
        rows(model.feature_importance().groupBy("source_column").sum("importance"))
    )
    assert importances[source] > 0.8
    assert sum(importances.values()) == pytest.approx(1)

    [metrics] = collect_dicts(
        evaluation.evaluate_model(
            model, make_events_with_signal(spark, SIGNALS[source], seed=1)
        )
    )
    assert metrics["roc_auc"] > 0.75
    assert metrics["expected_clicks"] == pytest.approx(metrics["clicks"], rel=0.1)


@pytest.mark.parametrize(
    "rates", [(0.004, 0.001), (1.0, 0.0)], ids=["rare", "separable"]
)
def test_scores_are_calibrated_at_extreme_click_rates(spark, rates):
    events = make_events_with_signal(spark, SIGNALS["content_type"], rates=rates)
    [metrics] = collect_dicts(
        evaluation.evaluate_model(train_click_model(events), events)
    )
    assert metrics["expected_clicks"] == pytest.approx(metrics["clicks"], rel=0.01)


@pytest.mark.parametrize(("event_type", "label"), [("click", 1), ("bid", 0)])
def test_single_class_model_predicts_that_class_with_certainty(
    spark, event_type, label
):
    events = make_events_df(spark, event(event_type=event_type))
    scored_df = train_click_model(events).score(features.build_examples(events))
    assert column(scored_df, "click_probability") == pytest.approx([label], abs=1e-6)


def test_converted_trees_match_mllib_scores(spark, monkeypatch):
    convert_trees, mllib_models = training._trees, []

    def capture_model(mllib_model, *args):
        mllib_models.append(mllib_model)
        return convert_trees(mllib_model, *args)

    monkeypatch.setattr(training, "_trees", capture_model)
    events = make_events_with_signal(
        spark, "bid_price > 3 AND geo_region != '' OR hour < 5", size=5_000
    )
    model = train_click_model(events)
    vector = features.feature_vector(model.layout.count(), model.price_borders)
    scored_df = model.score(
        features.with_slots(features.build_examples(events), model.layout)
    )
    comparison_df = mllib_models[0].transform(scored_df.select("log_odds", vector))
    score_diff = (
        F.col("log_odds")
        - model.intercept
        - 2 * vector_to_array(F.col("rawPrediction"))[1]
    )
    assert comparison_df.agg(F.max(F.abs(score_diff))).first()[0] < 1e-12


def test_training_is_independent_of_partitioning(events, model):
    retrained = train_click_model(events.repartition(5))
    assert dict(collect_scores(retrained, events)) == pytest.approx(
        dict(collect_scores(model, events)), abs=1e-9
    )


@pytest.mark.parametrize(
    ("source", "signal", "value"),
    [
        ("geo_region", "id % 2 = 0", "string(id % 600)"),
        ("bid_price", "id % 81 > 40", "10.3 + id % 81 * 0.01"),
    ],
    ids=["among-600-regions", "within-a-narrow-price-range"],
)
def test_fine_grained_signal_dominates_feature_importance(spark, source, signal, value):
    events = make_events_with_signal(spark, signal, rates=(0.2, 0.01), size=60_000)
    importance = train_click_model(
        events.withColumn(source, F.expr(value))
    ).feature_importance()
    assert (
        dict(rows(importance.groupBy("source_column").sum("importance")))[source] > 0.8
    )


def test_tree_splits_on_one_rare_category_among_30000(spark):
    events = make_events_with_signal(
        spark, "id > 29999", rates=(1.0, 0.02), size=30_060
    )
    high_cardinality_df = events.withColumn(
        "device_type", F.least("id", F.lit(30_000)).cast("string")
    )
    model = train_click_model(high_cardinality_df, BoostingParams(trees=1, depth=1))
    assert model.layout.count() == 3 + 30_000 + 4 + 2
    [tree] = model.trees
    assert (tree["column"], tree["value"]) == ("device_type", "30000") and tree[
        "yes"
    ] > tree["no"]


def test_predicted_ctr_is_clicks_per_impression_and_unseen_categories_score_equally(
    spark, model
):
    request = {
        "device_type": "tv",
        "geo_region": "coast",
        "bid_price": 3.0,
        "hour_of_day": 12,
    }
    content_types = ["mobile", "radio", "Mobile"]
    requests = [
        {**request, "request_id": n, "content_type": c}
        for n, c in enumerate(content_types)
    ]
    predictions = score_requests(
        model, make_df(spark, schemas.PREDICTION_REQUESTS, requests)
    )
    mobile, unseen, wrong_case = (
        ctr for _, ctr in rows(predictions, "request_id", "predicted_ctr")
    )
    assert mobile == pytest.approx(0.2 / (0.8 * 0.75), rel=0.2)
    assert unseen == wrong_case < mobile / 4


def test_model_versions_round_trip_and_failed_publish_keeps_current_version(
    spark, tmp_path, events, model
):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    with pytest.raises(LookupError):
        registry.load()
    registry.publish(model, "v1")
    registry.publish(train_click_model(make_events_df(spark, event())), "v2")
    with pytest.raises(ValueError, match="already exists"):
        registry.publish(model, "v1")
    failing_layout = model.layout.withColumn(
        "slot", F.raise_error(F.lit("lost")).cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        registry.publish(replace(model, layout=failing_layout), "v3")

    assert (registry.versions(), registry.load().version) == (["v1", "v2"], "v2")
    assert collect_scores(registry.load("v1"), events) == collect_scores(model, events)
    assert [registry.load(version).layout.count() for version in ("v1", "v2")] == [
        12,
        5,
    ]


@pytest.mark.parametrize("weight", [None, "events"])
def test_price_borders_are_exact_quantiles_with_many_distinct_prices(spark, weight):
    prices_df = spark.range(20_000).selectExpr(
        "id / 4 AS bid_price", "id % 7 + 1 AS events"
    )
    prices = [n / 4 for n in range(20_000) for _ in range(n % 7 + 1 if weight else 1)]
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        borders = features.price_borders(prices_df, weight)
    assert borders == [prices[ceil(k * len(prices) / 64) - 1] for k in range(1, 65)]


def test_drift_counts_out_of_range_prices_as_unseen(spark):
    event_prices = F.explode(F.lit([1.0, 2.0, 3.0, 4.0]))
    events = make_events_df(spark, event("00:00")).withColumn("bid_price", event_prices)
    request_prices = F.explode(F.lit([0.5, 1.0, 4.0, 25e6]))
    requests = features.build_examples(events.limit(1)).withColumn(
        "bid_price", request_prices
    )
    [price_drift] = (
        drift.feature_drift(events, requests).filter("feature = 'bid_price'").collect()
    )
    assert (
        price_drift.requests,
        price_drift.unseen_requests,
        price_drift.distance,
    ) == (4, 2, 0.5)
