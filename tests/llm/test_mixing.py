import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.llm import queries
from adtally.llm.mixing import SourceSizes, choose_exponent, mix_sources
from tests.llm import corpus

SIZES = SourceSizes(np.array([10.0, 100.0, 780.0]), np.array([2.0, 2.0, 1.0]))
SCHEMA = "doc_id long, source string, n long"


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs():
    assert SIZES.entropy(choose_exponent(SIZES, 1000, 2.0, 100)) == pytest.approx(2.0)
    exponent = choose_exponent(SIZES, 1000, 2.0, 3)
    assert (
        SIZES.most_epochs(exponent, 1000) == pytest.approx(3)
        and SIZES.entropy(exponent) < 2
    )
    assert choose_exponent(SIZES, 1000, 0.1, 100) == 1
    assert choose_exponent(SIZES, 1000, 9, 100) == pytest.approx(0)
    with pytest.raises(ValueError):
        choose_exponent(SIZES, 5000, 2.0, 4)


def test_source_budgets_are_met_regardless_of_partitioning(spark):
    rng = random.Random(10)
    sources = ["hot"] * 2400 + ["mid"] * 500 + [None] * 100
    data = [
        (doc_id, source, rng.randint(1, 40)) for doc_id, source in enumerate(sources)
    ]
    docs = spark.createDataFrame(data, SCHEMA)
    settings = {"budget": 40_000, "target_entropy": 1.45, "max_epochs": 5}
    rows = corpus.collect_sorted_rows(
        mix_sources(docs, F.col("n"), **settings), "progress", "doc_id"
    )

    weights = {row["source"]: row["source_weight"] for row in rows}
    sizes = {
        source: sum(n for _, src, n in data if src == source) for source in weights
    }
    assert sum(weights.values()) == pytest.approx(1)
    assert -sum(w * np.log2(w) for w in weights.values()) == pytest.approx(1.45)
    slopes = np.diff(np.log(list(weights.values()))) / np.diff(
        np.log(list(sizes.values()))
    )
    assert slopes[0] == pytest.approx(slopes[1]) and 0 < slopes[0] < 1

    counts = Counter(row["doc_id"] for row in rows)
    assert len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows)
    for source, weight in weights.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert sum(row["n"] for row in source_rows) == pytest.approx(
            weight * 40_000, abs=21
        )
        first_half = sum(row["n"] for row in source_rows if row["progress"] < 0.5)
        assert first_half == pytest.approx(weight * 20_000, abs=41)
        epochs = int(weight * 40_000 / sizes[source])
        assert {counts[doc_id] for doc_id, src, _ in data if src == source} == {
            epochs,
            epochs + 1,
        }
    null_source_rows = [row for row in rows if row["source"] is None]
    orders = [
        [row["doc_id"] for row in null_source_rows if row["epoch"] == epoch]
        for epoch in (0, 1)
    ]
    assert orders[0] != orders[1] and sorted(orders[0]) == sorted(orders[1])

    repartitioned_df = mix_sources(docs.repartition(5), F.col("n"), **settings)
    assert corpus.collect_sorted_rows(repartitioned_df, "progress", "doc_id") == rows


def test_handles_edge_case_rows(spark):
    data = [
        (1, "a", None),
        (2, "a", -4),
        *[(3, "a", 5)] * 2,
        (None, "a", 10**12),
        (4, "b", 0),
    ]
    docs = corpus.add_colliding_columns(spark.createDataFrame(data, SCHEMA), "epoch")
    rows = corpus.collect_sorted_rows(mix_sources(docs, F.col("n")))
    assert [row["doc_id"] for row in rows] == [1, 2, 3, 3, None]
    assert {(row["epoch"], row["source_weight"]) for row in rows} == {(0, 1.0)}
    corpus.assert_colliding_columns_preserved(rows)
    assert mix_sources(docs.limit(0), F.col("n")).collect() == []


def test_query_downsamples_and_upsamples_sources(spark, sample):
    counts = Counter(
        row.doc_id for row in queries.source_mixture(spark, sample).collect()
    )
    assert {counts[doc["doc_id"]] for doc in corpus.read_rows(sample)} == {0, 1, 2}
