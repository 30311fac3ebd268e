import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adtally.llm import expected_sql, queries
from adtally.llm.embedding_dedup import (
    cosine_upper_bounds,
    mark_similar_vectors,
    quantise,
)
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(count=400):
    """Generate labeled vectors with cosine similarities clustered near 0.98, a third identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6, 16))[rng.integers(6, size=count)]
    vectors += rng.normal(size=vectors.shape) * rng.uniform(0.1, 0.3, (count, 1))
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32), rng.integers(2, size=count, dtype=np.int32)


def make_embedding_table(vectors, labels):
    return pa.table(
        {"vec_id": range(len(labels)), "embedding": list(vectors), "label": labels}
    )


@pytest.mark.parametrize("dimensions", [2, 64, 2000])
def test_cosine_upper_bounds_are_valid_and_tight(dimensions):
    unit_vecs = np.random.default_rng(1).normal(size=(200, dimensions))
    unit_vecs /= np.linalg.norm(unit_vecs, axis=1, keepdims=True)
    slack = (
        cosine_upper_bounds(quantise(unit_vecs), quantise(unit_vecs))
        - unit_vecs @ unit_vecs.T
    )
    assert 0 <= slack.min() and slack.max() < 0.03


def test_tiled_similarity_matches_brute_force(spark):
    vectors, labels = make_clustered_vectors()
    unit_vecs = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (unit_vecs @ unit_vecs.T >= 0.98) & (labels[:, None] == labels)
    roots = corpus.find_connected_components(
        range(len(labels)), zip(*np.nonzero(adjacency))
    )
    df = spark.createDataFrame(make_embedding_table(vectors, labels))
    rows = corpus.collect_sorted_rows(
        mark_similar_vectors(df, group_col="label", block_rows=20), "vec_id"
    )
    assert [row["n_links"] for row in rows] == (adjacency.sum(axis=1) - 1).tolist()
    assert {row["vec_id"]: row["component_id"] for row in rows} == roots


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    rows += [(30, [3e38, 3e38], 1), (31, [1e-44, 1e-44], 1), *[(32, [1.0, 1.0], 1)] * 2]
    df = spark.createDataFrame([*rows, (None, [1.0, 1.0], 1)], SCHEMA)
    marked_df = mark_similar_vectors(
        corpus.add_colliding_columns(df, "n_links"), group_col="label"
    )
    actual = corpus.collect_sorted_rows(marked_df, "vec_id")
    assert [row["n_links"] for row in actual] == [0] * 15 + [2] * 4 + [0]
    assert [(r["vec_id"], r["component_id"]) for r in actual if not r["kept"]] == [
        (31, 30),
        (32, 30),
        (32, 30),
    ]
    corpus.assert_colliding_columns_preserved(actual)
    assert mark_similar_vectors(df.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, tmp_path):
    pq.write_table(
        make_embedding_table(*make_clustered_vectors()), tmp_path / "embeddings.parquet"
    )
    expected = corpus.query_rows(
        tmp_path, "embeddings", expected_sql.EMBEDDING_DUPLICATES
    )
    assert (
        corpus.collect_sorted_rows(
            queries.embedding_duplicates(spark, str(tmp_path)), "vec_id"
        )
        == expected
    )
