import pytest
from pyspark.sql import functions as F

from adtally.llm import expected_sql, queries
from adtally.llm.exact_dedup import (
    drop_exact_duplicates,
    hash_128,
    mark_exact_duplicates,
)
from tests.llm import corpus

LONG_TEXT = "long " * 300_000
EDGE_CASE_TEXTS = [
    None,
    "",
    "Été",
    "ÉTé",
    "été",
    "twice",
    "twice",
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + ".",
    "été",
]
EDGE_CASE_IDS = [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, None]


@pytest.mark.parametrize(
    "content_hash", [hash_128, lambda content: F.length(content) % 2]
)
def test_handles_edge_case_rows_and_hash_collisions(spark, content_hash):
    docs = corpus.add_colliding_columns(
        corpus.documents(spark, EDGE_CASE_TEXTS, EDGE_CASE_IDS), "kept", "keep_id"
    )
    rows = corpus.collect_sorted_rows(
        mark_exact_duplicates(docs, ignore_case=True, content_hash=content_hash)
    )
    assert [row["keep_id"] for row in rows] == [0, 0, 2, 2, 4, 5, 5, 6, 6, 8, None]
    assert [row["group_size"] for row in rows] == [2, 2, 2, 2, 1, 2, 2, 2, 2, 1, 1]
    assert [row["doc_id"] for row in rows if not row["kept"]] == [1, 3, 7]
    corpus.assert_colliding_columns_preserved(rows)


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    docs = corpus.add_colliding_columns(
        corpus.documents(spark, EDGE_CASE_TEXTS, EDGE_CASE_IDS), "kept"
    )
    deduped_df = drop_exact_duplicates(docs, keep="largest")
    rows = corpus.collect_sorted_rows(deduped_df)
    assert deduped_df.columns == docs.columns
    assert [row["doc_id"] for row in rows] == [1, 2, 3, 4, 5, 7, 8, None]
    assert {row["kept"] for row in rows} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(corpus.documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample):
    expected = corpus.query_rows(sample, "documents", expected_sql.EXACT_DUPLICATES)
    assert not all(row["kept"] for row in expected)
    assert (
        corpus.collect_sorted_rows(queries.exact_duplicates(spark, sample)) == expected
    )
