"""Test corpus operators under repeated shuffle output loss, simulating executor failures."""

import pytest

from adtally.llm import expected_sql, queries
from tests.llm import corpus

pytestmark = pytest.mark.usefixtures("vanishing_shuffle_output")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, expected_sql.EXACT_DUPLICATES),
        (queries.near_duplicates, expected_sql.NEAR_DUPLICATES),
    ],
    ids=["exact", "near"],
)
def test_duplicate_groups_are_unaffected_by_executor_loss(
    spark, sample, query, statement
):
    assert corpus.collect_sorted_rows(query(spark, sample)) == corpus.query_rows(
        sample, "documents", statement
    )
