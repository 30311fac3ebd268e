"""Test jobs under repeated loss of shuffle output, simulating executor failures."""

import pytest

from adtally.queries import load_expected_sql
from adtally.queries.catalog import QUERIES
from tests.support import assert_same_table, run_sql

pytestmark = pytest.mark.usefixtures("vanishing_shuffle_output")


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("consumer_resume", "consumer_resume"),
        ("stream_daily", "campaign_daily"),
        ("click_attribution", "click_attribution"),
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, sample, name, statement):
    result = QUERIES[name](spark, sample).toArrow()
    assert_same_table(result, run_sql(sample, load_expected_sql(statement)))
