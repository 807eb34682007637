"""Tests that the corpus queries keep no unrecoverable data on executors."""

import pytest

from heatline.llm import queries
from tests.comparing import assert_same_table
from tests.test_executor_loss import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.source_mix,
        queries.token_store,
        queries.repeated_passages,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, sample_dir, query):
    result = query(spark, sample_dir)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result.toArrow(), expected)
