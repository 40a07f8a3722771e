"""Tests for stored logistic regression scorecards."""

import pytest

from riskframe.errors import InputError
from riskframe.operators.scorecards import Scorecard, backtest
from riskframe.plans.inputs import read_clean_log
from riskframe.plans.scoring_sql import BACKTEST_SCORECARDS
from riskframe.sources.readers import read_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def scorecards(spark, odd_dir):
    return read_table(spark, odd_dir, "scorecards")


def test_multi_pass_backtest_matches_reference_sql(spark, odd_dir, scorecards):
    assert_same_rows(
        backtest(read_clean_log(spark, odd_dir), scorecards, per_pass=2),
        run_sql(odd_dir, BACKTEST_SCORECARDS),
    )


def test_empty_scorecard_table_returns_empty_backtest_and_fails_latest_lookup(
    spark, odd_dir, scorecards
):
    assert backtest(read_clean_log(spark, odd_dir), scorecards.limit(0)).isEmpty()
    with pytest.raises(InputError, match="empty"):
        Scorecard.newest(scorecards.limit(0))
