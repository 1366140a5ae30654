"""Tests for the physical plan properties that determine how jobs scale."""

from __future__ import annotations

import re

import pytest

from barsmith import distribution
from barsmith.operators.bars import due_lookbacks
from barsmith.operators.features import feature_table
from barsmith.operators.models import build_model_inputs
from barsmith.queries import bars, datasets, indicators, market, trades
from barsmith.sources.inputs import read_table
from tests.compare import assert_matches_sql


@pytest.fixture
def plan_of(spark, small_data_dir, capsys):
    def explain(query, mode="simple"):
        query(spark, small_data_dir).explain(mode)
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def get_shuffle_keys(plan):
    """Return each shuffle's hash keys, or its partitioning type if not hashed, from the scan upwards."""
    exchanges = re.findall(r" Exchange (?:hashpartitioning\((.*?), \d+\)|(\w+))", plan)
    return [keys or partitioning for keys, partitioning in reversed(exchanges)]


@pytest.mark.parametrize(
    "query",
    [
        indicators.feature_table,
        datasets.training_frame,
        datasets.model_status,
        datasets.walk_forward_folds,
        market.rule_win_ratio,
        market.backfill_daily_signals,
    ],
)
def test_bars_are_scanned_once_deduplicated_then_partitioned_by_ticker(plan_of, query):
    plan = plan_of(query)
    assert get_shuffle_keys(plan) == ["ticker, date", "ticker"]
    assert (
        plan.count("FileScan") == 1
        and "HashAggregate(keys=[ticker, date], functions=[partial_max_by" in plan
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_feature_table_uses_four_window_operators_and_returns_query_uses_one(plan_of):
    assert plan_of(indicators.feature_table).count(" Window ") == 4
    assert plan_of(indicators.returns).count(" Window ") == 1


def test_lookback_filter_is_pushed_down_to_scan(plan_of):
    assert "GreaterThan(date,2020-12-31), LessThanOrEqual(date,2024-12-31)" in plan_of(
        bars.scan_bars, "formatted"
    )


@pytest.mark.parametrize(
    ("broadcast_rows", "joined_first"),
    [(distribution.MAX_BROADCAST_ROWS, True), (0, False)],
)
def test_watchlist_is_joined_before_deduplication_only_when_broadcastable(
    spark, awkward_dir, plan_of, monkeypatch, broadcast_rows, joined_first
):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_ROWS", broadcast_rows)
    plan = plan_of(bars.scan_bars)
    assert (plan.index("LeftSemi") > plan.index("partial_max_by")) == joined_first
    assert_matches_sql(
        bars.scan_bars(spark, awkward_dir), bars.SCAN_BARS_SQL, awkward_dir
    )


def test_pair_trades_avoids_ticker_only_partitioning_and_prunes_note_column(plan_of):
    assert get_shuffle_keys(plan_of(trades.pair_trades)) == [
        "rangepartitioning",
        "ticker, block",
        "ticker, lane",
    ]
    assert "note" not in plan_of(trades.pair_trades, "formatted")
