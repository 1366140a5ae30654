"""Test that results are unchanged when Spark recomputes part of every shuffle, as it does after executor loss."""

from __future__ import annotations

import pytest

from barsmith.queries import trades
from tests.compare import assert_rows


@pytest.mark.parametrize("query", [trades.pair_trades, trades.order_log])
def test_results_are_unchanged_after_partial_shuffle_output_loss(
    spark, many_blocks, awkward_dir, query
):
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    result_df = query(spark, awkward_dir)
    first_shuffle_id = context.newShuffleId()
    expected = result_df.collect()
    shuffle_ids = [
        i
        for i in range(first_shuffle_id, context.newShuffleId())
        if tracker.containsShuffle(i)
    ]
    assert shuffle_ids
    for shuffle_id in shuffle_ids:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(
                shuffle_id, map_index, context.env().blockManager().shuffleServerId()
            )
    remaining_outputs = sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
    assert_rows(result_df, expected)
    assert sum(map(tracker.getNumAvailableOutputs, shuffle_ids)) > remaining_outputs
