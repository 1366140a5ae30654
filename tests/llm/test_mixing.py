"""Tests that source mixing meets its size targets with entropy-balanced sampling rates."""

from __future__ import annotations

import numpy as np
import pytest

from barsmith.llm import mixing, queries
from barsmith.llm.mixing import (
    allocate_capped_targets,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    sql,
    words_of,
)


def test_excess_is_redistributed_until_all_targets_are_within_limits():
    weights = np.array([3.0, 2, 1, 0])
    limits = np.array([6, 33, 300, 50])
    assert allocate_capped_targets(60, weights, limits).tolist() == [6, 33, 21, 0]
    assert allocate_capped_targets(1000, weights, limits).tolist() == [6, 33, 300, 0]


def test_source_mix_query_meets_targets_with_exponentially_tilted_rates(
    spark, data_dir
):
    plan = queries.source_mix(spark, data_dir).toPandas()
    sizes = {
        doc_id: len(words_of(text))
        for doc_id, text in sql("SELECT doc_id, text FROM documents", data_dir)
    }
    assert dict(zip(plan.doc_id, plan["size"])) == sizes and len(plan) == len(sizes)
    assert ((plan.copies - plan.rate).abs() < 1).all() and plan.copies.between(
        0, 3
    ).all()

    totals = plan.groupby("source")["size"].sum()
    targets = allocate_capped_targets(
        totals.sum(), np.resize([1.0, 2, 3], len(totals)), 3 * totals.to_numpy()
    )
    for (_, rows), total, target in zip(plan.groupby("source"), totals, targets):
        assert set(zip(rows.source_size, rows.target)) == {(total, target)}
        assert (rows.rate * rows["size"]).sum() == pytest.approx(target, rel=1e-6)
        assert rows.taken.sum() == pytest.approx(target, rel=0.03)
        uncapped = rows[(rows.rate < 3) & (rows["size"] > 0)]
        assert (
            np.ptp(np.log(uncapped.rate) / uncapped["size"]) < 1e-9
            if len(uncapped)
            else target == 3 * total
        )


def test_edge_case_rows_are_mixed_as_planned_regardless_of_order(spark):
    sources = ["b", None, "b", "B", "b", "unweighted"]
    rows = [
        (*row, sources[(row[0] or 0) % len(sources)]) for row in make_edge_case_rows()
    ]
    weights = assign_cyclic_weights(
        documents(spark, rows).where("source IS DISTINCT FROM 'unweighted'")
    )
    assert weights == {"B": 1, "b": 2, None: 3}

    plan = plan_mix(documents(spark, rows), weights).collect()
    copies = {(row.doc_id, row.size): row.copies for row in plan}
    assert len(plan) == len(rows) and max(copies.values()) == 3
    assert all(
        row.copies == (row.size == 0)
        for row in plan
        if row.source == "unweighted" or row.size == 0
    )
    expected = [
        row for row in rows for _ in range(copies[row[0], len(words_of(row[1]))])
    ]
    mixed_df = mix_sources(documents(spark, rows[::-1]).repartition(3), weights)
    assert_rows(
        mixed_df, [(*row, *["own"] * len(CONFLICTING_COLUMNS)) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), {}).collect() == []


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="more than 1 sources"):
        assign_cyclic_weights(documents(spark, [(1, "a", "x"), (2, "b", "y")]))
