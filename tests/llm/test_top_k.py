"""Tests for top-k search against a brute-force all-pairs reference."""

from __future__ import annotations

import math
import random

import numpy as np

from barsmith.llm import queries
from barsmith.llm.top_k import MAX_SCORE, SortedLists, quantize, top_k
from tests.compare import assert_rows
from tests.llm.corpus import sql, table, with_conflicting_columns

VECTORS = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, k):
    def score(query, candidate):
        return max(
            -MAX_SCORE,
            min(
                MAX_SCORE,
                sum(x * y for x, y in zip(vectors[query], vectors[candidate])),
            ),
        )

    ranked = {
        query: sorted(
            (-score(query, candidate), candidate)
            for candidate in vectors
            if candidate != query
        )
        for query in vectors
    }
    return [
        (query, n + 1, candidate, -neg_score)
        for query in vectors
        for n, (neg_score, candidate) in enumerate(ranked[query][:k])
    ]


def test_nearest_vectors_query_matches_reference_sql(spark, data_dir):
    assert_rows(
        queries.nearest_vectors(spark, data_dir),
        sql(queries.NEAREST_VECTORS_SQL, data_dir),
    )


def test_handles_ties_mixed_dimensions_and_large_values_across_shards(spark):
    rng = random.Random(1)
    vectors = {
        vec_id: rng.choices(range(-2, 3), k=rng.randint(0, 4))
        for vec_id in range(-20, 80)
    }
    vectors |= {100: [2**62, 1], 101: [2**40 + 1, 2**30 + 1], 102: [1] * 3000, 103: [0]}
    rows = [
        *vectors.items(),
        (103, [0]),
        (103, [5]),
        (None, [9]),
        (104, None),
        (105, [9, None]),
    ]
    vectors_df = with_conflicting_columns(table(spark, VECTORS, rows))
    assert_rows(
        top_k(vectors_df, vectors_df, k=4, rows_per_block=40),
        brute_force_top_k(vectors, 4),
    )


def test_handles_few_or_no_candidates(spark):
    pair_df = table(spark, VECTORS, [(1, [1]), (2, [-3])])
    empty_df = table(spark, VECTORS, [])
    assert_rows(top_k(pair_df, pair_df), [(1, 1, 2, -3), (2, 1, 1, -3)])
    assert (
        top_k(pair_df, empty_df).collect() == top_k(empty_df, pair_df).collect() == []
    )


def test_quantize_floors_values_and_drops_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001, 3e38], None, [1.0, None], [math.nan], [-math.inf], []]
    quantized_df = quantize(
        table(spark, "vec_id bigint, embedding array<float>", enumerate(embeddings))
    )
    assert_rows(quantized_df, [(0, [128, -1, MAX_SCORE]), (5, [])])


def test_search_terminates_early_using_score_bound():
    vectors = np.random.default_rng(2).integers(-1000, 1000, (20_000, 2))
    query = np.array([[5, -3]])
    index = SortedLists(np.arange(len(vectors)), vectors)
    _, scores = index.search(np.array([-1]), query, 5)
    assert (
        scores[0].tolist() == sorted(vectors @ query[0], reverse=True)[:5]
        and index.scored < len(vectors) / 10
    )
