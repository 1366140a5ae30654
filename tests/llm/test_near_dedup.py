"""Tests for near-duplicate detection against a brute-force all-pairs reference."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barsmith.llm import chosen_path, queries
from barsmith.llm.chosen_path import Forest
from barsmith.llm.components import connected_components
from barsmith.llm.near_dedup import drop_near_duplicates, near_duplicates
from barsmith.llm.shingles import ShingleSets
from tests.compare import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sql,
    table,
    words_of,
)


def shingles(text):
    words = words_of((text or "").encode().lower().decode())
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def reference_near_dedup(rows, threshold_percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_root, max_root = sorted((components[left], components[right]))
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def test_near_duplicate_groups_query_matches_reference(spark, small_data_dir):
    expected = reference_near_dedup(
        sql("SELECT doc_id, text FROM documents", small_data_dir), 85
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_rows(queries.near_duplicate_groups(spark, small_data_dir), expected)


def test_matches_reference_on_large_borderline_groups_chains_and_shared_passages(spark):
    rng = random.Random(1)
    base = random_text(rng, 150)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 80)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    twenty_shingles = random_text(rng, 24).split()
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(150)),
        *(f"{passage} {random_text(rng, 40)}" for _ in range(60)),
        *chain,
        *(
            " ".join(part)
            for part in (twenty_shingles, twenty_shingles[:-3], twenty_shingles[4:])
        ),
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "a b", "A\tB", "a b c", "É", "é"),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    assert_rows(
        near_duplicates(documents(spark, rows), 0.85, leaf_size=4, block_size=16),
        reference_near_dedup(rows, 85),
    )


def test_deduplication_preserves_columns_of_edge_case_rows(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 30_000)
    retained_rows = [
        (1, long_text),
        (1, long_text),
        (1, "second text"),
        (None, long_text),
        (4, None),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(
            spark,
            [
                *retained_rows,
                (2, apply_random_edits(rng, long_text, 50)),
                (3, "Second  text"),
            ],
        )
    )
    assert_rows(
        deduplicated_df,
        [(*row, None, *["own"] * len(CONFLICTING_COLUMNS)) for row in retained_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (100, 200),
        (300, 300),
    ]
    components_df = connected_components(
        table(spark, "doc_id bigint, other_id bigint", edges)
    )
    assert_rows(
        components_df,
        [(node, 0) for node in path]
        + [(node, 100) for node in (*range(100, 150), 200)],
    )


def test_minhash_agreement_estimates_jaccard_similarity():
    words = random_text(random.Random(4), 404).split()
    shingle_sets = ShingleSets.of(pa.array([" ".join(words), " ".join(words[:304])]), 5)
    left_signature, right_signature = shingle_sets.minhashes(4000, np.uint32, seed=0)
    assert shingle_sets.overlaps()[0, 1] == 300 and np.mean(
        left_signature == right_signature
    ) == pytest.approx(0.75, abs=0.025)


def test_forest_size_scales_with_corpus_size_and_target_recall():
    cases = ((0.99, 10**4), (0.99, 10**10), (0.9999, 10**4))
    baseline, large_corpus, high_recall = (
        Forest.for_recall(0.85, recall, n_docs, 64) for recall, n_docs in cases
    )
    assert (
        large_corpus.depth > baseline.depth
        and large_corpus.trees > baseline.trees < high_recall.trees
    )
    assert high_recall.min_agreement < baseline.min_agreement < 0.85 * 128


@pytest.mark.parametrize("n_docs", [200_000, 12_000_000])
@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_meets_target_recall_when_all_trees_share_one_signature(similarity, n_docs):
    forest = Forest.for_recall(similarity, 0.9999, n_docs, 64)
    match_pmf, recall = [1.0], 0.0
    for _ in range(128):
        match_pmf = np.convolve(match_pmf, [1 - similarity, similarity])
    for n_matches in range(forest.min_agreement, 129):
        p_same_child = (n_matches / 128) ** forest.tokens_per_split
        p_subtree_miss = 0.0
        for _ in range(forest.depth):
            p_subtree_miss = (1 - p_same_child + p_same_child * p_subtree_miss) ** 2
        recall += match_pmf[n_matches] * (
            1 - (1 - similarity + similarity * p_subtree_miss) ** forest.trees
        )
    assert recall >= 0.9999


@pytest.mark.parametrize("n_docs", [100, 200_000, 12_000_000])
@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_target_recall_accounts_for_pairs_below_min_shared_roots(similarity, n_docs):
    def binomial_pmf(n_matches, n_tokens):
        return (
            math.comb(n_tokens, n_matches)
            * similarity**n_matches
            * (1 - similarity) ** (n_tokens - n_matches)
        )

    forest = Forest.for_recall(similarity, 0.9999, n_docs, 64)
    miss_rate_bound = sum(
        binomial_pmf(n_matches, forest.trees)
        for n_matches in range(forest.min_shared_roots)
    )
    for n_matches in range(129):
        p_same_child = (n_matches / 128) ** forest.tokens_per_split
        p_subtree_miss = 0.0
        for _ in range(forest.depth):
            p_subtree_miss = (1 - p_same_child + p_same_child * p_subtree_miss) ** 2
        p_forest_miss = (1 - similarity + similarity * p_subtree_miss) ** forest.trees
        miss_rate_bound += binomial_pmf(n_matches, 128) * (
            p_forest_miss if n_matches >= forest.min_agreement else 1
        )
    assert miss_rate_bound <= 0.0001


@pytest.mark.parametrize("percent", [85, 80])
def test_shared_passage_triggers_branching_for_few_documents(
    spark, monkeypatch, percent
):
    rng = random.Random(5)
    original_children = chosen_path._children
    branched_counts = []
    passage = random_text(rng, 30)
    forest = Forest.for_recall(percent / 100, 0.9999, 3000, 4)

    def spy_children(members_df, forest):
        branched_counts.append(members_df.count())
        return original_children(members_df, forest)

    monkeypatch.setattr(chosen_path, "_children", spy_children)
    monkeypatch.setattr(Forest, "for_recall", lambda *_: forest)
    texts = [f"{passage} {random_text(rng, 120)}" for _ in range(300)]
    rows = list(
        enumerate([*texts, *(apply_random_edits(rng, text, 2) for text in texts[:5])])
    )
    assert_rows(
        near_duplicates(documents(spark, rows), percent / 100),
        reference_near_dedup(rows, percent),
    )
    assert sum(branched_counts) < len(rows)
