"""Tests for the quality heuristics against a Python reference, and for the classifier on held-out documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barsmith.llm.quality import drop_low_quality, evaluate_quality, train_quality_model
from barsmith.llm.quality_model import BUCKET_BITS, NgramFeatures, QualityModel
from barsmith.llm.tables import read_table
from barsmith.llm.words import split_words
from tests.compare import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    random_text,
    table,
    words_of,
)

LABELS = "doc_id bigint, quality int"


def reference_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_falls_back_to_heuristics_without_valid_labels(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "c$ ", "d ", "e\n", "\n", "f ", "g "], k=n))
        for n in range(120)
    ]
    rows = [*make_edge_case_rows(), *enumerate(repetitive_texts, 100)]
    docs_df = documents(spark, rows)
    model = train_quality_model(
        docs_df, table(spark, LABELS, [(1, None), (2, 7), (None, 0), (9999, 0)])
    )
    expected_metrics = [reference_quality_metrics(text or "") for _, text in rows]
    scored_df = evaluate_quality(docs_df, model)
    assert_rows(
        scored_df,
        [
            (row[0], *metrics, not metrics[-1], 0.5)
            for row, metrics in zip(rows, expected_metrics)
        ],
    )
    retained_rows = [
        (*row, None, *["own"] * len(CONFLICTING_COLUMNS))
        for row, metrics in zip(rows, expected_metrics)
        if not metrics[-1]
    ]
    assert_rows(drop_low_quality(docs_df, model), retained_rows)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_model_predicts_held_out_labels_and_trains_deterministically(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels_df = labels_df.where("doc_id % 3 > 0")
    model = train_quality_model(docs_df, train_labels_df)
    predictions = (
        evaluate_quality(docs_df, model)
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    assert ((predictions.probability >= 0.5) == predictions.quality).mean() >= 0.97
    assert ((predictions.probability - predictions.quality) ** 2).mean() <= 0.03
    assert predictions[(predictions.quality == 1) & ~predictions.base_failed].kept.all()
    retrained_model = train_quality_model(
        docs_df.repartition(5), train_labels_df.union(train_labels_df)
    )
    assert np.array_equal(model.weights, retrained_model.weights)


def test_probabilities_are_calibrated_with_noisy_labels():
    rng = random.Random(2)
    texts = [
        " ".join(word + "!!" * (index % 2) for word in random_text(rng, 30).split())
        for index in range(2400)
    ]
    labels = np.array(
        [rng.random() < (0.2 if index % 2 else 0.8) for index in range(2000)]
    )
    held_out_probs = QualityModel.fit(pa.array(texts[:2000]), labels).probabilities(
        split_words(pa.array(texts[2000:]))
    )
    assert [held_out_probs[0::2].mean(), held_out_probs[1::2].mean()] == pytest.approx(
        [0.8, 0.2], abs=0.1
    )


def test_model_trained_on_single_class_predicts_that_class():
    model = QualityModel.fit(
        pa.array(["some text", "more text"]), np.array([True, True])
    )
    assert model.probabilities(split_words(pa.array(["unseen", ""]))).min() > 0.9


def test_feature_matrix_product_is_consistent_with_its_transpose():
    features = NgramFeatures(split_words(pa.array(EDGE_CASE_TEXTS)))
    rng = np.random.default_rng(3)
    weights = rng.normal(size=1 << BUCKET_BITS)
    values = rng.normal(size=len(EDGE_CASE_TEXTS))
    assert features.times(weights) @ values == pytest.approx(
        weights @ features.transposed_times(values)
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        evaluate_quality(
            docs_df, train_quality_model(docs_df, table(spark, LABELS, []))
        ).collect()
        == []
    )
