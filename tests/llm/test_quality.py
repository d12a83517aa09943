from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from playlake.llm.cumulative_link import fit_cumulative_link, compute_loss_and_gradients
from playlake.llm.quality import (
    CLEAN,
    NUM_FEATURES,
    JUNK,
    TOXIC,
    fit_quality_model,
    labels_to_grades,
    extract_text_features,
)
from playlake.llm.tables import read_corpus
from playlake.llm.words import RaggedArray
from playlake.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, make_texts_df


def make_ratings_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, grade int")


def test_model_classifies_held_out_documents_accurately(spark, large_dir):
    documents_df = read_corpus(spark, large_dir)
    grades_df = labels_to_grades(read_corpus(spark, large_dir, "labels"))
    model = fit_quality_model(documents_df, grades_df.where("doc_id % 4 > 0"))
    held_out_df = model.score(
        documents_df.join(grades_df.where("doc_id % 4 = 0"), "doc_id")
    )
    keep_rates = dict(
        held_out_df.groupBy("grade").agg(avg(col("kept").cast("int"))).collect()
    )
    assert (
        keep_rates[CLEAN] > 0.99
        and keep_rates[JUNK] < 0.05
        and keep_rates[TOXIC] < 0.05
    )


def test_labels_map_to_most_severe_grade(spark):
    cases = [
        (1, 0, CLEAN),
        (0, 0, JUNK),
        (1, 1, TOXIC),
        (0, 1, TOXIC),
        (None, 1, TOXIC),
        (1, None, None),
    ]
    labels_df = create_local_df(
        spark,
        [(n, *row[:2]) for n, row in enumerate(cases)],
        "doc_id long, quality int, toxic int",
    )
    assert [
        row.grade for row in labels_to_grades(labels_df).orderBy("doc_id").collect()
    ] == [row[2] for row in cases]


def test_text_features_are_independent_of_batching():
    texts = [
        "echo",
        "echo",
        "echo echo",
        *EDGE_CASE_TEXTS,
        generate_text(50, 1),
        generate_text(50, 1),
    ]
    batch_features = extract_text_features(pa.array(texts)).to_arrow().to_pylist()
    assert batch_features == [
        extract_text_features(pa.array([text], pa.string())).values.tolist()
        for text in texts
    ]


def test_gradients_match_finite_differences():
    scores = np.array([-1.0, 0.3, 2.0, 0.1])
    thresholds = np.array([-0.5, 0.4, 1.5])
    ranks = np.arange(4)
    loss, score_gradients, threshold_gradients = compute_loss_and_gradients(
        scores, thresholds, ranks
    )
    tail_probs = np.column_stack(
        (np.ones(4), 1 / (1 + np.exp(thresholds - scores[:, None])), np.zeros(4))
    )
    assert loss == pytest.approx(
        -np.log(tail_probs[ranks, ranks] - tail_probs[ranks, ranks + 1]).sum()
    )
    for gradient, step in zip(
        np.concatenate((score_gradients, threshold_gradients)), np.eye(7) * 1e-6
    ):
        perturbed_loss = compute_loss_and_gradients(
            scores + step[:4], thresholds + step[4:], ranks
        )[0]
        assert gradient == pytest.approx((perturbed_loss - loss) / 1e-6, abs=1e-4)


def test_fit_recovers_known_parameters():
    rng = np.random.default_rng(1)
    feature_mask = rng.random((20_000, 3)) < 0.4
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = [-1.0, 0.5, 2.0]
    ranks = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=len(feature_mask))
    )
    features, fitted_weights, fitted_thresholds = fit_cumulative_link(
        RaggedArray(np.nonzero(feature_mask)[1], feature_mask.sum(1)), ranks, 0.5
    )
    assert fitted_weights == pytest.approx(
        weights[features], abs=0.1
    ) and fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_fit_peak_memory_is_under_three_floats_per_feature():
    rng = np.random.default_rng(1)
    rows = RaggedArray(
        rng.integers(NUM_FEATURES, size=2_000_000, dtype=np.int32), np.full(4_000, 500)
    )
    tracemalloc.start()
    try:
        features, _, _ = fit_cumulative_link(rows, rng.integers(3, size=4_000), 0.5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(features) > 0 and peak_bytes < 3 * NUM_FEATURES * np.float32().nbytes


def test_model_fits_five_ordinal_grades_and_scores_edge_cases(spark):
    grade_words = ["awful", "poor", "fair", "good", "superb"]
    rows = [(n, f"{generate_text(20, n)} {grade_words[n % 5]}") for n in range(300)]
    ratings_df = make_ratings_df(
        spark,
        [
            *((n, n % 5 + 1) for n in range(250)),
            (0, 1),
            (0, 4),
            (None, 1),
            (1, None),
            (999, 9),
        ],
    )
    model = fit_quality_model(
        make_texts_df(spark, [*rows, rows[0], (None, None)]), ratings_df
    )
    assert model.grades == (1, 2, 3, 4, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    for row in model.score(make_texts_df(spark, rows[250:]), least_grade=4).collect():
        assert round(row.expected_grade) == row.doc_id % 5 + 1 and row.kept == (
            row.doc_id % 5 >= 3
        )

    edge_cases_df = make_texts_df(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, generate_text(400_000, 1)]]
    )
    # Synthetic bytes that are deliberately invalid UTF-8.
    edge_cases_df = edge_cases_df.union(
        spark.sql("SELECT 1L, CAST(X'61FF20C3' AS STRING)")
    ).withColumn("kept", lit("mine"))
    scored_rows = model.score(edge_cases_df).drop("text").collect()
    assert (
        len(scored_rows) == len(EDGE_CASE_TEXTS) + 2
        and scored_rows[0] == scored_rows[1]
    )
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        for row in scored_rows
    )


def test_sample_is_bounded_and_too_few_grades_yield_constant_model(spark):
    documents_df = make_texts_df(spark, [(1, "aa"), (2, "bb")])
    ratings_df = make_ratings_df(spark, [(1, JUNK), (2, CLEAN)])
    assert len(fit_quality_model(documents_df, ratings_df, sample_rows=1).grades) == 1
    assert len(fit_quality_model(documents_df, ratings_df, sample_bytes=4).grades) == 1
    unrated_rows = (
        fit_quality_model(documents_df, make_ratings_df(spark, []))
        .score(documents_df)
        .collect()
    )
    assert [(row.expected_grade, row.kept) for row in unrated_rows] == [
        (None, True)
    ] * 2
    junk_rows = (
        fit_quality_model(documents_df, make_ratings_df(spark, [(1, JUNK)]))
        .score(documents_df)
        .collect()
    )
    assert [(row.expected_grade, row.kept) for row in junk_rows] == [(JUNK, False)] * 2


def test_driver_does_not_materialize_sample_or_dense_weights(spark):
    documents_df = make_texts_df(
        spark,
        [
            (n, f"{generate_text(2_000, n)} {'good' if n % 2 else 'bad'}")
            for n in range(200)
        ],
    )
    ratings_df = make_ratings_df(spark, [(n, n % 2) for n in range(200)])
    sample = extract_text_features(documents_df.toArrow()["text"].combine_chunks())
    features, weights, thresholds = fit_cumulative_link(sample, np.arange(200) % 2, 0.5)
    tracemalloc.start()
    try:
        model = fit_quality_model(documents_df, ratings_df, penalty=0.5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < sample.values.nbytes < NUM_FEATURES
    assert (
        model.features.tolist() == features.tolist()
        and model.weights.tolist() == weights.tolist()
    )
    assert model.thresholds == tuple(thresholds)
