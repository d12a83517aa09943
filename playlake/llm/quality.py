"""Document quality scoring with ordinal regression on hashed text features.

A single weight vector maps each text to a latent score, and ordered thresholds split that scale into grades:
``P(grade >= g) = sigmoid(score - threshold[g])``. This is the cumulative-link model of McCullagh,
"Regression Models for Ordinal Data".
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    tanh,
    when,
    xxhash64,
)

from playlake.llm.cumulative_link import fit_cumulative_link
from playlake.llm.tables import select_texts_with_id
from playlake.llm.words import (
    RaggedArray,
    iter_chunk_slices,
    extend_hash,
    hash_strings,
    split_words,
    iter_text_chunks,
)
from playlake.operators.joins import lookup, filter_non_null
from playlake.session import create_local_df

# TOXIC must be the lowest grade: insults lower the score without bound, and only that grade has no lower limit.
TOXIC, JUNK, CLEAN = 0, 1, 2

NUM_FEATURES = 1 << 22
MAX_SAMPLE_ROWS = 20_000
MAX_SAMPLE_BYTES = 64 * 1024 * 1024
L1_PENALTY = 0.5
_STEM_LENGTH = 4
# Ratios are thermometer-encoded: one feature for each threshold that the ratio reaches.
_RATIO_THRESHOLDS = (0.05, 0.15, 0.3, 0.45, 0.6, 0.8)
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_MODEL_SCHEMA = "features array<long>, weights array<double>, grades array<int>, thresholds array<double>"


@dataclass(frozen=True)
class QualityModel:
    """Sparse ordinal model with a weight per selected hashed feature and a lower threshold per grade but the lowest."""

    features: np.ndarray
    weights: np.ndarray
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]

    def score(
        self,
        documents: DataFrame,
        least_grade: int = CLEAN,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Add ``quality_score``, ``expected_grade``, ``tail_probability`` and ``kept`` to each row, without a shuffle.

        ``tail_probability`` is ``P(grade >= least_grade)``, and ``kept`` is true if it is at least
        ``min_probability``. Null text is scored as empty text. A model trained on no ratings
        returns a null grade and probability, and keeps every row.
        """
        score = col("quality_score")
        tail_probs = [
            lit(1.0),
            *(0.5 + tanh((score - threshold) / 2) / 2 for threshold in self.thresholds),
        ]
        if self.grades:
            expected_grade = sum(
                int(step) * prob
                for step, prob in zip(np.diff((0, *self.grades)), tail_probs)
            )
            tail_prob = next(
                (
                    prob
                    for grade, prob in zip(self.grades, tail_probs)
                    if grade >= least_grade
                ),
                lit(0.0),
            )
        else:
            expected_grade = tail_prob = lit(None).cast("double")
        is_kept = coalesce(tail_prob >= min_probability, lit(True))
        scored = documents.withColumn("quality_score", self._latent_score(col("text")))
        return scored.withColumns(
            {
                "expected_grade": expected_grade,
                "tail_probability": tail_prob,
                "kept": is_kept,
            }
        )

    def _latent_score(self, text: Column) -> Column:
        @arrow_udf("double")
        def compute_latent_scores(texts: pa.Array) -> pa.Array:
            weights = np.zeros(NUM_FEATURES, np.float32)
            weights[self.features] = self.weights
            scores = np.zeros(len(texts))
            for chunk_slice in iter_chunk_slices(texts):
                features = extract_text_features(texts[chunk_slice])
                scores[chunk_slice] = features.sums(weights[features.values])
            return pa.array(scores)

        return compute_latent_scores(text)


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to ``(doc_id, grade)``. The grade is null if they are inconclusive."""
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(toxic == 1, TOXIC)
        .when(quality == 0, JUNK)
        .when((quality == 1) & (toxic == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    *,
    sample_rows: int = MAX_SAMPLE_ROWS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
    penalty: float = L1_PENALTY,
) -> QualityModel:
    """Train a model on ``(doc_id, grade)`` ratings, where a higher integer grade means better quality.

    Training uses a deterministic random sample of at most ``sample_rows`` rated documents and
    ``sample_bytes`` of untruncated text. ``penalty`` is the L1 regularization strength. It keeps the
    model sparse, so that a few insults are not outweighed by many harmless words. The model is
    fitted on an executor, and only the result is collected to the driver.

    Ratings containing a null are ignored, and a document with multiple ratings gets the lowest.
    """
    texts = select_texts_with_id(documents)
    sample = texts.join(
        broadcast(_sample_ratings(texts, ratings, sample_rows, sample_bytes)), "doc_id"
    )

    def featurize(batches):
        for chunk in iter_text_chunks(batches):
            yield chunk.drop_columns("text").append_column(
                "features", extract_text_features(chunk["text"]).to_arrow()
            )

    featurized = sample.mapInArrow(
        featurize, "doc_id long, grade int, features array<int>"
    )
    # Floating-point sums are order-dependent, so preserve the order of rows with the same id across the shuffle.
    training_df = featurized.withColumn(
        "place", monotonically_increasing_id()
    ).repartition(1)
    model_df = training_df.sortWithinPartitions("doc_id", "place").mapInArrow(
        lambda batches: _fit(batches, penalty), _MODEL_SCHEMA
    )
    features, weights, grades, thresholds = next(
        iter(model_df.collect()), ([], [], [], [])
    )
    return QualityModel(
        np.array(features, np.int64),
        np.array(weights, np.float64),
        tuple(grades),
        tuple(thresholds),
    )


def extract_text_features(texts: pa.Array) -> RaggedArray:
    """Return each text's distinct hashed features: words, stems, frequent word shapes and repetition ratios."""
    words, vocabulary = split_words(texts)
    text_indices = words.owners()
    terms = pc.utf8_lower(pc.ascii_trim(_sanitize_utf8(vocabulary), _PUNCTUATION))
    term_hashes = RaggedArray(hash_strings(terms)[words.values], words.sizes)
    feature_groups = [(text_indices, term_hashes.values)]

    rows, stems, counts = _count_word_categories(
        words, text_indices, pc.utf8_slice_codeunits(terms, 0, _STEM_LENGTH), seed=0
    )
    # A repeated stem gets a second feature, since a single occurrence may be a harmless word with the same prefix.
    feature_groups += [
        (rows, stems),
        (rows[counts > 1], extend_hash(stems[counts > 1], np.uint64(0))),
    ]

    rows, shapes, counts = _count_word_categories(
        words, text_indices, _extract_word_shapes(vocabulary), seed=1
    )
    feature_groups += _encode_ratio_features(rows, shapes, counts / words.sizes[rows])
    for ratio_id, ratios in enumerate(_compute_repetition_ratios(term_hashes), 1):
        feature_groups += _encode_ratio_features(
            np.arange(len(texts)), np.full(len(texts), ratio_id, np.uint64), ratios
        )

    text_indices, hashes = (np.concatenate(arrays) for arrays in zip(*feature_groups))
    features = (hashes % np.uint64(NUM_FEATURES)).astype(np.int32)[
        np.argsort(text_indices, kind="stable")
    ]
    return RaggedArray(
        features, np.bincount(text_indices, minlength=len(texts))
    ).distinct()


def _count_word_categories(
    words: RaggedArray, text_indices: np.ndarray, categories: pa.Array, seed: int
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of text index, category hash and count, given the category of each vocabulary word."""
    encoded = categories.dictionary_encode()
    num_categories = max(len(encoded.dictionary), 1)
    pairs, counts = np.unique(
        text_indices * num_categories + encoded.indices.to_numpy()[words.values],
        return_counts=True,
    )
    return (
        pairs // num_categories,
        hash_strings(encoded.dictionary, seed)[pairs % num_categories],
        counts,
    )


def _compute_repetition_ratios(words: RaggedArray) -> list[np.ndarray]:
    """Return the fractions of each text's bigrams that repeat an earlier bigram and that are the same word twice."""
    previous = np.roll(words.values, 1)
    has_previous = words.places() > 0
    bigrams = RaggedArray(extend_hash(previous, words.values), words.sizes).where(
        has_previous
    )
    repeat_counts = [
        bigrams.sizes - bigrams.distinct().sizes,
        words.sums(has_previous & (previous == words.values)),
    ]
    return [count / np.maximum(bigrams.sizes, 1) for count in repeat_counts]


def _encode_ratio_features(
    text_indices: np.ndarray, hashes: np.ndarray, ratios: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        (
            text_indices[ratios >= threshold],
            extend_hash(hashes[ratios >= threshold], np.uint64(level)),
        )
        for level, threshold in enumerate(_RATIO_THRESHOLDS)
    ]


def _extract_word_shapes(words: pa.Array) -> pa.Array:
    """Replace runs of uppercase letters, other letters, digits and symbols with ``A``, ``a``, ``0`` and ``##``."""
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{N}+", "0"),
        (r"[\p{P}\p{S}]{2,}", "##"),
    ):
        words = pc.replace_substring_regex(words, pattern, replacement)
    return words


def _sanitize_utf8(strings: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences, which Spark accepts but Arrow's Unicode functions reject."""
    try:
        strings.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in strings.cast(pa.large_binary()).to_pylist()
            ]
        )
    return strings


def _fit(batches: Iterable[pa.RecordBatch], penalty: float) -> Iterator[pa.RecordBatch]:
    """Fit on a sample's ``features`` and ``grade`` and yield one ``_MODEL_SCHEMA`` row, or none if it is empty."""
    batches = list(batches)
    if not batches:
        return
    feature_rows = RaggedArray.from_arrow(
        pa.concat_arrays([batch["features"] for batch in batches])
    )
    grades, ranks = np.unique(
        np.concatenate([batch["grade"].to_numpy() for batch in batches]),
        return_inverse=True,
    )
    batches.clear()
    features = np.zeros(0, np.int64)
    weights = np.zeros(0)
    thresholds = np.zeros(0)
    if len(grades) > 1:
        features, weights, thresholds = fit_cumulative_link(
            feature_rows, ranks, penalty
        )
    model = {
        "features": features,
        "weights": weights,
        "grades": grades,
        "thresholds": thresholds,
    }
    yield pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in model.items()
        }
    )


def _sample_ratings(
    texts: DataFrame, ratings: DataFrame, max_rows: int, byte_budget: int
) -> DataFrame:
    grades = (
        filter_non_null(ratings, "doc_id", "grade")
        .groupBy("doc_id")
        .agg(F.min("grade").cast("int").alias("grade"))
    )
    sizes = texts.groupBy("doc_id").agg(F.sum(octet_length("text") + 1).alias("bytes"))
    candidates = (
        lookup(sizes, grades, "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .take(max_rows)
    )
    sample = []
    for doc_id, size, grade in candidates:
        if size <= byte_budget:
            sample.append((doc_id, grade))
            byte_budget -= size
    return create_local_df(texts.sparkSession, sample, "doc_id long, grade int")
