from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from playlake.llm import parcels, queries, sharded
from playlake.llm.language_model import train_language_model
from playlake.llm.log_bloom import (
    build_filter,
    dequantize_levels,
    quantize_counts,
    read_levels,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    without_broadcasts,
    split_words,
)

END_TOKEN = "\n"


class ExactModel:
    """Reference n-gram model with exact counts and the same smoothing as the model under test."""

    def __init__(self, texts):
        self.counts = Counter(
            ngram for text in texts for ngrams in self.grams(text) for ngram in ngrams
        )
        self.successors = Counter(ngram[:-1] for ngram in self.counts)
        self.tokens = sum(
            count for ngram, count in self.counts.items() if len(ngram) == 1
        )

    @staticmethod
    def grams(text):
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        return [
            [tokens[stop - n : stop] for n in (1, 2, 3) if n <= stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def score(self, text, order=3):
        log_prob = 0.0
        for unigram, *higher_order_ngrams in self.grams(text):
            prob = (self.counts[unigram] + 1) / (self.tokens + self.successors[()] + 1)
            for ngram in higher_order_ngrams[: order - 1]:
                if context_count := self.counts[ngram[:-1]]:
                    prob = (
                        max(self.counts[ngram] - 1, 0)
                        + self.successors[ngram[:-1]] * prob
                    ) / context_count
            log_prob += math.log10(prob)
        return log_prob


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    keys = np.arange(40_000, dtype=np.uint64)
    counts = np.append(rng.zipf(2.0, 19_999), 10**13)
    bloom_filter = build_filter(keys[:20_000], quantize_counts(counts))
    actual = read_levels(
        bloom_filter,
        np.zeros(40_000, np.int64),
        np.full(40_000, len(bloom_filter)),
        keys,
    )
    expected = np.append(quantize_counts(counts), np.zeros(20_000))
    assert (
        (actual >= expected).all()
        and (actual > expected).mean() < 0.02
        and (actual > expected + 1).mean() < 0.001
    )
    assert np.abs(dequantize_levels(quantize_counts(counts)) / counts - 1).max() < 0.25


def test_sample_corpus_scores_approximate_exact_model(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    exact_model = ExactModel(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        ngrams = exact_model.grams(texts[row.doc_id])
        num_known = sum(unigram in exact_model.counts for unigram, *_ in ngrams)
        assert row[1:5] == (
            row.doc_id in held_out,
            len(ngrams),
            num_known,
            exact_model.tokens,
        )
        assert row.base_score == pytest.approx(
            exact_model.score(texts[row.doc_id], order=1)
        )
    total_error = sum(
        abs(row.score - exact_model.score(texts[row.doc_id])) for row in rows
    )
    assert total_error / sum(row.n_tokens for row in rows) < 0.02
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_scores_depend_on_word_order_and_match_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(parcels, "RECORDS_PER_BUCKET", 3)
    monkeypatch.setattr(sharded, "SHUFFLE_TURNS", 2)
    sentence = "the cat sat on a mat by this door"
    model = train_language_model(
        make_texts_df(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, *[sentence] * 150]]
        )
    )
    texts = [
        sentence,
        " ".join(reversed(sentence.split())),
        *EDGE_CASE_TEXTS,
        generate_text(400_000, 1),
    ]
    documents = make_texts_df(
        spark, [*enumerate(texts), (0, sentence), (None, sentence)]
    )
    documents = documents.withColumns(
        dict.fromkeys(["score", "version", "tokens"], lit("mine"))
    )

    def collect_scores():
        return (
            model.score(model.base_score(documents))
            .drop("text")
            .orderBy("doc_id")
            .collect()
        )

    null_id, fluent, duplicate, backwards, null_text, empty_text, *_ = rows = (
        collect_scores()
    )
    assert (
        fluent.score > -1 > -20 > backwards.score
        and fluent.base_score == pytest.approx(backwards.base_score)
    )
    assert (
        null_id[1:] == fluent[1:] == duplicate[1:]
        and null_text[1:] == empty_text[1:]
        and null_text.n_tokens == 1
    )
    assert rows[-1].n_tokens == 400_001 and rows[-1].version == "mine"
    with without_broadcasts(spark):
        assert collect_scores() == rows


def test_handles_empty_tables(spark):
    empty_df = make_texts_df(spark, [])
    model = train_language_model(empty_df)
    assert model.score(empty_df).collect() == []
    row = model.score(model.base_score(make_texts_df(spark, [(1, "a b")]))).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
