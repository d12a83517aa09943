"""Document scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The end token is
also the context of a text's first word. Probabilities are smoothed by interpolated absolute discounting::

    P(w | h) = (max(c(h w) - 1, 0) + successors(h) * P(w | h without its first word)) / c(h)
    P(w)     = (c(w) + 1) / (N + V + 1)

With a discount of one, a singleton n-gram only contributes to its context's distinct successor
count. It needs no entry of its own, so most n-grams are pruned from the filter without loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, zeroifnull

from playlake.llm.log_bloom import (
    LEVELS,
    build_filter,
    dequantize_levels,
    quantize_counts,
    read_levels,
)
from playlake.llm.parcels import (
    assign_buckets,
    compute_num_buckets,
    pack_single_bucket,
    pack_by_bucket,
    packed_schema,
    reduce_by_bucket,
    sum_by_key,
)
from playlake.llm.sharded import SHARD_FIELDS, ShardedTable, TextScorer
from playlake.llm.words import (
    RaggedArray,
    extend_hash,
    hash_strings,
    hash_words,
    iter_text_chunks,
)
from playlake.operators.partitioning import union_all
from playlake.sources.scratch import Workspace, materialize

NGRAM_ORDER = 3

# A line feed can never be a word, so it is safe to use as the end token.
_END_TOKEN_HASH = hash_strings(pa.array(["\n"]))[0]
_BYTES_PER_TOKEN = 6
# Within a shard, an n-gram is keyed by the low 32 bits of its hash. Setting the flag gives its successor count's key.
_LOW_32_MASK = np.uint64(0xFFFF_FFFF)
_SUCCESSOR_KEY_FLAG = np.uint64(1 << 32)
# Successor counts are stored as the exponent k in count * step**k, which is usually 0 or 1.
_SUCCESSOR_STEP = 2**-0.5

_WORD_COUNT_FIELDS = {"words": np.uint64, "counts": np.uint32}
_NGRAM_COUNT_FIELDS = {"grams": np.uint32, "contexts": np.uint64, "counts": np.uint32}
# ``counts`` is an n-gram's frequency; ``repeats`` is how often it is followed by a previously seen successor.
_NGRAM_TOTAL_FIELDS = {"grams": np.uint32, "counts": np.float32, "repeats": np.float32}


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the Bloom filter of ``counts``, and the exact ``vocabulary`` for the unigram baseline.

    Both scores are log10 probabilities of a whole text. Null text is scored as empty text, i.e. just
    the end token. Each row is scored on its own text, even if its id is null or duplicated.
    """

    order: int
    train_tokens: int
    distinct_tokens: int
    counts: ShardedTable
    vocabulary: ShardedTable

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``score`` and ``perplexity`` columns to ``documents``."""
        order = self.order
        unigram_denominator = self.train_tokens + self.distinct_tokens + 1

        def compute_scores(
            tokens: RaggedArray, probe_results: np.ndarray
        ) -> dict[str, np.ndarray]:
            probabilities = compute_smoothed_probabilities(
                tokens.places(), probe_results.reshape(order, -1), unigram_denominator
            )
            return {
                "n_tokens": tokens.sizes,
                "score": tokens.sums(np.log10(probabilities)),
            }

        columns = {"n_tokens": "long", "score": "double"}
        scorer = TextScorer(
            columns,
            _tokenize,
            lambda tokens: np.concatenate(_hash_ngrams(tokens, order)),
            compute_scores,
        )
        scored = self.counts.measure(documents, scorer)
        return scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def base_score(self, documents: DataFrame) -> DataFrame:
        """Add ``n_known`` (in-vocabulary tokens) and ``base_score`` (exact unigrams with add-one smoothing)."""
        unigram_denominator = self.train_tokens + self.distinct_tokens + 1

        def compute_scores(
            tokens: RaggedArray, counts: np.ndarray
        ) -> dict[str, np.ndarray]:
            n_known = tokens.sums(counts > 0).astype(np.int64)
            return {
                "n_known": n_known,
                "base_score": tokens.sums(np.log10((counts + 1) / unigram_denominator)),
            }

        columns = {"n_known": "long", "base_score": "double"}
        return self.vocabulary.measure(
            documents,
            TextScorer(
                columns, _tokenize, lambda tokens: tokens.values, compute_scores
            ),
        )


def train_language_model(
    documents: DataFrame, order: int = NGRAM_ORDER
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens in every row, including duplicates.

    The filter grows with the corpus, and each shard is built by the task that aggregates its counts.
    A model trained on no rows has an empty vocabulary and scores every text as 0.
    """
    if order < 1:
        raise ValueError("order must be positive")
    texts = documents.select("text")
    total_bytes = (
        texts.agg(F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_TOKEN)).first()[0]
        or 0
    )
    num_buckets = compute_num_buckets(total_bytes // _BYTES_PER_TOKEN)

    word_counts = materialize(_count_words(texts, num_buckets))
    train_tokens, distinct_tokens = word_counts.agg(
        zeroifnull(F.sum("tokens")), zeroifnull(F.sum("distinct"))
    ).first()
    vocabulary = word_counts.select("bucket", "data")
    with Workspace(documents.sparkSession) as workspace:
        ngram_totals = [
            workspace.store(_count_ngrams(texts, length, num_buckets))
            for length in range(order, 1, -1)
        ]
        packed = union_all(
            [
                vocabulary.withColumns(dict.fromkeys(_NGRAM_TOTAL_FIELDS, lit(b""))),
                *ngram_totals,
            ]
        )
        shards = materialize(
            reduce_by_bucket(
                packed,
                num_buckets,
                SHARD_FIELDS | _NGRAM_TOTAL_FIELDS,
                _build_filter_shard,
                packed_schema(SHARD_FIELDS),
            )
        )
    return LanguageModel(
        order,
        train_tokens,
        distinct_tokens,
        ShardedTable(shards, num_buckets, _probe_filter),
        ShardedTable(vocabulary, num_buckets, _lookup_exact_counts),
    )


def compute_smoothed_probabilities(
    positions: np.ndarray, probe_results: np.ndarray, unigram_denominator: int
) -> np.ndarray:
    """Compute each token's probability from the ``probe_results`` of n-grams ending at it (one row per length)."""
    successor_exponents, levels = np.divmod(probe_results, LEVELS + 1)
    counts = dequantize_levels(levels[0])
    probabilities = np.minimum((counts + 1) / unigram_denominator, 1)
    for length in range(1, len(probe_results)):
        context_counts = np.roll(counts, 1)
        # An n-gram cannot be more frequent than its prefix or suffix. This cap corrects most false positives.
        counts = np.minimum(
            dequantize_levels(levels[length] + 1), np.minimum(context_counts, counts)
        )
        backoff = (
            np.roll(_SUCCESSOR_STEP ** successor_exponents[length - 1], 1)
            * probabilities
        )
        interpolated = np.minimum(
            np.maximum(counts - 1, 0) / np.maximum(context_counts, 1) + backoff, 1
        )
        probabilities = np.where(
            (context_counts > 1) & (positions >= length - 1),
            interpolated,
            probabilities,
        )
    return probabilities


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = hash_words(texts)
    return RaggedArray(
        np.insert(words.values, words.offsets()[1:], _END_TOKEN_HASH), words.sizes + 1
    )


def _hash_ngrams(tokens: RaggedArray, order: int) -> list[np.ndarray]:
    """Hash the n-grams of length 1 to ``order`` ending at each token. Those near a text's start cross its boundary."""
    grams = [tokens.values]
    for _ in range(1, order):
        grams.append(extend_hash(np.roll(grams[-1], 1), tokens.values))
    return grams


def _count_words(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Build vocabulary shards of ``(hash, count)`` pairs sorted by hash, with total and distinct token counts."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, counts = np.unique(
                _tokenize(chunk["text"]).values, return_counts=True
            )
            yield pack_by_bucket(
                _WORD_COUNT_FIELDS,
                assign_buckets(words, num_buckets),
                words=words,
                counts=counts,
            )

    def merge_counts(
        bucket: int, words: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        unique_indices, totals = sum_by_key(words, counts.astype(np.uint64))
        shard = pack_single_bucket(
            SHARD_FIELDS, bucket, data=np.column_stack((words[unique_indices], totals))
        )
        yield shard.append_column("tokens", [int(totals.sum())]).append_column(
            "distinct", [len(totals)]
        )

    partial_counts = texts.mapInArrow(count_chunks, packed_schema(_WORD_COUNT_FIELDS))
    schema = f"{packed_schema(SHARD_FIELDS)}, tokens long, distinct long"
    return reduce_by_bucket(
        partial_counts, num_buckets, _WORD_COUNT_FIELDS, merge_counts, schema
    )


def _count_ngrams(texts: DataFrame, length: int, num_buckets: int) -> DataFrame:
    """Return packed ``_NGRAM_TOTAL_FIELDS`` rows for non-singleton n-grams of ``length`` and for their contexts."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = _tokenize(chunk["text"])
            *_, lower_order_hashes, ngram_hashes = _hash_ngrams(tokens, length)
            in_bounds = tokens.places() >= length - 2
            grams = ngram_hashes[in_bounds]
            contexts = np.roll(lower_order_hashes, 1)[in_bounds]
            unique_indices, counts = sum_by_key(grams, np.ones(len(grams), np.int64))
            grams = grams[unique_indices]
            contexts = contexts[unique_indices]
            yield pack_by_bucket(
                _NGRAM_COUNT_FIELDS,
                assign_buckets(grams, num_buckets),
                grams=grams,
                contexts=contexts,
                counts=counts,
            )

    def merge_counts(
        bucket: int, grams: np.ndarray, contexts: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        unique_indices, totals = sum_by_key(grams, counts.astype(np.int64))
        unique_indices = unique_indices[totals > 1]
        totals = totals[totals > 1]
        contexts = contexts[unique_indices]
        zeros = np.zeros(len(totals))
        yield pack_single_bucket(
            _NGRAM_TOTAL_FIELDS,
            bucket,
            grams=grams[unique_indices],
            counts=totals,
            repeats=zeros,
        )
        yield pack_by_bucket(
            _NGRAM_TOTAL_FIELDS,
            assign_buckets(contexts, num_buckets),
            grams=contexts,
            counts=zeros,
            repeats=totals - 1,
        )

    partial_counts = texts.mapInArrow(count_chunks, packed_schema(_NGRAM_COUNT_FIELDS))
    return reduce_by_bucket(
        partial_counts,
        num_buckets,
        _NGRAM_COUNT_FIELDS,
        merge_counts,
        packed_schema(_NGRAM_TOTAL_FIELDS),
    )


def _build_filter_shard(
    bucket: int,
    data: np.ndarray,
    grams: np.ndarray,
    counts: np.ndarray,
    repeats: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Build a shard of n-gram and successor counts. Multi-word n-grams occur at least twice, so they skip a level."""
    words, word_counts = data.reshape(-1, 2).T
    keys, key_indices = np.unique(
        np.concatenate((grams, words & _LOW_32_MASK)), return_inverse=True
    )
    totals = np.maximum(
        np.bincount(key_indices, np.concatenate((counts, word_counts)), len(keys)), 1
    )
    levels = quantize_counts(totals) - 1
    levels[key_indices[len(grams) :]] += 1
    successor_counts = np.maximum(
        totals - np.bincount(key_indices[: len(grams)], repeats, len(keys)), 1
    )
    successor_exponents = np.rint(
        np.log(successor_counts / totals) / np.log(_SUCCESSOR_STEP)
    ).astype(np.int64)
    bloom_filter = build_filter(
        np.concatenate((keys, keys | _SUCCESSOR_KEY_FLAG)),
        np.concatenate((levels, successor_exponents)),
    )
    yield pack_single_bucket(SHARD_FIELDS, bucket, data=bloom_filter)


def _probe_filter(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, grams: np.ndarray
) -> np.ndarray:
    """Look up each n-gram and encode the result as ``successor_exponent * (LEVELS + 1) + level``."""
    keys = grams & _LOW_32_MASK
    probe_results = read_levels(data, starts, stops, keys).astype(np.int16)
    hits = np.flatnonzero(probe_results)
    successor_exponents = read_levels(
        data, starts[hits], stops[hits], keys[hits] | _SUCCESSOR_KEY_FLAG
    )
    probe_results[hits] += successor_exponents.astype(np.int16) * (LEVELS + 1)
    return probe_results


def _lookup_exact_counts(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Look up word counts by binary search. Buckets are ordered hash ranges, so concatenated shards stay sorted."""
    vocabulary_hashes, counts = data.reshape(-1, 2).T
    if not len(vocabulary_hashes):
        return np.zeros(len(words), np.int64)
    indices = np.minimum(
        np.searchsorted(vocabulary_hashes, words), len(vocabulary_hashes) - 1
    )
    return np.where(vocabulary_hashes[indices] == words, counts[indices], 0).astype(
        np.int64
    )
