"""Per-token key lookups for a corpus against a compact sharded table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from playlake.llm.parcels import (
    assign_buckets,
    pack_single_bucket,
    pack_by_bucket,
    packed_schema,
    reduce_by_bucket,
    unpack_arrays,
)
from playlake.llm.tables import annotate, row_key
from playlake.llm.words import RaggedArray, iter_text_chunks
from playlake.operators.broadcasts import get_broadcast_limit
from playlake.operators.partitioning import union_all
from playlake.sources.scratch import Workspace, materialize

SHARD_FIELDS = {"data": np.uint64}
# Lookup requests and responses are several times larger than their texts, so shuffle them in this many passes.
SHUFFLE_TURNS = 6

_CHUNK_FIELDS = {
    "ids": np.int64,
    "versions": np.int64,
    "sizes": np.int64,
    "tokens": np.uint64,
}
_REQUEST_FIELDS = {"keys": np.uint64, "askers": np.int64}
_RESPONSE_FIELDS = {"keys": np.uint64, "answers": np.int64}


@dataclass(frozen=True)
class TextScorer:
    """Output ``columns`` (name to type) and callbacks to tokenize text, derive lookup keys and score the results."""

    columns: Mapping[str, str]
    tokens_of: Callable[[pa.Array], RaggedArray]
    keys_of: Callable[[RaggedArray], np.ndarray]
    values_of: Callable[[RaggedArray, np.ndarray], Mapping[str, np.ndarray]]

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                "doc_id long, version long",
                *(f"{name} {dtype}" for name, dtype in self.columns.items()),
            ]
        )


@dataclass(frozen=True)
class ShardedTable:
    """A lookup table with 64-bit keys partitioned into ``buckets``, each stored as at most one ``SHARD_FIELDS`` row.

    ``probe(data, starts, stops, keys)`` takes keys in ascending order and returns an integer for each.
    ``starts`` and ``stops`` give the bounds of each key's shard within ``data``.
    """

    shards: DataFrame
    buckets: int
    probe: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]

    def measure(self, documents: DataFrame, scorer: TextScorer) -> DataFrame:
        """Add the scorer's columns to ``documents``.

        The table is broadcast if it fits the session's broadcast limit. Otherwise each text chunk's distinct
        keys are shuffled to their shards and the results shuffled back. Both strategies give the same output.
        """
        texts = documents.select(row_key().alias("row"), "text").select("row.*", "text")
        table_bytes = self.shards.agg(F.sum(octet_length("data"))).first()[0] or 0
        strategy = (
            self._by_broadcast
            if table_bytes <= get_broadcast_limit(texts.sparkSession)
            else self._by_shuffle
        )
        scores = strategy(texts, scorer)
        return annotate(
            documents,
            scores,
            row_key(),
            lambda result: {name: result[name] for name in scorer.columns},
        )

    def _gathered(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect the shards one partition at a time and return their concatenated data and offsets."""
        lengths = np.zeros(self.buckets + 1, np.int64)
        for bucket, shard_bytes in self.shards.select(
            "bucket", octet_length("data")
        ).collect():
            lengths[bucket + 1] = shard_bytes // np.uint64().itemsize
        offsets = np.cumsum(lengths)
        data = np.zeros(offsets[-1], np.uint64)
        for bucket, shard in self.shards.select("bucket", "data").toLocalIterator():
            data[offsets[bucket] : offsets[bucket + 1]] = np.frombuffer(
                shard, np.uint64
            )
        return data, offsets

    def _by_broadcast(self, texts: DataFrame, scorer: TextScorer) -> DataFrame:
        broadcast_table = texts.sparkSession.sparkContext.broadcast(self._gathered())
        probe = self.probe

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            data, offsets = broadcast_table.value
            for chunk in iter_text_chunks(batches):
                tokens = scorer.tokens_of(chunk["text"])
                keys, inverse = np.unique(scorer.keys_of(tokens), return_inverse=True)
                shard_ids = assign_buckets(keys, len(offsets) - 1)
                scores = scorer.values_of(
                    tokens,
                    probe(data, offsets[shard_ids], offsets[1:][shard_ids], keys)[
                        inverse
                    ],
                )
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "version": chunk["version"], **scores}
                )

        try:
            return _materialize_scores(
                texts.mapInArrow(score_batches, scorer.schema), scorer
            )
        finally:
            broadcast_table.destroy()

    def _by_shuffle(self, texts: DataFrame, scorer: TextScorer) -> DataFrame:
        pass_id = pmod(xxhash64("doc_id", "version"), SHUFFLE_TURNS)
        with Workspace(texts.sparkSession) as workspace:
            pass_scores = [
                self._ask_shards(texts.where(pass_id == i), scorer, workspace)
                for i in range(SHUFFLE_TURNS)
            ]
            return _materialize_scores(union_all(pass_scores), scorer)

    def _ask_shards(
        self, texts: DataFrame, scorer: TextScorer, workspace: Workspace
    ) -> DataFrame:
        num_buckets, probe = self.buckets, self.probe

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                tokens = scorer.tokens_of(chunk["text"])
                row_keys = {
                    "ids": chunk["doc_id"].to_numpy(),
                    "versions": chunk["version"].to_numpy(),
                }
                yield pack_single_bucket(
                    _CHUNK_FIELDS,
                    0,
                    **row_keys,
                    sizes=tokens.sizes,
                    tokens=tokens.values,
                )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packed_row in (
                batch[i : i + 1] for batch in batches for i in range(batch.num_rows)
            ):
                chunk = unpack_arrays(_CHUNK_FIELDS, packed_row)
                keys = np.unique(
                    scorer.keys_of(RaggedArray(chunk["tokens"], chunk["sizes"]))
                )
                chunk_ids = np.full(len(keys), packed_row["bucket"][0].as_py())
                yield pack_by_bucket(
                    _REQUEST_FIELDS,
                    assign_buckets(keys, num_buckets),
                    keys=keys,
                    askers=chunk_ids,
                )

        def probe_shard(
            bucket: int, data: np.ndarray, keys: np.ndarray, askers: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            values = probe(
                data,
                np.zeros(len(unique_keys), np.int64),
                np.full(len(unique_keys), len(data)),
                unique_keys,
            )
            yield pack_by_bucket(
                _RESPONSE_FIELDS, askers, keys=keys, answers=values[inverse]
            )

        def score_chunk(
            bucket: int, keys: np.ndarray, answers: np.ndarray, **chunk: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            tokens = RaggedArray(chunk["tokens"], chunk["sizes"])
            _, inverse = np.unique(scorer.keys_of(tokens), return_inverse=True)
            scores = scorer.values_of(tokens, answers[np.argsort(keys)][inverse])
            yield pa.record_batch(
                {"doc_id": chunk["ids"], "version": chunk["versions"], **scores}
            )

        # A unique id per chunk, hashed to distribute the chunks evenly across tasks.
        chunk_id = xxhash64(monotonically_increasing_id())
        tokenized = texts.mapInArrow(tokenize, packed_schema(_CHUNK_FIELDS)).withColumn(
            "bucket", chunk_id
        )
        chunks, metrics = workspace.store_measured(tokenized, chunks=count("bucket"))
        probe_input = union_all(
            [
                chunks.mapInArrow(build_requests, packed_schema(_REQUEST_FIELDS)),
                self.shards,
            ]
        )
        responses = reduce_by_bucket(
            probe_input,
            num_buckets,
            _REQUEST_FIELDS | SHARD_FIELDS,
            probe_shard,
            packed_schema(_RESPONSE_FIELDS),
        )
        scoring_input = union_all([responses, chunks])
        scored = workspace.store(
            reduce_by_bucket(
                scoring_input,
                metrics["chunks"],
                _RESPONSE_FIELDS | _CHUNK_FIELDS,
                score_chunk,
                scorer.schema,
            )
        )
        workspace.release(chunks)
        return scored


def _materialize_scores(scores: DataFrame, scorer: TextScorer) -> DataFrame:
    deduplicated = scores.dropDuplicates(["doc_id", "version"])
    return materialize(
        deduplicated.select(struct("doc_id", "version").alias("row"), *scorer.columns)
    )
