"""Hashed word-shingle sets and candidate pruning for set similarity joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from playlake.llm.parcels import (
    assign_buckets,
    compute_num_buckets,
    pack_by_bucket,
    packed_schema,
    reduce_by_bucket,
    sum_by_key,
)
from playlake.llm.words import (
    RaggedArray,
    extend_hash,
    hash_words,
    mark_run_starts,
    iter_text_chunks,
)
from playlake.operators.broadcasts import broadcast_if_small
from playlake.operators.joins import lookup
from playlake.sources.scratch import Workspace

# A set is keyed by the two halves of its 128-bit digest.
SET_KEY_COLUMNS = ["owner", "check"]

_MULTIPLE_OWNERS = 0
# Within a bucket, 32 bits identify a shingle. A collision only makes it look shared, so no match is missed.
_OWNERSHIP_FIELDS = {"shingles": np.uint32, "owners": np.int64}
_OWNER_COUNT_FIELDS = {"owners": np.int64, "counts": np.int32}


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's sorted, distinct shingles. A text of 1 to ``width`` words has exactly one."""
    words = hash_words(texts)
    padding = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = RaggedArray(
        np.insert(words.values, np.repeat(words.offsets()[1:], padding), 0),
        words.sizes + padding,
    )
    shingles = padded.values
    for offset in range(1, width):
        shingles = extend_hash(shingles, np.roll(padded.values, -offset))
    is_complete = padded.places() <= np.repeat(padded.sizes - width, padded.sizes)
    return RaggedArray(
        shingles[is_complete], np.maximum(padded.sizes - width + 1, 0)
    ).distinct()


def min_overlap(threshold_pct: int) -> Column:
    """Return the minimum overlap that a set of ``n_shingles`` needs to reach the similarity threshold."""
    return expr(f"(n_shingles * {threshold_pct} + 99) div 100")


def compute_set_keys(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, n_shingles, owner, check)`` per id, using the largest set if an id has multiple texts."""
    sets = _with_shingle_sets(texts, width, spelled_out=False)
    return (
        sets.groupBy("doc_id")
        .agg(F.max(struct("n_shingles", *SET_KEY_COLUMNS)).alias("set"))
        .select("doc_id", "set.*")
    )


def select_candidate_sets(
    texts: DataFrame,
    distinct_sets: DataFrame,
    width: int,
    threshold_pct: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``(node, n_shingles, shingles, frequencies)`` for the ``distinct_sets`` that could reach the threshold.

    A shingle exclusive to one set contributes to no overlap, and most sets have too many of them to match
    any other set. A set is pruned only once enough of its shingles are proven exclusive across the whole
    corpus. The remaining sets are returned with all their shared shingles, in ascending order of frequency.
    """
    total_shingles = distinct_sets.agg(F.sum("n_shingles")).first()[0] or 0
    # Sampling twice the allowed non-overlap fraction is nearly always enough to prune a set. If not, it stays a candidate.
    sample_pct = min(2 * (100 - threshold_pct) + 1, 100)
    exclusive_counts = workspace.store(
        _count_exclusive_shingles(
            texts,
            width,
            sample_pct,
            compute_num_buckets(total_shingles * sample_pct // 100),
        )
    )
    max_shared = col("n_shingles") - zeroifnull("private")
    candidates = distinct_sets.join(exclusive_counts, "owner", "left").where(
        (max_shared > 0) & (max_shared >= min_overlap(threshold_pct))
    )
    candidate_keys = workspace.store(
        candidates.select(col("node").alias("doc_id"), col("check").alias("wanted"))
    )

    recomputed_sets = _with_shingle_sets(
        texts.join(broadcast_if_small(candidate_keys), "doc_id"),
        width,
        spelled_out=True,
    )
    matched_sets = recomputed_sets.where(
        col("check") == col("wanted")
    ).withColumnRenamed("doc_id", "node")
    candidate_sets = workspace.store(
        matched_sets.select("node", "n_shingles", "shingles").dropDuplicates(["node"])
    )
    sorted_sets = workspace.store(
        _sort_shingles_by_frequency(candidate_sets).where(
            size("shingles") >= min_overlap(threshold_pct)
        )
    )
    workspace.release(exclusive_counts, candidate_keys, candidate_sets)
    return sorted_sets


def _with_shingle_sets(texts: DataFrame, width: int, *, spelled_out: bool) -> DataFrame:
    """Replace ``text`` with the size and key of its shingle set, plus the ``shingles`` array if ``spelled_out``."""

    def compute_set_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = build_shingle_sets(chunk["text"], width)
            set_columns = {
                "n_shingles": sets.sizes,
                **dict(zip(SET_KEY_COLUMNS, _hash_sets(sets))),
            }
            if spelled_out:
                set_columns["shingles"] = RaggedArray(
                    sets.values.view(np.int64), sets.sizes
                ).to_arrow()
            yield pa.record_batch(
                {**{name: chunk[name] for name in passthrough_columns}, **set_columns}
            )

    passthrough_columns = dict(texts.drop("text").dtypes)
    schema_fields = [
        *(f"{name} {dtype}" for name, dtype in passthrough_columns.items()),
        "n_shingles long, owner long, check long",
    ]
    return texts.mapInArrow(
        compute_set_columns,
        ", ".join(schema_fields + ["shingles array<long>"] * spelled_out),
    )


def _hash_sets(sets: RaggedArray) -> np.ndarray:
    offsets = sets.offsets().tolist()
    digests = b"".join(
        xxhash.xxh3_128_digest(sets.values[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()


def _count_exclusive_shingles(
    texts: DataFrame, width: int, sample_pct: int, num_buckets: int
) -> DataFrame:
    """Return ``(owner, private)``: each set's count of exclusive shingles in ``sample_pct`` percent of the hash space.

    Each text chunk emits one record per distinct shingle, so a very common passage does not cause bucket skew.
    """

    def emit_ownership(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = build_shingle_sets(chunk["text"], width)
            sampled = sets.where(sets.values % np.uint64(100) < sample_pct)
            shingles, owners = _resolve_shingle_owners(
                sampled.values, np.repeat(_hash_sets(sets)[0], sampled.sizes)
            )
            yield pack_by_bucket(
                _OWNERSHIP_FIELDS,
                assign_buckets(shingles, num_buckets),
                shingles=shingles,
                owners=owners,
            )

    def count_by_owner(
        bucket: int, shingles: np.ndarray, owners: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        owners = _resolve_shingle_owners(shingles, owners)[1]
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        yield pack_by_bucket(
            _OWNER_COUNT_FIELDS,
            assign_buckets(owners.view(np.uint64), num_buckets),
            owners=owners,
            counts=counts,
        )

    def merge_counts(
        bucket: int, owners: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        first_indices, totals = sum_by_key(owners, counts.astype(np.int64))
        yield pa.record_batch({"owner": owners[first_indices], "private": totals})

    ownership = texts.select("text").mapInArrow(
        emit_ownership, packed_schema(_OWNERSHIP_FIELDS)
    )
    partial_counts = reduce_by_bucket(
        ownership,
        num_buckets,
        _OWNERSHIP_FIELDS,
        count_by_owner,
        packed_schema(_OWNER_COUNT_FIELDS),
    )
    return reduce_by_bucket(
        partial_counts,
        num_buckets,
        _OWNER_COUNT_FIELDS,
        merge_counts,
        "owner long, private long",
    )


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct shingle and its owner or ``_MULTIPLE_OWNERS``, in input order so runs of owners compress."""
    order = np.argsort(shingles)
    is_run_start = mark_run_starts(shingles[order])
    unique_indices = order[is_run_start]
    shared_runs = (np.cumsum(is_run_start) - 1)[
        mark_run_starts(owners[order]) & ~is_run_start
    ]
    resolved_owners = owners.copy()
    resolved_owners[unique_indices[shared_runs]] = _MULTIPLE_OWNERS
    keep_mask = np.zeros(len(shingles), bool)
    keep_mask[unique_indices] = True
    return shingles[keep_mask], resolved_owners[keep_mask]


def _sort_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    exploded = sets.select("node", "n_shingles", explode("shingles").alias("shingle"))
    shared_shingles = (
        exploded.groupBy("shingle")
        .agg(count("*").alias("frequency"))
        .where("frequency > 1")
    )
    sorted_shingles = sort_array(collect_list(struct("frequency", "shingle")))
    aggregated = (
        lookup(exploded, shared_shingles, "shingle")
        .groupBy("node", "n_shingles")
        .agg(sorted_shingles.alias("ranked"))
    )
    return aggregated.select(
        "node",
        "n_shingles",
        col("ranked.shingle").alias("shingles"),
        col("ranked.frequency").alias("frequencies"),
    )
