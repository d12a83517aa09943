"""Shuffling per-word records as packed arrays, which is much smaller and faster than shuffling rows.

Each task partitions its records into buckets and emits one packed row per bucket, with a binary column
for each field. Spark shuffles the packed rows. Bucket count, not bucket size, grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod

from playlake.llm.words import mark_run_starts
from playlake.operators.partitioning import get_shuffle_partitions

Fields = Mapping[str, type[np.number]]

RECORDS_PER_BUCKET = 1 << 20


def compute_num_buckets(records: int) -> int:
    return records // RECORDS_PER_BUCKET + 1


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket by its high 32 bits. Bucket ids are non-decreasing in hash order."""
    return (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(
        np.min_scalar_type(buckets)
    )


def packed_schema(fields: Fields) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in fields)])


def pack_by_bucket(
    fields: Fields, buckets: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack records, given as one array per field, into one row per bucket, preserving order within each bucket."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(mark_run_starts(buckets[order]))
    packed = {"bucket": pa.array(buckets[order[starts]].astype(np.int64))}
    for name, dtype in fields.items():
        values = columns[name].astype(dtype, copy=False)[order]
        offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(packed)


def pack_single_bucket(
    fields: Fields, bucket: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack arrays, which may differ in length, into a single row for ``bucket``."""
    arrays = {
        name: [columns[name].astype(dtype, copy=False).tobytes()]
        for name, dtype in fields.items()
    }
    return pa.record_batch({"bucket": [bucket], **arrays})


def unpack_arrays(
    fields: Fields, packed: pa.Table | pa.RecordBatch
) -> dict[str, np.ndarray]:
    """Unpack all rows into one concatenated array per field, treating nulls as empty."""
    return {
        name: np.frombuffer(b"".join(packed[name].drop_null().to_pylist()), dtype)
        for name, dtype in fields.items()
    }


def reduce_by_bucket(
    packed: DataFrame,
    buckets: int,
    fields: Fields,
    reduce: Callable[..., Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute buckets round-robin across partitions and apply ``reduce(bucket, **arrays)`` to each bucket."""
    num_partitions = max(min(buckets, get_shuffle_partitions(packed)), 1)
    partitioned = packed.repartitionById(
        num_partitions, pmod("bucket", num_partitions).cast("int")
    )
    return per_bucket(
        partitioned,
        lambda bucket, rows: reduce(bucket, **unpack_arrays(fields, rows)),
        schema,
    )


def per_bucket(
    dealt: DataFrame,
    reduce: Callable[[int, pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``reduce(bucket, rows)`` to each ``bucket``, which must be in a single partition and fit in memory.

    Unlike ``applyInArrow``, this streams many small groups in one batch.
    """

    def split_by_bucket(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            starts = np.flatnonzero(mark_run_starts(buckets)).tolist()
            for start, stop in zip(starts, [*starts[1:], len(buckets)]):
                yield int(buckets[start]), batch[start:stop]

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, slices in groupby(split_by_bucket(batches), key=itemgetter(0)):
            yield from reduce(
                bucket,
                pa.Table.from_batches([batch_slice for _, batch_slice in slices]),
            )

    return dealt.sortWithinPartitions("bucket").mapInArrow(reduce_partition, schema)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative record index and the sum of ``values`` for each distinct key, in ascending key order."""
    order = np.argsort(keys)
    starts = np.flatnonzero(mark_run_starts(keys[order]))
    return order[starts], (
        np.add.reduceat(values[order], starts) if len(keys) else values
    )
