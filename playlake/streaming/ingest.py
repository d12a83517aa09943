"""Ingest staged log files into a typed table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from playlake.operators.partitioning import cached
from playlake.schemas import LOG_DATA, STRING, Table, schema_of
from playlake.sources.changes import Transaction
from playlake.sources.json_lines import MALFORMED, is_blank, parse_lines
from playlake.streaming.sink import StreamJob

LANDED_LOG = Table("landed_log", LOG_DATA.schema)
REJECTED_LINES = Table("landed_log_bad_records", schema_of(path=STRING, line=STRING))


def build_log_ingest_job(lines: DataFrame) -> StreamJob:
    """Build a job that appends JSON object lines to ``landed_log`` and quarantines other non-blank lines.

    A type mismatch nulls only the affected field, as in a batch read.
    """
    is_malformed = col("reason").eqNullSafe(MALFORMED)
    parsed_lines = parse_lines(lines.where(~is_blank()), LOG_DATA.name)
    stream = parsed_lines.select(
        "record", when(is_malformed, struct("path", "line")).alias("rejected")
    )

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        with cached(batch) as cached_batch:
            txn.append(
                LANDED_LOG,
                cached_batch.where(col("rejected").isNull()).select("record.*"),
            )
            rejected_lines = cached_batch.where(col("rejected").isNotNull()).select(
                "rejected.*"
            )
            txn.append(REJECTED_LINES, rejected_lines.hint("rebalance"))

    return StreamJob(stream, (LANDED_LOG, REJECTED_LINES), merge_batch)
