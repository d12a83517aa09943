"""Export a pseudonymised copy of the songplay fact table for external analysts."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from playlake.errors import VerificationError
from playlake.functions.calendar import utc_date
from playlake.operators.broadcasts import broadcast_if_small
from playlake.operators.joins import lookup, filter_non_null
from playlake.schemas import DATE, STRING, Table, schema_of
from playlake.session import create_local_df
from playlake.sources.lake import Lake
from playlake.sources.scratch import Workspace

PSEUDONYMISED_PLAYS = Table(
    "pseudonymised_plays",
    schema_of(
        listener_key=STRING,
        session_key=STRING,
        play_date=DATE,
        level=STRING,
        song_id=STRING,
        artist_id=STRING,
        location=STRING,
    ),
)
MIN_LISTENERS = 5
ROWS_PER_SHARD = 250_000

# The block size of SHA-256, and HMAC's inner and outer padding bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def export_pseudonymised(
    fact: DataFrame,
    export_lake: Lake,
    secret: str,
    least_listeners: int = MIN_LISTENERS,
) -> DataFrame:
    """Overwrite ``pseudonymised_plays`` in ``export_lake`` with one row per fact row and return the stored table.

    User and session ids become HMAC pseudonyms that are stable for a given ``secret``. Timestamps are truncated
    to dates, and a location is suppressed on dates when it had fewer than ``least_listeners`` distinct listeners.

    Rows are clustered by listener and session so that repeated pseudonyms compress well. File assignment
    and sort order are derived from the pseudonyms, so they leak nothing about the original ids.
    """
    location_keys = ["location", "play_date"]
    projected = fact.withColumn("play_date", utc_date("startTs")).select(
        "userId", "sessionId", "level", "song_id", "artist_id", *location_keys
    )
    with Workspace(fact.sparkSession) as workspace:
        plays = workspace.store(projected)
        location_counts = plays.groupBy(*location_keys).agg(
            count("*").alias("plays"), count_distinct("userId").alias("listeners")
        )
        location_counts, totals = workspace.store_measured(
            location_counts, plays=zeroifnull(F.sum("plays"))
        )
        eligible_locations = filter_non_null(location_counts, "location").where(
            col("listeners") >= least_listeners
        )
        joined = lookup(
            plays,
            broadcast_if_small(eligible_locations),
            location_keys,
            "left",
            match_nulls=True,
        )
        hmac_keys = _build_hmac_keys(fact.sparkSession, secret)
        masked_cols = {
            "listener_key": _hmac(
                hmac_keys, concat(lit("user:"), col("userId").cast("string"))
            ),
            "session_key": _hmac(
                hmac_keys, concat(lit("session:"), col("sessionId").cast("string"))
            ),
            "location": when(col("listeners").isNotNull(), col("location")),
        }
        num_shards = max(
            fact.sparkSession.sparkContext.defaultParallelism,
            totals["plays"] // ROWS_PER_SHARD,
        )
        # Shuffle the compact ids and add the longer pseudonyms afterwards to reduce shuffle size.
        rebalanced = joined.withColumn(
            "shard", F.hash(masked_cols["listener_key"])
        ).hint("rebalance", num_shards, "shard")
        sort_cols = ["listener_key", "session_key", "song_id"]
        stored = export_lake.store(
            PSEUDONYMISED_PLAYS,
            rebalanced.withColumns(masked_cols).sortWithinPartitions(*sort_cols),
        )
    if (exported_count := stored.count()) != totals["plays"]:
        raise VerificationError(
            f"the fact has {totals['plays']} rows but its export {exported_count}"
        )
    return stored


def _build_hmac_keys(spark: SparkSession, secret: str) -> Column:
    """Return the inner and outer HMAC keys as a scalar subquery, as literals would leak into plans and event logs."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    padded_keys = [
        bytes(byte ^ pad for byte in key) for pad in (_INNER_PAD, _OUTER_PAD)
    ]
    return create_local_df(spark, [(padded_keys,)], "pads array<binary>").scalar()


def _hmac(hmac_keys: Column, message: Column) -> Column:
    inner_hash = unhex(sha2(concat(hmac_keys[0], message.cast("binary")), 256))
    return sha2(concat(hmac_keys[1], inner_hash), 256)
