"""Helpers for reading corpus tables and joining per-row annotations onto them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from playlake.operators.broadcasts import broadcast_if_small

_MAX_DOC_ID = 2**63 - 1


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<table_name>.parquet``.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``labels``: ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1
    - ``benchmark``: ``item_id``, ``text``
    - ``pages``: ``page_id``, ``url``, ``html``
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` for rows with a non-null id, replacing null text with an empty string."""
    valid_documents = documents.where(col("doc_id").isNotNull())
    return valid_documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def row_key() -> Column:
    """Return a ``(doc_id, version)`` key that distinguishes different texts with the same id. Null ids sort last."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return struct(doc_id.alias("doc_id"), xxhash64("text").alias("version"))


def annotate(
    df: DataFrame,
    annotations_df: DataFrame,
    join_key: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``annotations_df`` onto ``df``, which may have any schema, and add columns derived from the match.

    ``annotations_df`` is a materialized table whose first column is unique and is joined null-safely to
    ``join_key``. ``build_columns`` receives a row's annotation as a struct, which is null if unmatched.
    ``df``, which may contain full texts, is shuffled only if the annotations are too large to broadcast.
    """
    temp_column = (
        f"finding_{uuid.uuid4().hex}"
        if "finding" in map(str.lower, df.columns)
        else "finding"
    )
    annotation = col(temp_column)
    packed = broadcast_if_small(annotations_df).select(struct("*").alias(temp_column))
    joined = df.join(
        packed, join_key.eqNullSafe(annotation[annotations_df.columns[0]]), "left"
    )
    return joined.withColumns(dict(build_columns(annotation))).drop(temp_column)


def apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return the resulting rows with the original columns of ``documents``.

    The transform can read and modify ``doc_id``, ``text`` and ``n_chars``. All other columns pass through
    in a struct, so they cannot be overwritten by a column that an operator adds.
    """
    exposed_columns = [
        name
        for name in documents.columns
        if name.lower() in ("doc_id", "text", "n_chars")
    ]
    passthrough_columns = [
        col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name not in exposed_columns
    ]
    transformed = transform(
        documents.select(*exposed_columns, struct(*passthrough_columns).alias("others"))
    )
    return transformed.select(
        *(
            name if name in exposed_columns else col("others")[name].alias(name)
            for name in documents.columns
        )
    )
