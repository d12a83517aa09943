"""Skew-tolerant equi-joins that spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MAX_EDGES_PER_TASK = 250_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on columns of the same name, tolerating skewed join keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys match nothing unless
    ``match_nulls`` is set. No broadcast is forced: Spark broadcasts a side that is under its size
    threshold and shuffles otherwise.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    their own shuffle and nothing downstream relies on the join's partitioning. A plain join directly
    before or after an aggregation on the join key breaks these conditions and leaves a hot key in
    one task. Null-safe equality partitions by a different expression than the aggregation does, so
    both conditions hold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        lookup_df = filter_non_null(lookup_df, *join_keys)
        if how in ("inner", "left_semi"):
            df = filter_non_null(df, *join_keys)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_edges_to_values(
    edges: DataFrame,
    values: DataFrame,
    max_out_degree: int,
    edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Join a graph's ``edges`` to the node ``values`` on ``source``.

    If ``max_out_degree`` edges fit in one task, the join reuses the partitioning of ``values`` from the
    previous aggregation, which saves a shuffle per iteration. Otherwise it uses the skew-tolerant join.
    """
    if max_out_degree > edges_per_task:
        return lookup(edges, values, "source")
    return edges.join(values.hint("shuffle_hash"), "source")


def filter_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    return df.where(reduce(and_, (col(column).isNotNull() for column in columns)))
