"""Exact profiling of every input column in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    length,
    lit,
    stack,
    trim,
    when,
)

from playlake.functions.events import is_finite
from playlake.schemas import DOUBLE, LONG, STRING
from playlake.session import create_local_df

_VALUE_TYPES = {"text": STRING, "whole": LONG, "real": DOUBLE}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, blank and distinct counts, top value frequency and range.

    The range covers finite values for numeric columns and lengths for string columns. Values are
    counted before the shuffle, so even a heavily skewed value shuffles only one row per task.
    """
    fields = df.schema.fields
    if unsupported := [
        field.name for field in fields if field.dataType not in _VALUE_TYPES.values()
    ]:
        raise ValueError(
            f"only string, bigint and double columns can be profiled, not {unsupported}"
        )

    # Unpivot into one value column per data type to avoid lossy casts.
    stack_args = []
    for position, field in enumerate(fields):
        typed_values = (
            col(field.name) if dtype == field.dataType else lit(None).cast(dtype)
            for dtype in _VALUE_TYPES.values()
        )
        stack_args += [lit(position), *typed_values]
    stacked = df.select(
        stack(lit(len(fields)), *stack_args).alias("position", *_VALUE_TYPES)
    )
    value_counts = stacked.groupBy("position", *_VALUE_TYPES).count()

    count = col("count")
    value_or_length = coalesce(
        length("text").cast("double"), col("whole").cast("double"), "real"
    )
    is_not_null = value_or_length.isNotNull()
    count_metrics = {
        "row_count": F.sum(count),
        "nulls": F.sum(when(~is_not_null, count)),
        "blanks": F.sum(when(trim("text") == "", count)),
        "distinct_values": count_if(is_not_null),
        "top_count": F.max(when(is_not_null, count)),
    }
    profiles = value_counts.groupBy("position").agg(
        *(metric.alias(name) for name, metric in count_metrics.items()),
        F.min(when(is_finite(value_or_length), value_or_length)).alias("min_value"),
        F.max(when(is_finite(value_or_length), value_or_length)).alias("max_value"),
    )
    column_names = create_local_df(
        df.sparkSession, list(enumerate(df.columns)), "position int, column_name string"
    )
    return (
        column_names.join(profiles, "position", "left")
        .drop("position")
        .fillna(0, list(count_metrics))
    )
