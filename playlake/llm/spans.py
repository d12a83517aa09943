"""Span removal for array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, flatten, lit, size, transform, zip_with


def remove_spans(elements: Column, span_starts: Column, span_ends: Column) -> Column:
    """Remove spans from ``elements``. ``span_starts`` and ``span_ends`` are ascending, 1-based and inclusive."""
    gap_starts = concat(F.array(lit(1)), transform(span_ends, lambda end: end + 1))

    def concat_gaps(array: Column) -> Column:
        gap_stops = concat(span_starts, F.array(size(array) + 1))
        return flatten(
            zip_with(
                gap_starts,
                gap_stops,
                lambda start, stop: F.slice(array, start, stop - start),
            )
        )

    # Bind the array to a lambda argument so that it is evaluated once rather than once per span.
    return transform(F.array(elements), concat_gaps)[0]
