"""Text normalization for matching names and titles, and user agent parsing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)


def fold(text: Column | str) -> Column:
    """Lowercase the text, trim outer spaces and collapse repeated spaces. No other normalization is applied."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def compose(text: Column | str) -> Column:
    """Normalize the text to Unicode NFC, using a pandas UDF because Spark has no built-in equivalent."""

    @pandas_udf("string")
    def nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return nfc(text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def extract_app(user_agent: Column | str) -> Column:
    """Extract ``App`` from ``App/version (Device; system)``: the text before the first slash."""
    return _extract_user_agent_field(user_agent, r"\A([^/]*+)/")


def extract_device(user_agent: Column | str) -> Column:
    """Extract ``Device`` from ``App/version (Device; system)``: the text between the first ``(`` and the next ``;``."""
    return _extract_user_agent_field(user_agent, r"\A[^(]*+\(([^;]*+);")


def _extract_user_agent_field(user_agent: Column | str, pattern: str) -> Column:
    unquoted = replace(user_agent, lit('"'), lit(""))
    return null_if_empty(regexp_extract(unquoted, pattern, 1))
