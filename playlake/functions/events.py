"""Constants and column expressions for log event fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Values of the log's ``page`` field.
PLAY = "NextSong"
ADVERT = "Advert"
VIEW_UPGRADE = "Upgrade"
SUBMIT_UPGRADE = "Submit Upgrade"
CLOSE_ACCOUNT = "Close Account"
REACTIONS = ("Like", "Dislike", "Add to Playlist")

# Values of the log's ``level`` field.
FREE = "free"
PAID = "paid"

_PADDED_INTEGER = r"\A[\x00-\x20\x7f]*[+-]?[0-9]+[\x00-\x20\x7f]*\z"


def is_play() -> Column:
    return col("page") == PLAY


def is_paid() -> Column:
    return col("level") == PAID


def user_id(text: Column) -> Column:
    """Parse ``text`` as a 32-bit user id, ignoring padding. Invalid input yields null, never an error.

    ``try_cast`` alone gives the same result, but throws and catches an exception for each invalid value,
    and every logged-out event has an empty id. The regex filters those out before the cast. Typical ids
    take a fast path that skips the regex, which would otherwise double the cost of a scan.
    """
    is_typical_id = text.between("1", "999999999") & ~text.contains(".")
    return when(is_typical_id | text.rlike(_PADDED_INTEGER), text.try_cast("int"))


def parse_user_id(df: DataFrame) -> Column:
    """Return ``userId`` as an integer column, parsing it if ``df`` stores the raw string."""
    return (
        user_id(col("userId"))
        if dict(df.dtypes)["userId"] == "string"
        else col("userId")
    )


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def track_seconds() -> Column:
    """Return a play's ``length`` if it is finite and positive, otherwise null."""
    length = col("length")
    return when((length > 0) & is_finite(length), length)
