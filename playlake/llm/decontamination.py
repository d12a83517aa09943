"""Finding benchmark passages in training text and removing them, with built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from playlake.llm.spans import remove_spans
from playlake.llm.tables import annotate, row_key
from playlake.operators.broadcasts import broadcast_if_small, try_broadcast
from playlake.operators.joins import lookup
from playlake.sources.scratch import Workspace, materialize

WINDOW_WORDS = 10
# Every ASCII character but letters and digits separates words.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_SEPARATOR_PATTERN = f"[{_SEPARATORS}]*"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """``documents`` with the places where they repeat an item of ``benchmark``, a table of ``(item_id, text)``.

    Words are compared with A to Z in lower case. A window is ``window_words`` consecutive words of
    an item, or the whole of a shorter item. The added columns are:

    - ``n_words``, and ``n_hit`` for those inside any occurrence of a window;
    - ``hit_spans``: the runs of such words as ``(first, last)``, counted from 1;
    - ``item_ids``: the items that have an occurring window, as sorted strings.

    A null text has no words, and an item without words has no window. An item without an id is
    searched for but not listed. Every row is judged by its own text, also if its id is null or repeated.
    """
    with Workspace(documents.sparkSession) as work:
        windows = work.store(_build_benchmark_windows(benchmark, window_words))
        findings = materialize(
            _aggregate_matches_by_document(_find_window_matches(documents, windows))
        )

    return annotate(
        documents.withColumn(
            "n_words", zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long")
        ),
        findings,
        row_key(),
        lambda found: {
            "n_hit": zeroifnull(found["n_hit"]).cast("long"),
            "hit_spans": coalesce(found["hit_spans"], array()),
            "item_ids": coalesce(found["item_ids"], array()),
        },
    )


def drop_contaminated(found: DataFrame, most_hit_share: float = 0.0) -> DataFrame:
    """The rows from ``find_contamination`` in which at most that share of the words is hit."""
    return found.where(
        col("n_hit") <= (col("n_words") * most_hit_share if most_hit_share else 0)
    )


def remove_contaminated_spans(found: DataFrame) -> DataFrame:
    """The rows from ``find_contamination`` with each hit word, and the separators after it, cut from ``text``.

    Everything else keeps its spelling. Words that a cut brings together are not searched again.
    """
    pieces = regexp_extract_all("text", lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0)
    body = array_join(
        remove_spans(pieces, col("hit_spans.first"), col("hit_spans.last")), ""
    )
    cut = concat(regexp_extract("text", rf"\A{_SEPARATOR_PATTERN}", 0), body)
    return found.withColumn("text", when(col("n_hit") > 0, cut).otherwise(col("text")))


def _tokenize() -> Column:
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def _window_starts() -> Column:
    """Every place in ``words`` at which ``width`` of them begin."""
    last = size("words") - col("width") + 1
    return explode(when((last > 0) & (col("width") > 0), sequence(lit(1), last)))


def _with_word_hashes(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hashes", transform("words", lambda word: xxhash64(word)))


def _window_hash() -> Column:
    return xxhash64(F.slice("hashes", col("start"), col("width")))


def _window_text() -> Column:
    return concat_ws(" ", F.slice("words", col("start"), col("width")))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """``(window, hash, width, item_ids)`` for each distinct window."""
    items = _with_word_hashes(
        benchmark.select(col("item_id").cast("string"), _tokenize().alias("words"))
    )
    placed = items.withColumn(
        "width", least(size("words"), lit(window_words))
    ).withColumn("start", _window_starts())
    windows = placed.groupBy(
        _window_text().alias("window"), _window_hash().alias("hash"), "width"
    )
    return windows.agg(sort_array(collect_set("item_id")).alias("item_ids"))


def _find_window_matches(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``(row, start, width, item_ids)`` wherever a document holds a window.

    Each place is probed in the broadcast set of hashes during the scan, and only the hits are spelled
    out and compared by their words. If the set is too large to broadcast, all places are.
    """
    widths = [width for (width,) in windows.select("width").distinct().collect()]
    texts = _with_word_hashes(
        documents.select(row_key().alias("row"), _tokenize().alias("words"))
    )
    places = texts.withColumn(
        "width", explode(lit(widths).cast("array<int>"))
    ).withColumn("start", _window_starts())
    if (hashes := try_broadcast(windows.select("hash"))) is not None:
        places = places.join(
            broadcast(hashes), _window_hash() == col("hash"), "left_semi"
        )
    spelled = places.select("row", "start", "width", _window_text().alias("window"))
    return lookup(
        spelled,
        broadcast_if_small(windows.select("window", "item_ids")),
        "window",
        match_nulls=True,
    )


def _aggregate_matches_by_document(occurrences: DataFrame) -> DataFrame:
    """``(row, n_hit, hit_spans, item_ids)``. A group holds no more than one text's places and the item ids."""
    start = col("start")
    hit_words = occurrences.withColumn(
        "place", explode(sequence(start, start + col("width") - 1))
    )
    gathered = hit_words.groupBy("row").agg(
        sort_array(collect_set("place")).alias("places"),
        collect_set(when(col("place") == start, col("item_ids"))).alias("item_lists"),
    )
    firsts = F.filter(
        "places", lambda place, index: ~get("places", index - 1).eqNullSafe(place - 1)
    )
    lasts = F.filter(
        "places", lambda place, index: ~get("places", index + 1).eqNullSafe(place + 1)
    )
    return gathered.select(
        "row",
        size("places").alias("n_hit"),
        arrays_zip(firsts.alias("first"), lasts.alias("last")).alias("hit_spans"),
        sort_array(array_distinct(flatten("item_lists"))).alias("item_ids"),
    )
