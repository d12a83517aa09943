"""Lossless candidate filters for an edit-similarity join of lines, using only built-in functions.

A gram is a word n-gram, padded at both ends of the line. One edit changes at most n grams, which
bounds how many of a line's grams can be missing from a similar line. Hash collisions only make
lines look more similar, so they cause no false negatives.

The filters take distinct lines as ``(node, n_words, words)``, with each word encoded as an integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playlake.operators.broadcasts import (
    MAX_HOT_KEYS,
    HOT_KEY_SAMPLE_FRACTION,
    lookup_by_integer_key,
)
from playlake.operators.joins import lookup
from playlake.operators.partitioning import get_shuffle_partitions, union_all
from playlake.sources.scratch import Workspace
from playlake.sources.tuning import tune_collect_list

# A 40-bit hash distinguishes nearly all grams and reduces shuffle size.
_HASH_BITS = 40
_HASH_MASK = (1 << _HASH_BITS) - 1
# Grams are processed in sequential parts, so only one part's shuffle data is on disk at a time.
_MAX_PARTS = 2
_GRAMS_PER_PART = 32_000_000
# The garbage collector retains much larger lists, and their contents, long after their last use.
_GRAMS_PER_LIST = 50_000
_MIN_OVERLAP_BITS = 8
# A gram with at least 2 ** _SEARCH_STEPS occurrences is treated as frequent.
_SEARCH_STEPS = 15
_MAX_GRAM_WORDS = 4
_BITMAP_COLUMNS = [f"bits_{number}" for number in range(8)]


def with_sampled_words(lines: DataFrame) -> DataFrame:
    """Copy ``words`` to ``sampled`` for a sample of ``lines``. Once stored, the sample can be read without a full scan."""
    is_sampled = pmod(F.hash("node"), round(1 / HOT_KEY_SAMPLE_FRACTION)) == 0
    return lines.withColumn("sampled", when(is_sampled, col("words")))


def filter_by_shared_grams(
    lines: DataFrame, n_lines: int, n_words: int, percent: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the ``lines`` that share enough grams to possibly have a similar line, and their overlap counts.

    Uses the widest grams that the allowed edits cannot all change. Each line gains a ``mark`` (a short
    hash of its node) and a ``tag`` (its minimum overlap packed above that mark). The overlap counts
    are ``(tag, mark, pieces)``, where ``pieces`` counts the line's shared grams whose leader, or
    representative line, has that mark. The totals ``n_lines`` and ``n_words``, and the column added
    by ``with_sampled_words``, only affect partitioning.
    """
    # Enough bits to distinguish nearly all lines. The bits above the tag need only distinguish grams within a bucket.
    mark_bits = min(n_lines.bit_length() + 4, 42 - _MIN_OVERLAP_BITS)
    min_shared = _min_shared_grams(percent)
    # Consecutive nodes keep their order, so the earlier line is the leader. Fibonacci hashing spreads the runs evenly.
    run_start = shiftright("node", 33) * (int(2**mark_bits * (5**0.5 - 1) / 2) | 1)
    marked = lines.withColumn(
        "mark", _low_bits(run_start + _low_bits(col("node"), 33), mark_bits)
    )
    tagged = marked.withColumn(
        "tag",
        shiftleft(least(min_shared, lit(2**_MIN_OVERLAP_BITS - 1)), mark_bits)
        + col("mark"),
    )
    postings = _holders(tagged, n_words + n_lines, mark_bits, percent, workspace)
    overlap_counts = _count_shared_grams(union_all(postings), mark_bits, workspace)
    workspace.release(*postings)
    totals = workspace.store(
        overlap_counts.groupBy("tag").agg(F.sum("pieces").alias("pieces"))
    )
    candidates = lookup_by_integer_key(tagged, totals, "tag").where(
        has_min_shared_grams(percent)
    )
    return (
        workspace.store(candidates.select("node", "n_words", "words", "mark", "tag")),
        overlap_counts,
    )


def shared_pieces(
    lines: DataFrame, overlap_counts: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return ``(node, n_words, leader, pieces, comparable)``: each line's gram count per leader other than itself.

    Takes the output of ``filter_by_shared_grams``. A gram has the same ``leader`` for every line that
    contains it, so there is no fan-out. A leader that is not in ``lines`` gets a negative id. Any
    other leader is ``comparable`` if it passes the length filter.
    """
    line_counts = lookup_by_integer_key(
        overlap_counts, lines.select("tag", "node", "n_words"), "tag"
    )
    with_leaders = lookup_by_integer_key(
        line_counts,
        lines.selectExpr("mark", "node AS leader", "n_words AS length"),
        "mark",
        "left",
    )
    comparable = col("leader").isNotNull() & _passes_length_filter(
        col("n_words"), col("length"), percent
    )
    leader = coalesce("leader", bitwise_not("mark"))
    overlaps = with_leaders.select(
        "node",
        "n_words",
        leader.alias("leader"),
        "pieces",
        comparable.alias("comparable"),
    )
    return workspace.store(overlaps.where("node <> leader"))


def has_min_shared_grams(percent: int) -> Column:
    """Check whether ``pieces`` reaches the minimum overlap between a line of ``n_words`` and any similar line."""
    return col("pieces") >= _min_shared_grams(percent)


def compute_remaining_overlap_bounds(
    overlaps: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return ``(node, pieces)``: an upper bound on a line's overlap with any uncompared line in another component.

    ``overlaps`` is the output of ``shared_pieces`` plus the line's ``component`` and the ``leader_component``.
    A line has already been compared with each comparable leader that satisfies ``has_min_shared_grams``.
    The leader of a gram shared by two lines is either one of them or a third line. A third line
    contributes at most the smaller of their two counts for it.
    """
    overlap = col("pieces")
    max_overlap = col("top")
    is_uncompared = expr(
        "comparable AND component <> leader_component"
    ) & ~has_min_shared_grams(percent)
    members = overlaps.withColumn("untried", when(is_uncompared, overlap).otherwise(0))
    component_stats = members.groupBy("leader", "component").agg(
        F.max(overlap).alias("most"), F.max("untried").alias("led")
    )
    leader_stats = workspace.store(
        component_stats.groupBy("leader").agg(
            F.max("most").alias("top"),
            max_by("component", "most").alias("top_component"),
            (F.sum("most") - F.max("most")).alias("rest"),
            F.max("led").alias("led"),
        )
    )
    other_component_bound = when(
        col("component") == col("top_component"), col("rest")
    ).otherwise(max_overlap)
    member_bounds = lookup(members, leader_stats, "leader").select(
        "node", "untried", least(overlap, other_component_bound).alias("beside")
    )
    bounds = union_all(
        [
            member_bounds,
            leader_stats.where("led > 0").selectExpr("leader AS node", "led"),
        ]
    ).fillna(0)
    return bounds.groupBy("node").agg(
        expr("sum(beside) + greatest(max(untried - beside), 0) + max(led) AS pieces")
    )


def rarest_grams(lines: DataFrame, percent: int, workspace: Workspace) -> DataFrame:
    """Return ``(node, key)`` such that any two ``percent``-similar lines that differ in ``component`` share a key.

    This is a prefix filter: a line's keys are its rarest grams, one more than it can lose to edits. By
    the pigeonhole principle, they include the rarest gram it shares with a similar line. Grams that
    occur in only one component rank as the rarest and are omitted.
    """
    width = _gram_width(2, percent)
    grams = _explode_grams(lines, width).withColumn(
        "key", col("key").bitwiseAND(_HASH_MASK)
    )
    spans_components = F.min("component") < F.max("component")
    counts = grams.groupBy("key").agg(
        when(spans_components, F.count("*")).alias("count")
    )
    cross_component_counts = workspace.store(counts.where("count IS NOT NULL"))
    # Pack the count and key into one integer that sorts by count, then by key.
    rank = shiftleft(least("count", lit((1 << 63 - _HASH_BITS) - 1)), _HASH_BITS) + col(
        "key"
    )
    ranked = lookup_by_integer_key(grams, cross_component_counts, "key").withColumn(
        "rank", rank
    )
    sorted_ranks = ranked.groupBy("node", "n_words").agg(
        sort_array(collect_list("rank")).alias("ranks")
    )
    n_omitted = _gram_count() - size("ranks")
    prefix = F.slice(
        "ranks",
        1,
        greatest(_max_lost_grams(width, percent) + 1 - n_omitted, lit(0)).cast("int"),
    )
    return sorted_ranks.select("node", explode(array_distinct(prefix)).alias("key"))


def build_line_signatures(lines: DataFrame) -> DataFrame:
    """Return ``(node, outline)``: each line's signature, made of its length and a 512-bit bitmap of its words."""
    words = lines.select("node", "n_words", explode("words").alias("word"))
    column_index = f"pmod(shiftright(word, 6), {len(_BITMAP_COLUMNS)})"
    bitmaps = (
        expr(
            f"bit_or(if({column_index} = {index}, shiftleft(1L, word & 63), 0L))"
        ).alias(name)
        for index, name in enumerate(_BITMAP_COLUMNS)
    )
    return (
        words.groupBy("node", "n_words")
        .agg(struct("n_words", *bitmaps).alias("outline"))
        .drop("n_words")
    )


def passes_signature_filter(left: Column, right: Column, percent: int) -> Column:
    """Check whether two line signatures could be within the allowed edit distance.

    A line needs at least one edit for each word it must drop and for each word it must grow by.
    """
    longer = greatest(left["n_words"], right["n_words"])
    max_edits = max_edit_distance(longer, percent)

    def min_edits(source: Column, target: Column) -> Column:
        missing_counts = (
            bit_count(source[name].bitwiseAND(bitwise_not(target[name])))
            for name in _BITMAP_COLUMNS
        )
        return sum(missing_counts, longer - source["n_words"])

    has_similar_length = _passes_length_filter(
        left["n_words"], right["n_words"], percent
    )
    return (
        has_similar_length
        & (min_edits(left, right) <= max_edits)
        & (min_edits(right, left) <= max_edits)
    )


def max_edit_distance(longer: Column, percent: int) -> Column:
    """Return the maximum edit distance between two similar lines, given the word count of the ``longer`` one."""
    return floor(longer.cast("long") * (100 - percent) / 100).cast("int")


def _holders(
    lines: DataFrame, n_grams: int, mark_bits: int, percent: int, workspace: Workspace
) -> list[DataFrame]:
    """Return tables of ``(tag, mark)``: the leader's mark for each gram a line shares with one of similar length.

    Each gram is packed into one integer with its line's ``tag``. These are shuffled as one list per
    bucket, which is much cheaper than one row each. Sorting a list groups equal grams, ordered by
    line length, and the first line is the leader. Frequent grams get mark 0 as their leader.
    """
    width = _gram_width(_MAX_GRAM_WORDS, percent)
    tag_bits = mark_bits + _MIN_OVERLAP_BITS
    n_parts = min(_MAX_PARTS, n_grams // _GRAMS_PER_PART + 1)
    n_buckets = max(
        get_shuffle_partitions(lines), n_grams // (n_parts * _GRAMS_PER_LIST)
    )
    key, entry = col("key"), col("entry")
    # Frequent grams would skew a bucket. They are assumed to be shared, so salt them across buckets as gram 0.
    is_frequent = (
        _is_frequent_key(lines, width) if n_grams > _GRAMS_PER_LIST else lit(False)
    )
    salted_key = when(
        is_frequent, _low_bits(xxhash64("tag", "key"), tag_bits)
    ).otherwise(key)
    packed = key.bitwiseAND(-1 << tag_bits).bitwiseOR(col("tag"))
    is_salted = shiftright(entry, tag_bits) == 0

    def has_compatible_length(first: Column, second: Column) -> Column:
        # The minimum overlap is a proxy for length: a fixed fraction of the word count, rounded up, plus one.
        shorter, longer = (
            _low_bits(shiftright(value, mark_bits), _MIN_OVERLAP_BITS)
            for value in (first, second)
        )
        return (shorter == longer) | (100 * (shorter - 1) > percent * (longer - 2))

    matches_prev = _matches_at_offset(-1, tag_bits) & has_compatible_length(
        _entry_at_offset(-1), entry
    )
    matches_next = _matches_at_offset(1, tag_bits) & has_compatible_length(
        entry, _entry_at_offset(1)
    )
    is_leaderless = is_salted | _matches_at_offset(2**_SEARCH_STEPS - 1, tag_bits)
    leader_mark = when(is_leaderless, 0).otherwise(
        _low_bits(_entry_at_offset(0), mark_bits)
    )

    def build_postings(part: int) -> DataFrame:
        grams = _explode_grams(
            lines.select("tag", "words"), width, part, n_parts
        ).withColumn("key", salted_key)
        sorted_entries = _with_sorted_entries(
            grams.withColumns({"list": pmod(key, n_buckets), "entry": packed})
        )
        shared = _seek_first_match(
            sorted_entries.where(is_salted | matches_prev | matches_next),
            tag_bits,
            _SEARCH_STEPS,
        )
        return workspace.store(
            shared.select(
                _low_bits(entry, tag_bits).alias("tag"), leader_mark.alias("mark")
            )
        )

    with tune_collect_list(lines.sparkSession, n_buckets):
        return [build_postings(part) for part in range(n_parts)]


def _count_shared_grams(
    postings: DataFrame, mark_bits: int, workspace: Workspace
) -> DataFrame:
    """Count ``postings`` per ``(tag, mark)`` as ``pieces``, dropping tags whose total is below their encoded minimum."""
    # Bucket tags by remainder, with enough buckets for the quotient and a mark to fit in one integer.
    min_buckets = 2 ** max(2 * mark_bits + _MIN_OVERLAP_BITS - 63, 0)
    n_buckets = max(
        get_shuffle_partitions(postings),
        postings.count() // _GRAMS_PER_LIST,
        min_buckets,
    )
    bucketed = postings.selectExpr(
        f"tag % {n_buckets} AS list",
        f"shiftleft(tag DIV {n_buckets}, {mark_bits}) | mark AS entry",
    )
    first_matches = _seek_first_match(
        _with_sorted_entries(bucketed), mark_bits, _MIN_OVERLAP_BITS
    )
    tag = shiftright("entry", mark_bits) * n_buckets + col("list")
    candidates = first_matches.where(
        _matches_at_offset(shiftright(tag, mark_bits).cast("int") - 1, mark_bits)
    )
    counts = candidates.groupBy("list", "entry").agg(F.count("*").alias("pieces"))
    with tune_collect_list(postings.sparkSession, n_buckets):
        return workspace.store(
            counts.select(
                tag.alias("tag"),
                _low_bits(col("entry"), mark_bits).alias("mark"),
                "pieces",
            )
        )


def _with_sorted_entries(df: DataFrame) -> DataFrame:
    """Add to each ``entry`` the sorted ``entries`` of its bucket (``list``) and its index in them (``place``)."""
    sorted_buckets = df.groupBy("list").agg(
        sort_array(collect_list("entry")).alias("entries")
    )
    return sorted_buckets.select(
        "list", "entries", posexplode("entries").alias("place", "entry")
    )


def _entry_at_offset(step: Column | int) -> Column:
    return get("entries", col("place") + step)


def _matches_at_offset(step: Column | int, low_bits: int) -> Column:
    """Check whether ``entry`` equals the entry at ``place + step``, ignoring the ``low_bits``."""
    return shiftright("entry", low_bits) == shiftright(_entry_at_offset(step), low_bits)


def _seek_first_match(df: DataFrame, low_bits: int, n_steps: int) -> DataFrame:
    """Move each ``place`` back to the first matching entry by binary search, by fewer than ``2 ** n_steps`` positions."""
    position = col("place")
    for step in (2**power for power in reversed(range(n_steps))):
        df = df.withColumn(
            "place",
            when(_matches_at_offset(-step, low_bits), position - step).otherwise(
                position
            ),
        )
    # The generator blocks predicate pushdown on this column. Otherwise each step would triple the predicate's size.
    return df.withColumn("place", explode(array(position)))


def _low_bits(value: Column, n_bits: int) -> Column:
    return value.bitwiseAND(2**n_bits - 1)


def _passes_length_filter(left: Column, right: Column, percent: int) -> Column:
    return F.abs(left - right) <= max_edit_distance(greatest(left, right), percent)


def _min_shared_grams(percent: int) -> Column:
    return _gram_count() - _max_lost_grams(
        _gram_width(_MAX_GRAM_WORDS, percent), percent
    )


def _gram_width(max_width: int, percent: int) -> int:
    """Return a gram width small enough that the allowed edits cannot change every gram."""
    return max(1, min(max_width, 100 // max(1, 100 - percent)))


def _max_lost_grams(width: int, percent: int) -> Column:
    """Return the maximum number of a line's grams that can be missing from a similar line.

    A longer match allows more edits, but its extra words offset them, so only the line's own length matters.
    """
    return floor(col("n_words").cast("long") * width * (100 - percent) / 100)


def _gram_count() -> Column:
    return col("n_words") + 1


def _is_frequent_key(lines: DataFrame, width: int) -> Column:
    """Return a predicate for hot keys: those estimated from a sample of the lines to fill at least half a bucket."""
    counts = (
        _explode_grams(
            lines.where("sampled IS NOT NULL").selectExpr("sampled AS words"), width
        )
        .groupBy("key")
        .count()
    )
    frequent = counts.where(
        col("count") >= HOT_KEY_SAMPLE_FRACTION * _GRAMS_PER_LIST / 2
    )
    hot_keys = [
        row.key for row in frequent.orderBy(desc("count"), "key").take(MAX_HOT_KEYS)
    ]
    return col("key").isin(hot_keys) if hot_keys else lit(False)


def _explode_grams(
    lines: DataFrame, width: int, part: int = 0, n_parts: int = 1
) -> DataFrame:
    """Explode ``lines`` into one row per gram, replacing ``words`` with the gram's hash as ``key``.

    Padding is split between both ends, since a gram that is mostly padding is not selective.
    """
    left_pad, right_pad = (
        array_repeat(lit(0), count) for count in (width // 2, width - width // 2)
    )
    padded = lines.withColumn("words", concat(left_pad, "words", right_pad))
    starts = padded.withColumn(
        "start", explode(sequence(lit(0), size("words") - width))
    )
    gram = [col("words")[col("start") + offset] for offset in range(width)]
    part_starts = starts.where(pmod(gram[width // 2], n_parts) == part)
    return part_starts.withColumn("key", xxhash64(*gram)).drop("words", "start")
