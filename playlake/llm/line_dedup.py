"""Removing lines that repeat or nearly repeat across a corpus, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    decode,
    exists,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from playlake.llm.edit_filters import (
    max_edit_distance,
    has_min_shared_grams,
    passes_signature_filter,
    build_line_signatures,
    rarest_grams,
    shared_pieces,
    filter_by_shared_grams,
    compute_remaining_overlap_bounds,
    with_sampled_words,
)
from playlake.llm.simhash import block_keys, compute_fingerprints
from playlake.llm.spans import remove_spans
from playlake.llm.tables import annotate, row_key
from playlake.operators.broadcasts import (
    broadcast_if_small,
    try_broadcast,
    lookup_by_integer_key,
)
from playlake.operators.components import connected_components
from playlake.operators.joins import lookup
from playlake.sources.scratch import Workspace, materialize

SIMILARITY_PERCENT = 80

_WORD_PATTERN = r"[\p{javaLetterOrDigit}\p{M}]+"
# Together they tell normalised lines apart.
_LINE_KEY_COLUMNS = ["words_hash", "second_hash"]
# For the edit distance each word is spelled as one of these code points, which take four hex digits.
_FIRST_SYMBOL, _SYMBOLS = 0x1000, 0xC000
# Shorter lines are compared whole in less time than it takes to find their common ends.
_LONG_LINE_THRESHOLD = 200
# The lines of a key are compared with each other at once unless they are more.
_HOT_KEY_THRESHOLD = 64


def dedup_lines(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``documents`` with all but the first line of each group cut from ``text``, and their ``removed_lines`` from 1.

    A line ends at a line feed and is normalised to its lower-cased words of letters and digits. Equal
    lines are linked. So are all lines that have an edit similarity of ``percent`` or more, counted in
    words of the longer one. A group is what links connect, and its first line is that of the smallest
    ``doc_id``, then the earliest.

    A line without words always stays. A null text stays null, and one that loses every line becomes
    empty. Identical rows count as one and get the same result, and rows without an id come last.
    """
    with Workspace(documents.sparkSession, dictionaries=False) as work:
        occurrences = _explode_lines(documents, percent, work)
        distinct = occurrences.groupBy(*_LINE_KEY_COLUMNS, "n_words").agg(
            F.min("node").alias("node"), count("*").alias("copies")
        )
        lines, totals = work.store_measured(
            distinct, lines=count("*"), words=zeroifnull(F.sum("n_words"))
        )
        editable = _select_fuzzy_candidates(occurrences, lines, percent, work)
        suspects, tallies = filter_by_shared_grams(
            editable, totals["lines"], totals["words"], percent, work
        )
        components = _cluster_similar_lines(suspects, tallies, percent, work)
        groups = broadcast_if_small(_assign_duplicate_groups(lines, components, work))
        members = work.store(
            lookup(occurrences, groups, _LINE_KEY_COLUMNS).select("component", "place")
        )
        keepers = members.groupBy("component").agg(F.min("place").alias("keeper"))
        removed = (
            lookup(members, keepers, "component")
            .where(col("place") != col("keeper"))
            .select("place.*")
        )
        per_row = removed.groupBy(struct("doc_id", "version").alias("row"))
        findings = materialize(
            per_row.agg(sort_array(collect_set("line_no")).alias("numbers"))
        )

    def shortened(found: Column) -> dict[str, Column]:
        numbers = found["numbers"]
        rest = array_join(remove_spans(_split_lines(), numbers, numbers), "\n")
        return {
            "text": when(numbers.isNull(), col("text")).otherwise(rest),
            "removed_lines": coalesce(numbers, array()),
        }

    return annotate(documents, findings, row_key(), shortened)


def is_emptied() -> Column:
    """Whether ``dedup_lines`` has removed every line with words from a row."""
    return (size("removed_lines") > 0) & ~col("text").rlike(_WORD_PATTERN)


def without_repeated_lines(
    documents: DataFrame, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """``dedup_lines`` as a filter: emptied rows go, and any ``n_chars`` of a shortened one is brought up to date."""
    left = dedup_lines(documents, percent).where(~is_emptied())
    if "n_chars" not in left.columns:
        return left
    return left.withColumn(
        "n_chars",
        when(size("removed_lines") > 0, length("text")).otherwise(col("n_chars")),
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _tokenize(line: Column) -> Column:
    return regexp_extract_all(lower(line), lit(_WORD_PATTERN), 0)


def _explode_lines(documents: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Each line with words: its ``place``, a unique number ``node``, the ``_LINE`` hashes and its hashed ``words``."""
    # A step of its own, or the whole text would be hashed again for each of its lines.
    keyed = documents.select(row_key().alias("row"), "text")
    numbered = keyed.select("row", posexplode(_split_lines()).alias("index", "line"))
    words = _tokenize(col("line"))
    worded = numbered.withColumns(
        {
            "node": monotonically_increasing_id(),
            "words": transform(words, lambda word: F.hash(word)),
        }
    )
    # Two words can share a hash. That only matters in a line which is allowed no edit, so only there the letters count.
    is_rigid = max_edit_distance(size("words"), percent) == 0
    hashed = worded.select(
        "row.*",
        (col("index") + 1).alias("line_no"),
        "node",
        "words",
        size("words").alias("n_words"),
        when(is_rigid, xxhash64(words))
        .otherwise(xxhash64("words"))
        .alias("words_hash"),
        F.hash("words").alias("second_hash"),
    )
    stored = work.store(with_sampled_words(hashed))
    return stored.where("n_words > 0").withColumn(
        "place", struct("doc_id", "version", "line_no")
    )


def _select_fuzzy_candidates(
    occurrences: DataFrame, lines: DataFrame, percent: int, work: Workspace
) -> DataFrame:
    """``(node, n_words, words, sampled)`` for the distinct ``lines`` that are long enough to resemble another."""
    copied = work.store(
        lines.where("copies > 1").select(
            *_LINE_KEY_COLUMNS, col("node").alias("original")
        )
    )
    small = try_broadcast(copied)
    marked = lookup(
        occurrences, copied if small is None else small, _LINE_KEY_COLUMNS, "left"
    )
    distinct = marked.where("node = coalesce(original, node)").select(
        "node", "n_words", "words", "sampled"
    )
    # Any shorter line is allowed no edit, not even beside a line with one more word.
    editable = distinct.where(
        (col("n_words").cast("long") + 1) * (100 - percent) >= 100
    )
    # The lines are read several times, which mustn't repeat a shuffle.
    return work.store(editable) if small is None else editable


def _cluster_similar_lines(
    lines: DataFrame, tallies: DataFrame, percent: int, work: Workspace
) -> DataFrame:
    """``(node, component)`` for the ``lines`` and ``tallies`` of ``sharing_grams``.

    Lines meet the first ones with their SimHash keys and the leaders of their pieces, which links
    nearly all copies. Only lines that may share enough pieces with one that they haven't met can lack
    a link then, and those are searched in full.
    """
    shares = shared_pieces(lines, tallies, percent, work)
    by_piece = shares.where(col("comparable") & has_min_shared_grams(percent)).select(
        "node", "leader"
    )

    prints = work.store(
        compute_fingerprints(lines.select("node", "words")).select(
            "node", "simhash", "usable_keys"
        )
    )
    by_block = _pair_with_leaders(
        prints.select("node", explode(block_keys()).alias("key")).where(
            "key IS NOT NULL"
        ),
        1,
        work,
    )
    components = connected_components(
        _verify_pairs(by_block.unionByName(by_piece), lines, percent)
    )

    untried = work.store(
        compute_remaining_overlap_bounds(
            _with_both_components(shares, components), percent, work
        )
    )
    doubtful = (
        lookup_by_integer_key(lines, untried, "node")
        .where(has_min_shared_grams(percent))
        .drop("pieces", "tag", "mark")
    )
    unsettled = work.store(_with_component(doubtful, components))
    if unsettled.isEmpty():
        return components
    return _link_remaining_candidates(components, unsettled, percent, work)


def _link_remaining_candidates(
    components: DataFrame, lines: DataFrame, percent: int, work: Workspace
) -> DataFrame:
    """``components`` after linking all similar ``lines``, which share one of their ``rarest_grams``.

    In a crowd each line meets the first with its key. Then the strays outside a key's main component
    meet all its other lines.
    """
    outlined = work.store(build_line_signatures(lines))
    is_close = passes_signature_filter(col("outline"), col("that"), percent)
    keyed = work.store(rarest_grams(lines, percent, work))

    apart = _with_both_components(
        _pair_with_leaders(keyed, _HOT_KEY_THRESHOLD, work), components
    ).where("component <> leader_component")
    followers = lookup_by_integer_key(apart.distinct(), outlined, "node")
    pairs = lookup_by_integer_key(followers, outlined.toDF("leader", "that"), "leader")
    components = _merge_components(
        components,
        work.store(_verify_pairs(pairs.where(is_close), lines, percent)),
        work,
    )

    placed = _with_component(keyed, components)
    sizes = placed.groupBy("key", "component").count().groupBy("key")
    mains = sizes.agg(when(count("*") > 1, max_by("component", "count")).alias("main"))
    contested = lookup_by_integer_key(
        placed, work.store(mains.where("main IS NOT NULL")), "key"
    )
    unmet = lookup_by_integer_key(contested, outlined, "node").withColumn(
        "is_main", expr("component = main")
    )
    others = unmet.selectExpr(
        "key",
        "node AS leader",
        "outline AS that",
        "component AS other",
        "is_main AS in_main",
    )
    is_new = expr("component <> other AND (in_main OR leader < node)")
    pairs = lookup(unmet.where("NOT is_main"), others, "key").where(is_new & is_close)
    return _merge_components(
        components, work.store(_verify_pairs(pairs, lines, percent)), work
    )


def _with_component(
    rows: DataFrame, components: DataFrame, of: str = "node", name: str = "component"
) -> DataFrame:
    """Add the component of the node in the column ``of``, which is the node itself if it has no link."""
    return lookup_by_integer_key(
        rows, components.toDF(of, name), of, "left"
    ).withColumn(name, coalesce(name, of))


def _with_both_components(pairs: DataFrame, components: DataFrame) -> DataFrame:
    return _with_component(
        _with_component(pairs, components), components, "leader", "leader_component"
    )


def _merge_components(
    components: DataFrame, links: DataFrame, work: Workspace
) -> DataFrame:
    """``components`` after joining those that the stored ``links`` connect. The others need no new search."""
    if links.isEmpty():
        return components
    ends = _with_both_components(links.toDF("node", "leader"), components)
    merged = connected_components(
        ends.selectExpr("component AS source", "leader_component AS target")
    )
    return work.store(
        _with_component(components.toDF("node", "old"), merged, "old")
        .drop("old")
        .unionByName(merged)
    )


def _pair_with_leaders(keyed: DataFrame, over: int, work: Workspace) -> DataFrame:
    """``(node, leader)`` for all but the first line, their leader, of each ``key`` with ``over`` that many lines."""
    ends = keyed.groupBy("key").agg(
        F.min("node").alias("leader"),
        F.max("node").alias("last"),
        count("*").alias("n"),
    )
    buckets = work.store(ends.where(col("n") > over))
    # Most keys have only a first and a last line, so few need to be looked up.
    middle = lookup_by_integer_key(
        keyed, buckets.where("n > 2").drop("n"), "key"
    ).where("node NOT IN (leader, last)")
    return middle.select("node", "leader").union(buckets.select("last", "leader"))


def _assign_duplicate_groups(
    lines: DataFrame, components: DataFrame, work: Workspace
) -> DataFrame:
    """For each of the ``lines`` with a copy or a link, its group as ``component``."""
    roots = components.select(col("component").alias("node"), "component").distinct()
    grouped = lookup(
        lines,
        broadcast_if_small(work.store(components.unionByName(roots))),
        "node",
        "left",
    )
    repeated = grouped.where("copies > 1 OR component IS NOT NULL")
    return work.store(
        repeated.select(
            *_LINE_KEY_COLUMNS, coalesce("component", "node").alias("component")
        )
    )


def _encode_as_symbols(words: Column) -> Column:
    """A string with one symbol for each hashed word."""
    digits = transform(words, lambda word: F.hex(pmod(word, _SYMBOLS) + _FIRST_SYMBOL))
    return decode(unhex(array_join(digits, "")), "UTF-16BE")


def _verify_pairs(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """``(source, target)`` for the ``pairs`` of a ``node`` and a ``leader`` which are similar enough."""
    candidates = pairs.select(
        F.least("node", "leader").alias("source"),
        greatest("node", "leader").alias("target"),
    )
    words = lines.select("node", "words")
    worded = lookup(candidates.distinct(), words.toDF("target", "right"), "target")
    worded = lookup(worded, words.toDF("source", "left"), "source")
    edits = max_edit_distance(greatest(size("left"), size("right")), percent)
    return worded.where(_within_edits(col("left"), col("right"), edits)).select(
        "source", "target"
    )


def _within_edits(left: Column, right: Column, edits: Column) -> Column:
    """Most pairs are settled by the words that one line lacks, or by those that stand in the same place in both."""
    longer = greatest(size(left), size(right))
    least = size(array_except(left, right)) + longer - size(left)
    most = longer - size(F.filter(left, lambda word, place: word == get(right, place)))
    # As the argument of a lambda, each line is spelled once.
    by_distance = exists(
        array(
            struct(
                _encode_as_symbols(left).alias("left"),
                _encode_as_symbols(right).alias("right"),
            )
        ),
        lambda pair: _within_edit_distance(pair["left"], pair["right"], edits),
    )
    return when(least > edits, False).when(most <= edits, True).otherwise(by_distance)


def _within_edit_distance(left: Column, right: Column, edits: Column) -> Column:
    """The distance is quadratic, so between long strings it is taken only of what they don't share at either end."""

    def is_near(first: Column, second: Column) -> Column:
        return call_function("levenshtein", first, second, edits) >= 0

    def common_start(first: Column, second: Column) -> Column:
        alike = zip_with(
            split(first, ""),
            split(second, ""),
            lambda one, other: one.eqNullSafe(other),
        )
        return greatest(array_position(alike, False) - 1, lit(0)).cast("int")

    shorter = F.least(length(left), length(right))
    head = common_start(left, right)
    tail = F.least(common_start(reverse(left), reverse(right)), shorter - head)

    def middle(symbols: Column, ends: Column) -> Column:
        return substring(
            symbols, ends["head"] + 1, length(symbols) - ends["head"] - ends["tail"]
        )

    trimmed = exists(
        array(struct(head.alias("head"), tail.alias("tail"))),
        lambda ends: is_near(middle(left, ends), middle(right, ends)),
    )
    # Each use of a symbol that the other string lacks takes an edit, which settles lines that repeat a few words.
    lacking = length(call_function("translate", left, right, lit("")))
    return (
        when(shorter < _LONG_LINE_THRESHOLD, is_near(left, right))
        .when(lacking > edits, False)
        .otherwise(trimmed)
    )
