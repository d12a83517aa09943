from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    lit,
    pmod,
    udf,
    when,
    xxhash64,
)

from playlake.llm import edit_filters, line_dedup
from playlake.llm.line_dedup import dedup_lines, is_emptied
from playlake.llm.simhash import (
    BLOCK_BITS,
    NUM_BLOCKS,
    block_keys,
    block_mask,
    compute_fingerprints,
)
from playlake.session import create_local_df
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    connected_components,
    make_texts_df,
    without_broadcasts,
)


def collect_fingerprints(spark, lines):
    lines_df = create_local_df(
        spark, list(enumerate(lines)), "n long, words array<string>"
    )
    return {
        row.n: row
        for row in compute_fingerprints(lines_df)
        .withColumn("keys", array_compact(block_keys()))
        .collect()
    }


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(words, num_edits, rng, vocab_size):
    """Return a copy of ``words`` after ``num_edits`` random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + num_deleted] = [
            f"w{rng.randrange(vocab_size)}"
        ] * num_inserted
    return words


def brute_force_dedup(lines, threshold_percent=80):
    def is_similar(left, right):
        max_edits = max(len(left), len(right)) * (100 - threshold_percent) // 100
        return (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if is_similar(lines[a], lines[b])
    ]
    return set(connected_components(range(len(lines)), edges).values())


def kept(spark, lines, threshold_percent=80):
    result = dedup_lines(
        make_texts_df(spark, reversed(list(enumerate(map(" ".join, lines))))),
        threshold_percent,
    )
    return {row.doc_id for row in result.collect() if not row.removed_lines}


def test_simhash_bit_is_majority_vote_of_distinct_words_in_block(spark):
    words = generate_text(300, 1, vocabulary=200).split()
    hashes_df = create_local_df(
        spark, [(word,) for word in set(words)], "word string"
    ).select(xxhash64("word").alias("h"))
    hash_blocks = hashes_df.select("h", pmod(F.hash("h"), NUM_BLOCKS)).collect()
    expected = 0
    for bit in range(NUM_BLOCKS * BLOCK_BITS):
        vote_sum = sum(
            1 if word_hash >> bit & 1 else -1
            for word_hash, block in hash_blocks
            if block_mask(block) >> bit & 1
        )
        expected |= (vote_sum + bit % 2 > 0) << bit
    assert collect_fingerprints(spark, [words])[0].simhash == expected


def test_lines_one_edit_apart_share_block_key_and_unrelated_lines_do_not(spark):
    lines = [generate_text(16 + n % 50, n) for n in range(200)]
    rows = collect_fingerprints(
        spark,
        [
            line.split()
            for line in lines + [replace_random_words(line, 1, line) for line in lines]
        ],
    )
    keys = {n: set(row["keys"]) for n, row in rows.items()}
    assert all(keys[n] & keys[n + 200] for n in range(200))
    assert not any(
        keys[left] & keys[right] for left, right in combinations(range(200), 2)
    )


def test_groups_match_brute_force(spark):
    rng, lines = random.Random(1), []
    for cluster in range(6):
        lines.append(generate_text(8 + 3 * cluster, cluster))
        for step in range(30):
            words = rng.choice(lines[-1 - step :]).split()
            # Reordered words have the same fingerprint, so only the edit distance can tell them apart.
            rotation = rng.randrange(len(words)) if rng.random() < 0.3 else 0
            lines.append(
                replace_random_words(
                    " ".join(words[rotation:] + words[:rotation]),
                    rng.randrange(3),
                    (cluster, step),
                )
            )
    rng.shuffle(lines)
    words = [re.findall(r"\w+", line) for line in lines]
    retained_ids = brute_force_dedup(words)
    documents = {
        doc_id: range(start, start + 3)
        for doc_id, start in enumerate(range(0, len(lines), 3))
    }

    with without_broadcasts(spark):
        texts = [
            (doc_id, "\n".join(lines[n] for n in line_ids))
            for doc_id, line_ids in documents.items()
        ]
        result = {
            row.doc_id: row.text
            for row in dedup_lines(make_texts_df(spark, texts)).collect()
        }
    assert result == {
        doc_id: "\n".join(lines[n] for n in line_ids if n in retained_ids)
        for doc_id, line_ids in documents.items()
    }
    assert (
        6 < len(retained_ids) < len(set(lines)) - 50
    ), "the case must hold both many links and many near misses"


@pytest.mark.parametrize("percent", [80, 60, 40])
def test_deduplicates_lines_within_edit_distance_threshold(spark, percent):
    rng, lines = random.Random(percent), []
    for length in range(10, 50):
        vocab_size = 6 if length % 4 == 0 else 50_000
        words, max_edits = (
            generate_text(length, length, vocab_size).split(),
            length * (100 - percent) // 100,
        )
        lines += [
            words,
            *(
                apply_random_edits(words, num_edits, rng, vocab_size)
                for num_edits in (max_edits, max_edits + 2)
            ),
        ]
    # Evenly spaced edits leave the fewest n-grams intact.
    words = generate_text(40, "even").split()
    lines += [words, [word for n, word in enumerate(words) if n % 5 != 2]]
    lines.append([word if n % 5 != 3 else f"x{n}" for n, word in enumerate(words)])
    rng.shuffle(lines)
    expected = brute_force_dedup(lines, percent)
    assert kept(spark, lines, percent) == expected
    assert 30 < len(expected) < len(lines) - 40


def test_deduplicates_short_lines_one_edit_apart(spark):
    lines = []
    for length in range(5, 16):
        for pos in range(length):
            for replacement in ([], ["other"]):
                words = generate_text(length, (length, pos, replacement)).split()
                lines += [words, words[:pos] + replacement + words[pos + 1 :]]
        lines += [
            [f"same{length}"] * length,
            [f"same{length}"] * (length - 1) + ["other"],
        ]
    num_pairs = len(lines) // 2
    # One edit in four words falls below the similarity threshold.
    lines += [list("abcd"), list("abce")]
    expected = brute_force_dedup(lines)
    assert kept(spark, lines) == expected
    assert len(expected) == num_pairs + 2


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_within_edits = line_dedup._within_edits
    count_comparison = udf(
        lambda: comparison_count.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        line_dedup,
        "_within_edits",
        lambda *args: when(count_comparison(), original_within_edits(*args)),
    )
    passage = generate_text(65, "passage").split()
    lines = [passage + generate_text(35, n).split() for n in range(200)]
    # Twenty edits is exactly the limit and leaves little overlap beyond the shared passage.
    lines.append(
        passage
        + [
            f"x{n}" if n % 7 % 2 == 0 else word
            for n, word in enumerate(lines[100][65:])
        ]
    )
    assert kept(spark, lines) == set(range(200))
    assert 0 < comparison_count.value < 10 * len(lines)


def test_segments_only_lines_with_enough_shared_ngrams(spark, monkeypatch):
    segmented_counts = []

    def shared_pieces_spy(lines_df, *args):
        segmented_counts.append(lines_df.count())
        return edit_filters.shared_pieces(lines_df, *args)

    monkeypatch.setattr(line_dedup, "shared_pieces", shared_pieces_spy)
    # Simulate a large corpus: n-grams are split into several parts, and the prefix n-grams are too frequent for one list.
    monkeypatch.setattr(edit_filters, "_GRAMS_PER_PART", 100, raising=False)
    monkeypatch.setattr(edit_filters, "_GRAMS_PER_LIST", 1_000, raising=False)
    lines = [["it", "was", "the", *generate_text(27, n).split()] for n in range(2_000)]
    # Six edits is exactly the limit. Evenly spaced, they leave the minimum n-gram overlap, including the prefix n-grams.
    lines += [
        [f"x{n}" if pos % 5 == 4 else word for pos, word in enumerate(lines[n])]
        for n in range(5)
    ]
    assert kept(spark, lines) == set(range(2_000))
    assert 10 <= sum(segmented_counts) < 50


def test_skips_search_for_lines_already_compared_with_their_only_candidate(
    spark, monkeypatch
):
    searched_counts = []

    def rarest_grams_spy(lines_df, *args):
        searched_counts.append(lines_df.count())
        return edit_filters.rarest_grams(lines_df, *args)

    monkeypatch.setattr(line_dedup, "rarest_grams", rarest_grams_spy)
    lines = [
        generate_text(30, n // 2).split() + generate_text(30, ("end", n)).split()
        for n in range(200)
    ]
    # The first pass misses these two similar lines: a third, dissimilar line represents every segment they share.
    words = generate_text(40, "similar").split()
    lines += [words, [f"x{n}" if n % 5 == 4 else word for n, word in enumerate(words)]]
    lines.append(
        [f"y{n}" if 4 <= n % 20 < 15 else word for n, word in enumerate(words)]
    )
    assert kept(spark, lines) == set(range(203)) - {201}
    assert searched_counts == [2]


def test_passage_shared_with_much_longer_line_is_pruned_early(spark, monkeypatch):
    segmented_counts = []

    def shared_pieces_spy(lines_df, *args):
        segmented_counts.append(lines_df.count())
        return edit_filters.shared_pieces(lines_df, *args)

    monkeypatch.setattr(line_dedup, "shared_pieces", shared_pieces_spy)
    # Simulate a large corpus: the segments of the last six lines are too frequent to have a representative line.
    monkeypatch.setattr(edit_filters, "_SEARCH_STEPS", 2, raising=False)
    lines = [
        generate_text(60, n).split()[:length] for n in range(100) for length in (20, 60)
    ]
    # Each pair has the maximum allowed length difference.
    lines += [
        generate_text(n, ("pair", n)).split()[:length]
        for n in (5, 26, 30, 1_500)
        for length in (n, n - n // 5)
    ]
    lines += [
        [
            word if pos % 5 != 4 else f"x{n}"
            for pos, word in enumerate(generate_text(40, "six").split())
        ]
        for n in range(6)
    ]
    assert kept(spark, lines) == {*range(200), 200, 202, 204, 206, 208}
    assert 14 <= sum(segmented_counts) < 20


def test_keeps_both_short_lines_on_word_hash_collision(spark):
    words_df = spark.range(300_000).select(
        concat(lit("word"), col("id") * 7_919).alias("word")
    )
    min_max_df = words_df.groupBy(F.hash("word")).agg(
        F.min("word").alias("one"), F.max("word").alias("other")
    )
    collision = min_max_df.where("one <> other").first()
    assert kept(
        spark, [["see", "the", collision.one], ["see", "the", collision.other]]
    ) == {0, 1}


def test_within_edits_matches_exact_edit_distance(spark):
    rng, pairs = random.Random(1), []
    for length in (1, 5, 30, 220):
        for vocab_size in (3, 1_000):
            words = generate_text(length, length, vocab_size).split()
            pairs += [
                (words, apply_random_edits(words, length // divisor, rng, vocab_size))
                for divisor in (3, 5, 10)
            ]
            pairs += [(words, ["w1000", *words[1:]]), (words, words[1:] + words[:1])]
    pairs.append((["w1"] * 180 + ["w2"] * 40, ["w3"] * 30 + ["w1"] * 180))
    rows = []
    for pair in pairs:
        distance, (left, right) = edit_distance(*pair), (
            [int(word[1:]) for word in line] for line in pair
        )
        for max_edits in {max(distance - 1, 0), distance}:
            rows += [
                (left, right, max_edits, distance <= max_edits),
                (right, left, max_edits, distance <= max_edits),
            ]
    cases_df = create_local_df(
        spark, rows, "one array<int>, other array<int>, edits int, expected boolean"
    )
    actual = cases_df.select(
        line_dedup._within_edits(col("one"), col("other"), col("edits"))
    ).collect()
    assert [is_match for (is_match,) in actual] == [row[-1] for row in rows]


def test_handles_edge_case_rows(spark):
    notice = "Subscribe to our letter for weekly news and offers from the whole team"
    long_text = generate_text(100_000, "long")
    cases = [
        (
            1,
            f"Menü\n\n---\n{notice}\nMENÜ!\r\n",
            f"Menü\n\n---\n{notice}\n",
            [5],
            False,
        ),
        (
            2,
            f"\n---\n{notice.replace('weekly', 'wekly')}\nown",
            "\n---\nown",
            [3],
            False,
        ),
        (3, "menü\nown", "", [1, 2], True),
        (4, None, None, [], False),
        (5, "", "", [], False),
        (6, "twice\nmenü", "twice", [2], False),
        (6, "twice\nmenü", "twice", [2], False),
        (7, long_text, long_text, [], False),
        (8, f"{replace_random_words(long_text, 1, 8)}\nend", "end", [1], False),
        (None, "end\nlast", "last", [1], False),
    ]
    documents = make_texts_df(spark, [case[:2] for case in reversed(cases)])
    documents = documents.withColumns(
        dict.fromkeys(["line", "row", "removed_lines"], lit("mine"))
    )
    result = dedup_lines(documents).select(
        "doc_id", "text", "removed_lines", is_emptied(), "line", "row"
    )
    rows = sorted(map(tuple, result.collect()), key=lambda row: row[0] or 99)
    assert rows == [
        (doc_id, *expected, "mine", "mine") for doc_id, _, *expected in cases
    ]
