from __future__ import annotations

from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from playlake.llm import jaccard_join, parcels, queries
from playlake.llm.jaccard_join import JaccardJoin, choose_size_boundary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    connected_components,
    make_texts_df,
    without_broadcasts,
    split_words,
)


def brute_force_jaccard_join(texts, width=5, threshold_percent=80):
    def build_shingles(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingles = {
        doc_id: build_shingles(split_words(text)) for doc_id, text in texts.items()
    }
    edges = {}
    for left, right in combinations(sorted(shingles), 2):
        if intersection := len(shingles[left] & shingles[right]):
            union = len(shingles[left]) + len(shingles[right]) - intersection
            if 100 * intersection >= threshold_percent * union:
                edges[left, right] = (intersection, union)
    components = connected_components(shingles, edges)
    return {
        doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    }, edges


def collect_components(groups_df):
    rows = groups_df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


@pytest.fixture(scope="module")
def texts():
    story = generate_text(400, "story").split()
    notice = generate_text(30, "notice")
    prefixes = [
        " ".join(generate_text(60, "growing").split()[:length])
        for length in (*range(1, 16), 19, 24, 29, 44, 54, 60)
    ]
    sliding_windows = [
        " ".join(story[start : start + 104])
        for start in (0, 11, 22, 33, 45, 56, 67, 200)
    ]
    near_duplicates = [
        replace_random_words(generate_text(120, "hot"), n % 5, n) for n in range(60)
    ]
    boilerplate = [f"{notice} {generate_text(n, n)}" for n in range(12)]
    all_texts = [
        *EDGE_CASE_TEXTS,
        *prefixes,
        *sliding_windows,
        *near_duplicates,
        *boilerplate,
        "la " * 9,
        "LA\t" * 30,
        prefixes[-1].upper(),
    ]
    return {(n * 37) % 211 - 20: text for n, text in enumerate(all_texts)}


@pytest.mark.parametrize(
    ("boundary", "width", "percent"),
    [(None, 5, 80), (22, 5, 80), (10**6, 5, 80), (12, 2, 30)],
)
def test_pairs_match_brute_force_for_any_size_boundary(
    spark, texts, boundary, width, percent
):
    join = JaccardJoin(width, percent, boundary, block_shingles=300)
    members_df, edges_df = join.pairs(make_texts_df(spark, texts.items()))
    classes = {row.doc_id: row.class_id for row in members_df.collect()}
    expected = brute_force_jaccard_join(texts, width, percent)[1]
    assert classes == connected_components(
        texts,
        (
            pair
            for pair, (intersection, union) in expected.items()
            if intersection == union
        ),
    )
    expected_class_edges = [
        (*pair, *sizes)
        for pair, sizes in expected.items()
        if set(pair) <= set(classes.values())
    ]
    assert sorted(map(tuple, edges_df.collect())) == expected_class_edges


def test_groups_match_brute_force_with_small_blocks_and_buckets(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(parcels, "RECORDS_PER_BUCKET", 20)
    with without_broadcasts(spark):
        groups_df = JaccardJoin(block_shingles=200).groups(
            make_texts_df(spark, texts.items())
        )
    assert collect_components(groups_df) == brute_force_jaccard_join(texts)[0]


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    assert (
        collect_components(queries.near_duplicates(spark, sample_dir))
        == brute_force_jaccard_join(texts)[0]
    )


def test_large_near_duplicate_group_avoids_pairwise_block_comparisons(
    spark, monkeypatch
):
    tile_counts = []
    original_per_bucket = jaccard_join.per_bucket

    def per_bucket_spy(tiles, *args):
        tile_counts.append(tiles.count())
        return original_per_bucket(tiles, *args)

    monkeypatch.setattr(jaccard_join, "per_bucket", per_bucket_spy)
    near_duplicates = make_texts_df(
        spark, [(n, f"{generate_text(60, 'same')} v{n}") for n in range(2_000)]
    )
    assert set(
        collect_components(
            JaccardJoin(block_shingles=2_400).groups(near_duplicates)
        ).values()
    ) == {(57, 0)}
    assert sum(tile_counts) < 4 * 2_000


def test_size_boundary_is_chosen_by_cost():
    assert choose_size_boundary([(10, 5, 1), (100, 500, 10)], 80) == 0
    assert 12 < choose_size_boundary([(10, 5, 900), (100, 500, 10)], 80) <= 100
    assert choose_size_boundary([], 80) == 0


def test_handles_edge_case_rows_and_preserves_columns(spark):
    long_text = generate_text(150_000, "long")
    rows = [
        (2, long_text),
        (1, replace_random_words(long_text, 100, 1)),
        (2, long_text),
        (2, "short"),
        (None, long_text),
        (3, None),
        (4, None),
    ]
    documents = make_texts_df(spark, rows).withColumns(
        dict.fromkeys(["node", "shingles", "kept"], lit("mine"))
    )
    actual = (
        JaccardJoin()
        .deduplicate(documents)
        .select("doc_id", "component_id", "kept", "node")
        .collect()
    )
    expected = [
        (1, 1, True),
        *[(2, 1, False)] * 3,
        (3, 3, True),
        (4, 4, True),
        (None, None, True),
    ]
    assert sorted(map(tuple, actual), key=str) == [(*row, "mine") for row in expected]
