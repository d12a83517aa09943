from __future__ import annotations

from contextlib import nullcontext

import pytest
from pyspark.sql.functions import col, lit

from playlake.llm import decontamination
from playlake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from playlake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    without_broadcasts,
    split_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def brute_force_contamination(text, items):
    words = split_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item, WORD_PATTERN)
        width = min(len(item), 10)
        windows = {
            tuple(item[start : start + width])
            for start in range(len(item) - width + 1)
            if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids - {"None"})


@pytest.mark.parametrize("route", ["broadcast", "colliding hashes", "shuffled"])
def test_contamination_matches_brute_force(spark, monkeypatch, route):
    if route == "colliding hashes":
        monkeypatch.setattr(
            decontamination, "_window_hash", lambda: col("width").cast("long")
        )
    item = generate_text(25, "item").split()
    items = [(9, " ".join(item)), (10, " ".join(item[5:17])), (10, "É b"), (3, "one")]
    items += [(4, "?!"), (5, None), (None, "kk")]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item[:9]),
        "_".join(item[:10]).upper(),
        f"x {', '.join(item[3:20])} y {' '.join(item[12:])} É-B",
        "é b KK",
        f"{generate_text(50_000, 'long')} {' '.join(item[-10:])}",
    ]
    rows = [*enumerate(texts), (9, texts[9]), (9, texts[10]), (None, "one one")]
    documents = make_texts_df(spark, rows).withColumns(
        dict.fromkeys(["words", "row", "n_hit"], lit("mine"))
    )
    with without_broadcasts(spark) if route == "shuffled" else nullcontext():
        actual = find_contamination(documents, benchmark(spark, items * 2)).collect()
    assert len(actual) == len(rows) and {(row.words, row.row) for row in actual} == {
        ("mine", "mine")
    }
    assert [(row.n_words, row.n_hit, row.item_ids) for row in actual] == [
        brute_force_contamination(row.text, items) for row in actual
    ]


def test_removes_contaminated_spans_or_drops_documents(spark):
    rows = [
        (1, "> Red, green; BLUE! Keep this: red green blue red green blue. End"),
        (2, "red green"),
        (3, None),
    ]
    flagged_df = find_contamination(
        make_texts_df(spark, rows), benchmark(spark, [(1, "red green blue")])
    )
    assert [
        tuple(span) for span in flagged_df.where("doc_id = 1").first().hit_spans
    ] == [(1, 3), (6, 11)]
    assert dict(
        remove_contaminated_spans(flagged_df).select("doc_id", "text").collect()
    ) == {**dict(rows), 1: "> Keep this: End"}
    assert {row.doc_id for row in drop_contaminated(flagged_df).collect()} == {2, 3}
    assert drop_contaminated(flagged_df, most_hit_share=0.75).count() == 3


def test_empty_benchmark_finds_no_contamination(spark):
    row = find_contamination(
        make_texts_df(spark, [(1, "a b")]), benchmark(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.hit_spans, row.item_ids) == (2, 0, [], [])
