from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from playlake.llm.exact_dedup import DigestIndex
from playlake.llm.queries import exact_duplicates
from playlake.sources.files import FileSystem
from tests.llm.corpus import make_texts_df


def collect_dedup_results(df):
    return sorted(
        (row.doc_id, row.keep_id, row.group_size, row.kept) for row in df.collect()
    )


def test_deduplicates_later_batches_against_reopened_index(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    first_batch = make_texts_df(
        spark, [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (None, "b")]
    )
    second_batch = make_texts_df(
        spark, [(9, "a"), (3, "A"), (7, "b"), (7, "b"), (8, "a ")]
    )
    expected_first = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
    ]

    assert (
        collect_dedup_results(
            DigestIndex(spark, path, buckets=3).add(first_batch, "2025/01")
        )
        == expected_first
    )
    index = DigestIndex(spark, path)
    assert collect_dedup_results(index.add(second_batch, "2025/02")) == [
        (3, 3, 1, False),
        (7, 7, 2, True),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 2, 1, False),
    ]

    assert collect_dedup_results(index.add(first_batch, "2025/01")) == expected_first
    with index.entries() as entries:
        assert sorted((row.batch, row.keep_id) for row in entries.collect()) == [
            (0, 2),
            (0, 3),
            (0, 5),
            (1, 7),
            (1, 8),
        ]
    with pytest.raises(ValueError, match="other texts"):
        index.add(make_texts_df(spark, [(1, "new")]), "2025/01")
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, path, buckets=4)


def test_index_is_bucketed_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(make_texts_df(spark, [(n, f"text {n}") for n in range(200)]), "first")

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    with index.entries() as entries:
        unseen_df = index.unseen(
            spark.range(9).select(
                col("id").cast("string").cast("binary").alias("digest")
            ),
            entries,
        )
        plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_results(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    assert index.compact() == []
    batches = [
        make_texts_df(
            spark, [(100 * day + n, f"text {20 * day + n}") for n in range(40)]
        )
        for day in range(3)
    ]
    results_before = [
        collect_dedup_results(index.add(batch, str(day)))
        for day, batch in enumerate(batches[:2])
    ]

    superseded = index.compact()
    assert len(superseded) == 2 and index.compact() == superseded
    active_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if not any(file.parent.name in path for path in superseded)
    ]
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist() for file in active_files
    ]
    assert (
        len(digests_per_file) == 2
        and sum(map(len, digests_per_file)) == 60
        and all(digests == sorted(digests) for digests in digests_per_file)
    )

    assert [
        collect_dedup_results(index.add(batch, str(day)))
        for day, batch in enumerate(batches[:2])
    ] == results_before
    expected = [
        (200 + n, 200 + n if n >= 20 else 120 + n, 1, n >= 20) for n in range(40)
    ]
    assert collect_dedup_results(index.add(batches[2], "2")) == expected
    with index.entries() as entries:
        assert entries.count() == 80
    with pytest.raises(ValueError, match="may not begin"):
        index.add(batches[0], "(compaction) 2")


def test_failure_before_commit_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(FileSystem, "create_json", lambda *_: 1 / 0)
        index.add(make_texts_df(spark, [(1, "a")]), "stopped")
    assert collect_dedup_results(
        index.add(make_texts_df(spark, [(2, "a")]), "next")
    ) == [(2, 2, 1, True)]


def test_handles_empty_batches_long_texts_and_column_name_collisions(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    long_text = "é" * 2_000_000
    assert index.add(make_texts_df(spark, []), "empty").count() == 0

    documents = make_texts_df(
        spark,
        [(1, long_text + "a"), (2, long_text + "b"), (3, long_text + "a"), (None, "c")],
    )
    documents = documents.withColumns(
        dict.fromkeys(["digest", "batch", "finding", "kept"], lit("mine"))
    )
    actual = index.deduplicate(documents, "long").drop("text").collect()
    assert {row.doc_id: row.kept for row in actual} == {
        1: False,
        2: True,
        3: True,
        None: False,
    }
    assert {(row.digest, row.batch, row.finding) for row in actual} == {("mine",) * 3}
    digests = {
        row.doc_id: row.text_sha256 for row in index.add(documents, "long").collect()
    }
    assert digests[2] == hashlib.sha256(f"{long_text}b".encode()).hexdigest()


def test_exact_duplicates_deduplicates_lower_ids_against_higher_ids(spark, tmp_path):
    rows = [
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (4, None),
        (7, ""),
        (8, "c"),
        (9, "a"),
        (None, "d"),
    ]
    make_texts_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    path = str(tmp_path / "index")
    groups = [
        (1, 9, 3),
        (2, 9, 3),
        (3, 3, 1),
        (4, 7, 2),
        (7, 7, 2),
        (8, 8, 1),
        (9, 9, 3),
    ]
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id) for doc_id, keep_id, size in groups
    ]

    for _ in range(2):
        assert (
            collect_dedup_results(exact_duplicates(spark, str(tmp_path), path))
            == expected
        )
        with DigestIndex(spark, path).entries() as entries:
            assert {row.keep_id: row.batch for row in entries.collect()} == {
                7: 0,
                8: 0,
                9: 0,
                3: 1,
            }
