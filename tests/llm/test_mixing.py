from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from playlake.llm.mixing import allocate_capped_shares, plan_mix
from playlake.llm.queries import assign_tiered_weights
from playlake.session import create_local_df

MAX_LENGTH = 12


def corpus(spark, rows):
    return create_local_df(spark, rows, "doc_id long, text string, source string")


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    weights = {"a": 1, "b": 2, None: 3, "unwanted": 0}
    assert allocate_capped_shares(
        120, weights, {"a": 999, "b": 50, None: 30, "unwanted": 9}
    ) == {
        "a": 40,
        "b": 50,
        None: 30,
        "unwanted": 0,
    }
    assert allocate_capped_shares(120, weights, {"a": 0, "b": 7}) == {"a": 0, "b": 7}


def test_mix_is_proportional_at_every_offset_and_deterministic(spark):
    sources = ["hot"] * 12 + ["Z"] * 5 + ["é"] + [None] * 2
    documents = corpus(
        spark, [(n, "w " * (n % MAX_LENGTH + 1), sources[n % 20]) for n in range(1_000)]
    )
    weights = assign_tiered_weights(documents)
    assert weights == {"Z": 1, "hot": 2, "é": 3, None: 1}
    mix = plan_mix(documents, weights)
    usage = {row.doc_id: row for row in mix.usage().collect()}
    budget = sum(row.size for row in usage.values())
    targets = {row.source: row.target for row in usage.values()}
    assert (
        sum(targets.values()) == pytest.approx(budget)
        and targets["é"] == 3 * usage[17].source_size
    )

    mixed_rows = mix.apply(documents).collect()
    sizes = [usage[row.doc_id].size for row in mixed_rows]
    assert [row.token_offset for row in mixed_rows] == [0, *accumulate(sizes)][:-1]
    assert budget - MAX_LENGTH < sum(sizes) <= budget
    tokens_by_source = Counter()
    tokens_by_doc = Counter()
    for row, size in zip(mixed_rows, sizes):
        assert (
            abs(
                tokens_by_source[row.source]
                - targets[row.source] * row.token_offset / budget
            )
            < 2 * MAX_LENGTH
        )
        assert tokens_by_doc[row.doc_id] == row.epoch * size
        assert (
            row.epoch == tokens_by_source[row.source] // usage[row.doc_id].source_size
        )
        tokens_by_source[row.source] += size
        tokens_by_doc[row.doc_id] += size
    assert all(
        abs(tokens_by_source[source] - target) <= MAX_LENGTH
        for source, target in targets.items()
    )
    assert all(
        row.taken == tokens_by_doc[doc_id] <= 3 * row.size
        for doc_id, row in usage.items()
    )

    schedule = sorted(mix.schedule.collect())
    assert (
        sorted(plan_mix(documents.repartition(5), weights).schedule.collect())
        == schedule
    )
    assert sorted(plan_mix(documents, weights, seed=1).schedule.collect()) != schedule


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "blank"),
        (2, " ", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z", "a"),
        (4, "z", "other"),
    ]
    documents = corpus(spark, [*rows, (5, "w " * 300_000, None)])
    documents = documents.withColumns(
        dict.fromkeys(["size", "target", "epoch"], lit("mine"))
    )
    mix = plan_mix(
        documents,
        {"a": 1, "blank": 1, None: 1, "absent": 1},
        budget=10**6,
        max_epochs=2,
    )
    assert sorted(row[:5] for row in mix.usage().collect()) == [
        (1, 0, 0, 0.0, 0),
        (2, 0, 4, 8.0, 0),
        (3, 4, 4, 8.0, 8),
        (4, 1, None, None, 0),
        (5, 300_000, 300_000, 600_000.0, 600_000),
    ]
    row_counts = Counter(
        (row.doc_id, row.size) for row in mix.apply(documents).drop("text").collect()
    )
    assert row_counts == {(3, "mine"): 4, (5, "mine"): 2}
    with pytest.raises(ValueError):
        plan_mix(documents, {"a": -1})
