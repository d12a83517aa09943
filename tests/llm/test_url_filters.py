"""Tests for URL filtering. All URLs, filter lists and credentials are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit, unix_seconds

from playlake.llm.url_filters import apply_url_filters, build_validity_intervals
from playlake.session import create_local_df
from tests.llm.corpus import without_broadcasts


def entries(spark, rows):
    return create_local_df(
        spark, rows, "list_name string, pattern string, action string, listed_at long"
    )


def make_captures_df(spark, rows):
    return create_local_df(spark, rows, "url string, fetched_at long")


def test_builds_validity_intervals_from_timestamped_entries(spark):
    history = [
        ("block", 10),
        ("block", 10),
        ("remove", 10),
        ("remove", 20),
        ("remove", 25),
        ("allow", 30),
        ("?", 40),
    ]
    rows = [
        (None, "*.Bad.test/A/", action, ts)
        for action, ts in [*history, ("block", None), (None, 50)]
    ]
    intervals_df = build_validity_intervals(
        entries(spark, [*rows, ("x", None, "block", 1), ("x", "", "block", 1)])
    )
    validity_cols = (unix_seconds(name) for name in ("valid_from", "valid_to"))
    assert sorted(
        map(
            tuple,
            intervals_df.select("host", "path", "action", *validity_cols).collect(),
        )
    ) == [
        ("bad.test", "a", "allow", 30, None),
        ("bad.test", "a", "block", 10, 20),
    ]


def test_urls_match_whole_host_labels_and_path_segments_as_of_fetch_time(spark):
    rules = [
        ("abuse", "bad.test", "block", 10),
        ("abuse", "bad.test", "remove", 20),
        ("appeals", "bad.test/ok", "allow", 0),
        (None, "https://mixed.test/a%20b", "block", 0),
        ("abuse", "[::1]", "block", 0),
    ]
    cases = [
        ("http://bad.test", 9, False),
        ("http://bad.test", 10, True),
        ("http://bad.test", 10, True),
        ("http://bad.test", 20, False),
        (" HTTPS://user:pw@WWW.Bad.Test.:8080/x?y#z", 19, True),
        ("bad.test:80/x", 15, True),
        ("http://notbad.test", 15, False),
        ("http://bad.test@good.test/bad.test", 15, False),
        ("http://bad.test/ok/page", 15, False),
        ("http://bad.test/okay", 15, True),
        ("http://mixed.test//%41%20b/" + "c/" * 100_000, 15, True),
        ("http://mixed.test/%zz", 15, False),
        ("http://[::1]:80/", 15, True),
        ("http://bad.test", None, False),
        ("not a url", 15, False),
        ("", 15, False),
        (None, 15, False),
    ]
    captures_df = make_captures_df(spark, [case[:2] for case in cases]).withColumns(
        dict.fromkeys(["path", "blocked"], lit("x"))
    )
    actual = (
        apply_url_filters(captures_df, entries(spark, rules))
        .select("url", "fetched_at", "blocked", "path")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((*case, "x") for case in cases), key=str
    )


def test_filter_results_match_sequential_replay_with_skewed_host(spark):
    rng = random.Random(1)
    host_paths = [
        (host, path)
        for host in ("a.test", "x.a.test", "b.test")
        for path in ("", "/p", "/p/q")
    ]
    timestamps = rng.sample(range(60_000), 80)
    actions = ["block", "allow", "remove"]
    rules = [
        (rng.choice("mn"), rng.choice(host_paths), rng.choice(actions), ts)
        for ts in timestamps
    ]
    captures = [
        (("x.a.test", "/p") if ts % 50 else rng.choice(host_paths), ts)
        for ts in range(60_000)
    ]

    active_rules = {}
    expected = {}
    rules_by_ts = {rule[3]: rule for rule in rules}
    for (host, path), ts in captures:
        if ts in rules_by_ts:
            active_rules[rules_by_ts[ts][:2]] = rules_by_ts[ts][2]
        matches = [
            (-len(host_path[0]), -len(host_path[1]), action, name)
            for (name, host_path), action in active_rules.items()
            if action != "remove"
            and host.endswith(host_path[0])
            and path.startswith(host_path[1])
        ]
        expected[ts] = min(matches)[2:] if matches else (None, None)

    with without_broadcasts(spark):
        result_df = apply_url_filters(
            make_captures_df(
                spark,
                [(f"http://{''.join(host_path)}", ts) for host_path, ts in captures],
            ),
            entries(
                spark,
                [
                    (name, "".join(host_path), action, ts)
                    for name, host_path, action, ts in rules
                ],
            ),
        )
        assert {
            row[0]: row[1:]
            for row in result_df.select("fetched_at", "action", "list_name").collect()
        } == expected


def test_handles_empty_inputs(spark):
    assert (
        not apply_url_filters(
            make_captures_df(spark, [("http://a.test", 1)]), entries(spark, [])
        )
        .first()
        .blocked
    )
    assert (
        apply_url_filters(
            make_captures_df(spark, []), entries(spark, [("x", "a.test", "block", 0)])
        ).collect()
        == []
    )
