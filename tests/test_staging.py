"""Reading staged files. The damaged lines here are made up for the tests."""

import gzip
from pathlib import Path

import pytest

from playlake.quality.drift import profile_json_fields
from playlake.quality.quarantine import quarantine_lines
from playlake.session import create_local_df
from playlake.sources.bundles import BUNDLE_SCHEMA, explode_bundle_lines, unpack_bundle
from playlake.sources.inputs import read_input
from tests.rows import event, make_song, values, write_staging


@pytest.fixture
def misplaced(tmp_path):
    files = {
        "song_data/a/b/c/1.json": [make_song("in place")],
        "song_data/a/b/2.json": [make_song("shallow")],
        "song_data/a/b/c/d/3.json": [make_song("deep")],
        "song_data/a/b/c/4.json.tmp": [make_song("unfinished")],
        "song_data/a/b/c/5.JSON": [make_song("capitals")],
        "log_data/2025/01/1.json": [event(song="in place")],
        "log_data/2025/01/resent/2.json": [event(song="deep")],
    }
    return write_staging(tmp_path / "staging area", files)


def test_unpack_bundle_restores_each_file_exactly(spark, tmp_path):
    files = {
        "log_data/a b/%41.json": "é\r\n\U0001f3b5",
        "log_data/empty.json": "",
        "song_data/x.gz": "plain",
    }
    root = tmp_path / "staging area"
    assert (
        unpack_bundle(
            create_local_df(spark, list(files.items()), BUNDLE_SCHEMA), str(root)
        )
        == 3
    )
    assert {path: (root / path).read_bytes().decode() for path in files} == files


@pytest.mark.parametrize("path", ["../outside.json", "log_data/../../outside.json"])
def test_unpack_bundle_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(Exception, match="leaves the staging root"):
        unpack_bundle(
            create_local_df(spark, [(path, "{}")], BUNDLE_SCHEMA),
            str(tmp_path / "root"),
        )
    assert not (tmp_path / "outside.json").exists()


def test_quarantine_stores_valid_and_invalid_lines_separately(spark, lake):
    lines = [
        '{"year": 1999, "title": [1], "other": 1}',
        " \t",
        '{"year": 1.0}',
        '"text"',
        '{"year": "x", "title": "cu',
    ]
    bundle = create_local_df(
        spark, [("song_data/1.json", "\r".join(lines))], BUNDLE_SCHEMA
    )
    quarantined = quarantine_lines(lake, {"song_data": explode_bundle_lines(bundle)})
    assert values(quarantined, "line_no", "reason", "line") == [
        (3, "bad_type", lines[2]),
        (4, "malformed", lines[3]),
        (5, "malformed", lines[4]),
    ]
    assert values(read_input(spark, lake.root, "song_data"), "year", "title") == [
        (1999, "[1]")
    ]


def test_schema_drift_distinguishes_integer_and_float_literals(spark):
    digits = "9" * 45
    type_by_literal = dict.fromkeys(["0", "-0", digits], "integer") | dict.fromkeys(
        ["1.0", "1e3", f"{digits}.0"], "float"
    )
    type_by_literal |= {
        "null": "null",
        "false": "boolean",
        "[]": "array",
        "{}": "object",
    }
    line = (
        "{"
        + ", ".join(f'"{literal}": {literal}' for literal in type_by_literal)
        + ', "quoted": "\\"1"}'
    )
    fields = profile_json_fields(
        create_local_df(spark, [("a", line)], "path string, line string"), "log_data"
    )
    assert dict(values(fields, "field", "json_type")) == {
        **type_by_literal,
        "quoted": "string",
    }
