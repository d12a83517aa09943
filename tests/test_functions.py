import pytest
from pyspark.sql.functions import col, struct, unix_millis

from playlake.functions import calendar
from playlake.functions.events import user_id
from playlake.functions.text import extract_app, extract_device, compose, fold
from playlake.session import create_local_df
from tests.rows import epoch_millis, settings

DECOMPOSED = "e\N{COMBINING ACUTE ACCENT}"


def apply_column_function(spark, column_fn, inputs, data_type="string"):
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(
        zip(inputs, (row[0] for row in df.select(column_fn(col("value"))).collect()))
    )


def test_user_id_parses_only_optionally_padded_32_bit_integers(spark):
    expected = {
        " 7 ": 7,
        "007": 7,
        "\t+7\n": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "7": 7,
    }
    expected |= dict.fromkeys(
        [None, "", " ", "x", "7.6", "7.", "1e2", "+", "7 7", "2147483648"]
    )
    expected |= dict.fromkeys(
        ["\N{ARABIC-INDIC DIGIT SEVEN}", "\N{NO-BREAK SPACE}7", "7\N{NO-BREAK SPACE}"]
    )
    expected |= {"7\t": 7, "2147483647": 2**31 - 1} | dict.fromkeys(
        ["7L", "7d", "1_000", "7-", "7\N{NEXT LINE}"]
    )
    assert apply_column_function(spark, user_id, list(expected)) == expected


@pytest.mark.parametrize(
    "first",
    [
        1_080_000_000_000,
        -500,
        calendar.MIN_EPOCH_MS,
        calendar.MAX_EPOCH_MS_EXCLUSIVE - 1000,
    ],
)
def test_timestamp_conversion_preserves_millisecond_precision(spark, first):
    millis_df = spark.range(first, first + 1000)
    assert (
        millis_df.where(
            unix_millis(calendar.to_instant(col("id"))) == col("id")
        ).count()
        == 1000
    )


def test_out_of_range_timestamps_are_null(spark):
    out_of_range = [
        calendar.MIN_EPOCH_MS - 1,
        calendar.MAX_EPOCH_MS_EXCLUSIVE,
        2**63 - 1,
        -(2**63),
        None,
    ]
    assert apply_column_function(
        spark, calendar.to_instant, out_of_range, "long"
    ) == dict.fromkeys(out_of_range)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_time_keys_are_utc_in_any_session_time_zone(spark, zone):
    expected = {
        epoch_millis("2025-03-09 02:30:00.999"): "20250309023000",
        epoch_millis("2024-12-31 23:59:59.999"): "20241231235959",
        -1: "19691231235959",
        calendar.MIN_EPOCH_MS: "00010101000000",
        None: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            apply_column_function(
                spark,
                lambda ts: calendar.time_id(calendar.to_instant(ts)),
                list(expected),
                "long",
            )
            == expected
        )


def test_fold_normalizes_only_case_and_spaces(spark):
    expected = {
        "  ÉA   b ": "éa b",
        "a\t\tb": "a\t\tb",
        DECOMPOSED: DECOMPOSED,
        " ": "",
        None: None,
    }
    assert apply_column_function(spark, fold, list(expected)) == expected


def test_compose_normalizes_combining_accents_to_nfc(spark):
    assert apply_column_function(spark, compose, [DECOMPOSED, "", None]) == {
        DECOMPOSED: "é",
        "": "",
        None: None,
    }


def test_extracts_app_and_device_from_user_agent(spark):
    expected = {
        '"App/1.2 (Phone; OS 3) Lib/4"': ("App", "Phone"),
        "a;b (c(d; e)": (None, "c(d"),
        "/1 (;)": (None, None),
        " App /1 (Phone)": (" App ", None),
        None: (None, None),
    }
    assert (
        apply_column_function(
            spark,
            lambda user_agent: struct(
                extract_app(user_agent), extract_device(user_agent)
            ),
            list(expected),
        )
        == expected
    )
