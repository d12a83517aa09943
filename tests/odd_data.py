"""Generate small random inputs with many edge cases: ties, nulls, duplicates, skewed keys and extreme values.

All data, including the malformed JSON, is synthetic.
"""

from __future__ import annotations

import json
import math
import random

from playlake.functions.calendar import MAX_EPOCH_MS_EXCLUSIVE, MIN_EPOCH_MS, MINUTE_MS
from tests.rows import epoch_millis

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# CIRCLE sorts before NOTE by code point, but after it in UTF-16.
CIRCLE = "\N{HALFWIDTH WHITE CIRCLE}"
NOTE = "\N{MUSICAL NOTE}"
TITLES = [
    "Hit",
    "hit",
    " Hit",
    "Hi  t",
    "",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    CIRCLE,
    NOTE,
    "a,b",
    *"ABCDEFGH",
]
ARTIST_NAMES = [
    "Band",
    " band ",
    "The  Duo",
    "the duo",
    "Unknown Artist",
    "",
    "  ",
    "Solo",
    "Trio",
]
USER_IDS = [
    "",
    " 7 ",
    "007",
    "+8",
    "-3",
    "u-7",
    "7.6",
    "2147483647",
    "2147483648",
    "\t9\n",
    *map(str, range(10, 21)),
]
FREE_ONLY_USER_IDS = ("18", "19", "20")
USER_AGENTS = [
    '"App/1 (Phone; OS)"',
    "App/2 (TV; OS) x/1",
    "/1 (; OS)",
    "plain",
    'A"pp/ (Car',
    "x;(a(b;/",
    "L\nF/1 (a\nb;",
]
COORDINATES = [
    (10.0, 179.9),
    (10.1, -179.9),
    (10.0, 180.0),
    (90.0, 5.0),
    (89.8, 77.0),
    (-5.0, 3.0),
    (95.0, 0.0),
]
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    1_735_689_600,
    MIN_EPOCH_MS,
    MAX_EPOCH_MS_EXCLUSIVE - 1,
    MIN_EPOCH_MS - 1,
    MAX_EPOCH_MS_EXCLUSIVE,
    LONG_MIN,
    LONG_MAX,
]
MALFORMED_LINES = [
    "",
    " \t",
    "a note",
    "42",
    "null",
    '{"page": "NextSong", "song": "cut of',
    '{"page": "NextSong", "song": "Hit", "userId": 12, "ts": "1735689600000", "status": true, "Page": [1]}',
    '{"page": "NextSong", "ts": 1735689600000.5, "length": "NaN", "extra": {"ts": "x"}, "level": null}',
    '{"song_id": 5, "title": "Hit", "year": "1999", "duration": 7, "num_songs": 99999999999999999999}',
    "{}",
]


def generate_edge_case_inputs(
    seed: int, num_events: int = 900
) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    songs = _generate_dirty_records(rng, _random_song, 70)
    events = _generate_dirty_records(rng, _random_event, num_events)
    late_arriving_songs = [
        {**_random_song(rng), "title": title} for title in ("Late", "Late", "Later")
    ]
    return {
        "song_data": songs,
        "log_data": events,
        "song_delta": _generate_dirty_records(rng, _random_song, 12)
        + late_arriving_songs
        + rng.sample(songs, 6),
        "log_delta": _generate_dirty_records(rng, _random_event, num_events // 6)
        + rng.sample(events, num_events // 20),
        "song_files": _files(
            rng,
            _random_song,
            ["song_data/a/b/c/1.json", "song_data/a/b/c/2.txt", "song_data/a b/3.json"],
        ),
        "log_files": _files(
            rng,
            _random_event,
            [
                "log_data/2025/01/1.json",
                "log_data/2.json.tmp",
                "log_data/a/b/c/%20.json",
            ],
        ),
    }


def _random_song(rng: random.Random) -> dict:
    latitude, longitude = rng.choice([*COORDINATES, (math.nan, 1.0)])
    artist_index = rng.randrange(20)
    return {
        "artist_id": f"AR{artist_index}" if artist_index else "",
        "artist_latitude": latitude,
        "artist_location": rng.choice(["", "Town", "town"]),
        "artist_longitude": longitude,
        "artist_name": rng.choice([rng.choice(ARTIST_NAMES), f"Act {artist_index}"]),
        "duration": rng.choice([0.0, 100.0, 150.0, 200.0, math.nan, math.inf]),
        "num_songs": 1,
        "song_id": rng.choice(
            ["", CIRCLE, NOTE, *(f"SO{number}" for number in range(45))]
        ),
        "title": rng.choice(TITLES),
        "year": rng.choice([0, 0, -5, 1969, 1970, 2009, LONG_MAX]),
    }


def _random_event(rng: random.Random) -> dict:
    start_ts = epoch_millis(
        rng.choice(
            [
                "2024-12-31 22:00",
                "2025-01-03 22:30",
                "2025-01-12 23:00",
                "2025-03-09 01:00",
            ]
        )
    )
    typical_ts = (
        start_ts
        + rng.randrange(9) * 30 * MINUTE_MS
        + rng.choice([0, 0, 0, 1, -1, 29_999, 30_000])
    )
    other_pages = [
        "Home",
        "Advert",
        "Advert",
        "Upgrade",
        "Submit Upgrade",
        "nextsong",
        "NextSong ",
    ]
    user_id = rng.choice(["7", rng.choice(USER_IDS), rng.choice(USER_IDS)])
    return {
        "artist": rng.choice(ARTIST_NAMES),
        "auth": "Logged In",
        "firstName": rng.choice(["Ada", "Bo"]),
        "gender": rng.choice("FM"),
        "itemInSession": _maybe_edge_case(
            rng, rng.randrange(12), [-1, LONG_MIN, LONG_MAX - 1]
        ),
        "lastName": rng.choice(["Moss", ""]),
        "length": _maybe_edge_case(
            rng,
            rng.choice([125.0, 175.0, 1800.0, 0.2]),
            [0.0, -1.0, 9e4, math.nan, math.inf],
        ),
        "level": (
            "free"
            if user_id in FREE_ONLY_USER_IDS
            else rng.choice(["free", "free", "paid", "paid", "Paid"])
        ),
        "location": rng.choice(["North", "north", "South", ""]),
        "method": "PUT",
        "origSong": None,
        "page": (
            "Close Account"
            if rng.random() < 0.004
            else rng.choice(["NextSong"] * 14 + other_pages)
        ),
        "registration": _maybe_edge_case(
            rng, 1.7e12 + rng.randrange(60) * 6e8, [1e300, math.nan, -math.inf]
        ),
        "sessionId": rng.choice([LONG_MAX, rng.randrange(60), rng.randrange(60)]),
        "song": rng.choice(
            [
                "Hit",
                rng.choice(TITLES),
                rng.choice([*TITLES, "Late", "Later", "Hot", "Nowhere"]),
            ]
        ),
        "status": rng.choice([200, 399, 400]),
        "ts": _maybe_edge_case(rng, typical_ts, EDGE_CASE_TIMESTAMPS),
        "userAgent": rng.choice(USER_AGENTS),
        "userId": user_id,
    }


def _maybe_edge_case(rng: random.Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.06 else default


def _generate_dirty_records(
    rng: random.Random, record_factory, count: int
) -> list[dict]:
    """Generate shuffled records with random nulls in any column, plus 10% duplicates."""
    records = [
        {
            name: _maybe_edge_case(rng, value, [None])
            for name, value in record_factory(rng).items()
        }
        for _ in range(count)
    ]
    records += rng.choices(records, k=count // 10)
    rng.shuffle(records)
    return records


def _files(rng: random.Random, record_factory, paths: list[str]) -> list[dict]:
    def to_json(record: dict) -> str:
        return json.dumps(
            {
                key: value
                for key, value in record.items()
                if str(value) not in ("nan", "inf", "-inf")
            }
        )

    files = [{"path": paths[0].replace("1.json", "empty.json"), "body": ""}]
    for path, line_ending in zip(paths, ["\n", "\r\n", "\r"]):
        lines = [
            *map(to_json, _generate_dirty_records(rng, record_factory, 30)),
            *MALFORMED_LINES,
        ]
        rng.shuffle(lines)
        files.append({"path": path, "body": line_ending.join(lines)})
    return files
