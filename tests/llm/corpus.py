"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.broadcasts import BROADCAST_LIMIT_KEY
from playlake.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "Ünï çode \U0001f600 KK",
    "a\x00b\x0bc\r\nd",
    None,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(num_words: int, seed: object, vocabulary: int = 50_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, list(rows), "doc_id long, text string").coalesce(2)


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasts to exercise the code paths used for a large corpus."""
    config_keys = (BROADCAST_LIMIT_KEY, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    try:
        yield
    finally:
        for key in config_keys:
            spark.conf.unset(key)
