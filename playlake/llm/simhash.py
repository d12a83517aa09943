"""SimHash fingerprints of word lists and their pigeonhole keys, with built-in functions only.

Each bit is a majority vote of the distinct words' hashes. The projection is sparse: a word votes on
the bits of only one of the five blocks. Replacing a word can then disturb no more than two blocks
however short the line is, where dense votes would flip bits all over a short line's fingerprint.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    expr,
    pmod,
    posexplode_outer,
    size,
    xxhash64,
)

NUM_BLOCKS = 5
BLOCK_BITS = 12
BLOCKS_PER_KEY = 3
# Fewer words say too little about a line: unrelated ones would share the key.
MIN_KEY_WORDS = 4
FINGERPRINT_COLUMNS = ["words_hash", "n_words", "simhash", "word_bits", "usable_keys"]

_BLOCK_COMBINATIONS = list(combinations(range(NUM_BLOCKS), BLOCKS_PER_KEY))
# A fingerprint is three lanes of 20 bits, and a block has four bits in each. One sum counts the votes
# for a bit of every lane side by side.
_LANE = NUM_BLOCKS * BLOCK_BITS // 3
_PER_LANE = BLOCK_BITS // 3
_LANE_UNITS = 1 | 1 << _LANE | 1 << 2 * _LANE


def block_mask(block: int) -> int:
    """The bits of a fingerprint that belong to one block."""
    return ((1 << _PER_LANE) - 1) * _LANE_UNITS << block * _PER_LANE


def compute_fingerprints(rows: DataFrame) -> DataFrame:
    """``rows`` with the array ``words`` replaced by the ``FINGERPRINT`` columns. Rows without words are left out.

    ``word_bits`` has one of 64 bits set for each word, and ``usable_keys`` one for each of the
    ``block_keys`` that rests on enough words. Votes are summed in the task that splits the words.
    Identical rows become one.
    """
    others = [name for name in rows.columns if name != "words"]
    distinct = rows.select(
        *others,
        xxhash64("words").alias("words_hash"),
        size("words").alias("n_words"),
        array_distinct("words").alias("words"),
    )
    line = [*others, "words_hash", "n_words"]
    words = distinct.select(
        *line, posexplode_outer("words").alias("index", "word")
    ).where("word IS NOT NULL")
    hashed = words.withColumn("hash", xxhash64("word")).withColumn(
        "block", pmod(F.hash("hash"), NUM_BLOCKS)
    )
    voters = hashed.withColumn(
        "ayes", expr(f"hash & shiftleft({block_mask(0)}L, block * {_PER_LANE})")
    )
    tallies = voters.groupBy(*line).agg(
        expr("bit_or(shiftleft(1L, int(hash & 63))) AS word_bits"),
        expr("count_if(index = 0) AS repeats"),
        *(
            expr(f"count_if(block = {block}) AS voters_{block}")
            for block in range(NUM_BLOCKS)
        ),
        *(
            expr(f"sum(shiftright(ayes, {bit}) & {_LANE_UNITS}L) AS ayes_{bit}")
            for bit in range(_LANE)
        ),
    )

    def majorities(bit: int) -> str:
        # A tie goes to the odd bits, so that two voters leave as many ones as zeros.
        needed = f"shiftright(voters_{bit // _PER_LANE} + {2 - bit % 2}, 1)"
        # A lane that has the votes carries into its top bit.
        topped_up = f"ayes_{bit} + ({1 << _LANE - 1} - {needed}) * {_LANE_UNITS}L"
        return f"(shiftright({topped_up}, {_LANE - 1 - bit}) & {_LANE_UNITS << bit}L)"

    def if_usable(number: int, choice: tuple[int, ...]) -> str:
        voters = " + ".join(f"voters_{block}" for block in choice)
        return f"if({voters} >= {MIN_KEY_WORDS} * repeats, {1 << number}L, 0L)"

    return tallies.select(
        *line,
        _bitwise_or_all([majorities(bit) for bit in range(_LANE)]).alias("simhash"),
        "word_bits",
        _bitwise_or_all(
            [if_usable(*numbered) for numbered in enumerate(_BLOCK_COMBINATIONS)]
        ).alias("usable_keys"),
    )


def block_keys() -> Column:
    """A key for each choice of three blocks of ``simhash``; null where they hold under ``LEAST_KEY_WORDS`` words.

    By the pigeonhole principle, fingerprints that differ in at most two bits, or by one replaced or
    two added words, agree in three blocks.
    """

    def key(number: int, choice: tuple[int, ...]) -> Column:
        mask = sum(map(block_mask, choice))
        return expr(
            f"if(getbit(usable_keys, {number}) = 1, xxhash64({number}, simhash & {mask}L), NULL)"
        )

    return array(
        *(key(number, choice) for number, choice in enumerate(_BLOCK_COMBINATIONS))
    )


def _bitwise_or_all(parts: list[str]) -> Column:
    return expr(" | ".join(parts))
