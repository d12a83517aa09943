from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from playlake.llm.token_counts import (
    Tokenizer,
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from playlake.session import create_local_df
from playlake.sources.files import FileSystem
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text


def load_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def counts(spark, rows):
    return create_local_df(
        spark,
        rows,
        "source string, lang string, tokenizer string, n_tokens long, n_bytes long",
    )


def totals(ledger, as_of=None):
    return {row[:3]: row[3:] for row in ledger.totals(as_of).collect()}


def expected_token_counts(rows):
    group_counts = Counter(row[:3] for row in rows)
    return {
        key: (n, *(sum(row[i] for row in rows if row[:3] == key) for i in (3, 4)))
        for key, n in group_counts.items()
    }


def test_token_counts_match_across_libraries_for_same_vocabulary(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  <|endoftext|> 42!\n\n x ",
        generate_text(30_000, 1),
        "a" + " " * 150_000 + "b",
    ]
    documents_df = create_local_df(
        spark,
        [(n, text, None, None, None) for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    counts_df = count_tokens(
        documents_df.withColumn("n_tokens", lit("mine")),
        load_tokenizer("byte_bpe_50k.tiktoken"),
    )
    reference_counter = load_tokenizer("byte_bpe_50k.json").counter()
    expected = [
        (reference_counter(text or ""), len((text or "").encode())) for text in texts
    ]
    assert [
        (row.n_tokens, row.n_bytes) for row in counts_df.orderBy("doc_id").collect()
    ] == expected


def test_each_tokenizer_format_counts_tokens_and_has_distinct_version():
    tokenizers = [
        load_tokenizer(name)
        for name in (
            "byte_bpe_50k.tiktoken",
            "word_bpe_49k.json",
            "piece_bpe_32k.model",
        )
    ]
    assert [tokenizer.counter()("the world") for tokenizer in tokenizers] == [2, 2, 2]
    assert len({tokenizer.version for tokenizer in tokenizers}) == 3
    assert tokenizers[0].counter()(" " * 2_000_000 + "x") == 2_000_000


def test_incremental_totals_match_full_recount_after_each_batch(spark, tmp_path):
    rng = random.Random(1)
    current_rows = []
    history = []

    def generate_rows(num_rows):
        groups = [
            (rng.choice(["a", None]), rng.choice(["en", None]), rng.choice("12"))
            for _ in range(num_rows)
        ]
        return [(*group, rng.randrange(3), rng.randrange(9)) for group in groups]

    for batch_id in range(4):
        deleted_rows = current_rows[:4]
        old_rows = current_rows[4:7]
        new_rows = generate_rows(len(current_rows[4:7]))
        inserted_rows = generate_rows(4) * 2
        deltas_df = build_delete_deltas(counts(spark, deleted_rows)).union(
            build_update_deltas(counts(spark, old_rows), counts(spark, new_rows))
        )
        deltas_df = deltas_df.union(build_insert_deltas(counts(spark, inserted_rows)))
        current_rows = current_rows[7:] + new_rows + inserted_rows
        ledger = TokenLedger(spark, str(tmp_path))
        assert ledger.commit(deltas_df, batch_id) and not ledger.commit(
            deltas_df, batch_id
        )
        history.append(expected_token_counts(current_rows))
        assert totals(ledger) == history[-1]
    assert totals(ledger, as_of="1") == history[1]
    assert (
        ledger.commit(build_delete_deltas(counts(spark, current_rows)), "all")
        and totals(ledger) == {}
    )


def test_failed_batches_leave_totals_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    counts_df = counts(spark, [("a", "en", "1", 5, 20)])
    with pytest.raises(ValueError, match="doesn't hold"):
        ledger.commit(build_delete_deltas(counts_df), "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "create_json", lambda *_: 1 / 0)
        ledger.commit(build_insert_deltas(counts_df), "first")
    assert (
        ledger.commit(build_insert_deltas(counts(spark, [])), "empty")
        and totals(ledger) == {}
    )
    assert ledger.commit(build_insert_deltas(counts_df), "first") and totals(
        ledger
    ) == {("a", "en", "1"): (1, 5, 20)}
