from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from playlake.llm.tables import read_corpus
from playlake.session import create_local_df
from playlake.sources.scratch import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, replace_random_words, generate_text

JUNK = range(100, 115)
TOXIC = range(200, 215)
COPY = 300
REWRAPPED = 301
LEAKY = 302
NULL = 303
FOOTER = generate_text(12, "footer")
QUESTION = generate_text(15, "question")


def write_corpus(spark, data_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], text and len(text))
        for doc_id, text in texts.items()
    ]
    documents = create_local_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["kept", "others", "a.b"], lit("mine"))
    )
    documents.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def texts():
    clean_texts = {
        n: f"{generate_text(60, n)}\n{generate_text(60, -n - 1)}\n{FOOTER}"
        for n in range(40)
    }
    return {
        **clean_texts,
        **{n: generate_text(80, n).replace(" ", "$$$ ") for n in JUNK},
        # Synthetic toxic examples.
        **{n: f"{generate_text(80, n)} you nitwit" for n in TOXIC},
        COPY: clean_texts[1],
        REWRAPPED: replace_random_words(clean_texts[0].replace("\n", " "), 1, 1),
        LEAKY: f"{generate_text(50, LEAKY)} {QUESTION}",
        NULL: None,
    }


def test_each_stage_drops_expected_documents(spark, tmp_path, texts):
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in texts if n % 5]
    data_dir = write_corpus(spark, tmp_path, texts, labels, [(1, QUESTION)])
    documents = raw_df = read_corpus(spark, data_dir)
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*JUNK, *TOXIC}, {COPY}, {REWRAPPED}, {LEAKY}]
    ):
        documents, remaining_ids = (
            materialize(stage(spark, documents, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert documents.schema == raw_df.schema and sorted(
            row.doc_id for row in documents.collect()
        ) == sorted(remaining_ids)
    for row in documents.where("doc_id BETWEEN 1 AND 39").collect():
        assert row.text == texts[row.doc_id].removesuffix(
            f"\n{FOOTER}"
        ) and row.n_chars == len(row.text)
        assert row[-3:] == ("mine",) * 3

    mix = corpus_pipeline.mix_sources(spark, documents, data_dir).collect()
    assert {row.doc_id for row in mix} < remaining_ids and len(mix) in range(38, 41)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    mix = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, {}, [], [(1, QUESTION)])
    )
    assert mix.collect() == [] and mix.columns[-2:] == ["epoch", "token_offset"]
