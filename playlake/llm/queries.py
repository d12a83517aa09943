"""Queries that run each operator with its standard parameters on the full tables of a corpus directory."""

from __future__ import annotations

import hashlib
import math
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, avg, col, count, crc32, lit, sha2, size

from playlake.llm.decontamination import find_contamination
from playlake.llm.exact_dedup import DigestIndex
from playlake.llm.html_extraction import extract_main_text
from playlake.llm.jaccard_join import JaccardJoin
from playlake.llm.language_model import train_language_model
from playlake.llm.line_dedup import dedup_lines
from playlake.llm.mixing import Source, plan_mix
from playlake.llm.quality import fit_quality_model, labels_to_grades
from playlake.llm.tables import select_texts_with_id, read_corpus
from playlake.operators.joins import lookup
from playlake.sources.scratch import create_scratch_folder

FOLDS, HELD_OUT_FOLD = 7, 2
WEIGHT_TIERS = (1, 2, 3)
MAX_WEIGHTED_SOURCES = 1_000_000


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Add the corpus to a digest index (a new one by default) in two batches and return each document's dedup result.

    Ids above the mean are added first, so the largest id is kept for each text, and the rest are
    deduplicated against the populated index. ``group_size`` counts the rows of both batches.
    """
    index = DigestIndex(spark, index_path or create_scratch_folder(spark, "digests"))
    documents = select_texts_with_id(read_corpus(spark, data_dir))
    batch_prefix = hashlib.sha256(data_dir.encode()).hexdigest()
    # Decimal sums are exact, so a rerun produces the same batches.
    mean_id = documents.agg(avg(col("doc_id").cast("decimal(19, 0)"))).first()[0]
    is_upper = col("doc_id") > math.floor(mean_id or 0)
    upper_results = index.add(documents.where(is_upper), f"{batch_prefix}-upper")
    lower_results = index.add(documents.where(~is_upper), f"{batch_prefix}-lower")
    results = upper_results.unionByName(lower_results).drop("group_size")
    group_sizes = results.groupBy("text_sha256").agg(count("*").alias("group_size"))
    return lookup(results, group_sizes, "text_sha256").select(upper_results.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80 percent Jaccard similarity of five-word shingles."""
    return JaccardJoin().groups(read_corpus(spark, data_dir))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the corpus labels and return each document's expected grade and probability of being clean."""
    documents = read_corpus(spark, data_dir)
    model = fit_quality_model(
        documents, labels_to_grades(read_corpus(spark, data_dir, "labels"))
    )
    return model.score(documents).select(
        "doc_id", "quality_score", "expected_grade", "tail_probability", "kept"
    )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = dedup_lines(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed_lines")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of each document's words overlap the benchmark, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in a corpus-sized data mix weighted by ``assign_tiered_weights``."""
    documents = read_corpus(spark, data_dir)
    return plan_mix(documents, assign_tiered_weights(documents)).usage()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on six of seven folds."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    documents = read_corpus(spark, data_dir).select(
        "doc_id", "text", fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    )
    model = train_language_model(documents.where(~col("held_out")))
    scored = model.score(model.base_score(documents)).withColumn(
        "train_tokens", lit(model.train_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def assign_tiered_weights(documents: DataFrame) -> dict[Source, int]:
    """Assign ``WEIGHT_TIERS`` round-robin to the sources, sorted by code point with null last."""
    sources = documents.select("source").distinct().take(MAX_WEIGHTED_SOURCES + 1)
    if len(sources) > MAX_WEIGHTED_SOURCES:
        raise ValueError(
            f"more than {MAX_WEIGHTED_SOURCES} sources: group them before giving them weights"
        )
    sorted_sources = sorted(
        (source for (source,) in sources), key=lambda source: (source is None, source)
    )
    return dict(zip(sorted_sources, cycle(WEIGHT_TIERS)))
