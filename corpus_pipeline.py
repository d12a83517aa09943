"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the output of the previous stage and the corpus directory, which
contains the labels and the benchmark. All stages except the last preserve their input columns. Null and
empty texts are scored by the quality filter as usual, pass through the next three stages unchanged,
and are excluded from the mix. Empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playlake.llm.decontamination import drop_contaminated, find_contamination
from playlake.llm.jaccard_join import JaccardJoin
from playlake.llm.line_dedup import without_repeated_lines
from playlake.llm.mixing import plan_mix
from playlake.llm.quality import fit_quality_model, labels_to_grades
from playlake.llm.queries import assign_tiered_weights
from playlake.llm.tables import apply_preserving_columns, read_corpus
from playlake.session import build_session
from playlake.sources.scratch import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and keep documents that are more likely clean than junk or toxic."""
    model = fit_quality_model(
        docs, labels_to_grades(read_corpus(spark, sf_dir, "labels"))
    )
    return apply_preserving_columns(docs, lambda df: model.score(df).where("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar lines, keeping the first. Documents left with no words are dropped."""
    return apply_preserving_columns(docs, without_repeated_lines)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return apply_preserving_columns(
        docs, lambda df: JaccardJoin().deduplicate(df).where("kept")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: drop_contaminated(find_contamination(df, benchmark))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training order: one row per document occurrence, with its ``epoch`` and ``token_offset``."""
    return plan_mix(docs, assign_tiered_weights(docs)).apply(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``STAGES`` on the corpus. Each stage's output is kept as Parquet until the next one is written."""
    with Workspace(spark) as workspace:
        docs = raw_docs = read_corpus(spark, sf_dir)
        for _, stage in STAGES:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            if previous_docs is not raw_docs:
                workspace.release(previous_docs)
        return workspace.keep(docs)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into a training mix."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new Parquet folder, whose files hold the mix in order"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus).orderBy("token_offset").write.parquet(args.output)


if __name__ == "__main__":
    main()
