"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from playlake.llm.tables import annotate
from playlake.operators.joins import lookup
from playlake.operators.partitioning import get_shuffle_partitions
from playlake.operators.sequences import WindowScan, scan_in_sections
from playlake.session import create_local_df
from playlake.sources.scratch import Workspace, materialize

Source = str | None

MAX_EPOCHS = 3
# Use several ranges per task to balance the load of an ordered scan.
_RANGES_PER_TASK = 8


@dataclass(frozen=True)
class Mix:
    """A data mix plan. None of its tables contains document text.

    - ``sizes``: ``(doc_id, source, size)`` for every document;
    - ``targets``: ``(source, source_size, target)`` for every weighted source;
    - ``schedule``: ``(doc_id, epoch, size, finish_time, token_offset)`` for every sample (a document in one epoch).
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` per document. ``taken`` sums tokens over epochs."""
        sampled_tokens = self.schedule.groupBy("doc_id").agg(
            F.sum("size").alias("taken")
        )
        sizes_with_targets = lookup(
            self.sizes, broadcast(self.targets), "source", "left", match_nulls=True
        )
        return sizes_with_targets.join(sampled_tokens, "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents in training order, one row per sample with its ``epoch`` and ``token_offset``."""
        samples = self.schedule.groupBy("doc_id").agg(
            collect_list(struct("epoch", "token_offset")).alias("uses")
        )
        annotated = annotate(
            documents,
            materialize(samples),
            col("doc_id"),
            lambda annotation: {"epoch": annotation["uses"]},
        )
        sample = col("epoch")
        exploded = annotated.withColumn("epoch", explode(sample))
        scheduled = exploded.withColumns(
            {"token_offset": sample["token_offset"], "epoch": sample["epoch"]}
        )
        return scheduled.orderBy("token_offset")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")))


def plan_mix(
    documents: DataFrame,
    weights: Mapping[Source, float],
    *,
    budget: int | None = None,
    size: Column | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> Mix:
    """Sample and order ``budget`` tokens (by default the corpus size) to match the source ``weights``.

    Each ``source`` queues its documents in seeded random order, reshuffled for each of up to ``max_epochs``
    epochs. A document's virtual finish time is its source's inclusive running token total divided by
    the source's target. The queues are merged by finish time and truncated at the budget, so the
    proportions hold throughout the mix and each source ends within one document of its target.

    ``size`` is a document's token count, by default its word count. Unweighted sources, documents without
    tokens and rows with a null id are never sampled. A null source uses the weight keyed by None. Rows that
    share an id are treated as one document and assigned to the source that sorts first.
    """
    if max_epochs < 1 or any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "weights must be finite and not negative, and max_epochs at least 1"
        )
    spark = documents.sparkSession
    token_count = greatest(
        (word_count() if size is None else size).cast("long"), lit(0)
    )
    row_sizes = documents.where(col("doc_id").isNotNull()).select(
        "doc_id", "source", token_count.alias("size")
    )
    sizes = materialize(
        row_sizes.groupBy("doc_id").agg(
            F.min("source").alias("source"), F.sum("size").alias("size")
        )
    )

    weighted_sources = broadcast(
        create_local_df(spark, [(source,) for source in weights], "source string")
    )
    per_source = (
        lookup(sizes, weighted_sources, "source", "left_semi", match_nulls=True)
        .groupBy("source")
        .sum("size")
    )
    source_sizes = dict(per_source.collect())
    if budget is None:
        budget = sizes.agg(F.sum("size")).first()[0] or 0
    shares = allocate_capped_shares(
        budget,
        weights,
        {source: max_epochs * total for source, total in source_sizes.items()},
    )
    targets = create_local_df(
        spark,
        [(source, total, shares[source]) for source, total in source_sizes.items()],
        "source string, source_size long, target double",
    )
    with Workspace(spark) as workspace:
        queued = workspace.store(
            _compute_finish_times(sizes, targets, sum(source_sizes.values()), seed)
        )
        return Mix(sizes, targets, materialize(_merge_source_queues(queued, budget)))


def allocate_capped_shares(
    budget: int, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate ``budget`` by weight among the sources in ``caps``, redistributing any excess over a cap."""
    shares = dict.fromkeys(caps, 0.0)
    active_sources = sorted(
        (source for source in caps if weights[source]),
        key=lambda s: (caps[s] / weights[s], repr(s)),
    )
    remaining_weight = math.fsum(weights[source] for source in active_sources)
    for num_capped, source in enumerate(active_sources):
        if caps[source] * remaining_weight > budget * weights[source]:
            return shares | {
                uncapped: budget * weights[uncapped] / remaining_weight
                for uncapped in active_sources[num_capped:]
            }
        shares[source] = float(caps[source])
        budget -= caps[source]
        remaining_weight -= weights[source]
    return shares


def _compute_finish_times(
    sizes: DataFrame, targets: DataFrame, total_size: int, seed: int
) -> DataFrame:
    """Return ``(doc_id, epoch, size, finish_time)`` for each sample that starts before its source reaches its target.

    Running totals are computed over ranges of the shuffle key. A source's number of ranges is
    proportional to its share of the corpus.
    """
    eligible = lookup(sizes, broadcast(targets), "source", match_nulls=True).where(
        "size > 0 AND target > 0"
    )
    epochs = sequence(lit(0), ceil(col("target") / col("source_size")).cast("int") - 1)
    random_fraction = xxhash64("doc_id", "epoch", lit(seed)) / 2.0**64 + 0.5
    samples = eligible.withColumn("epoch", explode(epochs)).withColumn(
        "turn", col("epoch") + random_fraction
    )

    num_ranges = ceil(
        col("source_size")
        / max(total_size, 1)
        * _RANGES_PER_TASK
        * get_shuffle_partitions(sizes)
    )
    queued = scan_in_sections(
        samples,
        WindowScan(running={"served": col("size")}),
        keys=["source"],
        order=["turn", "doc_id"],
        section=floor(col("turn") * num_ranges),
    )
    selected = queued.where(col("served") - col("size") < col("target"))
    return selected.select(
        "doc_id", "epoch", "size", (col("served") / col("target")).alias("finish_time")
    )


def _merge_source_queues(queued: DataFrame, budget: int) -> DataFrame:
    """Sort all samples by finish time and keep those that end within the budget.

    Tokens are uniformly distributed over finish times 0 to 1, so equal-width ranges are balanced without sampling.
    """
    merged = scan_in_sections(
        queued,
        WindowScan(running={"token_end": col("size")}),
        keys=[],
        order=["finish_time", "doc_id", "epoch"],
        section=floor(
            least("finish_time", lit(1.0))
            * _RANGES_PER_TASK
            * get_shuffle_partitions(queued)
        ),
    )
    offset = col("token_end") - col("size")
    return merged.where(col("token_end") <= budget).select(
        *queued.columns, offset.alias("token_offset")
    )
