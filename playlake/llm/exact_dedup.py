"""Exact deduplication of incoming batches against a persistent index of text digests."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    lower,
    sha2,
    struct,
    unhex,
)

from playlake.llm.commits import CommitLog
from playlake.llm.tables import annotate, select_texts_with_id
from playlake.operators.joins import lookup
from playlake.sources.scratch import Workspace, materialize

# A commit whose id has this prefix contains the entries of all earlier commits.
_COMPACTION_MARKER = "(compaction)"


class DigestIndex:
    """The SHA-256 of every text seen so far, stored as a Parquet table bucketed and sorted by digest.

    Each batch is reduced to its distinct digests, partitioned into the same buckets and sort-merge
    joined with the index. Neither the texts nor the index are ever shuffled, and duplicates are
    combined map-side.

    ``buckets`` is fixed when the index is created and defaults to the session's shuffle partition count.
    Aim for about ten million texts per bucket. The directory is self-describing, so no metastore is needed.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._log = CommitLog(spark, path)
        layout_path = f"{self._log.root}/layout.json"
        if not self._log.files.exists(layout_path):
            shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._log.files.create_json(
                layout_path, {"buckets": buckets or shuffle_partitions}
            )
        self.buckets = self._log.files.read_json(layout_path)["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {path} has {self.buckets} buckets, not {buckets}"
            )

    def add(self, documents: DataFrame, batch_id: str) -> DataFrame:
        """Index the batch's unseen texts and return ``(doc_id, keep_id, group_size, kept, text_sha256)`` per row.

        If a text appeared in an earlier batch, that batch's document is retained. Otherwise the largest
        ``doc_id`` is retained. ``group_size`` counts this batch's rows with the same text. Replaying a
        committed batch is idempotent: it appends nothing and returns the same result.

        Texts are compared without normalization, and null is treated as empty. Rows without an id are
        ignored, and identical rows get identical results.
        """
        if batch_id.startswith(_COMPACTION_MARKER):
            raise ValueError(f"a batch id may not begin with {_COMPACTION_MARKER!r}")
        with Workspace(self._spark) as workspace:
            digests = workspace.store(
                select_texts_with_id(documents).select(
                    "doc_id", _text_digest().alias("digest")
                )
            )
            groups = workspace.store(
                digests.groupBy("digest").agg(
                    F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
                )
            )
            if batch_id not in (committed_batches := self._log.batches()):
                candidates = groups.select(
                    "digest", "keep_id", lit(len(committed_batches)).alias("batch")
                )
                self._commit(batch_id, lambda entries: self.unseen(candidates, entries))

            is_new = col("batch") == self._log.batches().index(batch_id)
            with self.entries() as entries:
                canonical_docs = groups.drop("keep_id").join(
                    entries.hint("merge"), "digest", "left"
                )
                canonical_docs, metrics = workspace.store_measured(
                    canonical_docs, unknown=count_if(isnull("keep_id"))
                )
            if metrics["unknown"]:
                raise ValueError(
                    f"batch {batch_id!r} was already committed with other texts"
                )
            results = lookup(digests, canonical_docs, "digest").select(
                "doc_id",
                "keep_id",
                "group_size",
                (is_new & (col("doc_id") == col("keep_id"))).alias("kept"),
                lower(F.hex("digest")).alias("text_sha256"),
            )
            return materialize(results)

    def deduplicate(self, documents: DataFrame, batch_id: str) -> DataFrame:
        """``add`` the batch and annotate each row with ``keep_id`` and ``kept``. Rows without an id are not kept."""
        join_key = struct(
            col("doc_id").cast("long").alias("doc_id"), _text_digest().alias("digest")
        )
        results = self.add(documents, batch_id).select(
            struct("doc_id", unhex("text_sha256").alias("digest")).alias("row"),
            "keep_id",
            "kept",
        )
        return annotate(
            documents,
            materialize(results.distinct()),
            join_key,
            lambda result: {
                "keep_id": result["keep_id"],
                "kept": coalesce(result["kept"], lit(False)),
            },
        )

    def compact(self) -> list[str]:
        """Compact the index to one file per bucket, without a shuffle. Results are unchanged, including for replays.

        Returns the directories that the index no longer reads. The caller should delete them once
        active readers have finished.
        """
        if len(self._live_commits()) > 1:
            # Digests are already unique, but grouping by them makes a single task read each bucket.
            commit_id = f"{_COMPACTION_MARKER} {len(self._log.batches())}"
            self._commit(commit_id, lambda entries: entries.dropDuplicates(["digest"]))
        live_commits = set(self._live_commits())
        return self._log.folders(
            [commit for commit in self._log.batches() if commit not in live_commits]
        )

    @contextmanager
    def entries(self) -> Iterator[DataFrame]:
        """Yield the bucketed table ``(digest, keep_id, batch)``.

        ``batch`` is the zero-based index of the commit that added the text.
        """
        self._log.files.ensure_folder(self._log.data)
        with self._table_at(self._log.data, "PARTITIONED BY (part int)") as table:
            if folders := self._log.folders(self._live_commits()):
                partition_specs = (
                    f"PARTITION (part = {n}) LOCATION {_quote_sql_string(folder)}"
                    for n, folder in enumerate(folders)
                )
                self._spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_specs)}")
            yield self._spark.table(table).drop("part")

    def unseen(self, groups: DataFrame, entries: DataFrame) -> DataFrame:
        """Anti-join ``groups`` against the index's ``entries`` on ``digest``, with one task per bucket."""
        return groups.repartition(self.buckets, "digest").join(
            entries.hint("merge"), "digest", "left_anti"
        )

    def _live_commits(self) -> list[str]:
        """Return the latest compaction, if any, and all batches committed since."""
        commits = self._log.batches()
        return commits[
            max(
                (
                    n
                    for n, name in enumerate(commits)
                    if name.startswith(_COMPACTION_MARKER)
                ),
                default=0,
            ) :
        ]

    def _commit(
        self, commit_id: str, build_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        with self._log.committing(
            commit_id
        ) as folder, self.entries() as entries, self._table_at(folder) as table:
            build_rows(entries).write.insertInto(table)

    @contextmanager
    def _table_at(self, folder: str, partition_clause: str = "") -> Iterator[str]:
        """Temporarily register a bucketed table at ``folder`` and yield its name.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table} (digest binary, keep_id long, batch int) USING parquet {partition_clause} "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {_quote_sql_string(folder)}"
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
