"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    least,
    lit,
    octet_length,
    zeroifnull,
)

from playlake.llm.commits import CommitLog
from playlake.session import create_local_df

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_documents", "n_tokens", "n_bytes")
# The standard pre-tokenization pattern for byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_tokens long, n_bytes long"
_LONG_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{1000,}")
_LONG_TEXT_THRESHOLD = 100_000


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary for ``tiktoken`` (``.tiktoken``), ``tokenizers`` (``.json``) or ``sentencepiece`` (``.model``)."""

    file_name: str
    content: bytes
    split_pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, split_pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Read a local vocabulary file. Its content is serialized with the job, so executors don't need the path."""
        if Path(path).suffix not in _LOADERS:
            raise ValueError(f"{path} must end in one of {', '.join(_LOADERS)}")
        return cls(Path(path).name, Path(path).read_bytes(), split_pattern)

    @property
    def version(self) -> str:
        """An identifier that changes with the vocabulary, so incompatible counts are never aggregated together."""
        return f"{self.file_name}@{hashlib.sha256(self.content + self.split_pattern.encode()).hexdigest()[:12]}"

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function. It adds no special tokens and treats any in the input as ordinary text."""
        return _LOADERS[Path(self.file_name).suffix](self)


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``(doc_id, source, lang, tokenizer, n_tokens, n_bytes)`` for every row. Null text counts as empty."""

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = tokenizer.counter()
        for texts in batches:
            raw_texts = texts.cast(pa.large_binary()).fill_null(b"")
            yield pa.array(
                [count(text.as_py().decode(errors="replace")) for text in raw_texts],
                pa.int64(),
            )

    return documents.select(
        "doc_id",
        "source",
        "lang",
        lit(tokenizer.version).alias("tokenizer"),
        count_tokens_udf("text").alias("n_tokens"),
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas for inserted documents from the output of ``count_tokens``."""
    return _build_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents. ``counts`` must match the counts they were inserted with."""
    return _build_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas for documents whose count, source, language or tokenizer has changed."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenLedger:
    """Persisted totals, updated incrementally from batches of deltas without rescanning earlier documents.

    Each commit writes a full snapshot of the rollup, one row per group, so every earlier version stays readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = CommitLog(spark, path)

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return the totals by ``GROUP_COLUMNS`` after batch ``as_of`` (default: latest); empty before any commit."""
        batch_ids = self._log.batches()[-1:] if as_of is None else [as_of]
        if not batch_ids:
            return create_local_df(self._spark, [], _TOTALS_SCHEMA)
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            *self._log.folders(batch_ids)
        )

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch atomically and idempotently. If its id is already committed, return False without reading it.

        Can be used as a streaming ``foreachBatch`` callback. A null source or language forms its own group,
        duplicate rows are all counted, and groups whose totals are all zero are dropped. Deleting counts
        that were never inserted raises ``ValueError`` if it leaves a group's totals invalid.
        """
        if str(batch_id) in self._log.batches():
            return False
        grouped = (
            self.totals()
            .unionByName(deltas.select(*GROUP_COLUMNS, *MEASURE_COLUMNS))
            .groupBy(*GROUP_COLUMNS)
        )
        updated_totals = grouped.agg(
            *(F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS)
        )
        with self._log.committing(str(batch_id)) as batch_dir:
            updated_totals.where(greatest(*map(F.abs, MEASURE_COLUMNS)) > 0).write.mode(
                "append"
            ).parquet(batch_dir)
            snapshot = self._spark.read.schema(_TOTALS_SCHEMA).parquet(batch_dir)
            if invalid_row := snapshot.where(
                (least(*MEASURE_COLUMNS) < 0) | (col("n_documents") == 0)
            ).first():
                raise ValueError(
                    f"batch {batch_id!r} removes counts that the ledger doesn't hold: {invalid_row}"
                )
        return True


def _build_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measures = {
        "n_documents": lit(1),
        "n_tokens": zeroifnull("n_tokens"),
        "n_bytes": zeroifnull("n_bytes"),
    }
    return counts.select(
        *GROUP_COLUMNS,
        *((sign * value).cast("long").alias(name) for name, value in measures.items()),
    )


def _load_tiktoken_counter(tokenizer: Tokenizer) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, tokenizer.content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=tokenizer.split_pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def count(text: str) -> int:
        # Pre-split at huge whitespace runs, where the lookahead overflows the regex engine. The pattern splits there anyway.
        whitespace_runs = (
            _LONG_WHITESPACE_PATTERN.finditer(text)
            if len(text) > _LONG_TEXT_THRESHOLD
            else ()
        )
        boundaries = [
            0,
            *(run.end() - 1 for run in whitespace_runs if run.end() < len(text)),
            len(text),
        ]
        return sum(
            len(encoding.encode_ordinary(text[start:stop]))
            for start, stop in zip(boundaries, boundaries[1:])
        )

    return count


def _load_huggingface_counter(tokenizer: Tokenizer) -> Callable[[str], int]:
    import tokenizers

    hf_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    hf_tokenizer.encode_special_tokens = True
    return lambda text: len(hf_tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(tokenizer: Tokenizer) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}
