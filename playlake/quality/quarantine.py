"""Validate staged lines and quarantine those that fail to parse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from playlake.errors import VerificationError
from playlake.operators.partitioning import union_all
from playlake.schemas import LONG, STRING, Table, get_dataset, schema_of
from playlake.session import run_concurrently
from playlake.sources.json_lines import is_blank, parse_lines
from playlake.sources.lake import Lake
from playlake.sources.staging import parsed_once, with_line_numbers

BAD_RECORDS = Table(
    "bad_records",
    schema_of(dataset=STRING, path=STRING, line_no=LONG, reason=STRING, line=STRING),
)


def get_valid_records_table(dataset_name: str) -> Table:
    """Return the table for a dataset's valid records, named so the output can be used as a data folder."""
    return Table(f"{dataset_name}.parquet", get_dataset(dataset_name).schema)


def quarantine_lines(
    lake: Lake, lines_by_dataset: Mapping[str, DataFrame]
) -> DataFrame:
    """Write each dataset's valid records, and quarantine bad lines with their source and failure reason.

    ``lines_by_dataset`` maps dataset names to their ``staged_lines``. Raises ``VerificationError`` if the
    number of rows written differs from the number of non-blank lines. Returns the quarantined lines.
    """
    with parsed_once(
        *(_validate_lines(df, name) for name, df in lines_by_dataset.items())
    ) as parsed_dfs:
        validated = dict(zip(lines_by_dataset, parsed_dfs))
        tables = {
            get_valid_records_table(name): _select_valid_records(df)
            for name, df in validated.items()
        }
        tables[BAD_RECORDS] = union_all(
            _select_bad_records(df, name) for name, df in validated.items()
        ).hint("rebalance")
        non_blank = union_all(df.select("blank") for df in parsed_dfs).where(
            ~col("blank")
        )
        read_count, reports = run_concurrently(
            lake.spark, non_blank.count, lambda: lake.replace(tables)
        )
    if read_count != (written_count := sum(report.rows_written for report in reports)):
        raise VerificationError(
            f"{read_count} lines were read, but {written_count} were stored as good or bad"
        )
    return lake.read(BAD_RECORDS)


def _validate_lines(lines: DataFrame, dataset_name: str) -> DataFrame:
    """Parse each line into a record and validation result, keeping the raw text only for invalid lines."""
    line_if_invalid = when(col("reason").isNotNull(), col("line"))
    return parse_lines(lines, dataset_name).withColumns(
        {"blank": is_blank(), "line": line_if_invalid}
    )


def _select_valid_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(~col("blank") & col("reason").isNull()).select("record.*")


def _select_bad_records(validated_df: DataFrame, dataset_name: str) -> DataFrame:
    invalid_df = validated_df.where(~col("blank") & col("reason").isNotNull())
    return with_line_numbers(invalid_df.drop("record"), validated_df).withColumn(
        "dataset", lit(dataset_name)
    )
