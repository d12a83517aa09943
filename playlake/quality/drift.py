"""Schema drift detection: compare the contents of staged files with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from playlake.schemas import get_dataset

# Matches a complete JSON string, or more than 18 consecutive digits outside a string.
_STRING_OR_LONG_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|([0-9]{18})[0-9]++'

# Maps Spark type names to JSON types. Unlisted types are decimals and doubles.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "integer",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def profile_json_fields(lines: DataFrame, dataset_name: str) -> DataFrame:
    """Count a dataset's records and files by top-level field and JSON type.

    Takes rows of ``(path, line)`` and ignores lines that are not JSON objects. ``declared_type`` is null
    for fields missing from the dataset's schema, whose values are therefore dropped on read.
    """
    # Integers wider than 64 bits would be parsed as decimals. Only the type matters, so truncate them.
    line = col("line")
    truncated = when(
        line.rlike("[0-9]{19}"), regexp_replace(line, _STRING_OR_LONG_NUMBER, "$1$2")
    ).otherwise(line)
    field_map = try_variant_get(try_parse_json(truncated), "$", "map<string, variant>")
    fields = lines.select("path", explode(field_map).alias("field", "value"))

    by_field_and_type = fields.groupBy(
        "field", _infer_json_type(col("value")).alias("json_type")
    )
    counts = by_field_and_type.agg(
        count("*").alias("records"), count_distinct("path").alias("files")
    )
    declared_types = {
        field.name: field.dataType.simpleString()
        for field in get_dataset(dataset_name).schema
    }
    return counts.select(
        lit(dataset_name).alias("dataset"),
        "field",
        "json_type",
        _map_lookup(col("field"), declared_types).alias("declared_type"),
        "records",
        "files",
    )


def _infer_json_type(value: Column) -> Column:
    spark_type = substring_index(
        coalesce(schema_of_variant(value), lit("VOID")), "<", 1
    )
    return coalesce(_map_lookup(spark_type, _JSON_TYPES), lit("float"))


def _map_lookup(key: Column, mapping: dict[str, str]) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )
