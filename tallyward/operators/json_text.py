"""Strict parsing of text that should be exactly one JSON object."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"


def build_object_parser_sql(json_column: str, schema: DataType) -> str:
    """Build the SQL generator expression used by `parse_objects`, which can also be used in a view."""
    # Spark ignores content after the first JSON value. To detect it, wrap the text in an array and require
    # exactly one element, followed by a sentinel that the text itself can't contain: its own checksum.
    checksum = f"string(xxhash64({json_column}))"
    wrapped = (
        f"""concat('{{"items":[', {json_column}, '],"seal":"', {checksum}, '"}}')"""
    )
    parsed = f"from_json({wrapped}, 'items array<{schema.simpleString()}>, seal string, fault string', {_JSON_OPTIONS})"
    record = (
        f"IF(size(json.items) = 1 AND json.seal = {checksum}, get(json.items, 0), NULL)"
    )
    result = f"named_struct('record', {record}, 'is_well_typed', json.fault IS NULL)"
    # The generator is an optimization barrier; without it, Catalyst would repeat the parsing in every filter.
    return f"inline(transform(array({parsed}), json -> {result}))"


def parse_objects(df: DataFrame, json_column: str, schema: DataType) -> DataFrame:
    """Parse `json_column` with `schema`, adding the `record` and `is_well_typed` columns.

    `record` is null unless the text is exactly one JSON object. A field of the wrong type is parsed
    as null and sets `is_well_typed` to false.
    """
    return df.selectExpr("*", build_object_parser_sql(json_column, schema))
