"""Column profiling for source tables and schema drift detection for landing files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    map_keys,
    regexp_replace,
    when,
)
from pyspark.sql.types import MapType

from tallyward import schemas
from tallyward.hospitals import HOSPITALS
from tallyward.operators.json_text import parse_objects
from tallyward.schemas import TEXT
from tallyward.sources.raw import RawTables

_LIVE_FILE_PATTERN = rf"\Alanding/({'|'.join(HOSPITALS)})/({'|'.join(schemas.SOURCE_TABLES)})/[^/]*\.json\z"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# JSON type by a value's first character, after every string is prefixed with 's'. Anything else is a number.
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def profile_columns(df: DataFrame, group_by: str, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts of nulls, distinct values and the most frequent value for each column in one pass."""
    dtypes = dict(df.dtypes)
    value_columns = {
        f"value_{index}": dtype
        for index, dtype in enumerate(sorted({dtypes[name] for name in columns}))
    }

    def build_stack_row(name: str) -> str:
        """Build a column's `stack` arguments. Each type has its own value column, so numbers compare numerically."""
        values = (
            f"`{name}`" if dtype == dtypes[name] else f"CAST(NULL AS {dtype})"
            for dtype in value_columns.values()
        )
        return ", ".join([f"'{name}'", *values])

    stack_sql = f"stack({len(columns)}, {', '.join(map(build_stack_row, columns))}) AS (column_name, {', '.join(value_columns)})"
    value_counts_df = (
        df.selectExpr(group_by, stack_sql)
        .groupBy(group_by, "column_name", *value_columns)
        .agg(count("*").alias("copies"))
    )
    is_null = expr(" AND ".join(f"{column} IS NULL" for column in value_columns))
    frequency = col("copies")
    return value_counts_df.groupBy(group_by, "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(is_null, frequency).otherwise(0)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(when(~is_null, frequency).otherwise(0)).alias("top_value_count"),
    )


def _build_map_sql(entries: dict[str, str]) -> str:
    return f"map({', '.join(f'{key!r}, {value!r}' for key, value in entries.items())})"


def _get_declared_types() -> Column:
    """Return a map of declared field names to JSON types for a row's `datasource` and `tablename`."""
    cases = []
    for (hospital, table), schema in schemas.SOURCE_SCHEMAS.items():
        types = {
            field.name: "string" if field.dataType == TEXT else "number"
            for field in schema
        }
        cases.append(
            f"WHEN datasource = '{hospital}' AND tablename = '{table}' THEN {_build_map_sql(types)}"
        )
    return expr(f"CASE {' '.join(cases)} END")


def _count_line_schemas(lines_df: DataFrame) -> DataFrame:
    """Count each table's lines by their sequence of field `names` and JSON `types`."""
    # Prefix strings first: "12" and 12 would be indistinguishable once parsed into a map of strings.
    prefixed_df = lines_df.filter(col("file_path").rlike(_LIVE_FILE_PATTERN)).select(
        expr("split_part(file_path, '/', 2) AS datasource"),
        expr("split_part(file_path, '/', 3) AS tablename"),
        regexp_replace("line_text", _JSON_STRING_PATTERN, '"s$1"').alias("marked"),
    )
    json_type_sql = f"IF(value IS NULL, 'null', coalesce({_build_map_sql(_JSON_TYPES)}[left(value, 1)], 'number'))"
    parsed_df = parse_objects(prefixed_df, "marked", MapType(TEXT, TEXT)).filter(
        "record IS NOT NULL AND is_well_typed"
    )
    line_schemas_df = parsed_df.selectExpr(
        "datasource",
        "tablename",
        "transform(map_keys(record), name -> substr(name, 2)) AS names",
        f"transform(map_values(record), value -> {json_type_sql}) AS types",
    )
    return line_schemas_df.groupBy(*line_schemas_df.columns).agg(
        count("*").alias("lines")
    )


def detect_schema_drift(lines_df: DataFrame) -> DataFrame:
    """Compare fields and JSON types in the live files' lines (`file_path`, `line_text`) with the declared schemas."""
    # Search from the end, because the last occurrence of a duplicate field takes precedence.
    json_type_sql = "coalesce(get(reverse(types), int(array_position(reverse(names), field_name)) - 1), 'missing')"
    fields_df = (
        _count_line_schemas(lines_df)
        .withColumn("declared", _get_declared_types())
        .withColumn("field_name", explode(array_union("names", map_keys("declared"))))
        .withColumns(
            {
                "json_type": expr(json_type_sql),
                "declared_type": expr("declared[field_name]"),
            }
        )
    )
    drift = (
        when(isnull("declared_type"), "UNDECLARED")
        .when(col("json_type") == "missing", "MISSING")
        .when(expr("json_type NOT IN ('null', declared_type)"), "WRONG_TYPE")
        .otherwise("NONE")
    )
    group_columns = ["datasource", "tablename", "field_name", "json_type"]
    counts_df = fields_df.groupBy(*group_columns, "declared_type").agg(
        F.sum("lines").alias("line_count")
    )
    return counts_df.select(*group_columns, "line_count", drift.alias("drift"))


def transactions_column_profile(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Profile nulls, cardinality and skew for every column of the raw transactions, per hospital."""
    extracts_df = RawTables(spark, raw_folder).extracts("transactions")
    return profile_columns(extracts_df, "datasource", schemas.TRANSACTIONS.names)


def landing_schema_drift(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compare the fields and JSON types found in the landing files with the declared schemas."""
    return detect_schema_drift(RawTables(spark, raw_folder).landing_lines())
