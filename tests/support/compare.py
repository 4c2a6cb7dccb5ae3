"""Helpers for comparing job output with expected rows or reference SQL, ignoring row order."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            ),
            strict=True,
        )
    )


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort by non-float columns first so that rounding differences can't misalign the compared rows."""

    def sort_key(row):
        non_float_key = repr(
            [None if isinstance(value, float) else value for value in row]
        )
        return non_float_key, [
            (index, round(value, 4))
            for index, value in enumerate(row)
            if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, converting timestamps to naive UTC."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def run_sql(query: str, raw_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each raw table registered as a view of the same name."""
    with duckdb.connect() as connection:
        for table_path in Path(raw_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(query: str, raw_dir: str | Path) -> list[tuple]:
    return _to_tuples(run_sql(query, raw_dir))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_matches_sql(df: DataFrame, query: str, raw_dir: str | Path) -> None:
    actual = df.toArrow()
    expected = run_sql(query, raw_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} for {_column_types(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def read_parquet_as_text(directory: Path) -> str:
    """Return the rows and key-value metadata of all Parquet part files under a directory as text."""
    files = map(pq.ParquetFile, directory.rglob("part-*.parquet"))
    return "\n".join(
        f"{file.read().to_pylist()} {file.metadata.metadata}" for file in files
    )
