"""Catalog views over stored tables.

A view resolves its table's latest commit at query time, so it reflects later loads, including those from other
sessions. Spark prunes the folders of superseded and uncommitted writes before reading any data.
"""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from tallyward.storage.files import Files
from tallyward.storage.table import SCHEMA_WRITE, Table
from tallyward.storage.workspace import create_empty_df


def define_view(table: Table, view_name: str, revised_by: Sequence[str] = ()) -> None:
    """Create or replace a view of a table's current rows. Tables that use `revise` need their keys in `revised_by`."""
    head = table.head()
    schema = StructType.fromJson(head.schema)
    partition_by = head.partition_columns
    _write_schema_file(table, schema, partition_by)
    path = table.path.replace("`", "``")
    columns = ", ".join(f"`{column}`" for column in schema.names)
    cast_columns = ", ".join(
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    folder_expr = " || '/' || ".join(
        f"'{column}=' || `{column}`" for column in ["write", *partition_by]
    )

    def build_scan_sql(commit_field: str) -> str:
        commit_expr = f"from_json(max_by(value, _metadata.file_name), '{commit_field} array<string>')"
        folders_sql = f"SELECT {commit_expr}.{commit_field} FROM text.`{path}/commits`"
        return f"(SELECT {cast_columns}, write FROM parquet.`{path}/data` WHERE array_contains(({folders_sql}), {folder_expr}))"

    query = f"SELECT {columns} FROM {build_scan_sql('folders')}"
    if revised_by:
        keys = ", ".join(revised_by)
        has_null_key = " OR ".join(f"{key} IS NULL" for key in revised_by)
        ranked_sql = f"SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY write DESC) AS _age FROM {build_scan_sql('revisions')}"
        query += f" ANTI JOIN {build_scan_sql('revisions')} USING ({keys})"
        query += f" UNION ALL SELECT {columns} FROM ({ranked_sql}) WHERE _age = 1 OR {has_null_key}"
    table.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")


def _write_schema_file(
    table: Table, schema: StructType, partition_by: Sequence[str]
) -> None:
    """Write a schema-only Parquet file, if missing, so Spark SQL can infer the schema even for an empty table."""
    folder = "/".join(
        [
            table.path,
            "data",
            SCHEMA_WRITE,
            *(f"{column}=none" for column in partition_by),
        ]
    )
    if not Files(table.spark).file_names(folder, ".parquet"):
        create_empty_df(table.spark, schema).drop(*partition_by).write.parquet(
            folder, "append"
        )
