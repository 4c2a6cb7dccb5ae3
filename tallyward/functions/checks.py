"""Row-level checks shared by several tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, expr, when


def any_null(columns: Iterable[str]) -> Column:
    return expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names of the conditions that evaluate to true."""
    return array_compact(
        array(*(when(conditions[name], name) for name in sorted(conditions)))
    )


def differing_fields(before: Column, after: Column, fields: Iterable[str]) -> Column:
    """Return the sorted names of the fields that differ between two structs, using null-safe equality."""
    return matching_condition_names(
        {field: ~before[field].eqNullSafe(after[field]) for field in fields}
    )


def empty_string_array() -> Column:
    return array().cast("array<string>")
