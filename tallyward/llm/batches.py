"""Arrow UDF helpers that process batches in size-bounded slices, regardless of the session's batch size."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyward.shipping import ship_library

SLICE_BYTES = 4 << 20


def iter_slices(
    columns: Sequence[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[Sequence[pa.Array]]:
    """Yield consecutive slices of equal-length columns. Only a single-row slice can exceed `max_bytes`."""
    num_rows = len(columns[0])
    if num_rows <= 1 or sum(column.nbytes for column in columns) <= max_bytes:
        yield columns
    else:
        yield from iter_slices(
            [column[: num_rows // 2] for column in columns], max_bytes
        )
        yield from iter_slices(
            [column[num_rows // 2 :] for column in columns], max_bytes
        )


def make_batch_udf(
    spark: SparkSession,
    func: Callable[..., Sequence],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF. It takes a list per column and returns a value of SQL type `return_type` per row."""
    ship_library(spark)
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column.to_pylist() for column in chunk))
            for chunk in iter_slices(columns, max_bytes)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    apply.__name__ = func.__name__
    return arrow_udf(apply, sql_type)
