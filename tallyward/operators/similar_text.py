"""Candidate generation for strings within edit distance 2, with no cross join and no false negatives.

Split the shorter of two such strings into segments: the edits affect at most two of them. After
deleting those, the remainder also occurs in the other string: the part before them as its prefix, the
part after them as its suffix, and the part between them shifted by at most one position. Each string
therefore gets a signature for every pair of deleted segments, and only strings that share a signature
are compared. With three segments this is the Pass-Join filter (Li et al., 2011); more segments make
signatures more selective.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline

MAX_EDITS = 2


def _segment_deletion_variants(num_segments: int, as_longer: bool) -> Column:
    """Return an array of structs: the two deleted segments, the length difference and the middle part's shift."""
    variants = []
    for first, second in combinations(range(num_segments), 2):
        for length_diff in range(MAX_EDITS + 1 if as_longer else 1):
            can_shift = as_longer and second > first + 1
            shifts = (
                [shift for shift in (-1, 0, 1) if length_diff - shift <= 1]
                if can_shift
                else [0]
            )
            variants += [
                f"struct({first}, {second}, {length_diff}, {shift})" for shift in shifts
            ]
    return expr(f"array({', '.join(variants)})")


def generate_signatures(
    df: DataFrame,
    text_column: str,
    blocking_key: Sequence[str],
    num_segments: int,
    as_longer: bool,
) -> DataFrame:
    """Explode each row into one row per `signature` of `text_column`, as the shorter or longer string of a pair.

    Two rows with the same `blocking_key` values and strings within edit distance 2 share at least
    one signature, provided that both use the same `num_segments`.
    """
    variants = inline(_segment_deletion_variants(num_segments, as_longer)).alias(
        "_first", "_second", "_excess", "_shift"
    )

    def offset_sql(segment: str) -> str:
        return (
            f"int((length({text_column}) - _excess) * ({segment}) DIV {num_segments})"
        )

    prefix = f"left({text_column}, {offset_sql('_first')})"
    middle_start = offset_sql("_first + 1")
    middle_end = offset_sql("_second")
    middle = f"substr({text_column}, {middle_start} + _shift + 1, {middle_end} - {middle_start})"
    suffix = f"substr({text_column}, {offset_sql('_second + 1')} + _excess + 1)"
    hash_inputs = [
        *blocking_key,
        f"length({text_column}) - _excess",
        "_first",
        "_second",
        prefix,
        middle,
        suffix,
    ]
    exploded_df = df.select("*", variants).filter(f"length({text_column}) >= _excess")
    return exploded_df.selectExpr(
        *df.columns, f"xxhash64({', '.join(hash_inputs)}) AS signature"
    )
