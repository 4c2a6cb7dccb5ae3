"""Small test corpora and helpers. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyward.storage.workspace import create_control_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th e an ing er on re wh sh ou ly ed".split(),
    "de": "sch ung ei ch keit ver ü ö tz pf au ge".split(),
    "ru": "ст но ен то ов ра ко ли ть ый ж щ".split(),
}


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(n_words)
        )
        + "."
    )


# Covers nulls in every column, blank and very long texts, a duplicate row, and two texts with the same ID.
EDGE_CASE_DOCUMENTS = [
    (1001, None, "en", "a"),
    (1002, "", None, "a"),
    (1003, " \t\n\x0b\x0c\r", "en", None),
    (1004, "Word", "en", "b"),
    (1005, "ÄÖ  two\u00a0WORDS 😀", None, None),
    (1006, generate_text(1006, 70_000), "en", "b"),
    (1007, generate_text(1007), "en", "a"),
    (1007, generate_text(1007), "en", "a"),
    (1008, generate_text(1008), "en", "c"),
    (1008, generate_text(1009), "en", "c"),
    (None, generate_text(1010), "en", "c"),
    (-(2**63), generate_text(1011), "en", None),
]


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    return create_control_df(spark, rows, StructType.fromDDL(schema)).repartition(
        partitions
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in names})


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))
