import hashlib
from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyward.functions import dates, keys, text
from tallyward.operators.json_text import parse_objects
from tallyward.schemas import INT, TEXT, build_schema
from tests.support.compare import collect_sorted_rows
from tests.support.rows import A, B, create_df, epoch_ms, parse_utc

# The malformed values are synthetic test data.
TEXT_CASES = {
    text.strict_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2025-02-29",
                "2025-1-1",
                "2025-01-01 ",
                "2025-01-01\n",
                "2025-01-01T00",
                "0000-01-01",
                None,
            ]
        ),
    },
    text.strict_amount: {
        "-012.50": -12.5,
        "7": 7.0,
        **dict.fromkeys(
            [
                "1,250.00",
                "1e3",
                "+1",
                ".5",
                "5.",
                " 1",
                "1\n",
                "1d",
                "NaN",
                "٣",
                "",
                None,
            ]
        ),
    },
    text.bare_letters: {
        "Nguyễn-O'Roe 2": "NGUYENOROE",
        "Đức Søre": "ĐUCSØRE",
        "Weiß": "WEISS",
        "": "",
        None: None,
    },
    text.digits_of: {"(555) 010-0001": "5550100001", "٣x": "", None: None},
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    df = create_df(spark, "value string", [(value,) for value in TEXT_CASES[function]])
    assert (
        dict(collect_sorted_rows(df.select("value", function("value").alias("result"))))
        == TEXT_CASES[function]
    )


def test_row_hash_preserves_null_position(spark):
    df = create_df(spark, "a string, b string, c string", [("é", None, "z")])
    assert (
        df.select(text.hash_row("a", "b", "c")).first()[0]
        == hashlib.sha256("é||z".encode()).hexdigest()
    )


def test_exactly_one_check_digit_passes_luhn(spark):
    df = create_df(
        spark, "number string", [(f"7992739871{digit}",) for digit in range(10)]
    )
    assert collect_sorted_rows(df.filter(text.passes_luhn(col("number"), 11))) == [
        ("79927398713",)
    ]


def test_converts_epoch_ms_to_utc_date(spark):
    expected = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        epoch_ms("0001-01-01"): date.min,
        epoch_ms("9999-12-31T23:59:59.999"): date.max,
        2**62: None,
    }
    df = create_df(spark, "value long", [(value,) for value in expected])
    assert (
        dict(
            collect_sorted_rows(
                df.select("value", dates.epoch_ms_date("value").alias("day"))
            )
        )
        == expected
    )


def test_converts_timestamp_to_utc_and_local_dates(spark):
    timestamp = dates.timestamp_literal(parse_utc("2025-03-09T17:00:00.5"))
    result = spark.range(1).select(
        dates.utc_date(timestamp),
        dates.local_date(timestamp),
        dates.format_utc_timestamp(timestamp),
    )
    assert tuple(result.first()) == (
        date(2025, 3, 9),
        date(2025, 3, 10),
        "2025-03-09 17:00:00",
    )


def test_global_keys(spark):
    df = create_df(
        spark,
        "datasource string, id string",
        [(A, "HOSP1HOSP1"), (B, "HOSP17"), (B, "H2-P"), (B, None)],
    )
    key_columns = [
        keys.global_key("id"),
        keys.patient_key("id"),
        keys.claim_patient_key("id"),
        keys.provider_key("id"),
    ]
    assert [tuple(row) for row in df.select(*key_columns).collect()] == [
        ("HA-HOSP1HOSP1", "HA-HA-", "HA-HA-", "HOSP1HOSP1"),
        ("HB-HOSP17", "HOSP17", "HA-7", "HOSP17"),
        ("HB-H2-P", "H2-P", "H2-P", "HB-P"),
        (None, None, None, None),
    ]


def test_parse_objects_accepts_only_single_json_object(spark):
    # Intentionally invalid input.
    invalid_lines = [
        "",
        "text",
        "null",
        "[]",
        '[{"n": 1}]',
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1},{"n": 2}',
        "{'n': 1}",
    ]
    lines = [
        *invalid_lines,
        '{"n": 1},null]} x',
        "{}",
        '{"n": "1"}',
        ' {"n": 1, "other": [{}]} ',
    ]
    parsed = parse_objects(
        create_df(spark, "line string", [(line,) for line in lines]),
        "line",
        build_schema(n=INT, t=TEXT),
    )
    assert {
        (row.line, row.record.n, row.is_well_typed)
        for row in parsed.filter("record IS NOT NULL").collect()
    } == {
        ("{}", None, True),
        ('{"n": "1"}', None, False),
        (' {"n": 1, "other": [{}]} ', 1, True),
    }
