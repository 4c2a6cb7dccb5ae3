"""Tests for bronze CSV ingestion. The malformed lines and values are synthetic."""

import pytest

from tallyward import schemas
from tallyward.bronze import csv_tables
from tallyward.sources.csv_files import read_csv
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import A, B, claim, cpt_code, parse_utc, write_csv, write_lines

SINGLE_LINE_STRINGS = [
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    "#comment",
    "é😀",
    "null",
]


@pytest.mark.parametrize(
    "texts",
    [SINGLE_LINE_STRINGS, [*SINGLE_LINE_STRINGS, "two\nlines", "dos\r\nlines", "\n"]],
)
def test_csv_strings_round_trip(spark, tmp_path, texts):
    schema = schemas.build_string_schema("first", "last")
    write_csv(
        tmp_path / "a b+%41.csv",
        schema,
        [{"first": text, "last": text} for text in [*texts, ""]],
    )
    expected = [(text, text, "a b+%41.csv") for text in [*texts, None]]
    assert_same_rows(
        collect_sorted_rows(read_csv(spark, str(tmp_path), schema)), expected
    )


def test_csv_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    write_csv(
        tmp_path / "claims.csv",
        schemas.CLAIMS,
        [claim(f"C{i}", copay="1,0") for i in range(100)],
    )
    write_csv(
        tmp_path / "other.csv", schemas.CLAIMS, [claim("C100", copay="two\nlines")]
    )
    claims_df = read_csv(session, str(tmp_path), schemas.CLAIMS)
    assert claims_df.rdd.getNumPartitions() > 4
    assert sorted(collect_sorted_rows(claims_df, "claimid")) == sorted(
        (f"C{i}",) for i in range(101)
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_header_validation_ignores_case_but_enforces_column_order(
    spark, tmp_path, multiline
):
    schema = schemas.build_string_schema("first", "last")
    write_lines(tmp_path / "sound.csv", "\ufeffFirst,LAST\r", "a,b\r")
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), schema, multiline)) == [
        ("a", "b", "sound.csv")
    ]
    write_lines(tmp_path / "swapped.csv", "last,first", "b,a")
    with pytest.raises(Exception, match="swapped.csv"):
        read_csv(spark, str(tmp_path), schema, multiline).collect()


def test_claim_source_system_is_derived_from_file_name_only(warehouse, tmp_path):
    claims_dir = tmp_path / "hospital1_uploads"
    for file_name in ("hospital1_a.csv", "hospital1_b.csv", "Hospital1_c.csv"):
        write_csv(
            claims_dir / file_name, schemas.CLAIMS, [claim(), claim(), claim(None)]
        )
    claims_df = csv_tables.load_claims(warehouse, str(claims_dir))
    assert collect_sorted_rows(claims_df, "claimid", "_source_system") == [
        ("C1", A),
        ("C1", B),
        (None, A),
        (None, B),
    ]


def test_cpt_code_load_overwrites_table(warehouse, tmp_path):
    for code in ("10001", "00100"):
        write_csv(
            tmp_path / "codes/release.csv",
            schemas.CPT_CODES,
            [cpt_code(code), cpt_code(code)],
        )
        csv_tables.load_cpt_codes(warehouse, str(tmp_path / "codes"))
    assert collect_sorted_rows(
        warehouse.read(csv_tables.CPT_CODES_TABLE), "cpt_codes"
    ) == [("00100",)]


def test_loads_claim_files_that_spark_treats_as_hidden(spark, warehouse, tmp_path):
    for file_name in ("_hospital1.csv", ".other.CSV", "plain.csv"):
        write_csv(tmp_path / "claims" / file_name, schemas.CLAIMS, [claim(file_name)])
    (tmp_path / "claims/_SUCCESS").touch()
    claims_df = csv_tables.load_claims(warehouse, str(tmp_path / "claims"))
    assert collect_sorted_rows(claims_df, "claimid", "_source_system") == [
        (".other.CSV", B),
        ("_hospital1.csv", A),
        ("plain.csv", B),
    ]
    assert (
        read_csv(spark, str(tmp_path / "claims"), schemas.CLAIMS)
        .filter("file_name = claimid")
        .count()
        == 3
    )


def test_multiline_detection_scans_only_new_or_modified_claim_files(
    warehouse, tmp_path
):
    write_csv(
        tmp_path / "claims/old.csv", schemas.CLAIMS, [claim("C1", copay="two\nlines")]
    )
    for copay in ("1", "now\nthree\nlines"):
        write_csv(
            tmp_path / "claims/changed.csv", schemas.CLAIMS, [claim("C2", copay=copay)]
        )
        claims_df = csv_tables.load_claims(warehouse, str(tmp_path / "claims"))
    assert collect_sorted_rows(claims_df, "claimid", "copay") == [
        ("C1", "two\nlines"),
        ("C2", "now\nthree\nlines"),
    ]
    assert warehouse.read("control/csv_files").count() == 3
