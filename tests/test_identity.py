"""Tests for patient matching and masking. All names and numbers are synthetic."""

import re
from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from tallyward.identity.duplicates import find_similar_records
from tallyward.identity.masking import patients_masked_export
from tallyward.identity.master_index import patient_master_index
from tallyward.sources.raw import RawTables
from tallyward.sql_definitions import expand_references
from tests.support.brute_force import merge_overlapping_sets, edit_distance
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    read_parquet_as_text,
)
from tests.support.rows import parse_date, patient, write_raw_tables


def get_current_patients(folder, columns):
    return fetch_sql_rows(
        expand_references(
            f"SELECT datasource || ':' || patientid, {columns} FROM ${{current_patients}}"
        ),
        folder,
    )


def expected_index(folder):
    def normalize_identifier(text, length):
        digits = re.sub("[^0-9]", "", text or "")
        return digits if len(digits) == length and len(set(digits)) > 1 else None

    records_by_key = defaultdict(set)
    for record_id, ssn, phone, dob in get_current_patients(
        folder, "ssn, phonenumber, date_of_birth"
    ):
        for match_key in [
            (record_id,),
            (normalize_identifier(ssn, 9),),
            (normalize_identifier(phone, 10), dob),
        ]:
            if all(match_key):
                records_by_key[match_key].add(record_id)
    return [
        (
            record_id,
            min(cluster),
            len(cluster),
            len({member.partition(":")[0] for member in cluster}),
        )
        for cluster in merge_overlapping_sets(records_by_key.values())
        for record_id in cluster
    ]


def expected_pairs(folder):
    records_by_dob = defaultdict(list)
    for record_id, dob, *names in sorted(
        get_current_patients(folder, "date_of_birth, firstname, lastname")
    ):
        names = [(name or "").strip(" ").upper() for name in names]
        if all(names) and dob not in (None, parse_date("1900-01-01")):
            records_by_dob[dob].append((record_id, names))
    pairs = (
        (left, right, dob, sum(map(edit_distance, left_names, right_names)))
        for dob, records in records_by_dob.items()
        for (left, left_names), (right, right_names) in combinations(records, 2)
    )
    return [pair for pair in pairs if pair[3] <= 2]


@pytest.fixture(params=["sample", "odd"])
def session_and_folder(request, spark, skewed_spark, sample_tables, odd_folder):
    return (
        (spark, str(sample_tables / "sf0.01"))
        if request.param == "sample"
        else (skewed_spark, odd_folder)
    )


def test_master_index(session_and_folder):
    session, folder = session_and_folder
    assert_same_rows(
        collect_sorted_rows(patient_master_index(session, folder)),
        expected_index(folder),
    )


def test_similar_records(session_and_folder):
    session, folder = session_and_folder
    assert_same_rows(
        collect_sorted_rows(
            find_similar_records(RawTables(session, folder).current("patients"))
        ),
        expected_pairs(folder),
    )


def test_similar_records_with_same_birth_date_and_many_duplicate_names(
    skewed_spark, tmp_path
):
    rng = Random(4)

    def generate_name():
        return "".join(rng.choices("abé", k=rng.randint(1, 6)))

    random_patients = [
        patient(f"P{i}", firstname=generate_name(), lastname=generate_name())
        for i in range(250)
    ]
    same_name_patients = [
        patient(f"P{i}", firstname="ab", lastname=" Ba") for i in range(270)
    ]
    folder = write_raw_tables(
        tmp_path, patients_a=random_patients, patients_b=same_name_patients
    )
    actual = find_similar_records(
        RawTables(skewed_spark, folder).current("patients"), crowd_size=100
    )
    assert_same_rows(collect_sorted_rows(actual), expected_pairs(folder))


def test_masked_export_links_hospitals_without_leaking_identifiers_or_salt(
    spark, tmp_path, root
):
    tables = {
        "patients_a": [patient(ssn="900-11-2222")],
        "patients_b": [patient("HOSP2001", ssn="900112222")],
    }
    exported = patients_masked_export(
        spark,
        write_raw_tables(tmp_path / "raw", **tables),
        str(root),
        salt="made-up salt",
    )
    assert (
        len(set(collect_sorted_rows(exported, "ssn_token"))) == 1
        and len(set(collect_sorted_rows(exported, "patient_token"))) == 2
    )
    assert not re.search(
        "made-up salt|HOSP|900112222|Doe|Test Row|555-010", read_parquet_as_text(root)
    )
