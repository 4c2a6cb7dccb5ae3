"""Test each report on small synthetic inputs against expected results calculated by hand, independently of any SQL.

By default, a transaction is billed 100 and paid 80 on 2025-01-01, the day before its load date.
"""

from hashlib import sha256

import pytest

from tallyward.catalog import JOBS
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.rows import (
    A,
    B,
    audit_entry,
    claim,
    cpt_code,
    parse_date,
    department,
    encounter,
    epoch_ms,
    patient,
    provider,
    registry_response,
    transaction,
    write_raw_tables,
)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, expected, columns="", where="true", **tables):
        tables["billing_transactions"] = tables.pop("transactions", [])
        result_df = JOBS[job_name](
            spark, write_raw_tables(tmp_path / job_name, **tables)
        )
        assert_same_rows(
            collect_sorted_rows(result_df.filter(where), *columns.split()), expected
        )

    return assert_job_output


def test_provider_performance_requires_exact_approved_status_and_nulls_quarantined_provider_name(
    check,
):
    statuses = {"C1": "Approved", "C2": "Paid", "C3": "Approved ", "C4": None}
    check(
        "gold_provider_performance",
        [("HA-P1", None, None, None, "2025-01", A, 1, 600.0, 4, 1, 25.0)],
        transactions=[
            transaction(f"T{n}", claimid=claim_id)
            for n, claim_id in enumerate([*statuses, "C1", "unknown"])
        ],
        claims=[
            claim(claim_id, claimstatus=status) for claim_id, status in statuses.items()
        ],
        providers=[provider(), provider(loaded="2025-02-01", npi=None)],
    )


def test_balance_is_null_without_payments_and_success_rate_is_null_without_claims(
    check,
):
    check(
        "gold_financial_metrics",
        [
            ("2025-01", A, "Commercial", 80.0, 100.0, 20.0, 1, 1, 100.0),
            ("2025-01", B, "Commercial", None, 100.0, None, 0, 0, None),
        ],
        transactions=[transaction(), transaction(datasource=B, paidamount=None)],
        claims=[claim()],
    )


def test_charges_include_refunds_and_unknown_providers(check):
    check(
        "gold_provider_department_charge",
        [("HA-P1", "Ana Roe", "Surgery", 70.0), ("HA-P2", None, "Surgery", 100.0)],
        "provider_id provider_full_name dept_name total_charge_amount",
        transactions=[
            transaction(),
            transaction("T2", amount=-30.0),
            transaction("T3", providerid="P2"),
        ],
        providers=[provider()],
        departments=[department()],
    )


def test_closed_department_keeps_metrics_with_null_name(check):
    check(
        "gold_department_analytics",
        [("HA-D1", None, "2025-01", A, 1, 2, 160.0)],
        transactions=[
            transaction(),
            transaction("T2", encounterid="E2"),
            transaction("T3", icdcode=None),
        ],
        departments=[department(), department("D2", "2025-02-01")],
    )


def test_patient_history_shares_only_procedure_codes_between_hospitals(check):
    check(
        "gold_patient_history",
        [
            ("HA-T1", "Ben Doe", "Outpatient", "Stitches", "Approved"),
            ("HB-T1", None, None, "Stitches", None),
        ],
        "transaction_id patient_full_name encounter_type procedure_description claim_status",
        transactions=[transaction(), transaction(datasource=B)],
        patients_a=[patient()],
        encounters=[encounter()],
        cpt_catalog=[cpt_code()],
        claims=[claim()],
    )


def test_grand_total_counts_shared_id_once_per_hospital(check):
    check(
        "financial_rollup",
        [(None, None, None, 3, 300.0, 160.0, 2, 2)],
        where="coalesce(datasource, lineofbusiness, report_month) IS NULL",
        transactions=[
            transaction(),
            transaction("T2", "2025-02-02"),
            transaction(datasource=B, paidamount=None),
        ],
    )


def test_late_arriving_transactions_restate_service_month(check):
    check(
        "late_arrival_restatement",
        [
            (A, "2025-01", "2025-01", 0, 1, 100.0, 100.0, 0.5),
            (A, "2025-01", "2025-04", 3, 1, 30.0, 130.0, 1.0),
        ],
        transactions=[
            transaction(),
            transaction(
                "T2", "2025-04-01", servicedate=epoch_ms("2025-01-31"), amount=30.0
            ),
        ],
    )


def test_revenue_trend_fills_missing_months_and_resets_ytd_each_year(check):
    check(
        "department_revenue_trend",
        [
            ("2024-12", 80.0, None, 80.0),
            ("2025-01", 0.0, -1.0, 0.0),
            ("2025-02", 20.0, None, 20.0),
        ],
        "report_month revenue growth year_to_date",
        transactions=[
            transaction("T1", "2024-12-02"),
            transaction("T2", "2025-02-02", paidamount=20.0),
        ],
    )


def test_top_procedures_break_ties_by_code_and_use_latest_non_empty_description(check):
    check(
        "top_procedures_by_department",
        [(1, 6, "Stitches"), (2, 1, None), (3, 2, None), (4, 3, None), (5, 4, None)],
        "billed_rank procedurecode procedure_description",
        transactions=[
            transaction(f"T{n}", procedurecode=code)
            for n, code in enumerate([1, 2, 3, 4, 5, 6, 6])
        ],
        cpt_catalog=[
            cpt_code("6"),
            cpt_code("6", "2025-07-01", procedure_code_descriptions=""),
            cpt_code("01"),
        ],
    )


def test_aging_applies_later_payments_and_ignores_overpayments(check):
    aged_transactions = [
        transaction(f"T{age}", servicedate=epoch_ms("2025-12-31", -age))
        for age in (30, 31)
    ]
    check(
        "receivables_aging",
        [(A, "PAY1", "0-30", 1, 20.0, 30), (A, "PAY1", "31-60", 1, 20.0, 31)],
        transactions=[
            *aged_transactions,
            transaction(paidamount=None),
            transaction(loaded="2025-03-01", paidamount=150.0),
        ],
    )


def test_balances_roll_forward_through_inactive_months_to_report_month(check):
    check(
        "receivables_roll_forward",
        [
            ("2025-09", 0.0, 100.0, 0.0, 100.0, 91.0),
            ("2025-10", 100.0, 0.0, 0.0, 100.0, 91.0),
            ("2025-11", 100.0, 0.0, 80.0, 20.0, 18.2),
            ("2025-12", 20.0, 0.0, 0.0, 20.0, None),
        ],
        "report_month opening_balance billed paid closing_balance days_outstanding",
        transactions=[
            transaction(loaded="2025-11-20", servicedate=epoch_ms("2025-09-30"))
        ],
    )


def test_running_balance_is_ordered_by_service_date(check):
    check(
        "patient_running_balance",
        [
            ("T2", 1, 20.0, 20.0, None),
            ("T3", 2, -50.0, -30.0, 0),
            ("T1", 3, 100.0, 70.0, 9),
        ],
        "transactionid line_number open_amount running_balance days_since_previous",
        transactions=[
            transaction("T1", "2025-01-11", paidamount=None),
            transaction("T2"),
            transaction("T3", paidamount=150.0),
        ],
    )


def test_charges_use_provider_specialization_as_of_service_date(check):
    load_dates = ["2025-01-01", "2025-02-01", "2025-02-02", "2025-03-01"]
    check(
        "provider_charge_point_in_time",
        [(None, 1), ("Surgery", 1), ("Urology", 2)],
        "specialization transaction_count",
        transactions=[transaction(load_date, load_date) for load_date in load_dates],
        providers=[provider(), provider(loaded="2025-02-01", specialization="Urology")],
    )


def test_duplicate_charge_detection_ignores_redelivered_rows_and_refunds(check):
    refunds = [
        transaction(transaction_id, amount=-5.0) for transaction_id in ("R1", "R2")
    ]
    duplicate_charge = transaction(
        "T1", "2025-01-05", servicedate=epoch_ms("2025-01-01")
    )
    check(
        "duplicate_charge_detection",
        [(A, "HOSP1001", parse_date("2025-01-01"), 10001, 100.0, 2, "T9", 100.0)],
        transactions=[*refunds, transaction("T9"), transaction("T9"), duplicate_charge],
    )


def test_outlier_requires_at_least_twenty_high_charges(check):
    provider_charges = [("usual", 41, 100.0), ("dear", 20, 200.0), ("rare", 19, 300.0)]
    check(
        "provider_charge_outliers",
        [
            ("usual", 4100.0, 1.0, False),
            ("dear", 2000.0, 2.0, True),
            ("rare", 1900.0, 3.0, False),
        ],
        "providerid expected_billed median_markup is_outlier",
        transactions=[
            transaction(f"{provider_id}{n}", providerid=provider_id, amount=price)
            for provider_id, count, price in provider_charges
            for n in range(count)
        ],
    )


def test_bundle_rules_apply_confidence_threshold_per_direction(check):
    baskets = [[1, 2]] * 5 + [[2]] * 20 + [[3]] * 25
    check(
        "procedure_bundle_rules",
        [([1], 2, 5, 1.0, 2.0)],
        transactions=[
            transaction(f"{n}-{code}", encounterid=str(n), procedurecode=code)
            for n, basket in enumerate(baskets)
            for code in basket
        ],
    )


CLAIM_HISTORIES = [
    claim("C1", claimstatus="Denied", modifieddate="2025-01-03"),
    claim("C1", claimstatus="Denied", modifieddate="2025-01-05"),
    claim("C1", modifieddate="2025-01-13", paidamount="60"),
    claim("C2", claimstatus="Rejected", paidamount="0"),
    claim("C3", claimstatus="approved", paidamount="N/A"),
    claim("C4", modifieddate="2025-01-08", paidamount="90"),
]


def test_claim_reports_track_status_transitions_and_count_latest_status(check):
    check(
        "claim_status_transitions",
        [(A, "Denied", "Approved", 1, 1, 10.0, 10)],
        claims=CLAIM_HISTORIES,
    )
    check(
        "payor_scorecard",
        [(A, "PAY1", 4, 2, 1, 50.0, 0.5, 7.5)],
        claims=CLAIM_HISTORIES,
    )
    check(
        "claim_denial_recovery",
        [(A, "PAY1", 2, 1, 0.5, 200.0, 60.0, 10.0)],
        claims=CLAIM_HISTORIES,
    )


def test_return_visits_count_toward_thirty_day_readmissions_and_monthly_retention(
    check,
):
    admissions = [
        encounter(
            f"E{n}",
            encountertype=" INPATIENT",
            encounterdate=epoch_ms("2025-01-01", days),
        )
        for n, days in enumerate([0, 0, 30, 61])
    ]
    visits = [*admissions, encounter("other", patientid="HOSP1002")]
    check(
        "readmission_rate",
        [(A, "D1", "2025-01", 3, 2, 2 / 3), (A, "D1", "2025-03", 1, 0, 0.0)],
        encounters=visits,
    )
    check(
        "patient_cohort_retention",
        [(A, "2025-01", 0, 2, 2, 1.0), (A, "2025-01", 2, 2, 1, 0.5)],
        encounters=visits,
    )


def test_quarantined_transaction_reports_missing_columns_and_repair_date(check):
    invalid = transaction(payorid=None, deptid=None)
    repaired = transaction(loaded="2025-01-09")
    transactions = [invalid, repaired, transaction("T2", deptid="")]
    expected = [
        (
            A,
            "T1",
            parse_date("2025-01-02"),
            100.0,
            ["deptid", "payorid"],
            parse_date("2025-01-09"),
        )
    ]
    check("quarantine_split_transactions", expected, transactions=transactions)
    check(
        "quarantine_summary",
        [
            ("transactions", A, "2025-01", 3, 1, 1 / 3),
            ("claims", A, "2025-01", 2, 2, 1.0),
        ],
        transactions=transactions,
        claims=[claim("")] * 2,
    )


def test_malformed_claim_values_are_reported_verbatim(check):
    check(
        "claims_format_validation",
        [
            ("2025-02-30", "BAD_DATE", 2),
            ("1e3", "BAD_AMOUNT", 1),
            (None, "MISSING_ID", 1),
        ],
        "bad_value problem row_count",
        claims=[
            *[claim(claimdate="2025-02-30", deductible="")] * 2,
            claim("", copay="1e3"),
        ],
    )


def test_foreign_keys_resolve_only_within_same_hospital(check):
    check(
        "orphan_reference_report",
        [(A, "deptid", 3, 1, 2, 1), (A, "providerid", 3, 0, 0, 0)],
        where="column_name IN ('deptid', 'providerid')",
        transactions=[transaction(), transaction("T2"), transaction("T3", deptid=None)],
        departments=[department(datasource=B)],
        providers=[provider()] * 2,
    )


def test_claims_are_reconciled_in_both_directions(check):
    check(
        "claim_transaction_reconciliation",
        [
            ("C1", 0.0, "MATCHED"),
            ("C2", -0.5, "AMOUNT_DIFFERS"),
            ("C3", None, "NO_AMOUNT"),
            ("C4", None, "NO_CLAIM"),
            ("C5", None, "NO_TRANSACTIONS"),
        ],
        "claimid difference outcome",
        transactions=[
            transaction(claim_id, claimid=claim_id)
            for claim_id in ("C1", "C2", "C3", "C4")
        ],
        claims=[
            claim("C1"),
            claim("C2", claimamount="99.50"),
            claim("C3", claimamount="1,0"),
            claim("C5"),
        ],
    )


def test_codes_are_validated_against_cpt_release_as_of_service_date(check):
    check(
        "retired_code_billing",
        [
            ("NOT_LISTED", 1, parse_date("2024-12-31")),
            ("RETIRED", 1, parse_date("2025-07-01")),
        ],
        "problem transaction_count first_service_date",
        transactions=[
            transaction(load_date, load_date)
            for load_date in ("2025-01-01", "2025-07-01", "2025-07-02")
        ],
        cpt_catalog=[
            cpt_code(),
            cpt_code(loaded="2025-07-01"),
            cpt_code(loaded="2025-07-01", code_status="Retired"),
        ],
    )


def test_column_profile_compares_numbers_by_value(check):
    check(
        "transactions_column_profile",
        [(A, "amount", 4, 1, 2, 2)],
        where="column_name = 'amount'",
        transactions=[
            transaction(f"T{n}", amount=amount)
            for n, amount in enumerate([0.0, -0.0, 1.0, None])
        ],
    )


def test_schema_drift_detects_missing_undeclared_and_mistyped_fields(check):
    lines = [
        '{"deptid": "D1", "name": null}',
        '{"deptid": 7, "Name": []}',
        '{"deptid": "cut',
    ]
    check(
        "landing_schema_drift",
        [
            ("deptid", "string", "NONE"),
            ("deptid", "number", "WRONG_TYPE"),
            ("name", "null", "NONE"),
            ("name", "missing", "MISSING"),
            ("Name", "array", "UNDECLARED"),
        ],
        "field_name json_type drift",
        landing_lines=[
            {"file_path": "landing/hospital_a/departments/d.json", "line_text": line}
            for line in lines
        ],
    )


def test_row_modified_before_last_watermark_is_missed(check):
    late_row = encounter("E1", "2025-01-20", modifieddate=epoch_ms("2025-01-05"))
    tables = {
        "encounters": [late_row, late_row, encounter("E1", "2025-01-25")],
        "audit_log": [
            audit_entry("encounters", "2025-01-10"),
            audit_entry("encounters", "2025-01-19T17:05"),
        ],
    }
    watermark_filter = f"unix_millis(last_watermark) = {epoch_ms('2025-01-10')}"
    check(
        "watermark_missed_rows",
        [(parse_date("2025-01-20"), True)],
        "load_date recovered",
        watermark_filter,
        **tables,
    )
    expected_misses = [(0, 1), (1, 1), (7, 0)]
    check(
        "watermark_lookback_coverage",
        expected_misses,
        "lookback_days missed_rows",
        "lookback_days < 30",
        **tables,
    )


def test_load_health_groups_by_hospital_local_date(check):
    loads = [
        ("2025-01-01T17:05", 10),
        ("2025-01-02T10:00", 20),
        ("2025-01-04T17:05", 91),
    ]
    check(
        "load_audit_health",
        [
            (parse_date("2025-01-02"), 2, 30, None, None, False),
            (parse_date("2025-01-05"), 1, 91, 2, 30.0, True),
        ],
        "load_day run_count record_count days_skipped usual_count is_unusual",
        audit_log=[
            audit_entry("patients", loaded_at, record_count=count)
            for loaded_at, count in loads
        ],
    )


def test_merge_retains_closed_department_and_overwrites_name_with_null(check):
    check(
        "departments_latest_merge",
        [("D1", None), ("D2", "Surgery")],
        "dept_id dept_name",
        departments=[
            department(),
            department("D2"),
            department(None),
            department(loaded="2025-11-01", name=None),
        ],
    )


def test_snapshot_diff_detects_removed_added_and_changed_providers(check):
    retained_versions = [
        provider("H1-P2", f"2025-0{month}-01", lastname=name)
        for month, name in enumerate("XXx", start=1)
    ]
    check(
        "providers_snapshot_diff",
        [
            ("H1-P1", parse_date("2025-02-01"), "REMOVED", []),
            ("H1-P1", parse_date("2025-03-01"), "ADDED", []),
            ("H1-P2", parse_date("2025-03-01"), "CHANGED", ["lastname"]),
        ],
        "providerid load_date change_type changed_columns",
        providers=[provider(), provider(loaded="2025-03-01"), *retained_versions],
    )


def test_patient_reports_return_as_of_state_and_attribute_changes(check):
    versions = [
        patient(loaded="2024-12-31", ssn=None),
        patient(loaded="2025-02-01", ssn="900-00-0001"),
        patient(loaded="2025-03-01", ssn="900-00-0001", address=""),
    ]
    check(
        "patients_as_of_date",
        [("1 Test Row", parse_date("2025-03-01"))],
        "address next_change_date",
        patients_a=versions,
    )
    expected_changes = [
        ("ssn", None, sha256(b"900-00-0001").hexdigest()),
        ("address", "1 Test Row", ""),
    ]
    check(
        "patient_attribute_changes",
        expected_changes,
        "attribute_name old_value new_value",
        patients_a=versions,
    )


def test_registry_reports_distinguish_formatting_differences_from_mismatches(check):
    tables = {
        "providers": [
            provider("H1-P1"),
            provider("H1-P2", firstname="Ána"),
            provider("H1-P3", lastname="Rowe", npi=9000000008),
            provider("H1-P4", npi=0),
            provider("H1-P5", npi=123),
        ],
        "npi_responses": [registry_response(), registry_response(9000000008)],
        "transactions": [
            transaction(f"T{n}", providerid=f"P{n}") for n in (1, 2, 3, 4, 9)
        ],
    }
    expected_mismatches = [("H1-P2", "FORMAT_ONLY"), ("H1-P3", "LAST_NAME")]
    check(
        "provider_mismatch_report",
        expected_mismatches,
        "providerid mismatch_kind",
        **tables,
    )
    violations = enumerate(
        ["SHARED", "SHARED", "BAD_CHECK_DIGIT", "MISSING", "BAD_LENGTH"], start=1
    )
    check(
        "provider_npi_quality_rules",
        [(f"H1-P{n}", rule) for n, rule in violations],
        "providerid rule_name",
        **tables,
    )
    expected_billed = [
        ("VALID", 100.0),
        ("NAME_MISMATCH", 200.0),
        ("NPI_NOT_FOUND", 100.0),
        ("UNKNOWN_PROVIDER", 100.0),
    ]
    check(
        "unverified_provider_billing",
        expected_billed,
        "validation_status total_billed",
        **tables,
    )
