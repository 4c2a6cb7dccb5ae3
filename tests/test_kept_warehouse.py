"""Test that jobs on a persistent warehouse need no raw tables and do not modify their read-only inputs."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyward.catalog import JOBS, WAREHOUSE_JOBS
from tallyward.cli import main
from tallyward.gold import jobs as gold
from tallyward.gold import marts
from tallyward.gold.reconcile import (
    find_discrepancies,
    mart_rebuild_and_reconcile,
    reconcile,
)
from tallyward.parallel import run_concurrently
from tallyward.quality.integrity import silver_integrity_checks
from tallyward.silver import loads
from tallyward.silver.jobs import load_silver
from tallyward.silver.tables import read_silver
from tallyward.sources.raw import RawTables
from tallyward.storage.warehouse import Warehouse
from tallyward.upkeep.compaction import compact_transactions, superseded_files
from tallyward.upkeep.retention import PURGED_TABLES, purge_inactive_patients
from tallyward.upkeep.sql_names import describe_columns, publish_views
from tests.support import rows
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.failures import stopped_before_publishing
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import (
    A,
    B,
    claim,
    parse_date,
    epoch_ms,
    transaction,
    write_raw_tables,
)

REPORTS = sorted(
    name
    for name in WAREHOUSE_JOBS
    if not name.startswith(("gold_", "mart_", "silver_"))
)


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_folder, tmp_path_factory):
    warehouse = Warehouse.at(spark, str(tmp_path_factory.mktemp("kept")))
    load_silver(RawTables(spark, odd_folder), warehouse)
    return warehouse


def list_silver_files(warehouse):
    return set(Path(warehouse.folder, "silver").rglob("*"))


def test_marts_and_checks_do_not_modify_silver_when_raw_tables_differ(
    spark, odd_warehouse, tmp_path
):
    other_raw_folder = write_raw_tables(
        tmp_path,
        claims=[claim(claimstatus="Pending"), claim(None)],
        departments=[rows.department()],
    )
    files_before = list_silver_files(odd_warehouse)
    for job in (
        gold.financial_metrics,
        gold.department_analytics,
        silver_integrity_checks,
    ):
        assert not job(spark, other_raw_folder, odd_warehouse.folder).isEmpty()
    assert list_silver_files(odd_warehouse) == files_before


def test_reports_match_between_silver_and_raw_tables(spark, warehouse, tmp_path):
    def has_no_key_collision(row):
        return row.get("patientid") not in ("HA-1", "HB-1")

    raw_folder = write_raw_tables(
        tmp_path / "raw",
        **{
            name: filter(has_no_key_collision, records)
            for name, records in generate_edge_case_tables().items()
        },
    )
    load_silver(
        RawTables(spark, raw_folder),
        warehouse,
        ["transactions", "encounters", "claims"],
    )

    def assert_report_matches(name):
        # K-means initialization depends on row order, so segment IDs can differ.
        from_silver, from_raw = (
            JOBS[name](spark, folder).drop("segment")
            for folder in (warehouse.folder, raw_folder)
        )
        assert_same_rows(
            collect_sorted_rows(from_silver), collect_sorted_rows(from_raw)
        )

    run_concurrently(spark, [partial(assert_report_matches, name) for name in REPORTS])


def test_mart_raises_on_missing_silver_table(spark, warehouse, odd_folder):
    load_silver(RawTables(spark, odd_folder), warehouse, ["claims"])
    with pytest.raises(FileNotFoundError, match="silver/transactions"):
        gold.financial_metrics(spark, warehouse.folder)
    assert warehouse.table_names("silver") == ["silver/claims"]


def test_reconcile_detects_mismatch_between_mart_and_silver(spark, odd_warehouse):
    assert find_discrepancies(
        mart_rebuild_and_reconcile(spark, odd_warehouse.folder)
    ).isEmpty()
    name = gold.FINANCIAL_METRICS.name
    odd_warehouse.replace(
        name,
        odd_warehouse.read(name).withColumn("total_billed", col("total_billed") + 0.05),
    )
    assert set(
        collect_sorted_rows(find_discrepancies(reconcile(odd_warehouse)), "mart")
    ) == {("gold_financial_metrics",)}


def test_facts_are_pruned_by_hospital_and_date_and_scanned_once_per_claim_mart(
    spark, odd_warehouse, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts, claims = (
        read_silver(Warehouse(session, odd_warehouse.folder), name)
        for name in ("transactions", "claims")
    )

    facts.filter(
        f"_source_system = '{B}' AND service_date > DATE '2025-06-30'"
    ).explain("formatted")
    scan_filters = dict(
        line.split(": ", 1)
        for line in capsys.readouterr().out.splitlines()
        if "Filters: " in line
    )
    assert (
        B in scan_filters["PartitionFilters"]
        and "GreaterThan(service_date,2025-06-30)" in scan_filters["PushedFilters"]
    )

    marts.financial_metrics(facts, claims).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 4)


@pytest.fixture
def small_warehouse(spark, warehouse, tmp_path):
    """Build a warehouse where HOSP1001 was last active in 2023, HOSP1002 has a claim on the cutoff date, and hospital B reuses the ID HOSP1001."""
    old_date = "2023-05-02"
    blank_dates = {"servicedate": "", "claimdate": ""}
    raw_folder = write_raw_tables(
        tmp_path / "raw",
        patients_a=[
            rows.patient(loaded="2023-01-02"),
            rows.patient(loaded=old_date, address="2 Test Row"),
        ],
        encounters=[
            rows.encounter("E1", old_date),
            rows.encounter("E2", old_date, patientid=None),
        ],
        billing_transactions=[
            transaction("T1", old_date),
            transaction("T2", old_date, patientid="HOSP1002"),
        ],
        claims=[
            claim("C1", **blank_dates),
            claim(
                "C2", patientid="HOSP1002", servicedate=old_date, claimdate="2024-07-01"
            ),
            claim("C3", patientid="HOSP1003", **blank_dates),
            claim("C4", file_name="hospital2.csv"),
        ],
    )
    mart_rebuild_and_reconcile(spark, raw_folder, warehouse.folder)
    return warehouse


def test_purge_interrupted_between_tables_reports_same_counts_on_retry(small_warehouse):
    with stopped_before_publishing("silver/claims/commits"):
        purge_inactive_patients(small_warehouse, parse_date("2024-07-01"))

    assert collect_sorted_rows(
        purge_inactive_patients(small_warehouse, parse_date("2024-07-01"))
    ) == [
        ("gold_patient_history", A, 1, 1, 1),
        ("silver_claims_merge", A, 1, 1, 2),
        ("silver_claims_merge", B, 0, 0, 1),
        ("silver_encounters_append", A, 1, 1, 1),
        ("silver_patients_scd2", A, 1, 2, 0),
        ("silver_transactions_append", A, 1, 1, 1),
    ]
    assert collect_sorted_rows(
        small_warehouse.read("silver/claims"), "src_claim_id"
    ) == [("C2",), ("C3",), ("C4",)]
    assert small_warehouse.read("control/purge_log").count() == 6
    assert all(superseded_files(small_warehouse, [name]) for name in PURGED_TABLES)
    assert set(
        collect_sorted_rows(
            purge_inactive_patients(small_warehouse, parse_date("2024-07-01")),
            "rows_removed",
        )
    ) == {(0,)}


def test_sql_views_show_committed_rows_and_reflect_later_loads(
    spark, small_warehouse, tmp_path
):
    view_names = publish_views(small_warehouse, "kept_silver", "kept_gold")
    later_raw = RawTables(
        spark,
        write_raw_tables(
            tmp_path / "later", patients_a=[rows.patient(address="3 Test Row")]
        ),
    )
    patient_updates = loads.stamp_with_load_date(later_raw.extracts("patients"))
    with stopped_before_publishing("patients/commits"):
        loads.track_patients(
            small_warehouse,
            patient_updates.withColumn("address", lit("never committed")),
        )
    loads.track_patients(small_warehouse, patient_updates)
    gold.PATIENT_HISTORY.rebuild(small_warehouse)

    versions = spark.sql("SELECT address, is_current FROM kept_silver.patients")
    assert collect_sorted_rows(versions) == [
        ("1 Test Row", False),
        ("2 Test Row", False),
        ("3 Test Row", True),
    ]
    join_sql = "SELECT address, src_claim_id FROM kept_gold.patient_history JOIN kept_silver.claim_data"
    assert collect_sorted_rows(
        spark.sql(f"{join_sql} USING (patient_id, _source_system)")
    ) == [("3 Test Row", "C1"), (None, "C2")]
    assert set(collect_sorted_rows(describe_columns(spark, view_names))) > {
        ("kept_silver", "providers", "is_current", "boolean", 0, 0),
        ("kept_silver", "claim_data", "claim_date", "date", 4, 2),
        ("kept_gold", "financial_metrics", "total_claims", "bigint", 1, 0),
    }


def test_compaction_is_idempotent_and_preserves_rows(
    spark, warehouse, tmp_path, capsys
):
    transactions = [
        transaction(
            f"T{month}", f"2025-0{month}-02", servicedate=epoch_ms("2025-01-01")
        )
        for month in (1, 2, 3)
    ]
    extracts = RawTables(
        spark, write_raw_tables(tmp_path / "raw", billing_transactions=transactions)
    ).extracts("transactions")
    for month in (1, 2, 3):
        loads.append_transactions(
            warehouse,
            loads.stamp_with_load_date(extracts.filter(F.month("load_date") == month)),
        )
    before = warehouse.read("silver/transactions")
    with stopped_before_publishing("transactions/commits"):
        compact_transactions(warehouse)

    assert collect_sorted_rows(compact_transactions(warehouse)) == [
        (A, "2025-01", 3, 0, 300.0, 3, 1, 1)
    ]
    assert collect_sorted_rows(
        warehouse.read("silver/transactions")
    ) == collect_sorted_rows(before)
    files = list_silver_files(warehouse)
    main(["compact", "--warehouse", warehouse.folder])
    # The loads wrote three files, and the interrupted compaction left a fourth.
    assert (
        list_silver_files(warehouse),
        len(capsys.readouterr().out.splitlines()),
    ) == (files, 4)
    assert loads.append_transactions(
        warehouse, loads.stamp_with_load_date(extracts)
    ).isEmpty()


def test_patient_history_shuffles_full_transaction_rows_once(
    spark, odd_warehouse, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse(session, odd_warehouse.folder)

    history = marts.patient_history(
        *(read_silver(warehouse, name) for name in gold.PATIENT_HISTORY.silver_tables)
    )
    history.explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert sum("icd_code" in node for node in shuffles) == 1
