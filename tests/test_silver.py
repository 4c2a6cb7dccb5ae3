"""Test incremental load behavior of the silver tables. Table contents are covered by the SQL definition tests."""

import pytest
from pyspark.sql.functions import col, lit

from tallyward.gold.refresh import mart_incremental_refresh
from tallyward.plans.backfill import backfill
from tallyward.quality.integrity import check_history
from tallyward.silver import corrections, jobs, loads, tables
from tallyward.sources.raw import RawTables, split_by_date
from tallyward.sql_definitions import resolve_definition
from tallyward.storage.warehouse import Warehouse
from tests.support import rows
from tests.support.compare import (
    assert_matches_sql,
    collect_sorted_rows,
    read_parquet_as_text,
)
from tests.support.failures import stopped_before_publishing
from tests.support.odd_tables import LOAD_DAYS
from tests.support.rows import (
    A,
    parse_date,
    create_df,
    to_landing_line,
    epoch_ms,
    transaction,
    parse_utc,
    write_lines,
    write_raw_tables,
)


def test_scd2_history_matches_sql_after_daily_and_replayed_loads(
    spark, warehouse, odd_folder
):
    extracts_df = loads.stamp_with_load_date(
        RawTables(spark, odd_folder).extracts("providers")
    )
    for load_date in [*LOAD_DAYS, LOAD_DAYS[2]]:
        loads.track_providers(
            warehouse, extracts_df.filter(col("load_date") == parse_date(load_date))
        )
    loads.track_providers(warehouse, extracts_df)
    assert_matches_sql(
        tables.open_providers(warehouse).read(),
        resolve_definition("silver_providers_scd2"),
        odd_folder,
    )


def test_plaintext_ssn_is_never_stored(spark, root, tmp_path):
    # The SSN is synthetic.
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        patients_a=[rows.patient(ssn="900-77-1234", address="7 Test Row")],
    )
    jobs.patients_history(spark, raw_dir, str(root))
    assert "7 Test Row" in read_parquet_as_text(
        root
    ) and "900-77-1234" not in read_parquet_as_text(root)


def test_cpt_merge_rejects_conflicting_updates_and_keeps_existing_row(
    spark, warehouse, tmp_path
):
    conflicting_rows = [
        rows.cpt_code(loaded="2025-11-01", code_status=status)
        for status in ("Revised", "Retired")
    ]
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        cpt_catalog=[rows.cpt_code(), rows.cpt_code(None), *conflicting_rows],
    )
    for _ in range(2):
        merged_df = jobs.cpt_merge(spark, raw_dir, warehouse.folder)
    assert collect_sorted_rows(merged_df, "cpt_codes", "code_status") == [
        ("10001", "Active"),
        (None, "Active"),
    ]
    assert collect_sorted_rows(
        tables.open_rejected_cpt_codes(warehouse).read(), "cpt_codes", "variants"
    ) == [("10001", 2)]


def test_correction_upserts_are_order_independent_and_idempotent(
    spark, warehouse, odd_folder
):
    earlier_df, later_df = split_by_date(
        RawTables(spark, odd_folder).extracts("transactions"), parse_date("2025-01-01")
    )
    for batch_df in (later_df, earlier_df, later_df):
        corrected_df = corrections.upsert_transactions(warehouse, batch_df)
    assert_matches_sql(
        corrected_df, resolve_definition("transactions_upsert_corrections"), odd_folder
    )


def test_incremental_refresh_does_not_rewrite_unchanged_month_partitions(
    spark, warehouse, tmp_path
):
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        billing_transactions=[transaction("T1"), transaction("T2", "2025-02-02")],
    )
    files_before = set(
        mart_incremental_refresh(spark, raw_dir, warehouse.folder).inputFiles()
    )
    rows.append_raw_tables(
        tmp_path / "raw",
        billing_transactions=[
            transaction("T3", "2025-10-02", servicedate=epoch_ms("2025-02-10"))
        ],
    )

    refreshed_df, rerun_df = (
        mart_incremental_refresh(spark, raw_dir, warehouse.folder) for _ in range(2)
    )

    (unchanged_file,) = files_before & set(refreshed_df.inputFiles())
    assert "report_month=2025-01" in unchanged_file and set(
        rerun_df.inputFiles()
    ) == set(refreshed_df.inputFiles())
    metrics = collect_sorted_rows(
        rerun_df, "report_month", "patient_volume", "total_revenue", "refreshed"
    )
    assert metrics == [("2025-01", 1, 80.0, False), ("2025-02", 1, 160.0, True)]


def test_claims_merge_matches_sql_after_two_runs(spark, odd_folder, sample_tables):
    for raw_dir in (odd_folder, str(sample_tables / "sf0.001")):
        warehouse_dir = Warehouse.at(spark).folder
        jobs.claims_merge(
            spark,
            raw_dir,
            warehouse_dir,
            parse_utc("2025-10-01"),
            arrived_before=parse_date("2025-10-01"),
        )
        merged_df = jobs.claims_merge(
            spark, raw_dir, warehouse_dir, parse_utc("2026-01-01")
        )
        assert_matches_sql(
            merged_df, resolve_definition("silver_claims_merge"), raw_dir
        )


def test_claims_merge_ingests_new_files_and_logs_skipped_rerun(
    spark, warehouse, tmp_path, caplog
):
    raw_dir = write_raw_tables(
        tmp_path / "raw", claims=[rows.claim(claimstatus="Pending")]
    )
    jobs.claims_merge(spark, raw_dir, warehouse.folder, parse_utc("2026-02-01"))
    rows.append_raw_tables(
        tmp_path / "raw",
        claims=[rows.claim(modifieddate="2026-02-10"), rows.claim("C2")],
    )
    for _ in range(2):
        merged_df = jobs.claims_merge(
            spark, raw_dir, warehouse.folder, parse_utc("2026-03-01")
        )
    assert collect_sorted_rows(merged_df, "src_claim_id", "claim_status") == [
        ("C1", "Approved"),
        ("C2", "Approved"),
    ]
    assert "is skipped" in caplog.text
    with pytest.raises(ValueError, match="needs a run_time"):
        jobs.claims_merge(spark, raw_dir, warehouse.folder)


def test_daily_load_writes_under_one_percent_of_table(spark, warehouse, sample_tables):
    raw_tables = RawTables(spark, str(sample_tables / "sf0.1"))
    last_day = parse_date("2025-12-31")
    for batch_df in split_by_date(raw_tables.extracts("transactions"), last_day):
        corrections.upsert_transactions(warehouse, batch_df)
    for batch_df in split_by_date(raw_tables.extracts("patients"), last_day):
        loads.track_patients(warehouse, loads.stamp_with_load_date(batch_df))
    for table in map(
        warehouse.table, ("silver/corrected_transactions", "silver/patients")
    ):
        assert 0 < table.last_written().count() < table.read().count() / 100


def test_backfill_resumes_with_same_counts_after_failed_ledger_commit(
    spark, warehouse, odd_folder
):
    backfill(RawTables(spark, odd_folder, before=parse_date("2025-01-01")), warehouse)
    with stopped_before_publishing("backfill_ledger/commits"):
        backfill(
            RawTables(spark, odd_folder, before=parse_date("2025-12-31")), warehouse
        )
    ledger_df = backfill(RawTables(spark, odd_folder), warehouse)
    assert_matches_sql(
        ledger_df, resolve_definition("backfill_with_resume"), odd_folder
    )


def test_integrity_checks_detect_invalid_scd2_history(spark):
    versions = [
        ("sound", 1, 2, False),
        ("sound", 2, None, True),
        ("gap", 1, 2, False),
        ("gap", 3, None, True),
    ]
    versions += [("twice", 1, None, True), ("twice", 2, None, True)]
    history_df = create_df(
        spark,
        "src_id string, effective_from int, effective_to int, is_current boolean",
        versions,
    )
    results_df = check_history(
        "people",
        history_df.withColumns({"id": col("src_id"), "_source_system": lit(A)}),
        "id",
    )
    assert collect_sorted_rows(results_df) == [
        ("people", "GAPLESS_HISTORY", 3, 2),
        ("people", "ONE_CURRENT_VERSION", 3, 1),
    ]
