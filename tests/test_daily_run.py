import pytest

from tallyward import schemas
from tallyward.cli import main
from tallyward.plans.daily import OutOfOrderRunError, compute_control_totals
from tallyward.plans.settings import build_run_from_file
from tallyward.storage.files import generate_unique_name
from tests.support import rows
from tests.support.compare import collect_sorted_rows
from tests.support.failures import stopped_before_publishing
from tests.support.rows import A, B, parse_utc, write_csv, write_lines, write_raw_tables

FIRST, SECOND = "2025-02-01", "2025-03-01"


@pytest.fixture
def settings(tmp_path, root):
    raw_folder = write_raw_tables(
        tmp_path / "raw",
        departments=[
            rows.department(),
            rows.department(None),
            rows.department(datasource=B),
        ],
        providers=[
            rows.provider(),
            rows.provider(loaded="2025-02-15", lastname="Rowe"),
        ],
        patients_a=[rows.patient()],
        patients_b=[rows.patient("HOSP2001", "2025-02-15")],
        encounters=[rows.encounter(encountertype="Inpatient")],
        billing_transactions=[
            rows.transaction("T1"),
            rows.transaction("T1", "2025-02-15", amount=999.0),
            rows.transaction("T2", "2025-02-15", amount=20.0),
            rows.transaction("T3", "2025-02-15", amount=3.0, icdcode=None),
        ],
        npi_responses=[rows.registry_response(asked="2025-01-15")],
    )
    write_csv(
        root / "landing/claims/hospital1_week1.csv",
        schemas.CLAIMS,
        [rows.claim(), rows.claim(None)],
    )
    write_csv(
        root / "landing/cptcodes/codes.csv",
        schemas.CPT_CODES,
        [rows.cpt_code(), rows.cpt_code(None)],
    )
    write_lines(
        tmp_path / "settings.toml",
        f"warehouse = '{root}'",
        f"replay_from = '{raw_folder}'",
    )
    return tmp_path / "settings.toml"


def use_control_table(settings, *load_configs):
    control_file = write_csv(
        settings.with_name("loads.csv"), schemas.LOAD_CONFIG, load_configs
    )
    write_lines(settings, settings.read_text(), f"control_file = '{control_file}'")


def test_daily_runs_recover_from_mid_stage_failure_and_produce_usable_warehouse(
    spark, settings, warehouse, root, capsys
):
    first_run, second_run = (
        build_run_from_file(spark, str(settings), parse_utc(run_time))
        for run_time in (FIRST, SECOND)
    )
    with stopped_before_publishing("silver/transactions/commits/00000001"):
        first_run.execute()
    assert not (root / "gold").exists()
    with pytest.raises(OutOfOrderRunError, match="repeat it first"):
        second_run.execute()

    first_run.execute(through="silver")
    main(["daily", "--settings", str(settings), "--run-time", SECOND])

    assert "gold_patient_history" in capsys.readouterr().out
    assert {
        name: tuple(totals)
        for name, *totals in collect_sorted_rows(compute_control_totals(warehouse))
    } == {
        "silver_departments_reload": (3, 1, None),
        "silver_cpt_merge": (3, 2, None),
        "silver_claims_merge": (3, 2, None),
        "silver_providers_scd2": (2, 0, None),
        "silver_patients_scd2": (2, 0, None),
        "silver_encounters_append": (1, 0, None),
        "silver_transactions_append": (3, 1, 123.0),
        "gold_provider_department_charge": (1, None, 120.0),
        "gold_patient_history": (2, None, 120.0),
        "gold_provider_performance": (2, None, 120.0),
        "gold_department_analytics": (2, None, None),
        "gold_financial_metrics": (2, None, 120.0),
    }
    validations = spark.read.json(str(root / "landing/npi_validation")).selectExpr(
        "string(dt)", "validation_status"
    )
    assert collect_sorted_rows(validations) == [
        (FIRST, "VALID"),
        (SECOND, "NAME_MISMATCH"),
    ]
    with pytest.raises(OutOfOrderRunError, match="later run"):
        first_run.execute()

    def run_cli(*args):
        output_path = str(root.parent / generate_unique_name())
        main([*args, "--warehouse", str(root), "--output", output_path])
        return spark.read.parquet(output_path)

    assert collect_sorted_rows(
        run_cli("job", "gold_provider_department_charge"), "total_charge_amount"
    ) == [(120.0,)]
    assert max(
        collect_sorted_rows(run_cli("job", "financial_rollup"), "total_billed")
    ) == (120.0,)
    assert collect_sorted_rows(run_cli("job", "readmission_rate")) == [
        (A, "D1", "2025-01", 1, 0, 0.0)
    ]
    assert collect_sorted_rows(
        run_cli("sql", "SELECT sum(total_billed) FROM gold_dataset.financial_metrics")
    ) == [(120.0,)]


def test_example_settings_read_passwords_from_environment(
    spark, monkeypatch, pytestconfig, tmp_path
):
    examples_dir = pytestconfig.rootpath / "examples"
    settings_text = (
        (examples_dir / "settings.toml")
        .read_text()
        .replace("hdfs:///billing/configs", str(examples_dir))
    )
    write_lines(tmp_path / "settings.toml", settings_text)
    for hospital in (A, B):
        # Dummy password for testing.
        monkeypatch.setenv(f"{hospital.upper()}_PASSWORD", f"not-real-{hospital}")

    run = build_run_from_file(spark, str(tmp_path / "settings.toml"), parse_utc(FIRST))

    assert run.systems.databases[B].properties["password"] == "not-real-hospital_b"
    assert set(collect_sorted_rows(run.control, "datasource", "tablename")) == set(
        schemas.SOURCE_SCHEMAS
    )
