import pytest

from tallyward.catalog import JOBS, STREAMS
from tallyward.cli import main
from tests.support.compare import collect_sorted_rows
from tests.support.rows import patient, transaction, write_raw_tables


def test_lists_all_jobs_and_streams(capsys):
    main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in entries] == [*JOBS, *STREAMS]


def test_job_accepts_parameters_and_writes_output(spark, tmp_path):
    raw_dir = write_raw_tables(tmp_path / "raw", billing_transactions=[transaction()])
    main(
        [
            "job",
            "receivables_aging",
            "--raw",
            raw_dir,
            "--set",
            "day=2025-02-10",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "age_bucket", "max_age_days"
    ) == [("31-60", 40)]


@pytest.mark.parametrize("assignment", ["month=1", "day=yesterday"])
def test_invalid_parameter_exits_with_error_message(assignment, capsys):
    with pytest.raises(SystemExit):
        main(["job", "receivables_aging", "--raw", "unused", "--set", assignment])
    assert "day" in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.usefixtures("spark")
def test_stream_processes_available_data_and_terminates(tmp_path, root, capsys):
    inbox_dir = write_raw_tables(tmp_path / "inbox", patients_b=[patient("HOSP2007")])
    main(["stream", "patients", "--inbox", inbox_dir, "--warehouse", str(root)])
    assert "HOSP2007" in capsys.readouterr().out
