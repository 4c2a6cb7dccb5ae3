"""NPI registry tests. All NPIs and registry responses are synthetic, and no test accesses the network."""

from io import BytesIO
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros

from tallyward.registry.jobs import provider_validation
from tallyward.registry.lookups import LiveRegistry
from tallyward.registry.master import ProviderMaster
from tallyward.sources import registry_service
from tallyward.sources.raw import RawTables
from tallyward.sources.registry_service import RegistryService
from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    parse_date,
    create_df,
    provider,
    registry_body,
    registry_response,
    write_lines,
    write_raw_tables,
)


@pytest.fixture
def raw(tmp_path):
    updated_body = registry_body(last_name="ROWE", last_updated="2025-07-15")
    responses = [
        registry_response(),
        registry_response(asked="2025-08-01", response_body=updated_body),
    ]
    responses.append(registry_response(asked="2025-09-01", http_status=503))
    return write_raw_tables(
        tmp_path / "raw", providers=[provider()], npi_responses=responses
    )


def test_change_detection_compares_with_latest_prior_snapshot(spark, raw, root):
    run_dates = ["2025-08-01", "2025-07-01", "2025-08-01"]
    statuses = [
        provider_validation(spark, raw, str(root), parse_date(run_date))
        .first()
        .validation_status
        for run_date in run_dates
    ]

    assert statuses == ["NAME_MISMATCH", "VALID", "NAME_MISMATCH"]
    changes_df = spark.read.json(str(root / "landing/npi_change_detection"))
    assert collect_sorted_rows(changes_df, "change_type", "dt") == [
        ("NEW", parse_date("2025-07-01")),
        ("UPDATED", parse_date("2025-08-01")),
    ]
    assert spark.read.json(str(root / "landing/npi_validation")).count() == 2


@pytest.mark.parametrize(
    ("file", "line"),
    [("part.json", '{"npi_id": "cut'), ("part.json", "{}"), ("other", "")],
)
def test_corrupt_snapshot_raises_and_is_not_treated_as_first_run(
    spark, raw, root, file, line
):
    write_lines(root / "landing/npi_snapshot/dt=2025-06-01" / file, line)
    with pytest.raises(Exception, match="dt=2025-06-01"):
        provider_validation(spark, raw, str(root), parse_date("2025-07-01"))
    assert not (root / "landing/npi_change_detection/dt=2025-07-01").exists()


def test_provider_master_retains_valid_data_after_failed_lookups_and_stale_batches(
    spark, raw, warehouse
):
    master = ProviderMaster(warehouse)
    for cutoff_date in ("2025-12-01", "2025-07-02"):
        raw_tables = RawTables(spark, raw, parse_date(cutoff_date))
        master.take_in(
            raw_tables.extracts("providers"), raw_tables.registry_responses()
        )
    assert collect_sorted_rows(
        master.read(), "npi_last_name", "registry_date", "is_stale"
    ) == [("ROWE", parse_date("2025-08-01"), True)]


def test_validation_uses_providers_as_of_run_date(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path, providers=[provider("H1-left"), provider("H1-joined", "2025-08-01")]
    )
    assert [
        row[0]
        for row in collect_sorted_rows(
            provider_validation(spark, raw_dir, run_date=parse_date("2025-07-01"))
        )
    ] == ["H1-left"]


def test_same_day_lookups_reuse_successful_responses_and_retry_failures(
    spark, warehouse, tmp_path
):
    request_log_path = str(tmp_path / "requests")

    def fake_transport(url, timeout):
        with open(request_log_path, "a") as log:
            log.write(f"{url} {timeout}\n")
        if url.endswith("2"):
            raise TimeoutError
        return 200, f"answer to {url}"

    registry = LiveRegistry(
        warehouse, RegistryService("test:{npi}", tasks=2, transport=fake_transport)
    )
    for npis in ([1, 1, 2, 0, None], [1, 2, 3]):
        responses_df = registry.answers(
            create_df(spark, "npi long", [(npi,) for npi in npis]),
            parse_date("2025-07-01"),
        )

    response_rows = collect_sorted_rows(
        responses_df, "npi", "http_status", "response_body"
    )
    assert response_rows == [
        (1, 200, "answer to test:1"),
        (2, None, None),
        (3, 200, "answer to test:3"),
    ]
    assert sorted(Path(request_log_path).read_text().splitlines()) == [
        "test:1 10",
        "test:2 10",
        "test:2 10",
        "test:3 10",
    ]


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 503, "busy", {}, BytesIO(b"try \xff later"))

    monkeypatch.setattr(registry_service, "urlopen", raise_http_error)
    assert registry_service.http_get("https://registry.invalid", 10) == (
        503,
        "try � later",
    )


def test_bulk_lookup_fetches_each_npi_once_in_bounded_sequential_tasks(
    spark, warehouse
):
    registry = LiveRegistry(
        warehouse,
        RegistryService(
            "test:{npi}", tasks=1, transport=lambda url, timeout: (200, url)
        ),
    )
    responses_df = registry.answers(
        spark.range(1, 2501).toDF("npi"), parse_date("2025-07-01")
    )

    stored_df = warehouse.table("registry/responses").rows_with_files()
    assert (
        collect_sorted_rows(responses_df, "npi")
        == collect_sorted_rows(stored_df, "npi")
        == collect_sorted_rows(spark.range(1, 2501))
    )
    fetched_at_micros = unix_micros("fetched_at")
    task_stats_df = stored_df.groupBy("file_path").agg(
        F.min(fetched_at_micros), F.max(fetched_at_micros), count("*")
    )
    task_stats = sorted(collect_sorted_rows(task_stats_df.drop("file_path")))
    assert max(request_count for _, _, request_count in task_stats) <= 1000
    assert all(earlier[1] < later[0] for earlier, later in pairwise(task_stats))
