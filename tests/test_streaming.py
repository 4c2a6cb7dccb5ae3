"""Test stream recovery: each stream receives two batches, is interrupted during the second, and is restarted."""

import os

import pytest

from tallyward import schemas
from tallyward.streaming.alerts import RegistryAlertStream
from tallyward.streaming.bronze import BronzeStreams
from tallyward.streaming.claim_match import ClaimMatchStream
from tallyward.streaming.episodes import EpisodeStream
from tallyward.streaming.revenue import DailyRevenueStream
from tallyward.streaming.silver import ClaimStream, PatientStream, TransactionStream
from tests.support import rows
from tests.support.compare import collect_sorted_rows
from tests.support.failures import stopped_before_publishing
from tests.support.rows import (
    A,
    B,
    claim,
    parse_date,
    encounter,
    epoch_ms,
    patient,
    registry_response,
    transaction,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def interrupted(warehouse, inbox):
    def run_with_restart(stream_cls, first_batch, second_batch, stop_at):
        stream_cls(warehouse).catch_up(rows.append_raw_tables(inbox, **first_batch))
        with stopped_before_publishing(f"{stop_at}/commits"):
            stream_cls(warehouse).catch_up(
                rows.append_raw_tables(inbox, **second_batch)
            )
        return stream_cls(warehouse).catch_up(str(inbox))

    return run_with_restart


def test_transaction_stream_deduplicates_keeping_first_arrival(interrupted):
    first_batch = [
        transaction("T1", "2025-01-03", amount=2.0),
        transaction("T1", amount=1.0),
        transaction("T1", amount=1.0),
    ]
    second_batch = [
        transaction("T1", "2025-12-01", amount=3.0),
        transaction("T1", "2025-12-01", datasource=B, deptid=None),
    ]
    batches = ({"billing_transactions": batch} for batch in (first_batch, second_batch))
    stored_df = interrupted(TransactionStream, *batches, stop_at="silver/transactions")
    assert collect_sorted_rows(
        stored_df, "transaction_id", "amount", "_is_quarantined"
    ) == [("HA-T1", 1, False), ("HB-T1", 100, True)]


def test_patient_history_tracks_change_and_revert_within_one_batch(interrupted):
    address_updates = [
        patient(loaded=f"2025-02-0{day}", address=address)
        for day, address in enumerate("XYYX", start=1)
    ]
    first_batch = {"patients_a": [patient(address="X")]}
    second_batch = {"patients_a": address_updates * 2}
    history_df = interrupted(
        PatientStream, first_batch, second_batch, stop_at="silver/patients"
    )
    versions = sorted(
        collect_sorted_rows(history_df, "effective_from", "address", "is_current")
    )
    assert [(effective_from.date(), *rest) for effective_from, *rest in versions] == [
        (parse_date("2025-01-02"), "X", False),
        (parse_date("2025-02-02"), "Y", False),
        (parse_date("2025-02-04"), "X", True),
    ]


@pytest.mark.parametrize(
    "stop_at", ["streams/daily_revenue", "quarantine/late_transactions"]
)
def test_daily_revenue_avoids_double_counting_and_quarantines_late_rows(
    interrupted, warehouse, stop_at
):
    overrides = {"servicedate": epoch_ms("2025-01-01")}
    first_batch = [transaction("T1"), transaction("unsound", icdcode=None)]
    second_batch = [
        transaction(transaction_id, "2025-04-01", paidamount=None, **overrides)
        for transaction_id in ("T1", "unsound", "just in time")
    ]
    second_batch.append(transaction("late", "2025-04-02", **overrides))
    totals_df = interrupted(
        DailyRevenueStream,
        {"billing_transactions": first_batch},
        {"billing_transactions": second_batch},
        stop_at,
    )
    assert collect_sorted_rows(totals_df) == [
        (A, "D1", parse_date("2025-01-01"), 2, 200.0, 80.0, 1)
    ]
    assert collect_sorted_rows(
        DailyRevenueStream(warehouse).late_transactions.read(), "transactionid"
    ) == [("late",)]


def test_claims_match_encounters_regardless_of_arrival_order(interrupted):
    first_batch = {
        "encounters": [
            encounter("corrected"),
            encounter("unclaimed"),
            encounter("unsound", providerid=None),
        ],
        "claims": [
            claim("C1", encounterid="late"),
            claim("C2", encounterid="unclaimed", claimdate="2025-02-01"),
        ],
    }
    second_batch = {
        "encounters": [
            encounter(encounter_id, "2025-12-02")
            for encounter_id in ("corrected", "unsound", "recent")
        ]
        + [encounter("late", "2025-12-02", encounterdate=epoch_ms("2025-01-03"))],
        "claims": [
            claim(claim_id, encounterid="corrected", claimdate="2025-01-31")
            for claim_id in ("C4", "C3", "")
        ],
    }
    matches_df = interrupted(
        ClaimMatchStream, first_batch, second_batch, stop_at="streams/claim_matches"
    )
    assert collect_sorted_rows(
        matches_df, "encounterid", "claimid", "match_status"
    ) == [
        ("corrected", "C3", "CLAIMED"),
        ("late", "C1", "CLAIMED"),
        ("recent", None, "WAITING"),
        ("unclaimed", None, "OVERDUE"),
    ]


def test_late_encounter_merges_two_episodes(interrupted):
    def make_encounter(day_offset, **overrides):
        return encounter(
            f"E{day_offset}",
            encounterdate=epoch_ms("2025-01-01", day_offset),
            **overrides,
        )

    first_batch = {
        "encounters": [
            make_encounter(0),
            make_encounter(28),
            make_encounter(43),
            make_encounter(5, patientid="other"),
        ]
    }
    second_batch = {"encounters": [make_encounter(14, providerid="P2")] * 2}
    assert collect_sorted_rows(
        interrupted(
            EpisodeStream, first_batch, second_batch, stop_at="streams/care_episodes"
        )
    ) == [
        (A, "HOSP1001", parse_date("2025-01-01"), parse_date("2025-01-29"), 3, 2),
        (A, "HOSP1001", parse_date("2025-02-13"), parse_date("2025-02-13"), 1, 1),
        (A, "other", parse_date("2025-01-06"), parse_date("2025-01-06"), 1, 1),
    ]


def test_periodic_compaction_merges_small_files_and_preserves_rows(
    warehouse, inbox, monkeypatch
):
    monkeypatch.setattr("tallyward.streaming.job.BATCHES_PER_COMPACTION", 2)
    for day_offset in (0, 40, 20, 10):
        encounter_row = encounter(
            f"E{day_offset}", encounterdate=epoch_ms("2025-01-01", day_offset)
        )
        episodes_df = EpisodeStream(warehouse).catch_up(
            rows.append_raw_tables(inbox, encounters=[encounter_row])
        )
    assert collect_sorted_rows(episodes_df, "episode_start", "encounter_count") == [
        (parse_date("2025-01-01"), 3),
        (parse_date("2025-02-10"), 1),
    ]
    assert [
        len(table.read().inputFiles()) for table in EpisodeStream(warehouse).tables()
    ] == [1, 1]


def test_alerts_compare_with_last_successful_npi_lookup(interrupted):
    initial_responses = [
        registry_response(asked="2025-07-01"),
        registry_response(asked="2025-07-02"),
        registry_response(asked="2025-07-03", http_status=None),
    ]
    updated_response = registry_response(
        asked="2025-07-04",
        response_body=rows.registry_body(last_name=None, first_name="Ana"),
    )
    batches = {"npi_responses": initial_responses}, {
        "npi_responses": [updated_response] * 2
    }
    alerts_df = interrupted(
        RegistryAlertStream, *batches, stop_at="streams/registry_entries"
    )
    assert [row[1:] for row in collect_sorted_rows(alerts_df)] == [
        (parse_date("2025-07-01"), "NEW", [], None),
        (
            parse_date("2025-07-04"),
            "UPDATED",
            ["first_name", "last_name"],
            parse_date("2025-07-02"),
        ),
    ]


def test_stale_claim_never_overwrites_newer_version(warehouse, inbox):
    newer_claims = [
        claim("C1", claimstatus="Paid", modifieddate="2025-02-01"),
        claim("C2"),
        claim(None),
    ]
    older_claims = [
        claim("C1"),
        claim("C1", modifieddate="someday"),
        claim("C2", claimstatus="Denied"),
        claim(""),
    ]
    rows.write_csv(inbox / "hospital1 [newer]{1,2}%.csv", schemas.CLAIMS, newer_claims)
    ClaimStream(warehouse).catch_up(str(inbox))
    rows.write_csv(inbox / "_hospital1_older.csv", schemas.CLAIMS, older_claims)
    os.utime(inbox / "_hospital1_older.csv", (0, 86_400))
    with stopped_before_publishing("claim_states/commits"):
        ClaimStream(warehouse).catch_up(str(inbox))

    (inbox / "empty.csv").touch()
    stream = ClaimStream(warehouse)
    assert collect_sorted_rows(
        stream.catch_up(str(inbox)), "claimid", "claim_status"
    ) == [("C1", "Paid"), ("C2", "Denied")]
    assert stream.rows_without_id.read().count() == 2


def test_bronze_ingests_each_landing_file_exactly_once(warehouse, inbox):
    streams = BronzeStreams(warehouse)
    landing_dir = "landing/hospital_b/providers"
    for name in ("_first.json", "second.json"):
        rows.write_lines(
            inbox / landing_dir / name, '{"npi": 7}', "", "made-up broken line"
        )
        rows.write_lines(inbox / landing_dir / f"{name}.tmp", '{"npi": 8}')
        report_df = streams.catch_up(str(inbox))
    assert collect_sorted_rows(report_df) == [
        (f"{landing_dir}/{name}.json", "hb_providers", 1, 1)
        for name in ("_first", "second")
    ]
    assert collect_sorted_rows(streams.table(B, "providers"), "npi") == [(7,), (7,)]
    assert set(collect_sorted_rows(streams.bad_lines(B, "providers"), "_line")) == {
        ("made-up broken line",)
    }
    assert streams.table(A, "patients").isEmpty()
