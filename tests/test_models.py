"""Test that each model beats a simple baseline on held-out data and handles edge cases and missing data."""

import math
from datetime import timedelta
from itertools import product
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallyward.models import denial, payment, readmission, segments
from tallyward.models.forecast import department_volume_forecast, forecast
from tallyward.sources.raw import RawTables
from tallyward.sources.records import read_claims, read_encounters
from tallyward.sql_definitions import expand_references
from tests.support.brute_force import area_under_roc, group_members_by_label
from tests.support.compare import collect_sorted_rows, fetch_sql_rows
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import (
    claim,
    parse_date,
    encounter,
    create_df,
    epoch_ms,
    patient,
    transaction,
    write_raw_tables,
)

DECIDED_CLAIMS_SQL = """
    WITH decided AS (
        SELECT *, CAST(claimstatus IN ('Denied', 'Rejected') AS INTEGER) AS label,
            if(claim_date < DATE '2025-07-01', label, NULL) AS known
        FROM ${latest_claims} WHERE claimstatus IN ('Denied', 'Rejected', 'Approved', 'Paid')
    )
    SELECT datasource, claimid, label, coalesce(avg(known) OVER (PARTITION BY payorid), avg(known) OVER ())
    FROM decided QUALIFY claim_date >= DATE '2025-07-01'
"""
ADMISSIONS_SQL = """
    WITH visits AS (SELECT *, lower(trim(encountertype)) = 'inpatient' AS admitted FROM ${accepted_encounters})
    SELECT datasource, stay.encounterid,
        CAST(bool_or(other.admitted AND other.encounter_date - stay.encounter_date BETWEEN 1 AND 30) AS INTEGER),
        count(*) FILTER (stay.encounter_date - other.encounter_date BETWEEN 1 AND 365)
    FROM visits AS stay JOIN visits AS other USING (datasource, patientid)
    WHERE stay.admitted AND stay.encounter_date BETWEEN DATE '2025-07-01' AND DATE '2025-11-30'
    GROUP BY ALL
"""


@pytest.fixture
def folder(sample_tables):
    return str(sample_tables / "sf0.1")


def check_labels_and_get_scores(scored, reference_sql, folder):
    """Check keys and labels against the reference query, then return the labels, model scores and baseline scores."""
    actual = sorted(collect_sorted_rows(scored))
    expected = sorted(fetch_sql_rows(expand_references(reference_sql), folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(0 <= row[3] <= 1 for row in actual)
    return (
        [row[2] for row in actual],
        [row[3] for row in actual],
        [row[3] for row in expected],
    )


def test_denial_model_beats_payor_denial_rate_baseline(spark, folder, warehouse):
    scored = denial.claim_denial_model(spark, folder, warehouse.folder)
    labels, scores, baseline_scores = check_labels_and_get_scores(
        scored, DECIDED_CLAIMS_SQL, folder
    )
    assert (
        area_under_roc(labels, scores) > area_under_roc(labels, baseline_scores) + 0.02
    )
    assert fmean(scores) == pytest.approx(fmean(labels), abs=0.02)

    metrics = warehouse.read(f"{denial.MODEL_PATH}/quality").first()
    assert metrics.area_under_roc == pytest.approx(area_under_roc(labels, scores))
    assert set(collect_sorted_rows(scored.drop("label"))) < set(
        collect_sorted_rows(denial.score_claims(warehouse, read_claims(spark, folder)))
    )


def test_denial_model_learns_synthetic_rule_despite_edge_case_claims(spark, tmp_path):
    rng = Random(1)
    claims = generate_edge_case_tables()["claims"]
    for i in range(2000):
        claim_date = parse_date("2025-06-30") + timedelta(i % 2)
        payor = rng.choice("ABCD")
        delay_days = rng.randrange(80)
        is_denied = rng.random() < (0.95 if payor == "A" or delay_days > 60 else 0.05)
        dates = {
            "claimdate": str(claim_date),
            "servicedate": str(claim_date - timedelta(delay_days)),
        }
        claims.append(
            claim(
                f"N{i}",
                payorid=payor,
                claimstatus="Denied" if is_denied else "Paid",
                **dates,
            )
        )
    folder = write_raw_tables(tmp_path, claims=claims)
    labels, scores, baseline_scores = check_labels_and_get_scores(
        denial.claim_denial_model(spark, folder), DECIDED_CLAIMS_SQL, folder
    )
    assert (
        area_under_roc(labels, scores) > 0.85 > area_under_roc(labels, baseline_scores)
    )


def test_denial_model_does_not_train_on_scored_claims(spark, tmp_path):
    claims = [
        claim(f"C{i}", claimdate="2025-08-01", claimstatus="Denied") for i in range(20)
    ]
    scored = denial.claim_denial_model(spark, write_raw_tables(tmp_path, claims=claims))
    assert [
        score for (score,) in collect_sorted_rows(scored, "denial_probability")
    ] == pytest.approx([0.5] * 20)


def test_readmission_model_beats_prior_visit_count_baseline(spark, folder, warehouse):
    scored = readmission.readmission_risk_model(spark, folder, warehouse.folder)
    labels, scores, baseline_scores = check_labels_and_get_scores(
        scored, ADMISSIONS_SQL, folder
    )
    assert (
        area_under_roc(labels, scores) > area_under_roc(labels, baseline_scores) + 0.02
    )


def test_readmission_model_learns_higher_risk_for_older_patients(spark, tmp_path):
    patients = [patient("undated", dob=None)]
    encounters = [encounter("unsound", providerid=None)]
    for i in range(200):
        birth_year = 1930 + i % 70
        admission_date = "2025-08-01" if i % 3 == 0 else "2025-02-01"
        patients.append(patient(str(i), dob=epoch_ms(f"{birth_year}-06-01")))
        for days in (0, 30) if birth_year < 1955 else (0, 31):
            admission = {
                "patientid": str(i),
                "encountertype": "Inpatient",
                "encounterdate": epoch_ms(admission_date, days),
            }
            encounters += [encounter(f"E{i}-{days}", **admission)] * 2
    folder = write_raw_tables(tmp_path, patients_a=patients, encounters=encounters)
    labels, scores, _ = check_labels_and_get_scores(
        readmission.readmission_risk_model(spark, folder), ADMISSIONS_SQL, folder
    )
    assert area_under_roc(labels, scores) > 0.95


def test_readmission_risk_does_not_depend_on_later_encounters(
    skewed_spark, odd_folder, warehouse
):
    scored = readmission.readmission_risk_model(
        skewed_spark, odd_folder, warehouse.folder
    )
    check_labels_and_get_scores(scored, ADMISSIONS_SQL, odd_folder)

    truncated_encounters = read_encounters(skewed_spark, odd_folder).filter(
        "encounter_date < DATE '2025-09-20'"
    )
    patients = RawTables(skewed_spark, odd_folder).current("patients")
    truncated_scores = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            readmission.score_admissions(warehouse, truncated_encounters, patients)
        )
    }
    score_pairs = [
        (row[3], truncated_scores[row[:2]])
        for row in collect_sorted_rows(scored)
        if row[:2] in truncated_scores
    ]
    assert score_pairs and all(
        full_score == truncated_score for full_score, truncated_score in score_pairs
    )


def test_payment_model_beats_overall_paid_ratio_baseline(spark, folder, warehouse):
    paid_sql = "SELECT * FROM ${accepted_transactions} WHERE amount > 0 AND paidamount IS NOT NULL"
    paid_ratio_sql = f"SELECT sum(paidamount) / sum(amount) FROM ({paid_sql}) WHERE service_date < DATE '2025-07-01'"
    [(paid_ratio,)] = fetch_sql_rows(expand_references(paid_ratio_sql), folder)
    scored = payment.expected_payment_model(spark, folder, warehouse.folder)
    amount, actual, predicted = np.array(
        collect_sorted_rows(scored.dropna(), "amount", "paid_amount", "expected_paid")
    ).T
    mae = np.abs(predicted - actual).mean()
    assert mae < 0.75 * np.abs(amount * paid_ratio - actual).mean()
    metrics = warehouse.read(f"{payment.MODEL}/quality").first()
    assert metrics.mean_absolute_error == pytest.approx(mae)
    assert metrics.total_value == pytest.approx(metrics.total_paid, rel=0.05)


def test_payment_model_shrinks_small_groups_toward_parent_estimate(
    skewed_spark, tmp_path
):
    def make_payments(count, paidamount, **overrides):
        return [
            transaction(f"{paidamount}-{i}", paidamount=paidamount, **overrides)
            for i in range(count)
        ]

    train_rows = (
        make_payments(15, 130.0)
        + make_payments(20, 60.0, amounttype="Lab")
        + make_payments(40, 30.0, payorid="other")
    )
    train_rows += make_payments(
        80, -5.0, payorid="self", lineofbusiness="Self"
    ) + make_payments(200, None)
    unseen_charge_type = {"amounttype": ""}
    unseen_payor = {"payorid": "new"}
    cases = [
        {},
        unseen_charge_type,
        unseen_payor,
        unseen_payor | {"lineofbusiness": "new"},
        {"amount": 0.0},
        {"deptid": None},
    ]
    holdout_rows = [
        transaction(f"T{i}", "2025-08-01", **overrides)
        for i, overrides in enumerate(cases)
    ]
    scored = payment.expected_payment_model(
        skewed_spark,
        write_raw_tables(tmp_path, billing_transactions=train_rows + holdout_rows * 2),
    )
    # The medians are 0 overall, 30 for the line of business, 60 for the payor and 100 for the payor's charge type.
    line_estimate = (75 * 30 + 0) / 76
    payor_estimate = (35 * 60 + line_estimate) / 36
    expected = {
        "T0": (15 * 100 + payor_estimate) / 16,
        "T1": payor_estimate,
        "T2": line_estimate,
        "T3": 0,
    }
    assert dict(
        collect_sorted_rows(scored, "transactionid", "expected_paid")
    ) == pytest.approx(expected)


def test_segments_have_lower_inertia_than_billing_quintiles(
    spark, sample_tables, warehouse
):
    segmented = segments.patient_segments(
        spark, str(sample_tables / "sf0.01"), warehouse.folder
    )
    data = np.array(
        collect_sorted_rows(
            segmented, "encounter_count", "total_billed", "recency_days", "segment"
        )
    )
    features = np.log1p(data[:, :3].clip(min=0))
    features, segment_ids = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), data[:, 3].astype(int)

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    billing_quintiles = data[:, 1].argsort().argsort() * 5 // len(data)
    assert (
        set(segment_ids) == set(range(5))
        and (
            compute_squared_distances(segment_ids).argmin(axis=1) == segment_ids
        ).mean()
        > 0.97
    )
    assert (
        np.choose(segment_ids, compute_squared_distances(segment_ids).T).sum()
        < 0.8
        * np.choose(
            billing_quintiles, compute_squared_distances(billing_quintiles).T
        ).sum()
    )
    saved_model = PipelineModel.load(warehouse.path(segments.MODEL))
    assert collect_sorted_rows(
        segments.assign_segments(saved_model, segmented.drop("segment"))
    ) == collect_sorted_rows(segmented)


def test_segments_recover_five_synthetic_patient_clusters(spark, tmp_path):
    cluster_profiles = [
        (1, 10.0, 1),
        (1, 10.0, 600),
        (1, 90_000.0, 30),
        (12, 1.0, 1),
        (12, 9_000.0, 600),
    ]
    charges = [transaction("unsound", amount=None)]
    for cluster, (visit_count, amount, days_ago) in enumerate(cluster_profiles):
        for i, visit in product(range(25), range(visit_count)):
            values = {
                "amount": amount * (1 + i / 100),
                "servicedate": epoch_ms("2025-12-31", -days_ago),
            }
            ids = {"patientid": f"{cluster}-{i}", "encounterid": str(visit)}
            charges.append(transaction(f"{cluster}-{i}-{visit}", **ids, **values))
    segmented = segments.patient_segments(
        spark, write_raw_tables(tmp_path, billing_transactions=charges)
    )
    assignments = collect_sorted_rows(segmented, "patientid", "segment")
    assert group_members_by_label(assignments) == group_members_by_label(
        (patient_id, patient_id[0]) for patient_id, _ in assignments
    )


def test_patients_with_identical_features_share_one_segment(spark, tmp_path):
    refunds = [
        transaction(f"T{i}", "2026-02-01", patientid=str(i), amount=-5.0)
        for i in range(3)
    ]
    segmented = segments.patient_segments(
        spark, write_raw_tables(tmp_path, billing_transactions=refunds * 2)
    )
    assert [row[2:] for row in collect_sorted_rows(segmented)] == [
        (1, -5.0, -31, 0)
    ] * 3


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    daily_counts_sql = "SELECT datasource, departmentid, encounter_date, count(*) FROM ${accepted_encounters} GROUP BY ALL"
    counts = {
        row[:3]: row[3]
        for row in fetch_sql_rows(expand_references(daily_counts_sql), folder)
    }
    forecast_rows = collect_sorted_rows(department_volume_forecast(spark, folder))

    def predict_seasonal_naive(hospital, department, forecast_date):
        weeks_back = (forecast_date - parse_date("2025-09-24")).days // 7
        return counts.get(
            (hospital, department, forecast_date - timedelta(weeks=weeks_back)), 0
        )

    actual = [counts.get(row[:3], 0) for row in forecast_rows]
    assert [row[3] for row in forecast_rows] == actual
    baseline = [predict_seasonal_naive(*row[:3]) for row in forecast_rows]
    assert math.dist(actual, [row[4] for row in forecast_rows]) < 0.85 * math.dist(
        actual, baseline
    )


def test_forecast_extends_constant_series_and_ignores_future_data(spark, tmp_path):
    def make_encounters(department, day_offsets):
        dates = (epoch_ms("2025-10-01", offset) for offset in day_offsets)
        return [
            encounter(
                f"{department}{i}", departmentid=department, encounterdate=date_ms
            )
            for i, date_ms in enumerate(dates)
        ]

    encounters = (
        make_encounters("steady", [*range(-70, 0)] * 2 + [3] * 50)
        + make_encounters("short", [-1])
        + make_encounters("unborn", [0])
    )
    encounters += make_encounters("ancient", [-700_000]) + make_encounters(None, [-1])
    forecast_rows = collect_sorted_rows(
        department_volume_forecast(
            spark, write_raw_tables(tmp_path, encounters=encounters)
        )
    )
    assert len(forecast_rows) == 3 * 28 and all(
        0 <= row[4] < 3 for row in forecast_rows
    )
    assert [row[4] for row in forecast_rows if row[1] == "steady"] == pytest.approx(
        [2] * 28, rel=0.1
    )


def test_forecast_tracks_level_shift_and_ignores_outlier(spark):
    def make_series(department, count_fn):
        return [
            (
                "hospital_a",
                department,
                parse_date("2025-10-01") - timedelta(days_ago),
                count_fn(days_ago),
            )
            for days_ago in range(1, 301)
        ]

    rows = make_series(
        "grown", lambda days_ago: 60 if days_ago <= 21 else 2
    ) + make_series("bulk", lambda days_ago: 900 if days_ago == 20 else 10)
    daily_counts = create_df(
        spark, "datasource string, departmentid string, day date, encounters long", rows
    )
    mean_forecasts = (
        forecast(daily_counts, parse_date("2025-10-01"), 28)
        .groupBy("departmentid")
        .avg("forecast_count")
    )
    assert dict(collect_sorted_rows(mean_forecasts)) == pytest.approx(
        {"grown": 60, "bulk": 10}
    )
