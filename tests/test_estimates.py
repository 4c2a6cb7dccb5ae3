"""Compare approximate aggregates and samples with exact results, using enough rows to make the sketches lossy."""

import math
from collections import Counter
from random import Random

import pytest

from tallyward.analytics import estimates
from tallyward.analytics.claims import sample_claims_for_audit, claims_audit_sample
from tallyward.sql_definitions import expand_references
from tests.support.compare import collect_sorted_rows, fetch_sql_rows
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import transaction, write_raw_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng, base_row = Random(7), transaction()
    random_charges = [
        base_row
        | {"transactionid": f"M{i}", "patientid": str(rng.randrange(25_000))}
        | {
            "amount": rng.expovariate(0.01),
            "icdcode": str(i if i % 3 else int(rng.paretovariate(0.5))),
        }
        for i in range(40_000)
    ]
    charges = random_charges + generate_edge_case_tables()["billing_transactions"]
    return write_raw_tables(
        tmp_path_factory.mktemp("charges"), billing_transactions=charges
    )


def test_patient_volumes(spark, folder):
    exact_sql = """
        SELECT datasource, deptid, period, count(*), count(DISTINCT patientid)
        FROM (SELECT *, unnest([report_month, report_month[:4], 'all']) AS period FROM ${accepted_transactions})
        GROUP BY datasource, period, ROLLUP (deptid)
    """
    expected = {
        row[:3]: row[3:] for row in fetch_sql_rows(expand_references(exact_sql), folder)
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            estimates.approx_patient_volume_rollup(spark, folder)
        )
    }
    assert actual == {
        key: (count, pytest.approx(patient_count, rel=0.03))
        for key, (count, patient_count) in expected.items()
    }


def test_charge_percentiles(spark, folder):
    exact_sql = "SELECT datasource, procedurecode, list(amount) FROM ${accepted_transactions} WHERE amount > 0 GROUP BY ALL"
    amounts_by_key = {
        row[:2]: sorted(row[2])
        for row in fetch_sql_rows(expand_references(exact_sql), folder)
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            estimates.approx_charge_percentiles(spark, folder)
        )
    }
    assert actual.keys() == amounts_by_key.keys()
    for key, (count, min_amount, max_amount, *quantiles) in actual.items():
        amounts = amounts_by_key[key]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = math.floor(count * (probability - 0.002)) - 1
            high = math.ceil(count * (probability + 0.002))
            assert amounts[max(low, 0)] <= estimate <= amounts[min(high, count - 1)]


def test_frequent_diagnoses(spark, folder):
    exact_sql = "SELECT datasource, upper(trim(icdcode)), procedurecode FROM ${accepted_transactions}"
    items = fetch_sql_rows(expand_references(exact_sql), folder)
    counts = Counter(items)
    totals = Counter(item[0] for item in items)
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            estimates.approx_frequent_diagnoses(spark, folder)
        )
    }
    assert {
        item for item, count in counts.items() if count >= 0.002 * totals[item[0]]
    } <= actual.keys()
    for item, (estimate, total) in actual.items():
        assert total == totals[item[0]] and counts[item] >= 0.001 * total
        assert 0 <= estimate - counts[item] <= 0.00035 * total


def test_audit_sample_draws_exact_fraction_per_stratum(spark, odd_folder):
    latest_claims_sql = "SELECT datasource, claimid, claimstatus, claimamount_value FROM ${latest_claims}"
    claims = fetch_sql_rows(expand_references(latest_claims_sql), odd_folder)
    stratum_sizes = Counter((hospital, status) for hospital, _, status, _ in claims)
    sample = collect_sorted_rows(claims_audit_sample(spark, odd_folder))
    assert {row[:4] for row in sample} <= set(claims) and len(set(sample)) == len(
        sample
    )
    assert Counter((row[0], row[2], *row[4:]) for row in sample) == {
        (*stratum, size, size / math.ceil(size / 50)): math.ceil(size / 50)
        for stratum, size in stratum_sizes.items()
    }


def test_audit_sample_is_uniform_and_depends_only_on_seed(spark):
    columns = [
        "format_string('%06d', id) claimid",
        "'h' datasource",
        "'Paid' claimstatus",
        "1D claimamount",
    ]
    claims = spark.range(200_001).selectExpr(*columns)
    sample, repartitioned_sample, reseeded_sample = (
        set(collect_sorted_rows(sample_claims_for_audit(df, seed=seed), "claimid"))
        for df, seed in [(claims, 1), (claims.repartition(3), 1), (claims, 2)]
    )
    assert (
        len(sample) == 4001
        and sample == repartitioned_sample
        and len(sample & reseeded_sample) < 200
    )
    assert sum(claim_id < "100000" for (claim_id,) in sample) / len(
        sample
    ) == pytest.approx(0.5, abs=0.03)
