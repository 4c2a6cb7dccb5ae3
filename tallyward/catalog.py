"""Registry of the jobs and streams available from the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyward.analytics import (
    care,
    charges,
    claims,
    estimates,
    receivables,
    referrals,
    revenue,
)
from tallyward.gold import jobs as gold
from tallyward.gold import reconcile, refresh
from tallyward.identity import duplicates, masking, master_index
from tallyward.ingestion import extract, monitoring
from tallyward.models import denial, forecast, payment, readmission, segments
from tallyward.plans import backfill
from tallyward.quality import integrity, profile, quarantine, references
from tallyward.registry import jobs as registry
from tallyward.registry import master, reports
from tallyward.silver import changes, corrections
from tallyward.silver import jobs as silver
from tallyward.streaming.alerts import RegistryAlertStream
from tallyward.streaming.bronze import BronzeStreams
from tallyward.streaming.claim_match import ClaimMatchStream
from tallyward.streaming.episodes import EpisodeStream
from tallyward.streaming.revenue import DailyRevenueStream
from tallyward.streaming.silver import ClaimStream, PatientStream, TransactionStream

# Each job takes a SparkSession and the raw table folder, followed by its own optional parameters.
JOBS: dict[str, Callable[..., DataFrame]] = {
    "extract_transactions_incremental": extract.extract_transactions_incremental,
    "load_audit_health": monitoring.load_audit_health,
    "watermark_missed_rows": monitoring.watermark_missed_rows,
    "watermark_lookback_coverage": monitoring.watermark_lookback_coverage,
    "silver_departments_reload": silver.departments_reload,
    "silver_cpt_merge": silver.cpt_merge,
    "silver_claims_merge": silver.claims_merge,
    "silver_providers_scd2": silver.providers_history,
    "silver_patients_scd2": silver.patients_history,
    "silver_encounters_append": silver.encounters_append,
    "silver_transactions_append": silver.transactions_append,
    "departments_latest_merge": corrections.departments_latest_merge,
    "transactions_upsert_corrections": corrections.transactions_upsert_corrections,
    "providers_snapshot_diff": changes.providers_snapshot_diff,
    "patients_as_of_date": changes.patients_as_of_date,
    "patient_attribute_changes": changes.patient_attribute_changes,
    "gold_provider_department_charge": gold.provider_department_charge,
    "gold_patient_history": gold.patient_history,
    "gold_provider_performance": gold.provider_performance,
    "gold_department_analytics": gold.department_analytics,
    "gold_financial_metrics": gold.financial_metrics,
    "mart_incremental_refresh": refresh.mart_incremental_refresh,
    "mart_rebuild_and_reconcile": reconcile.mart_rebuild_and_reconcile,
    "npi_registry_snapshot": registry.registry_snapshot,
    "npi_provider_validation": registry.provider_validation,
    "npi_change_detection": registry.change_detection,
    "provider_master_upsert": master.provider_master_upsert,
    "provider_mismatch_report": reports.provider_mismatch_report,
    "provider_npi_quality_rules": reports.provider_npi_quality_rules,
    "unverified_provider_billing": reports.unverified_provider_billing,
    "backfill_with_resume": backfill.backfill_with_resume,
    "quarantine_split_transactions": quarantine.quarantine_split_transactions,
    "quarantine_summary": quarantine.quarantine_summary,
    "claims_format_validation": quarantine.claims_format_validation,
    "orphan_reference_report": references.orphan_reference_report,
    "claim_transaction_reconciliation": references.claim_transaction_reconciliation,
    "retired_code_billing": references.retired_code_billing,
    "transactions_column_profile": profile.transactions_column_profile,
    "landing_schema_drift": profile.landing_schema_drift,
    "silver_integrity_checks": integrity.silver_integrity_checks,
    "financial_rollup": revenue.financial_rollup,
    "late_arrival_restatement": revenue.late_arrival_restatement,
    "department_revenue_trend": revenue.department_revenue_trend,
    "top_procedures_by_department": revenue.top_procedures_by_department,
    "receivables_aging": receivables.receivables_aging,
    "receivables_roll_forward": receivables.receivables_roll_forward,
    "patient_running_balance": receivables.patient_running_balance,
    "provider_charge_point_in_time": charges.provider_charge_point_in_time,
    "duplicate_charge_detection": charges.duplicate_charge_detection,
    "provider_charge_outliers": charges.provider_charge_outliers,
    "procedure_bundle_rules": charges.procedure_bundle_rules,
    "claim_status_transitions": claims.claim_status_transitions,
    "payor_scorecard": claims.payor_scorecard,
    "claim_denial_recovery": claims.claim_denial_recovery,
    "claims_audit_sample": claims.claims_audit_sample,
    "readmission_rate": care.readmission_rate,
    "patient_cohort_retention": care.patient_cohort_retention,
    "provider_referral_rank": referrals.provider_referral_rank,
    "provider_communities": referrals.provider_communities,
    "approx_patient_volume_rollup": estimates.approx_patient_volume_rollup,
    "approx_charge_percentiles": estimates.approx_charge_percentiles,
    "approx_frequent_diagnoses": estimates.approx_frequent_diagnoses,
    "patients_masked_export": masking.patients_masked_export,
    "patient_master_index": master_index.patient_master_index,
    "patient_fuzzy_duplicates": duplicates.patient_fuzzy_duplicates,
    "claim_denial_model": denial.claim_denial_model,
    "expected_payment_model": payment.expected_payment_model,
    "readmission_risk_model": readmission.readmission_risk_model,
    "patient_segments": segments.patient_segments,
    "department_volume_forecast": forecast.department_volume_forecast,
}

# These jobs also accept a warehouse instead of the raw tables, and then read its silver tables. The other jobs
# need data that silver doesn't retain, such as every ingested version of a record.
WAREHOUSE_JOBS = frozenset(
    {
        "gold_provider_department_charge",
        "gold_patient_history",
        "gold_provider_performance",
        "gold_department_analytics",
        "gold_financial_metrics",
        "mart_rebuild_and_reconcile",
        "silver_integrity_checks",
        "financial_rollup",
        "late_arrival_restatement",
        "department_revenue_trend",
        "duplicate_charge_detection",
        "provider_charge_outliers",
        "procedure_bundle_rules",
        "payor_scorecard",
        "claims_audit_sample",
        "readmission_rate",
        "patient_cohort_retention",
        "approx_patient_volume_rollup",
        "approx_charge_percentiles",
        "approx_frequent_diagnoses",
        "claim_denial_model",
        "expected_payment_model",
        "patient_segments",
        "department_volume_forecast",
    }
)

# Each stream is constructed with a warehouse and watches the input folder passed when it starts.
STREAMS = {
    "bronze": BronzeStreams,
    "transactions": TransactionStream,
    "patients": PatientStream,
    "claims": ClaimStream,
    "daily_revenue": DailyRevenueStream,
    "claim_matches": ClaimMatchStream,
    "care_episodes": EpisodeStream,
    "registry_alerts": RegistryAlertStream,
}
