"""Each job's rows equal those of its DuckDB statement, as a multiset."""

from __future__ import annotations

import os

import pytest

from churnlake.plans import duckdb_sql as sql
from churnlake.plans import jobs
from tests.conftest import as_multiset, data_root, duckdb_rows

CASES = {
    "subscription_keys": (jobs.subscription_keys, sql.SUBSCRIPTION_KEYS_SQL),
    "customer_keys": (jobs.customer_keys, sql.CUSTOMER_KEYS_SQL),
    "build_stg_subscriptions": (jobs.build_stg_subscriptions, sql.BUILD_STG_SUBSCRIPTIONS_SQL),
    "build_stg_customers": (jobs.build_stg_customers, sql.BUILD_STG_CUSTOMERS_SQL),
    "build_dim_customers": (jobs.build_dim_customers, sql.BUILD_DIM_CUSTOMERS_SQL),
    "build_fact_subscriptions": (jobs.build_fact_subscriptions, sql.BUILD_FACT_SUBSCRIPTIONS_SQL),
    "enriched_subscriptions": (jobs.enriched_subscriptions, sql.ENRICHED_SUBSCRIPTIONS_SQL),
    "matched_subscriptions": (jobs.matched_subscriptions, sql.MATCHED_SUBSCRIPTIONS_SQL),
    "orphan_subscriptions": (jobs.orphan_subscriptions, sql.ORPHAN_SUBSCRIPTIONS_SQL),
    "churn_by_state": (jobs.churn_by_state, sql.CHURN_BY_STATE_SQL),
    "support_calls_impact": (jobs.support_calls_impact, sql.SUPPORT_CALLS_IMPACT_SQL),
    "churn_by_state_mean_spend": (jobs.churn_by_state_mean_spend, sql.CHURN_BY_STATE_MEAN_SPEND_SQL),
    "support_calls_impact_matched": (jobs.support_calls_impact_matched, sql.SUPPORT_CALLS_IMPACT_MATCHED_SQL),
    "dashboard_kpis": (jobs.dashboard_kpis, sql.DASHBOARD_KPIS_SQL),
    "top_churn_states": (jobs.top_churn_states, sql.TOP_CHURN_STATES_SQL),
    "churn_by_call_threshold": (jobs.churn_by_call_threshold, sql.CHURN_BY_CALL_THRESHOLD_SQL),
    "retention_candidates": (jobs.retention_candidates, sql.RETENTION_CANDIDATES_SQL),
    "warehouse_quality_report": (jobs.warehouse_quality_report, sql.WAREHOUSE_QUALITY_REPORT_SQL),
    "key_uniqueness_violations": (jobs.key_uniqueness_violations, sql.KEY_UNIQUENESS_VIOLATIONS_SQL),
    "churn_label_values": (jobs.churn_label_values, sql.CHURN_LABEL_VALUES_SQL),
    "state_code_variants": (jobs.state_code_variants, sql.STATE_CODE_VARIANTS_SQL),
    "churn_by_area_code": (jobs.churn_by_area_code, sql.CHURN_BY_AREA_CODE_SQL),
    "churn_by_international_plan": (jobs.churn_by_international_plan, sql.CHURN_BY_INTERNATIONAL_PLAN_SQL),
    "churn_by_vmail_plan": (jobs.churn_by_vmail_plan, sql.CHURN_BY_VMAIL_PLAN_SQL),
    "churn_by_plan_mix": (jobs.churn_by_plan_mix, sql.CHURN_BY_PLAN_MIX_SQL),
    "churn_by_account_length_band": (jobs.churn_by_account_length_band, sql.CHURN_BY_ACCOUNT_LENGTH_BAND_SQL),
    "churn_by_state_and_calls": (jobs.churn_by_state_and_calls, sql.CHURN_BY_STATE_AND_CALLS_SQL),
    "churn_by_call_threshold_sweep": (jobs.churn_by_call_threshold_sweep, sql.CHURN_BY_CALL_THRESHOLD_SWEEP_SQL),
    "churned_revenue_by_state": (jobs.churned_revenue_by_state, sql.CHURNED_REVENUE_BY_STATE_SQL),
    "churn_by_plan_and_call_threshold": (
        jobs.churn_by_plan_and_call_threshold,
        sql.CHURN_BY_PLAN_AND_CALL_THRESHOLD_SQL,
    ),
    "distinct_customer_revenue_by_state": (
        jobs.distinct_customer_revenue_by_state,
        sql.DISTINCT_CUSTOMER_REVENUE_BY_STATE_SQL,
    ),
    "customer_subscription_summary": (jobs.customer_subscription_summary, sql.CUSTOMER_SUBSCRIPTION_SUMMARY_SQL),
    "customers_without_subscriptions": (
        jobs.customers_without_subscriptions,
        sql.CUSTOMERS_WITHOUT_SUBSCRIPTIONS_SQL,
    ),
    "churn_by_avatar": (jobs.churn_by_avatar, sql.CHURN_BY_AVATAR_SQL),
    "retention_candidates_by_state": (jobs.retention_candidates_by_state, sql.RETENTION_CANDIDATES_BY_STATE_SQL),
    "duplicate_customer_emails": (jobs.duplicate_customer_emails, sql.DUPLICATE_CUSTOMER_EMAILS_SQL),
    "engagement_by_membership_band": (jobs.engagement_by_membership_band, sql.ENGAGEMENT_BY_MEMBERSHIP_BAND_SQL),
    "mart_reconciliation": (jobs.mart_reconciliation, sql.MART_RECONCILIATION_SQL),
    "load_reconciliation": (jobs.load_reconciliation, sql.LOAD_RECONCILIATION_SQL),
    "redelivered_files": (jobs.redelivered_files, sql.REDELIVERED_FILES_SQL),
    "churn_by_state_tenure_trend": (jobs.churn_by_state_tenure_trend, sql.CHURN_BY_STATE_TENURE_TREND_SQL),
    "delivery_latency_by_dataset": (jobs.delivery_latency_by_dataset, sql.DELIVERY_LATENCY_BY_DATASET_SQL),
    "subscription_history": (jobs.subscription_history, sql.SUBSCRIPTION_HISTORY_SQL),
    "late_deliveries": (jobs.late_deliveries, sql.LATE_DELIVERIES_SQL),
    "daily_load_volume": (jobs.daily_load_volume, sql.DAILY_LOAD_VOLUME_SQL),
    "duplicate_raw_rows": (jobs.duplicate_raw_rows, sql.DUPLICATE_RAW_ROWS_SQL),
    "raw_subscription_profile": (jobs.raw_subscription_profile, sql.RAW_SUBSCRIPTION_PROFILE_SQL),
    "raw_customer_profile": (jobs.raw_customer_profile, sql.RAW_CUSTOMER_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_duckdb(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, statement = CASES[name]
    got = job(spark, data_dir)
    expected = duckdb_rows(data_dir, statement)
    rows = got.collect()
    assert len(rows) == len(expected)
    assert as_multiset(rows) == as_multiset(expected)
