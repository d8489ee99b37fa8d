"""Runnable jobs over a folder of landed raw tables.

Each job takes a ``SparkSession`` and the folder that holds
``raw_subscriptions.parquet``, ``raw_customers.parquet`` and
``landing_files.parquet``, and returns a ``DataFrame``. Jobs that build a
warehouse relation also write it to the catalog and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.functions import normalize_text, to_money
from churnlake.operators import quality
from churnlake.operators.joins import matched_facts, orphan_facts, star_join
from churnlake.plans import analyses, drivers, identity, key_index, loading, marts, models, risk, summaries, timeline, warehouse
from churnlake.plans.incremental import clean_rows
from churnlake.plans.models import DEFAULT_MODULUS
from churnlake.sources import catalog
from churnlake.sources.raw_tables import landing_files, raw_customers, raw_subscriptions, read_table


# Columns of the fact and dimension that the state-level marts read.
MART_FACT_COLUMNS = ("customer_id", "state_code", "customer_service_calls", "is_churned")
SPEND_DIM_COLUMNS = ("customer_id", "yearly_amount_spent_usd")


def fact_from_raw(
    spark: SparkSession,
    data_dir: str,
    modulus: int = DEFAULT_MODULUS,
    columns=models.FACT_SUBSCRIPTION_COLUMNS,
) -> DataFrame:
    """Gold subscription fact columns computed from the raw subscriptions.

    Only the raw inputs of ``columns`` go through the keying shuffle.
    """
    return models.stg_subscriptions(raw_subscriptions(spark, data_dir), modulus, columns=columns)


def dim_from_raw(spark: SparkSession, data_dir: str, columns=models.DIM_CUSTOMER_COLUMNS) -> DataFrame:
    """The full gold customer dimension (or some of its columns) from the raw customers."""
    return models.stg_customers(raw_customers(spark, data_dir), columns=columns)


def reachable_dim(
    spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS, columns=models.DIM_CUSTOMER_COLUMNS
):
    """Customer dimension rows a subscription can point at, and their key bound (see ``reachable_customers``)."""
    return models.reachable_customers(raw_customers(spark, data_dir), modulus, columns)


def enriched_from_raw(
    spark: SparkSession,
    data_dir: str,
    modulus: int = DEFAULT_MODULUS,
    fact_columns=models.FACT_SUBSCRIPTION_COLUMNS,
    dim_columns=models.DIM_CUSTOMER_COLUMNS,
) -> DataFrame:
    """Fact rows joined to their customers: fact columns, then dimension columns."""
    dim, bound = reachable_dim(spark, data_dir, modulus, dim_columns)
    return star_join(fact_from_raw(spark, data_dir, modulus, fact_columns), dim, "customer_id", bound)


def state_enriched(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """The joined rows the state-level marts aggregate, with only the columns they read."""
    return enriched_from_raw(spark, data_dir, modulus, MART_FACT_COLUMNS, SPEND_DIM_COLUMNS)


# Keys --------------------------------------------------------------------------------------------


def subscription_keys(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Gap-free subscription keys and round-robin customer keys with lineage."""
    return models.subscription_keys(raw_subscriptions(spark, data_dir), modulus)


def customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free customer keys in file order with lineage."""
    return models.customer_keys(raw_customers(spark, data_dir))


# Silver and gold tables --------------------------------------------------------------------------


def build_stg_subscriptions(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Write ``silver.stg_subscriptions`` from the raw subscriptions and return it."""
    stg = models.stg_subscriptions(raw_subscriptions(spark, data_dir), modulus)
    return catalog.replace_table(stg, "silver", "stg_subscriptions")


def build_stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``silver.stg_customers`` from the raw customers and return it."""
    stg = models.stg_customers(raw_customers(spark, data_dir))
    return catalog.replace_table(stg, "silver", "stg_customers")


def build_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``gold.dim_customers`` from the raw customers and return it."""
    return catalog.replace_table(dim_from_raw(spark, data_dir), "gold", "dim_customers")


def build_fact_subscriptions(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Write ``gold.fact_subscriptions`` from the raw subscriptions and return it."""
    fact = fact_from_raw(spark, data_dir, modulus)
    return catalog.replace_table(fact, "gold", "fact_subscriptions")


# Star join and referential views -----------------------------------------------------------------


def enriched_subscriptions(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Each fact subscription with its customer's attributes."""
    return enriched_from_raw(spark, data_dir, modulus)


def matched_subscriptions(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Fact subscriptions that have a customer, without customer columns."""
    dim, bound = reachable_dim(spark, data_dir, modulus, ("customer_id",))
    return matched_facts(fact_from_raw(spark, data_dir, modulus), dim, "customer_id", bound)


def orphan_subscriptions(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Fact subscriptions whose customer key has no customer row."""
    dim, bound = reachable_dim(spark, data_dir, modulus, ("customer_id",))
    return orphan_facts(fact_from_raw(spark, data_dir, modulus), dim, "customer_id", bound)


# Marts and dashboard figures ---------------------------------------------------------------------


def publish_mart(spark: SparkSession, data_dir: str, modulus: int, name: str, statement: str) -> None:
    """Publish a mart as a view over the gold tables, which are first built anew unless they hold this input.

    The view is recomputed on every read, so it follows later builds of the gold tables.
    """
    source = warehouse.build_source(spark, data_dir, modulus)
    for table, rows in (("fact_subscriptions", lambda: fact_from_raw(spark, data_dir, modulus)), ("dim_customers", lambda: dim_from_raw(spark, data_dir))):
        if not catalog.table_exists(spark, "gold", table) or catalog.properties(spark, "gold", table).get("rows_from") != source:
            catalog.replace_table(rows(), "gold", table, source)
    catalog.replace_view(spark, "gold", name, statement)


def churn_by_state(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Per state churn, support calls and summed spend, highest churn rate first."""
    publish_mart(spark, data_dir, modulus, "mart_churn_by_state", warehouse.CHURN_BY_STATE_VIEW)
    return marts.churn_by_state(state_enriched(spark, data_dir, modulus))


def support_calls_impact(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Churn per number of support calls over every fact subscription."""
    publish_mart(spark, data_dir, modulus, "mart_support_calls_impact", warehouse.SUPPORT_CALLS_IMPACT_VIEW)
    calls = ("customer_service_calls", "is_churned")
    return marts.support_calls_impact(fact_from_raw(spark, data_dir, modulus, calls))


def churn_by_state_mean_spend(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """The state mart with mean instead of summed spend."""
    publish_mart(spark, data_dir, modulus, "mart_churn_by_state", warehouse.CHURN_BY_STATE_MEAN_SPEND_VIEW)
    return marts.churn_by_state_mean_spend(state_enriched(spark, data_dir, modulus))


def support_calls_impact_matched(
    spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS
) -> DataFrame:
    """The support-call mart over subscriptions that have a customer, descending."""
    publish_mart(spark, data_dir, modulus, "mart_support_calls_impact", warehouse.SUPPORT_CALLS_IMPACT_MATCHED_VIEW)
    dim, bound = reachable_dim(spark, data_dir, modulus, ("customer_id",))
    fact = fact_from_raw(spark, data_dir, modulus, ("customer_id", "customer_service_calls", "is_churned"))
    return marts.support_calls_impact_matched(fact, dim, bound)


def dashboard_kpis(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Headline figures rolled up from the state mart."""
    return marts.dashboard_kpis(marts.churn_by_state_unordered(state_enriched(spark, data_dir, modulus)))


def top_churn_states(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS, k: int = 10) -> DataFrame:
    """The ``k`` states with the highest churn rate."""
    return marts.top_churn_states(marts.churn_by_state_unordered(state_enriched(spark, data_dir, modulus)), k)


def churn_by_call_threshold(
    spark: SparkSession, data_dir: str, threshold: int = 4, modulus: int = DEFAULT_MODULUS
) -> DataFrame:
    """Churn at or above a support-call threshold against below it."""
    calls = ("customer_service_calls", "is_churned")
    return marts.churn_by_call_threshold(fact_from_raw(spark, data_dir, modulus, calls), threshold)


def retention_candidates(
    spark: SparkSession, data_dir: str, min_calls: int = 3, modulus: int = DEFAULT_MODULUS
) -> DataFrame:
    """Subscriptions not churned that reached ``min_calls`` support calls, with customer details."""
    enriched = enriched_from_raw(
        spark,
        data_dir,
        modulus,
        ("subscription_id", "customer_id", "state_code", "customer_service_calls", "is_churned"),
        ("customer_id", "email", "yearly_amount_spent_usd"),
    )
    return marts.retention_candidates(enriched, min_calls)


# Quality -----------------------------------------------------------------------------------------


def warehouse_quality_report(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """The six declared checks over the gold tables built from the raw tables."""
    dim = dim_from_raw(spark, data_dir, ("customer_id",))
    fact = fact_from_raw(spark, data_dir, modulus, ("subscription_id", "customer_id"))
    return quality.warehouse_quality_report(dim, fact)


def key_uniqueness_violations(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Each primary-key value of the gold tables that occurs more than once."""
    dim = dim_from_raw(spark, data_dir, ("customer_id",))
    fact = fact_from_raw(spark, data_dir, modulus, ("subscription_id",))
    return quality.key_uniqueness_violations(dim, fact)


# Breakdowns and summaries -------------------------------------------------------------------------


def churn_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw churn label spelling, its rows and how it is parsed."""
    return analyses.churn_label_values(raw_subscriptions(spark, data_dir))


def state_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw state spelling and the state code it becomes."""
    return analyses.state_code_variants(raw_subscriptions(spark, data_dir))


def churn_by_area_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per phone area code over all silver subscriptions."""
    stg = fact_from_raw(spark, data_dir, DEFAULT_MODULUS, ("area_code", "is_churned"))
    return analyses.churn_by(stg, "area_code")


def churn_by_international_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per stored international-plan value."""
    fact = fact_from_raw(spark, data_dir, DEFAULT_MODULUS, ("has_international_plan", "is_churned"))
    return analyses.churn_by(fact, "has_international_plan")


def churn_by_vmail_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per stored voicemail-plan value."""
    fact = fact_from_raw(spark, data_dir, DEFAULT_MODULUS, ("has_vmail_plan", "is_churned"))
    return analyses.churn_by(fact, "has_vmail_plan")


def churn_by_plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per combination of international and voicemail plan values."""
    fact = fact_from_raw(
        spark, data_dir, DEFAULT_MODULUS, ("has_international_plan", "has_vmail_plan", "is_churned")
    )
    return analyses.churn_by(fact, "has_international_plan", "has_vmail_plan")


def churn_by_account_length_band(spark: SparkSession, data_dir: str, band: int = 12) -> DataFrame:
    """Churn per tenure band of ``band`` months."""
    fact = fact_from_raw(spark, data_dir, DEFAULT_MODULUS, ("account_length_months", "is_churned"))
    return analyses.churn_by_account_length_band(fact, band)


def churn_by_state_tenure_trend(spark: SparkSession, data_dir: str, band: int = 12) -> DataFrame:
    """Churn per state and tenure band: whether a state's churn comes early or late."""
    fact = fact_from_raw(spark, data_dir, DEFAULT_MODULUS, ("state_code", "account_length_months", "is_churned"))
    return analyses.churn_by_state_tenure_trend(fact, band)


def retention_curve_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated share of subscriptions still held after each month of tenure, per state."""
    fact = fact_from_raw(spark, data_dir, DEFAULT_MODULUS, ("state_code", "account_length_months", "is_churned"))
    return analyses.retention_curve_by_state(fact)


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each subscription attribute goes with churn, strongest first."""
    return drivers.churn_drivers(raw_subscriptions(spark, data_dir))


def spend_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of session length, app and web time and membership on yearly spend."""
    return drivers.spend_drivers(raw_customers(spark, data_dir))


def churn_by_state_and_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per state and number of support calls."""
    fact = fact_from_raw(spark, data_dir, DEFAULT_MODULUS, ("state_code", "customer_service_calls", "is_churned"))
    return analyses.churn_by(fact, "state_code", "customer_service_calls")


def churn_by_call_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn at or above against below every support-call threshold."""
    fact = fact_from_raw(spark, data_dir, DEFAULT_MODULUS, ("customer_service_calls", "is_churned"))
    return analyses.churn_by_call_threshold_sweep(fact)


def churn_by_plan_and_call_threshold(spark: SparkSession, data_dir: str, threshold: int = 4) -> DataFrame:
    """Churn per international-plan flag and side of the support-call threshold."""
    fact = fact_from_raw(
        spark, data_dir, DEFAULT_MODULUS, ("has_international_plan", "customer_service_calls", "is_churned")
    )
    return analyses.churn_by_plan_and_call_threshold(fact, threshold)


def churned_revenue_by_state(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Spend on churned subscriptions per state and its share of the state's spend."""
    return analyses.churned_revenue_by_state(state_enriched(spark, data_dir, modulus))


def distinct_customer_revenue_by_state(
    spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS
) -> DataFrame:
    """Per state, spend of its distinct customers beside the per-subscription sum."""
    return analyses.distinct_customer_revenue_by_state(state_enriched(spark, data_dir, modulus))


def approx_spend_quantiles_by_state(
    spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS
) -> DataFrame:
    """Approximate median and 90th percentile of joined spend per state."""
    return analyses.approx_spend_quantiles_by_state(state_enriched(spark, data_dir, modulus))


def customer_subscription_summary(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Per customer with subscriptions: how many, how many churned, and counted spend."""
    enriched = enriched_from_raw(
        spark, data_dir, modulus, ("customer_id", "is_churned"), ("customer_id", "email", "yearly_amount_spent_usd")
    )
    return analyses.customer_subscription_summary(enriched)


def customers_without_subscriptions(
    spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS
) -> DataFrame:
    """Customers that no subscription maps to."""
    dim = dim_from_raw(spark, data_dir, ("customer_id", "email", "yearly_amount_spent_usd"))
    fact = fact_from_raw(spark, data_dir, modulus, ("customer_id",))
    return analyses.customers_without_subscriptions(dim, fact, modulus)


def churn_by_avatar(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Churn per customer avatar colour."""
    customers, bound = reachable_dim(spark, data_dir, modulus, ("customer_id", "avatar"))
    subs = fact_from_raw(spark, data_dir, modulus, ("customer_id", "is_churned"))
    return analyses.churn_by_avatar(subs, customers, bound)


def retention_candidates_by_state(
    spark: SparkSession, data_dir: str, min_calls: int = 3, modulus: int = DEFAULT_MODULUS
) -> DataFrame:
    """Count and spend of retention candidates per state."""
    return analyses.retention_candidates_by_state(retention_candidates(spark, data_dir, min_calls, modulus))


def duplicate_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised e-mails held by more than one silver customer row."""
    return analyses.duplicate_customer_emails(dim_from_raw(spark, data_dir, ("customer_id", "email")))


def approx_distinct_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows and an estimate of distinct normalised e-mails."""
    emails = raw_customers(spark, data_dir).select(normalize_text("email").alias("email"))
    return analyses.approx_distinct_emails(emails)


def engagement_by_membership_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, app and web time and spend per whole year of membership."""
    raw = raw_customers(spark, data_dir)
    cleaned = raw.select(
        to_money("length_of_membership").alias("length_of_membership_years"),
        to_money("time_on_app").alias("time_on_app_min"),
        to_money("time_on_website").alias("time_on_website_min"),
        to_money("yearly_amount_spent").alias("yearly_amount_spent_usd"),
    )
    return analyses.engagement_by_membership_band(cleaned)


def mart_reconciliation(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """One row checking that both marts add up to the fact, less orphans for the state mart."""
    fact = fact_from_raw(spark, data_dir, modulus, ("customer_id", "state_code", "customer_service_calls", "is_churned"))
    dim, bound = reachable_dim(spark, data_dir, modulus, ("customer_id", "yearly_amount_spent_usd"))
    state_mart = marts.churn_by_state_unordered(star_join(fact, dim, "customer_id", bound))
    support_mart = marts.support_calls_impact_unordered(fact)
    orphans = orphan_facts(fact, dim.select("customer_id"), "customer_id", bound)
    return marts.mart_reconciliation(fact, orphans, state_mart, support_mart)


# Loading operations -------------------------------------------------------------------------------


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file delivery, records loaded against records declared."""
    return loading.load_reconciliation(
        landing_files(spark, data_dir), raw_subscriptions(spark, data_dir), raw_customers(spark, data_dir)
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once and the records that changed between deliveries."""
    return loading.redelivered_files(
        landing_files(spark, data_dir), raw_subscriptions(spark, data_dir), raw_customers(spark, data_dir)
    )


def late_deliveries(spark: SparkSession, data_dir: str, max_hours: int = 48) -> DataFrame:
    """Deliveries that arrived more than ``max_hours`` after their path date."""
    return loading.late_deliveries(landing_files(spark, data_dir), max_hours)


def delivery_latency_by_dataset(spark: SparkSession, data_dir: str, late_after: int = 48) -> DataFrame:
    """Spread of the hours from path date to delivery, per dataset and week."""
    return loading.delivery_latency_by_dataset(landing_files(spark, data_dir), late_after)


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every subscription record across repeated deliveries."""
    return loading.subscription_history(landing_files(spark, data_dir), raw_subscriptions(spark, data_dir))


def daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and loaded records per dataset and delivery day."""
    return loading.daily_load_volume(
        landing_files(spark, data_dir), raw_subscriptions(spark, data_dir), raw_customers(spark, data_dir)
    )


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records that one delivery appended more than once."""
    return loading.duplicate_raw_rows(raw_subscriptions(spark, data_dir), raw_customers(spark, data_dir))


def raw_subscription_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw subscription records."""
    return loading.raw_subscription_profile(raw_subscriptions(spark, data_dir))


def raw_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw customer records."""
    return loading.raw_customer_profile(raw_customers(spark, data_dir))


# Churn risk ---------------------------------------------------------------------------------------


def churn_risk_model(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Churn probability of each held-out subscription from a model fitted on the others."""
    return risk.train_and_score(raw_subscriptions(spark, data_dir), modulus)


def retention_by_value_at_risk(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Subscriptions by expected loss: a calibrated churn probability times the customer's yearly spend."""
    features = risk.stored_features(raw_subscriptions(spark, data_dir), modulus)
    enriched = enriched_from_raw(spark, data_dir, modulus, ("subscription_id", "customer_id", "is_churned"), SPEND_DIM_COLUMNS)
    return risk.value_at_risk(enriched, risk.calibrated_scores(features))


def resolve_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer row with the id of the customer it belongs to, over repeated deliveries and shared e-mails."""
    return identity.resolve_customers(raw_customers(spark, data_dir))


def delivery_key_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cleaned rows with an index of deliveries; return the range of keys that each delivery holds."""
    rows = clean_rows(raw_subscriptions(spark, data_dir), raw_customers(spark, data_dir))
    key_index.start(spark, rows)
    for dataset, frame in rows.items():
        key_index.add_rows(spark, dataset, frame)
    return key_index.delivery_keys(spark)


def fair_churn_ranking(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """States by churn rate, each drawn towards the overall rate the more the fewer subscriptions it has."""
    return marts.fair_churn_ranking(marts.churn_by_state_unordered(state_enriched(spark, data_dir, modulus)))


def build_churn_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean subscription dates, and churn per state and month."""
    return timeline.build_churn_timeline(spark, read_table(spark, data_dir, "raw_subscription_dates"), subscription_history(spark, data_dir))


def retention_by_start_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subscriptions of each starting month were still held after each further month."""
    return timeline.retention_by_start_cohort(read_table(spark, data_dir, "raw_subscription_dates"))


def customer_figures_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct e-mails and spend quantiles for every range of delivery months, from stored summaries."""
    stored = summaries.store_customer_summaries(spark, raw_customers(spark, data_dir), landing_files(spark, data_dir))
    return summaries.figures_by_month_range(stored)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each delivery's numeric columns depart from everything delivered before."""
    stored = summaries.store_subscription_summaries(spark, raw_subscriptions(spark, data_dir), landing_files(spark, data_dir))
    return summaries.delivery_drift(stored)
