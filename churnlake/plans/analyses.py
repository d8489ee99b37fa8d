"""Churn breakdowns, customer summaries and label profiles.

These answer the follow-up questions the two marts raise: which plan, tenure,
area or avatar churns most, where support calls start to matter, how much
spend churned subscriptions carry, and how the raw labels were read. Every
function is a grouped aggregation (pre-aggregated in each task) over the
silver or gold relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions import MONEY_SUM, normalize_text, parse_flag, rate_pct, round2, trim_text
from churnlake.operators.joins import bounded_side
from churnlake.operators.metrics import churn_counts, mean_money, row_count

CHURN_COLUMNS = ("total_subscriptions", "churned_subscriptions", "churn_rate_pct")


def churn_by(df: DataFrame, *keys) -> DataFrame:
    """Rows, churned rows and churn rate per combination of ``keys``."""
    return churn_counts(df, list(keys)).select(*keys, *CHURN_COLUMNS)


def churn_by_account_length_band(fact: DataFrame, band: int = 12) -> DataFrame:
    """Churn per tenure band; ``band_start`` = floor(months / band) * band."""
    months = F.col("account_length_months")
    start = (F.floor(months / F.lit(band)) * F.lit(band)).cast("int")
    return churn_by(fact.withColumn("band_start", start), "band_start")


def churn_by_state_tenure_trend(fact: DataFrame, band: int = 12) -> DataFrame:
    """Churn per state and tenure band, beside the state's own rate and its share of churn up to the band.

    The windows run over one row per state and band, not over the subscriptions.
    """
    months = F.col("account_length_months")
    start = (F.floor(months / F.lit(band)) * F.lit(band)).cast("int")
    counted = churn_by(fact.withColumn("band_start", start), "state_code", "band_start")
    state = Window.partitionBy("state_code")
    so_far = state.orderBy(F.asc_nulls_last("band_start")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = F.when(F.col("band_start").isNotNull(), F.col("churned_subscriptions"))
    state_rate = rate_pct(F.sum("churned_subscriptions").over(state), F.sum("total_subscriptions").over(state))
    by_then = F.when(
        F.col("band_start").isNotNull() & (F.sum(dated).over(state) > 0),
        rate_pct(F.sum(dated).over(so_far), F.sum(dated).over(state)),
    )
    return counted.select(
        "*", state_rate.alias("state_churn_rate_pct"), by_then.alias("churned_by_then_pct")
    )


def retention_curve_by_state(fact: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per state, of the share of subscriptions held after each month of tenure.

    A subscription that has not churned was still held at its tenure and leaves the count after it.
    """
    months = fact.where(F.col("account_length_months").isNotNull())
    counted = churn_by(months.withColumnRenamed("account_length_months", "tenure_months"), "state_code", "tenure_months")
    state = Window.partitionBy("state_code").orderBy("tenure_months")
    onwards = state.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = state.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counted.withColumn("at_risk", F.sum("total_subscriptions").over(onwards))
    held = F.lit(1.0) - F.col("churned_subscriptions") / F.col("at_risk")
    return at_risk.select(
        "state_code", "tenure_months", "at_risk", "churned_subscriptions", F.product(held).over(so_far).alias("retained_share")
    )


def churn_label_values(raw: DataFrame) -> DataFrame:
    """Each distinct raw churn label, its row count and how it is parsed."""
    counted = raw.groupBy(F.col("churn").alias("raw_label")).agg(row_count().alias("rows"))
    return counted.select("raw_label", "rows", parse_flag("raw_label").alias("is_churned"))


def state_code_variants(raw: DataFrame) -> DataFrame:
    """Each distinct raw state spelling, its trimmed code, rows, and spellings sharing the code."""
    counted = raw.groupBy(F.col("state").alias("raw_state")).agg(row_count().alias("rows"))
    coded = counted.withColumn("state_code", trim_text("raw_state"))
    sharing = Window.partitionBy("state_code")
    return coded.select(
        "raw_state",
        "state_code",
        "rows",
        F.count(F.lit(1)).over(sharing).cast("bigint").alias("variants"),
    )


def customer_subscription_summary(enriched: DataFrame) -> DataFrame:
    """Per customer with subscriptions: count, churned count and spend counted per subscription."""
    grouped = enriched.groupBy("customer_id", "email", "yearly_amount_spent_usd").agg(
        row_count().alias("subscriptions"),
        F.count_if(F.col("is_churned")).alias("churned_subscriptions"),
    )
    counted = (F.col("yearly_amount_spent_usd") * F.col("subscriptions")).cast(MONEY_SUM)
    return grouped.select(
        "customer_id",
        "email",
        "yearly_amount_spent_usd",
        "subscriptions",
        "churned_subscriptions",
        counted.alias("counted_spend_usd"),
    )


def customers_without_subscriptions(dim: DataFrame, fact: DataFrame, max_key: int | None = None) -> DataFrame:
    """Dimension rows that no subscription points at.

    The fact's distinct customer keys are collapsed first. Keys count from 1, so
    a known bound is also the most distinct keys there can be: the limit drops
    none, and tells Spark how small this side of the join is.
    """
    keys = fact.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    if max_key is not None:
        keys = keys.where(F.col("customer_id").between(1, max_key)).limit(max_key)
    return dim.join(keys, "customer_id", "left_anti").select(
        "customer_id", "email", "yearly_amount_spent_usd"
    )


def duplicate_customer_emails(stg_customers: DataFrame) -> DataFrame:
    """Normalised e-mails held by two or more silver customer rows."""
    grouped = (
        stg_customers.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            row_count().alias("rows"),
            F.min("customer_id").alias("first_customer_id"),
            F.max("customer_id").alias("last_customer_id"),
        )
    )
    return grouped.where(F.col("rows") >= 2)


def churned_revenue_by_state(enriched: DataFrame) -> DataFrame:
    """Spend on churned subscriptions per state and its share of the state's spend."""
    spend = F.col("yearly_amount_spent_usd")
    grouped = enriched.groupBy("state_code").agg(
        F.count_if(F.col("is_churned")).alias("churned_subscriptions"),
        F.coalesce(F.sum(F.when(F.col("is_churned"), spend)), F.lit(0)).cast(MONEY_SUM).alias("churned_revenue_usd"),
        F.sum(spend).cast(MONEY_SUM).alias("total_revenue_usd"),
    )
    total = F.col("total_revenue_usd").cast("double")
    share = F.col("churned_revenue_usd").cast("double") * F.lit(100.0) / total
    pct = F.when(F.col("total_revenue_usd").isNotNull() & (F.col("total_revenue_usd") != 0), round2(share))
    return grouped.select(
        "state_code",
        "churned_subscriptions",
        "churned_revenue_usd",
        "total_revenue_usd",
        pct.alias("revenue_churn_pct"),
    )


def churn_by_avatar(stg_subscriptions: DataFrame, stg_customers: DataFrame, max_key: int | None = None) -> DataFrame:
    """Churn per avatar colour over subscriptions joined to their customers."""
    customers = bounded_side(stg_customers.select("customer_id", "avatar"), "customer_id", max_key)
    joined = stg_subscriptions.select("customer_id", "is_churned").join(customers, "customer_id")
    grouped = joined.groupBy("avatar").agg(
        F.count_distinct("customer_id").alias("customers"),
        row_count().alias("total_subscriptions"),
        F.count_if(F.col("is_churned")).alias("churned_subscriptions"),
    )
    return grouped.select(
        "avatar",
        "customers",
        "total_subscriptions",
        "churned_subscriptions",
        rate_pct(F.col("churned_subscriptions"), F.col("total_subscriptions")).alias("churn_rate_pct"),
    )


def churn_by_call_threshold_sweep(fact: DataFrame) -> DataFrame:
    """Churn at or above against below every threshold 0..max support calls.

    Subscriptions are first collapsed to one row per call count; the
    thresholds are generated in Spark from the largest count, and running
    sums over the (small) threshold domain give both sides of each split.
    """
    calls = F.col("customer_service_calls")
    known = fact.where(calls.isNotNull())
    per_value = known.groupBy(calls.alias("t")).agg(
        row_count().alias("n"), F.count_if(F.col("is_churned")).alias("c")
    )
    totals = per_value.agg(
        F.max("t").alias("max_t"), F.sum("n").alias("all_n"), F.sum("c").alias("all_c")
    ).where(F.col("max_t") >= 0)
    thresholds = totals.select(
        F.explode(F.sequence(F.lit(0), F.col("max_t"))).alias("t"), "all_n", "all_c"
    )
    below_values = per_value.select(
        "t", "n", "c", F.lit(None).cast("bigint").alias("all_n"), F.lit(None).cast("bigint").alias("all_c")
    )
    marks = thresholds.select(
        "t", F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("c"), "all_n", "all_c"
    )
    merged = below_values.unionByName(marks).groupBy("t").agg(
        F.sum("n").alias("n"), F.sum("c").alias("c"), F.max("all_n").alias("all_n"), F.max("all_c").alias("all_c")
    )
    earlier = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    swept = merged.select(
        "t",
        "all_n",
        "all_c",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("below"),
        F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("churned_below"),
    ).where(F.col("all_n").isNotNull())
    at_or_above = F.col("all_n") - F.col("below")
    churned_above = F.col("all_c") - F.col("churned_below")
    return swept.select(
        F.col("t").cast("int").alias("threshold"),
        at_or_above.cast("bigint").alias("at_or_above"),
        churned_above.cast("bigint").alias("churned_at_or_above"),
        rate_pct(churned_above, at_or_above).alias("rate_at_or_above_pct"),
        F.col("below").cast("bigint").alias("below"),
        F.col("churned_below").cast("bigint").alias("churned_below"),
        rate_pct(F.col("churned_below"), F.col("below")).alias("rate_below_pct"),
    )


def retention_candidates_by_state(candidates: DataFrame) -> DataFrame:
    """Count, distinct customers and spend of retention candidates per state."""
    return candidates.groupBy("state_code").agg(
        row_count().alias("candidates"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("yearly_amount_spent_usd").cast(MONEY_SUM).alias("candidate_spend_usd"),
    )


def engagement_by_membership_band(stg_customers: DataFrame) -> DataFrame:
    """Customers and mean app time, web time and spend per whole year of membership."""
    years = F.floor(F.col("length_of_membership_years")).cast("int")
    return stg_customers.groupBy(years.alias("membership_years")).agg(
        row_count().alias("customers"),
        mean_money("time_on_app_min").alias("avg_time_on_app_min"),
        mean_money("time_on_website_min").alias("avg_time_on_website_min"),
        mean_money("yearly_amount_spent_usd").alias("avg_yearly_amount_spent_usd"),
    )


def distinct_customer_revenue_by_state(enriched: DataFrame) -> DataFrame:
    """Per state, spend of its distinct customers (each once) beside the per-subscription sum.

    Rows are first collapsed to one per (state, customer), so the second
    aggregation sees at most states x customers rows.
    """
    per_customer = enriched.groupBy("state_code", "customer_id", "yearly_amount_spent_usd").agg(
        row_count().alias("subscriptions")
    )
    spend = F.col("yearly_amount_spent_usd")
    return per_customer.groupBy("state_code").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum(spend).cast(MONEY_SUM).alias("distinct_customer_revenue_usd"),
        F.sum(spend * F.col("subscriptions")).cast(MONEY_SUM).alias("total_revenue_usd"),
    )


def approx_spend_quantiles_by_state(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of joined spend per state.

    ``percentile_approx`` keeps a bounded sketch per group and task, so a hot
    state costs no more memory than any other; its rank error is at most
    ``1 / accuracy`` of the group size.
    """
    spend = F.col("yearly_amount_spent_usd").cast("double")
    grouped = enriched.groupBy("state_code").agg(
        F.count(spend).alias("priced_subscriptions"),
        F.percentile_approx(spend, [0.5, 0.9], accuracy).alias("q"),
    )
    return grouped.select(
        "state_code",
        "priced_subscriptions",
        F.col("q")[0].alias("spend_p50"),
        F.col("q")[1].alias("spend_p90"),
    )


def approx_distinct_emails(stg_customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact customer rows and a HyperLogLog estimate of distinct normalised e-mails."""
    return stg_customers.agg(
        row_count().alias("customer_rows"),
        F.approx_count_distinct("email", rsd).cast("bigint").alias("distinct_emails_estimate"),
    )


def churn_by_plan_and_call_threshold(fact: DataFrame, threshold: int = 4) -> DataFrame:
    """Churn per international-plan flag and side of the support-call threshold.

    The stored plan text is read as a flag: ``yes`` after trimming and
    lower-casing is true, ``no`` is false, anything else (including NULL) is
    NULL. Rows with no call count are left out. Shows whether heavy support
    use predicts churn within each plan, not only overall.
    """
    plan = normalize_text("has_international_plan")
    flag = F.when(plan == "yes", F.lit(True)).when(plan == "no", F.lit(False))
    calls = F.col("customer_service_calls")
    known = fact.where(calls.isNotNull()).select(
        flag.alias("international_plan"),
        (calls >= F.lit(threshold)).alias("reaches_threshold"),
        "is_churned",
    )
    return churn_by(known, "international_plan", "reaches_threshold")
