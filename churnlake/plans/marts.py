"""Gold marts and the dashboard figures rolled up from them.

All marts are single aggregations over the gold fact, joined to the customer
dimension where spend is needed. Rates are ``round2(part * 100.0 / whole)``
with the quotient in double precision; orders always put NULLs last and break
ties on the grouping key so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions import MONEY_SUM, rate_pct, round2
from churnlake.operators.joins import matched_facts, star_join
from churnlake.operators.metrics import churn_counts, churned_count, mean2, mean_money, row_count

STATE_MART_COLUMNS = (
    "state_code",
    "total_subscriptions",
    "churned_subscriptions",
    "churn_rate_pct",
    "avg_support_calls",
    "total_revenue_usd",
)

SUPPORT_MART_COLUMNS = (
    "number_of_support_calls",
    "total_customers",
    "churned_customers",
    "churn_rate_pct",
)

ENRICHED_DIM_COLUMNS = ("email", "address", "length_of_membership_years", "yearly_amount_spent_usd")


def enriched_subscriptions(fact: DataFrame, dim: DataFrame, max_key: int | None = None) -> DataFrame:
    """Each fact subscription with its customer's attributes (inner star join)."""
    dim_cols = [c for c in ENRICHED_DIM_COLUMNS if c in dim.columns]
    return star_join(fact, dim.select("customer_id", *dim_cols), "customer_id", max_key)


def state_order(df: DataFrame, rate: str = "churn_rate_pct") -> DataFrame:
    return df.orderBy(F.desc_nulls_last(rate), F.asc_nulls_last("state_code"))


def churn_by_state_unordered(enriched: DataFrame) -> DataFrame:
    """Per state: subscriptions, churned, rate, mean support calls, summed spend."""
    agg = enriched.groupBy("state_code").agg(
        row_count().alias("total_subscriptions"),
        churned_count().alias("churned_subscriptions"),
        mean2("customer_service_calls").alias("avg_support_calls"),
        F.sum("yearly_amount_spent_usd").cast(MONEY_SUM).alias("total_revenue_usd"),
    )
    return agg.select(
        "state_code",
        "total_subscriptions",
        "churned_subscriptions",
        rate_pct(F.col("churned_subscriptions"), F.col("total_subscriptions")).alias("churn_rate_pct"),
        "avg_support_calls",
        "total_revenue_usd",
    )


def churn_by_state(enriched: DataFrame) -> DataFrame:
    """The state mart, highest churn rate first, then by state code.

    Spend is summed over joined subscriptions, so a customer with several
    subscriptions in a state counts once per subscription.
    """
    return state_order(churn_by_state_unordered(enriched))


def churn_by_state_mean_spend(enriched: DataFrame) -> DataFrame:
    """Variant of the state mart with the mean spend instead of the sum.

    The count column is ``total_subscription`` and ``total_revenue_usd`` is a
    double: the mean of the joined rows' spend, rounded to cents.
    """
    agg = enriched.groupBy("state_code").agg(
        row_count().alias("total_subscription"),
        churned_count().alias("churned_subscriptions"),
        mean2("customer_service_calls").alias("avg_support_calls"),
        mean_money("yearly_amount_spent_usd").alias("total_revenue_usd"),
    )
    out = agg.select(
        "state_code",
        "total_subscription",
        "churned_subscriptions",
        rate_pct(F.col("churned_subscriptions"), F.col("total_subscription")).alias("churn_rate_pct"),
        "avg_support_calls",
        "total_revenue_usd",
    )
    return state_order(out)


def support_calls_impact_unordered(fact: DataFrame) -> DataFrame:
    """Churn per number of support calls; the ``*_customers`` columns count subscriptions."""
    return churn_counts(
        fact.withColumnRenamed("customer_service_calls", "number_of_support_calls"),
        ["number_of_support_calls"],
        total="total_customers",
        churned="churned_customers",
    ).select(*SUPPORT_MART_COLUMNS)


def support_calls_impact(fact: DataFrame) -> DataFrame:
    """The support-call mart over every fact subscription, ascending by call count."""
    return support_calls_impact_unordered(fact).orderBy(F.asc_nulls_last("number_of_support_calls"))


def support_calls_impact_matched(fact: DataFrame, dim: DataFrame, max_key: int | None = None) -> DataFrame:
    """Variant of the support-call mart over subscriptions that have a customer, descending."""
    matched = matched_facts(fact, dim, "customer_id", max_key)
    return support_calls_impact_unordered(matched).orderBy(F.desc_nulls_last("number_of_support_calls"))


def dashboard_kpis(state_mart: DataFrame) -> DataFrame:
    """One row of headline figures rolled up from the state mart.

    The overall rate is a ratio of sums, churned / total * 100 in double
    precision, rounded to cents; every figure is 0 on an empty mart.
    """
    sums = state_mart.agg(
        F.coalesce(F.sum("total_subscriptions"), F.lit(0)).cast("bigint").alias("total_subscriptions"),
        F.coalesce(F.sum("churned_subscriptions"), F.lit(0)).cast("bigint").alias("churned_subscriptions"),
        F.coalesce(F.sum("total_revenue_usd"), F.lit(0)).cast("decimal(30,2)").alias("total_revenue_usd"),
    )
    total = F.col("total_subscriptions")
    churned = F.col("churned_subscriptions")
    ratio = churned.cast("double") / total.cast("double") * F.lit(100.0)
    rate = F.when(total > 0, round2(ratio)).otherwise(F.lit(0.0))
    return sums.select(
        "total_subscriptions",
        "churned_subscriptions",
        rate.alias("overall_churn_rate_pct"),
        "total_revenue_usd",
    )


def top_churn_states(state_mart: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` states of the state mart in its order (a top-k, not a full sort)."""
    return state_order(state_mart).limit(k)


def churn_by_call_threshold(fact: DataFrame, threshold: int = 4) -> DataFrame:
    """Churn at or above ``threshold`` support calls against below it; NULL calls left out."""
    calls = F.col("customer_service_calls")
    known = fact.where(calls.isNotNull()).withColumn("reaches_threshold", calls >= F.lit(threshold))
    return churn_counts(known, ["reaches_threshold"]).select(
        "reaches_threshold", "total_subscriptions", "churned_subscriptions", "churn_rate_pct"
    )


def retention_candidates(enriched: DataFrame, min_calls: int = 3) -> DataFrame:
    """Joined subscriptions not churned that reached ``min_calls`` support calls."""
    calls = F.col("customer_service_calls")
    keep = calls.isNotNull() & (calls >= F.lit(min_calls)) & ~F.col("is_churned")
    return enriched.where(keep).select(
        "subscription_id",
        "customer_id",
        "state_code",
        "customer_service_calls",
        "email",
        "yearly_amount_spent_usd",
    )


def mart_reconciliation(
    fact: DataFrame, orphans: DataFrame, state_mart: DataFrame, support_mart: DataFrame
) -> DataFrame:
    """One row: fact rows, orphans, both mart totals and whether they add up."""
    figures = (
        fact.agg(F.lit("fact_rows").alias("figure"), row_count().alias("value"))
        .unionByName(orphans.agg(F.lit("orphan_rows").alias("figure"), row_count().alias("value")))
        .unionByName(state_mart.agg(F.lit("state_mart_total").alias("figure"), F.sum("total_subscriptions").alias("value")))
        .unionByName(support_mart.agg(F.lit("support_mart_total").alias("figure"), F.sum("total_customers").alias("value")))
    )

    def figure(name: str):
        return F.coalesce(F.sum(F.when(F.col("figure") == name, F.col("value"))), F.lit(0)).cast("bigint").alias(name)

    row = figures.agg(*[figure(n) for n in ("fact_rows", "orphan_rows", "state_mart_total", "support_mart_total")])
    consistent = (F.col("support_mart_total") == F.col("fact_rows")) & (
        F.col("state_mart_total") == F.col("fact_rows") - F.col("orphan_rows")
    )
    return row.select("fact_rows", "orphan_rows", "state_mart_total", "support_mart_total", consistent.alias("consistent"))


def fair_churn_ranking(by_state: DataFrame) -> DataFrame:
    """The rows of the state mart with ``adjusted_churn_rate_pct``, highest first.

    Small states swing by chance, so each rate is drawn towards the overall one. How strongly is taken from
    the data: if states differ no more than chance explains, all get the overall rate; the more they truly
    differ, the more a state's own rate counts (empirical Bayes with a beta prior fitted by moments).
    """
    over = Window.partitionBy()  # the mart has one row per state
    n, x = F.col("total_subscriptions").cast("double"), F.col("churned_subscriptions").cast("double")
    figures = by_state.select(
        "state_code", "total_subscriptions", "churned_subscriptions", "churn_rate_pct",
        F.count("*").over(over).alias("_states"), F.sum(n).over(over).alias("_n"), F.sum(n * n).over(over).alias("_n2"),
        (F.sum(x).over(over) / F.sum(n).over(over)).alias("_p"),
    )
    p, chance = F.col("_p"), F.col("_states") - 1
    spread = F.try_divide(F.sum(n * (x / n - p) * (x / n - p)).over(over), p * (1 - p))
    share = F.try_divide(spread - chance, F.col("_n") - F.col("_n2") / F.col("_n") - chance)
    prior = F.when(F.col("_share") >= 1, F.lit(0.0)).otherwise((1 - F.col("_share")) / F.col("_share"))
    adjusted = F.when(F.coalesce(F.col("_share") > 0, F.lit(False)), 100 * (x + prior * p) / (n + prior)).otherwise(100 * p)
    return (
        figures.withColumn("_share", share).withColumn("adjusted_churn_rate_pct", adjusted)
        .orderBy(F.desc("adjusted_churn_rate_pct"), F.asc_nulls_last("state_code"))
        .select("state_code", "total_subscriptions", "churned_subscriptions", "churn_rate_pct", "adjusted_churn_rate_pct")
    )
