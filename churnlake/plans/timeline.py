"""Churn in time: from billing's date records to clean subscription dates, monthly churn and cohorts.

Billing sends a subscription's dates again whenever they change. The latest usable record holds; records
without a start, or with an end before it, are set aside for billing to mend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions import rate_pct, trim_text
from churnlake.sources import catalog

SUBSCRIPTION = ("source_file", "source_line")
DATES, UNUSABLE, MART = "subscription_dates", "unusable_subscription_dates", "mart_churn_by_month"

# A month's opening count is everything that started before it less everything that ended before it, so
# the mart needs one row per state and month with a start or an end, and a running sum over the months.
CHURN_BY_MONTH_VIEW = f"""
WITH changes AS (
  SELECT state_code, CAST(trunc(started_on, 'MM') AS DATE) AS month, 1 AS started, 0 AS churned FROM silver.{DATES}
  UNION ALL
  SELECT state_code, CAST(trunc(ended_on, 'MM') AS DATE), 0, 1 FROM silver.{DATES} WHERE ended_on IS NOT NULL
), spans AS (
  SELECT state_code, min(month) AS first_month, CAST(trunc((
    SELECT max(recorded_at) FROM (SELECT recorded_at FROM silver.{DATES} UNION ALL SELECT recorded_at FROM silver.{UNUSABLE})
  ), 'MM') AS DATE) AS last_month FROM changes GROUP BY state_code
), months AS (
  SELECT state_code, explode(sequence(first_month, last_month, INTERVAL 1 MONTH)) AS month, 0 AS started, 0 AS churned
  FROM spans WHERE first_month <= last_month
), monthly AS (
  SELECT state_code, month, sum(started) AS started, sum(churned) AS churned, max(listed) AS listed
  FROM (SELECT *, false AS listed FROM changes UNION ALL SELECT *, true AS listed FROM months) GROUP BY state_code, month
), held AS (
  SELECT *, coalesce(sum(started - churned) OVER (
    PARTITION BY state_code ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held
  FROM monthly
)
SELECT state_code, month, CAST(held AS BIGINT) AS held_at_start, CAST(started AS BIGINT) AS started_subscriptions,
  CAST(churned AS BIGINT) AS churned_subscriptions,
  round(CAST(churned AS DOUBLE) * 100D / CAST(held + started AS DOUBLE) * 100D, 0) / 100D AS churn_rate_pct
FROM held WHERE listed AND held + started > 0"""


def usable() -> F.Column:
    """Whether a date record has a start, and no end before it."""
    return F.col("started_on").isNotNull() & (F.col("ended_on").isNull() | (F.col("ended_on") >= F.col("started_on")))


def subscription_dates(records: DataFrame) -> DataFrame:
    """One row per subscription: the dates of its latest usable record, and when that was recorded."""
    latest = F.max(F.struct("recorded_at", "record_id", "started_on", "ended_on")).alias("latest")
    return records.where(usable()).groupBy(*SUBSCRIPTION).agg(latest).select(
        *SUBSCRIPTION, "latest.started_on", "latest.ended_on", "latest.recorded_at"
    )


def build_churn_timeline(spark: SparkSession, records: DataFrame, history: DataFrame) -> DataFrame:
    """Write clean dates and unusable records to silver, publish churn per state and month; return that mart.

    ``history`` holds the versions of every subscription; a subscription's state is that of its current one.
    """
    current = history.where("is_current").select(*SUBSCRIPTION, trim_text("state").alias("state_code"))
    catalog.replace_table(subscription_dates(records).join(current, list(SUBSCRIPTION), "left"), "silver", DATES)
    catalog.replace_table(records.where(~usable()).distinct(), "silver", UNUSABLE)
    return spark.table(catalog.replace_view(spark, "gold", MART, CHURN_BY_MONTH_VIEW))


def retention_by_start_cohort(records: DataFrame) -> DataFrame:
    """Per month of start and whole months since: subscriptions of that cohort still held when the month ended."""
    last = F.trunc(F.max("recorded_at"), "MM")
    end = records.agg(last.alias("last")).first()["last"]
    cohort = F.trunc("started_on", "MM")
    after = F.months_between(F.trunc("ended_on", "MM"), cohort).cast("int")
    ended = subscription_dates(records).groupBy(cohort.alias("cohort_month"), after.alias("ended_after")).agg(F.count("*").alias("n"))
    losses = F.map_from_entries(F.collect_list(F.when(F.col("ended_after").isNotNull(), F.struct("ended_after", "n"))))
    cohorts = ended.groupBy("cohort_month").agg(F.sum("n").alias("cohort_subscriptions"), losses.alias("losses"))
    months = F.sequence(F.lit(0), F.months_between(F.lit(end), "cohort_month").cast("int"))
    lost = F.aggregate(
        F.map_entries(F.map_filter("losses", lambda month, n: month <= F.col("months_after"))), F.lit(0).cast("long"), lambda total, x: total + x["value"]
    )
    return (
        cohorts.where(F.col("cohort_month") <= F.lit(end))
        .withColumn("months_after", F.explode(months))
        .withColumn("retained_subscriptions", F.col("cohort_subscriptions") - lost)
        .select(
            "cohort_month", "months_after", "cohort_subscriptions", "retained_subscriptions",
            rate_pct(F.col("retained_subscriptions"), F.col("cohort_subscriptions")).alias("retained_pct"),
        )
    )
