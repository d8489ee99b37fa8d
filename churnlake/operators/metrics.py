"""Aggregate expressions shared by the marts.

Each mart is one ``groupBy(...).agg(...)``; Spark plans it as a partial
aggregate inside each task and a final aggregate after a shuffle of one row
per group and task, so a hot group (one state holding a large share of the
rows) costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions import rate_pct, round2


def row_count() -> Column:
    return F.count(F.lit(1))


def churned_count(flag: str = "is_churned") -> Column:
    return F.count_if(F.col(flag))


def mean_money(c: str) -> Column:
    """Mean of a ``decimal(.., 2)`` column, rounded half away from zero to cents, as a double.

    Computed as (sum in cents) / (count) in double precision, which is exact up
    to the final rounding; NULL when every value is NULL.
    """
    cents = (F.sum(F.col(c)) * F.lit(100)).cast("double")
    return F.round(cents / F.count(F.col(c)), 0) / F.lit(100.0)


def churn_counts(
    df: DataFrame,
    keys: list[str | Column],
    total: str = "total_subscriptions",
    churned: str = "churned_subscriptions",
    rate: str = "churn_rate_pct",
    flag: str = "is_churned",
) -> DataFrame:
    """Rows, flagged rows and their rounded percentage per group of ``keys``."""
    grouped = df.groupBy(*keys).agg(row_count().alias(total), churned_count(flag).alias(churned))
    return grouped.withColumn(rate, rate_pct(F.col(churned), F.col(total)))


def mean2(c: str | Column) -> Column:
    """Mean of the non-NULL values, rounded half away from zero to 2 places."""
    return round2(F.avg(c))
