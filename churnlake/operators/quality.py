"""Data checks on keyed tables: uniqueness, completeness, referential integrity.

Each check has a row form (the offending rows; empty means the check passes)
and a count form used by the report. Counts are aggregated where the data
lies, so only one number per check reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("table_name", "column_name", "check_name", "failures", "passed")


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value of ``col`` that occurs more than once, with its count."""
    counted = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """The rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent.field``."""
    keys = parent.select(F.col(field).alias(col))
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def _report_row(table: str, column: str, check: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def unique_failures(df: DataFrame, col: str) -> DataFrame:
    """One row: the number of distinct non-NULL values that repeat."""
    return check_unique(df, col).agg(F.count(F.lit(1)).alias("failures"))


def null_failures(df: DataFrame, col: str) -> DataFrame:
    """One row: the number of rows whose ``col`` is NULL."""
    return df.agg(F.count_if(F.col(col).isNull()).alias("failures"))


def relationship_failures(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """One row: the number of child rows whose non-NULL key has no parent.

    The child's keys are counted per value first, so only one row per distinct
    key takes part in the anti join, however many facts share it.
    """
    per_key = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    missing = per_key.join(parent.select(F.col(field).alias(col)), col, "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures"))


def warehouse_quality_report(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """The six declared checks on the customer dimension and subscription fact."""
    rows = [
        _report_row("dim_customers", "customer_id", "unique", unique_failures(dim, "customer_id")),
        _report_row("dim_customers", "customer_id", "not_null", null_failures(dim, "customer_id")),
        _report_row("fact_subscriptions", "subscription_id", "unique", unique_failures(fact, "subscription_id")),
        _report_row("fact_subscriptions", "subscription_id", "not_null", null_failures(fact, "subscription_id")),
        _report_row("fact_subscriptions", "customer_id", "not_null", null_failures(fact, "customer_id")),
        _report_row(
            "fact_subscriptions",
            "customer_id",
            "relationships",
            relationship_failures(fact, "customer_id", dim, "customer_id"),
        ),
    ]
    report = rows[0]
    for row in rows[1:]:
        report = report.unionByName(row)
    return report


def key_uniqueness_violations(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Row form of both uniqueness checks: each repeated key value and its count."""

    def rows(df: DataFrame, table: str, col: str) -> DataFrame:
        return check_unique(df, col).select(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.col(col).cast("bigint").alias("key_value"),
            F.col("occurrences").cast("bigint").alias("occurrences"),
        )

    return rows(dim, "dim_customers", "customer_id").unionByName(
        rows(fact, "fact_subscriptions", "subscription_id")
    )
