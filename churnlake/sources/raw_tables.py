"""Readers for the landed raw tables stored as Parquet under one folder.

``raw_subscriptions`` and ``raw_customers`` hold each delivered CSV record as
it arrived, with three lineage columns (``source_file``, ``delivery_id``,
``source_line``); ``landing_files`` holds one row per file delivery.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Raw column names of a subscription record, in table order.
SUBSCRIPTION_COLUMNS = (
    "state",
    "account_length",
    "area_code",
    "phone",
    "intl_plan",
    "vmail_plan",
    "vmail_message",
    "day_mins",
    "day_calls",
    "eve_mins",
    "night_mins",
    "intl_mins",
    "intl_calls",
    "custserv_calls",
    "churn",
)

# Raw column names of a customer record, in table order.
CUSTOMER_COLUMNS = (
    "email",
    "address",
    "avatar",
    "avg_session_length",
    "time_on_app",
    "time_on_website",
    "length_of_membership",
    "yearly_amount_spent",
)

LINEAGE_COLUMNS = ("source_file", "delivery_id", "source_line")


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_subscriptions")


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_customers")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")
