"""Small raw tables built inside tests; all rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUBSCRIPTION_SCHEMA = (
    "state string, account_length int, area_code int, phone string, intl_plan string, vmail_plan string, "
    "vmail_message int, day_mins double, day_calls int, eve_mins double, night_mins double, intl_mins double, "
    "intl_calls int, custserv_calls int, churn string, source_file string, source_line long, delivery_id long"
)

CUSTOMER_SCHEMA = (
    "email string, address string, avatar string, avg_session_length double, time_on_app double, "
    "time_on_website double, length_of_membership double, yearly_amount_spent double, "
    "source_file string, source_line long, delivery_id long"
)


def subscriptions(spark: SparkSession, rows) -> DataFrame:
    """``rows`` are (state, calls, churn); each becomes the next line of one delivered file."""
    data = [
        (state, 100, 415, "555-0100", "no", "no", 0, 1.0, 1, 1.0, 1.0, 1.0, 1, calls, churn,
         "landing/subscriptions/dt=2026-01-05/s.csv", i + 2, 1)
        for i, (state, calls, churn) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SUBSCRIPTION_SCHEMA)


def customers(spark: SparkSession, spends) -> DataFrame:
    """One customer per spend value, in file order."""
    data = [
        (f"person{i}@example.com", f"{i} Elm St\nTown", "Red", 30.0, 12.0, 37.0, 3.0, spend,
         "landing/customers/dt=2026-01-05/c.csv", i + 2, 2)
        for i, spend in enumerate(spends)
    ]
    return spark.createDataFrame(data, CUSTOMER_SCHEMA)
