"""The data checks find exactly the offending rows of deliberately dirty tables (made up for the tests)."""

from __future__ import annotations

from churnlake.operators import quality


def test_unique_and_not_null_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k long")
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [(1, 2)]
    assert quality.check_not_null(df, "k").count() == 2


def test_relationship_check(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "id long")
    assert quality.check_relationship(child, "k", parent, "id").count() == 2


def test_report_counts_each_failure(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "customer_id long, email string")
    fact = spark.createDataFrame(
        [(10, 1), (10, 9), (11, 9), (None, None), (12, 2)], "subscription_id long, customer_id long"
    )
    report = {(r.table_name, r.column_name, r.check_name): (r.failures, r.passed) for r in
              quality.warehouse_quality_report(dim, fact).collect()}
    assert report == {
        ("dim_customers", "customer_id", "unique"): (1, False),
        ("dim_customers", "customer_id", "not_null"): (1, False),
        ("fact_subscriptions", "subscription_id", "unique"): (1, False),
        ("fact_subscriptions", "subscription_id", "not_null"): (1, False),
        ("fact_subscriptions", "customer_id", "not_null"): (1, False),
        ("fact_subscriptions", "customer_id", "relationships"): (2, False),
    }
    violations = sorted(tuple(r) for r in quality.key_uniqueness_violations(dim, fact).collect())
    assert violations == [("dim_customers", "customer_id", 1, 2), ("fact_subscriptions", "subscription_id", 10, 2)]


def test_clean_tables_pass_every_check(spark):
    dim = spark.createDataFrame([(1,), (2,)], "customer_id long")
    fact = spark.createDataFrame([(1, 1), (2, 2), (3, 1)], "subscription_id long, customer_id long")
    assert all(r.passed for r in quality.warehouse_quality_report(dim, fact).collect())
