"""Churn and spend drivers, retention curves and published marts against plain computations."""

from __future__ import annotations

import numpy as np
import pytest

from churnlake.plans import analyses, drivers, jobs
from churnlake.sources import catalog
from tests.builders import CUSTOMER_SCHEMA, customers, subscriptions


def test_churned_higher_equals_the_share_over_all_pairs(spark):
    rows = [("NY", calls, label) for calls, label in [(4, "True."), (1, "False."), (4, "no"), (None, "True."), (0, None), (2, "true")]]
    found = {r.attribute: r for r in drivers.churn_drivers(subscriptions(spark, rows)).collect()}
    churned, retained = [4, 2], [1, 4, 0]
    wins = sum((c > r) + (c == r) / 2 for c in churned for r in retained)
    assert len(found) == 11
    assert found["custserv_calls"].churned_higher == pytest.approx(wins / 6)
    assert (found["custserv_calls"].churned_rows, found["custserv_calls"].retained_rows) == (2, 3)
    assert found["day_mins"].churned_higher == 0.5


def test_churn_drivers_of_an_empty_table(spark):
    rows = drivers.churn_drivers(subscriptions(spark, [("NY", 1, "no")]).limit(0)).collect()
    assert len(rows) == 11 and all(r.churned_rows == 0 and r.churned_higher is None for r in rows)


def test_spend_drivers_equal_a_least_squares_fit(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(1, 50, (80, 4)).round(2)
    y = (x @ [25.0, 38.0, 0.5, 61.0] + 100 + rng.normal(0, 5, 80)).round(2)
    data = [(None, None, None, *map(float, row), float(spend), "f.csv", i, 1) for i, (row, spend) in enumerate(zip(x, y))]
    data.append((None, None, None, None, 1.0, 1.0, 1.0, 1.0, "f.csv", 99, 1))
    rows = drivers.spend_drivers(spark.createDataFrame(data, CUSTOMER_SCHEMA)).collect()
    expected = np.linalg.lstsq(np.column_stack([np.ones(80), x]), y, rcond=None)[0]
    assert [r.coefficient for r in rows] == pytest.approx(list(expected))
    assert {r.rows_used for r in rows} == {80}


def test_spend_drivers_are_null_where_the_fit_is_not_unique(spark):
    rows = drivers.spend_drivers(customers(spark, [500.0, 510.0, 520.0, 530.0, 540.0, 550.0])).collect()
    assert [(r.coefficient, r.rows_used) for r in rows] == [(None, 6)] * 5


def test_retention_curve_allows_for_subscriptions_still_held(spark):
    fact = spark.createDataFrame(
        [("NY", 1, False), ("NY", 2, True), ("NY", 2, False), ("NY", 5, True), (None, 3, False), ("NY", None, True)],
        "state_code string, account_length_months int, is_churned boolean",
    )
    rows = {(r.state_code, r.tenure_months): r for r in analyses.retention_curve_by_state(fact).collect()}
    assert {k: (r.at_risk, r.churned_subscriptions) for k, r in rows.items()} == {
        ("NY", 1): (4, 0), ("NY", 2): (3, 1), ("NY", 5): (1, 1), (None, 3): (1, 0)
    }
    assert [rows["NY", m].retained_share for m in (1, 2, 5)] == pytest.approx([1, 2 / 3, 0])


def test_mart_jobs_publish_views_that_follow_the_gold_tables(spark, sf001):
    jobs.build_fact_subscriptions(spark, sf001)
    jobs.build_dim_customers(spark, sf001)
    mart = jobs.support_calls_impact(spark, sf001).collect()
    assert catalog.scan_table(spark, "gold", "mart_support_calls_impact").collect() == mart
    catalog.replace_table(jobs.fact_from_raw(spark, sf001).limit(0), "gold", "fact_subscriptions")
    assert catalog.scan_table(spark, "gold", "mart_support_calls_impact").count() == 0
    jobs.build_fact_subscriptions(spark, sf001)
