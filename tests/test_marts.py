"""Marts on small hand-made tables: a worked five-row example and edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from churnlake.operators.joins import orphan_facts
from churnlake.plans import marts, models
from tests.builders import customers, subscriptions

# Five subscriptions and five customers, worked out by hand.
FIVE = [("TX", 5, "True."), ("TX", 2, "False."), ("VT", 2, "False."), ("MT", 0, "False."), ("CA", 4, "False.")]
SPEND = [310.10, 420.30, 515.00, 298.40, 640.20]


def _star(spark, subs, spends, modulus=500):
    fact = models.fact_subscriptions(models.stg_subscriptions(subscriptions(spark, subs), modulus))
    dim = models.dim_customers(models.stg_customers(customers(spark, spends)))
    return fact, dim


def test_state_mart_of_the_five_row_example(spark):
    fact, dim = _star(spark, FIVE, SPEND)
    rows = [tuple(r) for r in marts.churn_by_state(marts.enriched_subscriptions(fact, dim)).collect()]
    assert rows == [
        ("TX", 2, 1, 50.0, 3.5, Decimal("730.40")),
        ("CA", 1, 0, 0.0, 4.0, Decimal("640.20")),
        ("MT", 1, 0, 0.0, 0.0, Decimal("298.40")),
        ("VT", 1, 0, 0.0, 2.0, Decimal("515.00")),
    ]


def test_support_mart_of_the_five_row_example(spark):
    fact, dim = _star(spark, FIVE, SPEND)
    rows = [tuple(r) for r in marts.support_calls_impact(fact).collect()]
    assert rows == [(0, 1, 0, 0.0), (2, 2, 0, 0.0), (4, 1, 0, 0.0), (5, 1, 1, 100.0)]
    matched = [tuple(r) for r in marts.support_calls_impact_matched(fact, dim).collect()]
    assert matched == list(reversed(rows))


def test_kpis_of_the_five_row_example(spark):
    fact, dim = _star(spark, FIVE, SPEND)
    mart = marts.churn_by_state_unordered(marts.enriched_subscriptions(fact, dim))
    assert tuple(marts.dashboard_kpis(mart).first()) == (5, 1, 20.0, Decimal("2184.00"))


def test_mean_spend_variant_averages_each_state(spark):
    fact, dim = _star(spark, FIVE, SPEND)
    rows = {r.state_code: r for r in marts.churn_by_state_mean_spend(marts.enriched_subscriptions(fact, dim)).collect()}
    assert rows["CA"].total_revenue_usd == 640.20
    assert (rows["TX"].total_subscription, rows["TX"].total_revenue_usd) == (2, 365.20)


def test_threshold_and_retention_of_the_five_row_example(spark):
    fact, dim = _star(spark, FIVE, SPEND)
    sides = sorted(tuple(r) for r in marts.churn_by_call_threshold(fact).collect())
    assert sides == [(False, 3, 0, 0.0), (True, 2, 1, 50.0)]
    assert [r.state_code for r in marts.retention_candidates(marts.enriched_subscriptions(fact, dim)).collect()] == ["CA"]


def test_kpis_of_an_empty_mart_are_zero(spark):
    fact, dim = _star(spark, FIVE, SPEND)
    empty = marts.churn_by_state_unordered(marts.enriched_subscriptions(fact, dim)).where(F.lit(False))
    assert tuple(marts.dashboard_kpis(empty).first()) == (0, 0, 0.0, Decimal("0.00"))


def test_spend_counts_once_per_subscription_past_the_modulus(spark):
    subs = [("KS", 0, "False.")] * 501
    fact, dim = _star(spark, subs, [1.0] * 500)
    mart = marts.churn_by_state(marts.enriched_subscriptions(fact, dim, 500)).first()
    assert (mart.total_subscriptions, mart.total_revenue_usd) == (501, Decimal("501.00"))


def test_orphans_leave_the_state_mart_but_stay_in_the_support_mart(spark):
    fact, dim = _star(spark, FIVE, SPEND[:3])
    state_total = marts.churn_by_state(marts.enriched_subscriptions(fact, dim)).agg(F.sum("total_subscriptions")).first()[0]
    support_total = marts.support_calls_impact(fact).agg(F.sum("total_customers")).first()[0]
    matched_total = marts.support_calls_impact_matched(fact, dim).agg(F.sum("total_customers")).first()[0]
    assert (state_total, support_total, matched_total) == (3, 5, 3)
    assert orphan_facts(fact, dim).count() == 2


def test_null_call_counts_sort_last(spark):
    subs = [("KS", None, "True."), ("KS", 2, "False."), ("KS", 0, "False.")]
    fact, _ = _star(spark, subs, SPEND)
    assert [r.number_of_support_calls for r in marts.support_calls_impact(fact).collect()] == [0, 2, None]


def test_top_states_break_rate_ties_by_code(spark):
    states = ["WY", "AK", "NE", "OH", "CA", "TX", "NY", "FL", "GA", "VT", "ME", "ID"]
    fact, dim = _star(spark, [(s, 1, "False.") for s in states], [10.0] * 12)
    mart = marts.churn_by_state_unordered(marts.enriched_subscriptions(fact, dim))
    assert [r.state_code for r in marts.top_churn_states(mart).collect()] == sorted(states)[:10]


def test_rates_use_half_away_rounding_of_the_product(spark):
    subs = [("KS", 0, "True.")] * 23 + [("KS", 0, "False.")] * 3977
    fact, dim = _star(spark, subs, [1.0] * 500)
    assert marts.churn_by_state(marts.enriched_subscriptions(fact, dim, 500)).first().churn_rate_pct == 0.57


def test_padded_and_lower_case_states_stay_apart(spark):
    subs = [(" ks", 0, "True."), ("ks ", 0, "False."), ("KS", 0, "false"), ("\tKS", 0, " TRUE ")]
    fact, dim = _star(spark, subs, SPEND)
    rows = {r.state_code: r.total_subscriptions for r in marts.churn_by_state(marts.enriched_subscriptions(fact, dim)).collect()}
    assert rows == {"ks": 2, "KS": 1, "\tKS": 1}


def test_a_missing_raw_column_stops_the_silver_models(spark):
    raw_subs = subscriptions(spark, FIVE).drop("churn")
    raw_cust = customers(spark, SPEND).drop("avatar")
    with pytest.raises(ValueError, match="churn"):
        models.stg_subscriptions(raw_subs)
    with pytest.raises(ValueError, match="avatar"):
        models.stg_customers(raw_cust)
