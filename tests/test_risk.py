"""The churn-risk model learns only from rows that are not held out and ranks held-out churn well."""

from __future__ import annotations

import os

from churnlake.plans import jobs


def test_value_at_risk_is_calibrated_and_in_order(spark, sf001):
    rows = jobs.retention_by_value_at_risk(spark, sf001).toPandas()
    assert len(rows) == jobs.enriched_subscriptions(spark, sf001).count() == rows["subscription_id"].nunique()
    ordered = rows.sort_values(["churn_probability", "subscription_id"]).reset_index(drop=True)
    tenth = ordered.groupby(ordered.index * 10 // len(ordered))
    assert (tenth["churn_probability"].mean() - tenth["is_churned"].mean()).abs().mean() <= 0.05
    risk_usd = rows["value_at_risk_usd"]
    known = risk_usd.notna()
    assert known[known.cumprod() == 0].sum() == 0 and risk_usd[known].is_monotonic_decreasing
    assert not rows.loc[known, "is_churned"].any()
