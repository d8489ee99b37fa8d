"""Approximate answers stay within their stated error of a brute-force computation."""

from __future__ import annotations

import math

from churnlake.plans import jobs


def test_spend_quantiles_are_within_the_rank_error(spark, sf01):
    approx = {r.state_code: r for r in jobs.approx_spend_quantiles_by_state(spark, sf01).collect()}
    enriched = jobs.state_enriched(spark, sf01).select("state_code", "yearly_amount_spent_usd").collect()
    values: dict = {}
    for row in enriched:
        if row.yearly_amount_spent_usd is not None:
            values.setdefault(row.state_code, []).append(float(row.yearly_amount_spent_usd))
    assert set(approx) == {r.state_code for r in enriched}
    for state, row in approx.items():
        v = sorted(values.get(state, []))
        n = len(v)
        assert row.priced_subscriptions == n
        if n == 0:
            assert row.spend_p50 is None and row.spend_p90 is None
            continue
        for q, got in ((0.5, row.spend_p50), (0.9, row.spend_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks, (state, q, got)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
        assert row.spend_p50 <= row.spend_p90


def test_distinct_email_estimate_is_within_three_percent(spark, sf01):
    row = jobs.approx_distinct_emails(spark, sf01).first()
    stg = jobs.dim_from_raw(spark, sf01, ("customer_id", "email"))
    exact = stg.where("email IS NOT NULL").select("email").distinct().count()
    assert row.customer_rows == stg.count()
    assert abs(row.distinct_emails_estimate - exact) <= 0.03 * exact
