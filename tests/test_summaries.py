"""Merged summaries of deliveries against exact figures over the records."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from churnlake.plans import jobs, summaries
from churnlake.sources.raw_tables import landing_files, raw_customers
from tests.builders import SUBSCRIPTION_SCHEMA


def test_figures_of_month_ranges_come_close_to_exact_ones(spark, sf01):
    found = jobs.customer_figures_by_date_range(spark, sf01).collect()
    rows = raw_customers(spark, sf01).join(landing_files(spark, sf01), "delivery_id").select(
        F.trunc("delivered_at", "MM").alias("month"), F.lower(F.trim("email")).alias("email"), F.round("yearly_amount_spent", 2).alias("spend")
    ).toPandas()
    months = sorted(rows["month"].unique())
    assert len(found) == len(months) * (len(months) + 1) // 2
    for row in found:
        own = rows[(rows["month"] >= row.from_month) & (rows["month"] <= row.to_month)]
        assert row.customer_rows == len(own)
        exact = own["email"].nunique()
        assert abs(row.distinct_emails_estimate - exact) <= max(0.03 * exact, 1)
        spend = np.sort(own["spend"].dropna().to_numpy())
        for share, value in ((0.5, row.spend_p50), (0.9, row.spend_p90)):
            rank = np.searchsorted(spend, [value - 0.006, value + 0.006])
            assert rank[0] - 0.01 * len(spend) <= np.ceil(share * len(spend)) <= rank[1] + 0.01 * len(spend) + 1


def test_a_shifted_delivery_is_flagged_and_others_are_not(spark):
    rng = np.random.default_rng(4)
    rows = []
    for delivery in range(1, 7):  # made-up usage; delivery 5 has longer days and no night minutes
        for line in range(600):
            day = round(float(rng.normal(180 + 40 * (delivery == 5), 50)), 1)
            night = None if delivery == 5 else float(line % 50)
            rows.append(("KS", 10, 415, "555-0100", "no", "no", 0, day, 1, float("nan"), night, 1.0, 1, int(rng.integers(0, 10)), "no", "f.csv", line, delivery))
    raw = spark.createDataFrame(rows, SUBSCRIPTION_SCHEMA)
    landing = spark.createDataFrame([(d, f"2026-01-0{d}") for d in range(2, 7)], "delivery_id long, at string").select("delivery_id", F.to_timestamp("at").alias("delivered_at"))
    found = {(r.delivery_id, r.column_name): r for r in summaries.delivery_drift(summaries.store_subscription_summaries(spark, raw, landing)).collect()}
    assert len(found) == 6 * len(summaries.NUMERIC)
    assert [d for d in range(1, 7) if found[d, "day_mins"].drifted] == [5]
    for delivery in range(2, 7):
        own, earlier = (np.sort([r[7] for r in rows if r[-1] == delivery])), np.sort([r[7] for r in rows if r[-1] < delivery])
        at = np.concatenate([own, earlier])
        exact = np.abs(np.searchsorted(own, at, "right") / len(own) - np.searchsorted(earlier, at, "right") / len(earlier)).max()
        row = found[delivery, "day_mins"]
        assert abs(row.distance - exact) <= 0.01 and (row.delivery_values, row.earlier_values) == (600, 600 * (delivery - 1))
        assert found[delivery, "custserv_calls"].drifted is False
    assert found[1, "day_mins"].distance is None and found[5, "night_mins"].drifted is None and found[3, "eve_mins"].delivery_values == 0
