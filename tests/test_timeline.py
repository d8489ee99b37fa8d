"""Churn in time and the fair ranking, against plain computations over made-up subscriptions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from churnlake.plans import marts, timeline
from churnlake.sources import catalog

DATES = "record_id long, source_file string, source_line long, started_on date, ended_on date, recorded_at timestamp"


def month(day: date) -> int:
    return day.year * 12 + day.month - 1


@pytest.fixture(scope="module")
def records():
    rng = random.Random(6)
    rows = []
    for line in range(2, 120):
        start = date(2025, 1, 1) + timedelta(days=rng.randrange(500))
        for version in range(rng.randrange(1, 4)):
            end = rng.choice([None, start + timedelta(days=rng.randrange(-20, 300))])
            began = None if rng.random() < 0.05 else start
            rows.append((len(rows), "f.csv", line, began, end, datetime(2026, 1, 1) + timedelta(days=rng.randrange(90))))
    return rows + rows[:9]


def held(records):
    """Start and end of each subscription, by line."""
    latest = {}
    for row in sorted(records, key=lambda r: (r[5], r[0])):
        if row[3] and (row[4] is None or row[4] >= row[3]):
            latest[row[2]] = (row[3], row[4])
    return latest


def test_monthly_churn_adds_up(spark, records):
    states = {line: [" KS ", "OH", None][line % 3] for line in range(2, 110)}
    history = spark.createDataFrame(
        [("f.csv", line, state, True) for line, state in states.items()] + [("f.csv", 2, "old", False)],
        "source_file string, source_line long, state string, is_current boolean",
    )
    found = timeline.build_churn_timeline(spark, spark.createDataFrame(records, DATES), history).collect()
    by_state, last, expected = defaultdict(list), month(max(r[5] for r in records)), []
    for line, dates in held(records).items():
        by_state[(states.get(line) or "").strip() or None].append(dates)
    for state, spans in by_state.items():
        for now in range(min(month(s) for s, _ in spans), last + 1):
            before = sum(month(s) < now and (e is None or month(e) >= now) for s, e in spans)
            began, ended = (sum(x is not None and month(x) == now for x in xs) for xs in zip(*spans))
            if before + began:
                expected.append((state or "", now, before, began, ended, pytest.approx(100 * ended / (before + began), abs=0.006)))
    assert sorted((r[0] or "", month(r[1]), *r[2:]) for r in found) == sorted(expected, key=lambda x: x[:2])
    assert catalog.scan_table(spark, "silver", timeline.UNUSABLE).count() > 5


def test_cohorts_only_shrink(spark, records):
    found = timeline.retention_by_start_cohort(spark.createDataFrame(records, DATES)).collect()
    spans, last = list(held(records).values()), month(max(r[5] for r in records))
    expected = []
    for first in {month(s) for s, _ in spans if month(s) <= last}:
        cohort = [e for s, e in spans if month(s) == first]
        expected += [(first, now - first, len(cohort), sum(e is None or month(e) > now for e in cohort)) for now in range(first, last + 1)]
    assert sorted((month(r[0]), *r[1:4]) for r in found) == sorted(expected)


@pytest.mark.parametrize("rates", [[0.1, 0.5, 0.9], [0.3, 0.3, 0.3]])
def test_small_states_do_not_lead_the_fair_ranking(spark, rates):
    rows = [(f"S{i}", 1000, int(1000 * rate)) for i, rate in enumerate(rates)] + [("tiny", 1, 1), (None, 2, 0)]
    by_state = spark.createDataFrame([(*r, 100.0 * r[2] / r[1]) for r in rows], "state_code string, total_subscriptions long, churned_subscriptions long, churn_rate_pct double")
    found = marts.fair_churn_ranking(by_state).collect()
    total = sum(r[1] for r in rows)
    overall = sum(r[2] for r in rows) / total
    spread = sum(n * (x / n - overall) ** 2 for _, n, x in rows) / (overall * (1 - overall))
    share = (spread - 4) / (total - sum(n * n for _, n, _ in rows) / total - 4)
    prior = (1 - share) / share
    for row in found:
        adjusted = (row[2] + prior * overall) / (row[1] + prior) if share > 0 else overall
        assert row[4] == pytest.approx(100 * adjusted)
    assert found[0][4] >= found[-1][4]
    if share > 0:
        assert found[0][0] == "S2"


def test_a_ranking_without_churn_is_level(spark):
    schema = "state_code string, total_subscriptions long, churned_subscriptions long, churn_rate_pct double"
    found = marts.fair_churn_ranking(spark.createDataFrame([("B", 5, 0, 0.0), ("A", 9, 0, 0.0)], schema)).collect()
    assert [(r[0], r[4]) for r in found] == [("A", 0.0), ("B", 0.0)]
