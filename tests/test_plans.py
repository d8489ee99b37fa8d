"""Plan shape: column pruning at the scans, bounded broadcasts, no whole-table single partition."""

from __future__ import annotations

import re

from churnlake.plans import jobs, loading
from tests.builders import customers, subscriptions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_columns(df) -> list[set[str]]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    return [{c.split("#")[0] for c in cols.split(",")} for cols in found]


def test_state_mart_reads_only_the_columns_it_needs(spark, sf01):
    scans = _scan_columns(jobs.churn_by_state(spark, sf01))
    lineage = {"source_file", "delivery_id", "source_line"}
    assert lineage | {"state", "custserv_calls", "churn"} in scans
    assert lineage | {"yearly_amount_spent"} in scans
    assert all(len(s) <= 6 for s in scans)


def test_state_mart_broadcasts_a_top_k_slice_of_customers(spark, sf01):
    plan = _plan(jobs.churn_by_state(spark, sf01))
    assert "TakeOrderedAndProject(limit=500" in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_no_raw_rows_pass_through_a_single_partition(spark, sf01):
    for job in (jobs.churn_by_state, jobs.subscription_keys, jobs.customer_keys):
        plan = _plan(job(spark, sf01))
        lines = plan.split("== Initial Plan ==")[-1].splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # only per-partition counts or an already bounded top-k reach one partition
                assert "HashAggregate" in lines[i + 1] or "TakeOrderedAndProject" in lines[i + 1], lines[i + 1]
        assert "rangepartitioning(source_file" in plan


def test_rows_are_not_numbered_where_no_key_is_read(spark, sf01):
    for job in (jobs.support_calls_impact, jobs.churn_by_area_code, jobs.churn_by_state_and_calls):
        plan = _plan(job(spark, sf01))
        assert "rangepartitioning(source_file" not in plan and "monotonically_increasing_id" not in plan


def test_repeated_rows_are_found_by_hash_before_whole_rows_are_counted(spark):
    rows = subscriptions(spark, [("KS", 1, "True."), ("OH", None, None)])
    found = loading.duplicate_raw_rows(rows.unionByName(rows.limit(1)), customers(spark, [1.0]))
    assert [(r.dataset, r.source_line, r.copies) for r in found.collect()] == [("subscriptions", 2, 2)]
    assert "xxhash64" in found._jdf.queryExecution().optimizedPlan().toString()
