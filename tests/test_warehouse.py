"""The warehouse build: repeatable, views equal to the marts, resumable, incremental."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from churnlake.plans import incremental, jobs, models, warehouse
from churnlake.sources import catalog
from churnlake.sources.raw_tables import landing_files
from tests.conftest import as_multiset


def _tables(spark):
    names = [("silver", "stg_customers"), ("silver", "stg_subscriptions"), ("gold", "dim_customers"),
             ("gold", "fact_subscriptions")]
    return {n: as_multiset(catalog.scan_table(spark, *n).collect()) for n in names}


def test_build_twice_gives_identical_relations(spark, sf001):
    first = as_multiset(warehouse.build_warehouse(spark, sf001).collect())
    tables = _tables(spark)
    second = as_multiset(warehouse.build_warehouse(spark, sf001).collect())
    assert first == second
    assert tables == _tables(spark)
    counts = {(r[0], r[1]): r[2] for r in first}
    assert counts[("bronze", "raw_customers")] == counts[("silver", "stg_customers")]
    assert counts[("bronze", "raw_subscriptions")] == counts[("silver", "stg_subscriptions")]


def test_views_return_the_marts_in_order(spark, sf001):
    warehouse.build_warehouse(spark, sf001)
    view = [tuple(r) for r in spark.table("gold.mart_churn_by_state").collect()]
    assert view == [tuple(r) for r in jobs.churn_by_state(spark, sf001).collect()]
    support = [tuple(r) for r in spark.table("gold.mart_support_calls_impact").collect()]
    assert support == [tuple(r) for r in jobs.support_calls_impact(spark, sf001).collect()]


def test_scripted_views_replace_the_model_views(spark, sf001):
    warehouse.build_warehouse_scripted(spark, sf001)
    view = [tuple(r) for r in spark.table("gold.mart_support_calls_impact").collect()]
    assert view == [tuple(r) for r in jobs.support_calls_impact_matched(spark, sf001).collect()]
    assert "total_subscription" in spark.table("gold.mart_churn_by_state").columns
    warehouse.build_warehouse(spark, sf001)
    assert "total_subscriptions" in spark.table("gold.mart_churn_by_state").columns


def test_ci_fails_after_writing_the_report_when_customers_run_short(spark, sf001):
    customers = spark.read.parquet(f"{sf001}/raw_customers.parquet").count()
    with pytest.raises(warehouse.QualityCheckFailed):
        warehouse.ci_build_and_test(spark, sf001, modulus=customers + 100)
    report = {r.check_name: r.failures for r in spark.table("gold.warehouse_quality_report").collect()
              if r.column_name == "customer_id" and r.table_name == "fact_subscriptions"}
    assert report["relationships"] > 0 and report["not_null"] == 0


def test_resume_skips_finished_steps_and_repairs_a_partial_table(spark, sf001):
    warehouse.register_bronze(spark, sf001)
    params = f"{warehouse.build_source(spark, sf001)}|models"
    build = uuid.uuid4().hex
    stg = models.stg_customers(catalog.scan_table(spark, "bronze", "raw_customers"))
    catalog.replace_table(stg, "silver", "stg_customers")
    warehouse.BuildLog(spark).record(build, params, "silver.stg_customers")
    partial = models.stg_subscriptions(catalog.scan_table(spark, "bronze", "raw_subscriptions")).limit(10)
    catalog.replace_table(partial, "silver", "stg_subscriptions")
    resumed = as_multiset(warehouse.resume_warehouse_build(spark, sf001).collect())
    resumed_tables = _tables(spark)
    assert resumed == as_multiset(warehouse.build_warehouse(spark, sf001).collect())
    assert resumed_tables == _tables(spark)


def test_resume_redoes_steps_that_another_build_has_overwritten(spark, sf001, sf01):
    warehouse.register_bronze(spark, sf001)
    params, build = f"{warehouse.build_source(spark, sf001)}|models", uuid.uuid4().hex
    stg = models.stg_customers(catalog.scan_table(spark, "bronze", "raw_customers"))
    catalog.replace_table(stg, "silver", "stg_customers")
    warehouse.BuildLog(spark).record(build, params, "silver.stg_customers")
    warehouse.build_warehouse(spark, sf01)
    warehouse.resume_warehouse_build(spark, sf001)
    expected = spark.read.parquet(f"{sf001}/raw_customers.parquet").count()
    assert catalog.scan_table(spark, "silver", "stg_customers").count() == expected


def test_builds_can_log_at_the_same_time(spark):
    log, build = warehouse.BuildLog(spark), uuid.uuid4().hex
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: log.record(f"{build}-{n}", f"params {build}", "silver.stg_customers"), range(12)))
    assert log._rows().where(F.col("params") == f"params {build}").count() == 12


def test_incremental_refresh_equals_a_full_build(spark, sf001):
    times = sorted(r.delivered_at for r in landing_files(spark, sf001).collect())
    cut = times[len(times) // 2]
    refreshed = as_multiset(incremental.build_then_refresh(spark, sf001, cut).collect())
    refreshed_tables = _tables(spark)
    landing = landing_files(spark, sf001)
    _, late_subs = incremental.split_by_cut(spark.read.parquet(f"{sf001}/raw_subscriptions.parquet"), landing, cut)
    _, late_cust = incremental.split_by_cut(spark.read.parquet(f"{sf001}/raw_customers.parquet"), landing, cut)
    again = as_multiset(incremental.refresh(spark, late_subs, late_cust).collect())
    assert again == refreshed
    assert _tables(spark) == refreshed_tables
    full = as_multiset(warehouse.build_warehouse(spark, sf001).collect())
    assert refreshed == full
    assert refreshed_tables == _tables(spark)


def test_marts_publish_views_over_the_input_they_were_given(spark, sf001, sf01):
    jobs_and_views = (
        (jobs.churn_by_state, "mart_churn_by_state"), (jobs.support_calls_impact, "mart_support_calls_impact"),
        (jobs.churn_by_state_mean_spend, "mart_churn_by_state"), (jobs.support_calls_impact_matched, "mart_support_calls_impact"),
    )
    for folder in (sf001, sf01, sf001):
        for job, view in jobs_and_views:
            rows = [tuple(r) for r in job(spark, folder).collect()]
            assert [tuple(r) for r in catalog.scan_table(spark, "gold", view).collect()] == rows


def test_a_build_is_not_resumed_over_changed_raw_files(spark, sf001, tmp_path):
    folder = str(tmp_path)
    for name in ("raw_customers", "raw_subscriptions"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(40).write.parquet(f"{folder}/{name}.parquet")
    source, log, build = warehouse.build_source(spark, folder), warehouse.BuildLog(spark), uuid.uuid4().hex
    raw = warehouse.register_bronze(spark, folder)
    catalog.replace_table(models.stg_customers(raw["bronze.raw_customers"]), "silver", "stg_customers", source)
    log.record(build, f"{source}|models", "silver.stg_customers")
    spark.read.parquet(f"{sf001}/raw_customers.parquet").limit(5).write.mode("append").parquet(f"{folder}/raw_customers.parquet")
    counts = {r.relation: r.row_count for r in warehouse.resume_warehouse_build(spark, folder).collect()}
    assert counts["raw_customers"] == counts["stg_customers"] == counts["dim_customers"] == 45


def test_a_delivery_split_over_two_refreshes_equals_a_full_build(spark, sf001):
    subs, cust = (spark.read.parquet(f"{sf001}/{x}.parquet") for x in ("raw_subscriptions", "raw_customers"))
    late = "pmod(delivery_id, 3) = 0"
    part = "pmod(source_line, 2) = 0"
    incremental.build_base(spark, subs.where(f"NOT {late}"), cust.where(f"NOT {late}"))
    incremental.refresh(spark, subs.where(f"{late} AND {part}"), cust.where(f"{late} AND {part}"))
    refreshed = as_multiset(incremental.refresh(spark, subs.where(f"{late} AND NOT {part}"), cust.where(f"{late} AND NOT {part}")).collect())
    tables = _tables(spark)
    assert refreshed == as_multiset(warehouse.build_warehouse(spark, sf001).collect())
    assert tables == _tables(spark)
