"""Retention alerts from a stream that stops and starts again. All subscriptions are made up for the test."""

from __future__ import annotations

import os
from datetime import datetime

from churnlake.sources import catalog
from churnlake.streaming.triggers import start_retention_triggers
from tests.builders import SUBSCRIPTION_SCHEMA


def record(line, calls, churn, delivery, state="KS"):
    return (state, 10, 415, "555-0100", "no", "no", 0, 1.0, 1, 1.0, 1.0, 1.0, 1, calls, churn, "f.csv", line, delivery)


def test_each_subscription_raises_one_alert(spark, tmp_path):
    batches = [
        # Two deliveries at once: the earlier one raises the alert for line 2.
        [record(2, 5, "False.", 8), record(2, 4, "no", 7), record(3, 2, "False.", 7), record(4, 9, "True.", 7), record(5, None, None, 7)],
        # The rest of delivery 7, with a copy, and a subscription that has churned since.
        [record(2, 4, "no", 7), record(6, 3, None, 7, " OH "), record(6, 3, None, 7, " OH ")],
        [record(2, 6, "False.", 9), record(3, 3, "False.", 9), record(6, 3, "True.", 9), record(4, 9, "False.", 9)],
    ]
    times = {7: datetime(2026, 1, 1), 8: datetime(2026, 1, 2)}
    landing = spark.createDataFrame(list(times.items()), "delivery_id long, delivered_at timestamp")
    root, checkpoint = str(tmp_path / "arrivals"), str(tmp_path / "checkpoint")
    os.makedirs(root)
    for number, rows in enumerate(batches):
        stream = spark.readStream.schema(SUBSCRIPTION_SCHEMA).parquet(root)
        query = start_retention_triggers(stream, landing, "gold", "alerts_test", checkpoint)
        staged = tmp_path / f"staged-{number}"
        spark.createDataFrame(rows, SUBSCRIPTION_SCHEMA).coalesce(1).write.parquet(str(staged))
        os.replace(next(staged.glob("part-*")), os.path.join(root, f"{number}.parquet"))
        query.processAllAvailable()
        query.stop()
    alerts = sorted(tuple(r) for r in catalog.scan_table(spark, "gold", "alerts_test").drop("triggered_at").collect())
    assert alerts == [("f.csv", 2, 7, "KS", 4), ("f.csv", 3, 9, "KS", 3), ("f.csv", 4, 9, "KS", 9), ("f.csv", 6, 7, "OH", 3)]
    known = catalog.scan_table(spark, "gold", "alerts_test").select("delivery_id", "triggered_at").distinct().collect()
    assert {r.delivery_id: r.triggered_at for r in known} == {7: times[7], 9: None}


def test_state_has_no_more_partitions_than_the_cluster_has_cores(spark, tmp_path):
    spark.createDataFrame([], SUBSCRIPTION_SCHEMA).write.parquet(str(tmp_path / "rows"))
    stream = spark.readStream.schema(SUBSCRIPTION_SCHEMA).parquet(str(tmp_path / "rows"))
    deliveries = spark.createDataFrame([], "delivery_id long, delivered_at timestamp")
    cores, checkpoint = spark.sparkContext.defaultParallelism, tmp_path / "checkpoint"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", cores + 5)
    try:
        query = start_retention_triggers(stream, deliveries, "gold", "alert_state_test", str(checkpoint), trigger={"availableNow": True})
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([x for x in (checkpoint / "state" / "0").iterdir() if x.name.isdigit()]) == cores
