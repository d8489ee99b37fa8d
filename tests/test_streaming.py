"""Continuous loads and streaming marts on deliveries written by the tests (made-up rows)."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from churnlake.plans import marts, models
from churnlake.sources import catalog
from churnlake.streaming.ingest import start_ingest
from churnlake.streaming.marts import start_support_calls_mart
from tests.builders import SUBSCRIPTION_SCHEMA, subscriptions

SCHEMA = StructType([StructField("name", StringType()), StructField("n", IntegerType())])


def _arrive(root, delivery, rows):
    folder = os.path.join(root, str(delivery), "landing", "x", "dt=2026-01-05")
    os.makedirs(folder, exist_ok=True)
    scratch = os.path.join(os.path.dirname(root), f"tmp-{delivery}.csv")
    with open(scratch, "w", encoding="utf-8") as handle:
        handle.write("name,n\n" + "".join(f"{name},{n}\n" for name, n in rows))
    os.replace(scratch, os.path.join(folder, "f.csv"))


def test_ingest_loads_each_file_once_across_a_restart(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    root = os.path.join(base, "landing")
    os.makedirs(root)
    checkpoint = os.path.join(base, "checkpoint")
    table = "ingest_test_rows"
    query = start_ingest(spark, root, SCHEMA, "bronze", table, checkpoint, max_files_per_trigger=1)
    _arrive(root, 1, [("a", 1), ("b", 2)])
    query.processAllAvailable()
    query.stop()
    query = start_ingest(spark, root, SCHEMA, "bronze", table, checkpoint, max_files_per_trigger=1)
    _arrive(root, 2, [("c", 3)])
    _arrive(root, 3, [("d", 4), ("e", 5), ("f", 6)])
    query.processAllAvailable()
    query.stop()
    rows = sorted(tuple(r) for r in catalog.scan_table(spark, "bronze", table).select(
        "name", "n", "delivery_id", "record_no").collect())
    assert rows == [("a", 1, 1, 1), ("b", 2, 1, 2), ("c", 3, 2, 1), ("d", 4, 3, 1), ("e", 5, 3, 2), ("f", 6, 3, 3)]


LOADED = "name string, source_file string, delivery_id long, record_no long"


def test_a_repeated_batch_is_stored_once_and_its_copies_are_kept(spark):
    batch = spark.createDataFrame([("a", "f", 7, 1), ("b", "f", 7, 2), ("b", "f", 7, 2)], LOADED)
    assert catalog.append_batch(batch, "bronze", "replay_test_rows", "stream-0")
    assert not catalog.append_batch(batch, "bronze", "replay_test_rows", "stream-0")
    assert catalog.scan_table(spark, "bronze", "replay_test_rows").count() == 3


def test_a_delivery_split_over_batches_loads_whole_with_its_copies(spark):
    for number, rows in enumerate(([("a", "f", 7, 1)], [("b", "f", 7, 2)], [("a", "f", 7, 1), ("c", "f", 7, 3)])):
        catalog.append_batch(spark.createDataFrame(rows, LOADED), "bronze", "split_test_rows", f"stream-{number}")
    assert sorted(r.name for r in catalog.scan_table(spark, "bronze", "split_test_rows").collect()) == ["a", "a", "b", "c"]


def test_streamed_support_mart_equals_the_batch_mart(spark):
    base = tempfile.mkdtemp(prefix="support-")
    root = os.path.join(base, "arrivals")
    os.makedirs(root)
    deliveries = [
        [("KS", 1, "True."), ("OH", 2, "False.")],
        [("KS", 1, "false"), ("NJ", None, "TRUE")],
        [("OK", 3, "True."), ("OK", 0, None)],
    ]
    stream = spark.readStream.schema(SUBSCRIPTION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(root)
    query = start_support_calls_mart(stream, "gold", "support_stream_test", os.path.join(base, "checkpoint"))
    everything = []
    for i, rows in enumerate(deliveries):
        subscriptions(spark, rows).coalesce(1).write.parquet(os.path.join(base, f"staged-{i}"))
        staged = os.path.join(base, f"staged-{i}")
        part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        os.replace(os.path.join(staged, part), os.path.join(root, f"d{i}.parquet"))
        query.processAllAvailable()
        everything += rows
    query.stop()
    streamed = sorted(
        (tuple(r) for r in catalog.scan_table(spark, "gold", "support_stream_test").collect()),
        key=lambda r: (r[0] is None, r[0] or 0),
    )
    fact = models.fact_subscriptions(models.stg_subscriptions(subscriptions(spark, everything)))
    batch = [tuple(r) for r in marts.support_calls_impact(fact).collect()]
    assert streamed == batch
    assert sum(r[1] for r in streamed) == len(everything)


def test_the_support_mart_keeps_its_few_groups_in_one_state_partition(spark, tmp_path):
    root, checkpoint = str(tmp_path / "arrivals"), str(tmp_path / "checkpoint")
    subscriptions(spark, [("KS", 1, "True."), ("OH", 2, "False.")]).write.parquet(root)
    stream = spark.readStream.schema(SUBSCRIPTION_SCHEMA).parquet(root)
    start_support_calls_mart(stream, "gold", "support_state_test", checkpoint, {"availableNow": True}).awaitTermination()
    assert [x for x in os.listdir(os.path.join(checkpoint, "state", "0")) if x.isdigit()] == ["0"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def _delivery(spark, file_date, delivery, rows, schema):
    data = [(*row, f"landing/x/dt={file_date}/f.csv", line + 2, delivery) for line, row in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def test_incremental_state_mart_equals_the_batch_mart(spark, scratch):
    from churnlake.streaming.marts import IncrementalStateMart

    sub_schema = SUBSCRIPTION_SCHEMA
    cust_schema = (
        "email string, address string, avatar string, avg_session_length double, time_on_app double, "
        "time_on_website double, length_of_membership double, yearly_amount_spent double, "
        "source_file string, source_line long, delivery_id long"
    )

    def subs(states):
        return [(s, 10, 415, "555-0100", "no", "no", 0, 1.0, 1, 1.0, 1.0, 1.0, 1, calls, churn) for s, calls, churn in states]

    def cust(spends):
        return [(f"p{i}@example.com", "1 Elm St", "Red", 1.0, 1.0, 1.0, 1.0, v) for i, v in enumerate(spends)]

    # Made-up deliveries: the second and third arrive first, the first arrives late.
    arrivals = [
        ("c", _delivery(spark, "2026-01-01", 21, cust([10.0, 20.0]), cust_schema)),
        ("s", _delivery(spark, "2026-01-02", 12, subs([("KS", 1, "True."), ("OH", 2, "False.")]), sub_schema)),
        ("s", _delivery(spark, "2026-01-03", 13, subs([("KS", 0, "False.")] * 3), sub_schema)),
        ("c", _delivery(spark, "2026-01-05", 22, cust([40.0, 50.0]), cust_schema)),
        ("s", _delivery(spark, "2026-01-01", 11, subs([("OH", None, "TRUE"), ("NJ", 4, "no")]), sub_schema)),
        ("s", _delivery(spark, "2026-01-04", 14, subs([("NJ", 1, "True.")]), sub_schema)),
        # The rest of a delivery that came in part before, with a copy of a record already there.
        ("s", _delivery(spark, "2026-01-02", 12, subs([("KS", 1, "True."), ("OH", 2, "False."), ("NJ", 5, "True.")]), sub_schema)
            .where("source_line <> 3")),
    ]
    names = ("inc_test_subscriptions", "inc_test_customers")
    mart = IncrementalStateMart(spark, "gold", "inc_test_mart", names, 3, os.path.join(scratch, "inc-mart"))
    seen = {"s": [], "c": []}
    for number, (kind, batch) in enumerate(arrivals):
        catalog.append_batch(batch, "bronze", names[0] if kind == "s" else names[1], f"stream-{number}")
        (mart.subscriptions_arrived if kind == "s" else mart.customers_arrived)(batch)
        seen[kind].append(batch)
    all_subs = seen["s"][0]
    for b in seen["s"][1:]:
        all_subs = all_subs.unionByName(b)
    all_cust = seen["c"][0].unionByName(seen["c"][1])
    fact = models.fact_subscriptions(models.stg_subscriptions(all_subs, 3))
    dim = models.dim_customers(models.stg_customers(all_cust))
    expected = sorted(tuple(r) for r in marts.churn_by_state_unordered(marts.enriched_subscriptions(fact, dim)).collect())
    got = sorted(tuple(r) for r in catalog.scan_table(spark, "gold", "inc_test_mart").collect())
    assert got == expected
    # a replayed batch changes nothing
    mart.subscriptions_arrived(arrivals[-1][1])
    assert sorted(tuple(r) for r in catalog.scan_table(spark, "gold", "inc_test_mart").collect()) == expected


def test_customers_that_get_no_subscription_do_not_republish_the_mart(spark, scratch, monkeypatch):
    from churnlake.streaming.marts import IncrementalStateMart

    published = []
    monkeypatch.setattr(IncrementalStateMart, "publish", lambda self: published.append(self.name))
    mart = IncrementalStateMart(spark, "gold", "quiet_test_mart", ("quiet_test_subs", "quiet_test_customers"), 2, os.path.join(scratch, "quiet"))
    for number in range(2):
        # Made-up deliveries; the first holds both customers that subscriptions are dealt to.
        rows = [(f"f{number}.csv", number, line, 1.0) for line in range(2)]
        batch = spark.createDataFrame(rows, "source_file string, delivery_id long, source_line long, yearly_amount_spent double")
        catalog.append_batch(batch, "bronze", "quiet_test_customers", f"b-{number}")
        mart.customers_arrived(batch)
    assert published == ["quiet_test_mart"]
