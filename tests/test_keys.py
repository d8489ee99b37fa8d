"""File-order keys: exactly 1..N, independent of how the input is split."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from churnlake.operators.keys import first_rows, leading_deliveries, number_rows, round_robin_key

ORDER = ("source_file", "delivery_id", "source_line")


def _lineage_rows(seed: int = 3, files: int = 9):
    rng = random.Random(seed)
    rows = []
    for f in range(files):
        # one hot file holds about a third of all rows
        lines = 400 if f == 4 else rng.randint(1, 60)
        delivery = 100 + rng.randint(0, 3)
        for line in range(2, lines + 2):
            payload = f"v{rng.randint(0, 9)}"
            rows.append((f"landing/s/dt=2026-01-0{f % 9 + 1}/f{f}.csv", delivery, line, payload))
            if rng.random() < 0.03:
                rows.append((f"landing/s/dt=2026-01-0{f % 9 + 1}/f{f}.csv", delivery, line, payload))
    rng.shuffle(rows)
    return rows


def _expected(rows):
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3]))
    return [(*r, i + 1) for i, r in enumerate(ordered)]


@pytest.mark.parametrize("partitions", [1, 3, 8, 37])
@pytest.mark.parametrize("input_splits", [1, 5])
def test_keys_are_positions_in_file_order(spark, partitions, input_splits):
    rows = _lineage_rows()
    df = spark.createDataFrame(rows, "source_file string, delivery_id long, source_line long, payload string")
    df = df.repartition(input_splits)
    got = number_rows(df, ORDER, "n", partitions).collect()
    assert sorted(tuple(r) for r in got) == sorted(_expected(rows))


def test_filtered_input_is_renumbered_from_one(spark):
    rows = _lineage_rows(seed=5)
    df = spark.createDataFrame(rows, "source_file string, delivery_id long, source_line long, payload string")
    kept = df.where(F.col("source_line") % 3 == 0)
    got = sorted(r.n for r in number_rows(kept, ORDER, "n", 6).collect())
    assert got == list(range(1, kept.count() + 1))


def test_keys_survive_column_pruning_downstream(spark):
    rows = _lineage_rows(seed=11)
    df = spark.createDataFrame(rows, "source_file string, delivery_id long, source_line long, payload string")
    numbered = number_rows(df, ORDER, "n", 7)
    only_keys = sorted(r.n for r in numbered.select("n").collect())
    assert only_keys == list(range(1, len(rows) + 1))
    by_payload = {r.n: r.payload for r in numbered.select("n", "payload").collect()}
    assert by_payload == {e[4]: e[3] for e in _expected(rows)}


def test_numbering_reuses_one_range_exchange(spark):
    df = spark.createDataFrame(_lineage_rows(), "source_file string, delivery_id long, source_line long, payload string")
    numbered = number_rows(df, ORDER, "n", 4)
    numbered.collect()
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    lines = final.splitlines()
    ranged = [line for line in lines if "Exchange rangepartitioning" in line and "ReusedExchange" not in line]
    assert len(ranged) == 1
    assert any("ReusedExchange" in line for line in lines)
    assert not any("SinglePartition" in line and "rangepartitioning" in line for line in lines)


def test_first_rows_equals_numbering_then_filter(spark):
    rows = _lineage_rows(seed=2)
    df = spark.createDataFrame(rows, "source_file string, delivery_id long, source_line long, payload string")
    top = sorted(tuple(r) for r in first_rows(df, ORDER, "n", 50).collect())
    full = sorted(tuple(r) for r in number_rows(df, ORDER, "n", 5).where("n <= 50").collect())
    assert top == full


def test_round_robin_key_wraps_at_the_modulus(spark):
    df = spark.createDataFrame([(1,), (500,), (501,), (1001,)], "n long")
    assert [r[0] for r in df.select(round_robin_key("n", 500)).collect()] == [1, 500, 1, 1]


def test_a_huge_group_of_copies_is_spread_over_partitions(spark):
    copies = [("landing/s/f.csv", 1, 7, "same")] * 3000
    others = [("landing/s/f.csv", 1, line, "x") for line in range(8, 6008)]
    df = spark.createDataFrame(copies + others, "source_file string, delivery_id long, source_line long, payload string")
    numbered = number_rows(df.repartition(6), ORDER, "n", 9)
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 9001))
    sizes = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in sizes) < 3000


def test_reachable_customers_are_the_first_of_all_numbered_ones(spark):
    from churnlake.plans import models
    from tests.builders import customers

    raw = customers(spark, [float(i) for i in range(40)]).repartition(5)
    reachable, bound = models.reachable_customers(raw, 7)
    numbered = models.stg_customers(raw, columns=reachable.columns).where("customer_id <= 7")
    assert bound == 7 and numbered.count() == 7
    assert sorted(tuple(r) for r in reachable.collect()) == sorted(tuple(r) for r in numbered.collect())


def test_leading_deliveries_hold_the_first_rows_and_no_later_delivery(spark):
    rows = [("b", 2, i) for i in range(4)] + [("a", 9, i) for i in range(3)] + [("a", None, 0), ("b", 3, 0), (None, 1, 0)]
    df = spark.createDataFrame(rows, "source_file string, delivery_id long, source_line long").repartition(3)

    def found(k):
        return {(r.source_file, r.delivery_id): r["count"] for r in leading_deliveries(df, k).groupBy("source_file", "delivery_id").count().collect()}

    assert found(3) == {("a", 9): 3}
    assert found(5) == {("a", 9): 3, ("a", None): 1, ("b", 2): 4}
    assert sum(found(100).values()) == len(rows)
