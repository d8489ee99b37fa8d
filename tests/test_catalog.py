"""Tables that several jobs replace at the same time, and tables that grow by batches."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from churnlake.sources import catalog


def test_jobs_can_replace_one_table_at_the_same_time(spark):
    def load(number: int):
        schema = "n int" if number % 3 else "n int, more string"
        rows = [(number,) if number % 3 else (number, "x") for _ in range(number + 1)]
        return sorted(r.n for r in catalog.replace_table(spark.createDataFrame(rows, schema), "bronze", "busy_table").collect())

    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(load, range(12)))
    assert found == [[n] * (n + 1) for n in range(12)]
    last = [r.n for r in catalog.scan_table(spark, "bronze", "busy_table").collect()]
    assert last in found


def test_a_table_can_be_replaced_by_what_it_holds(spark):
    catalog.replace_table(spark.range(5), "bronze", "own_rows")
    catalog.replace_table(catalog.scan_table(spark, "bronze", "own_rows").where("id > 2"), "bronze", "own_rows", "kept")
    assert sorted(r.id for r in catalog.scan_table(spark, "bronze", "own_rows").collect()) == [3, 4]
    assert catalog.properties(spark, "bronze", "own_rows")["rows_from"] == "kept"


def test_tables_and_views_take_each_others_place(spark):
    catalog.replace_view(spark, "gold", "either", "SELECT 1 AS a")
    catalog.replace_table(spark.range(3), "gold", "either")
    assert catalog.scan_table(spark, "gold", "either").count() == 3
    catalog.replace_view(spark, "gold", "either", "SELECT 2 AS b")
    assert catalog.scan_table(spark, "gold", "either").first().b == 2


def test_batches_join_a_replaced_table(spark):
    catalog.replace_table(spark.range(2), "bronze", "grown")
    catalog.append_batch(spark.range(2, 4), "bronze", "grown", "more")
    catalog.append_batch(spark.range(0), "bronze", "grown", "nothing")
    assert sorted(r.id for r in catalog.scan_table(spark, "bronze", "grown").collect()) == [0, 1, 2, 3]
