"""The index of deliveries: late files and parts of files, against keys of a full numbering."""

from __future__ import annotations

from churnlake.operators.keys import running_total
from churnlake.plans import key_index
from churnlake.sources import catalog

ROWS = "source_file string, delivery_id long, source_line long, value string"


def keyed(spark):
    found = spark.sql(key_index.keyed_rows_sql("customers", "key")).select("key", "source_file", "delivery_id", "source_line", "value")
    return sorted(tuple(r) for r in found.collect())


def numbered(rows):
    return [(n, *row) for n, row in enumerate(sorted(rows), 1)]


def test_late_deliveries_and_parts_of_them_keep_keys_equal_to_a_full_numbering(spark):
    def rows(file, delivery, lines):
        return [(file, delivery, line, f"{file}{delivery}-{line}") for line in lines]

    loads = [
        rows("b", 2, range(2, 8)) + rows("d", 4, range(2, 5)),
        rows("a", 9, range(2, 6)),  # sorts before everything loaded so far
        rows("b", 2, [1, 4, 8]) + rows("c", 3, [2]),  # more of a known delivery, between and around its rows, with a copy
    ]
    key_index.start(spark, {"customers": spark.createDataFrame([], ROWS), "subscriptions": spark.createDataFrame([], ROWS)})
    everything, untouched = [], None
    for number, load in enumerate(loads):
        everything += load
        frame = spark.createDataFrame(load, ROWS)
        assert key_index.add_rows(spark, "customers", frame)
        assert not key_index.add_rows(spark, "customers", frame)  # repeated
        assert keyed(spark) == numbered(everything)
        files = set(catalog.scan_table(spark, "silver", "customer_rows").inputFiles())
        assert untouched is None or untouched < files
        untouched = files
    key_index.add_rows(spark, "subscriptions", spark.createDataFrame(loads[0], ROWS), "first")
    ranges = sorted(tuple(r) for r in key_index.delivery_keys(spark).collect())
    assert ranges == [
        ("customers", "a", 9, 4, 1, 4), ("customers", "b", 2, 9, 5, 13), ("customers", "c", 3, 1, 14, 14), ("customers", "d", 4, 3, 15, 17),
        ("subscriptions", "b", 2, 6, 1, 6), ("subscriptions", "d", 4, 3, 7, 9),
    ]


def test_running_totals_over_several_partitions(spark):
    rows = [(f"k{n:03}", n % 7) for n in range(200)]
    found = running_total(spark.createDataFrame(rows, "name string, amount long").repartition(5), ["name"], "amount", "total", partitions=6)
    totals = {r.name: r.total for r in found.collect()}
    assert totals == {name: sum(x for _, x in rows[: n + 1]) for n, (name, _) in enumerate(rows)}
