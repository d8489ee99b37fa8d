"""Warehouse keys from an index of deliveries.

A record's key is its position in file order, and a delivery's records follow one another in that order.
So a key is where its delivery starts plus the record's place in the delivery. The index holds the starts:
one row per delivery, with running totals of the rows before it. The rows themselves are stored with their
place only. A late delivery adds its own rows and moves the starts of later ones; no stored row changes.

A delivery that arrives in parts is stored again, whole, with the load that completed it. The index names
the load that counts for each delivery.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.keys import FILE_ORDER, SEGMENT, number_rows, running_total
from churnlake.sources import catalog

LAYER, INDEX, APPLIED = "silver", "delivery_keys", "applied_loads"
ROWS = {"subscriptions": "subscription_rows", "customers": "customer_rows"}
INDEX_SCHEMA = (
    "dataset string, source_file string, delivery_id long, load string, row_count long, first_position long, "
    "first_key long, last_key long"
)


def load_name(rows: DataFrame) -> str:
    """A name for ``rows`` as a whole, the same whenever the same rows are given."""
    found = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr(tuple(found)).encode()).hexdigest()[:16]


def start(spark: SparkSession, rows: dict[str, DataFrame]) -> None:
    """Begin an empty index for rows shaped like ``rows``, one frame per dataset (lineage and values)."""
    catalog.replace_table(spark.createDataFrame([], INDEX_SCHEMA), LAYER, INDEX)
    catalog.replace_table(spark.createDataFrame([], "name string"), LAYER, APPLIED)
    for dataset, frame in rows.items():
        empty = frame.limit(0).select("*", F.lit(0).cast("long").alias("position"), F.lit("").alias("load"))
        catalog.replace_table(empty, LAYER, ROWS[dataset])


def with_keys(deliveries: DataFrame) -> DataFrame:
    """``deliveries`` (with ``row_count``) with the range of keys that each one holds."""
    totals = running_total(deliveries, SEGMENT, "row_count", "last_key")
    return totals.withColumn("first_key", F.col("last_key") - F.col("row_count") + 1)


def add_rows(spark: SparkSession, dataset: str, rows: DataFrame, load: str | None = None) -> bool:
    """Add the ``rows`` of new deliveries, or of further parts of known ones, as ``load``.

    ``rows`` are lineage and values. A load that was added before, by its name, changes nothing and gives
    False; without a name, a load is known by all its rows together.
    """
    load = f"{dataset}-{load or load_name(rows)}"
    if not catalog.scan_table(spark, LAYER, APPLIED).where(F.col("name") == load).isEmpty():
        return False
    index = catalog.scan_table(spark, LAYER, INDEX)
    own = index.where(F.col("dataset") == dataset)
    touched = rows.select(*SEGMENT).distinct()
    stored = catalog.scan_table(spark, LAYER, ROWS[dataset])
    parts = own.where(F.col("load") != load).join(touched, list(SEGMENT), "left_semi").select(*SEGMENT, "load")
    earlier = stored.join(parts, [*SEGMENT, "load"], "left_semi").select(*rows.columns)
    placed = number_rows(rows.unionByName(earlier), FILE_ORDER, "position").withColumn("load", F.lit(load))
    catalog.append_batch(placed, LAYER, ROWS[dataset], load)

    added = (
        catalog.scan_table(spark, LAYER, ROWS[dataset]).where(F.col("load") == load)
        .groupBy(*SEGMENT, "load").agg(F.count("*").alias("row_count"), F.min("position").alias("first_position"))
        .withColumn("dataset", F.lit(dataset))
    )
    kept = own.join(added, list(SEGMENT), "left_anti").select(*added.columns)
    columns = index.columns
    catalog.replace_table(
        with_keys(kept.unionByName(added)).select(*columns).unionByName(index.where(F.col("dataset") != dataset)), LAYER, INDEX
    )
    catalog.append_batch(spark.createDataFrame([(load,)], "name string"), LAYER, APPLIED, load)
    return True


def keyed_rows_sql(dataset: str, key: str) -> str:
    """Query of the stored rows that count, each with its ``key``."""
    return (
        f"SELECT k.first_key + r.position - k.first_position AS {key}, r.* FROM {LAYER}.{ROWS[dataset]} r JOIN {LAYER}.{INDEX} k "
        f"ON r.source_file = k.source_file AND r.delivery_id = k.delivery_id AND r.load = k.load AND k.dataset = '{dataset}'"
    )


def delivery_keys(spark: SparkSession) -> DataFrame:
    """The index: per delivery its rows and the first and last key among them."""
    return catalog.scan_table(spark, LAYER, INDEX).select("dataset", *SEGMENT, "row_count", "first_key", "last_key")
