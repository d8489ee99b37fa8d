"""Operational views of file loading: reconciliation, repeats, lateness, volume.

``landing_files`` has one row per file delivery; the raw tables carry the
``delivery_id`` that loaded each record. The raw tables are reduced to one row
per delivery before they meet ``landing_files``, so these jobs shuffle a few
numbers per delivery rather than the records themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.operators.metrics import row_count
from churnlake.operators.profile import column_profile
from churnlake.sources.raw_tables import CUSTOMER_COLUMNS, SUBSCRIPTION_COLUMNS

DATASETS = ("subscriptions", "customers")
MICROS_PER_HOUR = 3_600_000_000


def rows_per_delivery(raw_subscriptions: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """(dataset, delivery_id, loaded_rows, distinct_lines) for every delivery with rows."""

    def per(raw: DataFrame, dataset: str) -> DataFrame:
        return raw.groupBy("delivery_id").agg(
            row_count().alias("loaded_rows"),
            F.count_distinct("source_line").alias("distinct_lines"),
        ).withColumn("dataset", F.lit(dataset))

    return per(raw_subscriptions, "subscriptions").unionByName(per(raw_customers, "customers"))


def load_reconciliation(landing: DataFrame, raw_subscriptions: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per delivery: rows loaded against rows declared, with a status.

    Status is ``missing`` (nothing loaded), ``unverified`` (no declared
    count), ``match`` or ``mismatch``, the first that applies.
    """
    loaded = rows_per_delivery(raw_subscriptions, raw_customers)
    joined = landing.join(loaded, ["delivery_id", "dataset"], "left")
    rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(rows == 0, "missing")
        .when(F.col("declared_rows").isNull(), "unverified")
        .when(rows == F.col("declared_rows"), "match")
        .otherwise("mismatch")
    )
    return joined.select(
        "delivery_id",
        "file_path",
        "dataset",
        "delivered_at",
        "declared_rows",
        rows.alias("loaded_rows"),
        F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint").alias("distinct_lines"),
        status.alias("status"),
    )


def _changed_lines(raw: DataFrame, columns, dataset: str, files: DataFrame) -> DataFrame:
    """Per redelivered file: source lines whose raw values differ between deliveries."""
    candidates = raw.join(files.where(F.col("dataset") == dataset).select(F.col("file_path").alias("source_file")),
                          "source_file", "left_semi")
    versions = candidates.select("source_file", "source_line", *columns).distinct()
    per_line = versions.groupBy("source_file", "source_line").agg(row_count().alias("versions"))
    changed = per_line.where(F.col("versions") >= 2).groupBy("source_file").agg(row_count().alias("changed_lines"))
    return changed.select(F.lit(dataset).alias("dataset"), F.col("source_file").alias("file_path"), "changed_lines")


def redelivered_files(landing: DataFrame, raw_subscriptions: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Files delivered more than once: deliveries, loaded deliveries, span and changed lines."""
    loaded = rows_per_delivery(raw_subscriptions, raw_customers).select("dataset", "delivery_id")
    flagged = landing.join(loaded.withColumn("loaded", F.lit(True)), ["dataset", "delivery_id"], "left")
    files = flagged.groupBy("dataset", "file_path").agg(
        row_count().alias("deliveries"),
        F.count_if(F.col("loaded").isNotNull()).alias("loaded_deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    ).where(F.col("deliveries") >= 2)
    changed = _changed_lines(raw_subscriptions, SUBSCRIPTION_COLUMNS, "subscriptions", files).unionByName(
        _changed_lines(raw_customers, CUSTOMER_COLUMNS, "customers", files)
    )
    return files.join(changed, ["dataset", "file_path"], "left").select(
        "dataset",
        "file_path",
        "deliveries",
        "loaded_deliveries",
        "first_delivered_at",
        "last_delivered_at",
        F.coalesce(F.col("changed_lines"), F.lit(0)).cast("bigint").alias("changed_lines"),
    )


def with_hours_late(landing: DataFrame) -> DataFrame:
    """``landing`` with ``path_date`` and the whole hours from its 00:00 UTC to the delivery."""
    path_date = F.to_date(F.regexp_extract("file_path", r"dt=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    dated = landing.withColumn("path_date", path_date)
    elapsed = F.unix_micros("delivered_at") - F.unix_date("path_date").cast("bigint") * F.lit(86_400_000_000)
    hours = ((elapsed - F.pmod(elapsed, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("bigint")
    return dated.withColumn("hours_late", hours)


def late_deliveries(landing: DataFrame, max_hours: int = 48) -> DataFrame:
    """Deliveries that arrived more than ``max_hours`` after 00:00 UTC of their path date."""
    return with_hours_late(landing).where(F.col("hours_late") > max_hours).select(
        "delivery_id", "dataset", "file_path", "path_date", "delivered_at", "hours_late"
    )


def delivery_latency_by_dataset(landing: DataFrame, late_after: int = 48) -> DataFrame:
    """Spread of the hours from path date to delivery, per dataset and week (from Monday) of the path date.

    The median and 90th percentile are values that occur: the least that so many deliveries do not exceed.
    """
    week = F.to_date(F.date_trunc("week", "path_date")).alias("week_start")
    counted = with_hours_late(landing).groupBy("dataset", week, "hours_late").agg(row_count().alias("n"))
    group = Window.partitionBy("dataset", "week_start")
    up_to = group.orderBy("hours_late").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counted.withColumn("upto", F.sum("n").over(up_to)).withColumn("total", F.sum("n").over(group))
    hours = F.col("hours_late")
    return placed.groupBy("dataset", "week_start").agg(
        F.sum("n").alias("deliveries"),
        F.min(hours).alias("min_hours"),
        F.min(F.when(F.col("upto") * 10 >= F.col("total") * 5, hours)).alias("median_hours"),
        F.min(F.when(F.col("upto") * 10 >= F.col("total") * 9, hours)).alias("p90_hours"),
        F.max(hours).alias("max_hours"),
        F.coalesce(F.sum(F.when(hours > late_after, F.col("n"))), F.lit(0)).alias("late_deliveries"),
    )


def subscription_history(landing: DataFrame, raw_subscriptions: DataFrame) -> DataFrame:
    """Versions of each subscription record over the deliveries of its file, and which one is current.

    A delivery starts a version when any raw column differs from the record's delivery before. Copies
    within a delivery are equal, so they never start one. All steps share one shuffle by record.
    """
    arrived = landing.select("delivery_id", F.col("delivered_at").alias("valid_from"))
    values = F.struct(*SUBSCRIPTION_COLUMNS)
    record = Window.partitionBy("source_file", "source_line")
    order = record.orderBy(F.asc_nulls_first("valid_from"), "delivery_id")
    started = (
        raw_subscriptions.join(arrived, "delivery_id", "left")
        .withColumn("starts", (F.row_number().over(order) == 1) | ~values.eqNullSafe(F.lag(values).over(order)))
        .where("starts")
    )
    return started.select(
        "source_file",
        "source_line",
        F.row_number().over(order).alias("version"),
        "delivery_id",
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        F.lead(F.lit(True)).over(order).isNull().alias("is_current"),
        *SUBSCRIPTION_COLUMNS,
    )


def daily_load_volume(landing: DataFrame, raw_subscriptions: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Deliveries, empty deliveries and loaded rows per dataset and UTC delivery day."""
    loaded = rows_per_delivery(raw_subscriptions, raw_customers).select("dataset", "delivery_id", "loaded_rows")
    joined = landing.join(loaded, ["dataset", "delivery_id"], "left")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("delivered_at") / F.lit(86_400)).cast("int"))
    return joined.groupBy("dataset", day.alias("delivery_date")).agg(
        row_count().alias("deliveries"),
        F.count_if(F.col("loaded_rows").isNull()).alias("empty_deliveries"),
        F.coalesce(F.sum("loaded_rows"), F.lit(0)).cast("bigint").alias("loaded_rows"),
    )


def duplicate_raw_rows(raw_subscriptions: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Raw rows that occur two or more times with every column equal.

    Hashes of whole rows are counted first, which takes a few bytes a row; only
    rows whose hash occurs again are then counted over all columns. Copies are
    added up before they are shuffled, so a record with very many copies loads
    no single task.
    """

    def per(raw: DataFrame, dataset: str) -> DataFrame:
        hashed = raw.withColumn("_hash", F.xxhash64(*raw.columns))
        repeated = hashed.groupBy("_hash").agg(row_count().alias("_rows")).where("_rows >= 2").select("_hash")
        copies = hashed.join(repeated, "_hash", "left_semi").groupBy(*raw.columns).agg(row_count().alias("copies")).where(F.col("copies") >= 2)
        return copies.select(
            F.lit(dataset).alias("dataset"), "delivery_id", "source_line", "source_file", "copies"
        )

    return per(raw_subscriptions, "subscriptions").unionByName(per(raw_customers, "customers"))


def raw_subscription_profile(raw: DataFrame) -> DataFrame:
    """Column profile of the 15 raw subscription columns."""
    return column_profile(raw, SUBSCRIPTION_COLUMNS)


def raw_customer_profile(raw: DataFrame) -> DataFrame:
    """Column profile of the 8 raw customer columns."""
    return column_profile(raw, CUSTOMER_COLUMNS)
