"""Marts kept current while raw records arrive as a stream of file deliveries.

The support-call mart needs no keys: every delivery only adds to its groups,
so it is a streaming aggregation whose per-group counts live in the state
store of the checkpoint. Each trigger republishes the whole (small) mart.

The state mart depends on every record's position in file order, and a late
delivery that sorts before records already seen moves their keys and so the
customer they are assigned. It cannot be updated group by group; instead each
stream appends its micro-batches to a bronze table (once each, as in the
continuous bronze load) and the mart is recomputed from the bronze tables
after every micro-batch, one refresh at a time.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlake.functions import MONEY_SUM, parse_flag, rate_pct, round2, to_int
from churnlake.operators.joins import star_join
from churnlake.operators.keys import (
    SEGMENT,
    at_or_after_segment,
    before_segment,
    file_order,
    first_segment,
    number_rows,
    round_robin_key,
)
from churnlake.plans import marts, models
from churnlake.plans.models import DEFAULT_MODULUS
from churnlake.sources import catalog
from churnlake.streaming.ingest import batch_name, start_with_state


def support_calls_counts(raw_stream: DataFrame) -> DataFrame:
    """Streaming support-call mart over raw subscription records."""
    counted = raw_stream.groupBy(to_int("custserv_calls").alias("number_of_support_calls")).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(parse_flag("churn")).alias("churned_customers"),
    )
    return counted.select(
        "number_of_support_calls",
        "total_customers",
        "churned_customers",
        rate_pct(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_pct"),
    )


def start_support_calls_mart(
    raw_stream: DataFrame, layer: str, name: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``layer.name`` equal to the support-call mart over every record seen so far."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Not coalesce: one task would then load and save the state of every partition.
        catalog.replace_table(batch.repartition(1), layer, name)

    writer = (
        support_calls_counts(raw_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    # A few dozen groups, of which each task sends only its own counts.
    return start_with_state(raw_stream.sparkSession, writer, 1)


def state_mart_from_bronze(
    spark: SparkSession, subscriptions: str, customers: str, layer: str = "bronze", modulus: int = DEFAULT_MODULUS
) -> DataFrame:
    """The state mart computed from the raw records stored so far."""
    raw_subs = catalog.scan_table(spark, layer, subscriptions)
    raw_cust = catalog.scan_table(spark, layer, customers)
    fact = models.stg_subscriptions(
        raw_subs, modulus, columns=("customer_id", "state_code", "customer_service_calls", "is_churned")
    )
    dim, bound = models.reachable_customers(raw_cust, modulus, ("customer_id", "yearly_amount_spent_usd"))
    return marts.churn_by_state_unordered(star_join(fact, dim, "customer_id", bound))


_MART_INPUTS = ("customer_id", "state_code", "customer_service_calls", "is_churned", "delivery_id", "source_file")


def _rows_before(segments: DataFrame, key) -> int:
    """Records in the segments that sort before ``key`` (one number to the driver)."""
    return int(before_segment(segments, key).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])


def _segments(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("rows"))


def state_parts(raw_subs: DataFrame, dim: DataFrame, bound, base: int, modulus: int) -> DataFrame:
    """Per delivery and state: sums the state mart adds up, for ``raw_subs`` keyed from ``base + 1``."""
    keep = ("delivery_id", "state", "custserv_calls", "churn")
    numbered = number_rows(raw_subs.select(*file_order(raw_subs), *keep[1:]), file_order(raw_subs), "_n")
    keyed = numbered.select(
        "source_file",
        "delivery_id",
        (F.col("_n") + F.lit(base)).alias("subscription_id"),
        round_robin_key(F.col("_n") + F.lit(base), modulus).alias("customer_id"),
        *keep[1:],
    )
    fact = models.clean_subscriptions(keyed, _MART_INPUTS)
    joined = star_join(fact, dim, "customer_id", bound)
    return joined.groupBy("source_file", "delivery_id", "state_code").agg(
        F.count(F.lit(1)).alias("total_subscriptions"),
        F.count_if(F.col("is_churned")).alias("churned_subscriptions"),
        F.sum(F.col("customer_service_calls").cast("bigint")).alias("calls_sum"),
        F.count("customer_service_calls").alias("calls_n"),
        F.sum("yearly_amount_spent_usd").cast(MONEY_SUM).alias("revenue"),
    )


def mart_from_parts(parts: DataFrame) -> DataFrame:
    """The state mart from per-delivery parts."""
    totals = parts.groupBy("state_code").agg(
        F.sum("total_subscriptions").alias("total_subscriptions"),
        F.sum("churned_subscriptions").alias("churned_subscriptions"),
        F.sum("calls_sum").alias("calls_sum"),
        F.sum("calls_n").alias("calls_n"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue_usd"),
    )
    mean = F.col("calls_sum").cast("double") / F.when(F.col("calls_n") > 0, F.col("calls_n").cast("double"))
    return totals.select(
        "state_code",
        F.col("total_subscriptions").cast("bigint").alias("total_subscriptions"),
        F.col("churned_subscriptions").cast("bigint").alias("churned_subscriptions"),
        rate_pct(F.col("churned_subscriptions"), F.col("total_subscriptions")).alias("churn_rate_pct"),
        round2(mean).alias("avg_support_calls"),
        "total_revenue_usd",
    )


class IncrementalStateMart:
    """The state mart kept as per-delivery parts, recomputed only from the first changed delivery on.

    Deliveries are contiguous runs in file order. When new subscription
    deliveries arrive, every record before the first of them keeps its key,
    so only the records from that delivery on are renumbered (from the count
    of records before it) and re-aggregated; deliveries that arrive in file
    order cost only their own records. New customer deliveries change the
    mart only when they alter the first ``modulus`` customers; then all parts
    are recomputed. A delivery may arrive in parts: its rows are counted anew
    in the bronze table each time, so every step can be repeated. The state tables are named
    for the stream's checkpoint; if they are missing the parts are rebuilt
    from the bronze tables.
    """

    def __init__(
        self, spark: SparkSession, layer: str, name: str, bronze: tuple[str, str], modulus: int, scope: str
    ):
        self.spark = spark
        self.layer = layer
        self.name = name
        self.subs, self.cust = bronze
        self.modulus = modulus
        # The state belongs to one stream's progress: a new checkpoint starts afresh.
        self.scope = hashlib.sha1(scope.encode("utf-8")).hexdigest()[:12]

    def _table(self, suffix: str) -> str:
        return f"_{self.name}_{self.scope}_{suffix}"

    def _read(self, suffix: str) -> DataFrame | None:
        if not catalog.table_exists(self.spark, self.layer, self._table(suffix)):
            return None
        return catalog.scan_table(self.spark, self.layer, self._table(suffix))

    def _raw(self, table: str) -> DataFrame | None:
        if not catalog.table_exists(self.spark, "bronze", table):
            return None
        return catalog.scan_table(self.spark, "bronze", table)

    def _recounted(self, batch: DataFrame, table: str, suffix: str) -> tuple[DataFrame, DataFrame]:
        """The deliveries in ``batch``, and the rows per delivery with theirs counted anew in the bronze table."""
        touched = batch.select(*SEGMENT).distinct()
        counts = _segments(self._raw(table).join(touched, list(SEGMENT), "left_semi"))
        known = self._read(suffix)
        return touched, counts if known is None else known.join(touched, list(SEGMENT), "left_anti").unionByName(counts)

    def _recompute_from(self, key) -> None:
        raw_subs, raw_cust = self._raw(self.subs), self._raw(self.cust)
        if raw_subs is None or raw_cust is None:
            return
        segments = self._read("subscription_segments")
        base = 0 if key is None or segments is None else _rows_before(segments, key)
        dim, bound = models.reachable_customers(raw_cust, self.modulus, ("customer_id", "yearly_amount_spent_usd"))
        fresh = state_parts(at_or_after_segment(raw_subs, key), dim, bound, base, self.modulus)
        old = self._read("parts")
        if key is not None and old is not None:
            kept = before_segment(old, key)
            fresh = kept.unionByName(fresh)
        catalog.replace_table(fresh, self.layer, self._table("parts"))

    def subscriptions_arrived(self, batch: DataFrame) -> None:
        touched, segments = self._recounted(batch, self.subs, "subscription_segments")
        key = first_segment(batch)
        if key is not None:
            self._recompute_from(None if self._read("parts") is None else key)
            catalog.replace_table(segments, self.layer, self._table("subscription_segments"))
        self.publish()

    def customers_arrived(self, batch: DataFrame) -> None:
        touched, segments = self._recounted(batch, self.cust, "customer_segments")
        key = first_segment(batch)
        if key is not None:
            known = self._read("customer_segments")
            if (0 if known is None else _rows_before(known, key)) < self.modulus:
                self._recompute_from(None)
                self.publish()
            catalog.replace_table(segments, self.layer, self._table("customer_segments"))

    def publish(self) -> None:
        parts = self._read("parts")
        if parts is not None:
            catalog.replace_table(mart_from_parts(parts), self.layer, self.name)


def start_state_mart(
    subscription_stream: DataFrame,
    customer_stream: DataFrame,
    checkpoint_root: str,
    mart_layer: str = "gold",
    mart_name: str = "stream_churn_by_state",
    bronze_names: tuple[str, str] = ("stream_raw_subscriptions", "stream_raw_customers"),
    modulus: int = DEFAULT_MODULUS,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Keep ``mart_layer.mart_name`` equal to the state mart over every record seen so far.

    Both streams carry raw records with their lineage columns; each appends
    its micro-batches to a bronze table (once each) and then updates the mart
    through ``IncrementalStateMart``, one micro-batch at a time.
    """
    spark = subscription_stream.sparkSession
    catalog.ensure_schemas(spark)
    lock = threading.Lock()
    subs_name, cust_name = bronze_names
    mart = IncrementalStateMart(spark, mart_layer, mart_name, bronze_names, modulus, checkpoint_root)

    def feeder(table: str, arrived):
        def load_batch(batch: DataFrame, batch_id: int) -> None:
            with lock:
                records = batch.persist()
                try:
                    catalog.append_batch(records, "bronze", table, batch_name(f"{checkpoint_root}/{table}", batch_id))
                    arrived(records)
                finally:
                    records.unpersist()

        return load_batch

    queries = []
    for stream, table, arrived in (
        (subscription_stream, subs_name, mart.subscriptions_arrived),
        (customer_stream, cust_name, mart.customers_arrived),
    ):
        writer = (
            stream.writeStream.foreachBatch(feeder(table, arrived))
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{table}")
        )
        if trigger:
            writer = writer.trigger(**trigger)
        queries.append(writer.start())
    return queries
