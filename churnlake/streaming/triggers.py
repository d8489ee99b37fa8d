"""Retention triggers: one alert when a subscription that has not churned reaches enough support calls.

Each subscription has a place in the stream's keyed state, which holds its first qualifying record for
good. The state also notes when the subscription was first and when it was last seen; both are the start
times of micro-batches, which a restart repeats exactly. Where they agree, the alert is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlake.functions import parse_flag, to_int, trim_text
from churnlake.sources import catalog
from churnlake.streaming.ingest import batch_name, start_with_state

DEFAULT_MIN_CALLS = 3


def first_qualifying(raw_stream: DataFrame, deliveries: DataFrame, min_calls: int = DEFAULT_MIN_CALLS) -> DataFrame:
    """Per subscription its first qualifying record, with ``seen_at`` and ``touched_at``.

    ``deliveries`` gives ``delivered_at`` per ``delivery_id``; a delivery missing there comes first. Of
    records that arrive in one micro-batch, the earliest delivery's counts.
    """
    known = deliveries.select("delivery_id", F.col("delivered_at").alias("triggered_at"))
    calls = to_int("custserv_calls")
    alert = F.struct(
        F.col("arrived_at").alias("seen_at"), "triggered_at", "delivery_id",
        trim_text("state").alias("state_code"), calls.alias("customer_service_calls"),
    )
    return (
        raw_stream.where((calls >= min_calls) & ~parse_flag("churn"))
        .join(known, "delivery_id", "left")
        .withColumn("arrived_at", F.current_timestamp())
        .groupBy("source_file", "source_line")
        .agg(F.min(alert).alias("alert"), F.max("arrived_at").alias("touched_at"))
        .select("source_file", "source_line", "alert.*", "touched_at")
    )


def start_retention_triggers(
    raw_stream: DataFrame,
    deliveries: DataFrame,
    layer: str,
    name: str,
    checkpoint: str,
    min_calls: int = DEFAULT_MIN_CALLS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each new alert to ``layer.name`` once; a stop and restart loses and repeats none."""

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("seen_at = touched_at").select(
            "source_file", "source_line", "delivery_id", "triggered_at", "state_code", "customer_service_calls"
        )
        catalog.append_batch(new, layer, name, batch_name(checkpoint, batch_id))

    writer = (
        first_qualifying(raw_stream, deliveries, min_calls)
        .writeStream.outputMode("update")
        .foreachBatch(raise_alerts)
        .option("checkpointLocation", checkpoint)
    )
    spark = raw_stream.sparkSession
    return start_with_state(spark, writer.trigger(**trigger) if trigger else writer, spark.sparkContext.defaultParallelism)
