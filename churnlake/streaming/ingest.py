"""Continuous bronze loads: CSV deliveries appended to a bronze table as they land.

A file stream over ``ROOT`` picks up each new ``<delivery_id>/<source_file>``
once; its progress is kept in the checkpoint, so a stopped load resumes with
the next unprocessed file. Each micro-batch numbers its records like the batch
load and is stored under the stream's name and the batch's number. A micro-batch
that is repeated after a restart is known by these and stored once; what its
records hold plays no part, so copies and parts of a delivery all arrive.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from churnlake.sources import catalog
from churnlake.sources.csv_landing import _BLOCK, _FILE, NULL_MARKER, number_records, number_whole_files


def delivery_stream(
    spark: SparkSession, root: str, schema: StructType, multi_line: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of the CSV records landing under ``root``, with their file and split."""
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("recursiveFileLookup", True)
        .option("nullValue", NULL_MARKER)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(root).select(
        "*", F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.file_block_start").alias(_BLOCK)
    )


def batch_name(checkpoint: str, batch_id: int) -> str:
    """Name of a stream's micro-batch, the same when it is repeated after a restart."""
    return f"{hashlib.sha1(checkpoint.encode('utf-8')).hexdigest()[:12]}-{batch_id}"


_STARTING = threading.Lock()


def start_with_state(spark: SparkSession, writer: DataStreamWriter, partitions: int) -> StreamingQuery:
    """Start a query that keeps its keyed state in at most ``partitions`` partitions.

    Each partition's state is loaded and saved in every micro-batch, however few keys it holds. A stream
    keeps the number that it was first started with.
    """
    setting = "spark.sql.shuffle.partitions"
    with _STARTING:
        before = spark.conf.get(setting)
        spark.conf.set(setting, min(int(before), partitions))
        try:
            return writer.start()
        finally:
            spark.conf.set(setting, before)


def start_ingest(
    spark: SparkSession,
    root: str,
    schema: StructType,
    layer: str,
    name: str,
    checkpoint: str,
    multi_line: bool = True,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start loading the deliveries under ``root`` into ``layer.name``; returns the running query."""
    catalog.ensure_schemas(spark)
    columns = schema.fieldNames()
    number = number_whole_files if multi_line else number_records

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        catalog.append_batch(number(batch, root, columns), layer, name, batch_name(checkpoint, batch_id))

    writer = (
        delivery_stream(spark, root, schema, multi_line, max_files_per_trigger)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(f"ingest_{layer}_{name}")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
