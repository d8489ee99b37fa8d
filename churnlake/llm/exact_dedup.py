"""Exact deduplication by a stateful stream.

Documents land in a content store. A stream reads their digests into keyed state that lives on
disk (RocksDB) and never expires: per digest, the document to keep, its place in the store and
the number of copies. More documents can land in the same folder later; the next run continues
from the stream's checkpoint and reads only them. Where a digest was seen before, the full bytes
of its documents are compared, so a digest collision never joins different texts.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.storage import narrowed, work_folder, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Keyed state on disk, with one memory bound for all state stores of an executor.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Else every store sets megabytes aside for its log, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text as compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def land(docs: DataFrame, folder: str, id_column: str, text_column: str, digest: Callable[[Column], Column]) -> None:
    """Append documents to the content store; `place` names a row of it for good."""
    place = F.struct(F.lit(uuid4().hex[:12]).alias("landing"), F.monotonically_increasing_id().alias("line"))
    docs.select(
        digest(normalised(docs[text_column])).alias("digest"),
        docs[id_column].alias("id"),
        place.alias("place"),
        docs[text_column].alias("text"),
    ).write.mode("append").parquet(f"{folder}/content")


def update_state(spark: SparkSession, folder: str) -> DataFrame:
    """Take what has landed since the last call into the state; return the state by digest."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        stored = spark.read.parquet(f"{folder}/content")
        query = (
            spark.readStream.schema(stored.schema)
            .parquet(f"{folder}/content")
            .groupBy("digest")
            .agg(F.max(F.struct("id", "place")).alias("keep"), F.count("*").alias("copies"))
            .writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        state = spark.read.format("statestore").load(f"{folder}/state")
        keep, copies = state.schema["value"].dataType.names
        return state.select("key.digest", F.col(f"value.{keep}").alias("keep"), F.col(f"value.{copies}").alias("copies"))
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def decide(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: id, place, digest, keep (id and place) and copies, checked on full bytes."""
    content = spark.read.parquet(f"{folder}/content")
    found = written(content.select("id", "place", "digest").join(update_state(spark, folder), "digest"), "decisions")
    copied = found.where("copies > 1").select("place", "digest", "id")
    hits = (
        narrowed(content.select("place", "text"), copied, "place")
        .select("place", normalised(F.col("text")).alias("bytes"))
        .join(copied, "place")
    )
    differing = written(
        hits.groupBy("digest").agg(F.min("bytes").alias("least"), F.max("bytes").alias("most"))
        .where("least <> most").select("digest"),
        "collisions",
    )
    if differing.isEmpty():
        return found
    apart = hits.join(differing, "digest")
    groups = apart.groupBy("digest", "bytes").agg(
        F.max(F.struct("id", "place")).alias("true_keep"), F.count("*").alias("true_copies")
    )
    corrected = apart.join(groups, ["digest", "bytes"]).select("place", "true_keep", "true_copies")
    return found.join(corrected, "place", "left").select(
        "id", "place", "digest",
        F.coalesce("true_keep", "keep").alias("keep"),
        F.coalesce("true_copies", "copies").alias("copies"),
    )


def deduplicate(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
    folder: str | None = None,
) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, digest.

    Documents are equal when their texts are identical after lower-casing A-Z only; null counts as
    empty. Of equal texts the largest id stays. Rows that repeat an id with the same text count as
    copies of each other and exactly one of them is kept; a null id ranks below all others. An empty
    table gives an empty result. `folder` keeps the state for later calls; by default each call
    starts afresh.
    """
    spark = docs.sparkSession
    folder = folder or work_folder(spark, "exact-dedup")
    land(docs, folder, id_column, text_column, digest)
    return decide(spark, folder).select(
        "id",
        F.col("keep.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("place") == F.col("keep.place")).alias("kept"),
        "digest",
    )
