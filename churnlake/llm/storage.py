"""Working tables in the folder that the whole cluster shares."""

from __future__ import annotations

from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the filter that `narrowed` broadcasts: at most a million whole numbers, whatever the data.
SLOTS = 1 << 20


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, below `spark.checkpoint.dir`.

    Where that setting is missing (a plain local session), the warehouse folder is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid4().hex}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a table in the shared folder.

    Cuts the lineage: executors lost later cost a read, not a recomputation.
    """
    spark = frame.sparkSession
    path = work_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a folder lies in, and its path there."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def narrowed(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """`rows` without most of those whose `key` is not in `wanted`.

    Spares a following join from shuffling wide rows that it would drop. Keys are compared by a hash
    slot, so the exact join is still needed; where `wanted` fills all slots, every row passes.
    """
    return parted(rows, wanted, key)[0]


def parted(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """`rows` that `narrowed` keeps, and the others, none of whose keys are in `wanted`."""
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    taken = F.broadcast(wanted.select(slot.alias("_slot")).distinct())
    marked = rows.withColumn("_slot", slot)
    return tuple(marked.join(taken, "_slot", how).drop("_slot") for how in ("left_semi", "left_anti"))
