"""Labelled rows for fitting, and figures that say how well scores follow labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents whose crc32(id as text) leaves no remainder are held out: never fitted on.
FOLDS = 5


def held_out(id_column: str | Column) -> Column:
    """Whether a document is held out; a null id is not."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fitting_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int, id_column: str = "doc_id") -> DataFrame:
    """At most `limit` labelled documents that are not held out, as `id`, `text`, `label`.

    The rows with the smallest hashes of their ids are taken, so a larger table gives an equally
    even sample and the same table the same one.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(id_column)).select(
        F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")
    )
    chosen = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(limit)
    return docs.select(F.col(id_column).alias("id"), "text").join(F.broadcast(chosen), "id")
