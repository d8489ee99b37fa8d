"""Documents of flat token files, found by scanning for the end-of-document id.

The files are plain arrays of 2- or 4-byte ids without any index. They are read in blocks by
different tasks; each block is searched at once. A document may run over any number of blocks: a
running sum over the blocks' summaries tells how many documents ended before a block and where the
one that is open at its start began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.storage import file_system

BLOCK_BYTES = 8 << 20


def block_ends(files: DataFrame, separator: int, width: int, block_bytes: int) -> DataFrame:
    """`path`, `block` and `ends`: where in the file, in ids, each separator of a block stands.

    `files` has `path` and `bytes`.
    """
    step = block_bytes // width * width

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                store, place = file_system(path)
                with store.open_input_file(place) as file:
                    data = file.read_at(step, block * step)
                ids = np.frombuffer(data, f"<u{width}", len(data) // width)
                ends = np.flatnonzero(ids == separator) + block * (step // width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block]), pa.array([ends], pa.list_(pa.int64()))], names=["path", "block", "ends"]
                )

    blocks = files.where("bytes > 0").select("path", F.explode(F.expr(f"sequence(0L, (bytes - 1) div {step})")).alias("block"))
    # A stated number of tasks: otherwise Spark merges so short a list into one task, which would read everything.
    return blocks.repartition(max(blocks.count(), 1)).mapInArrow(scan, "path string, block long, ends array<long>")


def document_lengths(files: DataFrame, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`path`, `position` (0, 1, ... in the file), `start` and `n_tokens` of each document.

    `start` counts ids from the file's beginning; the separator belongs to no document. Two separators
    in a row enclose an empty document. Ids after a file's last separator are a document that was cut
    off; they are left out. Empty files have no documents.
    """
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (
        block_ends(files, separator, width, block_bytes)
        .withColumn("position", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
        .withColumn("open", F.coalesce(F.max(F.element_at("ends", F.when(F.size("ends") > 0, -1))).over(before) + 1, F.lit(0)))
        .select("path", "position", F.explode(F.expr(
            "transform(ends, (e, i) -> struct(i as i, if(i = 0, open, get(ends, i - 1) + 1) as start, e as end))"
        )).alias("doc"))
        .select("path", (F.col("position") + F.col("doc.i")).alias("position"), "doc.start", (F.col("doc.end") - F.col("doc.start")).alias("n_tokens"))
    )
