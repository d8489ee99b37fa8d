"""Hard negatives: rows of other labels that an anchor resembles nearly as much as its own kind.

Similarity is the inner product of whole-number vectors. To compute it for many rows at once, the
components of several candidates are biased to be positive and packed side by side into one wide integer.
Multiplying that by an anchor's component multiplies each of them, and as every field is wide enough for
the finished sum, nothing carries over into the next. The sums are then cut apart and the bias is taken
off, which leaves exact scores. Wide integers up to 2 ** 53 are exact as doubles, so the fast matrix
product does the work.

Candidates stay where they are, in blocks; each task reads the anchors from the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.storage import file_system, work_folder, written

POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
FROM_PERCENT, TO_PERCENT = 30, 90
#: Candidates that a task holds at once, and anchors that it compares with them in one step.
BLOCK, STEP = 1 << 16, 64
#: Whole numbers below 2 ** EXACT_BITS are exact as doubles.
EXACT_BITS = 53


@dataclass(frozen=True)
class Packing:
    """How components from `low` on are packed: so many `fields` of so many `bits`."""

    low: int
    bits: int
    fields: int

    @staticmethod
    def of(low: int, high: int, width: int) -> Packing:
        bits = max(int((high - low) ** 2 * width).bit_length(), 1)
        return Packing(low, bits, max(EXACT_BITS // bits, 1))

    @property
    def kind(self) -> type:
        return np.float64 if self.bits <= EXACT_BITS else object


class Candidates:
    """A block of rows, sorted by label and id, with their components packed."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, packing: Packing):
        order = np.lexsort((ids, labels))
        self.ids, self.labels, self.packing = ids[order], labels[order], packing
        biased = vectors[order] - packing.low
        self.sums, self.width = biased.sum(axis=1), vectors.shape[1]
        length = -(-len(ids) // packing.fields)
        self.wide = np.zeros((length, self.width), packing.kind)
        for field in range(packing.fields):
            part = biased[field * length : (field + 1) * length]
            self.wide[: len(part)] += part.astype(packing.kind) * (1 << field * packing.bits)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner product of each anchor with each row of the block."""
        low, bits = self.packing.low, self.packing.bits
        biased = anchors - low
        packed = biased.astype(self.packing.kind) @ self.wide.T
        if self.packing.kind is not object:
            packed = packed.astype(np.int64)
        fields = [(packed >> field * bits) & ((1 << bits) - 1) for field in range(self.packing.fields)]
        products = np.concatenate(fields, axis=1)[:, : len(self.ids)]
        return (products + low * (biased.sum(axis=1)[:, None] + self.sums) + self.width * low * low).astype(np.int64)


def first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores, the earlier place first among equal ones."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    return places[np.argsort(-scores[places], kind="stable")][:count]


def same_label(anchors: pa.RecordBatch, block: Candidates, scores: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per anchor, the places of its first rows of the same label."""
    for row, (anchor, label) in enumerate(zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist())):
        start, end = np.searchsorted(block.labels, label), np.searchsorted(block.labels, label, "right")
        places = np.arange(start, end)
        places = places[block.ids[start:end] != anchor]
        yield row, places[first(scores[row, places], count)]


def other_label(anchors: pa.RecordBatch, block: Candidates, scores: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per anchor, the places of the first rows of other labels in the band of any of its positives."""
    by_id = np.argsort(block.ids, kind="stable")
    for row, (label, positives) in enumerate(zip(anchors.column("label").to_pylist(), anchors.column("positives").to_pylist())):
        bands = {(-(-FROM_PERCENT * x // 100), TO_PERCENT * x // 100) for x in positives}
        if not bands:
            continue
        near = scores[row] >= min(x for x, _ in bands)
        near &= (scores[row] <= max(x for _, x in bands)) & (block.labels != label)
        places = by_id[near[by_id]]
        own = scores[row, places]
        chosen = [np.flatnonzero((own >= low) & (own <= high)) for low, high in bands]
        yield row, places[np.unique(np.concatenate([x[first(own[x], count)] for x in chosen]))]


def compared(rows: DataFrame, folder: str, packing: Packing, pick: Callable, count: int) -> DataFrame:
    """`anchor_id`, `id` and `score` of the rows that `pick` takes from each block for the anchors in `folder`."""

    def matrix(part: pa.Table | pa.RecordBatch) -> np.ndarray:
        vectors = part.column("vector")
        vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
        return vectors.flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)

    def found(part: pa.Table) -> Iterator[pa.RecordBatch]:
        block = Candidates(part.column("id").to_numpy(), part.column("label").to_numpy(), matrix(part), packing)
        store, root = file_system(folder)
        for anchors in ds.dataset(root, format="parquet", filesystem=store).to_batches(batch_size=STEP):
            if anchors.num_rows:
                scores = block.scores(matrix(anchors))
                for row, places in pick(anchors, block, scores, count):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(places), anchors.column("id")[row].as_py(), np.int64)),
                         pa.array(block.ids[places]), pa.array(scores[row, places])], names=["anchor_id", "id", "score"],
                    )

    def joined(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(x, pa.int64()) for x in ("anchor_id", "id", "score")])
        yield from pa.Table.from_batches(parts, schema).combine_chunks().to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held, size = [*held, batch], size + batch.num_rows
            if size >= BLOCK:
                yield from joined(found(pa.Table.from_batches(held)))
                held, size = [], 0
        if size:
            yield from joined(found(pa.Table.from_batches(held)))

    return rows.mapInArrow(compare, "anchor_id long, id long, score long")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    `vectors` has `id`, `label` and `vector`, an array of whole numbers; rows with a null in these, or with
    a vector shorter than the longest, take no part. `is_anchor` tells by these columns which rows are
    anchors. An anchor's positives are the rows of its label with the highest scores; for each of them, the
    highest rows of other labels whose scores lie in the band are returned. Equal scores go by the smaller
    id. Of rows that repeat an id, the one with the smallest label and vector counts. An empty table, or
    one without anchors, gives an empty result.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<bigint>")).dropna()
    tasks = spark.sparkContext.defaultParallelism
    once = given.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows = written(once, "labelled-vectors")
    width, low, high = rows.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    rows = rows.where(F.size("vector") == (width or 0))
    packing = Packing.of(low or 0, high or 0, width or 0)
    anchors, scored = rows.where(is_anchor), [work_folder(spark, x) for x in ("anchors", "anchors-with-positives")]
    anchors.write.parquet(scored[0])
    spread = rows.repartition(max(tasks, rows.count() // BLOCK), "id")

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    nearest = written(
        compared(spread, scored[0], packing, same_label, positives)
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives",
    )
    known = nearest.groupBy("anchor_id").agg(F.collect_list("score").alias("positives"))
    anchors.join(known, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", "positives").write.parquet(scored[1])
    others = compared(spread, scored[1], packing, other_label, negatives).toDF("anchor_id", "negative_id", "negative_score")

    pairs = nearest.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(others, "anchor_id")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    share = 100 * F.col("negative_score")
    return (
        pairs.where((share >= FROM_PERCENT * F.col("positive_score")) & (share <= TO_PERCENT * F.col("positive_score")))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
