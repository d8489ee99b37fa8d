"""Surrogate keys: gap-free row numbers in a stated order, and round-robin keys.

Neither raw table has a key column, so a record's place in the delivered files
is its identity. ``number_rows`` gives every row its position 1..N in that
order without moving the table through one partition, which is what a plain
``row_number()`` over an unpartitioned window would do:

1. range-partition the rows on the ordering columns into a fixed number of
   partitions and sort each partition;
2. tag each row with ``monotonically_increasing_id()``, which counts rows
   consecutively inside a partition;
3. count the rows of each partition and turn the counts into offsets with a
   running sum over one row per partition;
4. broadcast the offsets (one row per partition, a bound fixed before the
   shuffle) and add them to each row's place in its partition.

The partition count is fixed up front (adaptive execution must not merge or
split these partitions, or the counts would no longer match) and is sized from
the row count, so partitions stay a few million rows whatever the volume.

Steps 2 and 3 must read the same range exchange, so that the counts describe
the partitions that are numbered. The exchange partitions and sorts on the
ordering columns followed by every other column of the input: its input then
cannot be narrowed by column pruning in either branch, Spark plans it once and
reuses it, and rows that tie on the ordering columns are still placed in a
fixed order. A hot value of a leading ordering column does not concentrate
rows, because the range bounds split on the later columns too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lineage columns that give a raw record's place in the delivered files.
FILE_ORDER = ("source_file", "delivery_id", "source_line")


def file_order(df: DataFrame) -> tuple[str, str, str]:
    """The lineage columns of ``df`` in file order.

    Landed tables give a record's place by ``source_line``; tables loaded from
    CSV by ``record_no``. Both sort the records of a file the same way.
    """
    place = "source_line" if "source_line" in df.columns else "record_no"
    return ("source_file", "delivery_id", place)


_POS = "_seq_pos"
_PART = "_seq_part"
_COUNT = "_seq_count"
_FIRST = "_seq_first"
_BASE = "_seq_base"
_TIE = "_seq_tie"


def _sort_exprs(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.asc_nulls_last(c) if isinstance(c, str) else c for c in order_by]


# Rows per range partition when the partition count is derived from the data:
# a few million narrow rows keep each sorted partition to a few hundred MB.
ROWS_PER_PARTITION = 2_000_000

# Below this many rows per task, spreading the numbering over more tasks costs
# more in task start-up than it saves.
MIN_ROWS_PER_TASK = 50_000


def default_partitions(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Range partitions for numbering ``df``, sized from its row count.

    About ``rows_per_partition`` rows each, and spread over up to the
    cluster's default parallelism while every task still gets at least
    ``MIN_ROWS_PER_TASK`` rows, and never fewer than two. The row count is
    one extra, cheap job (Parquet answers it from file footers).
    """
    rows = df.count()
    parallel = df.sparkSession.sparkContext.defaultParallelism
    by_size = -(-rows // rows_per_partition)
    by_cores = min(parallel, -(-rows // MIN_ROWS_PER_TASK))
    # Never fewer than two: the numbering stays a range exchange, never a gather.
    return max(2, by_size, by_cores)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = the row's position 1..N in ``order_by`` order (a bigint).

    Ties on ``order_by`` are broken by the remaining columns, so only rows
    equal in every column share a place, and they are interchangeable. The
    keys are exactly 1..N however the input is split.
    """
    if df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        raise ValueError("number_rows needs spark.sql.exchange.reuse=true")
    n = partitions or default_partitions(df)
    named = {c for c in order_by if isinstance(c, str)}
    rest = [c for c in df.columns if c not in named]
    # Rows equal in every column would all fall into one range partition; the
    # input-order id breaks those ties so that even a huge group of copies is
    # spread over several partitions.
    with_tie = df.withColumn(_TIE, F.monotonically_increasing_id())
    sort = _sort_exprs([*order_by, *rest, _TIE])
    tagged = (
        with_tie.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn(_POS, F.monotonically_increasing_id())
        .withColumn(_PART, F.spark_partition_id())
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT), F.min(_POS).alias(_FIRST))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART,
        _FIRST,
        F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_BASE),
    )
    keyed = tagged.join(F.broadcast(offsets), _PART)
    position = F.col(_BASE) + (F.col(_POS) - F.col(_FIRST)) + F.lit(1)
    return keyed.withColumn(name, position.cast("bigint")).drop(_POS, _PART, _FIRST, _BASE, _TIE)


def running_total(df: DataFrame, order_by: Sequence[str], amount: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the sum of ``amount`` over the rows up to and including each one in ``order_by`` order.

    Like ``number_rows``, it adds up within range partitions and takes one total per partition from there.
    """
    n = partitions or default_partitions(df)
    sort = _sort_exprs([*order_by, *[c for c in df.columns if c not in order_by]])
    placed = df.repartitionByRange(n, *sort).withColumn(_PART, F.spark_partition_id())
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(_PART).agg(F.sum(amount).alias(_COUNT))
    offsets = totals.select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_BASE))
    within = Window.partitionBy(_PART).orderBy(*sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.join(F.broadcast(offsets), _PART).withColumn(name, F.col(_BASE) + F.sum(amount).over(within)).drop(_PART, _BASE)


def first_rows(
    df: DataFrame, order_by: Sequence[str | Column], name: str, k: int
) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered 1..k as ``name``.

    Equal to ``number_rows(...).where(name <= k)`` but planned as a top-k:
    each task keeps at most ``k`` rows, so only ``k`` rows per partition ever
    leave their task.
    """
    named = {c for c in order_by if isinstance(c, str)}
    sort = _sort_exprs([*order_by, *[c for c in df.columns if c not in named]])
    leading = df.orderBy(*sort).limit(k)
    return leading.withColumn(name, F.row_number().over(Window.orderBy(*sort)).cast("bigint"))


# A delivery's records form one contiguous run ("segment") in file order.
SEGMENT = ("source_file", "delivery_id")


def leading_deliveries(df: DataFrame, k: int) -> DataFrame:
    """All rows of the deliveries that hold the first ``k`` rows in file order.

    No delivery is empty, so the first ``k`` deliveries are enough to count
    through, however many there are.
    """
    order = _sort_exprs(["_file", "_delivery"])
    sizes = df.groupBy(*(F.col(c).alias(a) for c, a in zip(SEGMENT, ("_file", "_delivery")))).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    needed = sizes.orderBy(*order).limit(k).withColumn("_before", before).where(F.coalesce("_before", F.lit(0)) < k)
    same = F.col("source_file").eqNullSafe(F.col("_file")) & F.col("delivery_id").eqNullSafe(F.col("_delivery"))
    return df.join(needed, same, "left_semi")


def at_or_after_segment(df: DataFrame, key) -> DataFrame:
    """Rows whose segment sorts at or after ``key`` = (source_file, delivery_id); all rows for None."""
    if key is None:
        return df
    file, delivery = key
    later = (F.col("source_file") > F.lit(file)) | (
        (F.col("source_file") == F.lit(file)) & (F.col("delivery_id") >= F.lit(delivery))
    )
    return df.where(later)


def before_segment(df: DataFrame, key) -> DataFrame:
    """Rows whose segment sorts before ``key``; no rows for None."""
    if key is None:
        return df.where(F.lit(False))
    file, delivery = key
    earlier = (F.col("source_file") < F.lit(file)) | (
        (F.col("source_file") == F.lit(file)) & (F.col("delivery_id") < F.lit(delivery))
    )
    return df.where(earlier)


def first_segment(df: DataFrame):
    """The least (source_file, delivery_id) of ``df``, or None when it is empty (one row to the driver)."""
    row = df.agg(F.min(F.struct(*SEGMENT)).alias("k")).first()
    return None if row is None or row.k is None else (row.k.source_file, row.k.delivery_id)


def round_robin_key(ordinal: Column | str, modulus: int) -> Column:
    """``(ordinal - 1) mod modulus + 1``: row ``modulus`` gets ``modulus``, the next gets 1."""
    o = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    return (F.pmod(o - F.lit(1), F.lit(modulus)) + F.lit(1)).cast("bigint")
