"""Documents that share nearly all their three-word shingles, by prefixes of tokens and token pairs.

A set of n shingles ("tokens") that is linked with another lacks at most a tenth of its tokens there. So if
both sets are sorted alike, a little more than the first tenth of one must hold tokens of the other: these
prefixes are indexed, not whole sets. Sorting by hash needs no counts beforehand.

A token that many prefixes hold would bring together documents which share a common phrase only. Such
frequent tokens are indexed in pairs: prefixes are extended until, whatever tenth is missing, a rare token
or a pair of frequent ones is left in common. To keep the number of pairs in line with the length of a
text, frequent tokens fall into classes by hash and pair up within their class. Each class can hide one
token without a partner, so a prefix is longer by one token for each class. The number of classes follows
the size of a set in powers of two; a set whose partners may fall into the next power is indexed for both.

Documents that meet in the index are verified: each with the smallest and the largest id first, which
connects most entries at the cost of their size. Within entries that still fall apart, all pairs between
different components are compared by set size and odd sketch. What these cannot rule out is decided on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm.components import components
from churnlake.llm.near_dedup import odd_sketches, open_entries, shingle_sets
from churnlake.llm.storage import narrowed, written
from churnlake.llm.words import mix, text_slices

SHINGLE_WORDS = 3
#: Links need 100 * intersection >= 90 * union.
SIMILARITY_PERCENT = 90
#: Prefixes that hold a token before it counts as frequent.
FREQUENT = 32
#: A power of two of set sizes has this many tokens per class of frequent tokens.
TOKENS_PER_CLASS = 16
#: Sets of more tokens have a wide sketch as well, of at least a quarter as many bits.
LARGE = 2048
#: Documents of an index entry that one task compares with the entry's others.
BLOCK = 2048


def missing(size: int) -> int:
    """Tokens of a set that a linked one may lack at most."""
    return size - -(-SIMILARITY_PERCENT * size // 100)


def scales(size: int) -> range:
    """Powers of two that the sizes of a set and of its larger partners fall into."""
    return range(size.bit_length(), (100 * size // SIMILARITY_PERCENT).bit_length() + 1)


def classes(scale: int) -> int:
    """Classes of frequent tokens for sets of fewer than 2 ** scale tokens."""
    return max((1 << scale) // (2 * TOKENS_PER_CLASS), 1)


def prefix_length(size: int) -> int:
    """Tokens to index so that a common rare token, or pair of frequent ones, is left in every linked set.

    A set that lacks none of its tokens in a larger one and that no larger one can be linked to needs no
    index: its only partners are equal sets.
    """
    if 100 * size // SIMILARITY_PERCENT == size:
        return 0
    return min(missing(size) + 1 + classes(scales(size)[-1]), size)


def index_keys(prefix: np.ndarray, size: int, frequent: np.ndarray) -> np.ndarray:
    """The rare tokens of a prefix and the pairs of frequent ones, as one key each.

    The prefix is cut where enough is left in common whatever a linked set lacks. Every key holds the power
    of two, so documents of very different sizes do not meet.
    """
    keys, common = [], np.isin(prefix, frequent)
    for scale in scales(size):
        kind = np.where(common, mix(prefix) % np.uint64(classes(scale)), np.uint64(1 << 63))
        alone = np.unique(kind, return_index=True)[1]
        counts = np.ones(len(prefix), bool)
        counts[alone[common[alone]]] = False
        end = np.searchsorted(np.cumsum(counts), missing(size) + 1) + 1
        rare, tokens = prefix[:end][~common[:end]], prefix[:end][common[:end]]
        keys.append(mix(rare + np.uint64(scale)))
        kind = kind[:end][common[:end]]
        order = np.argsort(kind, kind="stable")
        ordered, kind, step = tokens[order], kind[order], 1
        while step < len(ordered) and (same := kind[:-step] == kind[step:]).any():
            keys.append(mix(mix(ordered[:-step][same] + np.uint64(scale)) + ordered[step:][same]))
            step += 1
    return np.unique(np.concatenate(keys))


def wide_sketch(tokens: np.ndarray) -> np.ndarray | None:
    """An odd sketch whose bits grow with a large set; a set of up to LARGE tokens needs none.

    Large sets may differ in more tokens than the common sketch has bits to tell.
    """
    if len(tokens) <= LARGE:
        return None
    bits = 1 << (len(tokens) // 2).bit_length()
    times = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((times % 2).astype(np.uint8), bitorder="little").view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document (`id`, `text`): size, two checksums, odd sketches and prefix of its set.

    The common sketch is folded to half its bits: sets that may be linked differ in few tokens.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = shingle_sets(part.column("text"), SHINGLE_WORDS)
            sums = [np.array([mix(x + np.uint64(salt)).sum(dtype=np.uint64) for x in sets], np.uint64) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(x) for x in sets], pa.int64()), *(pa.array(x.view(np.int64)) for x in sums),
                 pa.array(list(np.bitwise_xor.reduce(odd_sketches(sets).view(np.int64).reshape(len(sets), 2, -1), axis=1)), pa.list_(pa.int64())),
                 pa.array([wide_sketch(x) for x in sets], pa.list_(pa.int64())),
                 pa.array([x[: prefix_length(len(x))].view(np.int64) for x in sets], pa.list_(pa.int64()))],
                names=["id", "n_shingles", "sum_a", "sum_b", "odd", "wide", "prefix"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, n_shingles long, sum_a long, sum_b long, odd array<long>, wide array<long>, prefix array<long>")


def indexed(heads: DataFrame) -> DataFrame:
    """`id` and `key` of each document in an index entry that others are in, with the entry's ends and size."""
    tokens = heads.select("id", F.explode("prefix").alias("token"))
    frequent = written(tokens.groupBy("token").agg(F.count("*").alias("times")).where(F.col("times") > FREQUENT).select("token"), "frequent-tokens")
    marked = narrowed(tokens, frequent, "token").join(frequent, "token", "left_semi").groupBy("id").agg(F.collect_set("token").alias("frequent"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(x) for x in ("prefix", "n_shingles", "frequent")]
            keys = [
                index_keys(np.array(prefix, np.int64).view(np.uint64), size, np.array(common or [], np.int64).view(np.uint64))
                for prefix, size, common in zip(*(x.to_pylist() for x in columns))
            ]
            rows = np.repeat(np.arange(len(keys)), [len(x) for x in keys])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64))], names=["id", "key"]
            )

    kind = heads.schema["id"].dataType.simpleString()
    entries = (
        heads.where(F.size("prefix") > 0).select("id", "n_shingles", "prefix").join(marked, "id", "left")
        .mapInArrow(index, f"id {kind}, key long")
    )
    entries = written(entries, "index")
    ends = entries.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("times")).where("low < high")
    return written(entries.join(ends, "key"), "shared-entries")


def pairs_with_ends(entries: DataFrame) -> DataFrame:
    """Each document of an index entry with the entry's smallest and largest id."""
    pairs = F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("id").alias("b")), F.struct(F.col("id").alias("a"), F.col("high").alias("b"))))
    return entries.select(pairs.alias("pair")).select("pair.a", "pair.b").where("a < b").distinct()


def may_link(n_a, n_b, differing):
    """Whether sets of these sizes, with at least `differing` tokens in only one of them, can be linked."""
    return 100 * (n_a + n_b - differing) >= SIMILARITY_PERCENT * (n_a + n_b + differing)


def differing_bits(a: Column, b: Column) -> Column:
    """Bits in which two odd sketches differ; one of twice the bits is folded first.

    Sets whose sketches are further apart in length are too different in size to be linked.
    """
    def folded(sketch: Column, length: Column) -> Column:
        halves = F.zip_with(F.slice(sketch, 1, length), F.slice(sketch, length + 1, length), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > length, halves).otherwise(sketch)

    length = F.least(F.size(a), F.size(b))
    apart = F.zip_with(folded(a, length), folded(b, length), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(apart, F.lit(0), lambda total, x: total + x)


def alike(pairs: DataFrame, heads: DataFrame) -> DataFrame:
    """Pairs whose set sizes and odd sketches allow a link."""
    sides = [heads.select(F.col("id").alias(x), *(F.col(y).alias(f"{y}_{x}") for y in ("n_shingles", "odd", "wide"))) for x in "ab"]
    sizes = F.col("n_shingles_a"), F.col("n_shingles_b")
    both = pairs.join(sides[0], "a").join(sides[1], "b").where(may_link(*sizes, F.abs(sizes[0] - sizes[1])))
    large = F.col("wide_a").isNotNull() & F.col("wide_b").isNotNull()
    bits = F.when(large, differing_bits(F.col("wide_a"), F.col("wide_b"))).otherwise(differing_bits(F.col("odd_a"), F.col("odd_b")))
    return both.where(may_link(*sizes, bits)).select("a", "b")


def pairs_in_cells(rows: pa.Table) -> pa.RecordBatch:
    """Pairs of rows of one cell that may be linked. `rows` are sorted by `cell`.

    Each row is compared with the one `step` places on, for all cells at once.
    """
    cell, own, single, ids, component, size = (rows.column(x).to_numpy() for x in ("cell", "own", "single", "id", "component", "n_shingles"))
    odd = rows.column("odd").combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    found, left, step = [np.zeros((2, 0), ids.dtype)], np.arange(len(cell)), 0
    while len(left):
        step += 1
        left = left[left + step < len(cell)]
        left = left[cell[left] == cell[left + step]]
        x, y = left, left + step
        may = (component[x] != component[y]) & (single[x] | (own[x] != own[y])) & may_link(size[x], size[y], np.abs(size[x] - size[y]))
        x, y = x[may], y[may]
        near = may_link(size[x], size[y], np.bitwise_count(odd[x] ^ odd[y]).sum(axis=1, dtype=np.int64))
        found.append(np.stack([ids[x[near]], ids[y[near]]]))
    a, b = np.concatenate(found, axis=1)
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def remaining_pairs(opened: DataFrame, heads: DataFrame) -> DataFrame:
    """Pairs of open index entries that are in different components and may be linked.

    An entry's documents are dealt into blocks; a cell holds two of these, or the only one, so no task
    holds more than some cells of `2 * BLOCK` documents, however large the entry is.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    cells = (
        opened.join(heads.select("id", "n_shingles", "odd"), "id")
        .withColumn("own", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("cell", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("single", F.col("own") == F.col("other"))
        .select("cell", "own", "single", "id", "component", "n_shingles", "odd")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            cell = rows.column("cell").to_numpy()
            last = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if last:
                yield pairs_in_cells(rows.slice(0, last))
            held = rows.slice(last)
        if held is not None:
            yield pairs_in_cells(held)

    kind = opened.schema["id"].dataType.simpleString()
    partitions = int(opened.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartition(partitions, "cell").sortWithinPartitions("cell").mapInArrow(compare, f"a {kind}, b {kind}").distinct()


def links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (`a`, `b`) that are similar enough on the full sets of their texts (`id`, `text`)."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = shingle_sets(part.column("text"), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], names=["id", "set"])

    paired = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = narrowed(texts, paired, "id").join(paired, "id", "left_semi")
    sets = written(wanted.mapInArrow(expand, f"id {texts.schema['id'].dataType.simpleString()}, set array<long>"), "token-sets")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return written(both.where(100 * common >= SIMILARITY_PERCENT * union).select("a", "b"), "links")


def ngram_classes(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`id`, `n_shingles` and `component_id`, the smallest id reachable by links, of each document.

    Texts of fewer than three words have their whole word sequence as only shingle. Null texts and texts
    without words have none and are linked with nothing. Rows that repeat an id count as one document. A row
    without an id is in the class of its equals and connects no others. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    found = written(sketches(texts), "sketches")
    same = ["n_shingles", "sum_a", "sum_b"]
    groups = found.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("head"))
    heads = written(found.join(groups.withColumnRenamed("head", "id"), ["id", *same], "left_semi").drop("sum_a", "sum_b"), "heads")
    entries = indexed(heads)
    known = links(written(alike(pairs_with_ends(entries), heads), "pairs"), texts)
    # In entries of up to three documents, the comparison with both ends was one of all pairs.
    opened = open_entries(entries.where("times > 3").select("id", "key"), components(known))
    joined = components(known.union(links(written(alike(remaining_pairs(opened, heads), heads), "pairs"), texts)))
    return (
        found.select("id", *same).join(groups, same, "left")
        .join(joined.withColumnRenamed("node", "head"), "head", "left")
        .select("id", "n_shingles", F.coalesce("component", "head", "id").alias("component_id"))
    )
