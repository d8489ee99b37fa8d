"""Near-duplicate documents: an indexed Hamming join of minhash signatures, confirmed on full sets.

A document is the set of its distinct five-word shingles. Its signature has 60 minhash values of 16
bits, cut into 12 chunks of five. If two signatures differ in at most 23 values, some chunk differs
in at most one (otherwise there would be 24), so the chunk's values without one of the five agree:
indexing each chunk once per left-out value finds every such pair. Pairs at a similarity of 0.75
differ in 15 values on average; beyond 23 a pair is still found unless all twelve chunks differ
twice, which happens about six times in a million.

Equal sets are joined first. Within an index entry every document is then compared with two pivots,
which connects most entries whole at the cost of their size (`pivot_pairs`). Pairs that lie in one
component by then need no comparison. All others, in entries that still hold several
components, are compared by signature and by odd sketch (`odd_sketches`) and, where alike, on their full
sets (`remaining_pairs`), so no link between components is lost. The odd sketch rules out nearly all
pairs just below the limit, so that few others than links are confirmed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.components import components
from churnlake.llm.storage import narrowed, written
from churnlake.llm.words import mix, split_words, text_slices, window_hashes, word_hashes

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= 75 * union.
SIMILARITY_PERCENT = 75
CHUNKS, CHUNK = 12, 5
HASHES = CHUNKS * CHUNK
#: Signatures that differ in more values are not compared in full: five standard deviations above
#: what the least similar linked pairs differ in.
MAX_DIFFERENT = 32
#: Bits of an odd sketch.
ODD_BITS = 2048
#: Documents of an index entry that one task compares with the entry's others.
BLOCK = 2048
_RNG = np.random.default_rng(11)
FACTORS = (_RNG.integers(0, 2**31, HASHES) * 2 + 1).astype(np.uint32)
SHIFTS = _RNG.integers(0, 2**32, HASHES).astype(np.uint32)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of `width` words.

    A text of fewer words has its whole word sequence as its only shingle; one without
    words has none.
    """
    words = split_words(texts, lower=True)
    hashes = word_hashes(words.vocabulary)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    windows, first = window_hashes(hashes, words.row, width)
    counts, starts = words.counts(), words.starts()
    sets = [np.unique(x) for x in np.split(windows, np.searchsorted(words.row[first], np.arange(1, words.rows)))]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        whole = np.array([counts[row]], np.uint64)
        for hash_ in hashes[starts[row] : starts[row] + counts[row]]:
            whole = mix(whole + hash_)
        sets[row] = whole
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each non-empty set."""
    sizes = np.array([len(x) for x in sets], np.int64)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(sizes) - sizes
    least = [np.minimum.reduceat(values * factor + shift, starts) for factor, shift in zip(FACTORS, SHIFTS)]
    return (np.column_stack(least) & np.uint32(0xFFFF)).astype(np.uint16)


def odd_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Per set, one bit for each slot that an odd number of its hashes fall into, as rows of bytes.

    Two sketches never differ in more bits than their sets differ in members (Mitzenmacher, Pagh and
    Pham, 2014), so they can rule a link out without losing any.
    """
    bits = np.zeros(len(sets) * ODD_BITS // 8, np.uint8)
    slot = np.concatenate(sets) & np.uint64(ODD_BITS - 1)
    place = np.repeat(np.arange(len(sets)), [len(x) for x in sets]) * (ODD_BITS // 8) + (slot >> np.uint64(3)).astype(np.int64)
    np.bitwise_xor.at(bits, place, np.uint8(1) << (slot & np.uint64(7)).astype(np.uint8))
    return bits.reshape(len(sets), -1)


def index_keys(signature: np.ndarray) -> np.ndarray:
    """One key per chunk and left-out value."""
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK):
            key = np.full(len(signature), chunk * CHUNK + left_out, np.uint64)
            for place in range(CHUNK):
                if place != left_out:
                    key = mix(key + signature[:, chunk * CHUNK + place].astype(np.uint64))
            keys.append(key)
    return np.column_stack(keys).astype(np.int64)


def _lists(values: np.ndarray, filled: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Rows of a matrix as lists; documents without shingles get empty ones."""
    ends = np.concatenate([[0], np.cumsum(filled * values.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()).cast(kind))


def sketches(docs: DataFrame) -> DataFrame:
    """Per document (`id`, `text`): size, two checksums and odd sketch of its set, signature and index keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = shingle_sets(part.column("text"))
            sizes = np.array([len(x) for x in sets], np.int64)
            filled = sizes > 0
            full = [x for x in sets if len(x)]
            signature = signatures(full) if full else np.zeros((0, HASHES), np.uint16)
            sums = [np.array([mix(x + np.uint64(salt)).sum(dtype=np.uint64) for x in sets], np.uint64) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes), *(pa.array(x.astype(np.int64)) for x in sums),
                 pa.array([x.tobytes() for x in odd_sketches(sets)], pa.binary()),
                 _lists(signature.astype(np.int32), filled, pa.int32()), _lists(index_keys(signature), filled, pa.int64())],
                names=["id", "n_shingles", "sum_a", "sum_b", "odd", "signature", "keys"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        sketch, f"id {kind}, n_shingles long, sum_a long, sum_b long, odd binary, signature array<int>, keys array<long>"
    )


def full_sets(docs: DataFrame) -> DataFrame:
    """`id` and the whole set of each document."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = shingle_sets(part.column("text"))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
            values = pa.array(np.concatenate(sets).astype(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(ends), values)], names=["id", "set"])

    return docs.mapInArrow(expand, f"id {docs.schema['id'].dataType.simpleString()}, set array<long>")


def pivot_pairs(entries: DataFrame) -> DataFrame:
    """Each document of an index entry (`key`, `id`) with the entry's smallest and largest id."""
    ends = entries.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return (
        entries.join(ends, "key")
        .select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("id").alias("b")), F.struct(F.col("id").alias("a"), F.col("high").alias("b")))))
        .select("col.a", "col.b")
        .where("a < b")
        .distinct()
    )


def alike(pairs: DataFrame, heads: DataFrame) -> DataFrame:
    """Pairs whose set sizes and signatures allow a link. `heads`: id, n_shingles, signature."""
    sides = [heads.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("signature").alias(f"s_{x}")) for x in "ab"]
    different = F.size(F.filter(F.zip_with("s_a", "s_b", lambda x, y: x != y), lambda x: x))
    return (
        pairs.join(sides[0], "a").join(sides[1], "b")
        .where((100 * F.least("n_a", "n_b") >= SIMILARITY_PERCENT * F.greatest("n_a", "n_b")) & (different <= MAX_DIFFERENT))
        .select("a", "b")
    )


def open_entries(entries: DataFrame, joined: DataFrame) -> DataFrame:
    """`entries` with `component` and the entry's `size`, where an entry's documents are not all connected."""
    placed = entries.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    spread = placed.groupBy("key").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(spread.where("low < high").select("key", "size"), "key")


def first_shared_place(same: np.ndarray) -> np.ndarray:
    """The first index key that two signatures share, by its place; `same` tells which values agree."""
    chunks = same.reshape(-1, CHUNKS, CHUNK)
    chunk = (chunks.sum(axis=2) >= CHUNK - 1).argmax(axis=1)
    return chunk * CHUNK + chunks[np.arange(len(chunks)), chunk].argmin(axis=1)


def may_link(sizes: np.ndarray, differing: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes together, with at least `differing` members in only one, can be linked."""
    return 100 * (sizes - differing) >= SIMILARITY_PERCENT * (sizes + differing)


def pairs_in_cells(rows: pa.Table) -> pa.RecordBatch:
    """Pairs of rows of one cell that may be linked. `rows` are sorted by `cell`.

    Each row is compared with the one `step` places on, for all cells at once. A pair that meets in
    several index entries is returned for the first of them only.
    """
    cell, own, single, place, ids, component, size = (
        rows.column(x).to_numpy() for x in ("cell", "own", "single", "place", "id", "component", "n_shingles")
    )
    signature = rows.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, HASHES).astype(np.uint16)
    odd = np.frombuffer(b"".join(rows.column("odd").to_pylist()), np.uint64).reshape(len(cell), -1)
    found, left, step = [], np.arange(len(cell)), 0
    while len(left):
        step += 1
        left = left[left + step < len(cell)]
        left = left[cell[left] == cell[left + step]]
        x, y = left, left + step
        may = (component[x] != component[y]) & (single[x] | (own[x] != own[y]))
        may &= 100 * np.minimum(size[x], size[y]) >= SIMILARITY_PERCENT * np.maximum(size[x], size[y])
        x, y = x[may], y[may]
        same = signature[x] == signature[y]
        differing = np.bitwise_count(odd[x] ^ odd[y]).sum(axis=1, dtype=np.int64)
        near = (HASHES - same.sum(axis=1) <= MAX_DIFFERENT) & may_link(size[x] + size[y], differing)
        near[near] = first_shared_place(same[near]) == place[x[near]]
        found.append(np.stack([ids[x[near]], ids[y[near]]]))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def remaining_pairs(opened: DataFrame, heads: DataFrame) -> DataFrame:
    """All pairs of an open entry that are not connected and whose signatures allow a link.

    The entry's documents are dealt into blocks; a cell holds two of these, or the only one, so no task
    holds more than some cells of `2 * BLOCK` documents, however large the entry is.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    cells = (
        opened.join(heads.select("id", "n_shingles", "odd", "signature"), "id")
        .withColumn("own", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("cell", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("single", F.col("own") == F.col("other"))
        .select("cell", "own", "single", "place", "id", "component", "n_shingles", "odd", "signature")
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

    partitions = int(opened.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = opened.schema["id"].dataType.simpleString()
    return cells.repartition(partitions, "cell").sortWithinPartitions("cell").mapInArrow(compare, f"a {kind}, b {kind}")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that are similar enough on their full sets."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return (
        pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        .where(100 * common >= SIMILARITY_PERCENT * union)
        .select("a", "b")
    )


def links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (`a`, `b`) that are similar enough, by the sets of their whole texts (`id`, `text`)."""
    paired = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = written(full_sets(narrowed(texts, paired, "id").join(paired, "id", "left_semi")), "shingle-sets")
    return written(confirmed(pairs, sets), "links")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`id`, `n_shingles`, `component_id` and `kept` of each document.

    `component_id` is the smallest id reachable over links, the document's own included; that document
    is kept. Documents without words are linked with nothing. Rows that repeat an id count as one
    document and share its verdict; a row without an id is kept only if no document with one is linked
    to it. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    found = written(sketches(texts), "sketches")
    same = ["n_shingles", "sum_a", "sum_b"]
    groups = found.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("head"))
    heads = written(found.join(groups.withColumnRenamed("head", "id"), ["id", *same], "left_semi").drop("sum_a", "sum_b"), "heads")
    entries = heads.select("id", F.posexplode("keys").alias("place", "key"))
    known = links(written(alike(pivot_pairs(entries), heads), "near-pairs"), texts)
    opened = open_entries(entries, components(known))
    known = known.union(links(written(remaining_pairs(opened, heads), "near-pairs"), texts))
    joined = components(known)
    return (
        found.select("id", *same)
        .join(groups, same, "left")
        .join(joined.withColumnRenamed("node", "head"), "head", "left")
        .select("id", "n_shingles", F.coalesce("component", "head", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()))
    )
