"""Repeated text: lines and passages hashed over the whole corpus.

Words are compared in lower case; all but letters and digits is ignored. The occurrence in the document
with the smallest id stays, the first one there if it repeats inside. Of the others are removed:

* whole lines, however short;
* every passage of at least `min_words` words, wherever in a line it starts and ends.

Shorter phrases inside a line, which many documents share by chance, stay.

A passage is a run of windows of `min_words` words that occur before. To avoid a row per window, each is
filed under the least hash of the short word groups in it; about one word in ten gives its group to the
windows around it. Equal windows have the same least group. So first only these groups are counted, and
windows are listed and compared for groups that occur again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.storage import narrowed, parted, written
from churnlake.llm.words import mix, text_slices

MIN_WORDS = 25
#: Words of the groups under which windows are filed.
GROUP_WORDS = 6
WORD = re.compile(r"[^\W_]+")
#: The key is a hash of id and text, so rows that repeat an id keep apart.
DOC = ("id", "key")


class WordHashes(dict):
    """The hash of each word in lower case, computed when it is first asked for."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.lower().encode("utf-8", "replace"))
        return value


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts in order, and the text of each."""
    known = WordHashes()
    found = [[known[word] for word in WORD.findall(text or "")] for text in texts.to_pylist()]
    sizes = [len(x) for x in found]
    return np.fromiter(chain.from_iterable(found), np.uint64, sum(sizes)), np.repeat(np.arange(len(found)), sizes)


def filed_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Per window of `width` words within a text: its text, hash, first word, and its least group with that one's place."""
    words, row = hashed_words(texts)
    if len(words) < width:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.int64, np.uint64, np.int64))
    size, last = min(GROUP_WORDS, width), len(words) - width + 1
    groups = np.zeros(len(words) - size + 1, np.uint64)
    for offset in range(size):
        groups = mix(groups + words[offset : offset + len(groups)])
    windows = np.zeros(last, np.uint64)
    for offset in (*range(0, width - size, size), width - size):
        windows = mix(windows + groups[offset : offset + last])
    least = np.arange(last) + np.lib.stride_tricks.sliding_window_view(groups, width - size + 1).argmin(axis=1)
    whole = np.flatnonzero(row[:last] == row[width - 1 :])
    starts = np.searchsorted(row, np.arange(len(texts)))
    return row[whole], windows[whole], whole - starts[row[whole]], groups[least[whole]], least[whole]


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where a value of any column differs from the one before it."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([x[1:] != x[:-1] for x in columns], axis=0)]))


def shared_groups(docs: DataFrame, width: int) -> DataFrame:
    """Per document (`key`) the least groups that occur again, there or elsewhere, as `shared`."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            row, _, _, least, place = filed_windows(part.column("text"), width)
            heads = runs(row, place)
            owner = part.column("key").take(pa.array(row[heads]))
            yield pa.RecordBatch.from_arrays([owner, pa.array(least[heads].view(np.int64))], names=["key", "least"])

    filed = written(docs.select("key", "text").mapInArrow(file, "key long, least long"), "filed-groups")
    again = filed.groupBy("least").agg(F.count("*").alias("times")).where("times > 1").select("least")
    return filed.join(again, "least", "left_semi").groupBy("key").agg(F.collect_set("least").alias("shared"))


def listed_windows(docs: DataFrame, width: int) -> DataFrame:
    """A row per place of a shared group: `least`, the `first` word of its windows and their `hashes`."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            row, windows, first, least, _ = filed_windows(part.column("text"), width)
            wanted = np.isin(least.view(np.int64), part.column("shared").flatten().to_numpy(zero_copy_only=False))
            row, windows, first, least = (x[wanted] for x in (row, windows, first, least))
            heads = runs(row, least, first - np.arange(len(first)))
            owner = pa.array(row[heads])
            hashes = pa.ListArray.from_arrays(pa.array([*heads, len(row)], pa.int32()), pa.array(windows.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(x).take(owner) for x in DOC), pa.array(least[heads].view(np.int64)), pa.array(first[heads]), hashes],
                names=[*DOC, "least", "first", "hashes"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    shared = written(shared_groups(docs, width), "shared-groups")
    return narrowed(docs, shared, "key").join(shared, "key").mapInArrow(file, f"id {kind}, key long, least long, first long, hashes array<long>")


def repeated_passages(docs: DataFrame, width: int) -> DataFrame:
    """Runs of words (`start`, `end`) of `docs` whose windows all occur before.

    A window that overlaps its own first occurrence (one phrase over and over) does not count. The rows of a
    group are read in order of rank; of a group that spans several batches, only its different windows are held.
    """
    listed = listed_windows(docs, width)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = listed.repartition(partitions, "least").sortWithinPartitions("least", F.asc_nulls_last("id"), "key", "first")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64) for _ in range(3)]
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("hashes")
            sizes = lists.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            word = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes - batch.column("first").to_numpy(), sizes)
            doc = batch.column("key").to_numpy()[row]
            hashes, docs_, words = (np.concatenate(x) for x in zip(held, (lists.flatten().to_numpy(), doc, word)))
            _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
            before = first[same][len(held[0]) :]
            own = np.arange(len(held[0]), len(hashes))
            again = np.flatnonzero((before < own) & ((docs_[before] != doc) | (word >= words[before] + width)))
            heads = runs(row[again], word[again] - np.arange(len(again)))
            ends = np.append(heads[1:], len(again))[: len(heads)] - 1
            owner = pa.array(row[again][heads])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x).take(owner) for x in DOC), pa.array(word[again][heads]), pa.array(word[again][ends] + width)],
                names=[*DOC, "start", "end"],
            )
            least = batch.column("least").to_numpy()
            group = np.concatenate([np.full(len(held[0]), least[0]), least[row]])
            kept = first[group[first] == least[-1]]
            held = [hashes[kept], docs_[kept], words[kept]]

    kind = docs.schema["id"].dataType.simpleString()
    return ranked.mapInArrow(find, f"id {kind}, key long, start long, end long")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The numbers (`line`) of lines of `docs` that occur before."""
    form = F.trim(F.regexp_replace(F.lower("line_text"), r"[^\p{L}\p{N}]+", " "))
    lines = (
        docs.select(*DOC, F.posexplode(F.split("text", "\n")).alias("line", "line_text")).withColumn("form", form).where("form <> ''")
        .select(*DOC, "line", F.xxhash64(F.lit(1), "form").alias("high"), F.xxhash64(F.lit(2), "form").alias("low"))
    )
    lines = written(lines, "line-hashes")
    place = F.struct(F.col("id").isNull().alias("last"), *DOC, "line")
    firsts = lines.groupBy("high", "low").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    return lines.join(firsts, ["high", "low"]).where(place > F.col("first")).select(*DOC, "line")


def cut(text: str, lines: list[int], passages: list[dict]) -> tuple[list[tuple[int, int, int]], str]:
    """What to remove, as start, end and words by original offset, and the text that stays."""
    spans = []
    if lines:
        starts = [0, *(x.end() for x in re.finditer("\n", text)), len(text)]
        spans = [(starts[x], starts[x + 1]) for x in lines]
    found = [x.span() for x in WORD.finditer(text)]
    spans += [(found[x["start"]][0], found[x["end"] - 1][1]) for x in passages]
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    borders = [0, *chain.from_iterable(merged), len(text)]
    kept = "".join(text[x:y] for x, y in zip(borders[::2], borders[1::2]))
    return [(x, y, bisect_left(found, (y,)) - bisect_left(found, (x,))) for x, y in merged], kept


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """`id`, `removed` (start, end and words, by original offset) and `kept_text` of each document.

    Null texts stay null; empty ones stay empty. Rows that repeat both id and text count as one document;
    with different texts they are documents of their own. Rows without an id rank last. An empty table gives
    an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text).alias("key"), F.col(text).alias("text"))
    lines = repeated_lines(texts).select(*DOC, "line", F.lit(None).cast("struct<start:bigint,end:bigint>").alias("passage"))
    passages = repeated_passages(texts, min_words).select(*DOC, F.lit(None).cast("int").alias("line"), F.struct("start", "end").alias("passage"))
    repeats = written(
        lines.distinct().union(passages).groupBy(*DOC).agg(F.collect_list("line").alias("lines"), F.collect_list("passage").alias("passages")), "repeats"
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        removed_type = pa.list_(pa.struct([(x, pa.int32()) for x in ("start", "end", "words")]))
        for part in text_slices(batches, "text"):
            removed, kept = [], []
            for body, lines, passages in zip(*(part.column(x).to_pylist() for x in ("text", "lines", "passages"))):
                spans, left = cut(body, lines, passages) if lines or passages else ([], body)
                removed.append([dict(zip(("start", "end", "words"), x)) for x in spans])
                kept.append(left)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(removed, removed_type), pa.array(kept, pa.string())], names=["id", "removed", "kept_text"])

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, removed array<struct<start:int,end:int,words:int>>, kept_text string"
    touched, whole = parted(texts, repeats, "key")
    same = (touched["key"] == repeats["key"]) & touched["id"].eqNullSafe(repeats["id"])
    cleaned = touched.join(repeats, same, "left").select(touched["id"], "text", "lines", "passages").mapInArrow(remove, schema)
    none = F.array().cast("array<struct<start:int,end:int,words:int>>")
    return cleaned.unionByName(whole.select("id", none.alias("removed"), F.col("text").alias("kept_text")))
