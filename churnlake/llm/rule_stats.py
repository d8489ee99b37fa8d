"""Rule statistics of whole texts and an isolation forest over them.

A document that fails one of the fixed rules is dropped. For the rest the forest decides: the
fewer random splits it takes to set a document apart from others, the odder it is. The path length
below which a document is dropped is calibrated on labelled rows, so that at most a stated share
of good documents goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.storage import written
from churnlake.llm.words import mix, split_words, text_slices, window_hashes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
#: Trees of the forest and documents drawn for each. Small draws keep bad documents of one kind from
#: hiding each other.
TREES, DRAWN = 400, 16
#: Decimals by which anomalies are told apart. They bound the number of thresholds to try, however many rows are labelled.
DECIMALS = 4
#: Share of good labelled documents that the forest may drop.
LOST_GOOD = 0.005
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """The five counts for each text; null counts as a text without words."""
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    n_words = words.counts()
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    word_chars = np.bincount(words.row, weights=lengths[words.codes] if len(words.codes) else None, minlength=words.rows)

    lists = pc.split_pattern(texts, "\n")
    line_row = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    lines = lists.flatten()
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    line_row = line_row[filled.to_numpy(zero_copy_only=False)]
    codes = lines.filter(filled).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    _, first = np.unique(codes * len(texts) + line_row, return_index=True)
    distinct = np.bincount(line_row[first], minlength=len(texts))

    hashes, start = window_hashes(mix(words.codes.astype(np.uint64) + np.uint64(1)), words.row, WINDOW)
    _, place, times = np.unique(mix(hashes + words.row[start].astype(np.uint64)), return_inverse=True, return_counts=True)
    steps = np.zeros(len(words.codes) + 1, np.int64)
    repeated = start[times[place] > 1]
    np.add.at(steps, repeated, 1)
    np.add.at(steps, repeated + WINDOW, -1)
    covered = np.cumsum(steps[:-1]) > 0
    return {
        "n_words": n_words,
        "word_chars": word_chars.astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]").to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": np.bincount(line_row, minlength=len(texts)) - distinct,
        "n_repeat_words": np.bincount(words.row[covered], minlength=words.rows),
    }


def rule_statistics(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`id` and the five counts of each document's whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            stats = text_stats(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(stats[x].astype(np.int64)) for x in STATS)], names=["id", *STATS]
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(
        measure, f"id {kind}, " + ", ".join(f"{x} long" for x in STATS)
    )


def features(stats: pd.DataFrame) -> np.ndarray:
    """Shares per word or line rather than counts, so that long documents are not odd as such."""
    words = np.maximum(stats["n_words"].to_numpy(float), 1)
    return np.column_stack([
        stats["word_chars"].to_numpy(float) / words,
        np.log1p(10 * stats["n_symbols"].to_numpy(float) / words),
        np.log1p(100 * stats["n_dup_lines"].to_numpy(float) / words),
        stats["n_repeat_words"].to_numpy(float) / words,
    ])


def expected_path(n: np.ndarray) -> np.ndarray:
    """Mean depth of an unsuccessful search among n points in a random binary tree."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), (n == 2) * 1.0)


@dataclass
class Tree:
    """Nodes as arrays: a leaf has feature -1 and the depth its points are given."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    depth: np.ndarray

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        while (inner := self.feature[node] >= 0).any():
            at = node[inner]
            right = points[inner, self.feature[at]] >= self.split[at]
            node[inner] = self.child[at] + right
        return self.depth[node]


def grow(points: np.ndarray, rng: np.random.Generator) -> Tree:
    """A tree of random splits until points are alone, alike or as deep as a balanced tree."""
    feature, split, child, depth = [-1], [0.0], [0], [0.0]
    limit = int(np.ceil(np.log2(max(len(points), 2))))
    waiting = [(0, points, 0)]
    while waiting:
        node, own, level = waiting.pop()
        spread = np.flatnonzero(np.ptp(own, axis=0) > 0) if len(own) > 1 else []
        if level >= limit or not len(spread):
            depth[node] = level + float(expected_path(len(own)))
            continue
        feature[node] = int(rng.choice(spread))
        column = own[:, feature[node]]
        split[node] = rng.uniform(np.nextafter(column.min(), np.inf), column.max())
        child[node] = len(feature)
        for side in (column < split[node], column >= split[node]):
            waiting.append((len(feature), own[side], level + 1))
            for values, start in ((feature, -1), (split, 0.0), (child, 0), (depth, 0.0)):
                values.append(start)
    return Tree(np.array(feature), np.array(split), np.array(child), np.array(depth))


def anomaly(trees: list[Tree], stats: pd.DataFrame) -> np.ndarray:
    """Between 0 and 1; the more, the shorter the mean path."""
    if not trees:
        return np.zeros(len(stats))
    points = features(stats)
    mean = np.mean([tree.path_lengths(points) for tree in trees], axis=0)
    return 2.0 ** (-mean / float(expected_path(DRAWN)))


def fit_forest(stats: DataFrame, seed: int = 7) -> list[Tree]:
    """Fit on TREES x DRAWN documents: those with the smallest hashes among all."""
    drawn = stats.orderBy(F.xxhash64("id", *STATS), "id").limit(TREES * DRAWN).toPandas()
    rng = np.random.default_rng(seed)
    points = features(drawn)
    order = rng.permutation(len(points))
    return [grow(points[own], rng) for own in np.array_split(order, min(TREES, len(order)))] if len(order) else []


def passes_rules(stats: DataFrame) -> DataFrame:
    """`stats` with `base_failed`."""
    return stats.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )


def with_anomaly(stats: DataFrame, trees: list[Tree]) -> DataFrame:
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(anomaly=anomaly(trees, frame))

    return stats.mapInPandas(score, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stats.schema) + ", anomaly double")


def threshold(scored: DataFrame, labels: DataFrame, label: str, id_column: str) -> float:
    """The anomaly above which documents go, by all labelled documents.

    Of the thresholds that drop at most LOST_GOOD of the good labelled documents, the one that drops
    most bad ones beyond the good ones it costs. Without labels nothing is dropped.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(id_column).alias("id"), F.col(label).alias("good"))
    rows = scored.where(~F.col("base_failed")).select("id", "anomaly").join(known.dropDuplicates(["id"]), "id")
    counts = rows.groupBy(F.round("anomaly", DECIMALS).alias("anomaly")).agg(F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") != 1).alias("bad"))
    tried = counts.toPandas().sort_values("anomaly")
    if not tried["good"].sum() or not tried["bad"].sum():
        return 1.0
    lost = 1 - tried["good"].cumsum().to_numpy() / tried["good"].sum()
    caught = 1 - tried["bad"].cumsum().to_numpy() / tried["bad"].sum()
    gain = np.where(lost <= LOST_GOOD, caught - lost, -1)
    return float(tried["anomaly"].iloc[int(np.argmax(gain))])


def judge(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`id`, the five counts, `base_failed`, `anomaly` and `kept` of each document.

    Null and empty texts have no words and fail the rules. Repeated rows are judged alike. An empty
    table gives an empty result.
    """
    stats = written(passes_rules(rule_statistics(docs, id_column, text)), "rule-statistics")
    scored = with_anomaly(stats, fit_forest(stats.where(~F.col("base_failed")).select("id", *STATS)))
    limit = threshold(scored, labels, label, id_column)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.round("anomaly", DECIMALS) <= limit))
