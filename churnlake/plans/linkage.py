"""Probable duplicates: customer records that are the same person although fields are misspelt.

Records meet when they share an e-mail address, the beginning or the end of a postal address. How much
agreement in each field counts is learned from the records themselves: expectation maximisation splits all
pairs into those of one person and others (Fellegi and Sunter, 1969), without known pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions import normalize_text
from churnlake.operators.components import settled

FIELDS = ("email", "head", "tail")
#: Characters of an address, without delivery notes, that count as its beginning; the same number as its end.
PIECE = 14
#: Edits up to which two different values count as close.
EDITS = 2
#: A value of more records than this tells few people apart: it brings records together only along with a second one.
COMMON = 50
#: Agreement in a field: one value is missing, they differ, are close, are equal.
MISSING, LEVELS = -1, 3


def compared_fields(records: DataFrame) -> DataFrame:
    """``id`` with the e-mail address and both ends of the postal address, in lower case and without extra spaces."""
    email = normalize_text("email")
    address = F.trim(F.regexp_replace(F.regexp_replace(F.lower("address"), r"\([^)]*\)?\s*$", ""), r"\s+", " "))
    filled = F.length(address) >= PIECE
    return records.select(
        "id",
        F.when(F.contains(email, F.lit(".")), email).alias("email"),
        F.when(filled, F.substring(address, 1, PIECE)).alias("head"),
        F.when(filled, F.substring(address, -PIECE, PIECE)).alias("tail"),
    )


def candidate_pairs(rows: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of records that share a value.

    Where even two values together are common, each record is paired with the first of their records only.
    """
    single = [F.struct(F.lit(1).alias("values"), F.xxhash64(F.lit(x), F.col(x)).alias("key")) for x in FIELDS]
    double = [
        F.struct(F.lit(2).alias("values"), F.xxhash64(F.lit(x + y), F.col(x), F.col(y)).alias("key"))
        for x, y in (("email", "head"), ("email", "tail"), ("head", "tail"))
    ]
    filled = [F.col(x).isNotNull() for x in FIELDS]
    filled += [filled[0] & filled[1], filled[0] & filled[2], filled[1] & filled[2]]
    keys = F.array_compact(F.array(*(F.when(known, key) for known, key in zip(filled, single + double))))
    keyed = rows.select("id", F.inline(keys))
    sizes = keyed.groupBy("values", "key").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("size > 1")
    shared = keyed.join(sizes, ["values", "key"])
    rare = shared.where(F.col("size") <= COMMON).select("values", "key", "id")
    met = rare.withColumnRenamed("id", "a").join(rare.withColumnRenamed("id", "b"), ["values", "key"]).select("a", "b")
    common = shared.where((F.col("size") > COMMON) & (F.col("values") == 2)).select(F.col("first").alias("a"), F.col("id").alias("b"))
    return met.unionByName(common).where("a < b").distinct()


def agreement(left: Column, right: Column) -> Column:
    close = F.levenshtein(left, right, EDITS) >= 0
    return (
        F.when(left.isNull() | right.isNull(), MISSING).when(left == right, 2).when(close, 1).otherwise(0)
    )


def learn_weights(patterns: np.ndarray, times: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Match probability of each row of ``patterns`` (agreement per field), which occurs ``times``."""
    rates = np.array([[[0.1, 0.4, 0.5]] * patterns.shape[1], [[0.98, 0.01, 0.01]] * patterns.shape[1]])
    agreeing = (patterns > 0).sum(1) >= 2
    share = max(times[agreeing].sum(), 1) / (times.sum() + 1)
    chance = np.zeros(len(patterns))
    for _ in range(rounds):
        odds = np.full(len(patterns), np.log(share) - np.log1p(-share))
        for field, levels in enumerate(patterns.T):
            odds += np.where(levels == MISSING, 0, np.log(rates[0, field, levels]) - np.log(rates[1, field, levels]))
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        share = np.clip((chance @ times) / times.sum(), 1e-15, 0.5)
        for side, weight in enumerate((chance * times, (1 - chance) * times)):
            for field, levels in enumerate(patterns.T):
                counts = np.bincount(levels[levels >= 0], weights=weight[levels >= 0], minlength=LEVELS) + 1e-3
                rates[side, field] = counts / counts.sum()
    return chance


def probable_duplicates(records: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of ``records`` (``id``, ``email``, ``address``) that are probably one person, with their probability.

    Missing values agree with nothing and speak against nothing. Pairs that share no value count as differing in
    every field when weights are learned, so that chance agreement is judged against all pairs there are.
    """
    rows = compared_fields(records)
    sides = [rows.select(F.col("id").alias(x), *(F.col(y).alias(f"{y}_{x}") for y in FIELDS)) for x in ("a", "b")]
    levels = [agreement(F.col(f"{x}_a"), F.col(f"{x}_b")).alias(x) for x in FIELDS]
    pairs = settled(candidate_pairs(rows).join(sides[0], "a").join(sides[1], "b").select("a", "b", *levels))
    found = pairs.groupBy(*FIELDS).count().collect()
    n = records.count()
    others = n * (n - 1) // 2 - sum(x["count"] for x in found)
    patterns = np.array([[x[y] for y in FIELDS] for x in found] + [[0] * len(FIELDS)], np.int64)
    chance = learn_weights(patterns, np.array([x["count"] for x in found] + [max(others, 1)], float))
    weights = records.sparkSession.createDataFrame(
        [(*map(int, pattern), float(x)) for pattern, x in zip(patterns[:-1], chance)],
        ", ".join(f"{x} int" for x in FIELDS) + ", match_probability double",
    )
    return pairs.join(F.broadcast(weights), list(FIELDS)).where(F.col("match_probability") >= least).select("a", "b", "match_probability")
