"""Whitening and hard negatives against plain numpy on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlake.llm import hard_negatives, whitening


def whole_vectors(rows: int, width: int, seed: int = 3) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.floor(64 * rng.normal(size=(rows, width)) @ rng.normal(size=(width, width))).astype(np.int64)


def test_whitened_rows_equal_a_local_computation(spark):
    vectors = whole_vectors(60, 5) + 1_000_000
    vectors[40:] = vectors[0]  # copies weigh nothing
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], "key long, v array<long>")
    got, fit, error = whitening.whiten(rows, "key", "v", components=3)
    once = np.unique(vectors, axis=0)
    values, directions = np.linalg.eigh(np.cov((once - once.mean(axis=0)).T, bias=True))
    expected = (vectors - once.mean(axis=0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    found = np.array([x.whitened for x in got.orderBy("id").collect()])
    assert np.abs(np.abs(found) - np.abs(expected)).max() < 1e-8
    assert fit.n == len(once) and fit.sums == once.sum(axis=0).tolist()
    assert fit.total_variance == pytest.approx(values.sum())
    assert error < 1e-9


def test_whitening_leaves_out_rows_without_a_whole_vector(spark):
    given = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, [0.5, 4.0]), (4, None), (5, [1.0, None]), (6, [float("nan"), 1.0]),
             (7, [float("inf"), 0.0]), (8, [1.0]), (None, [2.0, 2.0])]
    rows = spark.createDataFrame(given, "key long, v array<double>").where(whitening.finite("v"))
    got, fit, _ = whitening.whiten(rows.withColumn("v", whitening.fixed_point("v", 64)), "key", "v")
    assert {x.id for x in got.collect()} == {1, 2, 3, None}
    assert fit.n == 4


@pytest.mark.parametrize("given", [[], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])]])
def test_vectors_that_do_not_vary_have_no_components(spark, given):
    got, _, _ = whitening.whiten(spark.createDataFrame(given, "key long, v array<long>"), "key", "v")
    assert got.count() == 0


def plain_negatives(rows, is_anchor):
    found = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted(((-int(np.dot(vector, x)), i, y) for i, y, x in rows if i != anchor))
        for positive, other, _ in [x for x in scored if x[2] == label][:5]:
            band = [x for x in scored if x[2] != label and 30 * -positive <= 100 * -x[0] <= 90 * -positive][:10]
            found += [(anchor, other, n, x[1], -positive, -x[0]) for n, x in enumerate(band, 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [3, 100_000_000])
def test_hard_negatives_equal_a_plain_search(spark, size):
    rng = np.random.default_rng(5)
    # Small entries make many ties; the large ones do not fit doubles and are multiplied as Python integers.
    vectors = rng.integers(-size // 4, size, (80, 2 if size > 9 else 4))
    rows = [(i, int(rng.integers(0, 3)), [int(x) for x in v]) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + rows[:3], "id long, label int, vector array<long>")
    got = hard_negatives.mine(frame, F.col("id") % 10 == 0)
    expected = plain_negatives([(i, y, np.array(v, object)) for i, y, v in rows], lambda i: i % 10 == 0)
    assert len(expected) > 50
    assert sorted(tuple(x) for x in got.collect()) == expected


def test_hard_negatives_of_odd_tables(spark):
    schema = "id long, label int, vector array<long>"
    assert hard_negatives.mine(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    rows = [(1, 0, [9, 1]), (2, None, [9, 1]), (3, 1, None), (None, 1, [1, 1]), (4, 0, [10, 0]), (5, 1, [4, 4]), (6, 1, [5])]
    frame = spark.createDataFrame(rows, schema)
    assert hard_negatives.mine(frame, F.col("id") > 100).count() == 0
    assert [tuple(x) for x in hard_negatives.mine(frame, F.col("id") == 1).collect()] == [(1, 4, 1, 5, 90, 40)]


def test_packed_scores_keep_fields_apart():
    rng = np.random.default_rng(0)
    rows, anchors = rng.integers(-256, 257, (101, 64)), rng.integers(-256, 257, (7, 64))
    rows[0], anchors[0], rows[1] = 256, 256, -256
    packing = hard_negatives.Packing.of(-256, 256, 64)
    assert packing.fields == 2
    block = hard_negatives.Candidates(np.arange(101), np.zeros(101, int), rows, packing)
    assert (block.scores(anchors) == anchors @ rows.T).all()
