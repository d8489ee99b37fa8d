"""Quality, toxicity and rule verdicts: held-out accuracy and counts by plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from churnlake.llm import passage_quality, queries, rule_stats, toxicity


@pytest.mark.parametrize("job, label, least", [(queries.quality_scores, "quality", 0.95), (queries.toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, sf01, job, label, least):
    scores = job(spark, sf01.replace("sf0.01", "sf0.1"))
    rows = scores.where("held_out").join(queries.labels(spark, sf01.replace("sf0.01", "sf0.1")), "doc_id").toPandas()
    ranks, hit = rows["score"].rank().to_numpy(), rows[label].to_numpy() == 1
    area = (ranks[hit].sum() - hit.sum() * (hit.sum() + 1) / 2) / (hit.sum() * (~hit).sum())
    assert area >= least and rows["score"].between(0, 1).all()


def test_odd_rows_are_scored(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "x " * 50_000, "c"), (1, None, "a")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1, None), (2, 0, 1)], "doc_id long, quality int, toxic int")
    for module, label in ((passage_quality, "quality"), (toxicity, "toxic")):
        rows = module.score(docs, module.learn(docs, labels, label)).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
        assert module.score(docs.where("false"), None).count() == 0
    kept = rule_stats.judge(docs, labels).collect()
    assert len(kept) == 4 and not any(r.kept for r in kept)


def test_accuracies_follow_from_agreement():
    rng = np.random.default_rng(5)
    hidden = rng.random(200_000) < 0.1
    rates = np.array([[0.6, 0.5, 0.4, 0.3, 0.7, 0.5, 0.2], [0.01, 0.02, 0.05, 0.01, 0.1, 0.02, 0.2]])
    votes = rng.random((len(hidden), 7)) < np.where(hidden[:, None], rates[0], rates[1])
    votes = np.column_stack([votes, np.where(rng.random(len(hidden)) < 0.9, votes[:, 5], votes[:, 1])]).astype(float)
    model = toxicity.fit_label_model(votes.T @ votes, len(votes), 0.1)
    assert np.abs(model.rates[:, :7] - rates).max() < 0.03
    assert (model.share[[5, 7]] < 0.8).all() and (model.share[:5] > 0.85).all()
    ranks = model.posterior(votes).argsort().argsort()
    assert ranks[hidden].mean() > 0.9 * len(hidden)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    passages, counts, label = rng.normal(size=(9, passage_quality.N_FEATURES)), np.array([2, 3, 4]), np.array([1.0, 0, 1])
    model = passage_quality.fit(passages, counts, label)

    def loss() -> float:
        score = passage_quality.forward(model, passages, counts)["score"]
        return float(-(label * np.log(score) + (1 - label) * np.log(1 - score)).mean())

    for name, slope in passage_quality.gradients(model, passage_quality.forward(model, passages, counts), label).items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        step = np.zeros_like(model[name])
        step[place] = 1e-5
        values = []
        for sign in (1, -1):
            model[name] = model[name] + sign * step
            values.append(loss())
            model[name] = model[name] - sign * step
        assert (values[0] - values[1]) / 2e-5 == pytest.approx(slope[place], rel=1e-3, abs=1e-9)


def test_rule_counts():
    texts = [None, "", " \n ", "a b c d e a b c d e f", "x\nx\n\ny # <b>\nx", "é ü z"]
    found = rule_stats.text_stats(pa.array(texts, pa.string()))
    for row, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(int(found[x][row]) for x in rule_stats.STATS) == expected


def test_every_labelled_row_counts_for_the_threshold(spark):
    # One good document in a thousand is odd, and so are all bad ones: dropping both costs little enough.
    rows = spark.range(60_000).selectExpr("id", "id % 1000 = 0 OR id >= 59990 AS odd", "id >= 59990 AS bad")
    scored = rows.selectExpr("id", "false AS base_failed", "if(bad, 0.9, if(odd, 0.8, 0.4)) + id * 1e-10 AS anomaly")
    labels = rows.selectExpr("id AS doc_id", "if(bad, 0, 1) AS quality")
    assert rule_stats.threshold(scored, labels, "quality", "doc_id") == pytest.approx(0.8)
    seen = []
    plain = type(scored).limit
    type(scored).limit = lambda self, n: seen.append(n) or plain(self, n)
    try:
        rule_stats.threshold(scored, labels, "quality", "doc_id")
    finally:
        type(scored).limit = plain
    assert not seen


def test_lone_points_have_short_paths():
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(size=(255, 4)), np.full((1, 4), 9.0)])
    paths = np.mean([rule_stats.grow(points, rng).path_lengths(points) for _ in range(50)], axis=0)
    assert paths.argmin() == 255
