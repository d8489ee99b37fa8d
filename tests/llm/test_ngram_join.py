"""The n-gram join against a comparison of all pairs. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from churnlake.llm import ngram_join


def plain_classes(texts):
    sets = {}
    for key, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
    least = {x: x for x in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 90 * len(sets[a] | sets[b]) and least[a] < least[b]:
                    least[b], changed = least[a], True
    return {x: (len(sets[x]), least[x]) for x in sets}


def varied(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    phrase = [f"p{i}" for i in range(60)]
    texts = []
    for length in (9, 12, 25, 60, 140, 600):
        base = [f"w{rng.randrange(400)}" for _ in range(length)]
        texts += [varied(rng, base, rng.randrange(0, 1 + length // 25)) for _ in range(14)]
    # Many different texts share a phrase, so that its tokens are frequent.
    texts += [" ".join(phrase + [f"x{i}-{j}" for j in range(30)]) for i in range(20)]
    texts += [varied(rng, phrase, i % 3) for i in range(20)]
    # Large sets on both sides of a size where their sketches double in length, some of them not similar enough.
    base = [f"v{i}" for i in range(4096)]
    texts += [varied(rng, base + [f"more{i}"] * (i % 5), 30 * i) for i in range(8)]
    texts += [None, "", " \t ", "One", "one", "one two", "two one", "a b c", "a  b\nc", "a b c a b c"]
    rows = list(enumerate(texts))
    monkeypatch.setattr(ngram_join, "FREQUENT", 6)
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    got = ngram_join.ngram_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = plain_classes(rows)
    assert {x.id: (x.n_shingles, x.component_id) for x in got.collect()} == expected
    assert 20 < len({x for _, x in expected.values()}) < len(rows) - 40


def test_odd_tables(spark):
    schema = "doc_id long, text string, id string, key int"
    assert ngram_join.ngram_classes(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(3, text, "x", 1), (3, text, "x", 1), (None, text, "y", 2), (5, text + " end", "z", None), (9, None, None, None)]
    got = ngram_join.ngram_classes(spark.createDataFrame(rows, schema)).collect()
    assert sorted((x.id or 0, x.component_id) for x in got) == [(0, 3), (3, 3), (3, 3), (5, 3), (9, 9)]
