"""Probable duplicates are found by planted typing errors. All people are made up for the test."""

from __future__ import annotations

import random

from churnlake.plans import linkage

SCHEMA = "id long, email string, address string"


def people(rng: random.Random, count: int) -> list[tuple]:
    def name() -> str:
        return "".join(rng.choice("abcdefghiklmnoprstuvwz") for _ in range(7))

    return [
        (i, f"{name()}.{name()}@example.com", f"{rng.randrange(10**5)} {name()} Street\n{name()}ton, OH {rng.randrange(10**5):05}")
        for i in range(1, count + 1)
    ]


def misspelt(rng: random.Random, text: str) -> str:
    at = rng.randrange(len(text) - 1)
    return text[:at] + text[at + 1] + text[at] + text[at + 2 :] if rng.random() < 0.5 else text[:at] + text[at + 1 :]


def test_planted_errors_are_found(spark):
    rng = random.Random(3)
    rows = people(rng, 800)
    twins = [(-i, misspelt(rng, email), misspelt(rng, address)) for i, email, address in rows[::4]]
    # An address of a shared mailbox and missing fields say nothing about who a record is.
    shared = [(10_000 + i, "office@example.com", address) for i, _, address in people(rng, 120)]
    empty = [(20_000, None, None), (20_001, None, None), (20_002, "n/a", ""), (20_003, "n/a", "")]
    found = linkage.probable_duplicates(spark.createDataFrame(rows + twins + shared + empty, SCHEMA)).collect()
    pairs = {(x.a, x.b) for x in found}
    right = {(i, -i) for i, *_ in twins}
    assert len(pairs) == len(found) and all(0.5 <= x.match_probability <= 1 for x in found)
    assert len(pairs & right) >= 0.9 * len(right) and len(pairs & right) >= 0.9 * len(pairs)


def test_a_large_group_of_copies_is_paired_with_its_first_record(spark):
    rng = random.Random(4)
    rows = people(rng, 100)
    copies = [(1_000 + i, *rows[0][1:]) for i in range(200)]
    found = linkage.probable_duplicates(spark.createDataFrame(rows + copies, SCHEMA)).collect()
    assert {(x.a, x.b) for x in found} == {(1, x) for x, *_ in copies}


def test_few_records(spark):
    assert linkage.probable_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert linkage.probable_duplicates(spark.createDataFrame([(1, None, "x")], SCHEMA)).count() == 0
