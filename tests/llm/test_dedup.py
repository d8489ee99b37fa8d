"""Exact, near and passage deduplication on made-up rows, against plain Python."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from churnlake.llm import exact_dedup, line_dedup, near_dedup
from churnlake.llm.storage import work_folder

DOCS = "doc_id long, text string, id string, keep string"
RNG = random.Random(4)


def words(n: int) -> list[str]:
    return ["".join(RNG.choices("abcdefgh", k=5)) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS).drop("id")


def test_exact_dedup_keeps_the_largest_id_of_equal_texts(spark):
    rows = {r.id: r for r in exact_dedup.deduplicate(table(spark, ["Ab", "aB", None, "", "É", "é", "ab "])).collect()}
    assert [(rows[i].keep_id, rows[i].group_size, rows[i].kept) for i in range(7)] == [
        (1, 2, False), (1, 2, True), (3, 2, False), (3, 2, True), (4, 1, True), (5, 1, True), (6, 1, True)]


def test_exact_dedup_compares_bytes_where_digests_collide(spark):
    texts = ["aa", "bb", "aa", "ccc", "bb", "cc"]
    found = exact_dedup.deduplicate(table(spark, texts), digest=lambda text: F.length(text).cast("string"))
    assert {r.id: (r.keep_id, r.group_size) for r in found.collect()} == {
        0: (2, 2), 2: (2, 2), 1: (4, 2), 4: (4, 2), 3: (3, 1), 5: (5, 1)}


def test_exact_dedup_state_outlives_a_call(spark):
    folder = work_folder(spark, "test-state")
    exact_dedup.deduplicate(table(spark, ["a", "b"]), folder=folder).count()
    later = spark.createDataFrame([(7, "A"), (7, "A"), (None, "b")], "doc_id long, text string")
    rows = exact_dedup.deduplicate(later, folder=folder).collect()
    assert len(rows) == 5 and sum(r.kept for r in rows) == 2
    assert {r.keep_id for r in rows} == {7, 1}


def test_empty_tables(spark):
    docs = table(spark, ["a"]).where("false")
    assert exact_dedup.deduplicate(docs).count() == 0
    assert near_dedup.near_duplicates(docs).count() == 0
    assert line_dedup.without_repeats(docs).count() == 0


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def smallest_linked(sets):
    """The smallest document that each one is connected to, from all pairs."""
    leader = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((leader[i], leader[j]))
                leader = [low if x == high else x for x in leader]
    return leader


def edited(base, edits):
    copy = list(base)
    for _ in range(edits):
        copy[RNG.randrange(len(copy))] = words(1)[0]
    return " ".join(copy)


def test_near_duplicates_equal_all_pairs_in_plain_python(spark):
    texts = [None, "", " ", "one two", "One  two", "one two three"]
    for _ in range(12):
        base = words(RNG.choice([8, 40, 300]))
        texts += [edited(base, edits) for edits in (0, 0, 1, 2, 4, 9)]
    sets = [shingles(t) for t in texts]
    rows = {r.id: r for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == smallest_linked(sets)
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(x) for x in sets]
    assert all(r.kept == (r.id == r.component_id) for r in rows.values())


def test_links_between_documents_that_are_no_pivots_are_found(spark, monkeypatch):
    """Copies that are about as unlike as links allow, so that groups hang together by single links."""
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    base = words(200)
    texts = [edited(base, RNG.choice([3, 4, 5])) for _ in range(90)]
    rows = {r.id: r for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    leaders = smallest_linked([shingles(t) for t in texts])
    assert 1 < len(set(leaders)) < len(texts)
    assert [rows[i].component_id for i in range(len(texts))] == leaders


def test_index_keys_meet_for_every_signature_within_the_guaranteed_distance():
    import numpy as np

    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 16, (200, near_dedup.HASHES)).astype(np.uint16)
    other = one.copy()
    for row in other:
        row[rng.choice(near_dedup.HASHES, 2 * near_dedup.CHUNKS - 1, replace=False)] ^= 1
    assert (near_dedup.index_keys(one) == near_dedup.index_keys(other)).any(axis=1).all()


def test_odd_sketches_never_differ_in_more_bits_than_sets_in_members():
    import numpy as np

    rng = np.random.default_rng(2)
    pool = rng.integers(0, 1 << 63, 9000).astype(np.uint64)
    sets = [np.zeros(0, np.uint64)] + [np.unique(rng.choice(pool, size)) for size in (1, 30, 400, 420, 8000, 8500)]
    sketches = near_dedup.odd_sketches(sets)
    for a, one in zip(sketches, sets):
        for b, other in zip(sketches, sets):
            assert np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(one, other))
    assert np.bitwise_count(sketches[0] ^ sketches[2]).sum() >= 28


def test_repeated_passages_go_and_short_phrases_stay(spark):
    passage = " ".join(words(20)) + ". " + " ".join(words(35)) + "."
    own = [" ".join(words(30)) + "." for _ in range(3)]
    texts = [f"{own[0]} {passage}\nShared line.", f"{own[1]}\n{passage} Shared line.", f"{own[2]} Shared line.", None, ""]
    rows = {r.id: r for r in line_dedup.without_repeats(table(spark, texts)).collect()}
    assert rows[0].kept_text == texts[0] and rows[2].kept_text == texts[2]
    assert passage[30:] not in rows[1].kept_text and own[1] in rows[1].kept_text
    (span,) = rows[1].removed
    assert passage in texts[1][span.start : span.end]
    assert rows[3].kept_text is None and rows[4].kept_text == ""


def test_short_lines_and_passages_inside_sentences_go(spark):
    passage, line = " ".join(words(30)), "A short line"
    own = [" ".join(words(12)) for _ in range(4)]
    texts = [f"{own[0]} {passage} {own[1]}.\n{line}.\nEnd", f"{own[2]} {passage.upper()} {own[3]}.\n{line}!\n{line} more", "so " * 90]
    rows = {r.id: r for r in line_dedup.without_repeats(table(spark, texts)).collect()}
    assert rows[0].kept_text == texts[0] and not rows[0].removed
    assert rows[1].kept_text == f"{own[2]}  {own[3]}.\n{line} more" and [x.words for x in rows[1].removed] == [30, 3]
    assert rows[2].kept_text.split() == ["so"] * 25


def plain_removal(texts, width=25):
    """What stays of each text once lines and windows of words that occurred before are gone."""
    lines, windows, kept = set(), {}, []
    for number, text in enumerate(texts):
        gone, start = [False] * len(text), 0
        for line in text.split("\n"):
            form = " ".join(re.findall(r"[^\W_]+", line.lower()))
            end = min(start + len(line) + 1, len(text))
            if form in lines:
                gone[start:end] = [True] * (end - start)
            lines.add(form or None)
            start = end
        found = [(x.start(), x.end(), x[0].lower()) for x in re.finditer(r"[^\W_]+", text)]
        for place in range(len(found) - width + 1):
            first = windows.setdefault(tuple(x[2] for x in found[place : place + width]), (number, place))
            if first[0] != number or place >= first[1] + width:
                start, end = found[place][0], found[place + width - 1][1]
                gone[start:end] = [True] * (end - start)
        kept.append("".join(x for x, y in zip(text, gone) if not y))
    return kept


def test_removed_text_equals_a_plain_comparison_of_all_windows(spark):
    pool = [words(RNG.randrange(20, 70)) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [words(RNG.randrange(0, 15)) + RNG.choice(pool) + RNG.choice(pool)[: RNG.randrange(70)] for _ in range(3)]
        texts.append(RNG.choice(["\n", " ", ". "]).join(RNG.choice([" ", "  ", ", "]).join(x) for x in parts))
    texts += [texts[3], texts[4].upper(), "İ ß " * 30, "ß_ İ " * 30]
    rows = {r.id: r for r in line_dedup.without_repeats(table(spark, texts)).collect()}
    assert [rows[i].kept_text for i in range(len(texts))] == plain_removal(texts)
    for text, row in zip(texts, (rows[i] for i in range(len(texts)))):
        assert sum(x.end - x.start for x in row.removed) == len(text) - len(row.kept_text)
        assert all(x.words == len(re.findall(r"[^\W_]+", text[x.start : x.end])) for x in row.removed)


def test_rows_without_an_id_and_repeated_rows_lose_repeats_too(spark):
    text = " ".join(words(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "own"), (2, "own words")], "doc_id long, text string")
    rows = sorted((r.id or 0, r.kept_text) for r in line_dedup.without_repeats(docs).collect())
    assert rows == [(0, ""), (0, "own"), (1, text), (1, text), (2, "own words")]
