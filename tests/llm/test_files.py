"""Token ids, token files, web archives, mixing and the pipeline: exact round trips and shares."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from churnlake.llm import bpe, mixing, token_scan, warc
from churnlake.llm.queries import ranks_path
from churnlake.llm.storage import file_system, work_folder


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    texts = [None, "", "it's  12 é　ß \x1c\x1c x " * 60, " " * 1_000, "a" * 900 + "  \n\n b" * 40, "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, TOKEN_IDS int")
    encoder = bpe.encoding(open(ranks_path(), "rb").read())
    for chunk, overlap in ((65_536, 1_024), (100, 20)):
        encoded = bpe.encode(docs, ranks_path(), chunk_chars=chunk, overlap=overlap)
        rows = {r.doc_id: r for r in bpe.decode(encoded, ranks_path()).collect()}
        for i, text in enumerate(texts):
            assert rows[i].token_ids == encoder.encode_ordinary(text or "") and rows[i].decoded.decode() == (text or "")


def test_blank_lines_around_a_chunk_start_keep_their_ids(spark):
    texts = ["ab " * 30 + "c" * shift + blank + "cd ef" * 40 for shift in range(20) for blank in ("\n\n", " \n", "\u3000\u3000")]
    encoder = bpe.encoding(open(ranks_path(), "rb").read())
    encoded = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks_path(), chunk_chars=100, overlap=20)
    for row in encoded.collect():
        assert row.token_ids == encoder.encode_ordinary(row.text)


@pytest.mark.parametrize("block", [2, 6, 1 << 20])
def test_token_scan_finds_documents_across_blocks(spark, block):
    folder = work_folder(spark, "test-tokens")
    store, root = file_system(folder)
    store.create_dir(root)
    lengths = {"a": [3, 0, 9, 1], "b": [0], "c": []}
    for name, sizes in lengths.items():
        ids = [x for n in sizes for x in [*range(1, n + 1), 99]]
        with store.open_output_stream(f"{root}/{name}") as out:
            out.write(np.array([*ids, 5], "<u2").tobytes() if name != "c" else b"")
    sizes = [(f"{folder}/{name}", 2 * (sum(n) + len(n) + 1) if n else 0) for name, n in lengths.items()]
    found = token_scan.document_lengths(spark.createDataFrame(sizes, "path string, bytes long"), 99, block_bytes=block).collect()
    assert sorted((r.path[-1], r.position, r.n_tokens) for r in found) == [(k, i, n) for k, v in lengths.items() for i, n in enumerate(v)]


def test_archives_round_trip_and_are_deterministic(spark):
    pages = spark.createDataFrame(
        [(3, "u", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "v\r\nw", None), (5, "x", ""), (4, "y", "a\r\n\r\nb" * 500), (None, "z", "own")],
        "page_id long, url string, html string")
    manifests = []
    for tasks in (2, 5):
        folder = work_folder(spark, "test-archives")
        manifest = warc.write_archives(pages.repartition(tasks), folder, shard_records=4, file_bytes=300)
        manifests.append(sorted(map(tuple, manifest.collect())))
        rows = {r.id: r for r in warc.read_archives(manifest, folder).collect()}
        assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
            1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 2), None: ("response", None)}
        for page in pages.collect():
            data = (page.html or "").encode()
            row = rows[page.page_id]
            assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert row.record_type == "revisit" or row.payload == data
    assert manifests[0] == manifests[1] and len(manifests[0]) > 2


def test_raking_meets_all_margins():
    rng = np.random.default_rng(1)
    cells = pd.DataFrame([(s, l, t, int(rng.integers(1, 99))) for s in ("a", None) for l in "xyz" for t in (0, 1)], columns=["source", "lang", "topic", "tokens"])
    targets = {"source": {"a": 0.3, None: 0.7}, "lang": {"x": 0.5, "y": 0.25, "z": 0.25}, "topic": {0: 0.4, 1: 0.6}}
    weight = pd.Series(mixing.rake(cells, targets))
    assert weight[cells["source"] == "a"].sum() == pytest.approx(0.3)
    assert weight[cells["lang"] == "x"].sum() == pytest.approx(0.5) and weight[cells["topic"] == 1].sum() == pytest.approx(0.6)


def test_rare_categories_do_not_thin_out_the_others(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(list("abcdefghijklmnop"), 50)), "web" if i % 3 else "books", "en") for i in range(2_000)]
    rare = (2_000, "ten words of the only document that its source has", "notes", "en")
    schema = "doc_id long, text string, source string, lang string"
    for extra in ([], [rare]):
        found = mixing.mix_sources(spark.createDataFrame(rows + extra, schema)).toPandas()
        used = (found["copies"] * found["n_tokens"]).groupby(found["source"]).sum() / found["n_tokens"].sum()
        assert used[["web", "books"]].sum() == pytest.approx(mixing.RATE, abs=0.05)
        assert (found["sampled"] == (found["copies"] > 0)).all() and found["probability"].between(0, 1).all()
    share = mixing.tempered(found.rename(columns={"n_tokens": "tokens"}), "source")["notes"]
    assert used["notes"] == pytest.approx(mixing.RATE * share, abs=10 / found["n_tokens"].sum())


def test_pipeline_keeps_columns_and_drops_copies(spark, sf001):
    good = "The of and was here to be with some more words that differ each time {} indeed."
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    extra = spark.createDataFrame([(10**9 + i, good.format(i // 2), None, None, None) for i in range(4)], docs.schema)
    docs = docs.unionByName(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        if name == "exact_dedup":
            assert kept.where("doc_id >= 1000000000").select("text").distinct().count() == kept.where("doc_id >= 1000000000").count()
        docs = corpus_pipeline.written(kept, name)
    assert "token_ids" in corpus_pipeline.STAGES[-1][1](spark, docs, sf001).columns
