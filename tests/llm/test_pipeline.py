"""Pipeline stages on odd rows, and mixing of rare categories. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

import corpus_pipeline
from churnlake.llm import mixing

RNG = random.Random(2)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, copies string, id string, Score string"


def text(size: int) -> str:
    return " ".join("".join(RNG.choices("abcdefg", k=5)) for _ in range(size))


def test_stages_keep_columns_and_drop_repeated_rows(spark, tmp_path):
    texts = [text(30) for _ in range(20)]
    rows = [(i, t, "en", "web", len(t), "a", "b", "c", "d") for i, t in enumerate(texts)]
    odd = [(None, texts[0], None, None, None, "a", "b", "c", "d"), (None, text(9), "en", "web", 1, None, None, None, None), (90, None, "en", "web", 0, *"abcd")]
    docs = spark.createDataFrame(rows + rows + odd, SCHEMA)
    spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.good_documents(spark, docs, str(tmp_path)).columns == docs.columns
    once = corpus_pipeline.distinct_documents(spark, docs, str(tmp_path))
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in once.collect()) == [*((False, i) for i in range(20)), (False, 90), (True, 0)]
    unlike = corpus_pipeline.unlike_documents(spark, once, str(tmp_path))
    assert unlike.count() == 22 and unlike.columns == docs.columns
    mixed = corpus_pipeline.mixed_documents(spark, unlike, str(tmp_path))
    assert mixed.columns == docs.columns and {r.copy for r in mixed.collect()} <= {"a", None}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_a_rare_category_is_repeated_within_bounds_however_large_the_corpus():
    for size in (10**4, 10**8, 10**12):
        cells = pd.DataFrame({"source": ["web", "books", "rare"], "lang": ["en", "en", "xx"], "topic": [0, 1, 0], "tokens": [size, size // 2, 10]})
        tokens = cells["tokens"].to_numpy(float)
        targets = {margin: mixing.tempered(cells, margin) for margin in mixing.MARGINS}
        weight = mixing.rake(cells, targets, most=mixing.MAX_COPIES * tokens / (mixing.RATE * tokens.sum()))
        uses = mixing.RATE * tokens.sum() * weight / tokens
        assert uses.max() <= mixing.MAX_COPIES * (1 + 1e-9)
        assert np.isclose(weight.sum(), 1)
