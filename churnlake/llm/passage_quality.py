"""Document quality from passages: multiple-instance learning with gated attention.

Only whole documents have labels. Each passage of a text is encoded, a gated attention layer
weighs the passages, and the weighted sum of their codes gives the document's score. Encoder,
attention and output are fitted together on document labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.labelled import fitting_rows
from churnlake.llm.words import split_words, text_slices

PASSAGE_WORDS = 64
#: Labelled documents that the model is fitted on at most.
FITTING_ROWS = 20_000
CODE, GATE = 16, 8
EPOCHS, RATE, BATCH = 30, 0.01, 256
#: What is measured of a word; a passage has the mean of each over its words.
WORD_PATTERNS = (r"[#$%&*<>|]", r"!", r"[.,;:?]$", r"[0-9]", r"^\p{Lu}", r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$", r"^[^\p{L}]+$", r"[@/\\{}=_]")
N_FEATURES = len(WORD_PATTERNS) + 6


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and how many passages each text has.

    A passage is 64 words in a row, whatever is left at the end included. A text without words has
    one passage of zeros.
    """
    words = split_words(texts)
    counts = words.counts()
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    first = np.cumsum(passages) - passages
    total = int(passages.sum())
    if not len(words.codes):
        return np.zeros((total, N_FEATURES)), passages
    in_text = np.arange(len(words.codes)) - words.starts()[words.row]
    passage = first[words.row] + in_text // PASSAGE_WORDS
    size = np.maximum(np.bincount(passage, minlength=total), 1)
    length = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    measured = [np.minimum(length, 30) / 10, (length > 20) * 1.0]
    measured += [pc.match_substring_regex(words.vocabulary, x).to_numpy(zero_copy_only=False) * 1.0 for x in WORD_PATTERNS]
    columns = [np.bincount(passage, weights=x[words.codes], minlength=total) / size for x in measured]
    again = np.zeros(len(words.codes))
    again[1:] = (words.codes[1:] == words.codes[:-1]) & (passage[1:] == passage[:-1])
    _, new = np.unique(passage * len(words.vocabulary) + words.codes, return_index=True)
    _, new_in_text = np.unique(words.row * len(words.vocabulary) + words.codes, return_index=True)
    columns += [
        np.bincount(passage, weights=again, minlength=total) / size,
        np.bincount(passage[new], minlength=total) / size,
        np.bincount(passage[new_in_text], minlength=total) / size,
        np.log1p(np.bincount(passage, minlength=total)) / 4,
    ]
    return np.column_stack(columns), passages


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model: dict[str, np.ndarray], passages: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of documents whose passages lie one after another."""
    starts, doc = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
    x = (passages - model["mean"]) / model["scale"]
    code = np.tanh(x @ model["encode"] + model["encode_bias"])
    content, gate = np.tanh(code @ model["content"]), sigmoid(code @ model["gate"])
    energy = (content * gate) @ model["weigh"]
    power = np.exp(energy - np.maximum.reduceat(energy, starts)[doc])
    attention = power / np.add.reduceat(power, starts)[doc]
    pooled = np.add.reduceat(attention[:, None] * code, starts)
    score = sigmoid(pooled @ model["out"] + model["out_bias"])
    return {"doc": doc, "x": x, "code": code, "content": content, "gate": gate, "attention": attention, "pooled": pooled, "score": score}


def gradients(model: dict[str, np.ndarray], run: dict[str, np.ndarray], label: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy, by the chain rule through attention and encoder."""
    miss = (run["score"] - label) / len(label)
    doc, code, attention = run["doc"], run["code"], run["attention"]
    to_pooled = miss[:, None] * model["out"]
    gain = ((code - run["pooled"][doc]) * to_pooled[doc]).sum(1) * attention
    to_content = gain[:, None] * model["weigh"] * run["gate"] * (1 - run["content"] ** 2)
    to_gate = gain[:, None] * model["weigh"] * run["content"] * run["gate"] * (1 - run["gate"])
    to_code = attention[:, None] * to_pooled[doc] + to_content @ model["content"].T + to_gate @ model["gate"].T
    to_code *= 1 - code**2
    return {
        "out": run["pooled"].T @ miss, "out_bias": miss.sum(keepdims=True),
        "weigh": (run["content"] * run["gate"]).T @ gain,
        "content": code.T @ to_content, "gate": code.T @ to_gate,
        "encode": run["x"].T @ to_code, "encode_bias": to_code.sum(0),
    }


def fit(passages: np.ndarray, counts: np.ndarray, label: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Fit by Adam on documents given by their passages one after another."""
    rng = np.random.default_rng(seed)
    model = {
        "mean": passages.mean(0), "scale": passages.std(0) + 1e-3,
        "encode": rng.normal(0, 0.3, (passages.shape[1], CODE)), "encode_bias": np.zeros(CODE),
        "content": rng.normal(0, 0.3, (CODE, GATE)), "gate": rng.normal(0, 0.3, (CODE, GATE)),
        "weigh": rng.normal(0, 0.3, GATE), "out": rng.normal(0, 0.3, CODE), "out_bias": np.zeros(1),
    }
    starts = np.cumsum(counts) - counts
    first, second, step = {}, {}, 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(counts))
        for chosen in np.array_split(order, max(1, len(order) // BATCH)):
            size = counts[chosen]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            run = forward(model, passages[np.repeat(starts[chosen], size) + within], size)
            step += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for name, slope in gradients(model, run, label[chosen]).items():
                slope = slope + 1e-4 * model[name]
                first[name] = 0.9 * first.get(name, 0) + 0.1 * slope
                second[name] = 0.999 * second.get(name, 0) + 0.001 * slope**2
                model[name] = model[name] - rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    return model


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", text: str = "text") -> dict[str, np.ndarray] | None:
    """A model from labelled documents that are not held out; None without any."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            values, counts = passage_features(part.column("text"))
            ends = np.concatenate([[0], np.cumsum(counts)]) * N_FEATURES
            cells = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel(), pa.float32()))
            yield pa.RecordBatch.from_arrays([part.column("id"), cells, part.column("label")], names=["id", "cells", "label"])

    rows = fitting_rows(docs.select(id_column, F.col(text).alias("text")), labels, label, FITTING_ROWS, id_column)
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(encode, f"id {kind}, cells array<float>, label double").toArrow().sort_by("id")
    if not found.num_rows:
        return None
    cells = found.column("cells").combine_chunks()
    counts = pc.list_value_length(cells).to_numpy() // N_FEATURES
    values = cells.flatten().to_numpy().reshape(-1, N_FEATURES).astype(float)
    return fit(values, counts, found.column("label").to_numpy())


def score(docs: DataFrame, model: dict[str, np.ndarray] | None, text: str = "text", keep_text: bool = False) -> DataFrame:
    """`docs` with `score` from 0 to 1, by default in place of the text.

    Empty and null texts are scored as one empty passage. Without a model every score is 0.5.
    """
    kept = [x for x in docs.columns if x.lower() != "score" and (keep_text or x != text)]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            if model is None:
                scores = np.full(part.num_rows, 0.5)
            else:
                scores = forward(model, *passage_features(part.column(text)))["score"]
            yield pa.RecordBatch.from_arrays([*(part.column(x) for x in kept), pa.array(scores)], names=[*kept, "score"])

    fields = ", ".join(f"`{x}` {docs.schema[x].dataType.simpleString()}" for x in kept)
    return docs.mapInArrow(rate, f"{fields}, score double")
