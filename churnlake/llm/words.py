"""Words of whole texts, split for an Arrow batch at a time.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text of about this many bytes is worked on at once, so memory does not follow batch sizes.
SLICE_BYTES = 8 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches' rows in pieces of about SLICE_BYTES of text; one long text stays whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(int(start), int(end - start))


@dataclass
class Words:
    """The words of several texts in order: `codes[i]` indexes `vocabulary`, `row[i]` the text."""

    codes: np.ndarray
    row: np.ndarray
    vocabulary: pa.Array
    rows: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def starts(self) -> np.ndarray:
        """Index of the first word of each text."""
        counts = self.counts()
        return np.cumsum(counts) - counts


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts (null: none) into words; `lower` turns A-Z, and nothing else, into a-z."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, row = lists.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    filled = pc.greater(pc.binary_length(flat), 0)
    encoded = flat.filter(filled).dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return Words(codes, row[filled.to_numpy(zero_copy_only=False)], encoded.dictionary, len(texts))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every batch and process."""
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def window_hashes(hashes: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of `width` words within one text, and the index of its first word."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(hashes) - width + 1
    out = np.zeros(last, np.uint64)
    for offset in range(width):
        out = mix(out + hashes[offset : offset + last])
    first = np.flatnonzero(row[:last] == row[width - 1 :])
    return out[first], first
