"""Byte-level BPE encoding and decoding of whole corpora.

Texts up to `chunk_chars` are encoded as they are. Longer ones are cut into overlapping chunks
that different tasks split into pre-tokens. Matching depends only on the text ahead, so once two
neighbouring chunks share a pre-token boundary they agree from there on; the text is cut at the
first such boundary of each overlap that follows no white space, and the pieces are encoded apart. After
white space a cut could change the pre-tokens before it: blanks at the end of a piece stay together, while
before a letter the last one is split off. Where an overlap has no such boundary (one run of letters or
blanks longer than the overlap), the text is encoded whole.
Decoding joins the raw bytes of the tokens, so it returns the exact text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.llm.storage import written

#: How a text is split before merging, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's White_Space characters, which the encoder's own \s means.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BOUNDARIES = regex.compile(
    PATTERN.replace(r"[^\s", "[^" + BLANKS).replace(r"\S", f"[^{BLANKS}]").replace(r"\s", f"[{BLANKS}]")
)
#: So many texts are encoded at a time.
SLICE_ROWS = 512
BLANK = regex.compile(f"[{BLANKS}]")


@lru_cache(maxsize=2)
def encoding(ranks_file: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file: base64 token and rank on each line."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _shared_ranks(docs: DataFrame, ranks_path: str):
    """The rank file (about a megabyte) as a broadcast, so that workers need no copy of it."""
    with open(ranks_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _with_column(frame: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    kept = [field for field in frame.schema.fields if field.name.lower() != name.lower()]
    return T.StructType([*kept, T.StructField(name, kind)])


def _append(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [field for field in batch.schema.names if field.lower() != name.lower()]
    return pa.RecordBatch.from_arrays([*(batch.column(x) for x in kept), values], names=[*kept, name])


def _encoded(docs: DataFrame, ranks, text: str, ids: str) -> DataFrame:
    """Encode each row's text in place, as one piece."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                tokens = [encoder.encode_ordinary(x or "") for x in part.column(text).to_pylist()]
                yield _append(part, ids, pa.array(tokens, pa.list_(pa.int32())))

    return docs.mapInArrow(encode, _with_column(docs, ids, T.ArrayType(T.IntegerType())))


def _boundaries(chunks: DataFrame, overlap: int) -> DataFrame:
    """Per chunk, the pre-token ends within its first and last `overlap` characters.

    An end at the very end of a chunk may depend on the text after it and does not count, nor does one
    after white space. The start of a chunk counts if the chunk before agrees.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for start, chunk in zip(batch.column("start").to_pylist(), batch.column("chunk").to_pylist()):
                ends = [m.end() for m in BOUNDARIES.finditer(chunk)]
                ends = [x for x in ends if x < len(chunk) and not BLANK.match(chunk, x - 1)]
                heads.append([start + x for x in [0, *ends] if x <= overlap])
                tails.append([start + x for x in ends if x >= len(chunk) - overlap])
            points = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("start"), pa.array(heads, points), pa.array(tails, points)],
                names=["doc", "start", "head", "tail"],
            )

    return chunks.mapInArrow(split, "doc long, start long, head array<long>, tail array<long>")


def piece_starts(long_texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Where to cut each long text (`doc`, `text`): `cuts`, ascending from 0, all true boundaries."""
    chunks = long_texts.select(
        "doc", "text", F.explode(F.expr(f"sequence(0L, greatest(length(text) - {overlap} - 1, 0L), {chunk_chars}L)")).alias("start")
    ).select("doc", "start", F.expr(f"substring(text, int(start) + 1, {chunk_chars + overlap})").alias("chunk"))
    in_text = Window.partitionBy("doc").orderBy("start")
    agreed = F.array_min(F.array_intersect(F.lag("tail").over(in_text), "head"))
    return (
        _boundaries(chunks.repartition("doc", "start"), overlap)
        .select("doc", "start", agreed.alias("cut"))
        .groupBy("doc")
        .agg(
            F.array_sort(F.collect_list("cut")).alias("cuts"),
            F.count_if((F.col("start") > 0) & F.col("cut").isNull()).alias("apart"),
        )
        .select(
            "doc",
            F.when(F.col("apart") == 0, F.concat(F.array(F.lit(0).cast("long")), "cuts"))
            .otherwise(F.array(F.lit(0).cast("long")))
            .alias("cuts"),
        )
    )


def encode(
    docs: DataFrame,
    ranks_path: str,
    text: str = "text",
    ids: str = "token_ids",
    chunk_chars: int = 65_536,
    overlap: int = 1_024,
) -> DataFrame:
    """`docs` with the token ids of the whole text, without special tokens.

    A null or empty text gets an empty list. Repeated rows are encoded each; an empty table stays
    empty. A column that already has the name `ids` is replaced.
    """
    ranks = _shared_ranks(docs, ranks_path)
    is_long = F.coalesce(F.length(text) > chunk_chars, F.lit(False))
    short = _encoded(docs.where(~is_long), ranks, text, ids)
    rows = written(
        docs.where(is_long).select(F.monotonically_increasing_id().alias("doc"), F.struct(*docs.columns).alias("row")),
        "long-texts",
    )
    texts = rows.select("doc", F.col("row")[text].alias("text"))
    pieces = (
        texts.join(piece_starts(texts, chunk_chars, overlap), "doc")
        .select("doc", "text", "cuts", F.posexplode("cuts").alias("no", "start"))
        .select(
            "doc",
            "no",
            F.expr("substring(text, int(start) + 1, int(coalesce(get(cuts, no + 1), length(text)) - start))").alias("piece"),
        )
        .repartition("doc", "no")
    )
    whole = (
        _encoded(pieces, ranks, "piece", "piece_ids")
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list(F.struct("no", "piece_ids"))).alias("parts"))
        .select("doc", F.flatten("parts.piece_ids").alias("found"))
    )
    long = rows.join(whole, "doc").select("row.*", "found")
    return short.unionByName(long.drop(ids).withColumnRenamed("found", ids))


def decode(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """`encoded` with the bytes that its ids stand for (null ids: no bytes)."""
    ranks = _shared_ranks(encoded, ranks_path)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts = [encoder.decode_bytes(x or []) for x in part.column(ids).to_pylist()]
                yield _append(part, to, pa.array(texts, pa.binary()))

    return encoded.mapInArrow(join, _with_column(encoded, to, T.BinaryType()))
