"""Web archives: a deterministic sharded WARC writer and its reader.

Records are ordered by id and numbered; a fixed number of them makes a shard, whatever the cluster's
size, and one task writes a shard. Within it a new file begins once the current one has reached the
wanted compressed size. Each record is a gzip member of its own. Files are written under temporary
names and renamed when complete; the manifest, written last, lists the files that count. A task that
runs again writes the same bytes under the same names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.storage import file_system, written

SHARD_RECORDS = 4_096
FILE_BYTES = 1 << 30
#: Deterministic archives need a stated time; it is the same for all records of a call.
WRITTEN_AT = "2026-01-01T00:00:00Z"
MANIFEST = "file string, records long, bytes long, sha256 string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, at: str) -> bytes:
    """One compressed record. A revisit has the response's HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    lines += [f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {at}"]
    lines += [f"WARC-Target-URI: {' '.join(url.split())}"] if url and url.strip() else []
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>"]
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def as_revisit(response: bytes, refers_to: str) -> bytes:
    """The record of the same page that refers to another page's response instead of repeating it."""
    headers, block = next(records_of(io.BytesIO(response)))
    payload = block.partition(b"\r\n\r\n")[2]
    page = page_of(headers, "warc-record-id")
    return record(page, headers.get("warc-target-uri"), payload, refers_to, headers["warc-date"])


def page_of(headers: dict[str, str], name: str) -> str | None:
    return headers[name][len("<urn:page:") : -1] or None if name in headers else None


def _facts(pages: DataFrame, id_column: str, url: str, payload: str) -> DataFrame:
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    return pages.select(
        F.col(id_column).alias("id"), F.col(url).alias("url"), body.alias("payload"),
        F.unhex(F.sha1(body)).alias("sha1"), F.octet_length(body).alias("size"),
    )


def plan(facts: DataFrame, shard_records: int, min_revisit_bytes: int) -> DataFrame:
    """Per distinct (id, sha1, size): its shard, and the response it refers to if it is a revisit."""
    rows = facts.select("id", "sha1", "size").distinct()
    first = rows.where(F.col("size") >= min_revisit_bytes).groupBy("sha1", "size").agg(F.min("id").alias("first"))
    tasks = max(2, facts.sparkSession.sparkContext.defaultParallelism)
    ordered = written(
        rows.repartitionByRange(tasks, "id", "sha1").sortWithinPartitions("id", "sha1", "size")
        .withColumn("line", F.monotonically_increasing_id()),
        "page-order",
    )
    part, in_part = F.shiftright("line", 33), F.col("line").bitwiseAND((1 << 33) - 1)
    counts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return (
        ordered.withColumn("part", part).join(F.broadcast(offsets), "part")
        .join(first, ["sha1", "size"], "left")
        .select(
            "id", "sha1", "size", F.floor((F.col("before") + in_part) / shard_records).alias("shard"),
            F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to"),
        )
    )


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url: str = "url", payload: str = "html",
    shard_records: int = SHARD_RECORDS, file_bytes: int = FILE_BYTES, min_revisit_bytes: int = 0, at: str = WRITTEN_AT,
) -> DataFrame:
    """Write one record per row below `folder` and return the manifest of the files.

    A null payload is an empty one; a null url is left out. Of equal payloads of at least
    `min_revisit_bytes`, the row with the smallest id is the response and the others revisit it. Rows
    without an id are responses where no row with one has their payload. Rows that repeat id and payload
    are all written. An empty table gives an empty manifest.
    """
    facts = _facts(pages, id_column, url, payload)
    planned = plan(facts, shard_records, min_revisit_bytes).withColumnsRenamed({"id": "own", "sha1": "own_sha1", "size": "own_size"})
    planned = planned.withColumn("refers_to", F.when(F.col("own").isNull(), None).otherwise(F.col("refers_to").cast("string")))
    same = F.col("id").eqNullSafe(F.col("own")) & (F.col("sha1") == F.col("own_sha1")) & (F.col("size") == F.col("own_size"))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = zip(*(part.column(x).to_pylist() for x in ("page", "url", "payload")))
                records = [record(*row, None, at) for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("sha1"), part.column("size"), pa.array(records, pa.binary())],
                    names=["id", "sha1", "size", "record"],
                )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root)
        files: list[tuple[str, int, int, str]] = []
        shard = number = records = size = 0
        out = None

        def close() -> None:
            out.close()
            name = f"part-{shard:07d}-{number:04d}.warc.gz"
            store.move(temporary, f"{root}/{name}")
            files.append((name, records, size, seen.hexdigest()))

        for batch in batches:
            columns = (batch.column("shard").to_pylist(), batch.column("refers_to").to_pylist(), batch.column("record"))
            for own, refers_to, data in zip(*columns):
                if out and (own != shard or size >= file_bytes):
                    close()
                    out, number = None, number + 1 if own == shard else 0
                if not out:
                    shard, records, size, seen = own, 0, 0, hashlib.sha256()
                    temporary = f"{root}/.{uuid4().hex}.part"
                    out = store.open_output_stream(temporary, compression=None)
                data = data.as_py() if refers_to is None else as_revisit(data.as_py(), refers_to)
                out.write(data)
                seen.update(data)
                records, size = records + 1, size + len(data)
        if out:
            close()
        columns = list(zip(*files)) or [[], [], [], []]
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names=["file", "records", "bytes", "sha256"])

    kind = facts.schema["id"].dataType.simpleString()
    composed = facts.select("id", F.col("id").cast("string").alias("page"), "url", "payload", "sha1", "size").mapInArrow(
        compose, f"id {kind}, sha1 binary, size int, record binary"
    )
    placed = composed.join(planned, same).select("shard", "id", "sha1", "refers_to", "record")
    manifest = placed.repartition("shard").sortWithinPartitions("shard", "id", "sha1").mapInArrow(write, MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def records_of(stream: pa.NativeFile | io.BytesIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, one at a time."""
    inflate, parts = zlib.decompressobj(31), []
    while chunk := stream.read(1 << 20):
        while chunk:
            parts.append(inflate.decompress(chunk))
            chunk = inflate.unused_data
            if inflate.eof:
                head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
                lines = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
                headers = {name.lower(): value for name, _, value in lines}
                yield headers, rest[: int(headers["content-length"])]
                inflate, parts = zlib.decompressobj(31), []


def read_archives(manifest: DataFrame, folder: str, id_type: str = "long", payload: bool = True) -> DataFrame:
    """One row per record of the manifest's files.

    `payload_bytes` and `payload_digest` describe the full payload, of revisits too. A payload that does
    not match its digest stops the job.
    """
    names = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{file}", compression=None) as stream:
                    for headers, block in records_of(stream):
                        http, _, body = block.partition(b"\r\n\r\n")
                        stated = headers["warc-payload-digest"].removeprefix("sha1:")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        if headers["warc-type"] == "response" and (digest(body) != stated or len(body) != size):
                            raise ValueError(f"{file}: the payload of {headers['warc-record-id']} is damaged")
                        own, to = page_of(headers, "warc-record-id"), page_of(headers, "warc-refers-to")
                        rows.append((own, headers.get("warc-target-uri"), headers["warc-type"], to, size, stated, body if payload else None))
                        if len(rows) == 256:
                            yield batch_of(rows)
                            rows = []
                if rows:
                    yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

    typed: list[Column] = [F.col(x).cast(id_type).alias(x) if x in ("id", "refers_to") else F.col(x) for x in names]
    # A stated number of tasks: otherwise Spark merges so short a list into one task, which would read everything.
    return (
        manifest.select("file").repartition(max(manifest.count(), 1))
        .mapInArrow(read, "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")
        .select(*typed)
    )
