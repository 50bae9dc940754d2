"""Deterministic WARC archives of pages, written by range and rolled by compressed size.

Pages with equal payloads are stored once: the one with the smallest id is the response, the
others are revisit records that name it. Headers, record ids and digests are made from the
rows, so the same pages always give the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from quayside.llm.files import attempt_name, storage, write_file

MANIFEST = "part int, number int, file string, n_records long, n_bytes long"
RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, date: str, copy: bool, refers_to: int | None) -> bytes:
    """One compressed record. A revisit keeps the HTTP header, which states the payload's length, and drops the payload."""
    digest = base32_digest(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if not copy:
        block += payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:page:{page_id}"
    fields = {
        "WARC-Type": "revisit" if copy else "response", "WARC-Record-ID": record_id(page_id, digest), "WARC-Date": date, "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{base32_digest(block)}", "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if copy:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to, digest)}
        if refers_to is not None:
            fields["Refers-To-Page-ID"] = str(refers_to)
    fields["Content-Length"] = str(len(block))
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # 31: a gzip member of its own
    return packer.compress(header.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(source: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in an open archive."""
    with gzip.GzipFile(fileobj=source) as archive:
        while version := archive.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            fields = {}
            while (line := archive.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = archive.read(int(fields["Content-Length"]))
            if archive.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut off")
            yield fields, block


def write_archives(pages: DataFrame, folder: str, date: str, file_bytes: int = 32 << 20, least_revisit: int = 0) -> DataFrame:
    """Write one record per page in ascending page order; the manifest, one row a file.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. A null html is
    an empty payload. Payloads of fewer than ``least_revisit`` bytes are always stored. Rows
    that repeat both id and payload revisit their own id. A null id is stored last and refers
    to any copy that has an id. Files close at ``file_bytes`` compressed bytes and belong to the
    archive only if the manifest, which is written last, names them.

    Where a page has an earlier copy, a small note with that copy's id is sorted in front of
    it; the html itself is shuffled once, by range.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digest = F.unhex(F.sha1(F.encode("html", "UTF-8")))
    keyed = rows.where(F.octet_length("html") >= least_revisit).select("page_id", digest.alias("digest"))
    firsts = keyed.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1 and first_id is not null").drop("copies")
    notes = keyed.join(firsts, "digest").where("page_id is null or page_id > first_id").select(
        "page_id", "digest", F.lit(0).alias("kind"), "first_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    stream = rows.select("page_id", digest.alias("digest"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("first_id"), "url", "html").unionByName(notes)
    order = [F.asc_nulls_last("page_id"), "digest", "kind"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, count, size = TaskContext.get().partitionId(), 0, 0, 0
        held: list[bytes] = []
        last: tuple[int | None, bytes] | None = None
        refers_to: int | None = None

        def close() -> pa.RecordBatch:
            write_file(folder, name := attempt_name(f"pages-{part:06d}-{number:06d}", ".warc.gz"), b"".join(held))
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in (pa.scalar(part, pa.int32()), pa.scalar(number, pa.int32()), name, count, size)], ["part", "number", "file", "n_records", "n_bytes"])

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    key = (row["page_id"], row["digest"])
                    if row["kind"] == 0:
                        last, refers_to = key, row["first_id"]
                        continue
                    payload = row["html"].encode()
                    copy = key == last and len(payload) >= least_revisit
                    held.append(record(row["page_id"], row["url"], payload, date, copy, refers_to if copy else None))
                    if not copy:
                        last, refers_to = key, row["page_id"]
                    count, size = count + 1, size + len(held[-1])
                    if size >= file_bytes:
                        yield close()
                        number, count, size = number + 1, 0, 0
                        held.clear()
        if held:
            yield close()

    stream.repartitionByRange(order[0]).sortWithinPartitions(*order).mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives that the manifest names.

    Digest and length of a response are taken from its payload, those of a revisit from its
    headers. ``payload`` is null for revisits and without ``with_payload``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        number = lambda text: int(text) if text is not None else None
        for batch in batches:
            for file in batch.column("file").to_pylist():
                system, path = storage(folder)
                rows: list[dict] = []
                held = 0
                with system.open_input_stream(f"{path}/{file}", compression=None) as source:
                    for fields, block in read_records(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        copy = fields["WARC-Type"] == "revisit"
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if not copy and base32_digest(payload) != digest:
                            raise ValueError(f"{file}: payload of {fields['WARC-Record-ID']} doesn't match its digest")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if copy else len(payload)
                        rows.append({
                            "page_id": number(fields.get("Page-ID")), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "payload_digest": digest,
                            "payload_bytes": size, "refers_to": number(fields.get("Refers-To-Page-ID")), "payload": payload if with_payload and not copy else None,
                        })
                        held += len(block)
                        if held > 4 << 20 or len(rows) >= 4096:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # named, or Spark would read all files in one task
    return manifest.select("file").repartition(tasks, "file").mapInArrow(read, RECORD)
