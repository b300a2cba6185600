"""Web archives that store a repeated payload once.

Only headers are shuffled to find repeats: among records with the same payload
digest one stays a response, and the others become revisit records that refer to
it. Archives are gzip files with one member per record (WARC 1.1), so any record
can be read from its place on.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.files import new_file, one_file_per_task, open_file, saved, slices
from tarmac.session import fresh_dir

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Record ids are UUIDs whose first half is this number and whose second half is the page's id.
_SPACE = uuid.uuid5(uuid.NAMESPACE_URL, "tarmac:page").int >> 64 << 64
_RECORD = "record_type string, page_id long, url string, refers_to long, payload binary, header_digest string"


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_SPACE | page_id & (1 << 64) - 1)}>"


def _page_id(record_id: str | None) -> int | None:
    if record_id is None:
        return None
    low = uuid.UUID(record_id[10:-1]).int & (1 << 64) - 1
    return low - (low >> 63 << 64)


def _clean(value: str | None) -> str:
    return " ".join((value or "").split()) or "about:blank"


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Pages with their payload, its digest, and ``refers_to``: the page that keeps an equal payload.

    The page with the largest id keeps it. Payloads below ``min_bytes`` are never
    referred to. A null payload is empty; a page without an id refers to none.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    # The second digest keeps apart texts that were made to share a SHA-1.
    keyed = records.withColumn("key", F.when(F.col("size") >= min_bytes, F.concat("digest", F.sha2("payload", 256))))
    kept = keyed.where("key is not null").groupBy("key").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    refers = F.when(F.col("page_id") != F.col("kept"), F.col("kept"))
    return keyed.join(kept, "key", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def write_archives(records: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write marked pages as WARC files; returns one row per file: path and n_records."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, path, n = None, "", 0
        for batch in slices(batches, "payload"):
            if stream is None:
                path, stream = new_file(folder, ".warc.gz")
            for row in batch.to_pylist():
                revisit = row["refers_to"] is not None
                block = _HTTP + (b"" if revisit else row["payload"])
                fields = [
                    ("WARC-Type", "revisit" if revisit else "response"),
                    ("WARC-Record-ID", _record_id(row["page_id"]) if row["page_id"] is not None else f"<urn:uuid:{uuid.uuid4()}>"),
                    ("WARC-Date", captured_at),
                    ("WARC-Target-URI", _clean(row["url"])),
                    ("WARC-Payload-Digest", f"sha1:{row['digest']}"),
                    ("Content-Type", "application/http; msgtype=response"),
                    ("Content-Length", len(block)),
                ]
                if revisit:
                    fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _record_id(row["refers_to"]))]
                head = "".join(f"{k}: {v}\r\n" for k, v in fields)
                stream.write(gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 3))
                n += 1
        if stream:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return saved(records.mapInArrow(write, "path string, n_records long"), "archives")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an open archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives: type, page_id, url, refers_to, payload and the digest in its header."""

    def rows(path: str) -> Iterator[dict]:
        with open_file(path) as file, gzip.GzipFile(fileobj=file) as stream:
            for fields, block in _records(stream):
                known = fields["warc-record-id"].startswith(f"<urn:uuid:{str(uuid.UUID(int=_SPACE))[:18]}")
                yield {
                    "record_type": fields["warc-type"],
                    "page_id": _page_id(fields["warc-record-id"]) if known else None,
                    "url": fields.get("warc-target-uri"),
                    "refers_to": _page_id(fields.get("warc-refers-to")),
                    "payload": block.partition(b"\r\n\r\n")[2],
                    "header_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("header_digest", pa.string())])
        for batch in batches:
            for path in batch["path"].to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += len(row["payload"])
                    if size > 4 << 20 or len(held) >= 5000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return one_file_per_task(files).mapInArrow(read, _RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Per record the size and digest of its full payload, which a revisit takes from its response.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to. A
    revisit whose response is missing keeps the digest in its header and has a
    null size.
    """
    own = records.select(
        "page_id", "record_type", "refers_to", "header_digest",
        F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("digest"),
    )
    own = saved(own, "records")
    responses = own.where("record_type = 'response'")
    revisits = own.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to", "header_digest")
    originals = responses.select(F.col("page_id").alias("refers_to"), F.col("size").alias("payload_bytes"), "digest")
    resolved = revisits.join(originals.where("refers_to is not null"), "refers_to", "left").select(
        "page_id", "payload_bytes", F.coalesce("digest", "header_digest").alias("payload_digest"), "record_type", "refers_to"
    )
    return responses.select("page_id", F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to").unionByName(resolved)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to deduplicated archives and read back."""
    from tarmac.llm.inputs import table

    files = write_archives(mark_revisits(table(spark, data_dir, "pages")), fresh_dir(spark, "warc"))
    return resolve_revisits(read_archives(files))
