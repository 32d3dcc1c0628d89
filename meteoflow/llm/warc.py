"""Web archives: write pages as WARC records and read the archives back in sequence."""

from __future__ import annotations

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.shared_files import new_folder, new_name, open_input, open_output, written

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


def record(page_id: int, url: str, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block = http + payload if refers_to is None else http
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Target-URI", " ".join(url.split())), ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    header = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields)
    packed = zlib.compressobj(6, wbits=31)
    return packed.compress(header.encode() + END + block + END) + packed.flush()


def members(source, chunk: int = 1 << 20):
    """The content of each gzip member of a stream, with one member in memory at a time."""
    data = source.read(chunk)
    while data:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(unpack.decompress(data))
            data = unpack.unused_data if unpack.eof else source.read(chunk)
        yield b"".join(parts)
        data = data or source.read(chunk)


def fields_of(header: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in header.decode().split("\r\n")[1:])}


def parse(member: bytes) -> dict:
    """A record's fields and payload, after its framing and digest have been checked."""
    header, _, rest = member.partition(END)
    fields = fields_of(header)
    length = int(fields["content-length"])
    if not header.startswith(b"WARC/") or rest[length:] != END:
        raise ValueError(f"bad framing of {fields.get('warc-record-id')}")
    http, _, payload = rest[:length].partition(END)
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    whole = fields["warc-type"] != "revisit"
    size = int(fields_of(http)["content-length"])
    if whole and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != size):
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
    return {"fields": fields, "payload": payload if whole else None, "payload_bytes": size, "digest": digest}


def write_archives(pages: DataFrame, date: str = "2025-01-01T00:00:00Z", shortest: int = 100) -> DataFrame:
    """Write a record for each ``page_id, url, html`` row and return the list of archives.

    Of equal payloads of at least ``shortest`` bytes the smallest page_id is stored as a
    response and the others revisit it.  A null html is an empty payload and a null url an
    empty one.  Rows that repeat a page_id all get a record, also with different payloads.  Rows
    without a page_id are left out, as a record must have a name.
    """
    folder = new_folder(pages.sparkSession, "archives")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = (pages.where("page_id IS NOT NULL").select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
             .withColumn("digest", F.unhex(F.sha2("payload", 256))))
    digests = pages.where(F.octet_length("payload") >= shortest).select("page_id", "digest")
    stored = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
              .where("last > refers_to").drop("last"))
    revisits = digests.join(stored, "digest").where("page_id > refers_to").distinct()

    def write(batches):
        name, n = new_name(folder, ".warc.gz"), 0
        with open_output(name) as out:
            for batch in batches:
                for page_id, url, body, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(record(page_id, url, date, body, hashlib.sha256(body).hexdigest(), refers_to))
                    n += 1
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n])], ["file", "n_records"])

    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
    return written(rows.mapInArrow(write, "file string, n_records long"), folder)


def read_archives(files: DataFrame, with_payload: bool = False) -> DataFrame:
    """Per record: ``page_id, payload_bytes, payload_digest, record_type, refers_to`` (and ``url, payload``)."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["url", "payload"] * with_payload
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def number(urn: str | None) -> int | None:
        return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches):
        for file in (f for batch in batches for f in batch.column(0).to_pylist()):
            rows, held = [], 0
            with open_input(file) as source:
                for x in map(parse, members(source)):
                    f = x["fields"]
                    rows.append((number(f["warc-record-id"]), x["payload_bytes"], x["digest"], f["warc-type"],
                                 number(f.get("warc-refers-to")), *((f["warc-target-uri"], x["payload"]) if with_payload else ())))
                    held += len(x["payload"] or b"") * with_payload + 200
                    if held > 1 << 24:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
              + ", url string, payload binary" * with_payload)
    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return files.select("file").repartition(tasks, "file").mapInArrow(read, schema)
