"""Write web pages as WARC archives and read the archives back.

An archive is a file of gzip members, one per record.  Equal payloads are
stored once: the page with the largest id is a ``response`` record, the others
are ``revisit`` records that refer to it.  The reader goes through an archive
from start to end, inflates it piece by piece, frames every record by its
content length, and checks the digests, so its memory use doesn't depend on
the size of the archive.

Archives lie in a folder that all executors share.  A task that is repeated
writes a new file; only files named in the writer's result are read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.plans.store import cut_lineage, output_root
from airgrid.sources.tables import read_table

ARCHIVE_BYTES = 1 << 30  # a writer starts a new file after so many compressed bytes
CHUNK = 1 << 16
PAGE_URN = "urn:page:"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One WARC/1.1 record as a gzip member; a revisit of page ``original`` when that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", "", url or "") or None,
        "WARC-Refers-To": None if original is None else f"<{PAGE_URN}{original}>",
        "WARC-Profile": None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """Per gzip member of ``stream``, an iterator over its inflated pieces; each must be read to its end."""
    rest = stream.read(CHUNK)
    while rest:
        inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

        def pieces() -> Iterator[bytes]:
            nonlocal rest
            while not inflater.eof:
                if not rest and not (rest := stream.read(CHUNK)):
                    raise EOFError("archive ends inside a record")
                piece = inflater.decompress(rest, CHUNK)
                rest = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
                yield piece

        yield pieces()
        rest = rest or stream.read(CHUNK)


class Piecewise(io.RawIOBase):
    """The pieces of one member as a readable stream."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.left = pieces, b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.left:
            piece = next(self.pieces, None)
            if piece is None:
                return 0
            self.left = piece
        n = min(len(buffer), len(self.left))
        buffer[:n], self.left = self.left[:n], self.left[n:]
        return n


def headers(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """The fields up to the blank line, by lower-case name, and how many bytes they took."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, colon, value = line.decode("utf-8").partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return fields, size


def named_page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(PAGE_URN)
    return int(number) if number else None


def read_record(stream: BinaryIO) -> dict:
    """Read one record, checking its length and both digests on the way."""
    warc, _ = headers(stream)
    http_head = io.BytesIO()
    length, block, payload = int(warc["content-length"]), hashlib.sha1(), hashlib.sha1()
    while not http_head.getvalue().endswith(b"\r\n\r\n") and http_head.tell() < length:
        http_head.write(stream.readline())
    block.update(http_head.getvalue())
    http, size = headers(io.BytesIO(http_head.getvalue()))
    left = length - size
    while left:
        if not (piece := stream.read(min(left, CHUNK))):
            raise EOFError("record is shorter than its content length")
        block.update(piece)
        payload.update(piece)
        left -= len(piece)
    if stream.read() != b"\r\n\r\n":
        raise ValueError("record is longer than its content length")
    named = {k: warc[f"warc-{k}-digest"].removeprefix("sha1:") for k in ("block", "payload")}
    found = {k: base64.b32encode(h.digest()).decode() for k, h in (("block", block), ("payload", payload))}
    if found["block"] != named["block"] or warc["warc-type"] == "response" and found["payload"] != named["payload"]:
        raise ValueError(f"digest of {warc['warc-record-id']} doesn't match its content")
    return {
        "page_id": named_page(warc["warc-record-id"]), "url": warc.get("warc-target-uri"),
        "payload_bytes": int(http["content-length"]), "payload_digest": named["payload"],
        "record_type": warc["warc-type"], "refers_to": named_page(warc.get("warc-refers-to")),
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives in ``folder``; returns one row per file: path, records.

    Of pages with equal payloads the one with the largest page_id holds the
    payload.  A NULL html is an empty payload, a NULL url has no target field,
    and a NULL page_id never stands for other pages.  Repeated rows of that
    largest id are all responses.  An empty table writes no file.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("digest"))
    largest = keyed.groupBy("digest").agg(F.max("page_id").alias("original"))
    # Joined on the id, not the digest: a payload that a third of all pages share stays spread out.
    revisits = (
        keyed.select("page_id", "digest").distinct().join(largest, "digest")
        .where("page_id < original or (page_id is null and original is not null)")
        .select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "original")
    )
    ready = keyed.join(
        revisits, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left"
    ).select(F.col("page_id").cast("string"), "url", "payload", F.col("original").cast("string"))  # text keeps ids exact

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        path, out, records = None, None, 0
        for batch in batches:
            for page_id, url, payload, original in batch.itertuples(index=False):
                if out is None:
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                page_id, original = (int(x) if isinstance(x, str) else None for x in (page_id, original))
                out.write(record_bytes(page_id, url, bytes(payload), original))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield pd.DataFrame({"path": [path], "records": [records]})
                    out = None
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    return cut_lineage(ready.mapInPandas(write, "path string, records long"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed ``archives`` (path), which lie in the store that ``folder`` names."""
    ids = ("page_id", "refers_to")  # travel as text, which keeps them exact

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"]:
                with store.open_input_stream(path, compression=None) as stream:
                    rows = []
                    for pieces in members(stream):
                        record = read_record(io.BufferedReader(Piecewise(pieces), CHUNK))
                        rows.append({k: str(v) if k in ids and v is not None else v for k, v in record.items()})
                        if len(rows) == 5_000:
                            yield pd.DataFrame(rows)
                            rows = []
                    if rows:
                        yield pd.DataFrame(rows)

    schema = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    records = archives.select("path").mapInPandas(read, schema)
    return records.withColumns({name: F.col(name).cast("long") for name in ids})


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, then list every record as read back from there."""
    folder = f"{output_root(spark)}/warc/{uuid.uuid4().hex}"
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    archives = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(archives, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
