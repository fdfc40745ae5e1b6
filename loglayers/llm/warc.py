"""Web archives: writing pages as WARC records with an index, and reading them back by byte range.

Each task writes one archive, every record compressed on its own, and reports an index row per record: file,
offset, length, address and payload digest.  A retried task writes a new file,
and only the files of finished tasks are in the index.  Reading sorts the
wanted index rows by file and offset and merges near ranges into one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglayers.llm.hot_keys import join_groups

INDEX = "file string, offset long, length long, url string, digest string"


def _record(page_id: str | None, url: str | None, html: str | None, refers_to: str | None, date: str) -> tuple[bytes, str]:
    """One WARC record and its payload digest; a revisit keeps the HTTP header only."""
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Write every page as a WARC record below ``folder`` and return the stored index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id becomes a response record and the others revisit it.
    A null payload is empty; a null address is left out.  Rows without an id
    are responses with the id ``None``; rows that repeat the smallest id are
    all responses.  ``folder`` must be on storage that all executors share.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    keyed = pages.withColumn("same", F.sha2(F.coalesce("html", F.lit("")), 256))
    firsts = keyed.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes).groupBy("same")
    firsts = firsts.agg(F.min("id").alias("first"), F.count("*").alias("n"))
    typed = join_groups(keyed, firsts, "same", pages.count()).select(
        F.col("id").cast("string"),
        "url",
        "html",
        F.when(F.col("first") != F.col("id"), F.col("first")).cast("string").alias("refers_to"),
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for frame in frames:
            rows = []
            for page_id, url, html, first in frame.itertuples(index=False):
                record, sha1 = _record(page_id, url, html, first, date)
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                record = gzip.compress(record, 3, mtime=0)
                out.write(record)
                rows.append((name, offset, len(record), url, sha1))
                offset += len(record)
            yield pd.DataFrame(rows, columns=["file", "offset", "length", "url", "digest"])
        if out:
            out.close()

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    typed.mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _parse(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block.split(b"\r\n\r\n", 1)
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        payload = payload[:size]
        if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
    number = lambda field: None if field in (None, "<urn:page:None>") else int(field[len("<urn:page:") : -1])
    return number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], number(fields.get("WARC-Refers-To"))


def read_records(
    index: DataFrame, folder: str, id_col: str = "page_id", gap: int = 1 << 16, most: int = 8 << 20, task_bytes: int = 128 << 20
) -> DataFrame:
    """Read the records of the given index rows from the archives below ``folder``.

    Ranges of one archive that lie within ``gap`` bytes of each other are read
    together, up to ``most`` bytes at once.  Each task takes records of about
    ``task_bytes`` bytes.  Returns the id column,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    Payloads that don't match their digest fail the read.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for frame in frames:
            rows = []
            for name, part in frame.groupby("file", sort=False):
                with store.open_input_file(f"{root}/{name}") as archive:
                    start, data = 0, b""
                    spans = list(zip(part["offset"].tolist(), part["length"].tolist()))
                    for k, (offset, length) in enumerate(spans):
                        if offset + length > start + len(data) or offset < start:
                            start, end = offset, offset + length
                            for next_offset, next_length in spans[k + 1 :]:
                                if next_offset > end + gap or next_offset + next_length > start + most:
                                    break
                                end = max(end, next_offset + next_length)
                            archive.seek(start)
                            data = archive.read(end - start)
                        rows.append(_parse(gzip.decompress(data[offset - start : offset - start + length])))
            names = [id_col, "payload_bytes", "payload_digest", "record_type", "refers_to"]
            result = pd.DataFrame(rows, columns=names)
            yield result.astype({id_col: "Int64", "refers_to": "Int64"})

    # The index is small, so its own size says nothing about the work.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // task_bytes + 1
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(
        read, f"`{id_col}` long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
