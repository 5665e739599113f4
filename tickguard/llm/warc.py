"""Writes pages as WARC archives, in order and in files of even size, and reads archives back.

Records are sorted by range of their id. Each task writes its range to files that
roll over at a compressed size, under temporary names, and renames what is complete; a manifest,
committed by Spark as a table, lists the files that count. A task that runs again writes the same
files again. The first page with a payload is its response record, the others revisit it and hold no copy.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.llm.text import text_or_empty
from tickguard.llm.workers import ship_package

ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named as Spark names it, and the folder's path there."""
    uri = re.sub(r"^file:/(?!/)", "file:///", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record, in a gzip member of its own. ``refers_to`` (an id) makes it a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        **({"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{ID}{refers_to}>"} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def write_warc(
    spark: SparkSession,
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    file_bytes: int = 256 << 20,
    min_revisit_bytes: int = 100,
    date: datetime = datetime(2000, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Write all ``pages`` below ``folder`` (new, shared) and return its manifest: ``file``, ``records``, ``bytes``.

    A null page is an empty payload. Of equal payloads of ``min_revisit_bytes`` or more that with the smallest id
    is the response; rows that repeat its id are responses too. ``date`` is the date of every record, so that
    writing the same pages again gives the same records.
    """
    ship_package(spark)
    stamp = date.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = text_or_empty(F.col(html_col))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = source.where(F.octet_length("html") >= min_revisit_bytes)
    repeated = large.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("digest", "first")
    # Written first, so that its size is known: while it is small, pages are moved once, to sort them, and not for the join too.
    repeated.write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    refers_to = F.when(F.col("first") != F.col("id"), F.col("first"))
    records = source.join(repeated, "digest", "left").select("id", "url", "html", "digest", refers_to.alias("refers_to"))

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        part = TaskContext.get().partitionId()
        files, out, temporary = [], None, None

        def close() -> None:
            out.close()
            store.move(temporary, f"{path}/{files[-1][0]}")

        for batch in batches:
            for page_id, url, html, digest, first in zip(*(batch[c] for c in ("id", "url", "html", "digest", "refers_to"))):
                packed = record(page_id, url if isinstance(url, str) else None, html.encode(), digest, first if isinstance(first, str) else None, stamp)
                if out is None or files[-1][2] + len(packed) > file_bytes:
                    if out is not None:
                        close()
                    files.append([f"part-{part:05d}-{len(files):05d}.warc.gz", 0, 0])
                    temporary = f"{path}/.{files[-1][0]}.{uuid.uuid4().hex}"
                    out = store.open_output_stream(temporary, compression=None)
                out.write(packed)
                files[-1][1] += 1
                files[-1][2] += len(packed)
        if out is not None:
            close()
        yield pd.DataFrame({"file": pd.Series([f[0] for f in files], dtype=object), "records": [f[1] for f in files], "bytes": [f[2] for f in files]})

    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    # Ids become text after they are sorted: in pandas, whole numbers beside a null would lose digits.
    ordered = records.repartitionByRange("id").sortWithinPartitions("id", "url").withColumns({c: F.col(c).cast("string") for c in ("id", "refers_to")})
    ordered.mapInPandas(written, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record in an uncompressed stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {version[:40]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head.get('warc-record-id')} is cut off")
        yield head, block


def read_warc(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """One row per record of the manifest's files: ``id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``payload``.

    The payload of a revisit is null; its size and digest are those of the full payload. A payload that does not match its digest is an error.
    """
    ship_package(spark)

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        columns = ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for name in (n for batch in batches for n in batch["file"]):
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows, size = [], 0
                for head, block in parse_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, revisit = head["warc-payload-digest"].removeprefix("sha256:"), head["warc-type"] == "revisit"
                    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"record {head['warc-record-id']} does not match its digest")
                    number = lambda field: int(head[field].strip("<>").removeprefix(ID)) if field in head else None
                    length = int(re.search(rb"(?i)\r\ncontent-length: (\d+)", http)[1])
                    rows.append((number("warc-record-id"), head["warc-target-uri"], length, digest, head["warc-type"], number("warc-refers-to"), None if revisit else payload))
                    size += len(payload)
                    if size > 16 << 20:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    schema = f"id {id_type}, url string, payload_bytes long, payload_digest string, record_type string, refers_to {id_type}, payload binary"
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInPandas(parsed, schema)
