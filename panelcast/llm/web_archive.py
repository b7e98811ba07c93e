"""Web archives (WARC) from a page table: sorted shards, repeated payloads as revisits, and reading them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import durable, per_key, shared_folder

#: Bytes of pages per shard, shards at most, and compressed bytes after which a shard goes on in a new file.
SHARD_BYTES, MOST_SHARDS, FILE_BYTES = 32 << 20, 10_000, 64 << 20
#: Page ids that shard borders are placed by, at most.
BORDER_IDS = 200_000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, sha256 string"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit has the same HTTP headers but no payload."""
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        headers["X-Page-ID"] = page_id
    if refers_to is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to, digest), "X-Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


class _RollingFile:
    """Writes records under a temporary name and gives a file its final name once it is whole."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.store, self.folder = _opened(folder)
        self.shard, self.limit, self.number, self.out = shard, limit, 0, None

    def add(self, record: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.name = f"pages-{self.shard:05d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{TaskContext.get().taskAttemptId()}"
            self.out, self.records, self.bytes, self.sha = self.store.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()
        self.out.write(record)
        self.sha.update(record)
        self.records, self.bytes = self.records + 1, self.bytes + len(record)
        if self.bytes >= self.limit:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
            self.out, self.number = None, self.number + 1
            yield self.name, self.records, self.bytes, self.sha.hexdigest()


def _borders(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """Page ids that part the table into shards of about ``shard_bytes``, the same on every run."""
    size, rows = pages.select(F.sum(F.octet_length("html")), F.count("page_id")).first()
    shards = min(MOST_SHARDS, max(1, -(-(size or 0) // shard_bytes)), max(1, rows))
    if shards == 1:
        return np.empty(0, np.int64)
    ids = pages.where("page_id is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(BORDER_IDS).toPandas()["page_id"]
    ids = np.sort(ids.to_numpy(np.int64))
    return ids[np.arange(1, shards) * len(ids) // shards]


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "2000-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files into a new ``folder``; returns the manifest ``file, records, bytes, sha256``.

    Records are sorted by page id.  Of records with equal payloads of at least
    ``min_revisit_bytes`` bytes, that with the largest id is a response and the
    others are revisits that refer to it.  Null pages are empty, null urls are
    ``about:blank``.  Rows with a null id are responses unless another row has
    their payload, and repeated rows of the largest id are all responses.  An
    empty table gives no file.

    Equal tables give equal files.  A file has a temporary name until it is
    whole, so repeated tasks only replace files by the same content.  The
    manifest, written last, lists the files that belong to the archive.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    borders = _borders(pages, shard_bytes)
    store, path = _opened(folder)
    store.create_dir(path)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, ids.fillna(np.iinfo(np.int64).min).to_numpy(np.int64), side="right"), dtype="int32")

    digests = pages.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.sha1("html").alias("digest"))
    last = per_key(digests, ["digest"], F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null").drop("n")
    revisits = digests.join(last, "digest").where("page_id is null or page_id < refers_to")
    rows = revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "refers_to").union(
        pages.select("page_id", "url", "html", F.lit(None).cast("string"), F.lit(None).cast("long"))
    )

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, page, refers = None, None, {}
        for batch in batches:
            for shard, page_id, url, html, digest, refers_to in zip(*(batch[c] for c in ("shard", "page_id", "url", "html", "digest", "refers_to"))):
                page_id = None if pd.isna(page_id) else int(page_id)
                if page_id != page:
                    page, refers = page_id, {}
                if html is None:
                    refers[digest] = int(refers_to)
                    continue
                out = out or _RollingFile(folder, shard, file_bytes)
                payload = html.encode()
                earlier = refers.get(hashlib.sha1(payload).hexdigest()) if refers else None
                if done := [*out.add(_record(page_id, url, payload, earlier, date))]:
                    yield pd.DataFrame(done, columns=["file", "records", "bytes", "sha256"])
        if out:
            yield pd.DataFrame([*out.close()], columns=["file", "records", "bytes", "sha256"])

    sorted_rows = rows.withColumn("shard", shard_of("page_id")).repartitionById(len(borders) + 1, F.col("shard")).sortWithinPartitions("page_id", F.col("html").isNotNull(), "html", "url")
    manifest = durable(sorted_rows.select("shard", "page_id", "url", "html", "digest", "refers_to").mapInPandas(written, MANIFEST))
    manifest.write.json(f"{folder}/manifest")
    return manifest


def _records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a decompressed stream."""
    while line := source.readline():
        if line.strip():
            headers = dict(h.decode().rstrip("\r\n").split(": ", 1) for h in iter(source.readline, b"\r\n"))
            yield headers, source.read(int(headers["Content-Length"]))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the files that the manifest lists: ``page_id, url, record_type, payload_bytes, payload_digest, refers_to, html``.

    Digests of responses are computed from the payload and must equal the
    stated ones.  Revisits have a null ``html``, and the size and digest of the
    payload they refer to.  A file that is missing or damaged raises an error.
    """
    files = spark.read.schema(MANIFEST).json(f"{folder}/manifest")

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _opened(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as source:
                    for headers, block in _records(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        response, stated = headers["WARC-Type"] == "response", headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if response and payload_digest(payload) != stated or payload_digest(block) != headers["WARC-Block-Digest"].removeprefix("sha1:"):
                            raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {name}")
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        page, refers = headers.get("X-Page-ID"), headers.get("X-Refers-To-Page-ID")
                        rows.append((page and int(page), headers["WARC-Target-URI"], headers["WARC-Type"], length, stated, refers and int(refers), payload.decode() if response else None))
                        if (size := size + len(block)) > 8 << 20:
                            yield _frame(rows)
                            rows, size = [], 0
                yield _frame(rows)

    return files.repartition(max(1, min(files.count(), 10_000)), "file").mapInPandas(parsed, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, html string")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "html"])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the table ``pages`` in the shared folder, and what its records say when they are read back."""
    folder = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{base_dir}/pages.parquet"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
