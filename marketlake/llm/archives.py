"""Web pages written to and read from WARC archives.

Pages are sorted by id into shards of about equal size, whatever their ids, and each
shard is written record by record to gzipped files that roll over at a given
size. Headers and digests are made anew from the payloads, and every field is
a function of the page, so a repeated run writes the same bytes. Of pages with
equal long payloads, one carries the payload and the others refer to it.

A file is written under a temporary name and renamed when it is complete. The
manifest, written last, names the files that count; what a lost task leaves
behind is in no manifest. Tasks write through ``pyarrow.fs``, so the folder can
be in any store that it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import partitions, written
from marketlake.session import work_dir
from marketlake.tables import read_table

# Shards grow beyond their usual size where there would be more.
MOST_SHARDS = 10_000
RECORD_BYTES = 500  # headers of a record, about
GZIP_LEVEL = 4
BATCH_BYTES = 8_000_000
MANIFEST = "path string, shard long, n_records long, n_bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC response, or revisit record if ``refers_to`` names a page."""
    digest = _digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id, digest)),
              ("WARC-Date", date), ("Page-ID", page_id),
              ("WARC-Target-URI", None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)),
              ("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", digest), ("WARC-Block-Digest", _digest(block))]
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", _record_id(refers_to, digest)), ("Refers-To-Page-ID", refers_to)]
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", len(block))] if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Roll:
    """The file of a shard that is being written, and the next ones."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.number, self.out = shard, file_bytes, 0, None

    def add(self, data: bytes) -> None:
        if self.out is None:
            self.path = f"{self.folder}/pages-{self.shard:06d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.path}.{uuid.uuid4().hex}.tmp"
            self.out, self.n_records, self.n_bytes = self.store.open_output_stream(self.temporary, compression=None), 0, 0
        packer = zlib.compressobj(GZIP_LEVEL, wbits=31)
        data = packer.compress(data) + packer.flush()
        self.out.write(data)
        self.n_records, self.n_bytes = self.n_records + 1, self.n_bytes + len(data)

    def full(self) -> bool:
        return self.out is not None and self.n_bytes >= self.file_bytes

    def close(self) -> dict:
        self.out.close()
        self.store.move(self.temporary, self.path)
        self.out, self.number = None, self.number + 1
        return {"path": self.path, "shard": self.shard, "n_records": self.n_records, "n_bytes": self.n_bytes}


def _written_files(folder: str, file_bytes: int, date: str) -> Callable:
    """Rows come sorted by shard and page; those that say which page another
    one refers to stand before the page."""
    def run(batches):
        roll, done, page, refers = None, [], None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if roll is None or roll.shard != row["shard"]:
                    if roll and roll.out:
                        done.append(roll.close())
                    roll = _Roll(folder, row["shard"], file_bytes)
                if page != (row["page_id"],):
                    page, refers = (row["page_id"],), {}
                if row["refers_to"] is not None:
                    refers[row["digest"]] = row["refers_to"]
                    continue
                payload = (row["html"] or "").encode()
                to = refers.get(hashlib.sha1(payload).hexdigest()) if refers else None
                roll.add(record(row["page_id"], row["url"], payload, to, date))
                if roll.full():
                    done.append(roll.close())
        if roll and roll.out:
            done.append(roll.close())
        yield pa.RecordBatch.from_pylist(done, pa.schema([("path", pa.string()), *((n, pa.int64()) for n in ("shard", "n_records", "n_bytes"))]))
    return run


def shard_bounds(sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """The page ids at which new shards begin, so that each holds about
    ``shard_bytes`` of ``sizes`` (page_id, size), however ids are spread. They follow
    from running sums over all ids in order, not from a sample, so that a repeated
    run gives the same shards."""
    one = sizes.where("page_id is not null").groupBy("page_id").agg(F.sum(F.col("size") + RECORD_BYTES).alias("size"))
    dealt = written(one.repartitionByRange("page_id").withColumn("part", F.spark_partition_id()), "sizes")
    parts = dealt.groupBy("part").agg(F.sum("size").alias("total"))
    total = parts.agg(F.sum("total")).first()[0] or 0
    step = max(shard_bytes, -(-total // MOST_SHARDS))
    offsets = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("offset"))  # a row per partition
    before = F.col("offset") + F.sum("size").over(Window.partitionBy("part").orderBy("page_id")) - F.col("size")
    starts = dealt.join(offsets, "part").withColumn("shard", F.floor(before / step)).groupBy("shard").agg(F.min("page_id").alias("start"))
    return np.array(sorted(r.start for r in starts.where("shard > 0").collect()), np.int64)


def write_pages(pages: DataFrame, folder: str, shard_bytes: int = 16_000_000, file_bytes: int = 100_000_000,
                revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html; other columns are ignored) to new
    WARC files in ``folder`` and return the manifest: path, shard, n_records,
    n_bytes.

    A null html is an empty payload. Of rows with equal payloads of at least
    ``revisit_bytes``, those with the largest page_id are responses, the others
    revisits of it. Rows without a page_id come first; repeated rows are
    written each. ``date`` goes into every record, as pages have none."""
    pages = pages.select("page_id", "url", "html")
    html = F.coalesce("html", F.lit(""))
    short = written(pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("size")), "digests")
    shared = (short.where(F.col("size") >= revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1 and refers_to is not null"))
    revisits = short.join(shared, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("page_id", "digest", "refers_to").distinct()

    bounds = shard_bounds(short, shard_bytes)

    @F.pandas_udf("long")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64), side="right"))

    rows = pages.withColumns({"digest": F.lit(None).cast("string"), "refers_to": F.lit(None).cast("long")}).unionByName(
        revisits, allowMissingColumns=True)
    dealt = (rows.withColumn("shard", F.when(F.col("page_id").isNull(), 0).otherwise(shard_of(F.coalesce("page_id", F.lit(-2 ** 63))))).repartition(partitions(pages), "shard")
             .sortWithinPartitions("shard", "page_id", F.col("refers_to").isNull(), "url", "html"))
    _make_folder(folder)
    return written(dealt.mapInArrow(_written_files(folder, file_bytes, date), MANIFEST), "manifest")


def _make_folder(folder: str) -> None:
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an unpacked WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _read_files(folder: str, with_payload: bool) -> Callable:
    names = [field.split()[0] for field in RECORDS.split(", ")]
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    number = lambda text: None if text is None else int(text)

    def run(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                    for fields, block in parse_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                        response = fields["warc-type"] == "response"
                        if response and (len(payload) != length or _digest(payload) != fields["warc-payload-digest"]):
                            raise ValueError(f"damaged record {fields['warc-record-id']} in {path}")
                        rows.append((number(fields.get("page-id")), fields.get("warc-target-uri"), fields["warc-type"],
                                     number(fields.get("refers-to-page-id")), length,
                                     base64.b32decode(fields["warc-payload-digest"][5:]).hex(), payload if response and with_payload else None))
                        held += len(block)
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
    return run


def read_pages(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all files of a manifest: page_id, url, record_type,
    refers_to, payload_bytes, payload_digest (SHA-1 as hex digits) and payload,
    which is null for revisits. A damaged payload is an error."""
    return manifest.select("path").repartition(partitions(manifest), "path").mapInArrow(_read_files(folder, with_payload), RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to archives, and what their records say when read."""
    folder = work_dir(spark, "archives")
    folder = folder if ":" in folder.split("/")[0] else f"file://{folder}"
    manifest = write_pages(read_table(spark, root, "pages"), folder)
    return read_pages(manifest, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
