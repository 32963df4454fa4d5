"""Web archives (WARC 1.1) of a page table, the same files on every run.

Pages are sorted by page_id and cut into shards whose first ids depend on the table
alone, not on how Spark happened to spread it. A shard is written by one task, record by
record, each a gzip member of its own, and starts a new file when the compressed size
reaches the limit. Headers, record ids and digests are made from the page itself, so a
task that runs again after a lost executor writes the same bytes. A file is written under
a temporary name and renamed when complete; the manifest, a Parquet table with a row per
file, is written last. Readers open only files that a complete manifest names.

Pages with equal payloads are stored once: the page with the largest page_id keeps it,
the others become `revisit` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.ordered import ordered_scan
from clickpath.session import checkpoint_dir, stage_table

REVISIT_BYTES = 1000
FILE_BYTES = 128 << 20

# A shard holds about 16 MB of pages, more where that would make over 65,536 of them: the
# list of their first ids goes to every task and so stays under 1 MB.
SHARD_BYTES = 16 << 20
MAX_SHARDS = 1 << 16

# At most this many payloads can each make up more than one in 1,024 of all pages.
FREQUENT = 1024

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
IDS = uuid.uuid5(uuid.NAMESPACE_URL, "urn:clickpath:warc")
FILES = "file string, shard int, part int, records long, bytes long, sha1 string"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string, file string")


def payload_keys(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """page_id, the SHA-256 of payloads of at least `least_bytes` (else NULL), and the payload's size."""
    size = F.length("payload").cast("long")
    digest = F.when(size >= least_bytes, F.unhex(F.sha2("payload", 256)))
    return pages.select("page_id", digest.alias("digest"), size.alias("size"))


def originals(keys: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of every page whose payload a page with a larger id also holds.

    The largest such page_id keeps the payload. The few payloads that make up a large share of all pages
    are broadcast; no other is common enough to burden a task of the ordinary join.
    """
    groups = stage_table(
        keys.where("digest is not null").groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1"), "equal-payloads",
    )
    share = F.col("pages") * FREQUENT > keys.count()
    common, rare = F.broadcast(groups.where(share)), groups.where(~share)
    columns = ["page_id", "digest", "refers_to"]
    return keys.join(common, "digest").select(columns).unionAll(
        keys.join(common, "digest", "left_anti").join(rare, "digest").select(columns)
    ).where("page_id < refers_to")


def shard_starts(keys: DataFrame, shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """First page_id of every shard, from the exact order of all ids; at most MAX_SHARDS of them."""
    rows, size = keys.agg(F.count(F.lit(1)), F.sum("size")).first()
    shards = min(max(-(-(size or 0) // shard_bytes), 1), MAX_SHARDS)
    per_shard = max(-(-rows // shards), 1)
    ids = keys.where("page_id is not null").select(F.lit(0).alias("all"), "page_id")
    ranked = ordered_scan(ids, by=["all"], order=[F.col("page_id").asc()], row_number="place")
    starts = ranked.where((F.col("place") - 1) % per_shard == 0).select("page_id").distinct().collect()
    return np.array(sorted(r.page_id for r in starts), dtype=np.int64)


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None, payload: bytes) -> str:
    """The same id for the same page and payload, so that others can refer to it unseen."""
    return f"<urn:uuid:{uuid.uuid5(IDS, f'{page_id} {hashlib.sha1(payload).hexdigest()}')}>"


def _record(headers: dict[str, str], block: bytes) -> bytes:
    headers = {**headers, "WARC-Block-Digest": _sha1(block), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # gzip without a time, so equal records are equal bytes
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed response record, or a revisit record without the payload where refers_to is set."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    address = quote(url or "about:blank", safe=string.punctuation)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, payload),
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": _sha1(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    if refers_to is None:
        return _record(headers, http + payload)
    headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to, payload), "Refers-To-Page-ID": str(refers_to)}
    return _record(headers, http)


class _Archive:
    """One file, written under a temporary name until `close`."""

    def __init__(self, folder: str, shard: int, part: int, date: str):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.name = f"pages-{shard:05d}-{part:05d}.warc.gz"
        self.path, self.shard, self.part = f"{root}/{self.name}", shard, part
        self.temporary = f"{root}/.{self.name}.{uuid.uuid4().hex}"
        self.out = self.files.open_output_stream(self.temporary, compression=None)
        self.sha1, self.size, self.records = hashlib.sha1(), 0, 0
        self.add(_record({
            "WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(IDS, self.name)}>", "WARC-Date": date,
            "WARC-Filename": self.name, "Content-Type": "application/warc-fields",
        }, b"software: clickpath\r\nformat: WARC File Format 1.1\r\n"))
        self.records = 0

    def add(self, record: bytes) -> None:
        self.out.write(record)
        self.sha1.update(record)
        self.size += len(record)
        self.records += 1

    def close(self) -> tuple:
        self.out.close()
        self.files.move(self.temporary, self.path)
        return self.name, self.shard, self.part, self.records, self.size, self.sha1.hexdigest()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES,
                   shard_bytes: int = SHARD_BYTES, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write the pages as WARC files into `folder`, a new one on storage that all executors share; returns the manifest.

    Needs columns page_id (unique), url and html; others are ignored. `date` is the capture time given in
    every record. A NULL html is an empty payload, a NULL url about:blank. Payloads of at least
    `least_bytes` are stored once. Rows without a page_id are written as responses, first of all; repeated
    rows are each written. Without pages no file is written and the manifest is empty. A file exceeds
    `file_bytes` by at most its last record.
    """
    spark = pages.sparkSession
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    files, root = fs.FileSystem.from_uri(folder)
    if files.get_file_info(f"{root}/manifest").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds archives")
    files.create_dir(root, recursive=True)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    keys = stage_table(payload_keys(pages, least_bytes), "payload-keys")
    starts = shard_starts(keys, shard_bytes)

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(np.searchsorted(starts, page_id.fillna(-(1 << 63)).astype("int64"), "right") - 1, 0))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done, current, kept = None, [], None, {}
        for batch in batches:
            for row in range(batch.num_rows):
                shard, page_id, refers_to, url, payload = (column[row].as_py() for column in batch.columns)
                if page_id != current:
                    current, kept = page_id, {}
                if refers_to is not None:  # says which page keeps the payload of the page that follows
                    kept[payload] = refers_to
                    continue
                refers_to = kept.get(hashlib.sha256(payload).digest()) if kept else None
                if archive and (archive.shard != shard or archive.size >= file_bytes):
                    done.append(archive.close())
                    part = archive.part + 1 if archive.shard == shard else 0
                    archive = _Archive(folder, shard, part, date)
                archive = archive or _Archive(folder, shard, 0, date)
                archive.add(page_record(page_id, url, payload, refers_to, date))
        if archive:
            done.append(archive.close())
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*done), (
                    pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string()))],
                names=[c.split()[0] for c in FILES.split(", ")],
            )

    # References travel to the same shard as their pages and sort before them, so payloads are shuffled only once.
    references = originals(keys).select("page_id", "refers_to", F.lit(None).cast("string").alias("url"), F.col("digest").alias("payload"))
    rows = references.unionAll(pages.select("page_id", F.lit(None).cast("long").alias("refers_to"), "url", "payload"))
    sharded = rows.select(shard_of("page_id").alias("shard"), *rows.columns)
    placed = sharded.repartitionById(max(len(starts), 1), "shard").sortWithinPartitions(
        "shard", "page_id", F.desc_nulls_last("refers_to"), "url", "payload"
    )
    placed.mapInArrow(write, FILES).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _members(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one record at a time."""
    packed, member, unpacker = b"", [], zlib.decompressobj(31)
    while True:
        packed = packed or stream.read(chunk)
        if not packed:
            break
        member.append(unpacker.decompress(packed))
        packed = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(member)
            member, unpacker = [], zlib.decompressobj(31)
    if any(member):
        raise ValueError("the file ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_record(record: bytes) -> tuple | None:
    """page_id, payload_bytes, payload_digest, record_type, refers_to and url; None for other record types.

    A block or payload that does not have the digest in its header raises an error.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    headers = _fields(head)
    if headers["WARC-Type"] not in ("response", "revisit"):
        return None
    block = block[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(_fields(http)["Content-Length"])
    stored = headers["WARC-Type"] == "response"
    if _sha1(block) != headers["WARC-Block-Digest"] or stored and (
        len(payload) != size or _sha1(payload) != headers["WARC-Payload-Digest"]
    ):
        raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
    page_id, refers_to = (int(headers[k]) if k in headers else None for k in ("Page-ID", "Refers-To-Page-ID"))
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return page_id, size, digest, headers["WARC-Type"], refers_to, headers["WARC-Target-URI"]


def read_archives(spark: SparkSession, folder: str, batch_rows: int = 4096) -> DataFrame:
    """One row per page record of the files that the manifest of `folder` names, every digest checked."""
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        for name in (name for frame in frames for name in frame["file"]):
            rows = []
            with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for record in map(read_record, _members(stream)):
                    if record:
                        rows.append((*record, name))
                    if len(rows) == batch_rows:
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows = []
            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    manifest = spark.read.parquet(f"{folder}/manifest")
    files = manifest.count()
    return manifest.select("file").repartition(max(files, 1), "file").mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the `pages` table under the checkpoint folder and read the records back."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder)
