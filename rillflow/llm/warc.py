"""Web archives: writing pages as WARC records with an index, and reading selected records back.

Every task writes one archive of separately compressed records and returns an index row per
record: file, offset, length, URL and digest. Reading starts from the index. Ranges of selected
records that lie close together are read at once, and several tasks can share one archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.common import find_package_in_workers, saved
from rillflow.session import new_job_dir
from rillflow.sources.tables import read_table

# Bytes that one read covers at most, unless a single record is longer, and the largest gap
# between selected records that is read along.
READ_BYTES = 8 << 20
READ_GAP = 64 << 10
# Archive bytes per reading task.
TASK_BYTES = 32 << 20

INDEX = ("page_id long, url string, payload_digest string, record_type string, file string, "
         "offset long, length long")
RECORD = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long")


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; Spark writes local ones with a single slash."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1)
                                  if uri.startswith("file:/") and uri[6:7] != "/" else uri)


def digests(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column."""

    @F.arrow_udf("string")
    def digest(values: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(hashlib.sha1(x.as_buffer()).digest()).decode()
                         for x in values])

    return digest(payload)


def record(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str,
           refers_to: int | None) -> bytes:
    """One compressed WARC record. A revisit names the record that holds its payload."""
    body = payload if refers_to is None else b""
    address = "".join((url or "").splitlines())
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Payload-Digest: sha1:{digest}",
            f"X-Payload-Length: {size}", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {address}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> tuple:
    """The fields named in ``RECORD``; the digest of a stored payload is checked."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">"))
    if kind == "revisit":
        payload, refers_to = None, number("WARC-Refers-To")
    else:
        payload, refers_to = rest[:int(fields["Content-Length"])], None
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), payload,
            int(fields["X-Payload-Length"]), digest, kind, refers_to)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Writes pages (page_id, url, html) as WARC archives below ``folder`` and returns the index.

    Of records with equal payloads of at least ``least_revisit_bytes`` bytes, the one with the
    largest page_id holds the payload; the others are revisits that name it. A NULL html is an
    empty payload, a NULL url leaves the address out, and line breaks within a url are removed.
    Page ids must be distinct and not NULL. A retried task writes a new file, and only the files
    of successful tasks are in the index.
    """
    find_package_in_workers(pages)
    ready = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit(""))
                         .cast("binary").alias("payload"))
    keys = saved(ready.select("page_id", F.length("payload").cast("long").alias("size"),
                              digests(F.col("payload")).alias("digest")), "archives")
    # Written first, so that Spark can split the join for a payload that many pages share.
    holders = saved(keys.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("holder")), "archives")
    roles = keys.join(holders, "digest", "left").select(
        "page_id", "size", "digest",
        F.when((F.col("size") >= least_revisit_bytes) & (F.col("holder") != F.col("page_id")),
               F.col("holder")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        store.create_dir(path, recursive=True)
        offset = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    data = record(**page)
                    out.write(data)
                    kind = "response" if page["refers_to"] is None else "revisit"
                    rows.append((page["page_id"], page["url"], page["digest"], kind, name, offset,
                                 len(data)))
                    offset += len(data)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    names = [x.split()[0] for x in INDEX.split(", ")]
    kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
    return saved(ready.join(roles, "page_id").select(
        "page_id", "url", "payload", "size", "digest", "refers_to").mapInArrow(write, INDEX),
        "archives")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the given index rows, read by byte ranges from the archives in ``folder``.

    A revisit has no payload of its own; its length and digest are those of the full payload. An
    empty index gives no rows."""
    find_package_in_workers(index)
    along = Window.partitionBy("file").orderBy("offset")
    end = F.col("offset") + F.col("length")
    apart = (F.col("offset") - F.lag(end).over(along) > READ_GAP) | (
        F.floor(F.col("offset") / READ_BYTES) != F.floor(F.lag("offset").over(along) / READ_BYTES))
    ranges = index.select("file", "offset", "length").withColumn(
        "new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "range", F.sum("new").over(along)).groupBy("file", "range").agg(
        F.array_sort(F.collect_list(F.struct("offset", "length"))).alias("records"))
    total = index.agg(F.sum("length")).first()[0] or 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for batch in batches:
            for part in batch.to_pylist():
                spans = part["records"]
                start, last = spans[0]["offset"], spans[-1]
                with store.open_input_file(f"{path}/{part['file']}") as source:
                    source.seek(start)
                    data = source.read(last["offset"] + last["length"] - start)
                view = io.BytesIO(data).getbuffer()
                rows = [parse_record(view[x["offset"] - start:x["offset"] - start + x["length"]])
                        for x in spans]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    names = [x.split()[0] for x in RECORD.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return ranges.select("file", "records").repartition(1 + total // TASK_BYTES).mapInArrow(
        read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and reports what the archives hold."""
    archives = new_job_dir(spark, "warc")
    index = write_archives(read_table(spark, folder, "pages"), archives)
    return read_records(index, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
