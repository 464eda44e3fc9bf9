"""Web pages in WARC archives that are compressed record by record and indexed.

Archives are often written as one gzip stream per file, which can only be read from
the start. :func:`normalise_archives` inflates each such stream once, writes every record
as a gzip member of its own, and keeps the members' places in an index file beside
the archive. :func:`read_archives` then reads any records in parallel.

Folders are given as URIs or paths of storage that all executors share and
PyArrow can write to, such as a mounted volume, HDFS or an object store.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bloom import bloom_filter
from ledgerlens.llm.shared import give_back, saved
from ledgerlens.llm.text import as_text

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records of one archive that lie within so many bytes are read by one task.
READ_TOGETHER = 4 << 20
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_bytes long, payload_digest string, payload binary")


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and
                                  not uri.startswith("file://") else uri)


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base32."""
    digest = F.sha1(text)
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*headers: tuple[str, Column | str]) -> Column:
    """Header lines; those with a null value are left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(name), F.lit(value) if isinstance(value, str) else value)
                                 for name, value in headers])


def write_streams(pages: DataFrame, folder: str, least_payload: int = 0, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write pages (``page_id``, ``url``, ``html``) as archives of one gzip stream each.

    Of pages with equal payloads of at least ``least_payload`` bytes, the one with the smallest id
    (null last) is stored in full and the others refer to it. A null html is an empty payload.
    Only pages whose payload a Bloom filter takes for repeated are shuffled.
    """
    html = as_text("html")
    rows = pages.select(F.col("page_id").cast("string").alias("id"), F.struct(F.col("page_id").isNull(), "page_id").alias("order"),
                        F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20").alias("url"), html.alias("html"),
                        base32_sha1(html).alias("digest"), F.octet_length(html).alias("bytes"),
                        F.monotonically_increasing_id().alias("row"))
    digests = saved(rows.where(F.col("bytes") >= least_payload).select(F.xxhash64("digest").alias("hash")))
    repeated = bloom_filter(digests, "hash", digests.count(), times=2)
    rows = rows.withColumn("may_repeat", repeated(F.xxhash64("digest")) & (F.col("bytes") >= least_payload))
    first = F.min(F.struct("order", "row", "id"))
    together = give_back(rows.where("may_repeat"), "digest", F.col("row"), first=first)
    refers_to = F.when(F.col("first.row") != F.col("row"), F.col("first.id"))
    rows = rows.where("not may_repeat").withColumn("original", F.lit(None).cast("string")).unionByName(
        together.withColumn("original", F.coalesce(refers_to, F.when(F.col("first.row") != F.col("row"), ""))).drop("first"))

    revisit = F.col("original").isNotNull()
    payload = F.when(revisit, "").otherwise(F.col("html"))
    http = F.concat(_lines(("HTTP/1.1 200 OK", ""), ("Content-Type: ", "text/html; charset=utf-8"),
                           ("Content-Length: ", F.col("bytes").cast("string"))), F.lit(RECORD_END), payload)
    record = F.concat(_lines(
        ("WARC/1.1", ""), ("WARC-Type: ", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID: ", F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">"))),
        ("WARC-Target-URI: ", F.col("url")), ("WARC-Date: ", date),
        ("WARC-Payload-Digest: ", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To: ", F.concat(F.lit("<urn:page:"), "original", F.lit(">"))),
        ("WARC-Profile: ", F.when(revisit, REVISIT_PROFILE)),
        ("Content-Type: ", "application/http;msgtype=response"),
        ("Content-Length: ", F.octet_length("http").cast("string"))), F.lit(RECORD_END), F.col("http"))
    # Every line of a text file is a record here, and the line separator ends it.
    (rows.withColumn("http", http).select(record.alias("value"))
     .write.option("compression", "gzip").option("lineSep", RECORD_END).text(folder))


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in an inflated stream."""
    while line := stream.readline():
        if line.strip():
            headers = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode().partition(":")
                headers[name.strip().lower()] = value.strip()
            yield headers, stream.read(int(headers["content-length"]))


def normalise_archives(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite every archive in ``source`` with a gzip member per record; returns the number of records.

    Each file is inflated once, front to back, holding one record at a time. An archive and
    its index (``<archive>.index``, a JSON line per record) get their names only when
    complete, so a task that is lost or runs twice leaves no partial archive.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            read_from, source_path = _storage(path)
            write_to, folder = _storage(target)
            name = source_path.rsplit("/", 1)[-1].removesuffix(".txt.gz").removesuffix(".warc.gz") + ".warc.gz"
            partial = f"{folder}/.{name}-{uuid.uuid4().hex}"
            offset = count = 0
            with gzip.GzipFile(fileobj=read_from.open_input_stream(source_path, compression=None)) as stream, \
                    write_to.open_output_stream(partial, compression=None) as archive, \
                    write_to.open_output_stream(f"{partial}.index", compression=None) as index:
                for headers, block in _records(stream):
                    head = "".join(f"{n}: {v}\r\n" for n, v in headers.items())
                    member = gzip.compress(b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"]), 6, mtime=0)
                    archive.write(member)
                    index.write(json.dumps({"archive": name, "offset": offset, "length": len(member)}).encode() + b"\n")
                    offset += len(member)
                    count += 1
            write_to.move(partial, f"{folder}/{name}")
            write_to.move(f"{partial}.index", f"{folder}/{name}.index")
            yield pd.DataFrame({"records": [count]})

    storage, folder = _storage(target)
    storage.create_dir(folder, recursive=True)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    return files.repartition(max(1, files.count())).mapInPandas(rewrite, "records long").agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of normalised archives, columns as in ``RECORD_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for revisits, which
    have no payload of their own. A payload that does not match its digest stops the read.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, path = _storage(folder)
        opened, archive = "", None
        for batch in batches:
            rows = []
            for name, offset, length in zip(batch["archive"], batch["offset"], batch["length"], strict=True):
                if name != opened:
                    opened, archive = name, storage.open_input_file(f"{path}/{name}")
                (headers, block), = _records(io.BytesIO(gzip.decompress(archive.read_at(length, offset))))
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(http.lower().rpartition(b"content-length:")[2].split()[0])
                digest = headers["warc-payload-digest"].partition(":")[2]
                if headers["warc-type"] == "response" and (
                        digest != base64.b32encode(hashlib.sha1(payload).digest()).decode() or size != len(payload)):
                    raise ValueError(f"damaged payload in {name} at {offset}")
                rows.append((headers["warc-record-id"], headers["warc-type"], headers.get("warc-target-uri"),
                             headers.get("warc-refers-to"), size, digest, payload))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])

    index = spark.read.schema("archive string, offset long, length long").json(f"{folder}/*.index")
    return (index.repartition("archive", F.floor(F.col("offset") / READ_TOGETHER)).sortWithinPartitions("archive", "offset")
            .mapInPandas(read, RECORD_SCHEMA))


def archive_pages(pages: DataFrame, folder: str, least_payload: int = 0) -> DataFrame:
    """Write pages to archives in a new ``folder`` and return the records read back from it."""
    spark = pages.sparkSession
    write_streams(pages, f"{folder}/streams", least_payload)
    normalise_archives(spark, f"{folder}/streams", f"{folder}/archives")
    storage, streams = _storage(f"{folder}/streams")
    storage.delete_dir(streams)
    return read_archives(spark, f"{folder}/archives")
