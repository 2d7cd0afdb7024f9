"""Web archives that can be read record by record.

An archive compressed as one gzip stream has to be inflated from its start to
reach any record.  The normaliser inflates such a stream once, writes every
record as a gzip member of its own, and records where each member lies in an
index file beside the archive.  A reader then inflates only the records it
wants.

All files go through Spark's writers and readers, so they can lie in any store
that Spark reaches, and a lost task leaves none behind.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import as_bytes
from tidemark.session import run_folder, stage

#: Payloads under this size are stored again rather than referred to.
SMALL_PAYLOAD = 100

#: Size at which an archive is closed: of the records in a stream, and of the
#: compressed members in a normalised one.
STREAM_BYTES, ARCHIVE_BYTES = 64 << 20, 32 << 20

_READ = 1 << 16
_END = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An empty gzip member.  It ends each archive, as block-compressed files do.
_LAST_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
_HEADER = re.compile(rb"^([^:\r\n]+):[ \t]*(.*?)\r?$", re.M)


def archive_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                    url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """A WARC record per page, in column ``record``.

    Of pages with equal payloads of at least ``SMALL_PAYLOAD`` bytes, the one
    with the smallest id is stored as a response and the others as revisits
    that refer to it.  A revisit keeps the HTTP headers and the digest of its
    payload.  A null payload is empty, and a null URL is left out.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("digest"))
    known = stage(rows.where(F.col("size") >= SMALL_PAYLOAD).select("id", "digest"))
    # Only digests that occur twice take part in the join, mostly few.
    shared = stage(known.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"))
    rows = rows.join(shared, "digest", "left").withColumn("revisit", F.coalesce(F.col("first") < F.col("id"), F.lit(False)))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("size").cast("string"), F.lit(_END * 2))
    rows = rows.withColumn("block", F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload")))
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    # Control characters and spaces would end a header line early.
    url = F.replace(F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), F.lit(" "), F.lit("%20"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.coalesce(F.col("id").cast("string"), F.lit("")))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(F.col("revisit"), F.concat(line("WARC-Profile", F.lit(_REVISIT)), line("WARC-Refers-To", urn(F.col("first")))))
        .otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{_END}"),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(_END), "block", F.lit(_END * 2))
    return rows.select(record.alias("record"))


def _write_files(files: DataFrame, path: str) -> None:
    """Write each row's ``body`` as a file of its own, in folders named by the
    other columns."""
    folders = [name for name in files.columns if name != "body"]
    # The text writer leaves bytes as they are and ends each row with the separator.
    (files.select(*folders, F.col("body").cast("string")).write.partitionBy(*folders)
     .option("encoding", "ISO-8859-1").option("lineSep", _LAST_MEMBER.decode("latin-1")).text(path))


def write_streams(records: DataFrame, path: str) -> None:
    """Write records as archives of one gzip stream each, as a crawler that
    compresses whole files leaves them."""
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, size, engine, body = TaskContext.get().partitionId(), 0, 0, None, []

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f"{task:05d}-{number:05d}"]), pa.array(
                [b"".join([*body, engine.flush()])], pa.binary())], names=["archive", "body"])

        for batch in batches:
            for record in as_bytes(batch.column(0)):
                engine = engine or zlib.compressobj(5, zlib.DEFLATED, 31)
                body.append(engine.compress(record))
                size += len(record)
                if size >= STREAM_BYTES:
                    yield closed()
                    number, size, engine, body = number + 1, 0, None, []
        if engine:
            yield closed()

    _write_files(records.select("record").mapInArrow(compress, "archive string, body binary")
                 .select(F.lit("stream").alias("kind"), "archive", "body"), path)


def _inflate(data: pa.Buffer) -> Iterator[bytes]:
    """The content of a gzip file piece by piece, over all its members."""
    engine = zlib.decompressobj(31)
    for at in range(0, data.size, _READ):
        piece = data[at:at + _READ].to_pybytes()
        while piece:
            yield engine.decompress(piece)
            piece = engine.unused_data
            if engine.eof:
                engine = zlib.decompressobj(31)


def _headers(head: bytes) -> dict[str, str]:
    return {k.decode("latin-1").lower(): v.decode("utf-8", "replace") for k, v in _HEADER.findall(head)}


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and bytes of every record of an inflated archive."""
    held = bytearray()
    head, end = {}, 0
    for piece in pieces:
        held += piece
        while True:
            if not end:
                at = held.find(b"\r\n\r\n")
                if at < 0:
                    break
                head = _headers(bytes(held[:at]))
                end = at + 8 + int(head["content-length"])
            if len(held) < end:
                break
            yield head, bytes(held[:end])
            del held[:end]
            end = 0
    if held.strip():
        raise ValueError("an archive ends in the middle of a record")


def _archives(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Name and content of every file of a kind under ``path``."""
    files = spark.read.format("binaryFile").load(path)
    if "kind" not in files.columns:  # there are none
        files = files.withColumn("kind", F.lit(kind)).withColumn("archive", F.lit(""))
    return files.where(F.col("kind") == kind).select(F.col("archive").cast("string"), "content")


def normalise_archives(spark: SparkSession, source: str, path: str) -> None:
    """Rewrite all archives under ``source`` with a gzip member per record.

    ``source`` has them in folders ``kind=stream/archive=NAME``.  ``path`` gets
    the normalised ones in ``kind=records`` and beside them, in ``kind=index``,
    a file for each that says where its members lie.  An archive comes to its
    task whole but is inflated piece by piece; what it becomes is closed at
    ``ARCHIVE_BYTES``.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            lines = zlib.compress("".join(entries).encode(), 5, 31)
            return pa.RecordBatch.from_arrays(
                [pa.array(["records", "index"]), pa.array([f"{name}-{number:05d}"] * 2), pa.array([bytes(body), lines], pa.binary())],
                names=["kind", "archive", "body"])

        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                number, body, entries = 0, bytearray(), []
                for head, record in split_records(_inflate(content.as_buffer())):
                    member = zlib.compress(record, 5, 31)
                    entries.append(json.dumps({
                        "offset": len(body), "length": len(member), "record_id": head.get("warc-record-id"),
                        "type": head.get("warc-type"), "uri": head.get("warc-target-uri")}) + "\n")
                    body += member
                    if len(body) >= ARCHIVE_BYTES:
                        yield closed()
                        number, body, entries = number + 1, bytearray(), []
                if entries:
                    yield closed()

    _write_files(_archives(spark, source, "stream").mapInArrow(rewrite, "kind string, archive string, body binary"), path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each record of the normalised archives lies: ``archive``,
    ``offset``, ``length``, ``record_id``, ``type`` and ``uri``."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                entries = b"".join(_inflate(content.as_buffer())).decode().splitlines()
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(entries)), pa.array(entries)], names=["archive", "entry"])

    entry = F.from_json("entry", "offset long, length long, record_id string, type string, uri string")
    return (_archives(spark, path, "index").mapInArrow(lines, "archive string, entry string")
            .select("archive", entry.alias("entry")).select("archive", "entry.*"))


def read_archives(spark: SparkSession, path: str, places: DataFrame | None = None) -> DataFrame:
    """Read the records of normalised archives: all of them, or those at
    ``places``, rows of the index, for which nothing else is inflated.

    The result has ``record_id``, ``type``, ``uri``, ``refers_to``, the
    ``payload`` (null for revisits), and ``payload_bytes`` and
    ``payload_digest`` of the full payload.
    """
    whole = places is None

    def chosen(content: pa.Buffer, entries: list[dict]) -> Iterator[bytes]:
        for entry in entries:
            yield zlib.decompress(content[entry["offset"]:entry["offset"] + entry["length"]], 31)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch.column("content")):
                content, rows, held = content.as_buffer(), [], 0
                pieces = _inflate(content) if whole else chosen(content, batch.column("entries")[i].as_py())
                for head, data in split_records(pieces):
                    at = data.index(b"\r\n\r\n") + 4
                    body = data.index(b"\r\n\r\n", at) + 4
                    payload = None if head["warc-type"] == "revisit" else data[body:-4]
                    rows.append((head["warc-record-id"], head["warc-type"], head.get("warc-target-uri"),
                                 head.get("warc-refers-to"), payload, int(_headers(data[at:body])["content-length"]),
                                 head["warc-payload-digest"].removeprefix("sha256:")))
                    held += len(data)
                    if held > 8 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    names = ("record_id", "type", "uri", "refers_to", "payload", "payload_bytes", "payload_digest")

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=list(names))

    files = _archives(spark, path, "records")
    if places is not None:
        files = files.join(places.groupBy("archive").agg(F.collect_list(F.struct("offset", "length")).alias("entries")), "archive")
    return files.mapInArrow(read, "record_id string, type string, uri string, refers_to string, payload binary, "
                                  "payload_bytes long, payload_digest string")


def _page_id(urn: Column, kind: str) -> Column:
    return F.nullif(F.regexp_extract(urn, "^<urn:page:(.*)>$", 1), F.lit("")).cast(kind)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, normalise the archives and read them back.  Pages that
    share an id are archived each for itself, and no pages give no rows.

    Payload sizes and digests of responses are taken from the payloads that
    were read, those of revisits from their headers."""
    path = run_folder(spark, "archives")
    write_streams(archive_records(spark.read.parquet(f"{root}/pages.parquet")), f"{path}/streams")
    normalise_archives(spark, f"{path}/streams", f"{path}/normalised")
    return read_archives(spark, f"{path}/normalised").select(
        _page_id(F.col("record_id"), "long").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        F.col("type").alias("record_type"), _page_id(F.col("refers_to"), "long").alias("refers_to"))
