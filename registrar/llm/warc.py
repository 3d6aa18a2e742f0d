"""Web archives written and read as tables of payload chunks.

A payload is handled as rows of (record, chunk number, bytes).  Each chunk row
carries the length and SHA-1 digest of the payload up to its end, so a payload
of any size is digested, written and read without ever being held whole.

Archives are gzip-compressed WARC 1.1 files.  A response record holds an HTTP
message whose body uses chunked transfer coding, one line for a chunk's size
and one block for its bytes, which Spark's text writer can stream.  A payload
that an earlier written decision calls a copy becomes a revisit record.  The
reader also takes archives of other programs, with bodies of any coding.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 14
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = "record_id string, chunk_no long, data binary, bytes_so_far long, digest_so_far string, is_last boolean"


def _chunk_count(payload: Column) -> Column:
    """Chunks of a payload; an empty one has a single empty chunk."""
    return F.greatest(F.ceil(F.octet_length(payload) / CHUNK_BYTES), F.lit(1)).cast("long")


def _chunk(payload: Column, number: Column) -> Column:
    return F.substring(payload, (number * CHUNK_BYTES + 1).cast("int"), F.lit(CHUNK_BYTES))


def base32_sha1(state) -> str:
    return base64.b32encode(state.digest()).decode()


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state, size = hashlib.sha1(), 0
    for batch in batches:
        lengths, digests = [], []
        for number, data in zip(batch.column("chunk_no").to_pylist(), batch.column("data")):
            if number == 0:
                state, size = hashlib.sha1(), 0
            state.update(data.as_buffer())
            size += len(data.as_buffer())
            lengths.append(size)
            digests.append(base32_sha1(state))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("record_id", "chunk_no", "data")), pa.array(lengths, pa.int64()),
             pa.array(digests, pa.string()), batch.column("is_last")],
            names=["record_id", "chunk_no", "data", "bytes_so_far", "digest_so_far", "is_last"])


def payload_chunks(records: DataFrame, id_column: str, payload_column: str) -> DataFrame:
    """The chunk table of a column of texts or bytes; NULL payloads are empty.

    A row's chunks follow each other in one partition, so their running digests
    need no shuffle.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = records.select(F.col(id_column).cast("string").alias("record_id"), payload.alias("payload"))
    rows = rows.withColumn("n", _chunk_count(F.col("payload")))
    chunks = rows.withColumn("chunk_no", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
    return chunks.select("record_id", "chunk_no", _chunk(F.col("payload"), F.col("chunk_no")).alias("data"),
                         (F.col("chunk_no") == F.col("n") - 1).alias("is_last")).mapInArrow(_digest, CHUNK_SCHEMA)


def payload_copies(chunks: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """Per record: its full length and digest, and ``refers_to``, the record whose payload it repeats.

    Of records with equal payloads of at least `least_bytes` bytes, the one
    with the greatest `order` (a column over ``record_id``) holds the payload.
    Only digests are shuffled.
    """
    whole = chunks.where("is_last").select("record_id", F.col("bytes_so_far").alias("payload_bytes"),
                                           F.col("digest_so_far").alias("payload_digest")).distinct()
    holders = (whole.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
               .agg(F.max_by("record_id", order).alias("holder")))
    return whole.join(holders, "payload_digest", "left").select(
        "record_id", "payload_bytes", "payload_digest",
        F.when(~F.col("holder").eqNullSafe(F.col("record_id")), F.col("holder")).alias("refers_to"))


def _quoted(name: Column) -> Column:
    """The record id of a name and its payload: one name may stand for several payloads."""
    return F.concat(F.lit("<urn:record:"), F.url_encode(name), F.lit(":"), F.col("payload_digest"), F.lit(">"))


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32; ten hex digits are eight base32 digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(records: DataFrame, copies: DataFrame, path: str, id_column: str, url_column: str,
                  payload_column: str, written_at: datetime | None = None) -> None:
    """Write one WARC record per row, as gzip files in a new folder.

    `copies` comes from `payload_copies` over the same rows.  Control
    characters in a URL are dropped; a NULL URL leaves out the target line.
    Rows with a NULL id are archived under an empty id.  An id may come with
    several payloads, each a record of its own; rows that repeat id and payload
    are written once each, under one record id.
    """
    now = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    key = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    known = copies.select(F.coalesce("record_id", F.lit("")).alias("key"), "payload_digest", "refers_to")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = records.select(key.alias("key"), F.regexp_replace(url_column, r"\p{Cntrl}", "").alias("url"),
                          payload.alias("payload"), payload_digest(payload).alias("payload_digest"))
    rows = rows.join(known, ["key", "payload_digest"])
    size, count = F.octet_length("payload"), _chunk_count(F.col("payload"))
    revisit = F.col("refers_to").isNotNull()
    # Each chunk takes a size line, its bytes and two line ends; a last chunk of size 0 closes the body.
    rest = size - (count - 1) * CHUNK_BYTES
    body = F.when(size == 0, 5).otherwise(
        (count - 1) * (CHUNK_BYTES + 4 + len(f"{CHUNK_BYTES:x}")) + rest + 4 + F.length(F.hex(rest.cast("long"))) + 5)
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _quoted(F.col("key"))), F.lit(f"WARC-Date: {now}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), _quoted(F.col("refers_to")))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, len(REVISIT_HEADER))
                 .otherwise(body + len(HTTP_HEADER)).cast("long").cast("string")),
        F.lit(""), F.when(revisit, REVISIT_HEADER[:-2]).otherwise(HTTP_HEADER[:-2]))
    # Lines of a record, each ended by the writer: header, size and bytes of each chunk, and the end.
    # The first line ends the HTTP header with an empty line; two empty lines end a record.
    chunks = F.when(revisit | (size == 0), 0).otherwise(count)
    line = F.col("line")
    number = F.floor((line - 1) / 2)
    data = _chunk(F.col("payload"), number)
    last = F.when(revisit, F.lit("\r\n")).otherwise(F.lit("0\r\n\r\n\r\n"))
    value = (F.when(line == 0, F.col("header")).when(line > 2 * F.col("chunks"), last)
             .when(line % 2 == 1, F.lower(F.hex(F.octet_length(data).cast("long")))).otherwise(data.cast("string")))
    lines = (rows.select(header.alias("header"), chunks.cast("long").alias("chunks"), "payload",
                         revisit.alias("revisit"), "refers_to")
             .withColumn("line", F.explode(F.sequence(F.lit(0).cast("long"), 2 * F.col("chunks") + 1))))
    lines.select(value.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


ARCHIVE_SCHEMA = "record_type string, target_uri string, refers_to string, declared_digest string, " + CHUNK_SCHEMA


def _id_of(value: str | None) -> str | None:
    found = re.fullmatch(r"<urn:record:([^:]*):\w*>", value or "")
    return unquote(found[1].replace("+", " ")) if found else value


class _Reader:
    """Reads archive lines into chunk rows.

    A record's block has as many bytes as its ``Content-Length`` says.  The
    payload is the block without its HTTP header, freed from chunked coding.
    """

    def __init__(self) -> None:
        self.part, self.fields, self.http, self.left = "start", {}, {}, 0
        self.rows: list[tuple] = []

    def read(self, line: bytes) -> None:
        if self.part == "start":
            if line.startswith(b"WARC/"):
                self.part, self.fields, self.http = "fields", {}, {}
                self.state, self.size, self.number, self.pieces, self.held = hashlib.sha1(), 0, 0, [], 0
        elif self.part == "fields":
            if line:
                self._note(self.fields, line)
            else:
                self.left = int(self.fields.get("content-length") or 0)
                self.part = "http" if self.fields.get("content-type", "").startswith("application/http") else "plain"
        else:
            # The line end belongs to the block unless the block stops before it.
            ended = len(line) >= self.left
            self._block(line[:self.left], b"" if ended else b"\r\n")
            self.left -= len(line) + 2
            if ended:
                self._pass_on()
                self._row(b"", True)
                self.part = "start"

    def _note(self, fields: dict[str, str], line: bytes) -> None:
        name, _, text = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = text.strip()

    def _block(self, line: bytes, end: bytes) -> None:
        if self.part == "http":
            if line:
                self._note(self.http, line)
            else:
                self.part = "size" if self.http.get("transfer-encoding", "").lower() == "chunked" else "plain"
        elif self.part == "size":
            size = re.fullmatch(rb"([0-9A-Fa-f]+)\s*(;.*)?", line)
            if size:
                self.wanted = int(size[1], 16)
                self.part = "data" if self.wanted else "trailer"
            else:  # Some programs store the decoded body below the header it was sent with.
                self.part = "plain"
                self._add(line + end)
        elif self.part == "data":
            whole = len(line) >= self.wanted
            self._add(line[:self.wanted] if whole else line + end)
            self.wanted -= len(line) + 2
            if whole:
                self.part = "size"
        elif self.part == "plain":
            self._add(line + end)

    def _add(self, data: bytes) -> None:
        self.pieces.append(data)
        self.held += len(data)
        if self.held >= CHUNK_BYTES:
            self._pass_on()

    def _pass_on(self) -> None:
        data = b"".join(self.pieces)
        self.pieces, self.held = [], 0
        for at in range(0, len(data), CHUNK_BYTES):
            part = data[at:at + CHUNK_BYTES]
            self.state.update(part)
            self.size += len(part)
            self._row(part, False)
            self.number += 1

    def _row(self, data: bytes, last: bool) -> None:
        fields = self.fields
        self.rows.append((fields.get("warc-type"), fields.get("warc-target-uri"), _id_of(fields.get("warc-refers-to")),
                          fields.get("warc-payload-digest", "").removeprefix("sha1:"), _id_of(fields.get("warc-record-id")),
                          self.number, data, self.size, base32_sha1(self.state), last))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunk rows from the lines of archives, each a whole file in order."""
    reader = _Reader()
    for batch in batches:
        for line in batch.column(0).to_pylist():
            reader.read(line)
        yield pa.RecordBatch.from_pylist([dict(zip(_FIELDS.names, row)) for row in reader.rows], schema=_FIELDS)
        reader.rows = []


_FIELDS = pa.schema([("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
                     ("declared_digest", pa.string()), ("record_id", pa.string()), ("chunk_no", pa.int64()),
                     ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()),
                     ("is_last", pa.bool_())])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of an archive folder, with each record's type, URL, referred record and declared digest.

    Compressed files are read whole and in order by one task each, line by
    line; a body without carriage returns is one line.  The last row of a record
    has no bytes and carries the digest of the full payload; a revisit has only
    that row, with the digest of no bytes.
    """
    lines = spark.read.option("lineSep", "\r\n").text(path).select(F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(_parse, ARCHIVE_SCHEMA)


def archived_payloads(chunks: DataFrame) -> DataFrame:
    """One row per archived record with the length and digest of its payload, revisits resolved to their response.

    A revisit finds its response by the id it refers to and the digest it declares.
    """
    revisit = F.col("record_type") == "revisit"
    ends = chunks.where("is_last").select(
        "record_id", "record_type", "refers_to", "target_uri", "bytes_so_far",
        F.when(revisit, F.col("declared_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"))
    held = (ends.where(F.col("record_type") == "response").groupBy(F.col("record_id").alias("holder"), "payload_digest")
            .agg(F.first("bytes_so_far").alias("held_bytes")))
    return (ends.withColumn("holder", F.when(revisit, F.col("refers_to"))).join(held, ["holder", "payload_digest"], "left")
            .select("record_id", F.when(revisit, F.col("held_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
                    "payload_digest", "record_type", "refers_to", "target_uri"))
