"""Web pages in WARC archives: long records in segments, equal payloads stored once.

Writing: a page's HTTP response, its body in chunked transfer framing, becomes a response
record; what exceeds the segment size goes on in continuation records that name the first
one's id, their number and, in the last one, the total length.  A page whose payload
another page has as well becomes a revisit record that refers to it.

Reading: continuation records are grouped by the id of their origin, put in order of
their numbers, checked against the total length, and only then is the framing taken off.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.storage import filesystem, new_folder, prepare, stored

SEGMENT_BYTES = 1 << 20
ARCHIVE_BYTES = 64 << 20  # a new archive file begins beyond this size
CHUNK_BYTES = 16 << 10
FETCHED = "2025-06-02T00:00:00Z"  # the tables keep no time of their own

_READ = "kind string, record string, origin string, number int, total long, refers string, digest string, block binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Takes chunked transfer framing off; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2:end + 2 + size]
        if len(part) != size:
            raise ValueError("a chunk is shorter than its size says")
        parts.append(part)
        at = end + 4 + size


def payload_of(http: bytes) -> bytes:
    """The body of an HTTP message without its transfer framing."""
    head, _, body = http.partition(b"\r\n\r\n")
    framed = any(line.lower().replace(b" ", b"") == b"transfer-encoding:chunked" for line in head.split(b"\r\n"))
    return unchunked(body) if framed else body


def _record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", str(len(block)))])
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def page_records(page_id: int, url: str | None, payload: bytes, refers_to: int | None,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a response in one or more segments, or a revisit."""
    address = "".join(c for c in url or "about:blank" if c >= " ")
    common = [("WARC-Date", FETCHED), ("WARC-Target-URI", address), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response")]
    # The digest tells rows with one id apart, and equal payloads have it in common.
    name_of = lambda page: f"<urn:page:{page}:{payload_digest(payload)}>"
    name = name_of(page_id)
    if refers_to is not None:
        http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record([("WARC-Type", "revisit"), ("WARC-Record-ID", name), ("WARC-Refers-To", name_of(refers_to)),
                       ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), *common], http)
        return
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [http[i:i + segment_bytes] for i in range(0, len(http), segment_bytes)]
    first = [("WARC-Type", "response"), ("WARC-Record-ID", name), *common]
    yield _record(first + [("WARC-Segment-Number", "1")] * (len(parts) > 1), parts[0])
    for number, part in enumerate(parts[1:], 2):
        last = [("WARC-Segment-Total-Length", str(len(http)))] * (number == len(parts))
        yield _record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"{name[:-1]}:{number}>"), ("WARC-Date", FETCHED),
                       ("WARC-Target-URI", address), ("WARC-Segment-Origin-ID", name), ("WARC-Segment-Number", str(number)), *last], part)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Writes a record for every page to archives below ``folder`` and returns their (path, records).

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the largest id
    is stored and the others refer to it.  NULL payloads count as empty.  Repeated rows give
    repeated records, and pages without an id are stored whole.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("same", F.sha1("payload"))
    owners = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("same")
              .agg(F.max("id").alias("refers"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Payloads are dealt by page and only ids by payload, so that a page with many copies burdens no task.
    revisits = rows.select("same", "id").distinct().join(owners, "same").where("refers != id")
    rows = rows.join(revisits, ["same", "id"], "left").select("id", "url", "payload", "refers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple[str, int]] = []
        out, count = None, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"  # no other attempt writes to it
                    fs, name = filesystem(path)
                    fs.create_dir(name.rpartition("/")[0], recursive=True)
                    out, count = fs.open_output_stream(name, compression=None), 0
                    out.write(_record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", FETCHED),
                                       ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))
                for record in page_records(*row, segment_bytes):
                    out.write(record)
                    count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    done.append((path, count))
                    out = None
        if out is not None:
            out.close()
            done.append((path, count))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
                                         ["path", "records"])

    return stored(rows.mapInArrow(run, "path string, records long"), "archives")


def parse_records(source: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by lower-case name, block) of each record of an uncompressed archive stream."""
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := source.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        block = source.read(size := int(fields["content-length"]))
        if len(block) != size:
            raise ValueError("an archive ends within a record")
        yield fields, block


def read_archives(archives: DataFrame) -> DataFrame:
    """All records but warcinfo, one row each: kind, record, origin, number, total, refers, digest, block.

    They are stored, so that each archive is unpacked once and no task runs two Python functions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(found: list[tuple]) -> pa.RecordBatch:
            types = [pa.string()] * 3 + [pa.int32(), pa.int64(), pa.string(), pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                              ["kind", "record", "origin", "number", "total", "refers", "digest", "block"])

        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, name = filesystem(path)
                found, held = [], 0
                with fs.open_input_stream(name, compression=None) as raw, gzip.open(raw) as source:
                    for x, block in parse_records(source):
                        if x["warc-type"] == "warcinfo":
                            continue
                        found.append((x["warc-type"], x["warc-record-id"], x.get("warc-segment-origin-id", x["warc-record-id"]),
                                      int(k) if (k := x.get("warc-segment-number")) else None, int(t) if (t := x.get("warc-segment-total-length")) else None,
                                      x.get("warc-refers-to"), x.get("warc-payload-digest", "").removeprefix("sha1:") or None, block))
                        held += len(block)
                        if held > 8 << 20:
                            yield table(found)
                            found, held = [], 0
                if found:
                    yield table(found)

    spark = archives.sparkSession
    paths = [r["path"] for r in archives.select("path").collect()]  # a row per file
    work = spark.createDataFrame(list(enumerate(paths)), "task int, path string")
    return stored(work.repartitionById(max(1, len(paths)), F.col("task")).select("path").mapInArrow(run, _READ), "records", "zstd")


def reassembled(records: DataFrame) -> DataFrame:
    """Every page's whole record: kind, record, refers, digest, http.

    Only records in several segments are shuffled.  A missing segment, or segments that do
    not add up to the total length, raise an error.
    """
    parts = records.where(F.col("number").isNotNull())  # only records in segments state one
    head = F.when(F.col("kind") != "continuation", F.struct("kind", "refers", "digest"))
    # Repeated rows have equal records.  Each segment is kept once, and the whole record as often as it was there.
    parts = parts.groupBy("origin", "number").agg(
        F.first("block").alias("block"), F.max("total").alias("total"), F.max(head).alias("head"), F.count("*").cast("int").alias("copies"))
    whole = parts.groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total"), F.max("head").alias("head"),
        F.min("copies").alias("copies"))
    http = F.aggregate("parts", F.lit(b""), lambda sofar, p: F.concat(sofar, p["block"]))
    whole = whole.select("head.kind", F.col("origin").alias("record"), "head.refers", "head.digest", http.alias("http"), "total", "copies")
    fault = F.concat(F.lit("segments do not add up to the total length: "), F.col("record"))
    whole = whole.withColumn("http", F.when(F.octet_length("http") == F.col("total"), F.col("http")).otherwise(F.raise_error(fault).cast("binary")))
    whole = whole.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies")
    single = records.where(F.col("number").isNull()).select("kind", "record", "refers", "digest", F.col("block").alias("http"))
    return single.unionByName(whole.drop("total"))


def archived_pages(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of whole records.

    A response's payload is measured after its framing is taken off, and must have the
    digest that its record states; a revisit keeps its payload's length and digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for kind, digest, http in zip(*(batch.column(c).to_pylist() for c in ("kind", "digest", "http"))):
                if kind == "revisit":
                    length = next(line for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
                    sizes.append(int(length.partition(b":")[2]))
                else:
                    payload = payload_of(http)
                    sizes.append(len(payload))
                    if digest != payload_digest(payload):
                        raise ValueError("a payload does not have the digest that its record states")
                digests.append(digest)
            yield pa.RecordBatch.from_arrays(
                [batch.column("record"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), batch.column("kind"), batch.column("refers")],
                ["record", "payload_bytes", "payload_digest", "record_type", "refers"])

    number = lambda c: F.regexp_extract(c, r"page:(-?\d+)", 1).try_cast("long")  # NULL for a page without an id
    return (records.select("record", "kind", "refers", "digest", "http")
            .mapInArrow(run, "record string, payload_bytes long, payload_digest string, record_type string, refers string")
            .select(number("record").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    F.when(F.col("refers").isNotNull(), number("refers")).alias("refers_to")))


def archived_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    pages = prepare(spark).read.parquet(f"{tables_dir}/pages.parquet")
    return archived_pages(reassembled(read_archives(write_archives(pages, new_folder(spark, "warc")))))
