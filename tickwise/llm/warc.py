"""Web archives with a two-level capture index.

Pages are written as WARC records, one gzip member each; a payload that another page has
too is stored once, and the other records revisit it. The index sorts the captures by
reversed host and path, cuts them into compressed blocks, and keeps a sparse directory
of the blocks' first keys. A lookup searches the directory by bisection, reads one range
of the index for the block, and one range of the archive for the record.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import tables
from tickwise.session import run_dir

#: Captures in a compressed block of the index.
BLOCK_LINES = 1000
#: Records up to this far apart are read with one range.
RANGE_BYTES = 4 << 20
#: Payloads from this size on are stored once.
REVISIT_BYTES = 0


def url_key(url: Column) -> Column:
    """The key that sorts a host's pages together: ``com,example,www)/path?query``, lower-cased host."""
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.when(host != "", F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)).otherwise(url), F.lit(""))


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(key: str, url: str, payload: bytes, first: str | None, first_url: str | None, at: str) -> bytes:
    """One WARC record: the response with the page, or a revisit that refers to it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, k)}>"
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {name(key)}", f"WARC-Date: {at}",
        f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http;msgtype=response",
    ]
    body = http + payload
    if first is not None:
        body = http
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(first)}", f"WARC-Refers-To-Target-URI: {' '.join((first_url or '').split())}"]
    head.append(f"Content-Length: {len(body)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    return fields, body.partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", revisit_bytes: int = REVISIT_BYTES, at: datetime | None = None) -> DataFrame:
    """Write every page to archives in ``folder``; returns the captures, stored there as well.

    A capture has url_key, key, url, record_type, refers_to, file, start and size. Of
    pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    smallest key is the response, and repeated rows of that page are responses too. Null
    markup is an empty payload, a null URL an empty one. Other columns are left out.
    """
    spark = pages.sparkSession
    when = (at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    kind = pages.schema[key].dataType.simpleString()
    rows = pages.select(F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"), F.coalesce(F.col(html).cast("binary"), F.lit("").cast("binary")).alias("payload"))
    rows = rows.withColumn("mark", F.sha1("payload"))
    repeated = (
        rows.where((F.length("payload") >= revisit_bytes) & F.col("key").isNotNull()).groupBy("mark")
        .agg(F.min(F.struct("key", "url")).alias("first"), F.count("*").alias("n")).where("n > 1")
        .select("mark", F.col("first.key").alias("first"), F.col("first.url").alias("first_url"))
    )
    revisits = F.col("key") != F.col("first")
    rows = rows.join(repeated, "mark", "left").select(
        url_key(F.col("url")).alias("url_key"), "key", "url", "payload", F.when(revisits, F.col("first")).alias("first"), F.when(revisits, F.col("first_url")).alias("first_url")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that is tried again writes a new file; only captures of finished tasks are kept.
        name, start = f"{folder}/archive/{uuid.uuid4().hex}.warc.gz", 0
        system, path = tables.located(name)
        system.create_dir(path.rpartition("/")[0])
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                starts, sizes = [], []
                for _, k, u, payload, first, first_url in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    pack = zlib.compressobj(3, wbits=31)
                    data = pack.compress(_record(str(k), u, payload, None if first is None else str(first), first_url, when)) + pack.flush()
                    out.write(data)
                    starts.append(start)
                    sizes.append(len(data))
                    start += len(data)
                first = batch.column("first")
                types = pa.array(["response" if x is None else "revisit" for x in first.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], types, first, pa.array([name] * len(batch), pa.string()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                    names=["url_key", "key", "url", "record_type", "refers_to", "file", "start", "size"],
                )

    captures = rows.mapInArrow(run, f"url_key string, key {kind}, url string, record_type string, refers_to {kind}, file string, start long, size long")
    captures.write.parquet(f"{folder}/captures")
    return spark.read.schema(captures.schema).parquet(f"{folder}/captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the two-level index of the captures; returns one row per index file.

    Captures are ranged by url_key and key, so one popular URL may span files. Each file
    holds compressed blocks, then their directory.
    """
    spark = captures.sparkSession

    names = ["first_key", "first_id", "last_key", "last_id", "file"]
    schema = ", ".join(f"{name} string" for name in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/index/{uuid.uuid4().hex}.idx"
        system, path = tables.located(name)
        directory, lines, start, last = [], [], 0, None

        def flush() -> None:
            nonlocal lines, start
            if lines:
                data = zlib.compress("\n".join(json.dumps(x, ensure_ascii=False, default=str) for x in lines).encode())
                directory.append([lines[0][0], lines[0][1], start, len(data)])
                out.write(data)
                lines, start = [], start + len(data)

        system.create_dir(path.rpartition("/")[0])
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    lines.append(row)
                    last = row[:2]
                    if len(lines) == BLOCK_LINES:
                        flush()
            flush()
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + len(data).to_bytes(8, "little"))
        if directory:
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.string()) for x in (*directory[0][:2], *last, name)], names=names)

    lines = captures.select("url_key", F.coalesce(F.col("key").cast("string"), F.lit("")).alias("id"), "file", "start", "size")
    lines = lines.repartitionByRange("url_key", "id").sortWithinPartitions("url_key", "id")
    lines.mapInArrow(run, schema).write.parquet(f"{folder}/index-files")
    return spark.read.schema(schema).parquet(f"{folder}/index-files")


class _IndexFile:
    """One file of the index: its directory in memory, one block at a time."""

    def __init__(self, name: str):
        system, path = tables.located(name)
        self.source = system.open_input_file(path)
        end = self.source.size()
        size = int.from_bytes(self.source.read_at(8, end - 8), "little")
        self.directory = json.loads(zlib.decompress(self.source.read_at(size, end - 8 - size)))
        self.keys = [tuple(x[:2]) for x in self.directory]
        self.at, self.lines = -1, []

    def block(self, i: int) -> list[list]:
        if i != self.at:
            _, _, start, size = self.directory[i]
            self.at, self.lines = i, [json.loads(x) for x in zlib.decompress(self.source.read_at(size, start)).decode().split("\n")]
        return self.lines

    def find(self, key: str, page: str | None) -> Iterator[list]:
        """Lines of a URL key; of one page only, if given."""
        low = (key, page or "")
        i = max(0, bisect_right(self.keys, low) - 1)
        if i and self.keys[i] == low:  # equal lines may begin in the block before
            i = bisect_left(self.keys, low) - 1
        while i < len(self.keys) and self.keys[i] <= (key, page if page is not None else "\U0010ffff"):
            lines = self.block(i)
            for line in lines[bisect_left(lines, list(low), key=lambda x: x[:2]) :]:
                if line[0] != key or page is not None and line[1] != page:
                    return
                yield line
            i += 1


def look_up(wanted: DataFrame, index: DataFrame) -> DataFrame:
    """Where the records of URLs lie: columns url_key, id, file, start and size.

    ``wanted`` has url and id, the page's key as a string; a null id asks for all
    captures of the URL. URLs that weren't captured give no row.
    """
    files = sorted(index.collect())  # one row per index file
    firsts, lasts = [(f.first_key, f.first_id) for f in files], [(f.last_key, f.last_id) for f in files]

    def holding(key: str, page: str | None) -> range:
        """The files that can hold a URL's captures, or that of one page."""
        low, high = ("", "\U0010ffff") if page is None else (page, page)
        return range(bisect_left(lasts, (key, low)), bisect_right(firsts, (key, high)))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(f, k, i) for k, i in zip(*(c.to_pylist() for c in batch.columns), strict=True) for f in holding(k, i)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), *(pa.array([r[j] for r in rows], pa.string()) for j in (1, 2))], names=["at", "url_key", "id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, opened = None, None
        for batch in batches:
            out = []
            for f, key, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if f != at:
                    at, opened = f, _IndexFile(files[f].file)
                out += opened.find(key, page)
            yield pa.RecordBatch.from_arrays([pa.array([x[j] for x in out], pa.string() if j < 3 else pa.int64()) for j in range(5)], names=["url_key", "id", "file", "start", "size"])

    keys = wanted.select(url_key(F.col("url")).alias("url_key"), F.col("id").cast("string").alias("id")).distinct()
    placed = keys.mapInArrow(places, "at long, url_key string, id string")
    placed = placed.repartition(max(1, len(files)), "at").sortWithinPartitions("at", "url_key", "id")
    return placed.mapInArrow(run, "url_key string, id string, file string, start long, size long")


def read_records(found: DataFrame, payload: bool = True) -> DataFrame:
    """Read records by ranges: id, record_type, payload_bytes, payload_digest and payload.

    A revisit has its digest, but no payload and a null size. Records of an archive that
    lie close together are read at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows, out, at = list(zip(*(c.to_pylist() for c in batch.columns), strict=True)), [], 0
            while at < len(rows):
                _, file, start, size = rows[at]
                if file != name:
                    system, path = tables.located(file)
                    name, source = file, system.open_input_file(path)
                end, stop = at + 1, start + size
                while end < len(rows) and rows[end][1] == file and rows[end][2] + rows[end][3] - start <= RANGE_BYTES:
                    stop = max(stop, rows[end][2] + rows[end][3])
                    end += 1
                data = source.read_at(stop - start, start)
                for page, _, s, n in rows[at:end]:
                    fields, body = _parse(zlib.decompress(data[s - start : s - start + n], wbits=31))
                    new = fields["WARC-Type"] == "response"
                    mark = digest(body) if new else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    out.append((page, fields["WARC-Type"], len(body) if new else None, mark, body if new and payload else None))
                at = end
            kinds = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([x[j] for x in out], k) for j, k in enumerate(kinds)], names=["id", "record_type", "payload_bytes", "payload_digest", "payload"])

    ranged = found.select("id", "file", "start", "size").repartitionByRange("file", "start").sortWithinPartitions("file", "start")
    return ranged.mapInArrow(run, "id string, record_type string, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, find each again through the index, and report what its record holds."""
    pages = tables.read(spark, folder, "pages")
    target = run_dir(spark, "archive")
    captures = write_archives(pages, target)
    # Page ids may be null or repeated, so a capture is found by its place, which no other has.
    captures = captures.withColumnRenamed("key", "page_id").withColumn("key", F.concat_ws(":", F.substring_index("file", "/", -1), "start"))
    index = write_index(captures, target)
    records = read_records(look_up(captures.select("url", F.col("key").alias("id")), index), payload=False).drop("payload")
    records.write.parquet(f"{target}/records")
    records = spark.read.schema(records.schema).parquet(f"{target}/records")
    # A revisit's payload is that of the response it refers to.
    found = captures.select("page_id", F.col("key").alias("id"), "refers_to").join(records, "id")
    originals = found.where("record_type = 'response' and page_id is not null").select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("first_bytes"))
    return (
        found.join(originals.dropDuplicates(["refers_to", "payload_digest"]), ["refers_to", "payload_digest"], "left")
        .select("page_id", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
    )
