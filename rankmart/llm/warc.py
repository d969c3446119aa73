"""Web archives: WARC files written by Spark, and a two-level capture index over them.

Payloads that occur several times are stored once; later captures become revisit records that refer
to the first. Reading an archive back yields one index line per record, with its place in the files.
Lines are sorted by a key with the host's parts reversed, so captures of a site lie together, and cut
into compressed blocks. The table of blocks carries the first and last key of each: its narrow columns
are the sparse directory that leads to a block, in which a binary search finds the lines. A record is
then read by its range of bytes alone.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.session import stored, work_path
from rankmart.sources.tables import read_table

#: Payloads below this many bytes are always stored.
SHARED_BYTES = 100
#: Records per archive file, which bounds the memory that reading one takes, and lines per index block.
FILE_RECORDS, BLOCK_LINES = 4000, 3000
#: Bits of the table that tells pages with a payload of their own from those that may share one.
SHARED_BITS = 1 << 26

_END = "\r\n\r\n"
_LINES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_first_capture(pages: DataFrame, shared: DataFrame) -> DataFrame:
    """Add ``first``, the first page with the same payload, from the table ``shared`` (``digest``, ``first``); NULL
    where it has none.

    Every machine gets a table of bits, on which the digests of shared payloads fall. Only pages whose digest falls
    on one of them are joined; all others, with their whole html, stay where they are.
    """
    at = F.pmod(F.xxhash64("digest"), F.lit(SHARED_BITS))
    bits = shared.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    place = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = pages.withColumn("bucket", F.bitmap_bucket_number(at)).join(F.broadcast(bits), "bucket", "left")
    marked = marked.withColumn("met", F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))).drop("bucket", "bits")
    alone = marked.where("NOT met").withColumn("first", F.lit(None).cast(shared.schema["first"].dataType))
    return alone.unionByName(marked.where("met").join(shared, "digest", "left")).drop("met")


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of records with equal payloads of at least SHARED_BYTES bytes, that with the smallest
    ``page_id`` is a response and the others revisit it; shorter ones are all responses. A NULL html
    is an empty payload; a page without an id is a response that no other refers to. Records end with an empty line each, which makes an archive a text file
    with that separator.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha2(html.cast("binary"), 256).alias("digest"))
    shared = pages.where(F.col("size") >= SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    pages = with_first_capture(pages, stored(shared.where("first < last").select("digest", "first"), "shared-payloads"))
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    refers = F.when(revisit, F.concat(
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    )).otherwise("")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", captured_at),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        refers,
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    pages.select(record.alias("value")).write.option("lineSep", _END).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def site_key(url: str) -> str:
    """A sort key with the host's parts reversed, such as ``org,example,www)/path``."""
    host, slash, rest = re.sub(r"^[^:/?#]*://", "", url).partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def parse_record(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Header fields and content of the record at ``start``, and where the next one starts."""
    head = data.index(_END.encode(), start)
    fields = dict(x.split(": ", 1) for x in data[start:head].decode().split("\r\n")[1:])
    begin = head + 4
    end = begin + int(fields["Content-Length"])
    return fields, data[begin:end], end + 4


def describe(fields: dict[str, str], content: bytes) -> dict:
    """An index line for a record; digest and size of a stored payload are taken from its bytes."""
    head, _, payload = content.partition(_END.encode())
    number = re.compile(r"<urn:page:(-?\d*)>")
    page = number.match(fields["WARC-Record-ID"])[1]
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": int(page) if page else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", head)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": int(number.match(fields["WARC-Refers-To"])[1]) if revisit else None,
    }


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            data, at, rows = content.as_py(), 0, []
            while at < len(data):
                fields, block, after = parse_record(data, at)
                line = describe(fields, block) | {"path": path, "offset": at, "length": after - 4 - at}
                rows.append({"key": site_key(fields.get("WARC-Target-URI", "")), "page_id": line["page_id"], "line": json.dumps(line)})
                at = after
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("line", pa.string())]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def close(rows: list[dict]) -> pa.RecordBatch:
        text = "\n".join(f"{json.dumps(r['key'])}\t{r['line']}" for r in rows).encode()
        return pa.RecordBatch.from_pylist([{"first_key": rows[0]["key"], "last_key": rows[-1]["key"], "lines": zlib.compress(text)}])

    rows: list[dict] = []
    for batch in batches:
        rows += batch.to_pylist()
        while len(rows) >= BLOCK_LINES:
            yield close(rows[:BLOCK_LINES])
            rows = rows[BLOCK_LINES:]
    if rows:
        yield close(rows)


def index_archive(spark: SparkSession, archive: str, path: str) -> None:
    """Read all records of an archive back and write its capture index under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archive).select("path", "content")
    lines = files.mapInArrow(_scan, "key string, page_id long, line string").repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    lines.mapInArrow(_blocks, "first_key string, last_key string, lines binary").write.parquet(path)


def _lines(block: bytes) -> tuple[list[str], list[str]]:
    rows = [x.split("\t", 1) for x in zlib.decompress(block).decode().split("\n")]
    return [json.loads(k) for k, _ in rows], [x for _, x in rows]


def captures(spark: SparkSession, index: str) -> DataFrame:
    """All lines of a capture index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
        for batch in batches:
            for block in batch.column(0):
                yield pa.RecordBatch.from_pylist([json.loads(x) for x in _lines(block.as_py())[1]], schema)

    return spark.read.parquet(index).select("lines").mapInArrow(run, f"{_LINES}, path string, offset long, length long")


def fetch(spark: SparkSession, index: str, url: str) -> list[bytes]:
    """The payloads captured from a URL; a revisit gives that of the capture that it refers to.

    The directory's key ranges select the blocks, a binary search the lines, and only the ranges of
    bytes of the records found are read.
    """
    key = site_key(url)

    def ranged(line: dict) -> bytes:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(line["path"])
        stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(line["offset"])
            data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, line["length"]))
        finally:
            stream.close()
        return parse_record(data)[1].partition(_END.encode())[2]

    out = []
    for row in spark.read.parquet(index).where((F.col("first_key") <= key) & (F.col("last_key") >= key)).select("lines").toLocalIterator():
        keys, lines = _lines(row["lines"])
        for text in lines[bisect.bisect_left(keys, key) : bisect.bisect_right(keys, key)]:
            line = json.loads(text)
            if line["refers_to"] is not None:
                line = captures(spark, index).where(F.col("page_id") == line["refers_to"]).first().asDict()
            out.append(ranged(line))
    return out


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the archive, and return what it holds of each page."""
    root = work_path(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), f"{root}/warc")
    index_archive(spark, f"{root}/warc", f"{root}/index")
    return captures(spark, f"{root}/index").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
