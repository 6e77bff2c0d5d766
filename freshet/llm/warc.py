"""Web archives: write pages as WARC files, read records, and assemble them into captures."""

import datetime
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshet.llm import warc_format
from freshet.llm.groups import ExactDuplicates
from freshet.llm.staging import STAGING_WRITE_CONF, Staged
from freshet.llm.tables import deduplicate_by_id
from freshet.llm.urls import extract_host, extract_path, extract_query
from freshet.operators.skew import HotKeys
from freshet.runtime import files
from freshet.runtime.session import default_settings, run_concurrently

RECORD_SCHEMA = """
    file string, problem string, record_id string, record_type string, target_uri string,
    date string, concurrent_to array<string>, refers_to string, declared_digest string,
    start_line string, fields array<struct<name:string, value:string>>,
    payload binary, payload_bytes long, payload_digest string"""

_CAPTURE_TYPES = ("response", "revisit", "resource")
_ATTACHED_TYPES = ("request", "metadata")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captures_per_file: int = 4000,
    date: datetime.datetime | None = None,
) -> None:
    """Write pages to a new directory of ``.warc.gz`` files, with one gzip member per record.

    Each page produces a request, a response and a metadata record containing its ``page-id``.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets the
    response record and the rest get revisit records. Null HTML becomes an empty payload, and a null
    URL omits the target URI. Rows with a null id are dropped, and duplicate ids keep the row with
    the greatest HTML value. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit("")).alias("text")
    unique_pages = deduplicate_by_id(
        pages.select(F.col("page_id").cast("long").alias("doc_id"), html, "url")
    )
    revisits = (
        ExactDuplicates(unique_pages)
        .later.as_lookup()
        .where(F.col("n_bytes") >= min_revisit_bytes)
    )
    url = F.col("url")
    resource = F.concat_ws(
        "?", extract_path(url), F.nullif(extract_query(url), F.lit(""))
    )
    captures = unique_pages.join(
        revisits.drop("n_bytes"), "doc_id", "left"
    ).withColumns(
        {
            "text": F.col("text").cast("binary"),
            "host": extract_host(url),
            "resource": resource,
        }
    )
    timestamp = f"{(date or datetime.datetime.now()).astimezone(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    encoded_df = captures.mapInArrow(
        partial(_encode_captures, uuid.uuid4(), timestamp), "value binary"
    )
    # Spark's text writer commits files safely on any file system and writes bytes unchanged. The
    # line separator it appends to each capture supplies the last byte of the gzip trailer.
    spark = pages.sparkSession
    writer = encoded_df.select(F.col("value").cast("string")).write
    with default_settings(spark, STAGING_WRITE_CONF):
        writer.option("maxRecordsPerFile", captures_per_file).text(
            output_dir, "none", lineSep="\0"
        )
    part_files = [
        f"{output_dir}/{x}"
        for x in files.list_names(spark, output_dir)
        if x.endswith(".txt")
    ]
    run_concurrently(
        spark,
        *(partial(files.rename, spark, x, f"{x[:-4]}.warc.gz") for x in part_files),
    )


def read_records(
    spark: SparkSession, input_dir: str, keep_payloads: bool = True
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files recursively, one :data:`RECORD_SCHEMA` row per record.

    ``fields`` holds the HTTP headers or a metadata record's fields, and ``payload`` holds the body.
    Payload size and digest are computed from the bytes read. If only those are needed, disable
    ``keep_payloads`` to leave ``payload`` null. A corrupt file yields its records up to the error,
    then one row with ``problem`` set. A task holds one file in memory, which must be under 2 GB.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true"
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    decode = partial(_decode_archives, to_arrow_schema(schema), keep_payloads)
    return reader.load(input_dir).select("path", "content").mapInArrow(decode, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one nested row per capture, regardless of source file or order.

    A capture is a response, revisit or resource record, which supplies ``capture_id``,
    ``target_uri``, ``date`` and ``response``. ``requests`` and ``metadata`` hold the records linked
    to it by WARC-Concurrent-To in either direction, directly or transitively. ``content`` is the
    payload; for a revisit it is the referenced record's payload, or null if that record is missing.

    Each request or metadata record is assigned to the nearest capture, with ties broken by smallest
    id. An orphaned record gets its own row with a null ``response``. Records are deduplicated by
    id. Other record types and records with a null id are dropped.
    """
    is_valid = F.col("record_id").isNotNull() & F.col("record_type").isin(
        *_CAPTURE_TYPES, *_ATTACHED_TYPES
    )
    staged_records = Staged(records.where(is_valid), "warc-records").rows
    content_cols = ["payload", "payload_bytes", "payload_digest"]
    header_cols = ["record_type", "target_uri", "date", "start_line", "fields"]
    link_cols = ["concurrent_to", "refers_to", "declared_digest"]
    unique_records = deduplicate_by_id(
        staged_records.select("record_id", *header_cols, *link_cols, *content_cols)
    )
    is_capture = F.col("record_type").isin(*_CAPTURE_TYPES)

    def collect_records(record_type: str):
        record = F.struct("record_id", *header_cols[1:], "payload")
        return F.sort_array(
            F.collect_list(F.when(F.col("record_type") == record_type, record))
        )

    attached_records = (
        unique_records.where(~is_capture)
        .join(_resolve_capture_ids(unique_records), "record_id", "left")
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    capture_headers = unique_records.where(is_capture).select(
        F.col("record_id").alias("capture_id"),
        F.struct(*header_cols, "refers_to", "declared_digest").alias("response"),
        F.when(is_revisit, F.col("refers_to")).alias("original"),
    )
    originals = unique_records.where(is_capture & ~is_revisit)
    payloads = originals.select(F.col("record_id").alias("original"), *content_cols)
    hot_keys = HotKeys(
        capture_headers.dropna(subset="original").groupBy("original").count()
    )
    captures = capture_headers.join(attached_records, "capture_id", "full")
    captures = captures.withColumn("original", F.coalesce("original", "capture_id"))

    def coalesce_field(name: str):
        fallbacks = (
            F.get(F.col(f"{kind}.{name}"), 0) for kind in ("requests", "metadata")
        )
        return F.coalesce(f"response.{name}", *fallbacks).alias(name)

    joined_df = hot_keys.join(
        captures, payloads, ["original"], "capture_id", keep_unmatched=True
    )
    return joined_df.select(
        "capture_id",
        coalesce_field("target_uri"),
        coalesce_field("date"),
        "response",
        *(F.coalesce(kind, F.array()).alias(kind) for kind in ("requests", "metadata")),
        F.struct(*content_cols).alias("content"),
    )


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map ``record_id`` to ``capture_id`` by breadth-first search from the capture records."""
    directed_edges = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    captures = records.where(F.col("record_type").isin(*_CAPTURE_TYPES))
    frontier = captures.select("record_id", F.col("record_id").alias("capture_id"))
    edges = directed_edges.union(directed_edges.select("other", "record_id"))
    assignments = frontier.limit(0)
    min_capture_id = F.min("capture_id").alias("capture_id")
    while True:
        pending_edges = edges.join(frontier, "record_id", "left_anti")
        hop_df = pending_edges.join(
            frontier.withColumnRenamed("record_id", "other"), "other", "left"
        )
        staged_hop = Staged(hop_df, "warc-hop", found=F.count("capture_id"))
        frontier = staged_hop.rows.dropna().groupBy("record_id").agg(min_capture_id)
        edges = staged_hop.rows.drop("capture_id")
        assignments = assignments.union(frontier)
        if staged_hop.figures["found"] in (0, staged_hop.count):
            return assignments


def _encode_captures(
    run: uuid.UUID, stamp: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            pages = batch.slice(start, 500).to_pylist()
            captures = [
                b"".join(
                    map(_compress_record, _build_capture_records(run, stamp, page))
                )[:-1]
                for page in pages
            ]
            yield pa.record_batch({"value": captures})


def _compress_record(record: bytes) -> bytes:
    return zlib.compress(record, zlib.Z_BEST_SPEED, warc_format.GZIP_WBITS)


def _build_capture_records(run: uuid.UUID, stamp: str, page: dict) -> Iterator[bytes]:
    """Yield a page's WARC records. The last is short, so its gzip member ends in a zero byte."""

    def make_record_id(role: str, page_id: int = page["doc_id"]) -> str:
        return f"<urn:uuid:{uuid.uuid5(run, f'{role} {page_id}')}>"

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        extra_headers: dict,
        block: bytes,
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": stamp,
        }
        headers |= {
            "WARC-Target-URI": page["url"],
            "Content-Type": content_type,
            **extra_headers,
        }
        return warc_format.encode_record(headers, block)

    payload = page["text"]
    capture_id = make_record_id("capture")
    link_headers = {"WARC-Concurrent-To": capture_id}
    resource, host = (
        quote(page[part], safe="/?&=%:@+,;[]") for part in ("resource", "host")
    )
    request = (
        f"GET /{resource.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )
    yield build_record(
        "request",
        make_record_id("request"),
        "application/http;msgtype=request",
        link_headers,
        request,
    )

    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    response += b"Content-Length: %d\r\n\r\n" % len(payload)
    record_type, extra_headers = "response", {
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}"
    }
    if page["first_id"] is not None:
        record_type, payload = "revisit", b""
        extra_headers["WARC-Profile"] = _REVISIT_PROFILE
        extra_headers["WARC-Refers-To"] = make_record_id("capture", page["first_id"])
    yield build_record(
        record_type,
        capture_id,
        "application/http;msgtype=response",
        extra_headers,
        response + payload,
    )

    fields = b"page-id: %d\r\n" % page["doc_id"]
    yield build_record(
        "metadata",
        make_record_id("metadata"),
        "application/warc-fields",
        link_headers,
        fields,
    )


def _decode_archives(
    schema: pa.Schema, keep_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            for row in _iter_archive_rows(path.as_py(), content.as_py()):
                rows.append(row if keep_payloads else row | {"payload": None})
                buffered_bytes += 1000 + row.get("payload_bytes", 0)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_archive_rows(path: str, archive: bytes) -> Iterator[dict]:
    try:
        for headers, block in warc_format.decode_records(archive):
            yield {"file": path, **_record_to_row(headers, block)}
    except (ValueError, EOFError, zlib.error) as error:
        yield {"file": path, "problem": str(error)}


def _record_to_row(headers: warc_format.Headers, block: bytes) -> dict:
    header_map = dict(headers)
    content_type = header_map.get("content-type", "").lower()
    start_line, fields, payload = None, [], block
    if content_type.startswith("application/http"):
        start_line, fields, payload = warc_format.decode_http(block)
    elif content_type.startswith("application/warc-fields"):
        fields = warc_format.decode_headers(block)
        payload = b""
    return {
        "record_id": header_map.get("warc-record-id", "").strip("<>") or None,
        "record_type": header_map.get("warc-type", "").lower(),
        "target_uri": header_map.get("warc-target-uri"),
        "date": header_map.get("warc-date"),
        "concurrent_to": [
            x.strip("<>") for name, x in headers if name == "warc-concurrent-to"
        ],
        "refers_to": header_map.get("warc-refers-to", "").strip("<>") or None,
        "declared_digest": header_map.get("warc-payload-digest"),
        "start_line": start_line,
        "fields": fields,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": warc_format.payload_digest(payload),
    }
