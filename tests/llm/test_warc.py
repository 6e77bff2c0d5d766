"""Test WARC round trips and capture assembly from out-of-order synthetic records."""

import base64
import gzip
import hashlib
import zlib

from freshet.llm import jobs
from freshet.llm.tables import SCHEMAS
from freshet.llm.warc import assemble_captures, read_records, write_archives
from freshet.runtime.session import create_small_df
from tests.building import collect_sorted
from tests.llm.corpus import with_conflicting_columns

# Synthetic pages. One payload mimics a record boundary and one URL embeds a WARC header.
PAGES = [
    (7, "https://a.test/x?y=1", "<p>é</p>"),
    (3, "https://b.test/\r\nWARC-Type: revisit", "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "https://c.test", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (-1, "https://d.test", "long " * 1_000_000),
]


def make_warc_record(
    record_type, record_id, *concurrent_to, more="", block=""
) -> bytes:
    concurrent_headers = "".join(
        f"warc-concurrent-to: <{other_id}>\r\n" for other_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}{more}"
    return f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


def test_edge_case_pages_and_dirty_rows_round_trip(spark, tmp_path):
    dirty_rows = [*PAGES, PAGES[0], (6, None, None), (None, "https://e.test", "no id")]
    pages = with_conflicting_columns(
        create_small_df(spark, dirty_rows, SCHEMAS["pages"])
    )
    write_archives(
        pages, str(tmp_path / "warc"), min_revisit_bytes=1, captures_per_file=2
    )
    captures = assemble_captures(read_records(spark, str(tmp_path))).collect()
    by_page = {int(row.metadata[0].fields[0].value): row for row in captures}
    assert len(captures) == len(PAGES)
    for page_id, _, html in PAGES:
        row = by_page[page_id]
        assert row.content.payload == (html or "").encode()
        assert row.response.declared_digest == f"sha1:{row.content.payload_digest}"
        assert row.response.record_type == ("revisit" if page_id == 7 else "response")
    assert [request.start_line for request in by_page[7].requests] == [
        "GET /x?y=1 HTTP/1.1"
    ]
    assert (by_page[7].target_uri, by_page[4].target_uri) == (PAGES[0][1], None)

    gzip_members = []
    for archive in tmp_path.glob("warc/*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            gzip_members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
            assert decompressor.eof and gzip_members[-1].startswith(b"WARC/1.1\r\n")
    assert len(gzip_members) == 3 * len(PAGES)


def test_archived_pages_links_revisits_to_originals(spark, tmp_path):
    create_small_df(spark, PAGES, SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for page_id, _, html in sorted(PAGES):
        payload = (html or "").encode()
        original_id = {7: 3, 5: 4}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected.append((page_id, len(payload), digest, record_type, original_id))
    assert collect_sorted(jobs.archived_pages(spark, str(tmp_path))) == expected


def test_resolves_revisits_with_skewed_payloads(spark, tmp_path, plans_for_large_data):
    rows = [
        (n, f"https://a.test/{n}", "not found" if n % 4 else f"page {n}")
        for n in range(80)
    ]
    create_small_df(spark, rows, SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    archived = jobs.archived_pages(spark, str(tmp_path))
    assert collect_sorted(archived, "page_id", "payload_bytes", "refers_to") == [
        (n, len(html), 1 if n % 4 and n > 1 else None) for n, _, html in rows
    ]


def test_assembles_captures_across_files_despite_corruption(spark, tmp_path):
    content_type = "Content-Type: application/http;\r\n msgtype=response\r\n"
    records_a = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("metadata", "about-request", "named-by-response"),
        make_warc_record("request", "asks-again", "again"),
        make_warc_record(
            "response",
            "page",
            "named-by-response",
            more=content_type,
            block="HTTP/1.1 200 OK\n\nbody",
        ),
        make_warc_record("request", "orphan", "absent"),
    ]
    records_b = [
        records_a[3],
        make_warc_record("request", "named-by-response"),
        make_warc_record("request", "names-response", "page"),
        make_warc_record("revisit", "again", more="WARC-Refers-To: <page>\r\n"),
        make_warc_record("revisit", "lost", more="WARC-Refers-To: <absent>\r\n"),
    ]
    # Simulate corruption with a truncated record and an invalid gzip file.
    truncated = make_warc_record("response", "cut", block="x" * 9)[:-9]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a) + truncated)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    (tmp_path / "c.warc.gz").write_bytes(b"\x1f\x8bnot gzip at all")

    records = read_records(spark, str(tmp_path))
    assert records.filter("problem IS NOT NULL").count() == 2
    columns = [
        "response.record_type",
        "content.payload",
        "requests.record_id",
        "metadata.record_id",
    ]
    captures = assemble_captures(records).select("capture_id", *columns).toDF(*"abcde")
    assert collect_sorted(captures) == [
        ("again", "revisit", b"body", ["asks-again"], []),
        ("lost", "revisit", None, [], []),
        ("orphan", None, None, ["orphan"], []),
        (
            "page",
            "response",
            b"body",
            ["named-by-response", "names-response"],
            ["about-request"],
        ),
    ]


def test_handles_empty_input(spark, tmp_path):
    write_archives(create_small_df(spark, [], SCHEMAS["pages"]), str(tmp_path / "warc"))
    assert assemble_captures(read_records(spark, str(tmp_path))).collect() == []
