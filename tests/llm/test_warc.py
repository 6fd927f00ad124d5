"""Tests for WARC archives: lossless round trips, record format and selective reads."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from termloom.llm.warc import (
    coalesce_ranges,
    index_warc,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tests.llm.corpus import random_sentences
from tests.support.tables import row_multiset, create_dataframe

SCHEMA = "page_id bigint, url string, html string"
SHARED_PAYLOAD = "é" * 50
# Synthetic pages; one contains a record terminator, and one URL attempts header injection.
PAGES = [
    *[
        (7, "http://a.example/7", SHARED_PAYLOAD),
        (3, None, SHARED_PAYLOAD),
        (9, "http://a.example/9", SHARED_PAYLOAD),
    ],
    *[
        (9, "http://a.example/9", SHARED_PAYLOAD),
        (None, "http://a.example/none", SHARED_PAYLOAD),
    ],
    *[(10, "http://a.example/x", "x" * 99), (11, "http://a.example/x", "x" * 99)],
    *[(12, "http://a.example/ø\r\nPage-ID: 1", None), (13, "", "")],
    (14, "http://a.example/14", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (15, "http://a.example/15", random_sentences(1, 50_000)),
]


def make_record(record_type, block, *fields):
    """Build a synthetic WARC record formatted like a third-party crawler's output."""
    header = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        "WARC-Record-ID: <urn:x:1>",
        *fields,
    ]
    header = "\r\n".join([*header, f"Content-Length: {len(block)}"]).encode()
    return b"\r\n\r\n".join([header, block, b""])


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "crawl 1"
    pages_df = create_dataframe(spark, SCHEMA, PAGES).selectExpr(
        "*", "0 AS digest", "0 AS payload"
    )
    return (
        write_warc(pages_df.coalesce(1), str(archive_dir), file_bytes=1000),
        archive_dir,
    )


def test_round_trip_preserves_all_pages(archive):
    index_df, archive_dir = archive
    pages_df = resolve_revisits(
        read_warc(index_df, str(archive_dir)), html=F.col("payload").cast("string")
    )
    expected = [
        (
            page_id,
            *(("revisit", 3) if page_id in (7, 9) else ("response", None)),
            hashlib.sha256((html or "").encode()).hexdigest(),
            html or "",
        )
        for page_id, _, html in PAGES
    ]
    assert row_multiset(pages_df.drop("url")) == row_multiset(expected)
    assert row_multiset(index_df.select("page_id", "url")) == row_multiset(
        [page[:2] for page in PAGES]
    )


def test_index_ranges_cover_files_and_point_to_gzipped_records(archive):
    index_df, archive_dir = archive
    files = {
        path.name: path.read_bytes() for path in (archive_dir / "archives").iterdir()
    }
    entries = index_df.collect()
    assert len(files) > 1
    assert sum(entry.length for entry in entries) == sum(map(len, files.values()))
    records = {
        e.page_id: gzip.decompress(files[e.file][e.offset :][: e.length])
        for e in entries
    }
    for record in records.values():
        header, _, rest = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and rest.endswith(b"\r\n\r\n")
        assert b"Content-Length: %d" % (len(rest) - 4) in header.split(b"\r\n")
    original_id = records[3].split(b"WARC-Record-ID: ")[1].split()[0]
    assert (
        b"WARC-Refers-To: " + original_id in records[7]
        and SHARED_PAYLOAD.encode() not in records[7]
    )


def test_only_selected_records_are_read(archive):
    index_df, archive_dir = archive
    selected_df = read_warc(
        index_df.filter("page_id IN (11, 12)"), str(archive_dir), max_gap=0
    )
    assert row_multiset(
        selected_df.select("page_id", "url", "payload")
    ) == row_multiset(
        [
            (11, "http://a.example/x", b"x" * 99),
            (12, "http://a.example/%C3%B8%0D%0APage-ID:%201", b""),
        ]
    )


def test_invalid_record_offset_raises(archive):
    index_df, archive_dir = archive
    with pytest.raises(PythonException):
        read_warc(
            index_df.limit(1).withColumn("offset", F.col("offset") + 1),
            str(archive_dir),
        ).collect()


def test_rebuilt_index_matches_original(spark, archive, tmp_path):
    index_df, archive_dir = archive
    rebuilt_df = index_warc(spark, str(archive_dir), str(tmp_path))
    assert row_multiset(rebuilt_df.drop("file", "url")) == row_multiset(
        index_df.drop("file", "url")
    )
    assert row_multiset(read_warc(rebuilt_df, str(tmp_path))) == row_multiset(
        read_warc(index_df, str(archive_dir))
    )


def test_indexes_and_reads_third_party_archives(spark, tmp_path):
    body = random.Random(1).randbytes(100_000)
    url = "http://a.example/"
    sha1 = hashlib.sha1(body)
    fields = [
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1.digest()).decode()}",
        "Content-Type: application/http;\r\n msgtype=response",
    ]
    records = [
        make_record("warcinfo", b"software: test"),
        make_record("response", b"HTTP/1.1 200 OK\r\n\r\n" + body, *fields),
        make_record("revisit", b"", *fields),
        make_record("response", b"192.0.2.1", "Content-Type: text/dns"),
    ]
    (tmp_path / "crawl 2").mkdir()
    (tmp_path / "crawl 2" / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    index_df = index_warc(spark, str(tmp_path / "crawl 2"), str(tmp_path))
    assert index_df.count() == len(records)
    resolved_df = resolve_revisits(
        read_warc(index_df, str(tmp_path)), size=F.length("payload")
    )
    assert row_multiset(
        resolved_df.select("record_type", "url", "payload_digest", "size")
    ) == row_multiset(
        [
            ("response", url, sha1.hexdigest(), len(body)),
            ("revisit", url, sha1.hexdigest(), len(body)),
            ("response", None, hashlib.sha256(b"192.0.2.1").hexdigest(), 9),
        ]
    )


@pytest.mark.parametrize(
    "complaint", ["cut off", "member of its own", "match its digest"]
)
def test_indexing_rejects_corrupt_archive(spark, tmp_path, complaint):
    wrong_digest = f"WARC-Payload-Digest: sha256:{'0' * 64}"
    corrupt_archives = {
        "cut off": gzip.compress(make_record("warcinfo", b""))[:-5],
        "member of its own": gzip.compress(make_record("warcinfo", b"") * 2),
        "match its digest": gzip.compress(make_record("response", b"x", wrong_digest)),
    }
    (tmp_path / "a.warc.gz").write_bytes(corrupt_archives[complaint])
    with pytest.raises(Exception, match=f"ValueError: .*{complaint}"):
        index_warc(spark, str(tmp_path), str(tmp_path))


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (12, 20), (40, 50), (50, 90), (90, 130), (130, 400)]
    reads = list(coalesce_ranges(ranges, max_gap=5, max_read=60))
    assert reads == [ranges[:2], ranges[2:4], ranges[4:5], ranges[5:]]


def test_empty_table_round_trip(spark, tmp_path):
    index_df = write_warc(create_dataframe(spark, SCHEMA, []), str(tmp_path))
    assert resolve_revisits(
        read_warc(index_df, str(tmp_path)), size=F.length("payload")
    ).isEmpty()
