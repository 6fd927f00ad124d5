"""Read and write indexed WARC archives on the executors.

Writing produces an index with the file, offset, length, URL and digest of every record. Each record
is a separate gzip member, so readers can filter the index with ordinary DataFrame operations and
fetch only the byte ranges of the matching records. External archives are indexed in a single pass
and can then be read the same way.

Archives can be stored on any filesystem that ``pyarrow.fs`` can open from a URI.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termloom.llm.batches import Batches, batch_by_size, iter_rows
from termloom.llm.staging import checkpoint, get_shuffle_partitions
from termloom.operators.joins import join
from termloom.sources.filesystem import FileSystem, literal_path

_RECORD_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema(_RECORD_FIELDS | _LOCATION_FIELDS)
_RECORD_SCHEMA = pa.schema({**_RECORD_FIELDS, "payload": pa.binary()})

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "urn:x-unknown:url"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES, _CHUNK_BYTES = 4 << 20, 16 << 10


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload: bytes
    digest: str
    original: dict | None


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Archive pages (``page_id``, ``url``, ``html``) in a new folder and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response and its duplicates as revisit records. Rows tied for the smallest id and
    rows with a null id are all stored as responses. Null html becomes an empty payload. The index
    keeps each URL unchanged; in the record, spaces, control characters and non-ASCII characters
    are percent-encoded.

    Each task attempt writes uniquely named files, and only the attempt that Spark commits is
    indexed. A lost executor can therefore leave an orphan file, but no missing or duplicate records.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    write_partition = partial(
        _write_files,
        folder=FileSystem(spark, folder).uri(f"{folder}/archives"),
        date=f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
        level=compression_level,
    )
    (
        payloads.join(
            _find_revisits(payloads, min_revisit_bytes), ["page_id", "digest"], "left"
        )
        .select(*_Page._fields)
        .mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        .write.parquet(f"{folder}/index")
    )
    return read_index(spark, folder)


def index_warc(spark: SparkSession, archive_dir: str, folder: str) -> DataFrame:
    """Recursively index ``.warc.gz`` files in ``archive_dir`` into a new folder; return the index.

    The files stay in place and are referenced by URI. Each file is streamed by a single task, one
    record at a time. All record types are indexed, with nulls for missing fields. Raises an error
    if a file is truncated or its records are not individually gzipped.
    """
    (
        spark.read.format("binaryFile")
        .load(
            literal_path(archive_dir),
            recursiveFileLookup=True,
            pathGlobFilter="*.warc.gz",
        )
        .select("_metadata.file_path")
        .mapInArrow(_index_files, from_arrow_schema(_INDEX_SCHEMA))
        .write.parquet(f"{folder}/index")
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index written by ``write_warc`` or ``index_warc``, with one row per record."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        literal_path(f"{folder}/index")
    )


def read_warc(
    index_rows: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 2 << 20
) -> DataFrame:
    """Read one WARC record for each of the given rows of a folder's index.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and
    ``payload``, all parsed from the archive. Only responses have a payload (the raw response body);
    see ``resolve_revisits``. Raises an error if a payload does not match its digest.

    Records at most ``max_gap`` bytes apart are coalesced into one read of up to ``max_read`` bytes.
    Work is partitioned by byte ranges of that size, so many tasks can read one large file.
    """
    spark = index_rows.sparkSession
    read_partition = partial(
        _read_ranges,
        folder=FileSystem(spark, folder).uri(f"{folder}/archives"),
        max_gap=max_gap,
        max_read=max_read,
    )
    # Index rows are far smaller than their records, so Spark must not coalesce partitions by size.
    return (
        index_rows.select("file", "offset", "length")
        .repartition(
            get_shuffle_partitions(index_rows), "file", F.expr(f"offset div {max_read}")
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame, **derived_columns: Column) -> DataFrame:
    """Replace ``payload`` with derived columns, copying them from each response to its revisits.

    The derived columns are null for a revisit whose response is not in ``records``.
    """
    metadata_columns = [name for name in records.columns if name != "payload"]
    computed = F.struct(
        *(column.alias(name) for name, column in derived_columns.items())
    ).alias("computed")
    records = checkpoint(records.select(*metadata_columns, computed))
    responses = records.where("record_type = 'response'")
    originals = responses.select("payload_digest", "computed").dropDuplicates(
        ["payload_digest"]
    )
    revisits = records.where("record_type = 'revisit'").drop("computed")
    resolved = responses.unionByName(
        join(revisits, originals, "payload_digest", "left")
    )
    return resolved.select(*metadata_columns, "computed.*")


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``page_id`` and ``digest``, with the id and URL of its ``original``."""
    eligible = payloads.where(f"page_id IS NOT NULL AND length(payload) >= {min_bytes}")
    digests = checkpoint(eligible.drop("payload"))
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    duplicates = join(digests, originals.where("n > 1"), "digest").where(
        "page_id > original.page_id"
    )
    return checkpoint(duplicates.select("page_id", "digest", "original").distinct())


def _record_id(folder: str, *key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr((folder, *key_parts))).urn}>"


def _target_uri(url: str | None) -> str:
    return _UNKNOWN_URL if url is None else quote(url, safe=punctuation)


def _format_record(page: _Page, folder: str, date: str) -> bytes:
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page.payload)}\r\n\r\n"
    ).encode() + (b"" if page.original else page.payload)
    fields = {
        "WARC-Type": "revisit" if page.original else "response",
        "WARC-Record-ID": _record_id(folder, page.page_id, page.url, page.digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page.url),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page.original:
        original_id = page.original["page_id"]
        original_url = page.original["url"]
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                folder, original_id, original_url, page.digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _parse_digest(labelled_digest: str) -> tuple[str, str]:
    """Parse a hex or Base32 ``algorithm:value`` digest into its algorithm and hex value."""
    label, _, value = labelled_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    value = value.rstrip("=")
    if len(value) != 2 * hashlib.new(algorithm).digest_size:
        value = base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    return algorithm, value.lower()


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    length = int(fields["content-length"])
    if len(body) < length or body[length:].strip():
        raise ValueError(
            f"record {fields['warc-record-id']} is not a gzip member of its own"
        )

    algorithm, digest, payload = "sha256", None, None
    if "warc-payload-digest" in fields:
        algorithm, digest = _parse_digest(fields["warc-payload-digest"])
    if fields["warc-type"] == "response":
        payload = body[:length]
        if fields.get("content-type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
        expected_digest = digest
        digest = hashlib.new(algorithm, payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"record {fields['warc-record-id']} does not match its digest"
            )

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    url = fields.get("warc-target-uri")
    return {
        "page_id": get_int_field("page-id"),
        "url": None if url == _UNKNOWN_URL else url,
        "record_type": fields["warc-type"],
        "refers_to": get_int_field("refers-to-page-id"),
        "payload_digest": digest,
        "payload": payload,
    }


def _gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    end, chunk = 0, b""
    while chunk := chunk or stream.read(_CHUNK_BYTES):
        start = end
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (chunk := chunk or stream.read(_CHUNK_BYTES)):
                raise ValueError(
                    f"the archive is cut off in the record at byte {start}"
                )
            parts.append(decompressor.decompress(chunk))
            end = end + len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
        yield start, end - start, b"".join(parts)


def _index_files(batches: Batches) -> Iterator[pa.RecordBatch]:
    def iter_index_entries() -> Iterator[dict]:
        for (uri,) in iter_rows(batches):
            filesystem, path = fs.FileSystem.from_uri(uri)
            with filesystem.open_input_stream(path, None, _BUFFER_BYTES) as archive:
                for offset, length, record in _gzip_members(archive):
                    location = {"file": uri, "offset": offset, "length": length}
                    yield _parse_record(record) | location | {"payload": None}

    for rows in batch_by_size(
        iter_index_entries(), lambda entry: entry["length"], _BUFFER_BYTES
    ):
        yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)


def _write_files(
    batches: Batches, folder: str, date: str, file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    pages = map(_Page._make, iter_rows(batches))

    def write_records() -> Iterator[dict]:
        for first_page in pages:
            file_name = f"{uuid4().hex}.warc.gz"
            with filesystem.open_output_stream(
                f"{path}/{file_name}", None, _BUFFER_BYTES
            ) as archive:
                for page in chain([first_page], pages):
                    compressor, offset = (
                        zlib.compressobj(level, wbits=_GZIP_WBITS),
                        archive.tell(),
                    )
                    archive.write(
                        compressor.compress(_format_record(page, folder, date))
                        + compressor.flush()
                    )
                    yield {
                        "page_id": page.page_id,
                        "url": page.url,
                        "record_type": "revisit" if page.original else "response",
                        "refers_to": page.original and page.original["page_id"],
                        "payload_digest": page.digest,
                        "file": file_name,
                        "offset": offset,
                        "length": archive.tell() - offset,
                    }
                    if archive.tell() >= file_bytes:
                        break

    for rows in batch_by_size(
        write_records(), lambda entry: entry["length"], _BUFFER_BYTES
    ):
        yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges (start, exclusive end) so each group can be fetched in one read."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _read_ranges(
    batches: Batches, folder: str, max_gap: int, max_read: int
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[bytes]:
        for file_name, entries in groupby(
            iter_rows(batches), key=lambda entry: entry[0]
        ):
            ranges = ((offset, offset + length) for _, offset, length in entries)
            filesystem, path = fs.FileSystem.from_uri(
                file_name if ":/" in file_name else f"{folder}/{file_name}"
            )
            with filesystem.open_input_file(path) as archive:
                for group in coalesce_ranges(ranges, max_gap, max_read):
                    base_offset = group[0][0]
                    data = archive.read_at(group[-1][1] - base_offset, base_offset)
                    for start, end in group:
                        yield zlib.decompress(
                            data[start - base_offset : end - base_offset], _GZIP_WBITS
                        )

    for records in batch_by_size(iter_records(), len, _BUFFER_BYTES):
        yield pa.RecordBatch.from_pylist(
            [_parse_record(record) for record in records], _RECORD_SCHEMA
        )
