"""Read and write WARC archives, deduplicating payloads and quarantining corrupt byte ranges."""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from faultline.llm.batches import iter_text_batch_slices
from faultline.llm.files import create_output_folder, create_file, open_file
from faultline.llm.tables import store, sanitize_text, with_row_key, join_summary
from faultline.llm.warc_records import (
    BLANK_LINE,
    GZIP_WINDOW,
    CorruptRange,
    WarcRecord,
    build_record,
    recover_records,
    sha1_digest,
)

GAP_RECORD_TYPE = "gap"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_PLACEHOLDER_URL = "about:invalid"
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "gap_bytes": pa.int64(),
        "gap_reason": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compress: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to a new or empty ``folder``; return each ``file`` and its ``size``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id is written as a response record. The others become revisit records that refer to it and
    contain only the HTTP headers. Ids are stored in the extension headers ``Page-ID`` and
    ``Refers-To-Page-ID``. Records are dated ``captured_at`` (default: now), and with ``compress``
    each is a separate gzip member. Each partition is written to one file, so task retries are
    idempotent.

    Null HTML becomes an empty payload, and HTML is never truncated. A null or empty URL becomes
    ``about:invalid``; spaces and control characters in URLs are percent-encoded. Duplicate rows
    each get a record, and null ids sort lowest. Other columns are ignored, and an empty input
    produces an empty folder.
    """
    uri = create_output_folder(pages.sparkSession, folder)
    normalized_df = pages.select(
        col(id_column).cast("long").alias("id"),
        sanitize_text(url_column).alias("url"),
        sanitize_text(html_column).cast("binary").alias("payload"),
    )
    keyed_df, row_key_column = with_row_key(normalized_df, "id")
    keyed_df = keyed_df.select(
        struct("id", col(row_key_column).alias("row"), "url").alias("page"), "payload"
    )
    # WARC digests use SHA-1, but deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    payload_hash = unhex(sha2("payload", 256))
    duplicates_df = store(
        keyed_df.groupBy(payload_hash.alias("key"))
        .agg(count("*").alias("count"), F.max("page").alias("response"))
        .where("count > 1")
    )
    response = when(length("payload") >= min_revisit_bytes, col("same.response"))
    joined_df = join_summary(keyed_df, payload_hash, duplicates_df, "same").withColumn(
        "response", response
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(_write_partition, uri=uri, date=date, compress=compress)
    return store(joined_df.drop("same").mapInArrow(write_fn, "file string, size long"))


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read the ``*.warc[.gz]`` files in ``path`` as one row per valid record or corrupt range.

    Every row has a ``file``, an ``offset`` and a ``record_type``. Corrupt ranges have the type
    ``gap``, with ``gap_bytes`` and ``gap_reason`` set. ``payload`` is the HTTP body, or the whole
    block for non-HTTP records. A revisit record has no payload; its ``payload_bytes`` and
    ``payload_digest`` come from its headers and describe the original. Missing headers are null.

    Files are streamed, so a task keeps only a small batch of records in memory. A record whose
    declared length exceeds ``max_record_bytes`` is reported as a gap. If a corrupt record's payload
    is itself an archive, the nested records may also be returned.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files_df = reader.load(path).select("_metadata.file_path")
    read_fn = partial(_read_files, max_bytes=max_record_bytes)
    return files_df.mapInArrow(read_fn, from_arrow_schema(_ENTRY_SCHEMA))


def salvage_warc(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Log corrupt ranges to the new Parquet folder ``quarantine_path`` and return valid records."""
    entries_df = store(read_warc(spark, path))
    gaps_df = entries_df.select("file", "offset", "gap_bytes", "gap_reason").dropna()
    gaps_df.write.parquet(quarantine_path)
    return entries_df.where("gap_bytes IS NULL").drop("gap_bytes", "gap_reason")


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_page_record(**row, uri=uri, date=date)
        for batch in batches
        for batch_slice in iter_text_batch_slices(batch["payload"], _BATCH_BYTES)
        for row in batch[batch_slice].to_pylist()
    )
    if compress:
        records = map(partial(zlib.compress, wbits=GZIP_WINDOW), records)
    first_record = next(records, None)
    if first_record is None:
        return
    file_uri = f"{uri}/pages-{TaskContext.get().partitionId():06}.warc{'.gz' if compress else ''}"
    with create_file(file_uri) as file:
        bytes_written = sum(map(file.write, chain([first_record], records)))
    yield pa.record_batch({"file": [file_uri], "size": [bytes_written]})


def _build_page_record(
    page: dict, payload: bytes, response: dict | None, uri: str, date: str
) -> bytes:
    def build_record_id(page_info: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '#'.join([uri, date, str(page_info['row'])])).urn}>"

    def build_target_uri(page_info: dict) -> str:
        return (
            _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), page_info["url"])
            or _PLACEHOLDER_URL
        )

    is_revisit = response not in (None, page)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["id"],
    }
    http_headers = _HTTP_HEADER_TEMPLATE % len(payload) + BLANK_LINE
    if not is_revisit:
        return build_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(response),
        "WARC-Refers-To-Target-URI": build_target_uri(response),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": response["id"],
    }
    return build_record(headers | revisit_headers, http_headers)


def _read_files(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        with open_file(uri) as file:
            for entry in recover_records(file, max_bytes):
                fields = (
                    _gap_fields(entry)
                    if isinstance(entry, CorruptRange)
                    else _record_fields(entry)
                )
                rows.append({"file": uri, "offset": entry.offset, **fields})
                buffered_bytes += len(fields.get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _gap_fields(gap: CorruptRange) -> dict:
    return {
        "record_type": GAP_RECORD_TYPE,
        "gap_bytes": gap.end - gap.offset,
        "gap_reason": gap.reason,
    }


def _record_fields(record: WarcRecord) -> dict:
    get_header = record.headers.get
    http_headers, payload = b"", record.block
    if get_header("content-type", "").startswith("application/http"):
        http_headers, _, payload = record.block.partition(BLANK_LINE)
    if get_header("warc-type") == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_headers)
        payload = None
        size = length_match and int(length_match[1])
        digest = get_header("warc-payload-digest")
    else:
        size, digest = len(payload), sha1_digest(payload)
    return {
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "date": get_header("warc-date"),
        "url": get_header("warc-target-uri"),
        "page_id": _long_or_none(get_header("page-id", "")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to_record": get_header("warc-refers-to"),
        "refers_to": _long_or_none(get_header("refers-to-page-id", "")),
    }


def _long_or_none(text: str) -> int | None:
    is_long = re.fullmatch("-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
    return int(text) if is_long else None
