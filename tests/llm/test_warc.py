"""Tests for WARC round trips and recovery, using synthetic pages and injected corruption."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate

import pyarrow as pa
import pytest

from faultline.llm.jobs import archived_pages
from faultline.llm.warc import read_warc, salvage_warc, write_warc
from faultline.llm.warc_records import CorruptRange, build_record, recover_records
from tests.helpers import assert_rows, make_df
from tests.llm.samples import LONG_TEXT, stored_rows, with_conflicting_columns

BLOCKS = [f"block {index} ".encode() * 9 for index in range(3)]


def record(block):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2020-01-01",
    }
    return build_record(headers, block)


def scan_blocks(content, max_record_bytes=1 << 30):
    items = recover_records(pa.BufferReader(content), max_record_bytes)
    return [item if isinstance(item, CorruptRange) else item.block for item in items]


def pages(spark, rows):
    return make_df(spark, rows, "page_id long, url string, html string").repartition(3)


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_truncation_at_any_offset_yields_one_corrupt_range(wrap):
    first, second, third = (wrap(record(block)) for block in BLOCKS)
    for length in range(1, len(second)):
        for suffix, expected_after in ((third, BLOCKS[2:]), (b"", [])):
            before, corrupt, *after = scan_blocks(first + second[:length] + suffix)
            assert (before, corrupt[:2], after) == (
                BLOCKS[0],
                (len(first), len(first) + length),
                expected_after,
            )


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_bit_flip_never_yields_wrong_block_or_drops_adjacent_records(wrap):
    first, second, third = (wrap(record(block)) for block in BLOCKS)
    for offset in range(len(second)):
        corrupted = second[:offset] + bytes([second[offset] ^ 1]) + second[offset + 1 :]
        before, middle, after = scan_blocks(first + corrupted + third)
        assert (before, after) == (BLOCKS[0], BLOCKS[2])
        assert middle == BLOCKS[1] or middle[:2] == (len(first), len(first + second))


def test_reports_reason_for_each_corruption_type():
    valid_record = record(BLOCKS[0])
    corrupt_by_reason = {
        "no version line": random.Random(0).randbytes(3 << 20)
        + b"\x1f\x8b\x08WARC/1.0\r\n",
        "wrong block digest": valid_record.replace(b"block", b"blank", 1),
        "wrong content length": valid_record.replace(b"Length: 72", b"Length: 71"),
        "record too long": valid_record.replace(b"Length: 72", b"Length: 72000"),
        "malformed header": valid_record.replace(b"Length: 72", b"Length: -1"),
        "missing or repeated header": gzip.compress(
            valid_record.replace(b"WARC-Date", b"Date")
        ),
        "corrupt gzip member": gzip.compress(valid_record)[:-8] + bytes(8),
    }
    parts = [
        part
        for content in corrupt_by_reason.values()
        for part in (content, valid_record)
    ]
    offsets = [0, *accumulate(map(len, parts))]
    corrupt_ranges = map(CorruptRange, offsets[::2], offsets[1::2], corrupt_by_reason)
    assert scan_blocks(b"".join(parts), 1000) == [
        item for span in corrupt_ranges for item in (span, BLOCKS[0])
    ]


def test_handles_multi_record_gzip_member_and_nested_warc_payload():
    nested = record(BLOCKS[0]) + gzip.compress(record(BLOCKS[1]))
    content = gzip.compress(record(nested) + b"junk" + record(BLOCKS[2]))
    assert scan_blocks(content) == [
        nested,
        BLOCKS[2],
        CorruptRange(0, len(content), "no version line"),
    ]


def test_parses_records_from_other_writers():
    checksum = hashlib.sha256(b"hi").hexdigest()
    header = "WARC/1.0|warc-type:metadata|WARC-Record-ID: <urn:x>|WARC-Date: 2020|Note: two|\tlines"
    text = f"{header}|WARC-Block-Digest: SHA256:{checksum}|content-length: 2||hi||"
    [parsed] = recover_records(
        pa.BufferReader(text.replace("|", "\r\n").encode()), 1000
    )
    assert (parsed.headers["note"], parsed.block) == ("two lines", b"hi")


def test_round_trips_edge_case_pages(spark, tmp_path):
    warc_like = "é\r\n\r\nWARC/1.1\r\n"
    rows = [
        (1, "x://a b\r\nWARC-Type: x", warc_like),
        (1, "x://b", warc_like),
        (None, None, warc_like),
    ]
    rows += [
        (-2, "", None),
        (-3, "x://c", ""),
        (4, "x://é", LONG_TEXT),
        (4, "x://é", LONG_TEXT),
    ]
    archive_dir = f"{tmp_path}/web archive"
    write_warc(with_conflicting_columns(pages(spark, rows)), archive_dir)

    records_df = read_warc(spark, archive_dir)
    size = len(warc_like.encode())
    expected = [
        (1, "response", warc_like.encode(), size, None),
        *[(page_id, "revisit", None, size, 1) for page_id in (1, None)],
        (-2, "response", b"", 0, None),
        (-3, "revisit", None, 0, -2),
        (4, "response", LONG_TEXT.encode(), len(LONG_TEXT), None),
        (4, "revisit", None, len(LONG_TEXT), 4),
    ]
    columns = "page_id", "record_type", "payload", "payload_bytes", "refers_to"
    assert_rows(records_df.select(*columns), expected)

    records_by_id = {row.record_id: row for row in records_df.drop("payload").collect()}
    urls = {"x://a%20b%0D%0AWARC-Type:%20x", "x://b", "x://c", "x://é", "about:invalid"}
    assert (
        len(records_by_id) == len(rows)
        and {row.url for row in records_by_id.values()} == urls
    )
    for row in records_by_id.values():
        response = records_by_id[row.refers_to_record or row.record_id]
        assert (response.record_type, response.payload_digest) == (
            "response",
            row.payload_digest,
        )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), archive_dir)


def test_deduplicates_hot_payload_but_not_small_payloads(spark, at_scale, tmp_path):
    rows = [(n, "x://a", "the same" if n < 300 else "tiny") for n in range(310)]
    files_df = write_warc(
        pages(spark, rows), str(tmp_path), min_revisit_bytes=5, compress=False
    )
    sizes = [row.size for row in files_df.collect()]
    assert max(sizes) < 0.7 * sum(sizes)
    assert sorted(sizes) == sorted(path.stat().st_size for path in tmp_path.iterdir())
    expected = [
        (n, *(("revisit", 299) if n < 299 else ("response", None))) for n in range(310)
    ]
    records_df = read_warc(spark, str(tmp_path))
    assert_rows(records_df.select("page_id", "record_type", "refers_to"), expected)


def test_quarantines_corrupt_range_and_recovers_later_records(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    write_warc(
        pages(spark, [(n, "x://a", f"page {n}") for n in range(30)]), str(archive_dir)
    )
    path = max(archive_dir.iterdir())
    content = path.read_bytes()
    assert gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    _, corrupted, next_record, *_ = read_warc(spark, str(path)).collect()
    path.write_bytes(
        content[: corrupted.offset + 40] + bytes(20) + content[corrupted.offset + 60 :]
    )

    recovered_df = salvage_warc(spark, str(archive_dir), f"{tmp_path}/gaps")
    assert_rows(
        recovered_df.select("page_id"),
        [(n,) for n in range(30) if n != corrupted.page_id],
    )
    corrupt_range = (
        corrupted.file,
        corrupted.offset,
        next_record.offset - corrupted.offset,
        "corrupt gzip member",
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/gaps"), [corrupt_range])


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(pages(spark, []), f"{tmp_path}/archives").isEmpty()
    assert read_warc(spark, f"{tmp_path}/archives").isEmpty()


def test_job_lists_every_page(spark, sample_dir):
    rows = sorted(stored_rows(sample_dir, "pages", "page_id", "html"))
    max_id_by_html = {html: page_id for page_id, html in rows}

    def make_expected_row(page_id, html):
        type_and_ref = (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        return page_id, len(html.encode()), digest(html), *type_and_ref

    assert_rows(
        archived_pages(spark, sample_dir), [make_expected_row(*row) for row in rows]
    )
