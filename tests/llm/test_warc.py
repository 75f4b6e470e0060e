from __future__ import annotations

import hashlib
import io
from collections import Counter

import pytest
import zstandard
from pyspark.sql.functions import lit

from tallyhouse.llm.warc import read_archive, resolve_revisits, write_archive
from tallyhouse.llm.warc_files import WarcRecord, read_file, write_file
from tests.llm.corpus import generate_text

PAGE_SCHEMA = "page_id long, url string, html string"


def make_html_page(seed: int) -> str:
    return f"<html><nav>{generate_text(200, 0)}</nav>\r\n\r\n<p>{generate_text(30, seed)}</p></html>"


def written(records: list[WarcRecord]) -> bytes:
    stream = io.BytesIO()
    write_file(
        stream, (record.serialize() for record in records), level=3, max_bytes=1 << 30
    )
    return stream.getvalue()


@pytest.mark.parametrize("count", [1, 3, 300])
def test_records_decompress_independently_with_embedded_dictionary(count):
    records = [
        WarcRecord(
            {"WARC-Type": "resource"}, make_html_page(seed).encode() * bool(seed)
        )
        for seed in range(count)
    ]
    data = written(records)
    assert data[:4] == b"\x5d\x2a\x4d\x18"
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + int.from_bytes(data[4:8], "little")])
    )
    for record, (offset, parsed_record) in zip(
        records, read_file(io.BytesIO(data)), strict=True
    ):
        assert parsed_record == record
        assert (
            zstandard.get_frame_parameters(data[offset:]).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert (
            zstandard.ZstdDecompressor(dictionary).decompress(data[offset:])
            == record.serialize()
        )


def test_dictionary_reduces_file_size_and_corruption_is_detected():
    records = [
        WarcRecord({"WARC-Type": "resource"}, make_html_page(seed).encode())
        for seed in range(300)
    ]
    data = written(records)
    assert len(data) < 0.5 * sum(
        len(zstandard.compress(record.serialize())) for record in records
    )
    # Simulate two kinds of corruption: a truncated file and a flipped bit.
    with pytest.raises(EOFError):
        list(read_file(io.BytesIO(data[:-9])))
    with pytest.raises(zstandard.ZstdError):
        list(read_file(io.BytesIO(data[:-1] + bytes([data[-1] ^ 1]))))


def test_round_trip_with_revisits(spark, frame, hot_keys, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    url = "https://a.example/"
    expected = [
        *((page_id, url, large_html, 60) for page_id in (None, *range(60))),
        (60, "https://b.example/?q=%20", large_html, None),
        (60, "https://b.example/?q=%20", large_html, None),
        *(
            (page_id, url, html, None)
            for page_id, html in enumerate([small_html, small_html, "", None], start=70)
        ),
        *((page_id, url, make_html_page(page_id), None) for page_id in range(100, 140)),
        (None, url, generate_text(400_000, 1), None),
    ]
    pages = frame([row[:3] for row in expected], PAGE_SCHEMA).withColumns(
        {"digest": lit(0), "payload": lit(0)}
    )
    manifest = write_archive(pages, tmp_path, file_bytes=20_000).collect()
    (tmp_path / "pages-of-a-lost-executor.warc.zst").write_bytes(
        b"made up: half a file"
    )
    records = resolve_revisits(read_archive(spark, tmp_path), "payload").collect()

    assert len(manifest) > 2 and sum(row.n_records for row in manifest) == len(expected)
    assert Counter(
        (row.page_id, row.url, row.payload.decode(), row.refers_to) for row in records
    ) == Counter(
        (page_id, page_url, html or "", refers_to)
        for page_id, page_url, html, refers_to in expected
    )
    for row in records:
        assert row.payload_digest == hashlib.sha1(row.payload).hexdigest()
        assert row.record_type == ("response" if row.refers_to is None else "revisit")


def test_url_escaping_prevents_header_injection(spark, frame, tmp_path):
    # The injected header is synthetic test data.
    write_archive(
        frame(
            [(1, "http://é.example/\r\nPage-ID: 9", "a"), (2, None, "b")], PAGE_SCHEMA
        ),
        tmp_path,
    )
    urls = dict(read_archive(spark, tmp_path).select("page_id", "url").collect())
    assert urls == {1: "http://%C3%A9.example/%0D%0APage-ID:%209", 2: "about:blank"}


def test_empty_archive_returns_no_rows_and_rejects_overwrite(spark, frame, tmp_path):
    assert write_archive(frame([], PAGE_SCHEMA), tmp_path).collect() == []
    assert resolve_revisits(read_archive(spark, tmp_path)).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_archive(frame([], PAGE_SCHEMA), tmp_path)
