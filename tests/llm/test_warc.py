import gzip
import hashlib
import zlib

import pytest

from pixelmill.llm import warc, warc_format
from pixelmill.llm.warc import Extent
from tests.llm.corpora import (
    collect_by_id,
    make_dataframe,
    generate_text,
    collect_sorted_tuples,
)

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING, payload INT, offset INT"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
HTML_SAMPLES = [None, "", *["é" * 500] * 3, *["x" * 999] * 2, RECORD_LIKE_PAYLOAD]
HTML_SAMPLES += [generate_text(i, 200_000) for i in range(3)] + [
    generate_text("hot", 300)
] * 250


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("web archive")
    urls = [None, "https://example.com/a b\r\nWARC-Type: revisit"]
    urls += [f"https://example.com/é/{i}" for i in range(2, len(HTML_SAMPLES))]
    pages_df = make_dataframe(
        spark,
        ((i, *page, 0, 0) for i, page in enumerate(zip(urls, HTML_SAMPLES))),
        PAGE_SCHEMA,
    )
    return output_dir, warc.write_archives(
        pages_df, str(output_dir), max_archive_bytes=100_000
    )


def test_pages_round_trip_as_response_or_revisit_records(archive):
    output_dir, index_df = archive
    rows = collect_by_id(
        warc.read_records(index_df, str(output_dir), max_read_bytes=20_000), "page_id"
    )
    assert len(rows) == len(HTML_SAMPLES)
    for page_id, html in enumerate(HTML_SAMPLES):
        payload = (html or "").encode()
        canonical_id = len(HTML_SAMPLES) - 1 - HTML_SAMPLES[::-1].index(html)
        payload_metadata = (len(payload), hashlib.sha1(payload).hexdigest())
        is_revisit = len(payload) >= 1000 and page_id < canonical_id
        expected = (
            ("revisit", canonical_id, *payload_metadata, None)
            if is_revisit
            else ("response", None, *payload_metadata, payload)
        )
        assert tuple(rows[page_id].values())[2:] == expected
    assert [rows[page_id]["url"] for page_id in range(3)] == [
        "about:blank",
        "https://example.com/a%20b%0D%0AWARC-Type:%20revisit",
        "https://example.com/é/2",
    ]


def test_index_covers_each_file_with_contiguous_gzip_members(archive):
    output_dir, index_df = archive
    entries = sorted(collect_sorted_tuples(index_df.select("file", "offset", "length")))
    for path in (output_dir / "archives").iterdir():
        content, position = path.read_bytes(), 0
        for _, offset, length in (entry for entry in entries if entry[0] == path.name):
            header, _, block = gzip.decompress(
                content[offset : offset + length]
            ).partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and offset == position
            assert f"Content-Length: {len(block) - 4}".encode() in header.split(b"\r\n")
            position += length
        assert position == len(content)


def test_reads_only_selected_records(archive):
    output_dir, index_df = archive
    selected_df = warc.read_records(
        index_df.filter("url LIKE '%/4' OR page_id = 7"), str(output_dir)
    )
    assert collect_sorted_tuples(selected_df.select("page_id", "payload")) == [
        (page_id, HTML_SAMPLES[page_id].encode()) for page_id in (4, 7)
    ]


def test_coalesce_merges_extents_within_gap_and_read_limits():
    a, b, c, d = (
        Extent("f", *span) for span in [(0, 10), (15, 30), (36, 40), (40, 90)]
    )
    assert list(warc.coalesce([a, b, c, d], max_gap=5, max_read=50)) == [
        [a, b],
        [c],
        [d],
    ]
    assert list(warc.coalesce([a, b, c, d], max_gap=6, max_read=90)) == [[a, b, c, d]]


def test_parse_record_rejects_corrupt_or_truncated_records():
    member = warc_format.serialise(
        warc_format.build_record(1, None, b"right", None), "2000-01-01T00:00:00Z"
    )
    # Deliberately corrupt the record.
    with pytest.raises(ValueError, match="does not match"):
        warc_format.parse_record(
            gzip.compress(gzip.decompress(member).replace(b"right", b"wrong"))
        )
    with pytest.raises(zlib.error):
        warc_format.parse_record(member[:-3])


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tmp_path):
    def round_trip(page_ids, subdir):
        pages_df = make_dataframe(
            spark,
            ((page_id, None, "y" * 1000, 0, 0) for page_id in page_ids),
            PAGE_SCHEMA,
        )
        index_df = warc.write_archives(pages_df, f"{tmp_path}/{subdir}")
        return collect_sorted_tuples(
            warc.read_records(index_df, f"{tmp_path}/{subdir}").select(
                "page_id", "refers_to"
            )
        )

    assert round_trip([-3, -3, None], "odd") == [(-3, None), (-3, None), (None, -3)]
    assert round_trip([], "empty") == []
    with pytest.raises(FileExistsError):
        round_trip([1], "odd")
