import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from starloom.llm import queries, warc
from starloom.llm.frames import materialize
from starloom.llm.warc_format import http_payload, serialize_record
from tests.llm.support import column, generate_text, table
from tests.support import collect_sorted_rows

CHUNKED_RESPONSE_HEADERS = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: gzip,\r\n Chunked\r\n\r\n"
)


def create_pages_df(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


def collect_report(pages):
    first_id_by_payload, rows = {}, []
    for page_id, page in sorted(pages.items()):
        payload = (page or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((page_id, len(payload), digest, *record_fields, None))
    return rows


def test_all_pages_round_trip(spark, sample):
    pages = column(sample.folder, "pages", "page_id", "html")
    assert collect_sorted_rows(
        queries.archived_pages(spark, sample.folder)
    ) == collect_report(pages)


@pytest.mark.parametrize(
    "pages", [{}, {5: None, 2: "", **dict.fromkeys(range(9, 300), "é")}]
)
def test_duplicate_payloads_become_revisits_of_smallest_id(spark, tmp_path, pages):
    rows = [(page_id, None, page) for page_id, page in pages.items()]
    create_pages_df(spark, [*rows, *rows[:3], (None, None, "")]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert collect_sorted_rows(
        queries.archived_pages(spark, str(tmp_path))
    ) == collect_report(pages)


def test_reassembles_payloads_segmented_across_files(spark, tmp_path):
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"
    pages = [
        warc_like_payload,
        "😀" * 700,
        generate_text(100_000, 0),
        generate_text(100_000, 0),
    ]
    pages += ["x" * size for size in range(815, 835)]
    rows = [
        (page_id, f"http://example.com/a b\n{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    options = {"segment_bytes": 1000, "chunk_bytes": 77, "file_bytes": 20_000}
    archives_df = warc.write_archives(
        create_pages_df(spark, rows), str(tmp_path), **options
    )
    records_df = materialize(warc.read_records(archives_df))
    assert (
        records_df.where("record_type = 'continuation'")
        .select("path")
        .distinct()
        .count()
        > 10
    )
    assert gzip.decompress(Path(archives_df.first().path).read_bytes()).startswith(
        b"WARC/1.1\r\n"
    )

    captures_df = warc.resolve_revisits(
        materialize(warc.reassemble_segments(records_df)), "payload"
    )
    expected = [
        (page_id, f"http://example.com/a%20b%0A{page_id}", page.encode())
        for page_id, _, page in rows
    ]
    assert (
        collect_sorted_rows(captures_df.select("page_id", "url", "payload")) == expected
    )


def test_reports_corruption_in_third_party_archives(spark, tmp_path):
    """The records are synthetic and deliberately corrupted."""

    def build_first_segment(record_id, block, **extra_headers):
        headers = {
            "WARC-Type": "resource",
            "WARC-Record-ID": record_id,
            "WARC-Segment-Number": 1,
        }
        return serialize_record(headers | extra_headers, block)

    def build_continuation(origin_id, segment_number, block, total_length=None):
        headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": origin_id}
        segment_headers = {
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": total_length,
        }
        return serialize_record(headers | segment_headers, block)

    content_type_header = {"Content-Type": "application/http"}
    digest_header = {"WARC-Payload-Digest": "sha1:" + "A" * 32}
    records = [
        *(
            build_continuation("shuffled", 3, b"c", 3),
            build_continuation("shuffled", 2, b"b"),
            build_first_segment("shuffled", b"a"),
        ),
        *(build_first_segment("gap", b"a"), build_continuation("gap", 3, b"c", 2)),
        *(
            build_first_segment("no end", b"a"),
            build_continuation("no start", 2, b"b", 2),
        ),
        *(
            build_first_segment("length", b"a"),
            build_continuation("length", 2, b"b", 3),
        ),
        *(
            build_first_segment(
                "framing", CHUNKED_RESPONSE_HEADERS, **content_type_header
            ),
            build_continuation(
                "framing", 2, b"5\r\na", len(CHUNKED_RESPONSE_HEADERS) + 4
            ),
        ),
        *(
            build_first_segment("digest", b"a", **digest_header),
            build_continuation("digest", 2, b"b", 2),
        ),
    ]
    (tmp_path / "plain file.warc").write_bytes(b"".join(records))
    duplicate = gzip.compress(records[1])
    truncated = gzip.compress(records[3])[:30]
    (tmp_path / "cut.warc.gz").write_bytes(duplicate + truncated)
    captures_df = warc.reassemble_segments(
        warc.read_records(warc.list_archives(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(
        captures_df.select("record_id", "problem", "payload")
    ) == [
        (None, "damaged file", None),
        ("digest", "wrong digest", None),
        ("framing", "broken framing", None),
        ("gap", "missing segments", None),
        ("length", "wrong length", None),
        ("no end", "missing segments", None),
        ("no start", "missing segments", None),
        ("shuffled", None, b"abc"),
    ]


def test_out_of_range_header_values_invalidate_only_rest_of_file(spark, tmp_path):
    """The records are synthetic and deliberately corrupted."""
    valid_record = serialize_record({"WARC-Type": "resource"}, b"abc")
    corrupt_records = [
        valid_record.replace(b": 3", b": %d" % length)
        for length in (-1, 10**15, 10**30)
    ]
    corrupt_records.append(serialize_record({"WARC-Segment-Number": 1 << 63}, b""))
    for i, record in enumerate(corrupt_records):
        (tmp_path / f"{i}.warc").write_bytes(valid_record + record)
    records_df = warc.read_records(warc.list_archives(spark, str(tmp_path)))
    expected = [(None, b"abc")] * 4 + [("damaged file", None)] * 4
    assert collect_sorted_rows(records_df.select("problem", "block")) == expected


def test_chunk_extensions_and_trailers_are_skipped():
    body = b"2;name=value\r\nab\r\nA \r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
    assert http_payload(CHUNKED_RESPONSE_HEADERS + body) == b"ab0123456789"
    assert http_payload(b"HTTP/1.0 200 OK\r\n\r\n" + body) == body
