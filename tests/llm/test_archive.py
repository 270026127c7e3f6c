import base64
import gzip
import hashlib
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starlift.llm import jobs, warc
from starlift.llm.archive import Archive
from tests.support.compare import assert_same_rows, collect_sorted_tuples

# Synthetic pages. One body mimics a WARC record, and one URL attempts header injection.
PAGES = [
    (3, "http://a.example/", "<p>é</p>"),
    (1, "http://b.example/ñ x\r\nWARC-Type: revisit", "<p>é</p>"),
    (2, None, None),
    (4, "http://c.example/", ""),
    (None, "http://d.example/", "<p>é</p>"),
    (5, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"),
    (6, "http://f.example/", "long " * 1_000_000),
    (7, "http://g.example/", "twice"),
    (7, "http://g.example/", "twice"),
    *((page_id, f"http://h.example/{page_id}", "hot") for page_id in range(100, 200)),
]


def make_pages_df(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages.selectExpr("*", "1 AS payload", "2 AS digest", "3 AS warc_header")


def expected_report_rows(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = min(
            i for i, _, other in rows if (other or "") == (html or "") and i is not None
        )
        yield {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "response" if page_id == first_id else "revisit",
            "refers_to": None if page_id == first_id else first_id,
        }


@pytest.fixture(scope="module")
def records(spark):
    return warc.build_response_records(
        make_pages_df(spark, PAGES), datetime(2024, 5, 1)
    )


@pytest.fixture(scope="module")
def archive(spark, records, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive") / "pages")
    Archive.create(records, archive_dir)
    return Archive(spark, archive_dir)


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_job_reports_responses_and_revisits(spark, tmp_path, no_broadcast, rows):
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert_same_rows(
        jobs.archive_pages(spark, str(tmp_path)), expected_report_rows(rows)
    )


def test_records_round_trip_with_deduplicated_payloads(spark, archive, records):
    assert collect_sorted_tuples(archive.records()) == collect_sorted_tuples(records)
    assert archive.payloads().count() == 6
    assert not spark.catalog.listTables(pattern="payloads_*")


def test_incremental_crawl_appends_only_new_payloads(spark, tmp_path, no_broadcast):
    first, second = (
        warc.build_response_records(
            make_pages_df(spark, rows), datetime(2024, month, 1)
        )
        for month, rows in ((5, PAGES[:3]), (6, PAGES[1:6] + PAGES[7:12]))
    )
    archive = Archive.create(first, str(tmp_path / "archive"))
    archive.add(second)
    archive.add(second.limit(0))
    assert archive.payloads().count() == 5
    assert collect_sorted_tuples(archive.records()) == collect_sorted_tuples(
        first.union(second)
    )


def test_small_payloads_do_not_produce_revisit_records(archive):
    types_df = archive.records(revisit_from=4).select(
        warc.get_header_field("Page-ID"), warc.get_header_field("WARC-Type")
    )
    assert sorted(
        page_id
        for page_id, record_type in types_df.collect()
        if record_type == "revisit"
    ) == ["", "3"]


def test_warc_files_are_standard_gzip_and_round_trip(spark, records, tmp_path):
    output_dir = tmp_path / "crawl one"
    assert warc.write_warc(records, str(output_dir)) == len(PAGES)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in sorted(output_dir.iterdir())
    )
    assert content == b"".join(
        b"".join(record) + b"\r\n\r\n" for record in records.collect()
    )
    assert collect_sorted_tuples(
        warc.read_warc(spark, str(output_dir))
    ) == collect_sorted_tuples(records)
    with pytest.raises(FileExistsError):
        warc.write_warc(records, str(output_dir))


def test_preserves_exact_headers_of_third_party_records(spark, tmp_path):
    header = (
        b"WARC/1.0\r\nwarc-type:warcinfo\r\nX-Odd:  \xff\r\ncontent-length: 6\r\n\r\n"
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(header + b"a\r\n\r\nb" + b"\r\n\r\n")
    archive = Archive.create(
        warc.read_warc(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(archive.records(revisit_from=0)) == [
        (header, b"", b"a\r\n\r\nb")
    ]

    (tmp_path / "in" / "b.warc").write_bytes(header + b"a")
    with pytest.raises(Exception, match="cut short"):
        warc.read_warc(spark, str(tmp_path / "in")).collect()


def test_detects_tampered_payload(spark, tmp_path):
    records = warc.build_response_records(make_pages_df(spark, PAGES[:1]))
    archive = Archive.create(records, str(tmp_path / "a"))
    (file,) = (
        f for f in tmp_path.glob("a/payloads/*.parquet") if pq.read_metadata(f).num_rows
    )
    pq.write_table(
        pq.read_table(file).set_column(1, "payload", pa.array([b"forged"])), file
    )
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="Missing or altered payload"):
        archive.records().collect()
    with pytest.raises(Exception, match="same SHA-256"):
        archive.add(records)
    assert archive.headers().count() == 1
