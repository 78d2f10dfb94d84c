"""Tests for WARC writing and reading. Pages are synthetic; some files are deliberately corrupt."""

import gzip
import hashlib
from itertools import accumulate

import pytest

from botsieve.llm import jobs
from botsieve.llm.statements import ARCHIVED_PAGES
from botsieve.llm.warc_reader import read_warc
from botsieve.llm.warc_writer import archived_pages, write_warc
from tests.llm.documents import sort_rows, prose, with_clashing_columns
from tests.llm.statements import run_statement
from tests.support import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"


def make_warc_header(content_length: int) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n"
        % content_length
    )


def make_warc_record(payload: bytes) -> bytes:
    return make_warc_header(len(payload)) + payload + b"\r\n\r\n"


def test_ignores_records_nested_in_payloads_for_any_split_size(spark, tmp_path):
    # Payloads include a nested archive, its gzipped form, a fake record that ends exactly on a
    # real record boundary, and a header whose content length runs past the end of the file.
    nested_record = make_warc_record(b"inner")
    payloads = [
        nested_record * 9,
        gzip.compress(nested_record) * 9,
        make_warc_header(4) + b"tail",
        make_warc_header(10**15),
        b"",
    ] * 3
    raw_records = [make_warc_record(payload) for payload in payloads]
    records_by_file = {
        "a.warc": raw_records,
        "b.warc.gz": [gzip.compress(r, compresslevel=0) for r in raw_records],
    }
    for name, records in records_by_file.items():
        (tmp_path / name).write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    expected = [
        (name, offset, payload)
        for name, records in records_by_file.items()
        for offset, payload in zip(accumulate(map(len, records), initial=0), payloads)
    ]
    for split_bytes in (61, len(raw_records[0]), 10**6):
        rows = read_warc(spark, str(tmp_path), split_bytes).collect()
        actual = (
            (row.path.rsplit("/")[-1], row.offset, bytes(row.payload)) for row in rows
        )
        assert sort_rows(actual) == sort_rows(expected)


def test_truncated_file_raises_if_strict_else_returns_complete_records(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        (gzip.compress(make_warc_record(b"x" * 90)) * 3)[:-5]
    )
    assert read_warc(spark, str(tmp_path), 200, strict=False).count() == 2
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip_with_100_byte_revisit_threshold(
    spark, tmp_path, compress
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    large_html = prose(1, 200_000) + make_warc_record(b"fake").decode()
    pages = [
        *[
            (5, at_threshold, 3),
            (3, at_threshold, None),
            (3, at_threshold, None),
            (None, at_threshold, None),
        ],
        *[
            (6, below_threshold, None),
            (7, below_threshold, None),
            (8, None, None),
            (9, "", None),
        ],
        *[(10, large_html, None), (11, large_html, 10), (11, large_html, 10)],
    ]
    urls = {5: "https://example.org/a b\r\nWARC-Type: forged"}
    rows = [(page_id, urls.get(page_id), html) for page_id, html, _ in pages]
    pages_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    output_dir = f"{tmp_path}/a b"
    assert sum(
        row.n_records for row in write_warc(pages_df, output_dir, compress).collect()
    ) == len(rows)

    def make_expected_row(
        page_id: int | None, html: str | None, original_id: int | None
    ) -> tuple:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        )

    records_df = read_warc(spark, output_dir)
    assert sort_rows(archived_pages(records_df)) == sort_rows(
        make_expected_row(*page) for page in pages
    )
    assert set(
        records_df.filter("record_type = 'revisit'").select("target_uri").collect()
    ) == {
        ("about:blank",),
        ("https://example.org/a%20b%20%20WARC-Type:%20forged",),
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert archived_pages(read_warc(spark, f"{tmp_path}/none")).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_statement(ARCHIVED_PAGES, medium_dir)
    assert_same_rows(jobs.warc_round_trip(spark, medium_dir), expected)
