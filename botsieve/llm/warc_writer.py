"""Write web pages as WARC 1.1 archives with payload deduplication."""

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.corpus import materialize, sanitize_text
from botsieve.llm.files import task_output
from botsieve.operators.keyed import salted_join
from botsieve.sources.tables import write_table
from botsieve.storage.folders import exists, qualify_path

# Below this payload size, a revisit record saves no space over a response record.
MIN_REVISIT_BYTES = 100
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MEDIA_TYPE = "text/html; charset=utf-8"
_GZIP_LEVEL = 1


def write_warc(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the smallest ID is
    written as a response and the others as revisits. A null ``html`` becomes empty and a null
    ``url`` becomes ``about:blank``; spaces and control characters in URLs become ``%20``.

    No rows are dropped: duplicates of a response row and rows with a null ID are written as
    responses. Other columns are ignored. Large pages are not split across records, and empty input
    produces a folder with no archives.

    Returns the file manifest, which is written last to ``_manifest`` to mark the folder complete.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already and is not overwritten")
    folder = qualify_path(spark, folder)

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record.as_buffer() for batch in batches for record in batch["record"]
        )
        if (first_record := next(records, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.warc" + (
            ".gz" if compress else ""
        )
        with task_output(folder, file_name) as archive:
            for count, record in enumerate(chain([first_record], records), 1):
                archive.write(
                    zlib.compress(record, _GZIP_LEVEL, wbits=31) if compress else record
                )
        yield pa.record_batch({"file": [file_name], "n_records": [count]})

    record = _build_record(captured_at or datetime.now(timezone.utc)).alias("record")
    records = _with_originals(pages).select(record)
    manifest = records.mapInArrow(write_archive, "file string, n_records bigint")
    return write_table(manifest, f"{folder}/_manifest")


def archived_pages(records: DataFrame) -> DataFrame:
    """Return per-page metadata from records written by :func:`write_warc`.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``record_type``
    and ``refers_to`` (a revisit's original page ID). Sizes and digests are computed from the
    payloads as read. Revisits take them from the referenced response, or get nulls if it is
    missing from ``records``.
    """
    is_response = F.col("record_type") == "response"
    headers = F.col("headers")
    response_id = F.when(is_response, F.col("record_id")).otherwise(
        headers["warc-refers-to"]
    )
    page_metadata = materialize(
        records.filter(F.col("record_type").isin("response", "revisit")).select(
            headers[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            response_id.alias("response_id"),
        )
    )
    responses = page_metadata.filter(is_response)
    unique_responses = responses.drop("record_type").dropDuplicates(["response_id"])
    originals = unique_responses.withColumnRenamed("page_id", "refers_to")
    revisits = page_metadata.filter(~is_response).select(
        "page_id", "record_type", "response_id"
    )
    resolved = salted_join(revisits, originals, ["response_id"], spread_by="page_id")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _with_originals(pages: DataFrame) -> DataFrame:
    """Add each page's payload ``digest`` and, for revisits, the ID of the ``original`` page."""
    page_id = F.col("page_id")
    hashed_pages = pages.select(
        page_id.cast("bigint"), "url", sanitize_text("html").alias("html")
    )
    hashed_pages = hashed_pages.withColumn("digest", F.sha2("html", 256))
    dedup_candidates = hashed_pages.filter(F.octet_length("html") >= MIN_REVISIT_BYTES)
    keys = materialize(dedup_candidates.select("page_id", "digest").distinct())
    originals = keys.groupBy("digest").agg(
        F.min(page_id).alias("original"), F.count("*").alias("n")
    )
    duplicates = salted_join(
        keys, originals.filter("n > 1").drop("n"), ["digest"], "page_id", how="inner"
    )
    revisits = materialize(duplicates.filter(page_id > F.col("original")))
    return hashed_pages.join(revisits, ["page_id", "digest"], "left")


def _build_record(captured_at: datetime) -> Column:
    """Build a binary column containing each page's serialized WARC record."""
    is_revisit = F.col("original").isNotNull()
    html = F.col("html")
    http_headers = {
        "Content-Type": F.lit(_MEDIA_TYPE),
        "Content-Length": F.octet_length(html),
    }
    content = F.concat(
        _build_header("HTTP/1.1 200 OK", http_headers),
        F.when(is_revisit, "").otherwise(html),
    )
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    warc_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        PAGE_ID_FIELD: F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(content),
    }
    return F.concat(
        _build_header("WARC/1.1", warc_headers), content, F.lit("\r\n\r\n")
    ).cast("binary")


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_id_col: str) -> Column:
    """Derive a UUID from the page ID and digest, so a revisit can compute its response's ID."""
    hex_digest = F.md5(F.concat_ws(" ", page_id_col, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
