"""Write web pages to WARC archives, deduplicating payloads with revisit records."""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.llm import task_files
from quotevane.llm.tasks import Batches, Columns, map_partitions, text_chunks
from quotevane.llm.warc_records import format_record
from quotevane.operators.joins import join_lookup
from quotevane.runtime import checkpoint

PAGE_ID_FIELD = "Page-ID"

_DEFAULT_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7F]")


@dataclass(frozen=True)
class ArchiveFormat:
    """Settings for gzip compression, file rollover size and minimum payload size to deduplicate."""

    compress: bool = False
    max_file_bytes: int = 1 << 30
    min_revisit_bytes: int = 100


def write_warc(
    pages: DataFrame,
    output_dir: str,
    fmt: ArchiveFormat = ArchiveFormat(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id, url, html``; return the files' ``path, size``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is written as a response and the rest as revisits of it. Smaller payloads are always
    responses. Every record includes the SHA-256 of the full payload and a ``Page-ID`` header field.

    A null ``html`` becomes an empty payload, large payloads are never split, and a null ``url``
    becomes ``about:blank``. Control characters in URLs are percent-encoded. Duplicate rows produce
    duplicate records, rows with a null id are dropped, and empty input produces no archive files.
    """
    spark = pages.sparkSession
    output_uri = task_files.resolve_output_uri(spark, output_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Batches) -> Iterator[Columns]:
        rows = chain.from_iterable(chunk.to_pylist() for chunk in text_chunks(batches))
        return _write_files(
            (_page_to_record(page, date, fmt) for page in rows), output_uri, fmt
        )

    payloads = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        F.coalesce(F.make_valid_utf8("url"), F.lit(_DEFAULT_URL)).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("text"),
    )
    tagged = _with_original_id(payloads.withColumn("digest", F.sha2("text", 256)), fmt)
    task_files.write_manifest(
        map_partitions(tagged, write, "file string, size long"), output_dir
    )
    return task_files.read_manifest(spark, output_dir)


def _with_original_id(pages: DataFrame, fmt: ArchiveFormat) -> DataFrame:
    """Add an ``original`` column with the id of the page that each revisit duplicates.

    Revisits are identified from digests alone and joined back by page, which avoids skew when many
    pages share the same payload.
    """
    large_pages = pages.filter(F.length("text") >= fmt.min_revisit_bytes)
    digests = checkpoint(large_pages.select("page_id", "digest"))
    originals = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
        .drop("last")
    )
    revisits = join_lookup(digests, originals, ["digest"], "inner").filter(
        "page_id > original"
    )
    return join_lookup(pages, revisits.distinct(), ["page_id", "digest"])


def _page_to_record(page: dict, date: str, fmt: ArchiveFormat) -> bytes:
    payload = page["text"]
    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), page["url"]
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], page["digest"])
    block = _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    return format_record(fields, block, fmt.compress)


def _record_id(page_id: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _write_files(
    records: Iterator[bytes], output_uri: str, fmt: ArchiveFormat
) -> Iterator[Columns]:
    """Write records, rolling over at ``max_file_bytes``, and yield one manifest row per file."""
    for first_record in records:
        name = task_files.new_file_name(".warc.gz" if fmt.compress else ".warc")
        size = 0
        with task_files.create(f"{output_uri}/{name}") as sink:
            for record in chain([first_record], records):
                size += sink.write(record)
                if size >= fmt.max_file_bytes:
                    break
        yield {"file": [name], "size": [size]}
