"""Read and write web archives (WARC 1.1) with payload deduplication.

A capture is a row of ``CAPTURE_COLUMNS``. Duplicate payloads are found by grouping capture headers by
payload digest. The first capture becomes a response record, and the others become revisit records that
reference it. On read, revisits are resolved by joining them back to their responses.

File I/O goes through Spark, one file per task, so any Spark-supported storage works and failed tasks
leave no partial files. Each record is a separate gzip member, as archive indexes expect.
"""

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.files import Files
from smeltery.llm.corpus import repartition_if_small, stored, text_or_empty
from smeltery.operators.skew import skew_join
from smeltery.session import run_concurrently

CAPTURE_COLUMNS = ["page_id", "url", "captured_at", "http_head", "payload"]
RECORD_SCHEMA = (
    "page_id long, url string, captured_at string, http_head binary, payload binary, "
    "record_id string, record_type string, payload_digest string"
)
RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTML_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_MAX_GZIP_MEMBER_BYTES = (1 << 24) - 1
_BATCH_BYTES = 8 << 20


def pages_to_captures(pages_df: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert ``page_id``, ``url`` and ``html`` rows to captures at ``captured_at`` (UTC). Null HTML becomes empty."""
    return repartition_if_small(pages_df.select("page_id", "url", "html")).select(
        F.col("page_id").cast("long"),
        "url",
        F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}").alias("captured_at"),
        F.lit(_HTML_HEAD).alias("http_head"),
        text_or_empty("html").cast("binary").alias("payload"),
    )


def write_archives(
    captures_df: DataFrame, output_dir: str, *, min_payload_bytes: int = 100
) -> None:
    """Write each capture as a record with newly generated headers to ``.warc.gz`` files in a new ``output_dir``.

    Among identical payloads of at least ``min_payload_bytes``, the capture with the smallest ``page_id`` (nulls
    last, ties broken by earliest capture) is the response and the others are revisits. Smaller payloads are always
    responses. Exact duplicate rows count as one capture: they are written identically, with the same record id.
    A null URL is written as about:blank, and whitespace in URLs is percent-encoded.
    """
    digest = F.concat(F.lit("sha256:"), F.sha2("payload", 256))
    records_df = captures_df.select(
        *CAPTURE_COLUMNS, digest.alias("payload_digest")
    ).withColumn("record_id", _record_id())
    originals_df = (
        records_df.where(F.length("payload") >= min_payload_bytes)
        .groupBy("payload_digest")
        .agg(
            F.min(_capture_sort_key()).alias("original"), F.count("*").alias("captures")
        )
    )
    duplicate_digests_df = stored(
        originals_df.where(F.col("captures") > 1).drop("captures")
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    deduped_df = skew_join(
        records_df, duplicate_digests_df, "payload_digest", "left"
    ).withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(is_revisit, b"").otherwise(F.col("payload")),
        }
    )

    @F.arrow_udf("binary")
    def serialize_udf(rows: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compress_record(_serialize_record(row.as_py())).removesuffix(b"\0")
                for row in rows
            ],
            pa.binary(),
        )

    # The text sink writes raw bytes but requires a line separator, so use the gzip member's trailing zero byte.
    deduped_df.select(serialize_udf(F.struct("*")).cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    files = Files(captures_df.sparkSession)

    def rename(name: str) -> None:
        files.move(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )

    run_concurrently(
        captures_df.sparkSession, rename, files.names(output_dir), at_once=16
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from a directory's ``.warc`` and ``.warc.gz`` files as ``RECORD_SCHEMA``.

    Each task loads one raw file into memory, which must be under 2 GB, and decompresses it record by record.
    A corrupt file fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in (
            record
            for batch in batches
            for content in batch["content"]
            for record in _parse_records(content.as_py())
        ):
            buffer.append(record)
            buffer_bytes += len(record["http_head"]) + len(record["payload"])
            if buffer_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    archives_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return archives_df.select("content").mapInArrow(parse_archives, RECORD_SCHEMA)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill in each revisit's payload and ``refers_to`` page id from the first response with the same digest.

    All records are returned. Both columns are null for a revisit with no matching response.
    """
    responses_df = records_df.where(F.col("record_type") == RESPONSE)
    revisits_df = stored(
        records_df.where(F.col("record_type") == REVISIT).drop("payload")
    )
    referenced_df = responses_df.join(
        stored(revisits_df.select("payload_digest").distinct()),
        "payload_digest",
        "left_semi",
    )
    first_response = F.min_by(
        F.struct(F.col("page_id").alias("refers_to"), "payload"), _capture_sort_key()
    )
    originals_df = stored(
        referenced_df.groupBy("payload_digest")
        .agg(first_response.alias("first"))
        .select("payload_digest", "first.*")
    )
    return responses_df.unionByName(
        skew_join(revisits_df, originals_df, "payload_digest", "left"),
        allowMissingColumns=True,
    )


def deduplicate_archives(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    min_payload_bytes: int = 100,
) -> None:
    """Rewrite the archives in ``input_dir`` to a new ``output_dir``, deduplicating payloads.

    Fails if a revisit's response is missing from ``input_dir``, rather than silently dropping the capture.
    """
    missing_payload_error = F.raise_error(
        F.concat_ws(" ", F.lit("no response holds the payload of"), "record_id")
    )
    captures_df = resolve_revisits(read_archives(spark, input_dir)).withColumn(
        "payload", F.coalesce("payload", missing_payload_error)
    )
    write_archives(captures_df, output_dir, min_payload_bytes=min_payload_bytes)


def _capture_sort_key() -> Column:
    return F.struct(
        F.isnull("page_id").alias("no_id"), "page_id", "captured_at", "url", "record_id"
    )


def _record_id() -> Column:
    """Build a name-based UUID, so record ids are deterministic across task retries."""
    digest = F.sha2(
        F.to_json(
            F.struct("page_id", "url", "captured_at", "http_head", "payload_digest")
        ),
        256,
    )
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _serialize_record(record: dict) -> bytes:
    block = record["http_head"] + record["payload"]
    original = record["original"]
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["captured_at"],
        "WARC-Target-URI": _encode_uri(record["url"]),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": record["payload_digest"],
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Type": (
            "application/http; msgtype=response"
            if record["http_head"]
            else "application/octet-stream"
        ),
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": original["captured_at"],
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _encode_uri(url: str | None) -> str:
    return re.sub(r"\s", lambda match: quote(match[0]), url or "about:blank")


def _compute_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _compress_record(record: bytes) -> bytes:
    """Gzip a record in members under 16 MiB, so each ends in a zero byte (the high byte of its uncompressed size)."""
    chunks = (
        record[start : start + _MAX_GZIP_MEMBER_BYTES]
        for start in range(0, len(record), _MAX_GZIP_MEMBER_BYTES)
    )
    return b"".join(gzip.compress(chunk, compresslevel=3, mtime=0) for chunk in chunks)


def _parse_records(content: bytes) -> Iterator[dict]:
    stream = (
        io.BufferedReader(gzip.open(io.BytesIO(content)))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while headers := _read_next_headers(stream):
        block = stream.read(length := int(headers["content-length"]))
        if len(block) < length:
            raise ValueError(
                f"the archive ends within record {headers.get('warc-record-id')}"
            )
        if headers["warc-type"] not in (RESPONSE, REVISIT):
            continue
        is_http = headers.get("content-type", "").startswith("application/http")
        payload_offset = re.search(rb"\r?\n\r?\n|\Z", block).end() if is_http else 0
        yield {
            "page_id": (
                int(headers["warc-page-id"]) if "warc-page-id" in headers else None
            ),
            "url": headers.get("warc-target-uri"),
            "captured_at": headers.get("warc-date"),
            "http_head": block[:payload_offset],
            "payload": block[payload_offset:],
            "record_id": headers.get("warc-record-id"),
            "record_type": headers["warc-type"],
            "payload_digest": headers.get("warc-payload-digest")
            or _compute_digest(block[payload_offset:]),
        }


def _read_next_headers(stream: BinaryIO) -> dict[str, str]:
    """Read the next record's headers, keyed by lowercase name. Return an empty dict at EOF."""
    version = next((line for line in stream if line.strip()), None)
    if version is None:
        return {}
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {version[:40]!r}")
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t":
            headers[name] += " " + line.strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            headers[name] = value.strip()
    return headers
