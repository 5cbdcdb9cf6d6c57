"""Derive metadata and plain-text records from the responses in a web archive.

Each response produces a ``metadata`` record: a JSON envelope with all its WARC and HTTP headers,
digests, title and links. HTML and plain-text responses also produce a ``conversion`` record. Both
reference the response in ``WARC-Refers-To``, and the metadata record references the conversion.
Record ids are derived from the response, so task retries write identical bytes. No shuffle occurs.
"""

from __future__ import annotations

import gzip
import json
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseload.llm.markup import parse_page
from caseload.llm.warc_format import (
    FormatError,
    Message,
    decode_text,
    decode_body,
    digest,
    digest_matches,
    format_record,
    parse_message,
    parse_record,
    split_archive,
)
from caseload.sources.filesystem import Folder

DERIVATIVES_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string,"
    " source_payload_digest string, digests_match boolean, error string, record binary"
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_BATCH_BYTES = 4 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``file``, ``ordinal`` and binary ``record``.

    Tasks read whole files, so each must be under 2 GB; crawlers roll over at about half that size.
    A corrupt gzip section produces one null record, and reading resumes after it.
    """

    def iter_records(path: str, content: bytes) -> Iterator[tuple]:
        for ordinal, record in enumerate(split_archive(content)):
            yield path, ordinal, record

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return _flat_map_rows(
        files, iter_records, "file string, ordinal long, record binary"
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write the non-null values of ``record`` to a new directory, one ``.warc.gz`` per partition.

    Each record is a separate gzip member, as the standard recommends, so it can be indexed by
    offset and read without decompressing the preceding records.
    """

    # Drop the trailing zero byte; Spark's text writer restores it as the line separator.
    @F.arrow_udf("binary")
    def compress(values: pa.Array) -> pa.Array:
        return pa.array(
            (_gzip_with_trailing_zero(value.as_py())[:-1] for value in values),
            pa.binary(),
        )

    members = records.where("record IS NOT NULL").select(
        compress("record").cast("string")
    )
    members.write.text(path, compression="none", lineSep="\0")
    folder = Folder(records.sparkSession, path)
    for name in folder.list(""):
        if name.endswith(".txt"):
            folder.move(name, f"{name.removesuffix('.txt')}.warc.gz")


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build derived records matching ``DERIVATIVES_SCHEMA`` from the binary ``record`` column.

    Non-response records are skipped. A null or malformed record produces one row with only
    ``error`` set. A response with an unreadable body produces its metadata record with ``error``
    set. ``digests_match`` is null if the response declares no digest. Duplicate records produce
    duplicate rows; other input columns are ignored.
    """
    return _flat_map_rows(records.select("record"), derive, DERIVATIVES_SCHEMA)


def derive(data: bytes | None) -> Iterator[tuple]:
    """Yield the ``build_derivatives`` rows for one record."""
    try:
        source = parse_record(data or b"")
    except FormatError as error:
        yield *[None] * 7, str(error), None
        return
    fields = source.fields()
    if fields.get("warc-type", "").lower() != "response":
        return
    envelope, text = _parse_response(source, fields)
    source_id, uri, date = (
        fields.get(f"warc-{name}") for name in ("record-id", "target-uri", "date")
    )
    id_seed = f"{source_id} {uri} {date} {envelope['block_digest']}"
    blocks = {
        "metadata": ("application/json", json.dumps(envelope, ensure_ascii=False))
    }
    if text is not None:
        blocks["conversion"] = ("text/plain; charset=utf-8", text)
    ids = {
        kind: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {id_seed}').urn}>"
        for kind in blocks
    }
    validation = [
        envelope.get(name) for name in ("payload_digest", "digests_match", "error")
    ]
    for kind, (content_type, content) in blocks.items():
        headers = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", ids[kind]),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source_id),
            (
                "WARC-Concurrent-To",
                ids.get("conversion") if kind == "metadata" else None,
            ),
            ("WARC-Source-Payload-Digest", envelope.get("payload_digest")),
            (
                "WARC-Truncated",
                fields.get("warc-truncated") if kind == "conversion" else None,
            ),
            ("Content-Type", content_type),
        ]
        record = format_record(headers, content.encode())
        yield kind, ids[kind], source_id, uri, date, *validation, record


def _gzip_with_trailing_zero(record: bytes) -> bytes:
    """Gzip a record, ensuring the output ends in a zero byte.

    A gzip member ends with the high byte of its uncompressed size. That byte is nonzero for records
    of 16 MiB or more, so an empty member is appended in that case.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _parse_response(source: Message, fields: dict[str, str]) -> tuple[dict, str | None]:
    """Return a response's envelope and text, if any, preserving and verifying declared digests."""
    block_digest = fields.get("warc-block-digest")
    payload_digest = fields.get("warc-payload-digest")
    envelope = {
        "warc_headers": source.headers,
        "block_digest": block_digest or digest(source.body),
    }
    checks = [digest_matches(block_digest, source.body)]
    text = None
    try:
        response = parse_message(source.body, "HTTP")
        envelope["http_status_line"] = response.first_line
        envelope["http_headers"] = response.headers
        envelope["payload_digest"] = payload_digest or digest(response.body)
        checks.append(digest_matches(payload_digest, response.body))
        body = decode_body(response)
        # WARC writers differ on whether the payload digest is computed before or after decoding.
        checks[-1] = checks[-1] or digest_matches(payload_digest, body)
        text, metadata = _extract_text_and_metadata(
            body, response.fields().get("content-type", "")
        )
        envelope |= metadata
    except FormatError as error:
        envelope["error"] = str(error)
    envelope["digests_match"] = min(
        (check for check in checks if check is not None), default=None
    )
    return envelope, text


def _extract_text_and_metadata(
    body: bytes, content_type: str
) -> tuple[str | None, dict]:
    """Extract the full text (one block per line) and metadata from an HTML or plain-text body."""
    media_type = content_type.partition(";")[0].strip().lower()
    is_html = media_type in _HTML_TYPES or (
        not media_type and body.lstrip().startswith(b"<")
    )
    if not is_html and media_type != "text/plain":
        return None, {}
    text, charset = decode_text(body, content_type)
    if not is_html:
        return text, {"charset": charset}
    page = parse_page(text)
    metadata = {"charset": charset, **page.properties, "links": page.links}
    return "\n".join(block.text for block in page.blocks), metadata


def _flat_map_rows(
    df: DataFrame, to_rows: Callable[..., Iterable[tuple]], ddl: str
) -> DataFrame:
    """Flat-map ``to_rows`` over each row's values. Output rows must end with the record bytes."""
    spark_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for values in zip(*batch.columns):
                for row in to_rows(*(value.as_py() for value in values)):
                    buffer.append(row)
                    buffer_bytes += len(row[-1] or b"") + 256
                    if buffer_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)
