"""Parse and serialise WARC 1.1 records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import codecs
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

RECORD_TERMINATOR = b"\r\n\r\n"
# Bodies that decompress beyond this limit are reported as errors to avoid exhausting memory.
MAX_DECOMPRESSED_BYTES = 256 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_PADDING_RE = re.compile(rb"\0*")
_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_CHARSET_RE = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_META_TAG_RE = re.compile(rb"<meta\s[^>]*charset[^>]*>", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class FormatError(ValueError):
    """Raised when a WARC record or HTTP response cannot be parsed or decoded."""


class Message(NamedTuple):
    """A WARC record or an HTTP response: a first line, ordered headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def fields(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}


def parse_message(data: bytes, protocol: str) -> Message:
    """Parse a message of the given protocol, joining folded header lines."""
    separator = _BLANK_LINE_RE.search(data)
    if not data.startswith(f"{protocol}/".encode()) or not separator:
        raise FormatError(f"no {protocol} header")
    first_line, *lines = data[: separator.start()].decode(errors="replace").split("\n")
    headers: list[tuple[str, str]] = []
    for line in lines:
        if line.startswith((" ", "\t")) and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return Message(first_line.strip(), headers, data[separator.end() :])


def parse_record(data: bytes) -> Message:
    """Parse one WARC record, trimming its body to the content block."""
    record = parse_message(data, "WARC")
    length = _parse_content_length(record)
    if len(record.body) < length:
        raise FormatError("the record is shorter than its Content-Length")
    return record._replace(body=record.body[:length])


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a record, adding its length and block digest. Headers set to None are omitted."""
    fields = [
        *headers,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = [
        f"{name}: {value}".replace("\r", " ")
        for name, value in fields
        if value is not None
    ]
    return b"".join(
        [
            "\r\n".join(["WARC/1.1", *lines]).encode(),
            RECORD_TERMINATOR,
            block,
            RECORD_TERMINATOR,
        ]
    )


def split_archive(content: bytes) -> Iterator[bytes | None]:
    """Yield the records of a plain or gzipped archive, and None for each corrupt section.

    Reading resumes at the next gzip member after corruption, so later records are not lost.
    """
    if not content.startswith(_GZIP_MAGIC[:2]):
        yield from split_stream(io.BytesIO(content))
        return
    start, error_reported = 0, False
    while start >= 0:
        reader = _GzipMemberReader(content, start)
        try:
            for record in split_stream(io.BufferedReader(reader)):
                error_reported = False
                yield record
            return
        except (EOFError, zlib.error):
            if not error_reported:
                yield None
            start, error_reported = content.find(_GZIP_MAGIC, reader.start + 1), True


class _GzipMemberReader(io.RawIOBase):
    """Stream of decompressed gzip members. ``start`` tracks the offset of the current member."""

    def __init__(self, content: bytes, start: int) -> None:
        self._content = content
        self._position = start
        self.start = start
        self._inflater = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data:
            if self._inflater is None or self._inflater.eof:
                self._position = self.start = _PADDING_RE.match(
                    self._content, self._position
                ).end()
                if self.start == len(self._content):
                    return 0
                self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
            inflater = self._inflater
            chunk = self._content[self._position : self._position + 8192]
            data = inflater.decompress(chunk, len(buffer))
            if not chunk and not data:
                raise EOFError
            unread = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            self._position += len(chunk) - len(unread)
        buffer[: len(data)] = data
        return len(data)


def split_stream(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the records of an uncompressed archive.

    A malformed header is yielded as is, without its content block.
    """
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = [line]
        while line.strip():
            lines.append(line := stream.readline())
        header = b"".join(lines)
        try:
            remaining = _parse_content_length(parse_message(header, "WARC"))
        except FormatError:
            yield header
            continue
        chunks = [header]
        while remaining and (chunk := stream.read(min(remaining, 1 << 20))):
            chunks.append(chunk)
            remaining -= len(chunk)
        yield b"".join(chunks if remaining else [*chunks, RECORD_TERMINATOR])


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with an algorithm prefix."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Check a Base32 or hex digest against ``data``. Return None if missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def decode_body(response: Message) -> bytes:
    """Decode the body according to its Transfer-Encoding and Content-Encoding headers."""
    fields, body = response.fields(), response.body
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    encoding = fields.get("content-encoding", "").lower()
    if encoding in ("", "identity") or not body:
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise FormatError(f"unsupported content coding {encoding}")
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        inflater = zlib.decompressobj(wbits)
        try:
            decompressed = inflater.decompress(body, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if inflater.eof:
            return decompressed
    raise FormatError("the compressed body is damaged or too large")


def decode_text(body: bytes, content_type: str) -> tuple[str, str]:
    """Return the decoded text and its charset, trying the BOM, header, meta tag and then UTF-8."""
    meta = _META_TAG_RE.search(body, 0, 2048)
    declared = _CHARSET_RE.findall(
        content_type + " " + (meta[0].decode("latin-1") if meta else "")
    )
    detected = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for charset in [*detected, *declared]:
        try:
            text = body.decode(charset, "replace")
            text.encode()
        except (LookupError, UnicodeError):
            continue
        return text, charset.lower()
    return body.decode(errors="replace"), "utf-8"


def _parse_content_length(record: Message) -> int:
    length = record.fields().get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise FormatError("the record has no Content-Length")
    return int(length)


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, unless the crawler already decoded it but kept the header."""
    stream, chunks = io.BytesIO(body), []
    while size := re.fullmatch(
        rb"([0-9a-fA-F]{1,8})[ \t]*(;.*)?\r?\n", stream.readline()
    ):
        chunks.append(stream.read(int(size[1], 16)))
        if not chunks[-1]:
            break
        stream.readline()
    return b"".join(chunks) if chunks else body
