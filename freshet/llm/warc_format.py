"""Encode and decode WARC records (ISO 28500) and parse the HTTP messages they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping

Headers = list[tuple[str, str]]

# The zlib wbits value that selects the gzip format.
GZIP_WBITS = 31

_CHUNK_BYTES = 1 << 14
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_LINE_ENDINGS_PATTERN = re.compile(rb"[\r\n]*")
_HEADER_FOLD_PATTERN = re.compile(r"\n[ \t]+")
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, without an algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record.

    Headers set to None are omitted, and control characters in header values are percent-encoded.
    """
    lines = [
        f"{name}: {value if value.isprintable() else _CONTROL_CHAR_PATTERN.sub(_percent, value)}\r\n"
        for name, value in headers.items()
        if value is not None
    ]
    header_text = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def decode_records(archive: bytes) -> Iterator[tuple[Headers, bytes]]:
    """Yield the headers and content block of each record in a plain or gzipped archive.

    Raises on reaching corrupt or truncated data.
    """
    chunks = (
        archive[offset : offset + _CHUNK_BYTES]
        for offset in range(0, len(archive), _CHUNK_BYTES)
    )
    buffer, headers, length = bytearray(), None, 0
    for chunk in (
        _decompress_gzip_members(chunks) if archive.startswith(b"\x1f\x8b") else chunks
    ):
        buffer += chunk
        while buffer:
            if headers is None:
                del buffer[: _LINE_ENDINGS_PATTERN.match(buffer).end()]
                if not b"WARC/".startswith(buffer[:5]):
                    raise ValueError("no record begins here")
                if not (blank_line := _BLANK_LINE_PATTERN.search(buffer)):
                    break
                headers = decode_headers(buffer[: blank_line.start()])
                del buffer[: blank_line.end()]
                length = int(dict(headers).get("content-length", -1))
                if length < 0:
                    raise ValueError("a record has no length")
            if len(buffer) < length:
                break
            yield headers, bytes(buffer[:length])
            del buffer[:length]
            headers = None
    if buffer or headers is not None:
        raise EOFError("a record is cut off")


def decode_headers(lines: bytes) -> Headers:
    """Parse ``Name: value`` lines in order, lowercasing names and unfolding continuation lines."""
    unfolded = _HEADER_FOLD_PATTERN.sub(
        " ", lines.decode(errors="replace").replace("\r\n", "\n")
    )
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in fields if colon
    ]


def decode_http(block: bytes) -> tuple[str, Headers, bytes]:
    """Parse an HTTP message into its start line, headers and raw body."""
    head, *body = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
    start_line, _, header_lines = head.partition(b"\n")
    return (
        start_line.decode(errors="replace").strip(),
        decode_headers(header_lines),
        b"".join(body),
    )


def _decompress_gzip_members(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Incrementally decompress concatenated gzip members."""
    decompressor = None
    for remaining in chunks:
        while remaining:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_WBITS)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data
    if not decompressor.eof:
        raise EOFError("a gzip member is cut off")


def _percent(found: re.Match) -> str:
    return f"%{ord(found[0]):02X}"
