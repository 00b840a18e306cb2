"""Serialize and parse WARC records (ISO 28500): version line, named fields and content block."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

RECORD_START = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


def serialize_record(fields: dict[str, str], block: bytes) -> bytes:
    field_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{field_lines}Content-Length: {len(block)}"
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the fields and content block of each record from a file read in chunks of any size.

    Blocks are read by Content-Length, never scanned for delimiters, so they may safely contain
    bytes that look like a record.
    """
    buffer = bytearray()
    fields = None
    content_length = 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if fields is None:
                while buffer.startswith((b"\r", b"\n")):
                    del buffer[0]
                if (header_end := buffer.find(BLANK_LINE)) < 0:
                    break
                fields = _parse_header(buffer[:header_end])
                content_length = int(fields["content-length"])
                del buffer[: header_end + len(BLANK_LINE)]
            if len(buffer) < content_length:
                break
            yield fields, bytes(buffer[:content_length])
            del buffer[:content_length]
            fields = None
    if buffer or fields is not None:
        raise CorruptArchiveError("the last record is cut off")


def parse_fields(text: str) -> dict[str, str]:
    """Parse fields keyed by lowercase name, joining folded lines and repeats with a space."""
    fields: dict[str, str] = {}
    name = ""
    for line in text.split("\r\n"):
        if line.startswith((" ", "\t")):
            value = line
        else:
            name, _, value = line.partition(":")
            name = name.lower()
        if name:
            fields[name] = f"{fields.get(name, '')} {value.strip()}".strip()
    return fields


def _parse_header(header: bytearray) -> dict[str, str]:
    fields = parse_fields(header.decode(errors="replace").partition("\r\n")[2])
    if (
        not header.startswith(RECORD_START)
        or not fields.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(f"no record starts with {bytes(header[:40])!r}")
    return fields
