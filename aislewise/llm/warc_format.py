"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

from aislewise.errors import InputError

# WARC-Profile of a revisit record whose payload is identical to that of an earlier response.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

Fields = dict[str, list[str]]

_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")


def serialize_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as `name: value` lines, skipping None values. Control characters are percent-encoded."""
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    return "".join(
        _CONTROL_CHARACTERS.sub(lambda match: quote(match[0]), line) + "\r\n"
        for line in lines
    ).encode()


def record_bytes(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a complete record from its header fields and content block."""
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (
        serialize_fields([*fields, ("Content-Length", len(block))]),
        block,
    )


def parse_fields(lines: Iterable[bytes]) -> Fields:
    """Parse fields up to the first blank line into value lists keyed by lowercase name. Folded lines are joined."""
    fields: Fields = {}
    current_values: list[str] = []
    for raw_line in lines:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if current_values and line[0] in " \t":
            current_values[-1] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            current_values = fields.setdefault(name.lower(), [])
            current_values.append(value.strip())
    return fields


def parse_records(stream: BinaryIO, source: str) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's header fields and content from a decompressed archive. Raise `InputError` if corrupt."""
    for line in stream:
        if line.isspace():
            continue
        fields = parse_fields(stream) if line.startswith(b"WARC/") else {}
        length = fields.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise InputError(
                f"{source} has a damaged or cut-off record that starts with {line[:40]!r}."
            )
        yield fields, block


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head, without the final blank line, and its raw body."""
    head, *body = _END_OF_HTTP_HEAD.split(block, maxsplit=1)
    return head.decode(errors="replace"), b"".join(body)
