"""Conversion between WARC records and rows, and archive path resolution."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

from pyarrow import fs

from followtrail.llm.warc.records import Record

# WARC header fields that are exposed as dedicated string columns.
COLUMN_TO_FIELD = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
SCHEMA = ", ".join(
    [
        *(f"{column} string" for column in COLUMN_TO_FIELD),
        "date timestamp, content_length bigint, headers map<string, string>",
        "http_status int, http_head string, payload binary",
        "file string, offset bigint",
    ]
)
BLOCK_COLUMNS = frozenset({"http_status", "http_head", "payload"})
ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
# Suffix of the sidecar file that lists record offsets at which readers can split an archive.
OFFSETS_SUFFIX = ".offsets"


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a filesystem and a path within it."""
    if not urlsplit(location).scheme:
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(quote(location, safe="/:@"))


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def extract_header_columns(record: Record) -> dict:
    """Extract columns from a record's header. `headers` holds all fields by lowercase name."""
    fields = record.fields
    return {
        column: fields.get(name.lower()) for column, name in COLUMN_TO_FIELD.items()
    } | {
        "date": _parse_timestamp(fields.get("warc-date", "")),
        "content_length": int(fields["content-length"]),
        "headers": fields,
        "offset": record.offset,
    }


def extract_block_columns(record: Record) -> dict:
    """Split an HTTP block into its head and raw payload. Return any other block as the payload."""
    if not record.fields.get("content-type", "").startswith("application/http"):
        return {"payload": record.block()}
    head, _, payload = record.block().partition(b"\r\n\r\n")
    status = head.partition(b" ")[2][:3]
    return {
        "http_status": (
            int(status) if head.startswith(b"HTTP/") and status.isdigit() else None
        ),
        "http_head": head.decode(errors="replace"),
        "payload": payload,
    }


def row_to_record_parts(row: Mapping) -> tuple[Iterable[tuple[str, str]], bytes]:
    """Convert a row to WARC header fields and a block. Dedicated columns override `headers`."""
    if not all(row.get(column) for column in ("record_type", "record_id", "date")):
        raise ValueError(
            "every WARC record needs a record_type, a record_id and a date"
        )
    column_fields = [
        (name, row.get(column)) for column, name in COLUMN_TO_FIELD.items()
    ]
    column_fields.append(
        ("WARC-Date", row["date"].astimezone(UTC).isoformat().replace("+00:00", "Z"))
    )
    fields: dict[str, tuple[str, str]] = {}
    for name, value in [*column_fields, *(row.get("headers") or [])]:
        if value is not None and name.lower() != "content-length":
            fields.setdefault(name.lower(), (name, value))
    head = f"{row['http_head']}\r\n\r\n".encode() if row.get("http_head") else b""
    return fields.values(), head + (row.get("payload") or b"")
