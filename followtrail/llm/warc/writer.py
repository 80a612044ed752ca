"""Write rows to WARC archives, committing only the output of successful task attempts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds

from followtrail.llm.warc.columns import (
    OFFSETS_SUFFIX,
    resolve_filesystem,
    row_to_record_parts,
)
from followtrail.llm.warc.records import encode_record

_FILE_BYTES = 1 << 30
_SPLIT_BYTES = 1 << 20
_OPEN_SUFFIX = ".open"


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    """The final paths of the archives written by one task attempt."""

    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Stages each attempt's output in unique files that readers ignore, renaming them on commit."""

    def __init__(self, options: dict[str, str]) -> None:
        self._location = options["path"]
        self._file_bytes = int(options.get("maxFileBytes", _FILE_BYTES))
        self._split_bytes = int(options.get("splitBytes", _SPLIT_BYTES))
        is_uncompressed = options.get("compression", "gzip").lower() == "none"
        self._level = (
            None if is_uncompressed else int(options.get("compressionLevel", 3))
        )

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        """Write a task's rows, rolling over to a new archive at `maxFileBytes`."""
        filesystem, root = resolve_filesystem(self._location)
        filesystem.create_dir(root)
        chunks = (
            batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        records = (
            encode_record(*row_to_record_parts(row), self._level) for row in rows
        )
        paths = []
        for first_record in records:
            paths.append(
                f"{root}/{uuid4().hex}.warc{'' if self._level is None else '.gz'}"
            )
            self._fill(filesystem, paths[-1], chain([first_record], records))
        return WarcCommitMessage(paths)

    def _fill(
        self, filesystem: fs.FileSystem, path: str, records: Iterator[bytes]
    ) -> None:
        offsets, bytes_written = [0], 0
        with filesystem.open_output_stream(
            path + _OPEN_SUFFIX, None, _SPLIT_BYTES
        ) as file:
            for record in records:
                if bytes_written - offsets[-1] >= self._split_bytes:
                    offsets.append(bytes_written)
                bytes_written += file.write(record)
                if bytes_written >= self._file_bytes:
                    break
        with filesystem.open_output_stream(path + OFFSETS_SUFFIX, None) as file:
            file.write("".join(f"{offset}\n" for offset in offsets[1:]).encode())

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        """Publish the archives of successful attempts by renaming them to their final paths."""
        filesystem, _ = resolve_filesystem(self._location)
        for path in (path for message in messages for path in message.paths):
            filesystem.move(path + _OPEN_SUFFIX, path)
