"""Plan and read input partitions for a directory of WARC files."""

from __future__ import annotations

import io
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from followtrail.llm.warc.columns import (
    ARCHIVE_SUFFIXES,
    BLOCK_COLUMNS,
    COLUMN_TO_FIELD,
    OFFSETS_SUFFIX,
    extract_block_columns,
    extract_header_columns,
    resolve_filesystem,
)
from followtrail.llm.warc.records import CorruptArchiveError, scan_records

_PARTITION_BYTES = 32 << 20
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1 << 10

_PUSHDOWN_COLUMNS = {
    (name,) for name in [*COLUMN_TO_FIELD, "content_length", "file", "offset"]
}
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def _is_header_filter(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _is_header_filter(predicate.child)
    is_supported = isinstance(
        predicate, (ds.IsNull, ds.IsNotNull, ds.EqualNullSafe, ds.In, *_COMPARISONS)
    )
    return is_supported and tuple(predicate.attribute) in _PUSHDOWN_COLUMNS


def _evaluate_filter(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, ds.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)


@dataclass
class WarcPartition(ds.InputPartition):
    """The (file, start, stop) byte ranges read by one task, aligned to record boundaries."""

    stretches: list[tuple[str, int, int]]


class WarcReader(ds.DataSourceReader):
    """Reads WARC records, decoding a block only if it is selected and its header passes the filters."""

    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self._location = options["path"]
        self._partition_bytes = int(options.get("maxPartitionBytes", _PARTITION_BYTES))
        self._tolerant = options.get("ignoreCorruptFiles", "false").lower() == "true"
        self._takes_filters = (
            options.get("pushDownPredicate", "false").lower() == "true"
        )
        self._schema = to_arrow_schema(schema)
        self._tests: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        """Push down supported header filters and return the rest for Spark to evaluate."""
        self._tests = [
            predicate
            for predicate in filters
            if self._takes_filters and _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if predicate not in self._tests]

    def _stretches(self) -> Iterator[tuple[str, int, int]]:
        filesystem, root = resolve_filesystem(self._location)
        entries = [filesystem.get_file_info(root)]
        if not entries[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        sizes = {entry.path: entry.size for entry in entries if entry.is_file}
        for path in sorted(path for path in sizes if path.endswith(ARCHIVE_SUFFIXES)):
            split_offsets = []
            if sizes[path] > self._partition_bytes and path + OFFSETS_SUFFIX in sizes:
                with filesystem.open_input_file(path + OFFSETS_SUFFIX) as offsets_file:
                    split_offsets = [
                        int(offset) for offset in offsets_file.read().split()
                    ]
            yield from (
                (path, *bounds) for bounds in pairwise([0, *split_offsets, sizes[path]])
            )

    def partitions(self) -> list[WarcPartition]:
        """Split large archives at their sidecar offsets and pack small ones into shared partitions."""
        partitions, current_bytes = [WarcPartition([])], 0
        for path, start, stop in self._stretches():
            if current_bytes and current_bytes + stop - start > self._partition_bytes:
                partitions.append(WarcPartition([]))
                current_bytes = 0
            current_bytes += stop - start
            ranges = partitions[-1].stretches
            if ranges and ranges[-1][0] == path:
                start = ranges.pop()[1]
            ranges.append((path, start, stop))
        return partitions

    def _rows(self, partition: WarcPartition) -> Iterator[dict]:
        filesystem, _ = resolve_filesystem(self._location)
        needs_block = not BLOCK_COLUMNS.isdisjoint(self._schema.names)
        for path, start, stop in partition.stretches:
            try:
                with io.BufferedReader(
                    filesystem.open_input_file(path), 1 << 18
                ) as file:
                    for record in scan_records(file, start, stop):
                        row = extract_header_columns(record) | {"file": path}
                        if all(
                            _evaluate_filter(predicate, row)
                            for predicate in self._tests
                        ):
                            yield (
                                row | extract_block_columns(record)
                                if needs_block
                                else row
                            )
            except CorruptArchiveError as error:
                if not self._tolerant:
                    raise CorruptArchiveError(f"{path}: {error}") from error

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's rows as Arrow record batches of bounded size."""
        rows, batch_bytes = [], 0
        for row in self._rows(partition):
            rows.append(row)
            batch_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)
