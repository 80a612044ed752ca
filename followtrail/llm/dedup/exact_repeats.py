"""Exact substring deduplication: remove every byte of a long repeated string, by suffix sorting.

A single suffix array over the corpus would shuffle many times the corpus's size. Instead, suffixes
are partitioned into blocks so that all suffixes starting with the same *window*, a substring of the
minimum length, land in the same block:

1. Each window selects an *anchor*, a short substring (minimizer), based only on its content.
   Adjacent windows usually select the same anchor and form a *segment*.
2. A window whose anchor is selected only once in the corpus is alone in its block, so it is unique.
3. The remaining segments are deduplicated and shuffled to their anchor's block. A skewed anchor,
   one with too many segments, is lengthened until they split across keys.
4. Each block is suffix-sorted to find the remaining unique windows.

Only unique windows are joined back to their documents, so a passage with a billion copies is just
one pre-aggregated row. Hashes are used only for partitioning; equality is checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.llm.common.arrays import (
    GOLDEN_GAMMA,
    sliding_byte_view,
    find_minimizers,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from followtrail.llm.common.batches import (
    BATCH_BYTES,
    Columns,
    compute_num_buckets,
    get_bytes_and_offsets,
    map_batches,
    map_buckets,
)
from followtrail.llm.common.rows import deduplicate_by_id, make_unique_column_name
from followtrail.llm.dedup.suffix_array import find_repeated_windows
from followtrail.operators.skew import salted_join
from followtrail.sources.scratch import materialize, materialize_and_clean_up

_ANCHOR_SCHEMA = "key bigint, copies bigint, doc_id bigint, start int, stop int"
_SEGMENT_SCHEMA = (
    "key bigint, copies bigint, doc_id bigint, start int, anchor int, data binary"
)
_RUN_SCHEMA = "doc_id bigint, start int, stop int"
_REMOVAL_SCHEMA = "spans array<struct<start: bigint, stop: bigint>>, kept binary"

_SPLITS_PER_PASS = 4
_CHUNK_BYTES = BATCH_BYTES // 8


class _Segments(NamedTuple):
    """Segments of one chunk. `at` is each one's offset in `data`, `start` in its document."""

    data: bytes
    at: np.ndarray
    key: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def _iter_remaining_window_runs(
    unique_runs: dict | None, text_size: int, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) runs of a text's windows that `unique_runs` does not cover."""
    starts, stops = (
        (unique_runs["starts"], unique_runs["stops"]) if unique_runs else ([], [])
    )
    gaps = zip([0, *stops], [*starts, text_size - length + 1])
    return ((start, stop) for start, stop in gaps if start < stop)


def _iter_chunks(
    batch: pa.RecordBatch, length: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield bounded-size chunks of (doc_id, start, data) for text not yet known to be unique."""
    chunk, size = [], 0
    for row in batch.to_pylist():
        for run_start, run_stop in _iter_remaining_window_runs(
            row.get("unique"), len(row["data"]), length
        ):
            for start in range(run_start, run_stop, _CHUNK_BYTES):
                data = row["data"][
                    start : min(start + _CHUNK_BYTES, run_stop) + length - 1
                ]
                chunk.append((row["doc_id"], start, data))
                size += len(data)
                if size >= _CHUNK_BYTES:
                    yield chunk
                    chunk, size = [], 0
    if chunk:
        yield chunk


def _find_segments(chunk: list[tuple[int, int, bytes]], length: int) -> _Segments:
    doc_ids, starts, texts = zip(*chunk)
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    anchor_bytes = max(length // 40, 1) * 8
    uint64_view = sliding_byte_view(np.frombuffer(data, np.uint8), "<u8")
    positions, window_counts, anchor_positions = find_minimizers(
        uint64_view * GOLDEN_GAMMA, offsets, length - anchor_bytes + 1, length
    )
    key = np.zeros(len(positions), np.uint64)
    for byte_offset in range(0, anchor_bytes, 8):
        key = mix64(key + uint64_view[anchor_positions + byte_offset])
    text_index = np.searchsorted(offsets, positions, "right") - 1
    start = positions - offsets[text_index] + np.array(starts)[text_index]
    doc_id = np.array(doc_ids)[text_index]
    return _Segments(
        data,
        positions,
        key.view(np.int64),
        doc_id,
        start,
        window_counts,
        anchor_positions - positions,
    )


def _emit_anchor_rows(batch: pa.RecordBatch, length: int) -> Iterator[Columns]:
    for chunk in _iter_chunks(batch, length):
        segments = _find_segments(chunk, length)
        key, first_index, copies = np.unique(
            segments.key, return_index=True, return_counts=True
        )
        yield key, copies, segments.doc_id[first_index], segments.start[first_index], (
            segments.start + segments.windows
        )[first_index]


def _emit_segment_rows(batch: pa.RecordBatch, length: int) -> Iterator[Columns]:
    for chunk in _iter_chunks(batch, length):
        segments = _find_segments(chunk, length)
        bounds = zip(
            segments.at.tolist(), (segments.at + segments.windows + length - 1).tolist()
        )
        data = [segments.data[start:stop] for start, stop in bounds]
        yield segments.key, np.ones_like(
            segments.key
        ), segments.doc_id, segments.start, segments.anchor, data


def _find_unique_windows_in_block(block: pa.Table, length: int) -> Iterator[Columns]:
    text, offsets = get_bytes_and_offsets(block["data"].combine_chunks())
    window_counts = np.diff(offsets) - length + 1
    is_singleton = block["copies"].to_numpy() == 1
    if is_singleton.any():
        is_unique = np.zeros(len(text), bool)
        is_unique[
            concat_ranges(offsets[:-1][is_singleton], window_counts[is_singleton])
        ] = True
        is_unique &= ~find_repeated_windows(
            text, concat_ranges(offsets[:-1], window_counts), length
        )
        starts, stops = (
            np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        )
        segment_index = np.searchsorted(offsets, starts, "right") - 1
        shift = block["start"].to_numpy()[segment_index] - offsets[segment_index]
        yield block["doc_id"].to_numpy()[segment_index], starts + shift, stops + shift


def _count_copies_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sum `copies` per key. The other columns are meaningful only where `copies` is 1."""
    other_aggs = [
        F.max(name).alias(name) for name in df.columns if name not in {*keys, "copies"}
    ]
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *other_aggs)


def _lengthen_anchors(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments into parts of `width` windows, keyed by all the bytes those windows share.

    Identical windows have their anchor at the same offset, so they still get the same key. At
    width 1 the key covers the whole window, and no two distinct segments share it.
    """
    anchor = F.col("anchor")
    num_windows = F.length("data") - length + 1
    part_ids = F.sequence(
        F.floor((anchor - num_windows + 1) / width), F.floor(anchor / width)
    )
    last = (anchor - F.col("part") * width).cast("int")
    first = F.greatest(last - width + 1, F.lit(0))
    stop = F.least(last + 1, num_windows)
    part_columns = {
        "key": F.xxhash64("part", F.substring("data", last + 1, length - width + 1)),
        "start": F.col("start") + first,
        "anchor": anchor - first,
        "data": F.substring("data", first + 1, stop - first + length - 1),
    }
    return (
        segments.withColumn("part", F.explode(part_ids))
        .withColumns(part_columns)
        .drop("part")
    )


def _partition_segments(
    segments: DataFrame, length: int, block_segments: int
) -> DataFrame:
    """Deduplicate segments and assign each a `bucket`, with at most `block_segments` per key."""
    unskewed_dfs, width, total = [], length, 0
    while True:
        segments = materialize(_count_copies_by_key(segments, "key", "data"))
        total += segments.count()
        hot_keys = (
            segments.groupBy("key").count().filter(F.col("count") > block_segments)
        )
        hot_keys = materialize(hot_keys.select("key"))
        if width == 1 or hot_keys.isEmpty():
            break
        join_hot_keys = partial(
            salted_join, segments, hot_keys, ["key"], spread_by="data"
        )
        unskewed_dfs.append(join_hot_keys("left_anti"))
        width = -(-width // _SPLITS_PER_PASS)
        segments = _lengthen_anchors(join_hot_keys("left_semi"), length, width)
    bucket = F.pmod(
        "key", compute_num_buckets(segments.sparkSession, total, block_segments)
    )
    return reduce(DataFrame.unionByName, unskewed_dfs, segments).withColumn(
        "bucket", bucket
    )


def _find_unique_windows(
    texts: DataFrame, length: int, block_segments: int
) -> DataFrame:
    """Return the `starts` and `stops` of `unique` window runs for each document that has any."""

    def merge_runs(starts: Column, stops: Column) -> Column:
        return F.struct(
            F.sort_array(F.array_except(starts, stops)).alias("starts"),
            F.sort_array(F.array_except(stops, starts)).alias("stops"),
        ).alias("unique")

    def aggregate_by_document(runs: DataFrame) -> DataFrame:
        grouped = runs.repartition("doc_id").groupBy("doc_id")
        return materialize(
            grouped.agg(merge_runs(F.collect_list("start"), F.collect_list("stop")))
        )

    anchors = _count_copies_by_key(
        map_batches(texts, partial(_emit_anchor_rows, length=length), _ANCHOR_SCHEMA),
        "key",
    )
    singleton_runs = aggregate_by_document(anchors.filter("copies = 1"))
    texts_with_runs = texts.join(singleton_runs, "doc_id", "left")
    segments = map_batches(
        texts_with_runs, partial(_emit_segment_rows, length=length), _SEGMENT_SCHEMA
    )
    blocks = _partition_segments(segments, length, block_segments).drop("key", "anchor")
    block_runs = map_buckets(
        blocks, partial(_find_unique_windows_in_block, length=length), _RUN_SCHEMA
    )
    exploded_runs = singleton_runs.select(
        "doc_id", F.inline(F.arrays_zip("unique.starts", "unique.stops"))
    )
    return aggregate_by_document(block_runs.union(exploded_runs))


def _remove_repeated_spans(data: bytes, unique_runs: dict | None, length: int) -> dict:
    bounds = [0]
    for start, stop in _iter_remaining_window_runs(unique_runs, len(data), length):
        if len(bounds) > 1 and start <= bounds[-1]:
            bounds[-1] = stop + length - 1
        else:
            bounds += [start, stop + length - 1]
    bounds.append(len(data))
    return {
        "spans": list(zip(bounds[1::2], bounds[2::2])),
        "kept": b"".join(
            data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        ),
    }


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, *, block_segments: int = 2000
) -> DataFrame:
    """Add `spans`, the repeated UTF-8 byte ranges to remove, and `kept`, the remaining bytes.

    A byte is removed if it is part of a substring of `min_bytes` that also occurs at any other
    position in the input, including in the same text. All occurrences are removed. Spans are
    maximal, and substrings never cross documents. `kept` is binary, since a span may end within a
    character. `block_segments` sizes the blocks sorted in memory and does not affect the result.

    Null texts are treated as empty. Rows are deduplicated by id, keeping the greatest text. Rows
    with a null id are excluded from matching and keep all their bytes. Existing `spans` and `kept`
    columns are overwritten. Empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    docs = deduplicate_by_id(docs, "doc_id", "text")
    data = F.coalesce("text", F.lit("")).cast("binary")
    doc_id = F.col("doc_id").cast("bigint")
    texts = docs.filter(doc_id.isNotNull()).select(doc_id, data.alias("data"))

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans(
        texts: pa.Array, unique_runs: pa.Array, id_mask: pa.Array
    ) -> pa.Array:
        rows = zip(texts.to_pylist(), unique_runs.to_pylist(), id_mask.to_pylist())
        results = [
            (
                _remove_repeated_spans(text, runs, min_bytes)
                if has_id
                else {"spans": [], "kept": text}
            )
            for text, runs, has_id in rows
        ]
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
        return pa.array(results, pa.struct({"spans": spans_type, "kept": pa.binary()}))

    temp_column = make_unique_column_name(docs, "unique")
    find_unique_runs = partial(_find_unique_windows, texts, min_bytes, block_segments)
    unique_runs_df = materialize_and_clean_up(docs.sparkSession, find_unique_runs).toDF(
        "doc_id", temp_column
    )
    return (
        docs.join(unique_runs_df, "doc_id", "left")
        .withColumn(temp_column, remove_spans(data, temp_column, doc_id.isNotNull()))
        .withColumns({name: F.col(temp_column)[name] for name in ("spans", "kept")})
        .drop(temp_column)
    )
