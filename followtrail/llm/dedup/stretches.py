"""Find candidate spans: text that overlaps other documents enough to contain a duplicate passage.

A *seed* is an n-gram of `seed_words` words. Consecutive seeds that occur in the same documents are
merged into a *phrase*, so a boilerplate line or a full copy takes only a few records. All positions
are word offsets.

Spans are materialized once, bucketed by document. Later stages shuffle their side inputs to these
buckets, which avoids reshuffling the texts and phrases.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.llm.common.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    run_start_mask,
    run_offsets,
    mix64,
)
from followtrail.llm.common.batches import (
    Columns,
    compute_num_buckets,
    get_bytes_and_offsets,
    split_batch,
    map_batches,
    map_cogrouped_buckets,
    map_buckets,
    pack_binary,
    unpack_binary,
)
from followtrail.llm.common.parcels import (
    fields_of,
    pack_records,
    parcels,
    record_owners,
)
from followtrail.llm.common.words import find_words, hash_ngrams, hash_words
from followtrail.llm.dedup.chaining import Aligner
from followtrail.operators.skew import salted_join
from followtrail.session import get_shuffle_partitions
from followtrail.sources.scratch import (
    materialize,
    materialize_bucketed,
    materialized_alone,
)

OWN = ["doc_id", "start", "stop"]
SOURCE = ["source_id", "source_start", "source_stop"]
# Avoids reshuffling a bucketed table when the join has keys besides the bucket column.
BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_PHRASE_ROW_SCHEMA = "bucket int, doc_id bigint, start int, stop int, phrases binary"
_SPAN_SCHEMA = (
    f"{_PHRASE_ROW_SCHEMA}, words binary, "
    "sources array<struct<source_id bigint, source_start int, source_stop int>>"
)
_FIRST_OCCURRENCE_SCHEMA = "bucket int, firsts binary"
_PHRASE_DTYPE = np.dtype(
    [("at", "<i4"), ("until", "<i4"), ("holders", "<i8"), ("repeated", "?")]
)
_FIRST_OCCURRENCE_DTYPE = np.dtype(
    [("holders", "<i8"), ("doc_id", "<i8"), ("start", "<i4"), ("stop", "<i4")]
)
_PACKED_SCHEMA = "bucket int, hashes binary, doc_ids binary, places binary"
_PACKED_DTYPES = {"hashes": "<u8", "doc_ids": "<i8", "places": "<i4"}

# Bytes of input text whose seeds make up one bucket.
_BUCKET_BYTES = 3 << 20
# Seeds are larger than their text, so shuffle them in passes and free each before the next.
_NUM_PASSES = 3
# Lehmer generator modulus and multiplier, used to hash IDs identically in Spark and NumPy.
_MODULUS, _MULTIPLIER = 2**31 - 1, 950_706_376


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for a duplicate passage, which must start and end with an exact seed match."""

    min_words: int = 50
    min_similarity: float = 0.8
    """Minimum similarity, defined as 1 - edits per word."""
    longest_difference: int = 8
    """Approximate maximum number of consecutive edits in a passage."""

    @cached_property
    def penalty(self) -> float:
        """Number of words required per allowed edit."""
        return round(1 / (1 - self.min_similarity), 9)

    @cached_property
    def spare_edits(self) -> int:
        """Maximum number of edits in a minimum-length passage."""
        return int(self.min_words / self.penalty)

    @cached_property
    def seed_words(self) -> int:
        """Longest exact match length guaranteed however evenly a passage's edits are spread."""
        edits = self.spare_edits + 1
        return max(
            min(
                self.min_words // edits, math.ceil(edits * self.penalty) // (edits + 1)
            ),
            1,
        )

    @cached_property
    def aligner(self) -> Aligner:
        """Aligner configured with these thresholds."""
        return Aligner(
            self.penalty, self.penalty * self.longest_difference, 4 * self.min_words
        )

    @cached_property
    def longest_gap(self) -> int:
        """Maximum gap between two seeds that the aligner can chain without an intermediate seed."""
        penalty, max_drop, reach = self.aligner
        return self.seed_words * int((reach + max_drop) / penalty) + 1

    @cached_property
    def window(self) -> int:
        """Window size, in words, within which any passage has two seeds spanning `min_words`."""
        return self.min_words + self.longest_gap


class Phrases(NamedTuple):
    """Columnar phrase records, each covering [`at`, `until`) and belonging to span index `owner`.

    `holders` is a hash of the documents containing the phrase, so it is equal for identical seeds.
    `repeated` marks phrases that also occur in an earlier document.
    """

    owner: np.ndarray
    at: np.ndarray
    until: np.ndarray
    holders: np.ndarray
    repeated: np.ndarray

    @classmethod
    def of(cls, stretches: pa.Table) -> Phrases:
        """Unpack all phrases from the given spans, in order."""
        packed = stretches["phrases"]
        return cls(
            record_owners(packed, _PHRASE_DTYPE), *fields_of(packed, _PHRASE_DTYPE)
        )

    def only(self, selection: np.ndarray) -> Phrases:
        """Select phrases by boolean mask or index array."""
        return self._make(field[selection] for field in self)


def get_span_locations(spans: pa.Table) -> list[np.ndarray]:
    """Return the `doc_id`, `start` and `stop` arrays of the given spans or passages."""
    return [spans[name].to_numpy() for name in OWN]


def _sort_spans(stretches: pa.Table) -> pa.Table:
    return stretches.sort_by([(name, "ascending") for name in OWN])


class CandidateSpans(NamedTuple):
    """Bucketed table of spans [`start`, `stop`) with their `phrases` and hashed `words`.

    A row's `sources` are the spans where its phrases first occur, limited to those whose matching
    phrases extend over at least the minimum passage length.
    """

    rows: DataFrame
    buckets: int

    @staticmethod
    def bucket_of(doc_id: np.ndarray | Column, buckets: int) -> np.ndarray | Column:
        """Return the bucket that stores a document's spans."""
        return (doc_id % _MODULUS + _MODULUS) * _MULTIPLIER % _MODULUS % buckets

    def addressed(self, notes: DataFrame) -> DataFrame:
        """Add a `bucket` column derived from `doc_id`."""
        return notes.withColumn(
            "bucket", self.bucket_of(F.col("doc_id"), self.buckets).cast("int")
        )

    def _filtered(self, keys_df: DataFrame, how: str) -> CandidateSpans:
        keys_df = self.addressed(keys_df).hint("shuffle_hash")
        return self._replace(rows=self.rows.join(keys_df, keys_df.columns, how))

    def only(self, keys_df: DataFrame) -> CandidateSpans:
        """Keep spans matching the given distinct keys: `doc_id`, optionally with span offsets."""
        return self._filtered(keys_df, "left_semi")

    def without(self, keys_df: DataFrame) -> CandidateSpans:
        """Drop spans matching the given keys; the complement of `only`."""
        return self._filtered(keys_df, "left_anti")

    def with_words(self, locations: DataFrame) -> DataFrame:
        """Join each row to its span's `words`. Rows for the same span share a partition."""
        num_partitions = get_shuffle_partitions(locations.sparkSession)
        partitioned = self.addressed(locations).repartition(num_partitions, "bucket")
        words = self.rows.select("bucket", *OWN, "words").hint("merge")
        return partitioned.join(words, ["bucket", *OWN]).drop("bucket")

    def map(
        self, kernel: Callable, schema: str, *notes: DataFrame, words: bool = False
    ) -> DataFrame:
        """Apply `kernel` to each bucket's sorted spans, cogrouped with the union of `notes`."""
        spans = self.rows.select(
            "bucket", *OWN, "phrases", *(["words"] if words else [])
        )
        side_inputs = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), notes
        )
        return map_cogrouped_buckets(
            spans,
            side_inputs,
            lambda left, right: kernel(_sort_spans(left), right),
            schema,
        )


def _stretches(
    positions: np.ndarray, min_length: int, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of spans that may contain a passage of at least `min_length` words.

    Only the seeds at `positions` match, so the text outside them has at least one edit per
    `seed_words` words. This gives an upper bound on a passage's score.
    """
    seed_len = rules.seed_words
    run_starts = np.flatnonzero(np.append(True, np.diff(positions) > seed_len))
    starts = positions[run_starts]
    stops = positions[np.append(run_starts[1:], len(positions)) - 1] + seed_len
    lengths = stops - starts
    gaps = starts[1:] - stops[:-1]
    gap_costs = (
        ((rules.penalty - seed_len) * (gaps + seed_len - 1) / seed_len).astype(np.int64)
        + seed_len
        - 1
    )
    gap_costs[gaps > rules.longest_gap] = lengths.sum() + 1
    prefix_scores = np.cumsum(lengths - np.append(0, gap_costs))
    suffix_max = np.maximum.accumulate(prefix_scores[::-1])
    max_stops = stops[
        len(stops) - 1 - np.searchsorted(suffix_max, prefix_scores - lengths)
    ]
    is_long_enough = max_stops - starts >= min_length
    starts = starts[is_long_enough]
    stops = np.maximum.accumulate(max_stops[is_long_enough])
    is_disjoint = starts[1:] >= stops[:-1]
    return np.append(starts[:1], starts[1:][is_disjoint]), np.append(
        stops[:-1][is_disjoint], stops[-1:]
    )


def _pack_by_bucket(keys: np.ndarray, buckets: int, *columns: np.ndarray) -> Columns:
    bucket_ids = (keys % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    sorted_columns = (
        column.astype(dtype)[order]
        for column, dtype in zip(columns, _PACKED_DTYPES.values())
    )
    return [
        bucket_ids[order[offsets[:-1]]],
        *(pack_binary(column, offsets) for column in sorted_columns),
    ]


def _unpack_columns(table: pa.Table) -> list[np.ndarray]:
    return [unpack_binary(table[name], dtype) for name, dtype in _PACKED_DTYPES.items()]


def _emit_seed_rows(
    batch: pa.RecordBatch, rules: PassageRules, sweep: int, buckets: int
) -> Iterator[Columns]:
    results = []
    for chunk in split_batch(batch):
        data, offsets = get_bytes_and_offsets(chunk["text"])
        words = find_words(data, offsets)
        ngrams = hash_ngrams(hash_words(data, words), words.offsets, rules.seed_words)
        word_counts = np.diff(words.offsets)
        selected = np.flatnonzero(
            (ngrams >> np.uint64(32)).astype(np.uint32) % _NUM_PASSES == sweep
        )
        doc_indices = np.repeat(
            np.arange(len(chunk)), np.diff(np.searchsorted(selected, words.offsets))
        )
        positions = selected - words.offsets[doc_indices]
        is_valid = word_counts[doc_indices] >= np.maximum(
            positions + rules.seed_words, rules.min_words - rules.spare_edits
        )
        results.append(
            (
                ngrams[selected[is_valid]],
                chunk["doc_id"].to_numpy()[doc_indices[is_valid]],
                positions[is_valid],
            )
        )
    seeds, doc_ids, positions = map(np.concatenate, zip(*results))
    if len(seeds):
        yield _pack_by_bucket(
            seeds.astype(np.uint32), buckets, seeds, doc_ids, positions
        )


def _find_duplicate_seed_candidates(seeds: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate seeds, plus a few false positives, sorted by seed.

    Most seeds are unique. Sorting with the index in the low bits is the fastest way to exclude them.
    """
    index_mask = np.uint64((1 << len(seeds).bit_length()) - 1)
    sorted_keys = np.sort(seeds & ~index_mask | np.arange(len(seeds), dtype=np.uint64))
    same_prefix = sorted_keys[1:] ^ sorted_keys[:-1] <= index_mask
    indices = (
        sorted_keys[np.append(same_prefix, False) | np.append(False, same_prefix)]
        & index_mask
    ).view(np.int64)
    return indices[np.argsort(seeds[indices], kind="stable")]


def _emit_shared_seed_rows(table: pa.Table, buckets: int) -> Iterator[Columns]:
    """Emit each occurrence of a seed shared by multiple documents, with a hash of their IDs."""
    seeds, doc_ids, positions = _unpack_columns(table)
    order = _find_duplicate_seed_candidates(seeds)
    offsets = run_offsets(seeds[order])
    doc_hashes = mix64(doc_ids[order].view(np.uint64) + GOLDEN_GAMMA)
    run_starts = offsets[:-1]
    counts = np.diff(offsets)
    hash_sums = np.add.reduceat(doc_hashes, run_starts)
    is_shared = hash_sums != doc_hashes[run_starts] * counts.view(np.uint64)
    doc_set_hashes = np.zeros(len(seeds), np.uint64)
    doc_set_hashes[order[concat_ranges(run_starts[is_shared], counts[is_shared])]] = (
        hash_sums[is_shared].repeat(counts[is_shared])
    )
    if len(shared := np.flatnonzero(doc_set_hashes)):
        doc_buckets = CandidateSpans.bucket_of(doc_ids[shared], buckets).view(np.uint64)
        yield _pack_by_bucket(
            doc_buckets,
            buckets,
            doc_set_hashes[shared],
            doc_ids[shared],
            positions[shared],
        )


def _emit_phrase_rows(table: pa.Table, rules: PassageRules) -> Iterator[Columns]:
    doc_set_hashes, doc_ids, positions = _unpack_columns(table)
    doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    # Pack the document index above the 32-bit word offset so that spans never cross documents.
    positions = doc_indices << 32 | positions
    order = np.argsort(positions)
    positions = positions[order]
    doc_set_hashes = doc_set_hashes[order]
    starts, stops = _stretches(positions, rules.min_words - rules.spare_edits, rules)
    run_starts = np.flatnonzero(
        run_start_mask(doc_set_hashes, positions - np.arange(len(positions)))
    )
    phrase_stops = (
        positions[np.append(run_starts[1:], len(positions)) - 1] + rules.seed_words
    )
    positions = positions[run_starts]
    doc_set_hashes = doc_set_hashes[run_starts]
    counts = np.searchsorted(positions, stops) - np.searchsorted(positions, starts)
    in_span = concat_ranges(np.searchsorted(positions, starts), counts)
    fields = (
        positions[in_span].astype(np.int32),
        phrase_stops[in_span].astype(np.int32),
        doc_set_hashes[in_span],
        False,
    )
    if len(starts):
        phrases = pack_records(
            len(starts), np.arange(len(starts)).repeat(counts), _PHRASE_DTYPE, *fields
        )
        bucket_ids = np.full(len(starts), table["bucket"][0].as_py())
        bounds = starts.astype(np.int32), stops.astype(np.int32)
        yield bucket_ids, doc_ids[starts >> 32], *bounds, phrases


def _build_phrase_spans(
    texts: DataFrame, by_seed: int, buckets: int, rules: PassageRules
) -> DataFrame:
    filter_shared = partial(_emit_shared_seed_rows, buckets=buckets)
    pass_results = []
    for sweep in range(_NUM_PASSES):
        kernel = partial(_emit_seed_rows, rules=rules, sweep=sweep, buckets=by_seed)
        seeds = map_batches(texts, kernel, _PACKED_SCHEMA, _BUCKET_BYTES)
        pass_results.append(
            materialize(
                map_buckets(seeds, filter_shared, _PACKED_SCHEMA), compression="zstd"
            )
        )
    shared_seeds = reduce(DataFrame.union, pass_results)
    return map_buckets(
        shared_seeds, partial(_emit_phrase_rows, rules=rules), _PHRASE_ROW_SCHEMA
    )


def _emit_local_first_occurrences(table: pa.Table, buckets: int) -> Iterator[Columns]:
    """Emit the first span containing each phrase within a bucket."""
    phrases = Phrases.of(spans := _sort_spans(table))
    doc_set_hashes, first_indices = np.unique(phrases.holders, return_index=True)
    locations = (
        column[phrases.owner[first_indices]] for column in get_span_locations(spans)
    )
    return parcels(
        doc_set_hashes % buckets, _FIRST_OCCURRENCE_DTYPE, doc_set_hashes, *locations
    )


def _emit_global_first_occurrences(table: pa.Table, buckets: int) -> Iterator[Columns]:
    """Emit each phrase's globally first span to the other buckets that contain the phrase."""
    doc_set_hashes, doc_ids, _, _ = fields = fields_of(
        table["firsts"], _FIRST_OCCURRENCE_DTYPE
    )
    order = np.lexsort((doc_ids, doc_set_hashes))
    offsets = run_offsets(doc_set_hashes[order])
    first_indices = order[offsets[:-1]].repeat(np.diff(offsets))
    is_duplicate = first_indices != order
    target_buckets = CandidateSpans.bucket_of(doc_ids[order[is_duplicate]], buckets)
    return parcels(
        target_buckets,
        _FIRST_OCCURRENCE_DTYPE,
        *(field[first_indices[is_duplicate]] for field in fields),
    )


def _emit_word_rows(batch: pa.RecordBatch, buckets: int) -> Iterator[Columns]:
    data, offsets = get_bytes_and_offsets(batch["text"])
    words = find_words(data, offsets)
    doc_ids = batch["doc_id"].to_numpy()
    packed = pack_binary(hash_words(data, words).astype("<u4"), words.offsets)
    yield CandidateSpans.bucket_of(doc_ids, buckets), doc_ids, packed


def _emit_span_rows(
    stretches: pa.Table, notes: pa.Table, rules: PassageRules
) -> Iterator[Columns]:
    """Enrich a bucket's spans with word hashes and first occurrences from other buckets."""
    (span_indices, starts, stops, doc_set_hashes, _), locations = Phrases.of(
        stretches
    ), get_span_locations(stretches)
    unique_hashes, first_indices, inverse = np.unique(
        doc_set_hashes, return_index=True, return_inverse=True
    )
    sources = [column[span_indices[first_indices]] for column in locations]
    remote_hashes, *remote_locations = fields_of(
        notes["firsts"], _FIRST_OCCURRENCE_DTYPE
    )
    for source, column in zip(sources, remote_locations):
        source[unique_hashes.searchsorted(remote_hashes)] = column
    sources = [source[inverse] for source in sources]
    is_duplicate = sources[0] < locations[0][span_indices]

    keys = [key[is_duplicate] for key in (*sources[:2], span_indices)]
    order = np.lexsort(keys)
    group_offsets = run_offsets(*(key[order] for key in keys))
    duplicates = np.flatnonzero(is_duplicate)[order]
    first_phrases, last_phrases = (
        duplicates[group_offsets[:-1]],
        duplicates[group_offsets[1:] - 1],
    )
    first_phrases = first_phrases[
        stops[last_phrases] - starts[first_phrases] >= rules.min_words
    ]
    offsets = (
        span_indices[first_phrases]
        .searchsorted(np.arange(len(stretches) + 1))
        .astype(np.int32)
    )
    sources = pa.StructArray.from_arrays(
        [source[first_phrases] for source in sources], SOURCE
    )

    words_by_doc = dict(zip(notes["doc_id"].to_pylist(), notes["words"].to_pylist()))
    yield (
        stretches["bucket"].to_numpy(),
        *locations,
        pack_records(
            len(stretches),
            span_indices,
            _PHRASE_DTYPE,
            starts,
            stops,
            doc_set_hashes,
            is_duplicate,
        ),
        [
            words_by_doc[doc_id][4 * start : 4 * stop]
            for doc_id, start, stop in zip(*(column.tolist() for column in locations))
        ],
        pa.ListArray.from_arrays(offsets, sources),
    )


def find_candidate_spans(texts: DataFrame, rules: PassageRules) -> CandidateSpans:
    """Find candidate spans that cover every duplicate passage and its source."""
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    seed_buckets = compute_num_buckets(spark, total_bytes, _BUCKET_BYTES * _NUM_PASSES)
    buckets = compute_num_buckets(spark, total_bytes, _BUCKET_BYTES)

    def build_enriched_spans() -> DataFrame:
        build_spans = partial(_build_phrase_spans, texts, seed_buckets, buckets, rules)
        spans = CandidateSpans(
            materialize_bucketed(spark, build_spans, "bucket"), buckets
        )
        local_firsts = map_buckets(
            spans.rows,
            partial(_emit_local_first_occurrences, buckets=buckets),
            _FIRST_OCCURRENCE_SCHEMA,
        )
        global_firsts = materialize(
            map_buckets(
                local_firsts,
                partial(_emit_global_first_occurrences, buckets=buckets),
                _FIRST_OCCURRENCE_SCHEMA,
            )
        )
        emit_words = partial(_emit_word_rows, buckets=buckets)
        words = map_batches(
            texts, emit_words, "bucket int, doc_id bigint, words binary"
        )
        return spans.map(
            partial(_emit_span_rows, rules=rules), _SPAN_SCHEMA, global_firsts, words
        )

    return CandidateSpans(
        materialize_bucketed(spark, build_enriched_spans, "bucket"), buckets
    )


@materialized_alone
def exact_copies(stretches: DataFrame) -> DataFrame:
    """Return exact duplicates of spans in earlier documents, with the first occurrence as source."""
    digests = materialize(
        stretches.select(*OWN, F.unhex(F.sha2("words", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest")
    groups = groups.agg(
        F.min(F.struct(*OWN)).alias("source"), F.max("doc_id").alias("last_id")
    )
    sources = groups.filter("source.doc_id < last_id").select("digest", "source.*")
    sources = materialize(sources.toDF("digest", *SOURCE))
    pairs = salted_join(digests, sources, ["digest"], spread_by="doc_id")
    return pairs.filter("source_id < doc_id").select(*OWN, *SOURCE)
