"""Build each document's word shingle set, globally ordered by ascending frequency.

Every shingle in the corpus is counted. One row per shingle would be too expensive, so shingles are
shuffled in packed binary blocks: first bucketed by shingle for counting, then by document.
Shingles that occur only once cannot contribute to an overlap and are dropped before the second
shuffle. The rest are encoded as *tokens*: unique integer IDs with the shingle's frequency class in
the high bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.llm.common.arrays import (
    GOLDEN_GAMMA,
    sliding_byte_view,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from followtrail.llm.common.batches import (
    Columns,
    compute_num_buckets,
    get_bytes_and_offsets,
    split_batch,
    map_batches,
    map_buckets,
    pack_binary,
    unpack_binary,
)
from followtrail.llm.common.words import find_words, hash_ngrams, hash_words

SHINGLE_SET_SCHEMA = (
    "doc_id bigint, size bigint, shared int, tokens array<bigint>, digest binary"
)
_SHUFFLE_BLOCK_SCHEMA = "bucket int, counted boolean, docs binary, values binary"

# A shingle is identified by its bucket plus this many bytes of its hash. Bucket size stays constant
# as the corpus grows, and so does the collision rate: about one shingle in 10**8.
_FINGERPRINT_BYTES = 6
_CLASS_SHIFT = 56
_COMMON_CLASS = 127

_SCATTER_BYTES = 8 << 20
_BYTES_PER_WORD = 6
_EXPECTED_SAMPLES_AT_LIMIT = 50
_MAX_COMMON_SHINGLES = 1 << 20


def compute_shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    data, offsets = get_bytes_and_offsets(texts)
    words = find_words(data, offsets)
    ngrams = hash_ngrams(hash_words(data, words), words.offsets, words_per_shingle)
    counts = np.diff(words.offsets)
    counts = np.maximum(counts - words_per_shingle + 1, np.minimum(counts, 1))
    ngrams = ngrams[concat_ranges(words.offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        ngrams[start:stop].sort()
    text_indices = offsets_to_sequence_ids(offsets)
    is_distinct = run_start_mask(text_indices, ngrams)
    return ngrams[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


def _pack_shuffle_blocks(
    buckets: np.ndarray, counted: bool, doc_ids: np.ndarray, values: np.ndarray
) -> Columns:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, values = buckets[order], values[order]
    if not counted:
        values = (
            values.astype("<u8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)[:, -_FINGERPRINT_BYTES:]
        )
    offsets = run_offsets(buckets)
    flags = np.full(len(offsets) - 1, counted)
    return (
        buckets[offsets[:-1]],
        flags,
        pack_binary(doc_ids[order], offsets),
        pack_binary(values, offsets),
    )


def _assign_doc_buckets(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    """Hash each document ID to the bucket that assembles its shingle set."""
    return ((doc_ids.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(32)) % np.uint64(
        buckets
    )


def _scatter_shingles(
    batch: pa.RecordBatch, words_per_shingle: int, common: np.ndarray, buckets: int
) -> Iterator[Columns]:
    """Bucket shingles for counting. Set sizes (encoded as negatives) and common shingles bypass it."""
    chunks = [
        compute_shingle_sets(texts, words_per_shingle)
        for texts in split_batch(batch["text"])
    ]
    shingles, sizes = map(np.concatenate, zip(*chunks))
    doc_ids = batch["doc_id"].to_numpy()
    yield _pack_shuffle_blocks(
        _assign_doc_buckets(doc_ids, buckets), True, doc_ids, -1 - sizes
    )
    shingle_docs = np.repeat(doc_ids, sizes)
    if len(common):
        common_indices = np.searchsorted(common[:-1], shingles)
        is_common = common[common_indices] == shingles
        tokens = common_indices[is_common] | _COMMON_CLASS << _CLASS_SHIFT
        yield _pack_shuffle_blocks(
            _assign_doc_buckets(shingle_docs[is_common], buckets),
            True,
            shingle_docs[is_common],
            tokens,
        )
        shingle_docs = shingle_docs[~is_common]
        shingles = shingles[~is_common]
    yield _pack_shuffle_blocks(
        shingles % np.uint64(buckets), False, shingle_docs, shingles
    )


def _count_shingles(parcels: pa.Table, buckets: int) -> Iterator[Columns]:
    passthrough = parcels.filter(parcels["counted"])
    uncounted = parcels.filter(pc.invert(parcels["counted"]))
    packed = unpack_binary(uncounted["values"], np.uint8)
    fingerprints = sliding_byte_view(packed, "<u8")[::_FINGERPRINT_BYTES] & np.uint64(
        256**_FINGERPRINT_BYTES - 1
    )
    order = np.argsort(fingerprints)
    offsets = run_offsets(fingerprints[order])
    shared_runs = np.flatnonzero(np.diff(offsets) > 1)
    counts = offsets[shared_runs + 1] - offsets[shared_runs]
    shingle_ids = np.arange(len(shared_runs)) * buckets + parcels["bucket"][0].as_py()
    tokens = (2 * np.log2(counts)).astype(np.int64) << _CLASS_SHIFT | shingle_ids
    doc_ids = unpack_binary(uncounted["docs"], np.int64)[
        order[concat_ranges(offsets[shared_runs], counts)]
    ]
    doc_ids = np.concatenate([doc_ids, unpack_binary(passthrough["docs"], np.int64)])
    values = np.concatenate(
        [np.repeat(tokens, counts), unpack_binary(passthrough["values"], np.int64)]
    )
    yield _pack_shuffle_blocks(
        _assign_doc_buckets(doc_ids, buckets), True, doc_ids, values
    )


def _gather_shingle_sets(parcels: pa.Table, percent: int) -> Iterator[Columns]:
    doc_ids, values = (
        unpack_binary(parcels[name], np.int64) for name in ("docs", "values")
    )
    order = np.argsort(doc_ids)
    doc_ids = doc_ids[order]
    values = values[order]
    rows = []
    for start, stop in pairwise(run_offsets(doc_ids).tolist()):
        doc_values = np.sort(values[start:stop])
        size = -1 - int(doc_values[0])
        tokens = doc_values[1:]
        is_candidate = size > 0 and 100 * len(tokens) >= percent * size
        digest = (
            blake2b(tokens, digest_size=16).digest()
            if len(tokens) == size > 0
            else None
        )
        rows.append(
            (
                doc_ids[start],
                size,
                len(tokens),
                tokens if is_candidate else None,
                digest,
            )
        )
    yield list(zip(*rows))


def _estimate_common_shingles(
    texts: DataFrame, words_per_shingle: int, max_doc_freq: int
) -> np.ndarray:
    """Estimate which shingles occur in over `max_doc_freq` documents and would cause bucket skew.

    These are ordered last. Any global order yields the same matches, so a sample is sufficient.
    """

    def emit_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield [compute_shingle_sets(batch["text"], words_per_shingle)[0].view(np.int64)]

    fraction = min(1.0, _EXPECTED_SAMPLES_AT_LIMIT / max_doc_freq)
    sampled = map_batches(
        texts.sample(fraction=fraction, seed=0), emit_shingles, "shingle bigint"
    )
    counts = (
        sampled.groupBy("shingle")
        .count()
        .filter(F.col("count") > max_doc_freq * fraction)
    )
    common = (
        counts.orderBy(F.desc("count"), "shingle").limit(_MAX_COMMON_SHINGLES).toArrow()
    )
    return np.sort(common["shingle"].to_numpy().view(np.uint64))


def build_ordered_shingle_sets(
    texts: DataFrame, words_per_shingle: int, percent: int, shingles_per_bucket: int
) -> DataFrame:
    """Return each document's shingle set `size` and its number of `shared` shingles.

    `texts` must have a unique `doc_id` and a `text` column. `tokens` lists the shared shingles in
    order, or is null if there are too few to reach the similarity threshold with any other set.
    Identical sets have the same `digest`, which is null if the set has any unshared shingles.
    """
    num_docs, total_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    buckets = compute_num_buckets(
        texts.sparkSession, total_bytes, shingles_per_bucket * _BYTES_PER_WORD
    )
    max_doc_freq = max(shingles_per_bucket // 4, 1)
    common = np.zeros(0, np.uint64)
    if num_docs > max_doc_freq:
        common = _estimate_common_shingles(texts, words_per_shingle, max_doc_freq)
    scatter = partial(
        _scatter_shingles,
        words_per_shingle=words_per_shingle,
        common=common,
        buckets=buckets,
    )
    shingle_blocks = map_batches(texts, scatter, _SHUFFLE_BLOCK_SCHEMA, _SCATTER_BYTES)
    token_blocks = map_buckets(
        shingle_blocks, partial(_count_shingles, buckets=buckets), _SHUFFLE_BLOCK_SCHEMA
    )
    return map_buckets(
        token_blocks, partial(_gather_shingle_sets, percent=percent), SHINGLE_SET_SCHEMA
    )
