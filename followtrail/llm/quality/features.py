"""Extract language-independent numeric features from each line of a text."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from followtrail.llm.common.arrays import (
    GOLDEN_GAMMA,
    offsets_to_sequence_ids,
    run_start_mask,
    run_offsets,
)
from followtrail.llm.common.batches import get_bytes_and_offsets
from followtrail.llm.common.words import find_words, hash_ngrams, hash_words

# Byte classes whose per-line ratios are used as features. All other bytes are control characters.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".?",
    "pause": b",;:'\"()-",
    "shout": b"!",
    "markup": b"|<>{}[]=_/\\",
    "symbol": b"#$%&*+@^`~",
    "accented": bytes([*range(0xC0, 0xE2), *range(0xE3, 0xEF)]),
    "ornament": bytes([0xE2, *range(0xEF, 0x100)]),
    "continuation": bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_NAMES = ["control", *_BYTE_CLASSES]
_BYTE_CLASS_LOOKUP = np.zeros(256, np.uint8)
for _kind, _members in _BYTE_CLASSES.items():
    _BYTE_CLASS_LOOKUP[list(_members)] = _BYTE_CLASS_NAMES.index(_kind)

FEATURES = (
    *(f"{class_name}_bytes" for class_name in _BYTE_CLASS_NAMES),
    "short_words",
    "long_words",
    "unlettered_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
    "word_length",
    "line_length",
    "share_of_text",
    "opens_with_capital",
    "closes_with_stop",
)


class LineFeatures(NamedTuple):
    """The `features` and byte `lengths` of lines that have words, with each text's line `offsets`."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def _is_duplicate_in_scope(hashes: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose hash occurred earlier in the same scope."""
    scoped_hashes = hashes + scope_ids.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(scoped_hashes)
    first_indices = np.minimum.reduceat(
        order, np.flatnonzero(run_start_mask(scoped_hashes[order]))
    )
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[first_indices] = False
    return is_duplicate


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract per-line features. Each text's features are independent of the rest of the batch."""
    data, offsets = get_bytes_and_offsets(texts)
    words = find_words(data, offsets)
    hashes = hash_words(data, words)
    word_lengths = words.stops - words.starts
    byte_classes = _BYTE_CLASS_LOOKUP[data]
    word_text_ids = offsets_to_sequence_ids(words.offsets)
    line_numbers = np.searchsorted(np.flatnonzero(data == ord("\n")), words.starts)
    line_bounds = run_offsets(word_text_ids, line_numbers)
    first_words = line_bounds[:-1]
    last_words = line_bounds[1:] - 1
    word_counts = np.diff(line_bounds)
    starts = words.starts[first_words]
    stops = words.stops[last_words]
    line_text_ids = word_text_ids[first_words]
    line_lengths = stops - starts

    # Segments alternate between gaps and lines, so the even histogram rows are the gaps.
    segment_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    bin_indices = (
        np.repeat(
            np.arange(len(segment_lengths)) * len(_BYTE_CLASS_NAMES), segment_lengths
        )
        + byte_classes
    )
    histogram = np.bincount(
        bin_indices, minlength=len(segment_lengths) * len(_BYTE_CLASS_NAMES)
    )
    byte_ratios = (
        histogram.reshape(-1, len(_BYTE_CLASS_NAMES))[1::2] / line_lengths[:, None]
    )

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first_words, dtype=np.float64) / word_counts

    def has_byte_class(positions: np.ndarray, *class_names: str) -> np.ndarray:
        return np.isin(_BYTE_CLASS_NAMES, class_names)[byte_classes[positions]]

    word_flags = [
        word_lengths <= 3,
        word_lengths >= 16,
        ~has_byte_class(words.starts, "lower", "upper", "accented"),
        ~run_start_mask(hashes, word_text_ids),
        _is_duplicate_in_scope(hashes, offsets_to_sequence_ids(line_bounds)),
        _is_duplicate_in_scope(hash_ngrams(hashes, words.offsets, 3), word_text_ids),
    ]
    features = [
        np.sqrt(byte_ratios),
        *map(mean_per_line, word_flags),
        np.log(mean_per_line(word_lengths)),
        np.log(word_counts),
        line_lengths / np.bincount(line_text_ids, line_lengths)[line_text_ids],
        has_byte_class(starts, "upper", "accented"),
        has_byte_class(stops - 1, "stop"),
    ]
    line_offsets = np.searchsorted(line_text_ids, np.arange(len(texts) + 1))
    return LineFeatures(
        np.column_stack(features).astype(np.float32), line_lengths, line_offsets
    )
