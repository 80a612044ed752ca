"""Tokenize bytes on ASCII whitespace and hash the words, ignoring ASCII case."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from followtrail.llm.common.arrays import (
    GOLDEN_GAMMA,
    sliding_byte_view,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte ranges of the words in concatenated texts, with each text's `offsets` in words."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the word boundaries of the texts concatenated in `data`."""
    is_word_byte = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(starts, stops, np.searchsorted(starts, offsets))


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each whole word, reading eight bytes at a time."""
    is_upper = data - np.uint8(ord("A")) < 26
    uint64_view = sliding_byte_view(
        data + is_upper.view(np.uint8) * np.uint8(32), "<u8"
    )
    lengths = words.stops - words.starts
    prefixes = uint64_view[words.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes) + lengths.view(np.uint64) * GOLDEN_GAMMA

    long_words = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_words] - 1) // 8
    word_ids = np.repeat(long_words, chunk_counts)
    byte_offsets = 8 * concat_ranges(1, chunk_counts)
    chunks = uint64_view[words.starts[word_ids] + byte_offsets]
    chunks &= _BYTE_PREFIX_MASKS[np.minimum(lengths[word_ids] - byte_offsets, 8)]
    chunks = mix64(mix64(chunks) + byte_offsets.view(np.uint64))
    hashes[long_words] += np.add.reduceat(chunks, lengths_to_offsets(chunk_counts)[:-1])
    return hashes


def hash_ngrams(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of `size` words starting at each word, truncated at the end of its text."""
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    ngrams = hashes.copy()
    for step in range(1, size):
        ngrams ^= ngrams >> np.uint64(29)
        ngrams *= GOLDEN_GAMMA
        np.add(
            ngrams[:-step],
            hashes[step:],
            out=ngrams[:-step],
            where=remaining[:-step] > step,
        )
    return mix64(ngrams)
