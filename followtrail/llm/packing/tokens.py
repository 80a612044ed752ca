"""Tokenize documents and split the token ids into pieces that each fit in one sequence."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from followtrail.llm.common.arrays import lengths_to_offsets, concat_ranges
from followtrail.llm.common.batches import (
    Columns,
    split_batch,
    map_batches,
    pack_binary,
    release_memory,
)
from followtrail.sources.files import Folder

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Larger batches have a higher share of duplicate words, which are tokenized only once. However,
# each worker uses several times the batch size in memory, and there is one worker per core.
_BATCH_BYTES = 8 << 20
_TOKENIZER_CALL_BYTES = 1 << 16

# Latin-1 letters, which normalize independently of context, and the punctuation that may follow
# them in a plain word. The apostrophe is excluded because it may start a contraction.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD = f"^[{_LETTERS}]*[{re.escape(_TRAILING_PUNCTUATION)}]*$"

# A tokenizer pipeline known to drop whitespace and to process each word independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def _is_wordwise(tokenizer_json: str) -> bool:
    """Return whether tokenizing word by word is guaranteed to match tokenizing the whole text."""
    config = json.loads(tokenizer_json)
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and not any(
            re.search(rf"\s|{_PLAIN_WORD}", t["content"])
            for t in config["added_tokens"]
        )
    )


class _TokenIds(NamedTuple):
    """The concatenated token `ids` of several texts, delimited by `offsets`."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable[_TokenIds]) -> _TokenIds:
        """Concatenate the chunks, preserving text boundaries."""
        ids, offsets = zip(*chunks)
        return cls(
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate([*map(np.diff, offsets)])),
        )

    def spelled(self, indices: np.ndarray, offsets: np.ndarray) -> _TokenIds:
        """Gather the texts at `indices` and concatenate each group delimited by `offsets`."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return _TokenIds(
            self.ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[offsets],
        )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[_TokenIds]:
    """Tokenize the texts in chunks, yielding the token ids of each chunk."""
    for chunk in split_batch(texts, _TOKENIZER_CALL_BYTES):
        encodings = tokenizer.encode_batch_fast(
            [*chunk.to_numpy(False)], add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        yield _TokenIds(
            ids, lengths_to_offsets([len(encoding) for encoding in encodings])
        )


def _encode_by_model(tokenizer: Tokenizer, segments: pa.Array) -> Iterator[_TokenIds]:
    """Like `_encode_texts`, for runs of letters or punctuation the pre-tokenizer would not split."""
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    translation_table = {
        ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
    }
    for chunk in split_batch(segments, _TOKENIZER_CALL_BYTES):
        pre_tokens = (
            " ".join(chunk.to_numpy(False)).translate(translation_table).split(" ")
        )
        ids, offsets = [], [0]
        for tokens in map(tokenizer.model.tokenize, pre_tokens):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        yield _TokenIds(np.array(ids, np.uint32), np.array(offsets))


def _encode_vocabulary(tokenizer: Tokenizer, words: pa.Array) -> _TokenIds:
    """Tokenize words, deduplicating the letter runs and trailing punctuation that many share."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    plain_words = pc.if_else(is_plain, words, "")
    other_words = pc.if_else(is_plain, "", words).dictionary_encode()
    letters = pc.ascii_lower(
        pc.ascii_rtrim(plain_words, _TRAILING_PUNCTUATION)
    ).dictionary_encode()
    punctuation = pc.utf8_ltrim(plain_words, _LETTERS).dictionary_encode()
    segment_tokens = _TokenIds.joined(
        chain(
            _encode_by_model(tokenizer, letters.dictionary),
            _encode_by_model(tokenizer, punctuation.dictionary),
            _encode_texts(tokenizer, other_words.dictionary),
        )
    )
    dict_offsets = lengths_to_offsets(
        [len(letters.dictionary), len(punctuation.dictionary)]
    )
    segment_indices = np.column_stack(
        [array.indices for array in (letters, punctuation, other_words)]
    )
    return _TokenIds.joined(
        segment_tokens.spelled(
            (chunk + dict_offsets).ravel(),
            np.arange(0, chunk.size + 1, len(dict_offsets)),
        )
        for chunk in np.array_split(
            segment_indices, segment_indices.nbytes // _TOKENIZER_CALL_BYTES + 1
        )
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the distinct words, and each text as a list of indices into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    return words.dictionary, pa.ListArray.from_arrays(word_lists.offsets, words.indices)


def _encode_words(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[_TokenIds]:
    """Like `_encode_texts`, but each distinct word is tokenized only once."""
    words, word_indices = _dictionary_encode_words(texts)
    release_memory()
    vocabulary = _encode_vocabulary(tokenizer, words)
    for chunk in split_batch(word_indices):
        yield vocabulary.spelled(
            chunk.flatten().to_numpy(), lengths_to_offsets(chunk.value_lengths())
        )


class _TokenChunker:
    """The batch function for `tokenize_into_pieces`. Loads the tokenizer once per task."""

    def __init__(self, definition: Broadcast, capacity: int, end_id: int) -> None:
        self.definition = definition
        self.capacity = capacity
        self.end_id = end_id
        self.encode = _encode_words if _is_wordwise(definition.value) else _encode_texts
        self.tokenizer = None

    def __call__(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        if self.tokenizer is None:
            # Avoid CPU oversubscription: Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.tokenizer = Tokenizer.from_str(self.definition.value)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        row_offset = 0
        for ids, offsets in self.encode(self.tokenizer, batch["text"].fill_null("")):
            ids = np.insert(ids, offsets[1:], self.end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // self.capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_index = concat_ranges(0, piece_counts)
            start = piece_index * self.capacity
            length = np.minimum(doc_lengths[doc_index] - start, self.capacity)
            packed_ids = pack_binary(ids.astype("<u4"), lengths_to_offsets(length))
            yield batch["doc_id"].take(
                row_offset + doc_index
            ), piece_index, start, length, packed_ids
            row_offset += len(doc_lengths)


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into pieces every `capacity` tokens.

    Each output row has the `doc_id`, the zero-based `piece` index, the piece's `start` token offset
    in its document, its `length`, and its `ids` as little-endian unsigned 32-bit integers.
    `tokenizer_file` is a `tokenizers` JSON file on any file system that Spark supports.

    Every row is tokenized, including those with null or duplicate ids. A null or empty text
    produces one piece containing only `end_id`. Other columns are ignored.
    """
    spark = docs_df.sparkSession
    directory, _, filename = tokenizer_file.rpartition("/")
    if os.path.isfile(tokenizer_file):
        directory = f"file://{os.path.abspath(directory)}"
    definition = spark.sparkContext.broadcast(
        Folder(spark, directory).read_text(filename)
    )
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    return map_batches(
        texts_df,
        _TokenChunker(definition, capacity, end_id),
        PIECE_SCHEMA,
        _BATCH_BYTES,
    )
