"""Tests for tokenization and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from followtrail.llm.packing.patterns import fit_patterns
from followtrail.llm.packing.plan import pack_best_fit_decreasing, build_pattern_layouts
from followtrail.llm.packing.sequences import assemble_sequences, pack_pieces
from followtrail.llm.packing.tokens import tokenize_into_pieces
from followtrail.llm.queries import packed_pieces
from followtrail.llm.tables import DOCUMENTS
from tests.llm.support import (
    make_documents,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows, sorted_rows

EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "It's WON'T, isn't... 3.14?! é ́a J̌ ΟΔΟΣ İ no break\x1cbar \x00 🙂."),
    (5, "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|> ?!. a.b ,a"),
    (6, " ".join(random_words(1, 3000))),
    (7, "x" * 3000),
    (8, "Twice the same."),
    (8, "Twice the same."),
    (9, "".join(Random(0).choices([*map(chr, range(0x180)), *"' " * 40], k=20_000))),
    (None, "No id."),
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(texts, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in texts:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def count_sequences(rows, capacity):
    """Count the sequences, asserting that they have no gaps and do not exceed the capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_reference_tokenizer(spark, name):
    pieces = tokenize_into_pieces(
        make_documents(spark, EDGE_CASE_TEXTS), tokenizer_file(name), 64, 1
    )
    assert sorted_rows(pieces) == sorted_rows(
        expected_pieces(EDGE_CASE_TEXTS, name, 64)
    )


def test_sequences_contain_every_piece_at_its_offset(spark):
    pieces = tokenize_into_pieces(
        make_documents(spark, EDGE_CASE_TEXTS),
        tokenizer_file("word_bpe_49k.json"),
        64,
        1,
    )
    packed = pack_pieces(with_conflicting_columns(pieces.cache()), 64).cache()
    rows = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert len(rows) == pieces.count() and count_sequences(rows, 64) == len(sequences)
    for row in rows:
        assert row.place == row.run == "mine"
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


@pytest.mark.parametrize("seed", range(5))
def test_fit_patterns_finds_least_squares_optimum(seed):
    counts = np.append(0, np.random.default_rng(seed).integers(1, 10**6, 12))
    patterns, repeats = fit_patterns(counts, 5)
    assert (patterns.sum(axis=1) == 12).all() and (repeats >= 0).all()
    residual = counts - np.bincount(patterns.ravel(), np.repeat(repeats, 5), 13)
    residual[0] = 0
    all_patterns = np.array(
        [p for p in combinations_with_replacement(range(13), 5) if sum(p) == 12]
    )
    assert residual[all_patterns].sum(axis=1).max() < 1
    assert np.abs(residual[patterns].sum(axis=1)).max() < 1


def test_pattern_layouts_cover_nearly_all_sequences_for_large_histogram():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 50_000).astype(int) % 4096 + 1
    histogram = {
        length: count * 10**6 for length, count in Counter(lengths.tolist()).items()
    }
    remaining = Counter(histogram)
    pattern_layouts = build_pattern_layouts(remaining, 4096, 512, 8)
    layouts = pack_best_fit_decreasing(pattern_layouts, remaining, 4096)
    total_sequences = sum(layout.sequences for layout in layouts)
    assert total_sequences <= 1.001 * lengths.sum() * 10**6 / 4096
    assert sum(layout.sequences for layout in pattern_layouts) >= 0.99 * total_sequences
    assert len(layouts) < 3 * 4096


@pytest.mark.parametrize(
    ("histogram", "fewest"),
    [
        (
            {51: 60, 27: 60, 26: 60, 23: 120},
            90,
        ),  # Best-fit decreasing alone needs 110 sequences.
        ({1: 1005}, 10),
        ({60: 7}, 7),
        ({2: 500, 99: 1}, 11),
    ],
)
def test_packs_adversarial_and_skewed_histograms_optimally(spark, histogram, fewest):
    rows = [(7, 0, length) for length in Counter(histogram).elements()]
    packed = pack_pieces(
        table(spark, "doc_id bigint, piece int, length bigint", rows), 101
    ).collect()
    assert len(packed) == len(rows) and count_sequences(packed, 101) == fewest


def test_handles_empty_input_and_invalid_piece_lengths(spark):
    empty_pieces = tokenize_into_pieces(
        make_documents(spark, []), tokenizer_file("word_bpe_49k.json"), 8, 1
    )
    assert pack_pieces(empty_pieces, 8).count() == 0
    pieces = table(
        spark,
        "doc_id bigint, piece int, length bigint",
        [(1, 0, None), (2, 0, 0), (3, 0, 9)],
    )
    assert sorted_rows(pack_pieces(pieces, 9)) == [(3, 0, 9, 0, 0)]
    with pytest.raises(ValueError, match="longer than 8"):
        pack_pieces(pieces, 8)


def test_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = packed_pieces(spark, str(data_dir)).collect()
    texts = [row[:2] for row in read_rows(data_dir, DOCUMENTS)]
    expected = expected_pieces(texts, "word_bpe_49k.json", 4096)
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    assert count_sequences(rows, 4096) <= sum(row.length for row in rows) // 4096 + 2
