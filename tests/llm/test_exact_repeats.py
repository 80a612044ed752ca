"""Tests for suffix sorting and exact substring deduplication."""

import hashlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest

from followtrail.llm.dedup.exact_repeats import remove_repeated_bytes
from followtrail.llm.dedup.suffix_array import COVER, PERIOD, SuffixSorter
from followtrail.llm.queries import repeated_bytes
from followtrail.llm.tables import DOCUMENTS
from tests.llm.support import make_documents, random_words
from tests.support import read_rows, sorted_rows


def brute_force_remove_repeats(texts, length):
    texts = {id: (text or "").encode() for id, text in texts}
    counts = Counter(
        t[n : n + length] for t in texts.values() for n in range(len(t) - length + 1)
    )
    for id, text in texts.items():
        is_repeated = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                is_repeated[start : start + length] = True
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), is_repeated.__getitem__)
            if removed
        ]
        retained = np.frombuffer(text, np.uint8)[~is_repeated].tobytes()
        yield id, [(run[0], run[-1] + 1) for run in runs], retained


def collect_results(deduplicated):
    rows = deduplicated.select("doc_id", "spans", "kept").collect()
    return sorted_rows(
        (id, [tuple(span) for span in spans], retained) for id, spans, retained in rows
    )


def test_difference_cover_is_complete():
    assert len({(a - b) % PERIOD for a in COVER for b in COVER}) == PERIOD


@pytest.mark.parametrize(
    "text",
    [
        b"x",
        b"\x00" * 300,
        b"ab" * 400 + b"\x00\x00",
        Random(0).randbytes(333) * 4 + b"\xff ",
        bytes(Random(1).choices(b"\x00 \xff", weights=[30, 1, 1], k=2000)),
    ],
    ids=["single", "zeros", "periodic", "long repeats", "few letters"],
)
def test_concatenated_buckets_match_suffix_array(text):
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    for positions in (np.arange(len(text)), np.arange(0, len(text), 3)):
        actual = np.concatenate(list(sorter.buckets(positions, size=100)))
        assert actual.tolist() == sorted(positions, key=lambda start: text[start:])


def test_boundary_lengths_and_edge_case_texts_match_brute_force(spark):
    a, b, c = ("".join(Random(seed).choices("abcdefgh", k=200)) for seed in range(3))
    long_text = " ".join(random_words(9, 30_000))
    texts = [
        *(f"<{a}>", f"[{a}]", f"<{b[:199]}>", f"[{b[:199]}]"),
        *(c[:100], c[100:], c),
        *("z" * 200, "y" * 201, "ab" * 500, "é" + "ü" * 99 + "ä", "©" + "ü" * 99 + "ö"),
        *(None, "", long_text, long_text[60_000:70_000], long_text[-200:]),
    ]
    deduplicated = remove_repeated_bytes(make_documents(spark, enumerate(texts)))
    assert collect_results(deduplicated) == sorted_rows(
        brute_force_remove_repeats(enumerate(texts), 200)
    )


def test_splitting_skewed_anchors_preserves_results(spark, split_groups):
    rng = Random(0)
    shared_line = "one line that every document has in it"
    padding = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(400)]
    texts = [(id, padding[id] + shared_line + padding[-id]) for id in range(200)]
    deduplicated = remove_repeated_bytes(
        make_documents(spark, texts), 50, block_segments=5
    )
    assert collect_results(deduplicated) == sorted_rows(
        brute_force_remove_repeats(texts, 50)
    )


def test_handles_duplicate_ids_null_ids_and_empty_table(spark):
    docs = make_documents(
        spark, [(1, "only once here"), (1, "only once here"), (None, "only once here")]
    )
    deduplicated = remove_repeated_bytes(docs, 8)
    assert collect_results(deduplicated) == [
        (None, [], b"only once here"),
        (1, [], b"only once here"),
    ]
    assert deduplicated.columns == [*docs.columns, "spans", "kept"]
    assert remove_repeated_bytes(make_documents(spark, [])).count() == 0


def test_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = [row[:2] for row in read_rows(data_dir, DOCUMENTS)]
    expected = []
    for id, spans, retained in brute_force_remove_repeats(texts, 200):
        num_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                id,
                len(retained) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert sorted_rows(repeated_bytes(spark, str(data_dir))) == sorted_rows(expected)
