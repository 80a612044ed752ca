"""Tests for the prefix-tree Jaccard similarity join on shingle sets."""

from itertools import combinations

import numpy as np
import pytest

from followtrail.llm.dedup.jaccard_join import JaccardJoin, drop_near_duplicates
from followtrail.llm.dedup.prefix_tree import PrefixTree
from followtrail.llm.queries import near_duplicates
from tests.llm.support import make_documents, apply_random_edits, random_words
from tests.support import assert_matches_spec, sorted_rows


def shingles(text):
    words = tuple((text or "").encode().lower().split())
    return frozenset(words[n : n + 5] for n in range(max(len(words) - 4, bool(words))))


def is_similar(a, b, percent=75):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def brute_force_jaccard_join(texts):
    sets = {id: shingles(text) for id, text in texts}
    links = [
        (a, b) for a, b in combinations(sorted(sets), 2) if is_similar(sets[a], sets[b])
    ]
    component = {id: id for id in sets}
    for a, b in links:
        low, high = sorted([component[a], component[b]])
        component = {
            id: low if label == high else label for id, label in component.items()
        }
    canonical = {
        id: min(o for o in sets if o == id or sets[o] == doc_set and doc_set)
        for id, doc_set in sets.items()
    }
    rows = [(id, len(sets[id]), component[id], canonical[id]) for id in sets]
    counts = sorted_rows((id, sum(id in link for link in links)) for id in sets)
    return (
        sorted_rows(rows),
        counts,
        [(a, b) for a, b in links if (canonical[a], canonical[b]) == (a, b)],
    )


def make_overlapping_texts():
    cluster_base = random_words(1, 150)
    edit_chain = [random_words(2, 100)]
    shared_prefix = random_words(3, 30)
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    word_lists = [
        *edit_chain,
        *(apply_random_edits(cluster_base, seed % 8, 100 + seed) for seed in range(70)),
    ]
    word_lists += [shared_prefix + random_words(200 + n, n) for n in range(25)]
    word_lists += [
        random_words(4, 8),
        random_words(4, 7),
        random_words(5, 104),
        random_words(5, 78),
    ]
    word_lists += [
        random_words(6, 40_000),
        apply_random_edits(random_words(6, 40_000), 300, 6),
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS\r",
        "two words too",
        "É",
        "é",
        "a b",
        "a b",
    ]
    edge_cases += [
        "x" * 99 + "a",
        "x" * 99 + "b",
        "a",
        "a\x00",
        "la " * 50,
        "la " * 5,
        "la " * 4,
    ]
    return [
        (7 * id % 211 - 50, text)
        for id, text in enumerate([*map(" ".join, word_lists), *edge_cases])
    ]


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_prefix_tree_join_matches_brute_force(percent):
    rng = np.random.default_rng(percent)
    sets = [
        np.flatnonzero(rng.random(rng.choice([6, 12, 400])) < 0.87) for _ in range(90)
    ]
    unique_counts = rng.integers(0, 2, len(sets))
    sizes = np.array([len(tokens) for tokens in sets]) + unique_counts
    full_sets = [
        {*tokens, *[-1 - n] * unique_counts[n]} for n, tokens in enumerate(sets)
    ]
    matches = PrefixTree(sets[:50], sizes[:50]).join(sets[50:], sizes[50:], percent)
    assert matches.tolist() == [
        [is_similar(a, b, percent) for b in full_sets[50:]] for a in full_sets[:50]
    ]


@pytest.mark.parametrize(
    "bounds", [{}, {"tile_sets": 4, "bucket_shingles": 80}], ids=["roomy", "cramped"]
)
def test_links_and_components_match_brute_force(spark, bounds):
    texts = [
        (id, text)
        for id, text in make_overlapping_texts()
        if not bounds or len(text or "") < 10**4
    ]
    components, counts, links = brute_force_jaccard_join(texts)
    join = JaccardJoin(make_documents(spark, texts), **bounds)
    assert sorted_rows(join.components()) == components
    assert sorted_rows(join.links()) == links
    assert sorted_rows(join.link_counts()) == counts


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = " ".join(random_words(1, 60))
    expected = [(1, text), (3, None), (4, None), (None, text), (5, "z")]
    docs = make_documents(spark, [*expected, (1, text), (2, text + " more"), (5, "a")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted_rows(deduplicated, "doc_id", "text") == sorted_rows(expected)
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_sample_corpus(spark, sample_dir):
    assert_matches_spec(
        near_duplicates(spark, str(sample_dir)), "near_duplicates", sample_dir
    )
