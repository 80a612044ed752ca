"""Tests for the line-level quality classifier."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from followtrail.llm.quality.classifier import (
    QualityModel,
    filter_by_quality,
    train_quality_model,
)
from followtrail.llm.quality.crf import LinearChains
from followtrail.llm.quality.features import FEATURES, extract_line_features
from followtrail.llm.queries import quality_scores
from followtrail.llm.tables import LABELS
from tests.llm.support import make_documents, random_words, table
from tests.support import read_rows, sorted_rows


def make_clean_text(seed, num_lines=4):
    return "\n".join(
        " ".join(random_words(seed * 10**5 + n, 25)).capitalize() + "."
        for n in range(num_lines)
    )


def make_corrupted_text(seed, num_lines=4):
    """Generate deliberately corrupted synthetic text."""
    return make_clean_text(seed, num_lines).replace(" ", "### ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (id, make_clean_text(id) if id % 3 else make_corrupted_text(id))
        for id in range(150)
    ]
    labels = [(id, int(id % 3 > 0)) for id in range(153)] + [
        (None, 0),
        (1, None),
        (2, 7),
        (3, 1),
    ]
    docs = make_documents(
        spark, [*texts, texts[0], (150, None), (151, ""), (None, "no id")]
    )
    return train_quality_model(docs, table(spark, LABELS.schema, labels))


def test_crf_inference_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 4, 4, 5, 8])
    true_labels = rng.integers(0, 2, 8)
    emissions = 3 * rng.normal(size=8)
    transitions = rng.normal(size=(2, 2))

    def count_transitions(labels):
        pairs = [
            2 * a + b for i, j in pairwise(offsets) for a, b in pairwise(labels[i:j])
        ]
        return np.bincount(pairs, minlength=4)

    labellings = np.array(list(product([0, 1], repeat=8)))
    counts = np.array([count_transitions(labels) for labels in labellings])
    probs = np.exp(labellings @ emissions + counts @ transitions.ravel())
    probs /= probs.sum()
    assert LinearChains(offsets).marginals(emissions, transitions) == pytest.approx(
        probs @ labellings
    )
    loss, emission_grad, transition_grad = LinearChains(offsets).loss(
        emissions, transitions, true_labels
    )
    assert loss == pytest.approx(
        -np.log(probs[(labellings == true_labels).all(axis=1)][0])
    )
    assert emission_grad == pytest.approx(probs @ labellings - true_labels)
    assert transition_grad.ravel() == pytest.approx(
        probs @ counts - count_transitions(true_labels)
    )


def test_extracts_line_features():
    lines = extract_line_features(
        pa.array(["Go go go on.\r\n\n  12 | X", None, " \n ", "é"])
    )
    assert lines.offsets.tolist() == [0, 2, 2, 2, 3] and lines.lengths.tolist() == [
        12,
        6,
        2,
    ]
    first, second, _ = (dict(zip(FEATURES, row, strict=True)) for row in lines.features)
    assert (first["doubled_words"], first["closes_with_stop"]) == (0.5, 1)
    assert second["digit_bytes"] ** 2 == pytest.approx(2 / 6)
    assert extract_line_features(pa.array(["", None])).features.shape == (
        0,
        len(FEATURES),
    )


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        *make_clean_text(900, 6).split("\n"),
        *make_corrupted_text(901, 3).split("\n"),
    ]
    doc = make_documents(spark, [(1, "\n\n".join(lines))])
    score, marginals = doc.select(
        model.score("text"), model.line_scores("text")
    ).first()
    assert [round(marginal) for marginal in marginals] == [1] * 6 + [0] * 3
    assert score == pytest.approx(
        np.average(marginals, weights=[len(x.encode()) for x in lines])
    )


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    clean_rows = [
        (1, make_clean_text(500)),
        (1, make_clean_text(500)),
        (None, make_clean_text(501)),
        (2, make_clean_text(7, 5000)),
    ]
    docs = make_documents(
        spark,
        [*clean_rows, (3, make_corrupted_text(502)), (4, None), (5, ""), (6, " \n")],
    )
    filtered = filter_by_quality(docs, QualityModel.from_json(model.to_json()))
    assert filtered.dtypes == docs.dtypes
    assert sorted_rows(filtered, "doc_id", "text") == sorted_rows(clean_rows)
    assert filter_by_quality(make_documents(spark, []), model).count() == 0


def test_model_returns_neutral_score_without_training_examples(spark):
    docs = make_documents(spark, [(1, "Two\nlines"), (2, None)])
    for labels, max_lines in ([], 100), ([(1, 0)], 1):
        untrained = train_quality_model(
            docs, table(spark, LABELS.schema, labels), max_lines=max_lines
        )
        assert sorted_rows(
            docs.select("doc_id", untrained.score("text").alias("s"))
        ) == [(1, 0.5), (2, 0.0)]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.1"
    rows = quality_scores(spark, str(data_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    labels = {row[0]: row[1] for row in read_rows(data_dir, LABELS)}
    for label in (0, 1):
        is_correct = [
            r.predicted == label
            for r in rows
            if r.held_out and labels.get(r.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.98
