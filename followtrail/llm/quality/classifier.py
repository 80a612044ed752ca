"""Score documents by classifying each of their lines as good or bad.

Each line is classified from its own features and those of the two adjacent lines, and the CRF
transitions use context to resolve ambiguous lines. A document's score is the length-weighted mean
of its lines' probabilities of being good, i.e. the expected fraction of good text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followtrail.llm.common.arrays import lengths_to_offsets, offsets_to_sequence_ids
from followtrail.llm.common.batches import (
    Columns,
    split_batch,
    limit_arrow_batch_size,
    map_batches,
    pack_binary,
    unpack_binary,
)
from followtrail.llm.common.layout import sample_fixed_size
from followtrail.llm.common.rows import make_unique_column_name
from followtrail.llm.quality.crf import LinearChains, minimize
from followtrail.llm.quality.features import (
    FEATURES,
    LineFeatures,
    extract_line_features,
)
from followtrail.sources.scratch import materialize

# Labels are per document, so single-document chains would give the CRF no label changes to learn.
_DOCUMENTS_PER_CHAIN = 3
_TRAINING_STEPS = 80
# A line with this many words gets half weight; ratios over fewer words are mostly noise.
_HALF_CONFIDENCE_WORDS = 6
_MIN_FEATURE_SCALE = 0.05


def _build_design_matrix(
    features: np.ndarray, chains: LinearChains, mean: list, std: list
) -> np.ndarray:
    """Stack the standardised features of the current, previous and next line with a bias term."""
    word_counts = np.exp(features[:, [FEATURES.index("line_length")]])
    current = (features - np.float32(mean)) / np.float32(std)
    current *= word_counts / (word_counts + _HALF_CONFIDENCE_WORDS)
    previous = np.zeros_like(current)
    following = np.zeros_like(current)
    previous[chains.followers] = current[chains.followers - 1]
    following[chains.followers - 1] = current[chains.followers]
    return np.hstack(
        [current, previous, following, np.ones_like(word_counts)], dtype=np.float64
    )


@dataclass(frozen=True)
class QualityModel:
    """A trained CRF. At about a hundred parameters, it is small enough to serialize with each task."""

    center: list[float]
    spread: list[float]
    weights: list[float]
    transitions: list[list[float]]

    def to_json(self) -> str:
        """Serialize the model to JSON so it can be saved and reused on other corpora."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> QualityModel:
        """Deserialize a model from the output of `to_json`."""
        return cls(**json.loads(text))

    def _judge(self, texts: pa.Array) -> Iterator[tuple[LineFeatures, np.ndarray]]:
        for chunk in split_batch(texts):
            lines = extract_line_features(chunk)
            chains = LinearChains(lines.offsets)
            inputs = _build_design_matrix(
                lines.features, chains, self.center, self.spread
            )
            emissions = (inputs * self.weights).sum(axis=1)
            yield lines, chains.marginals(emissions, np.array(self.transitions))

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1. A text that is null or has no words scores 0."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = [np.zeros(0)]
            for lines, probs in self._judge(texts):
                text_indices = offsets_to_sequence_ids(lines.offsets)
                num_texts = len(lines.offsets) - 1
                total_bytes = np.bincount(text_indices, lines.lengths, num_texts)
                scores.append(
                    np.bincount(text_indices, probs * lines.lengths, num_texts)
                    / total_bytes.clip(min=1)
                )
            return pa.array(np.concatenate(scores))

        # Mark the UDF nondeterministic so it runs once even when both a filter and the output use it.
        return quality.asNondeterministic()(text)

    def line_scores(self, text: Column | str) -> Column:
        """Return each line's probability of being good, in order, skipping lines with no words."""

        @F.arrow_udf("array<double>")
        def line_quality(texts: pa.Array) -> pa.Array:
            chunks = [
                pa.ListArray.from_arrays(lines.offsets, probs)
                for lines, probs in self._judge(texts)
            ]
            return pa.chunked_array(chunks, pa.list_(pa.float64())).combine_chunks()

        return line_quality(text)


def _extract_training_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
    lines = extract_line_features(batch["text"])
    features = pack_binary(lines.features, lines.offsets)
    yield batch["lot"], batch["quality"], np.diff(lines.offsets), features


def _collect_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Collect features of whole labelled documents in deterministic hash order, within both limits."""
    valid_labels_df = labels_df.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    sampled_labels_df = sample_fixed_size(
        valid_labels_df, "doc_id", max_documents, valid_labels_df.count()
    )
    labelled_df = docs_df.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    labelled_df = labelled_df.select(
        F.xxhash64("doc_id", "text").alias("lot"), "quality", "text"
    )
    schema = "lot bigint, quality int, lines int, features binary"
    examples_df = materialize(
        map_batches(labelled_df, _extract_training_batch, schema).dropDuplicates(
            ["lot"]
        )
    )

    line_counts_df = examples_df.filter(F.col("lines").between(1, max_lines)).select(
        "lot", "lines"
    )
    cumulative_lines = F.sum("lines").over(Window.orderBy("lot"))
    selected_df = (
        line_counts_df.orderBy("lot")
        .limit(max_documents)
        .withColumn("so_far", cumulative_lines)
    )
    selected_df = selected_df.filter(F.col("so_far") <= max_lines)
    return (
        examples_df.join(F.broadcast(selected_df), "lot", "left_semi")
        .toArrow()
        .sort_by("lot")
    )


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_documents: int = 8_000,
    max_lines: int = 80_000,
    l2_penalty: float = 1.0,
) -> QualityModel:
    """Train the CRF on documents whose `quality` is 0 or 1 in `labels_df`, joined on `doc_id`.

    Each line inherits its document's label. Spark samples whole documents, at most `max_documents`
    with at most `max_lines` lines in total, and extracts their features. Only those features are
    collected to the driver for training. `l2_penalty` is the L2 regularization strength.

    Labels with a null id or any other value are ignored, and conflicting labels resolve to 0 (bad).
    Duplicate rows count once. With no training data, every text that has words scores 0.5.
    """
    examples = _collect_training_examples(docs_df, labels_df, max_documents, max_lines)
    features = unpack_binary(examples["features"], np.float32).reshape(
        -1, len(FEATURES)
    )
    line_counts = examples["lines"].to_numpy()
    line_labels = np.repeat(examples["quality"].to_numpy(), line_counts)
    chains = LinearChains(
        np.append(
            lengths_to_offsets(line_counts)[:-1:_DOCUMENTS_PER_CHAIN], len(line_labels)
        )
    )
    samples = (
        features.astype(np.float64)
        if len(line_labels)
        else np.zeros((1, len(FEATURES)))
    )
    mean = samples.mean(axis=0).tolist()
    std = samples.std(axis=0).clip(min=_MIN_FEATURE_SCALE).tolist()
    inputs = _build_design_matrix(features, chains, mean, std)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = inputs @ params[4:]
        transitions = params[:4].reshape(2, 2)
        loss, emission_grad, transition_grad = chains.loss(
            emissions, transitions, line_labels
        )
        gradient = np.concatenate([transition_grad.ravel(), emission_grad @ inputs])
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    fitted_params = minimize(objective, np.zeros(4 + inputs.shape[1]), _TRAINING_STEPS)
    return QualityModel(
        mean, std, fitted_params[4:].tolist(), fitted_params[:4].reshape(2, 2).tolist()
    )


def filter_by_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `text` scores at least `threshold`, unchanged and without a shuffle.

    Scores depend only on the text, so null ids, duplicate rows and other columns have no effect.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    score_name = make_unique_column_name(docs_df, "score")
    scored_df = docs_df.withColumn(
        score_name, model.score(F.col("text").cast("string"))
    )
    return scored_df.filter(F.col(score_name) >= threshold).drop(score_name)
