"""Settings shared by the corpus queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrail.llm.mixing import weight_round_robin
from followtrail.llm.packing.tokens import tokenize_into_pieces
from followtrail.llm.quality.classifier import QualityModel, train_quality_model
from followtrail.llm.tables import DOCUMENTS, LABELS
from followtrail.sources.datasets import load

SEQUENCE_LENGTH = 4096
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

SOURCE_WEIGHTS = (3, 1, 2)
MIXTURE_SCALE = 1.5
MAX_COPIES = 2


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents in `data_dir`, excluding the holdout split."""
    train_labels_df = load(spark, data_dir, LABELS).filter(~is_held_out())
    return train_quality_model(load(spark, data_dir, DOCUMENTS), train_labels_df)


def build_sequence_pieces(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. `tokenizer_dir` defaults to the TOKENIZER_DIR env variable."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokenize_into_pieces(
        docs_df, f"{directory}/{TOKENIZER_NAME}", SEQUENCE_LENGTH, END_OF_DOCUMENT
    )


def mixture_options(size: Column) -> dict:
    """Return the mixing arguments. Sampling of the fractional copy slightly favours longer documents."""
    return {
        "weigh": weight_round_robin(SOURCE_WEIGHTS),
        "size": size,
        "scale": MIXTURE_SCALE,
        "max_copies": MAX_COPIES,
        "preference": F.log2(size + 2),
    }
