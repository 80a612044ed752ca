"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from followtrail.sources.scratch import materialize

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "before bucket cell count cuts data draw id key level lot owner place plan pool rank row run "
    "score seed size tokens unique vector weight a.b"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from the rows, materialized in up to two files."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)
    return materialize(df.coalesce(2))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, with conflicting columns added."""
    return with_conflicting_columns(table(spark, "doc_id bigint, text string", texts))


def random_words(seed: int, num_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words of one or more syllables."""
    syllables = "ka lo mi né ru st th ber ung ción".split()
    word_ids = Random(seed).choices(range(vocab_size), k=num_words)
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def apply_random_edits(words: Sequence[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    rng, words = Random(seed), list(words)
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"edit{seed}x{edit_index}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [words[position], new_word]]
        )
    return words


def plan_uses_python(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
