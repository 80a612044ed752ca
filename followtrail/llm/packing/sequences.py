"""Pack pieces into as few sequences as possible.

Spark aggregates the corpus into a length histogram, and the plan is built from that alone. Each
piece's sequence is then computed from its index among pieces of the same length. Packing is
therefore global, and its density does not depend on the number of executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrail.llm.common.layout import with_shuffled_index
from followtrail.llm.common.rows import make_unique_column_name
from followtrail.llm.packing.plan import PlacementRun, plan_runs


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    *,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    num_buckets: int = 512,
    max_depth: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a `sequence_id`, contiguous from 0, and an `offset` within that sequence.

    Only `length` and `key_columns` are used. `pieces_df` is scanned three times, so materialize it
    first if it is expensive. Patterns hold up to `max_depth` pieces, with lengths rounded into
    `num_buckets` buckets; remaining pieces are packed by best fit at their exact length. Pieces of
    equal length are assigned in a pseudorandom order determined by their key and `seed`.

    Duplicate rows and null keys are packed like any other row. Pieces with a null or non-positive
    length are dropped; a piece longer than `capacity` raises ValueError. Existing `sequence_id` and
    `offset` columns are overwritten. Empty input produces empty output.
    """
    spark = pieces_df.sparkSession
    pieces_df = pieces_df.filter(F.col("length") > 0)
    histogram = dict(
        pieces_df.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(f"{histogram[capacity + 1]} pieces are longer than {capacity}")
    planned_runs = np.array(
        list(plan_runs(histogram, capacity, num_buckets, max_depth)), np.int64
    )
    runs_table = pa.table(
        dict(
            zip(
                PlacementRun._fields,
                planned_runs.reshape(-1, len(PlacementRun._fields)).T,
            )
        )
    )

    index_name = make_unique_column_name(pieces_df, "place")
    run_name = make_unique_column_name(pieces_df, "run")
    index = F.col(index_name)
    run = F.col(run_name)
    length = F.col("length")
    # Safe to broadcast: the plan has a few runs per possible length, regardless of corpus size.
    plan_df = F.broadcast(
        spark.createDataFrame(runs_table).select(F.struct("*").alias(run_name))
    )
    join_condition = (
        (length == run["length"])
        & (index >= run["first_place"])
        & (index < run["stop_place"])
    )
    index_in_run = index - run["first_place"]
    placement_columns = {
        "sequence_id": run["first_sequence"]
        + F.floor(index_in_run / run["per_sequence"]),
        "offset": run["first_offset"] + index_in_run % run["per_sequence"] * length,
    }
    indexed_df = with_shuffled_index(pieces_df, "length", key_columns, index_name, seed)
    return (
        indexed_df.join(plan_df, join_condition)
        .withColumns(placement_columns)
        .drop(index_name, run_name)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one training row per `sequence_id`, with its `ids`, `length` and ordered `pieces`.

    `packed_df` is the output of `tokenize_into_pieces` followed by `pack_pieces`. The size of each
    group is bounded by the sequence capacity.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("length")
    )
    return grouped_df.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
