"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only SQL functions.

Each source first contributes as many full copies as fit within its target. To sample the remainder,
each document is assigned an inclusion probability and ranked by its random odds divided by its
inclusion odds. The ranking is cut off where the cumulative word count is closest to the target, so
the sample size is fixed rather than varying as it would with independent Bernoulli sampling.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followtrail.llm.common.layout import hash_uniform
from followtrail.llm.common.rows import make_unique_column_name
from followtrail.llm.common.words import WORD_PATTERN
from followtrail.operators.ordered import (
    group_sum,
    with_window_columns,
    running_sum,
    with_global_row_number,
)
from followtrail.operators.skew import salted_join
from followtrail.sources.scratch import materialize

WeightingFunction = Callable[[DataFrame], DataFrame]
"""Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`."""

# Quantize preferences to this many steps per doubling to limit the distinct values per source.
_STEPS_PER_DOUBLING = 16


def word_count(text: Column | str) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def weight_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightingFunction:
    """Weight sources by name. The key None matches documents with a null source."""
    weight = F.lit(float(default_weight))
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def weight_round_robin(weights: Sequence[float]) -> WeightingFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_global_row_number(
            sources, [F.asc_nulls_last("source")], "position"
        )
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(w) for w in weights])[weight_index]
        )

    return assign_weights


def _solve_water_filling(items: DataFrame) -> DataFrame:
    """Solve sum(min(`cap`, `level` * `weight`)) = `total` for each `pool`'s `level`.

    Items saturate in order of cap / weight. Treating any prefix as saturated gives a lower bound
    on the level, and the correct prefix gives it exactly, so no iteration is needed.
    """
    sums = with_window_columns(
        items.filter(F.col("weight") > 0),
        ["pool"],
        [(F.col("cap") / F.col("weight")).desc()],
        open_caps=running_sum("cap"),
        open_weight=running_sum("weight"),
        all_caps=group_sum("cap"),
    )
    level = (F.col("total") - (F.col("all_caps") - F.col("open_caps"))) / F.col(
        "open_weight"
    )
    return sums.groupBy("pool").agg(F.max(level).alias("level"))


def with_source_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add each source's `target` size to a DataFrame with `source_size` and `weight` columns.

    A budget of `scale` times the total size is allocated by weight. Each source is capped at
    `max_copies` times its own size, and the excess is redistributed to the others. Sources without
    a positive weight get a target of 0.
    """
    cap = F.col("source_size") * max_copies
    budget = scale * (sources.agg(F.sum("source_size")).first()[0] or 0)
    items = sources.withColumns(
        {"pool": F.lit(0), "cap": cap, "total": F.lit(float(budget))}
    )
    solution = _solve_water_filling(items).first()
    allocation = F.greatest(F.col("weight"), F.lit(0.0)) * (
        solution.level if solution else 0.0
    )
    return sources.withColumn("target", F.least(cap.cast("double"), allocation))


def _with_sampling_struct(
    docs: DataFrame, output_col: str, size: Column, preference: Column, seed: int
) -> DataFrame:
    """Add a struct of sampling inputs. `pool` wraps the source to make a null-safe join key."""
    # The explode ensures the caller's expressions are evaluated once, not once per reference.
    inputs = F.struct(size.alias("size"), preference.alias("preference"))
    inputs_df = docs.withColumn(output_col, inputs).withColumn(
        output_col, F.explode(F.array(output_col))
    )
    size = F.col(output_col)["size"]
    preference = F.col(output_col)["preference"]
    valid_preference = F.when(
        (preference > 0) & (preference < float("inf")), preference
    ).otherwise(1.0)
    steps = F.rint(F.log2(valid_preference) * _STEPS_PER_DOUBLING)
    fallback_keys = (
        [F.when(F.col("doc_id").isNull(), F.col("text"))]
        if "text" in docs.columns
        else []
    )
    sampling_struct = F.struct(
        F.struct(F.col("source").alias("name")).alias("pool"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.pow(2.0, steps / _STEPS_PER_DOUBLING).alias("preference"),
        hash_uniform("doc_id", *fallback_keys, F.lit(seed)).alias("draw"),
    )
    return inputs_df.withColumn(output_col, sampling_struct)


def _pareto_rank(preference: Column, draw: Column, level: Column) -> Column:
    """Return q = random odds / inclusion odds, mapped monotonically to [0, 1] as q / (1 + q)."""
    inclusion_prob = F.least(F.greatest(level, F.lit(0.0)) * preference, F.lit(1.0))
    numerator = draw * (1 - inclusion_prob)
    return numerator / (numerator + (1 - draw) * inclusion_prob)


def _compute_inclusion_levels(
    preference_groups: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add each source's full copy count (`whole`), remainder (`rest`) and `level` to sample it at."""
    full_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plans = targets.withColumns(
        {
            "whole": full_copies,
            "rest": F.col("target") - full_copies * F.col("source_size"),
        }
    )
    items = preference_groups.join(plans, "pool").select(
        "pool",
        F.col("size").alias("cap"),
        (F.col("size") * F.col("preference")).alias("weight"),
        F.col("rest").alias("total"),
    )
    return plans.join(_solve_water_filling(materialize(items)), "pool", "left")


def _compute_rank_cutoffs(sampling_df: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the highest selected rank for each source as `cutoff`.

    A source's n documents are aggregated into sqrt(n) rank bins. Only the bin containing the target
    is sorted, so no source is ever sorted or collected in full.
    """
    rank = _pareto_rank(F.col("preference"), F.col("draw"), F.col("level"))
    ranked = salted_join(
        sampling_df.filter("size > 0"), plans, ["pool"], spread_by="draw"
    ).select(
        "pool",
        "size",
        "rest",
        rank.alias("rank"),
        F.floor(rank * F.sqrt("docs")).alias("cell"),
    )

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("pool").orderBy(order_col)
        ) - F.col("size")

    bins = (
        ranked.groupBy("pool", "rest", "cell")
        .agg(F.sum("size").alias("size"), F.max("rank").alias("rank"))
        .withColumn("room", F.col("rest") - sum_preceding_sizes("cell"))
    )
    bins = materialize(bins.filter("room > 0"))
    boundary_bins = materialize(
        bins.filter("size > room").select("pool", "cell", "room")
    )
    boundary_ranks = (
        salted_join(ranked, boundary_bins, ["pool", "cell"], spread_by="rank")
        .groupBy("pool", "room", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn("middle", sum_preceding_sizes("rank") + F.col("size") / 2)
        .filter("middle < room")
    )
    selected = (
        bins.filter("size <= room")
        .select("pool", "rank")
        .union(boundary_ranks.select("pool", "rank"))
    )
    return selected.groupBy("pool").agg(F.max("rank").alias("cutoff"))


def plan_mixture(
    docs: DataFrame,
    weigh: WeightingFunction,
    size: Column,
    *,
    scale: float = 1.0,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of `copies` and its source's `source_size` and `target`.

    `docs` must have `doc_id` and `source`; `size` and `preference` are expressions over it. Within
    a source, the probability of an extra copy is proportional to the preference, capped at 1. The
    preference defaults to 1 if omitted or not a positive finite number. Each source's sampled size
    is within half a document of its target. Only per-source aggregates are joined to the documents,
    so no text is shuffled as long as they are small enough to broadcast.

    Null sources are grouped as one source, and a null size counts as 0. The random draw depends
    only on `seed` and the ID, or the text if the ID is null. Results are therefore deterministic,
    and duplicate rows all count but are sampled together, like one larger document. Existing
    columns with the output names are overwritten. Empty input produces empty output.
    """
    join_key, sampling_col, plan_col = (
        make_unique_column_name(docs, name) for name in ("pool", "lot", "plan")
    )
    docs = _with_sampling_struct(
        docs, sampling_col, size, F.lit(1.0) if preference is None else preference, seed
    )
    sampling_df = materialize(docs.select(f"{sampling_col}.*"))
    preference_groups = sampling_df.groupBy("pool", "preference")
    preference_groups = materialize(
        preference_groups.agg(F.sum("size").alias("size"), F.count("*").alias("docs"))
    )
    sources = preference_groups.groupBy("pool").agg(
        F.sum("size").alias("source_size"), F.sum("docs").alias("docs")
    )
    targets = with_source_targets(
        weigh(sources.withColumn("source", F.col("pool.name"))), scale, max_copies
    )
    plans = materialize(_compute_inclusion_levels(preference_groups, targets))
    plans = materialize(
        plans.join(_compute_rank_cutoffs(sampling_df, plans), "pool", "left")
    )

    doc_inputs = F.col(sampling_col)
    source_plan = F.col(plan_col)
    planned = salted_join(
        docs.withColumn(join_key, doc_inputs["pool"]),
        plans.select(F.col("pool").alias(join_key), F.struct("*").alias(plan_col)),
        [join_key],
        spread_by=doc_inputs["draw"],
        sized_like=sampling_df.withColumnRenamed("pool", join_key),
    )
    is_sampled = (
        _pareto_rank(doc_inputs["preference"], doc_inputs["draw"], source_plan["level"])
        <= source_plan["cutoff"]
    )
    copies = F.least(
        source_plan["whole"] + F.when(is_sampled, 1).otherwise(0), F.lit(max_copies)
    )
    source_columns = {name: source_plan[name] for name in ("source_size", "target")}
    return planned.withColumns({**source_columns, "copies": copies.cast("int")}).drop(
        join_key, sampling_col, plan_col
    )


def mix_sources(
    docs: DataFrame, weigh: WeightingFunction, size: Column, **options
) -> DataFrame:
    """Return the mixed corpus, repeating each document unchanged as planned by `plan_mixture`."""
    row_col = make_unique_column_name(docs, "row")
    planned = plan_mixture(
        docs.withColumn(row_col, F.struct("*")), weigh, size, **options
    )
    return planned.select(F.inline(F.array_repeat(row_col, "copies")))
