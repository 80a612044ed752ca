"""Exact Jaccard similarity self-join of shingle sets, using prefix trees.

Two similar sets must share a token among the rarest few of each (prefix filtering). The tree's
first level is therefore distributed across the cluster: sets with the same token in their prefix
are grouped into one *block*, identified by their lowest id. Tokens with the same lowest id share a
block, so each set is replicated only a few times. Blocks are split into *tiles* of bounded size,
and each tile is joined using a prefix tree.

A cluster of near-duplicates has quadratically many edges, but only a few are needed to connect it.
Each tile is therefore self-joined first. Only sets left outside their block's largest connected
component then probe the other tiles, so any skipped edge is already within a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrail.llm.common.arrays import run_offsets
from followtrail.llm.common.batches import Columns, compute_num_buckets, map_buckets
from followtrail.llm.common.rows import join_annotations, deduplicate_by_id, own_column
from followtrail.llm.dedup.prefix_tree import PrefixTree
from followtrail.llm.dedup.shingles import build_ordered_shingle_sets
from followtrail.operators.graph import connected_components, to_undirected
from followtrail.operators.skew import salted_join
from followtrail.sources.scratch import materialize, materialize_and_clean_up

_EDGE_SCHEMA = "source bigint, target bigint"
# A tile holds fewer sets if they average more tokens than this.
_TOKENS_PER_SET = 512


def _build_spanning_stars(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the lowest node in its connected component."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _join_tiles(seats: pa.Table, percent: int, spanning: bool) -> Iterator[Columns]:
    seats = seats.sort_by("tile")
    names = ("tile", "doc_id", "size", "tokens", "stored", "probes")
    tiles, ids, sizes, sets, is_stored, is_probe = (
        seats[name].to_numpy() for name in names
    )
    for start, stop in pairwise(run_offsets(tiles)):
        build_rows, probe_rows = (
            start + np.flatnonzero(mask[start:stop]) for mask in (is_stored, is_probe)
        )
        if len(build_rows) and len(probe_rows):
            tree = PrefixTree(sets[build_rows], sizes[build_rows])
            left, right = np.nonzero(
                tree.join(sets[probe_rows], sizes[probe_rows], percent)
            )
            edges = ids[build_rows[left]], ids[probe_rows[right]]
            yield _build_spanning_stars(*edges) if spanning else edges


def _hash_salt(num_salts_column: str) -> Column:
    return F.pmod(F.xxhash64("block", "doc_id"), F.col(num_salts_column))


def _all_salts(num_salts_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_salts_column) - 1)


class JaccardJoin:
    """Find document pairs whose shingle sets have a Jaccard similarity of at least `percent`.

    A document's set contains its distinct n-grams of `words_per_shingle` words, ignoring ASCII
    case. A shorter document has a single shingle of all its words. A null text or one with no words
    has an empty set and matches nothing. Rows are deduplicated by id, keeping the greatest text,
    and rows with a null id are excluded. Other columns are ignored. Empty input produces no pairs.

    `tile_sets` and `bucket_shingles` bound per-task memory and do not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        percent: int = 75,
        words_per_shingle: int = 5,
        *,
        tile_sets: int = 256,
        bucket_shingles: int = 1 << 20,
    ) -> None:
        if not 0 < percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        self._percent = percent
        self._tile_sets = tile_sets
        texts = docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string")
        )
        texts = deduplicate_by_id(texts.filter("doc_id IS NOT NULL"), "doc_id", "text")
        self._sets = materialize(
            build_ordered_shingle_sets(
                texts, words_per_shingle, percent, bucket_shingles
            )
        )
        self._copies = materialize(self._find_copies())
        self._members = materialize(self._find_members())

    def classes(self) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `class_id`, the lowest id sharing its set."""
        return self._sets.join(self._copies, "doc_id", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("class_id", "doc_id").alias("class_id"),
        )

    def links(self) -> DataFrame:
        """Return an edge for every pair of similar classes, with `source` less than `target`."""
        members = self._in_lanes(self._members)
        edges = self._join(self._across_tiles(members, members), spanning=False)
        return edges.filter("source < target").distinct()

    def link_counts(self) -> DataFrame:
        """Return each `doc_id` with `n_links`, its number of matches including exact duplicates."""
        classes = materialize(self.classes())
        class_sizes = materialize(
            classes.groupBy("class_id").agg(F.count("*").alias("n"))
        )
        edges = to_undirected(self.links())
        neighbors = salted_join(
            edges, class_sizes.toDF("target", "n"), ["target"], spread_by="source"
        )
        grouped = class_sizes.union(neighbors.select("source", "n")).groupBy("class_id")
        totals = materialize(grouped.agg((F.sum("n") - 1).alias("n_links")))
        with_counts = salted_join(classes, totals, ["class_id"], spread_by="doc_id")
        return with_counts.select("doc_id", "n_links")

    def components(self) -> DataFrame:
        """Return `classes` with `component_id`, the lowest id in each connected component."""
        members = self._in_lanes(self._members)
        nodes = members.select(F.col("doc_id").alias("node")).distinct()
        within_tile_edges = self._join(self._within_tiles(members), spanning=True)
        components = connected_components(nodes, within_tile_edges).select(
            "node", "group"
        )
        probes = materialize(self._strays(members.filter("lanes > 1"), components))
        if not probes.isEmpty():
            cross_tile_edges = self._join(
                self._across_tiles(members, self._in_lanes(probes)), spanning=True
            )
            components = connected_components(
                nodes, cross_tile_edges.union(components)
            ).select("node", "group")
        components = components.toDF("class_id", "component_id")
        joined = salted_join(
            self.classes(), components, ["class_id"], "left", spread_by="doc_id"
        )
        component_id = F.coalesce("component_id", "class_id").alias("component_id")
        return joined.select("doc_id", "n_shingles", component_id, "class_id")

    def _find_copies(self) -> DataFrame:
        digests = self._sets.filter("digest IS NOT NULL").select("doc_id", "digest")
        class_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        joined = salted_join(digests, class_ids, ["digest"], spread_by="doc_id")
        return joined.filter("doc_id > class_id").select("doc_id", "class_id")

    def _find_members(self) -> DataFrame:
        """Return the distinct sets in each `block`, after prefix and positional filtering.

        Two sets can overlap only from their first shared token onward. This gives an upper bound,
        `reach`, on the size of a matching set. Sets with no candidate within it are filtered out.
        """
        percent, size = self._percent, F.col("size")
        min_overlap = F.floor((percent * size + 99) / 100)
        prefix = F.slice("tokens", 1, (F.col("shared") - min_overlap + 1).cast("int"))
        max_pair_size = F.floor(
            (100 + percent) * (F.col("shared") - F.col("at")).cast("bigint") / percent
        )
        prefixes = materialize(
            self._sets.select("doc_id", "size", "shared", prefix.alias("prefix"))
            .filter(F.col("shared") >= F.greatest(min_overlap, F.lit(1)))
            .join(self._copies, "doc_id", "left_anti")
            .select("*", F.posexplode("prefix").alias("at", "token"))
            .select(
                "token",
                "doc_id",
                "size",
                "shared",
                (max_pair_size - size).alias("reach"),
            )
        )
        token_stats = prefixes.groupBy("token").agg(
            F.min("doc_id").alias("block"),
            F.count("*").alias("sets"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        token_stats = materialize(
            token_stats.filter("sets > 1 AND least_size <= most_reach")
        )
        return (
            salted_join(prefixes, token_stats, ["token"], spread_by="doc_id")
            .filter("least_size <= reach AND size <= most_reach")
            .select("block", "doc_id", "shared")
            .distinct()
        )

    def _in_lanes(self, members: DataFrame) -> DataFrame:
        """Add each block's salt count (`lanes`), which keeps tiles small, and lowest id (`pilot`)."""
        members = members.select("block", "doc_id", "shared")
        load = F.sum(F.greatest(F.col("shared") / _TOKENS_PER_SET, F.lit(1.0)))
        num_salts = F.least(F.ceil(load / self._tile_sets), F.count("*"))
        blocks = members.groupBy("block").agg(
            num_salts.alias("lanes"), F.min("doc_id").alias("pilot")
        )
        return materialize(salted_join(members, blocks, ["block"], spread_by="doc_id"))

    @staticmethod
    def _within_tiles(members: DataFrame) -> DataFrame:
        """Assign each set to one tile, replicating the `pilot` to all tiles to connect them."""
        pilot_salts = F.when(F.col("doc_id") == F.col("pilot"), _all_salts("lanes"))
        assignments = members.withColumn(
            "row", F.explode(pilot_salts.otherwise(F.array(_hash_salt("lanes"))))
        )
        return assignments.withColumns(
            {"column": F.lit(0), "stored": F.lit(True), "probes": F.lit(True)}
        )

    @staticmethod
    def _across_tiles(members: DataFrame, probes: DataFrame) -> DataFrame:
        """Assign sets to a grid of tiles that pairs every probe with every member of its block."""

        def assign_tiles(
            df: DataFrame, other_df: DataFrame, axis: str, other_axis: str
        ) -> DataFrame:
            salt_counts = other_df.select(
                "block", F.col("lanes").alias("other_lanes")
            ).distinct()
            return (
                salted_join(df, salt_counts, ["block"], spread_by="doc_id")
                .withColumns(
                    {axis: _hash_salt("lanes"), "stored": F.lit(axis == "row")}
                )
                .withColumn(other_axis, F.explode(_all_salts("other_lanes")))
            )

        build_side = assign_tiles(members, probes, "row", "column")
        assignments = build_side.unionByName(
            assign_tiles(probes, members, "column", "row")
        )
        return assignments.withColumn("probes", ~F.col("stored"))

    @staticmethod
    def _strays(members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members outside their block's largest connected component."""
        with_component = members.join(components.toDF("doc_id", "group"), "doc_id")
        largest = F.max_by("group", F.struct("count", "group")).alias("largest")
        blocks = (
            with_component.groupBy("block", "group")
            .count()
            .groupBy("block")
            .agg(largest)
        )
        joined = salted_join(
            with_component, blocks, ["block"], spread_by="doc_id", sized_like=members
        )
        return joined.filter("group != largest")

    def _join(self, seats: DataFrame, spanning: bool) -> DataFrame:
        """Join the sets within each tile, as assigned by `seats`. Small tiles share a bucket."""
        tile = F.xxhash64("block", "row", "column").alias("tile")
        seats = materialize(seats.select(tile, "doc_id", "shared", "stored", "probes"))
        total_tokens = seats.agg(F.sum("shared")).first()[0]
        num_buckets = compute_num_buckets(
            seats.sparkSession, total_tokens, self._tile_sets * _TOKENS_PER_SET
        )
        sets = self._sets.filter("tokens IS NOT NULL").select(
            "doc_id", "size", "tokens"
        )
        with_tokens = salted_join(seats, sets, ["doc_id"], spread_by="tile")
        kernel = partial(_join_tiles, percent=self._percent, spanning=spanning)
        return map_buckets(
            with_tokens.withColumn("bucket", F.pmod("tile", num_buckets)),
            kernel,
            _EDGE_SCHEMA,
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, words_per_shingle: int = 5
) -> DataFrame:
    """Keep the document with the lowest id in each connected component of near-duplicates.

    All columns are preserved. Documents with no words or a null id are all kept. At most one row
    is kept per non-null id.
    """

    def find_duplicate_ids() -> DataFrame:
        components = JaccardJoin(docs, percent, words_per_shingle).components()
        return components.filter("doc_id > component_id").select("doc_id")

    duplicate_ids = materialize_and_clean_up(docs.sparkSession, find_duplicate_ids)
    deduped_df = join_annotations(
        deduplicate_by_id(docs, "doc_id", "text"), duplicate_ids, "left_anti"
    )
    return deduped_df.select(*map(own_column, docs.columns))
