"""A transactional store of Parquet tables with atomic commits.

Spark cannot overwrite a Parquet table that it is reading, and an interrupted overwrite loses
rows. Jobs therefore only write new folders (copy-on-write). A small commit file, created last,
lists the folders that make up each table, so all of a job's changes become visible atomically:

    <store>/_commits/0000000007.json
    <store>/accounts/<write id>/stored_bucket=3-of-64/part-*.parquet
    <store>/profiles/<write id>/stored_day=2024-04-01/stored_bucket=3-of-64/part-*.parquet

Partitions are small so that a change rewrites only the affected days and account buckets.
This module never deletes files; `Store.obsolete_folders` lists what a retention job can remove.
A store supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce
from typing import TypedDict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrail.functions.time import truncate_to_day
from followtrail.operators.keyed import near_keys, filter_to_id_range, anti_join_keys
from followtrail.operators.skew import can_broadcast, salted_join
from followtrail.session import settings
from followtrail.sources.files import Folder
from followtrail.sources.footers import parquet_aggregate_pushdown
from followtrail.sources.scratch import materialize
from followtrail.sources.tables import Table

UNDATED = "undated"
BUCKETS_SETTING = "spark.followtrail.accountBuckets"
DEFAULT_BUCKETS = 64
# Number of consecutive ids that share a bucket. Avoids tiny files when there are few accounts.
IDS_PER_STRIPE = 1 << 14

_DAY_COLUMN = "stored_day"
_BUCKET_COLUMN = "stored_bucket"
_REMOVED_COLUMN = "stored_removed"
_WRITE_ID_PATTERN = "[0-9a-f]{32}"
_PARENT_FOLDER_PATTERN = rf"([^/]+/{_WRITE_ID_PATTERN}(/stored_[a-z]+=[^/]+)*)/[^/]+$"
# A task skips sorting when its limit on open writers exceeds the number of partitions it writes.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def day_partition(timestamp_col: Column | str) -> Column:
    """Return the day partition value for a timestamp, such as `2024-04-01` or `undated`."""
    return F.coalesce(truncate_to_day(timestamp_col).cast("string"), F.lit(UNDATED))


def collect_day_partitions(df: DataFrame, timestamp_col: Column | str) -> set[str]:
    """Collect the distinct day partition values. The result is small, with one value per day."""
    return {
        row[0] for row in df.select(day_partition(timestamp_col)).distinct().collect()
    }


def _bucket_partition(account_id_col: str, buckets: int) -> Column:
    stripe = F.call_function(
        "div", F.coalesce(account_id_col, F.lit(0)), F.lit(IDS_PER_STRIPE)
    )
    return F.concat(F.pmod(stripe, buckets).cast("string"), F.lit(f"-of-{buckets}"))


def _is_external(folder: str) -> bool:
    return ":/" in folder


def _parse_partition_value(folder: str, column: str) -> str | None:
    _, separator, suffix = folder.rpartition(f"/{column}=")
    return suffix.partition("/")[0] if separator else None


def _parse_day_partition(folder: str) -> str | None:
    return _parse_partition_value(folder, _DAY_COLUMN)


def _list_leaf_folders(root: Folder, write: str, levels: int) -> list[str]:
    return [
        f"{write}/{name}"
        for name in (root / write).names("/".join(["stored_*"] * levels))
    ]


def _replace_folders(
    folders: Sequence[str], old: Collection[str], new: list[str]
) -> list[str]:
    removed = set(old)
    return [name for name in folders if name not in removed] + new


class Commit(TypedDict):
    """The contents of a commit file."""

    folders: dict[str, list[str]]
    """The folders that make up each table."""
    seen: dict[str, list[str]]
    """For each incremental reader, the folders that it has already processed."""
    last_batches: dict[str, int]
    """For each stream, the last micro-batch that was applied."""


class Version:
    """A snapshot of the store's tables as of one commit."""

    def __init__(self, spark: SparkSession, root: Folder, commit: Commit) -> None:
        self.spark = spark
        self.root = root
        self.folders = dict(commit["folders"])
        self.seen = dict(commit["seen"])
        self.last_batches = dict(commit["last_batches"])

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self.folders

    def locations(self, table: Table) -> list[str]:
        """Return the URIs of the table's data."""
        return self._locate(self.folders.get(table.name, []))

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to `days`. A missing table reads as empty."""
        if days is None:
            return table.read(self.spark, *self.locations(table))
        df = self._read(table, self._folders_with(table, days))
        return df.filter(day_partition(table.by_day_of).isin(sorted(days)))

    def read_period(
        self, table: Table, first: date | None, last: date | None
    ) -> DataFrame:
        """Read a superset of the rows dated `first` through `last`, pruning all other days."""

        def is_in_range(day: str) -> bool:
            if not re.fullmatch(r"\d{4}-\d\d-\d\d", day):
                return day != UNDATED
            return str(first or "") <= day <= str(last or date.max)

        return self._read(
            table, self._folders_with(table, [*filter(is_in_range, self.days(table))])
        )

    def read_buckets(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows for the accounts in `keys`, pruning all other buckets."""
        return self._read(table, self._folders_for(table, keys))

    def backlog(self, derived: Table, source: Table) -> DataFrame | None:
        """Return the `source` rows not yet applied to `derived`, or None if it needs a rebuild."""
        processed = self.seen.get(derived.name)
        current = self.folders.get(source.name, [])
        if processed is None or not set(processed).issubset(current):
            return None
        return self._read(source, sorted(set(current).difference(processed)))

    def days(self, table: Table) -> set[str]:
        """Return the table's day partition values."""
        return {
            day
            for name in self.folders.get(table.name, [])
            if (day := _parse_day_partition(name))
        }

    def scattered_days(self, table: Table) -> set[str]:
        """Return the fragmented day partitions that compaction would merge into fewer folders."""
        folders = self.folders.get(table.name, [])
        folder_counts = Counter(
            (_parse_day_partition(name), _parse_partition_value(name, _BUCKET_COLUMN))
            for name in folders
        )
        return {day for (day, _), count in folder_counts.items() if day and count > 1}

    def is_by_day(self, table: Table) -> bool:
        """Return whether all of the table's data is partitioned by day."""
        return not self._folders_with(table, [])

    def rows_lost_since(
        self, baseline: Version, tables: Sequence[Table]
    ) -> dict[str, int]:
        """Return each table's net drop in row count since `baseline`, skipping shared folders."""
        rows_lost = {table.name: 0 for table in tables}
        count_dfs = []
        with parquet_aggregate_pushdown(self.spark):
            for table in tables:
                previous, current = (
                    set(version.locations(table)) for version in (baseline, self)
                )
                for sign, locations in (
                    (1, previous - current),
                    (-1, current - previous),
                ):
                    if locations:
                        df = table.read(self.spark, *sorted(locations))
                        count_dfs.append(df.agg(F.lit(table.name), sign * F.count("*")))
            for name, count in (
                reduce(DataFrame.union, count_dfs).collect() if count_dfs else []
            ):
                rows_lost[name] += count
        return rows_lost

    def _read(self, table: Table, folders: Sequence[str]) -> DataFrame:
        return table.read(self.spark, *self._locate(folders))

    def _locate(self, folders: Sequence[str]) -> list[str]:
        return [
            name if _is_external(name) else f"{self.root.uri}/{name}"
            for name in folders
        ]

    def _folders_with(self, table: Table, days: Collection[str] | None) -> list[str]:
        if days is None:
            return self.folders.get(table.name, [])
        if table.by_day_of is None:
            raise ValueError(f"{table.name} is not stored by day")
        target_days = {None, *days}
        return [
            name
            for name in self.folders.get(table.name, [])
            if _parse_day_partition(name) in target_days
        ]

    def _folders_for(self, table: Table, keys: DataFrame) -> list[str]:
        bucket_by_folder = {
            name: _parse_partition_value(name, _BUCKET_COLUMN)
            for name in self.folders.get(table.name, [])
        }
        existing_buckets = set(bucket_by_folder.values()) - {None}
        if len(existing_buckets) < 2 or table.by_bucket_of not in keys.columns:
            return list(bucket_by_folder)
        bucket_counts = sorted(
            {int(bucket.rpartition("-")[2]) for bucket in existing_buckets}
        )
        buckets = F.explode(
            F.array(*(_bucket_partition(table.by_bucket_of, n) for n in bucket_counts))
        )
        target_buckets = {
            None,
            *(row[0] for row in keys.select(buckets).distinct().collect()),
        }
        return [
            name
            for name, bucket in bucket_by_folder.items()
            if bucket in target_buckets
        ]


class Transaction(Version):
    """The pending next version of a store. Reads include its uncommitted changes."""

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.folders.setdefault(table.name, [])

    def attach(self, table: Table, *locations: str) -> None:
        """Add existing Parquet data to the table without copying it. The data must not change."""
        uris = [Folder(self.spark, location).uri for location in locations]
        self.folders[table.name] = list(
            dict.fromkeys(self.folders.get(table.name, []) + uris)
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them as read back from the newly written folders."""
        new_folders = self._write(table, df)
        self._swap(table, [], new_folders)
        return self._read(table, new_folders)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.folders[table.name] = self._write(table, df)

    def replace_days(self, table: Table, days: Collection[str], df: DataFrame) -> None:
        """Overwrite the given day partitions with `df`, leaving all other days unchanged."""
        old_folders = self._folders_with(table, days)
        unpartitioned_df = self._read(
            table, [name for name in old_folders if _parse_day_partition(name) is None]
        )
        other_days_df = unpartitioned_df.filter(
            ~day_partition(table.by_day_of).isin(sorted(days))
        )
        self._swap(
            table,
            old_folders,
            self._write(table, df.select(table.columns).union(other_days_df)),
        )

    def compact(self, table: Table, days: Collection[str] | None = None) -> None:
        """Compact the table, or only the folders containing `days`, into fewer files."""
        old_folders = self._folders_with(table, days)
        self._renew(
            table,
            old_folders,
            list(self.seen),
            lambda group: self._write(table, self._read(table, group)),
        )

    def rewrite(
        self,
        table: Table,
        selector: DataFrame | Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        days: Collection[str] | None = None,
    ) -> None:
        """Update matching rows, rewriting only the folders that contain them.

        `selector` is either a DataFrame of keys or a function that filters to the matching rows.
        If a function is given with `days`, those day partitions are rewritten and the function only
        searches folders with no day partition. `transform` receives all rows of the affected
        folders and returns their replacements. If the keys are small enough to broadcast, the
        files are rewritten without a shuffle.
        """
        if isinstance(selector, DataFrame):
            old_folders = self._folders_holding(table, selector)
            self._revise(
                table, old_folders, transform, in_place=can_broadcast(selector)
            )
        elif candidates := self._folders_with(table, days):
            to_scan = candidates if days is None else self._folders_with(table, [])
            old_folders = _replace_folders(
                candidates, to_scan, self._folders_picked(table, to_scan, selector)
            )
            self._revise(table, old_folders, transform, in_place=False)

    def remove(self, table: Table, keys: DataFrame) -> DataFrame:
        """Delete the rows matching `keys` and return the deleted row `count` per matched key."""
        candidates = self._folders_for(table, keys)
        key_cols = keys.columns
        if table.by_day_of and len(candidates) == 1 and not self.is_by_day(table):
            return (
                self._remove_from_flat(table, candidates, keys)
                .groupBy(key_cols)
                .count()
            )
        total_count = F.sum("count").alias("count")
        matches_df = materialize(
            self._hits(table, candidates, keys)
            .groupBy("_file", *key_cols)
            .agg(total_count)
        )

        def drop_matching_rows(df: DataFrame) -> DataFrame:
            return salted_join(
                df, keys, key_cols, "left_anti", spread_by=table.columns[0]
            )

        self._revise(
            table,
            self._folders_of(matches_df, candidates),
            drop_matching_rows,
            can_broadcast(keys),
        )
        return matches_df.groupBy(key_cols).agg(total_count)

    def merge(self, table: Table, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert `df` into the table on `key_cols`. `df` is evaluated several times."""
        keys = df.select(*key_cols)
        old_folders = self._folders_holding(table, keys)
        unmatched_df = anti_join_keys(self._read(table, old_folders), keys)
        merged_df = unmatched_df.unionByName(df.select(table.columns))
        self._swap(
            table,
            old_folders,
            self._write_like(table, old_folders, merged_df, can_broadcast(keys)),
        )

    def take_unseen(self, table: Table, reader: str) -> DataFrame:
        """Consume the rows added since the reader's last call. Rewrites do not count as new."""
        processed = self.seen.get(reader, [])
        current = self.folders.get(table.name, [])
        self.seen[reader] = current
        return self._read(table, sorted(set(current).difference(processed)))

    def catch_up(self, derived: Table, source: Table) -> DataFrame:
        """Consume the `source` rows needed to bring the derived table up to date.

        Usually these are the rows appended since the last call. On the first call, or if already
        processed rows have changed, the derived table is truncated and all rows are returned.
        """
        if self.backlog(derived, source) is None:
            self.seen[derived.name] = self.folders[derived.name] = []
        return self.take_unseen(source, derived.name)

    @contextmanager
    def in_step(self, derived: Table, source: Table) -> Iterator[None]:
        """Declare that the block keeps both tables in sync, so it does not trigger a rebuild."""
        was_in_sync = self.seen.get(derived.name) == self.folders.get(source.name, [])
        yield
        if was_in_sync:
            self.seen[derived.name] = self.folders.get(source.name, [])

    def _with_file(self, table: Table, folders: Sequence[str]) -> DataFrame:
        file_path = F.col("_metadata.file_path") if folders else F.lit("")
        return self._read(table, folders).withColumn("_file", file_path)

    def _hits(
        self, table: Table, candidates: Sequence[str], keys: DataFrame
    ) -> DataFrame:
        """Return the matched keys with their `_file`. Each row represents `count` stored rows."""
        df = self._with_file(table, candidates)
        key_cols = keys.columns
        if can_broadcast(keys):
            return df.join(F.broadcast(keys), key_cols, "left_semi").withColumn(
                "count", F.lit(1)
            )
        prefiltered_df = near_keys(filter_to_id_range(df, keys, key_cols[0]), keys)
        return (
            prefiltered_df.groupBy("_file", *key_cols)
            .count()
            .join(keys, key_cols, "left_semi")
        )

    def _folders_of(
        self, matches_df: DataFrame, candidates: Sequence[str]
    ) -> list[str]:
        if not candidates:
            return []
        parent_folder = F.regexp_extract("_file", _PARENT_FOLDER_PATTERN, 1)
        matched = {
            row[0] for row in matches_df.select(parent_folder).distinct().collect()
        }
        has_external = not matched.issubset(candidates)
        return [
            name
            for name in candidates
            if name in matched or (has_external and _is_external(name))
        ]

    def _folders_picked(
        self,
        table: Table,
        candidates: list[str],
        selector: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Return the folders with matching rows. A single-folder scan stops at the first match."""
        if len(candidates) == 1:
            return (
                [] if selector(self._read(table, candidates)).isEmpty() else candidates
            )
        return candidates and self._folders_of(
            selector(self._with_file(table, candidates)), candidates
        )

    def _folders_holding(self, table: Table, keys: DataFrame) -> list[str]:
        candidates = self._folders_for(table, keys)
        return candidates and self._folders_of(
            self._hits(table, candidates, keys), candidates
        )

    def _swap(self, table: Table, old: Collection[str], new: list[str]) -> None:
        self.folders[table.name] = _replace_folders(
            self.folders.get(table.name, []), old, new
        )

    def _renew(
        self,
        table: Table,
        old_folders: Sequence[str],
        readers: Sequence[str],
        write: Callable[[list[str]], list[str]],
    ) -> None:
        """Rewrite processed and unprocessed folders separately to preserve reader progress."""
        processed = {reader: set(self.seen[reader]) for reader in readers}
        groups = defaultdict(list)
        for name in old_folders:
            groups[
                tuple(reader for reader in readers if name in processed[reader])
            ].append(name)
        for processed_by, group in groups.items():
            self._swap(table, group, new_folders := write(group))
            self.seen |= {
                reader: _replace_folders(self.seen[reader], group, new_folders)
                for reader in processed_by
            }

    def _revise(
        self,
        table: Table,
        old_folders: list[str],
        transform: Callable[[DataFrame], DataFrame],
        in_place: bool,
    ) -> None:
        """Rewrite folders without updating derived tables' progress, so they detect the change."""

        def rewrite_group(group: list[str]) -> list[str]:
            return self._write_like(
                table, group, transform(self._read(table, group)), in_place
            )

        self._renew(table, old_folders, self._plain_readers(), rewrite_group)

    def _plain_readers(self) -> list[str]:
        """Return the incremental readers that are not derived tables."""
        return [name for name in self.seen if name not in self.folders]

    def _remove_from_flat(
        self, table: Table, old_folders: list[str], keys: DataFrame
    ) -> DataFrame:
        """Delete rows from one unpartitioned folder and return them with non-key columns nulled.

        Such a folder cannot be pruned, so a single pass writes both the remaining and the deleted
        rows. The deleted rows go to a separate folder that is immediately obsolete.
        """
        if not self._folders_picked(table, old_folders, partial(near_keys, keys=keys)):
            return self._read(table, [])
        df = self._read(table, old_folders)
        key_cols = keys.columns
        markers_df = keys.distinct().withColumn("_mark", F.lit(True))
        joined_df = salted_join(
            df, markers_df, key_cols, "left", spread_by=table.columns[0]
        )
        is_removed = F.col("_mark").isNotNull()
        write_dir = f"{table.name}/{uuid4().hex}"
        output_cols = [
            c if c in key_cols else F.when(~is_removed, F.col(c)).alias(c)
            for c in table.columns
        ]
        flagged_df = joined_df.select(*output_cols, is_removed.alias(_REMOVED_COLUMN))
        with settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            flagged_df.write.partitionBy(_REMOVED_COLUMN).parquet(
                f"{self.root.uri}/{write_dir}"
            )
        new_folders = _list_leaf_folders(self.root, write_dir, 1)
        removed_folders = [
            folder
            for folder in new_folders
            if _parse_partition_value(folder, _REMOVED_COLUMN) == "true"
        ]
        self._renew(
            table,
            old_folders,
            self._plain_readers(),
            lambda _: _replace_folders(new_folders, removed_folders, []),
        )
        return self._read(table, removed_folders)

    def _write_like(
        self, table: Table, old_folders: list[str], df: DataFrame, in_place: bool
    ) -> list[str]:
        """Write in the layout of `old_folders`. Unshuffled (`in_place`) rows need no rebalance."""
        is_partitioned = [
            bool(
                _parse_day_partition(name)
                or _parse_partition_value(name, _BUCKET_COLUMN)
            )
            for name in old_folders
        ]
        flat = bool(table.by_day_of and old_folders) and not any(is_partitioned)
        return self._write(
            table, df, flat=flat, regroup=not (in_place and all(is_partitioned))
        )

    def _write(
        self, table: Table, df: DataFrame, *, flat: bool = False, regroup: bool = True
    ) -> list[str]:
        write_dir = f"{table.name}/{uuid4().hex}"
        partition_cols = {}
        output_path = f"{self.root.uri}/{write_dir}"
        df = df.select(table.columns)
        if table.by_day_of:
            partition_cols[_DAY_COLUMN] = day_partition(table.by_day_of)
        if table.by_bucket_of:
            num_buckets = int(
                self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
            )
            partition_cols[_BUCKET_COLUMN] = _bucket_partition(
                table.by_bucket_of, num_buckets
            )
        if flat or not partition_cols:
            df.write.parquet(output_path)
            return [write_dir]
        df = df.withColumns(partition_cols)
        if regroup:
            # Rebalance to avoid small files while still splitting oversized partitions across tasks.
            df = df.hint("rebalance", *partition_cols)
        df.write.partitionBy(*partition_cols).parquet(output_path)
        return _list_leaf_folders(self.root, write_dir, len(partition_cols))


class Store:
    """A folder of tables whose changes are committed together atomically."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.root = Folder(spark, location)
        self._commits = self.root / "_commits"

    def current(self) -> Version:
        """Return a snapshot of the latest version. Later commits do not affect it."""
        return Version(self.spark, self.root, self._last_commit()[1])

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read a table from the latest version."""
        return self.current().read(table, days)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an error.

        A plain data folder is converted to a store by attaching each `<table>.parquet` in it.
        Raises `FileExistsError` if another writer has committed concurrently.
        """
        commit_number, base_commit = self._last_commit()
        txn = Transaction(self.spark, self.root, base_commit)
        for name in [] if commit_number else self.root.names("*.parquet"):
            txn.folders[name.removesuffix(".parquet")] = [f"{self.root.uri}/{name}"]
        yield txn
        new_commit = Commit(
            folders=txn.folders, seen=txn.seen, last_batches=txn.last_batches
        )
        if new_commit != base_commit:
            self._commits.create_text(
                f"{commit_number + 1:010d}.json", json.dumps(new_commit)
            )

    def obsolete_folders(self) -> list[str]:
        """List folders not referenced by the latest version. Call only while no job is writing.

        Deleted and erased rows stay on disk until these folders are removed.
        """
        referenced = {
            name for names in self.current().folders.values() for name in names
        }
        write_dirs = [
            name
            for name in self.root.names("*/*")
            if re.search(f"/{_WRITE_ID_PATTERN}$", name)
        ]
        list_leaves = partial(_list_leaf_folders, self.root)
        all_folders = [
            name
            for path in write_dirs
            for name in list_leaves(path, 2) or list_leaves(path, 1) or [path]
        ]
        return [
            f"{self.root.uri}/{name}" for name in all_folders if name not in referenced
        ]

    def _last_commit(self) -> tuple[int, Commit]:
        commit_files = self._commits.names("*.json")
        if not commit_files:
            return 0, Commit(folders={}, seen={}, last_batches={})
        latest = commit_files[-1]
        return int(latest.removesuffix(".json")), json.loads(
            self._commits.read_text(latest)
        )
