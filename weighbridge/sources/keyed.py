"""Parquet tables with one current row per key, upserted in numbered batches by a single writer.

Keys are hashed into a fixed number of partitions. Each partition consists of a few layers of files, and
the latest layer containing a key holds its current row. Each version's manifest lists the active layers,
so a batch commits atomically and no further file listing is needed.

The cost of a batch scales with the batch size, not the table size:

- Files are sorted by key and written with small pages and a Bloom filter. A batch pushes down its keys,
  or tight ranges around them, so Parquet skips the files and pages that cannot contain them.
  The scanned rows are not shuffled unless the batch is too large to broadcast.
- A batch adds a layer to each partition it touches. A layer is compacted only once the combined size of
  the newer layers reaches its own, so both the layer count and write amplification grow
  logarithmically with table size.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted, sql_any
from weighbridge.operators.joins import null_safe_join
from weighbridge.session import get_broadcast_threshold, get_shuffle_partitions
from weighbridge.sources.files import Folder
from weighbridge.sources.key_ranges import KeyRange, build_key_ranges
from weighbridge.sources.outputs import Output
from weighbridge.workspace import SizeEstimate, measure

Combine = Callable[[DataFrame], DataFrame]
Layers = list[
    tuple[str, int]
]  # (version, size in bytes) for each layer of a partition, oldest first.

PAGE_ROWS = 128
# Planning one key predicate costs about as much as reading several kilobytes. A batch with too many keys for
# pushdown to pay off, or to fit in one query plan, pushes down a capped number of key ranges instead.
MAX_NAMED_KEYS = 2048
BYTES_PER_NAMED_KEY = 16 << 10
_KEYS_PER_SCAN = 128
_MANIFEST = "manifest.json"


class Commit(NamedTuple):
    """A version that is being written."""

    path: str
    batch: int
    layers: dict[str, list[Layers]]  # Indexed by table name, then partition.

    @property
    def version(self) -> str:
        return self.path.rsplit("/", 1)[1]


class BatchLog:
    """Commit log for one output. Deletes superseded versions written by this instance unless ``keep_all`` is set."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        keep_all: bool = False,
    ):
        self.spark = spark
        self.output = Output(spark, output_dir, name)
        self._keep_all = keep_all
        self._written: dict | None = None

    def manifest(self) -> dict:
        if self._written:
            return self._written
        latest = self.output.latest()
        return (
            json.loads(Folder(self.spark, latest).read_text(_MANIFEST))
            if latest
            else {"batch": -1, "layers": {}}
        )

    def next_batch(self) -> int:
        return self.manifest()["batch"] + 1

    def is_applied(self, batch: int) -> bool:
        """Return whether ``batch`` is the last committed batch, replayed after a restart."""
        last_batch = self.manifest()["batch"]
        if batch < last_batch:
            raise ValueError(
                f"batch {batch} comes after {last_batch}: {self.output.folder.path} had another checkpoint"
            )
        return batch == last_batch

    @contextmanager
    def commit(self, batch: int) -> Iterator[Commit]:
        """Atomically commit all writes made in the block, provided it exits without an error."""
        prev_layers = self.manifest()["layers"]
        with self.output.new_version(f"batch-{batch}") as path:
            commit = Commit(path, batch, copy.deepcopy(prev_layers))
            yield commit
            manifest = {"batch": batch, "layers": commit.layers}
            Folder(self.spark, path).write_text(_MANIFEST, json.dumps(manifest))
        self._written = manifest
        if not self._keep_all:
            # Retain the versions referenced by the previous batch for in-flight readers.
            parts = (
                part
                for layers in (prev_layers, commit.layers)
                for table in layers.values()
                for part in table
            )
            self.output.discard_own_versions(
                keep=2, in_use={version for part in parts for version, _ in part}
            )


class KeyedTable:
    """A table in a :class:`BatchLog`. The first batch fixes ``n_parts``, which defaults to the shuffle partition count."""

    def __init__(
        self,
        log: BatchLog,
        keys: Sequence[str],
        schema: str,
        name: str = "rows",
        n_parts: int | None = None,
    ):
        self.log = log
        self.keys = list(keys)
        self.schema = schema
        self.name = name
        self._n_parts = n_parts or get_shuffle_partitions(log.spark)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        parts = self._parts()
        return self._newest(self._scan(dict(enumerate(parts))), parts)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``. Each key costs about one page per layer containing it."""
        parts = self._parts()
        return (
            self._look_up(measure(keys_df.select(*self.keys)), parts)[0]
            if any(parts)
            else self.read()
        )

    def upsert(
        self, updates_df: DataFrame, batch: int, combine: Combine | None = None
    ) -> None:
        """Run :meth:`write` in its own commit. Idempotent: replaying a batch leaves the table unchanged."""
        if self.log.is_applied(batch):
            # A stateful stream commits its state only when the batch is fully consumed.
            updates_df.write.format("noop").mode("append").save()
            return
        with self.log.commit(batch) as commit:
            self.write(commit, updates_df, combine)

    def write(
        self, commit: Commit, updates_df: DataFrame, combine: Combine | None = None
    ) -> None:
        """Write ``updates_df``, which must contain one row per key.

        Updates replace existing rows with the same key. If ``combine`` is given, it receives the
        union of the updates and those existing rows and must reduce it to one row per key.
        """
        parts = commit.layers.setdefault(self.name, [[] for _ in range(self._n_parts)])
        compactions: dict[int, Layers] = {}
        if any(parts):
            sized_updates = measure(updates_df)
            existing_df, affected_parts = self._look_up(sized_updates, parts)
            updates_df = (
                combine(existing_df.unionByName(sized_updates.df))
                if combine
                else sized_updates.df
            )
            compactions = {
                part: layers
                for part in affected_parts
                if (layers := layers_to_merge(parts[part]))
            }
        batch_col = F.lit(commit.batch).cast("long")
        if compactions:
            union_df = (
                self._scan(compactions)
                .drop("_part")
                .unionByName(updates_df.withColumn("_batch", batch_col))
            )
            updates_df = self._newest(union_df, list(compactions.values()))
        folder = Folder(self.log.spark, f"{commit.path}/{self.name}")
        output_df = updates_df.withColumns(
            {"_batch": batch_col, "_part": self._part_of(len(parts))}
        )
        (
            _rebalance_by_folder(
                output_df.withColumn("_folder", F.col("_part")), len(parts)
            )
            .sortWithinPartitions("_folder", *self.keys)
            .write.options(**_lookup_write_options(self.keys[0]))
            .parquet(folder.path, partitionBy="_folder")
        )
        for name in folder.glob("_folder=*"):
            part = int(name.partition("=")[2])
            n_retained = len(parts[part]) - len(compactions.get(part, ()))
            parts[part][n_retained:] = [(commit.version, folder.size_of(name))]

    def _parts(self) -> list[Layers]:
        return self.log.manifest()["layers"].get(self.name, [])

    def _part_of(self, n_parts: int) -> Column:
        return F.pmod(
            F.xxhash64(*(F.col(key).cast("string") for key in self.keys)), n_parts
        )

    def _look_up(
        self, sized_keys: SizeEstimate, parts: list[Layers]
    ) -> tuple[DataFrame, list[int]]:
        """Return the current rows for the requested keys, and the partitions those keys hash to."""
        keys_df = sized_keys.df.select(*self.keys)
        part_keys_df = keys_df.select(
            self._part_of(len(parts)).alias("part"), F.col(self.keys[0]).alias("key")
        )
        predicate_budget = (
            sum(size for layers in parts for _, size in layers) // BYTES_PER_NAMED_KEY
        )
        limit = min(max(predicate_budget, _KEYS_PER_SCAN), MAX_NAMED_KEYS)
        ranges = build_key_ranges(
            part_keys_df, limit, by_prefix=predicate_budget >= _KEYS_PER_SCAN
        )
        offsets = range(0, max(len(ranges), 1), _KEYS_PER_SCAN)
        scanned_df = reduce(
            DataFrame.union,
            (self._pages_of(ranges[i : i + _KEYS_PER_SCAN], parts) for i in offsets),
        )
        keys_df = (
            F.broadcast(keys_df)
            if sized_keys.n_bytes <= get_broadcast_threshold(self.log.spark)
            else keys_df
        )
        matched_df = null_safe_join(scanned_df, keys_df, self.keys, "left_semi")
        return self._newest(matched_df, parts), sorted(
            {key_range.part for key_range in ranges}
        )

    def _pages_of(self, ranges: Sequence[KeyRange], parts: list[Layers]) -> DataFrame:
        """Return the rows whose partition and first key column fall within ``ranges``.

        Each range gets its own predicate because Parquet would use only the min and max of an IN list.
        """
        df = self._scan({key_range.part: parts[key_range.part] for key_range in ranges})
        first_key = quoted(self.keys[0])
        dtype = dict(df.dtypes)[self.keys[0]]
        conditions = (
            f"_part = {part} AND {sql_any(key_range.condition(first_key, dtype) for key_range in part_ranges)}"
            for part, part_ranges in groupby(ranges, attrgetter("part"))
        )
        return df.filter(sql_any(conditions))

    def _scan(self, layers: Mapping[int, Layers]) -> DataFrame:
        root = self.log.output.folder
        paths = [
            root.child(f"{version}/{self.name}/_folder={part}")
            for part in layers
            for version, _ in layers[part]
        ]
        df = self.log.spark.read.schema(
            f"{self.schema}, _batch bigint, _part bigint"
        ).parquet(*paths)
        return df if paths else df.limit(0)

    def _newest(self, rows: DataFrame, parts: list[Layers]) -> DataFrame:
        """Deduplicate rows from ``parts`` by key, keeping the latest batch. Keys are already unique within a layer."""
        if any(len(layers) > 1 for layers in parts):
            row_num = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
            )
            rows = rows.withColumn("_batch", row_num).filter("_batch = 1")
        return rows.drop("_batch", "_part")


def layers_to_merge(layers: Layers) -> Layers:
    """Return the layers to compact, if any: the oldest one no larger than all newer ones combined, plus those newer ones."""
    newer_bytes = sum(size for _, size in layers)
    for start, (_, size) in enumerate(layers):
        newer_bytes -= size
        if size <= newer_bytes:
            return layers[start:]
    return []


def _rebalance_by_folder(rows: DataFrame, n_parts: int) -> DataFrame:
    """Repartition by ``_folder`` to avoid every task writing a file to every output partition.

    Spark ignores the rebalance hint without adaptive query execution, which it disables for stateful streams.
    """
    if (
        n_parts > 1
        and rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "false"
    ):
        return rows.repartitionById(n_parts, F.col("_folder").cast("int"))
    return rows.hint("rebalance", "_folder")


def _lookup_write_options(key: str) -> dict[str, object]:
    """Return Parquet write options for small pages and a Bloom filter sized to the number of keys."""
    return {
        "parquet.page.row.count.limit": PAGE_ROWS,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.candidates.number#{key}": 10,
    }
