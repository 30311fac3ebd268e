"""Event ID index for checking a batch for duplicates without scanning older log files.

The index consists of a few layers of IDs and their provenance. Each layer is bucketed and sorted
by ID hash and has Parquet Bloom filters. A small batch skips nearly all data, a medium one scans
only the hash column, and a large one uses a bucketed join, so historical data is never shuffled.

Before each use, the index is updated with any unindexed log appends. It therefore covers all
writes, including those from jobs that failed midway or do not use the index.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.identifiers import is_uuid5
from adtally.schemas import ID_INDEX
from adtally.sources import files
from adtally.sources.layers import count_layers_to_keep
from adtally.sources.log_table import LogTable
from adtally.sources.parquet import create_empty_df, parquet_settings

# Maximum number of eight-byte hashes to use in an IN filter and to broadcast, respectively.
MAX_LISTED_IDS = 2_000
MAX_BROADCAST_IDS = 2_000_000

IDS_PER_BUCKET = 2_000_000
_MOST_BUCKETS = 100_000

# Larger merges would delay the current batch and are deferred to `IdIndex.compact`.
MOST_MERGED_IN_PASSING = 200_000_000


class _Layer(NamedTuple):
    name: str
    ids: int
    buckets: int


class IdIndex:
    """Looks up stored events by ID. Owned by the single job that appends to ``log``."""

    def __init__(self, spark: SparkSession, path: str, log: LogTable):
        self.spark = spark
        self.path = path
        self.log = log
        self._states = files.Journal(spark, f"{path}/states")

    def holders(
        self, batch_df: DataFrame, size: int, predicate: Column | None = None
    ) -> DataFrame:
        """Return the index entries whose ID hash matches that of an event in ``batch_df``.

        ``size`` is an upper bound on the batch's row count. ``predicate`` is a filter on the
        entries that can be pushed down to skip entire row groups.
        """
        layer_dfs = [self._read(layer) for layer in self._catch_up()]
        if not layer_dfs:
            return create_empty_df(self.spark, ID_INDEX)
        if predicate is not None:
            layer_dfs = [df.filter(predicate) for df in layer_dfs]

        batch_hashes = batch_df.select(F.xxhash64("event_id").alias("id_hash"))
        lookup_df = (
            F.broadcast(batch_hashes)
            if size <= MAX_BROADCAST_IDS
            else batch_hashes.distinct()
        )
        matched_df = _union_all(
            [df.join(lookup_df, "id_hash", "left_semi") for df in layer_dfs]
        )
        candidate_hashes = (
            batch_hashes if size <= MAX_LISTED_IDS else matched_df.select("id_hash")
        )
        hash_rows = (
            candidate_hashes.orderBy("id_hash").limit(MAX_LISTED_IDS + 1).collect()
        )
        if len(hash_rows) > MAX_LISTED_IDS:
            return matched_df
        literals = ", ".join(f"{row.id_hash}L" for row in hash_rows)
        return _union_all(layer_dfs).filter(
            f"id_hash IN ({literals})" if hash_rows else "false"
        )

    def compact(self) -> None:
        """Update and compact the index, including merges too large to run during a batch."""
        layers = self._catch_up()
        layer_sizes = [layer.ids for layer in layers]
        for num_retained in range(len(layers) - 1):
            if not count_layers_to_keep(
                [layer_sizes[num_retained]], sum(layer_sizes[num_retained + 1 :])
            ):
                merged_layer = self._write(
                    _union_all([*map(self._read, layers[num_retained:])]),
                    sum(layer_sizes[num_retained:]),
                )
                state = {
                    **self._states.read(),
                    "layers": [*layers[:num_retained], merged_layer],
                }
                self._states.add(state, after=self._states.last_number())
                return

    def _catch_up(self) -> list[_Layer]:
        version = self._states.last_number()
        state = self._states.read(version)
        log_position = {
            "history": self.log.history(),
            "through": self.log.last_append(),
        }
        if not state or state["history"] != log_position["history"]:
            layers, unindexed_events = [], self.log.read()
        else:
            layers = [_Layer(*layer) for layer in state["layers"]]
            if state["through"] == log_position["through"]:
                return layers
            unindexed_events = self.log.appended_after(state["through"])

        if num_new_rows := unindexed_events.count():
            layer_sizes = [layer.ids for layer in layers]
            num_retained = count_layers_to_keep(
                layer_sizes, num_new_rows, MOST_MERGED_IN_PASSING
            )
            entries = _union_all(
                [
                    _build_index_entries(unindexed_events),
                    *map(self._read, layers[num_retained:]),
                ]
            )
            layers = [
                *layers[:num_retained],
                self._write(entries, num_new_rows + sum(layer_sizes[num_retained:])),
            ]
        self._states.add({**log_position, "layers": layers}, after=version)
        return layers

    def _write(self, entries: DataFrame, ids: int) -> _Layer:
        layer = _Layer(
            uuid.uuid4().hex, ids, min(ceil(ids / IDS_PER_BUCKET), _MOST_BUCKETS)
        )
        sorted_df = entries.repartition(layer.buckets, "id_hash").sortWithinPartitions(
            "id_hash"
        )
        # A row group is skipped only if its Bloom filter rules out every hash in the IN list.
        bloom_filter_options = {
            "parquet.bloom.filter.expected.ndv#id_hash": min(ids, IDS_PER_BUCKET),
            "parquet.bloom.filter.fpp#id_hash": 1e-5,
            "parquet.bloom.filter.max.bytes": 16 << 20,
        }
        writer = sorted_df.write.options(
            **bloom_filter_options, path=self._folder(layer)
        )
        with parquet_settings(entries.sparkSession):
            if layer.buckets == 1:
                writer.save(format="parquet")
            else:
                with self._passing_table_name() as table_name:
                    writer = writer.bucketBy(layer.buckets, "id_hash").sortBy("id_hash")
                    writer.saveAsTable(table_name, format="parquet")
        return layer

    def _read(self, layer: _Layer) -> DataFrame:
        layer_dir = self._folder(layer)
        if layer.buckets == 1:
            return self.spark.read.schema(ID_INDEX).parquet(layer_dir)
        with self._passing_table_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({ID_INDEX.toDDL()}) USING parquet CLUSTERED BY (id_hash) "
                f"SORTED BY (id_hash) INTO {layer.buckets} BUCKETS LOCATION {{folder}}",
                folder=layer_dir,
            )
            return self.spark.table(table_name).select("*")

    def _folder(self, layer: _Layer) -> str:
        return files.qualify_path(self.spark, f"{self.path}/{layer.name}")

    @contextmanager
    def _passing_table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through its catalog. Dropping the table keeps its data files.
        """
        table_name = f"adtally_ids_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _build_index_entries(events: DataFrame) -> DataFrame:
    """Build index entries. ``looks_derived`` flags supplied IDs that may collide with derived IDs."""
    looks_derived = F.coalesce("id_supplied", F.lit(True)) & is_uuid5(F.col("event_id"))
    hashed_df = events.withColumns(
        {"id_hash": F.xxhash64("event_id"), "looks_derived": looks_derived}
    )
    return hashed_df.select(*ID_INDEX.names)


def _union_all(tables: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), tables)
