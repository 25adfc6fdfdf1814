"""A merge-on-read Parquet table stored as numbered batches of changes.

    <path>/<batch>-<scheme>/_layer=<partition>-changes/     the batch's changes to that partition
    <path>/<batch>-<scheme>/_layer=<partition>-snapshot/    periodic full snapshot of the partition before the batch

The scheme is ``of-<buckets>`` for hash partitioning and ``by-<span>`` for range partitioning.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from seatwise.functions import ColumnOrName
from seatwise.operators import create_empty_df
from seatwise.operators.blocks import MAX_TASK_LOAD, Transform, apply_by_block
from seatwise.operators.joins import MAX_BROADCAST_KEYS, filter_by_keys
from seatwise.operators.versions import latest_by_id, latest_row, latest_rows
from seatwise.sources.folders import SUCCESS_MARKER, folder_entries, write_folder
from seatwise.workspace import task_count

BATCH_COLUMN = "_batch"
LAYER_COLUMN = "_layer"
SNAPSHOT_EVERY = 20

MergeFunction = Callable[[DataFrame], DataFrame]


def appended(rows: DataFrame) -> DataFrame:
    """Keep all rows from all batches, without compaction."""
    return rows


def gathered(rows: DataFrame) -> DataFrame:
    """Keep all rows but allow compaction, for tables that are often scanned in full."""
    return rows


def upserted(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the latest row per key. Keys must be unique within a batch."""
    return lambda rows: latest_row(rows, keys, [BATCH_COLUMN])


def upserted_by_id(key: str) -> MergeFunction:
    """Return a variant of ``upserted`` for large tables with a single integer key."""
    return lambda rows: latest_by_id(rows, key, [BATCH_COLUMN])


def replaced(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that replaces all of a key's rows with those from its latest batch."""
    return lambda rows: latest_rows(rows, keys, [BATCH_COLUMN])


def summed(keys: Sequence[str], counters: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums counter increments per key across batches."""
    return lambda rows: rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counters]
    )


def dealt_by_bytes(rows: DataFrame) -> DataFrame:
    """Rebalance rows by layer for writing, letting Spark size the tasks by compressed bytes."""
    return rows.hint("rebalance", LAYER_COLUMN)


def dealt_by_rows(rows: DataFrame) -> DataFrame:
    """Size write tasks by row count, for rows that are much larger in memory. Costs an extra scan of the batch."""
    return apply_by_block(
        rows, [LAYER_COLUMN], lambda df: df, dealt_by_bytes, load=MAX_TASK_LOAD
    )


class BatchTable:
    """A table of immutable batch folders, combined on read by the merge function ``fold``.

    Only committed folders are read, so a failed write leaves the table unchanged. Writes are idempotent: replaying
    a batch is a no-op. Concurrent writers are not supported.

    Tables that grow over time are range-partitioned by ``range_by``, an integer SQL expression such as an id or a day.
    ``span`` computes the range width from the first batch, so partitions grow in number rather than in size. Other
    tables are hash-partitioned by ``bucket_by``, with the bucket count fixed at the session's ``task_count`` on the first
    write. Rows that merge together must share the partition key. Lookups scan only the partitions of their keys, and a
    partition is compacted after ``snapshot_every`` batches have changed it. An ``appended`` table is never compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold: MergeFunction = appended,
        bucket_by: ColumnOrName | None = None,
        snapshot_every: int = SNAPSHOT_EVERY,
        range_by: str | None = None,
        span: Callable[[DataFrame], int] = lambda _: 1,
        deal: Transform = dealt_by_bytes,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.fold, self.deal = fold, deal
        self.bucket_by = bucket_by
        self.range_by = range_by
        self.span = span
        self.snapshot_every = snapshot_every
        self._scheme = "by" if range_by else "of"
        self._committed: dict[str, list[str]] = {}

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID, optionally limited to IDs below ``before``."""
        return max(map(_parse_batch_number, self._folders(before)), default=None)

    def read(
        self, *, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the merged table, optionally as it was ``before`` a batch and filtered to the keys in ``only``."""
        return self.folded(self._stored(before, only, exact=True))

    def around(self, keys: DataFrame, *, before: int | None = None) -> DataFrame:
        """Return the unmerged rows for ``keys``, possibly with extra rows. Use ``folded`` to merge them.

        If there are too many keys to broadcast, their partitions are returned unfiltered to avoid a shuffle.
        """
        return self._stored(before, keys, exact=False)

    def folded(self, rows: DataFrame) -> DataFrame:
        """Apply the merge function to stored rows and select the table's columns."""
        return self.fold(rows).select(*self.schema.names)

    def written_by(self, batch_id: int, last: int | None = None) -> DataFrame:
        """Return the changes committed by ``batch_id``, or by all batches from it through ``last``."""
        folders = self._folders(before=(last or batch_id) + 1)
        layers = chain(
            *[
                layers
                for folder, layers in folders.items()
                if _parse_batch_number(folder) >= batch_id
            ]
        )
        return self._scan(
            [layer for layer in layers if layer.endswith("changes")]
        ).drop(BATCH_COLUMN)

    def superseded(self) -> list[str]:
        """List the folders that neither a new read nor a retry of the last batch needs. The caller may expire them."""
        before = self.last_batch()
        return sorted(
            {*chain(*self._folders(before).values())}
            - {*chain(*self._layers(before).values())}
        )

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Commit a batch, unless it or a later batch is already committed."""
        if (
            last_batch_id := self.last_batch()
        ) is not None and last_batch_id >= batch_id:
            return
        divisor = self.divisor(changes_df)

        def build_layer(
            rows: DataFrame, layer_type: str, layer_batch_id: int
        ) -> DataFrame:
            layer_col = concat_ws("-", self._partition(divisor), lit(layer_type)).alias(
                LAYER_COLUMN
            )
            return rows.select(
                *self.schema.names,
                lit(layer_batch_id).cast("long").alias(BATCH_COLUMN),
                layer_col,
            )

        rows = build_layer(changes_df, "changes", batch_id)
        to_compact = [
            layers
            for layers in self._layers().values()
            if _count_change_layers(layers) >= self.snapshot_every
        ]
        if to_compact and self.fold is not appended:
            rows = rows.union(
                build_layer(
                    self.fold(self._scan(list(chain(*to_compact)))),
                    "snapshot",
                    last_batch_id,
                )
            )
        if self.range_by or self.bucket_by is not None:
            rows = self.deal(rows)
        write_folder(
            rows,
            f"{self.path}/{batch_id:018d}-{self._scheme}-{divisor}",
            partition_by=[LAYER_COLUMN],
        )

    def divisor(self, first_batch_df: DataFrame) -> int:
        """Return the stored range width or bucket count or, for a new table, the value this batch would set."""
        for folder in self._committed:
            _, scheme, divisor = folder.split("-")
            if scheme != self._scheme:
                raise ValueError(
                    f"{self.path} was partitioned in another way; stream into a new folder"
                )
            return int(divisor)
        if self.range_by:
            return self.span(first_batch_df)
        return 1 if self.bucket_by is None else task_count(self.spark)

    def _partition(self, divisor: int) -> Column:
        if self.range_by:
            return expr(f"{self.range_by} DIV {divisor}")
        return pmod(
            xxhash64(lit(0) if self.bucket_by is None else self.bucket_by), lit(divisor)
        )

    def _folders(self, before: int | None = None) -> dict[str, list[str]]:
        """Map each committed folder to its layer paths, oldest first. Listings of committed folders are cached."""
        committed = dict(self._committed)
        for folder in set(folder_entries(self.spark, self.path)) - committed.keys():
            if SUCCESS_MARKER in (
                entries := folder_entries(self.spark, f"{self.path}/{folder}")
            ):
                committed[folder] = [
                    f"{self.path}/{folder}/{name}"
                    for name in entries[::-1]
                    if name.startswith(LAYER_COLUMN)
                ]
        self._committed = committed
        return {
            folder: committed[folder]
            for folder in sorted(committed)
            if before is None or _parse_batch_number(folder) < before
        }

    def _layers(self, before: int | None = None) -> dict[int, list[str]]:
        """Map each partition to its latest snapshot and subsequent change layers."""
        layers = defaultdict(list)
        for layer in chain(*self._folders(before).values()):
            partition, layer_type = layer.rpartition("=")[2].rsplit("-", 1)
            if layer_type == "snapshot":
                layers[int(partition)].clear()
            layers[int(partition)].append(layer)
        return layers

    def _stored(
        self, before: int | None, keys: DataFrame | None, exact: bool
    ) -> DataFrame:
        layers = self._layers(before)
        if keys is None or not layers:
            return self._scan(list(chain(*layers.values())))
        key_counts = dict(
            keys.groupBy(self._partition(self.divisor(keys))).count().collect()
        )
        pruned_df = self._scan(
            [layer for partition in key_counts for layer in layers[partition]]
        )
        n_keys = sum(key_counts.values())
        return (
            filter_by_keys(pruned_df, keys, n_keys)
            if exact or n_keys <= MAX_BROADCAST_KEYS
            else pruned_df
        )

    def _scan(self, layers: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*self.schema.fields, StructField(BATCH_COLUMN, LongType())]
        )
        return (
            self.spark.read.schema(schema).parquet(*layers)
            if layers
            else create_empty_df(self.spark, schema)
        )


def _parse_batch_number(folder: str) -> int:
    return int(folder.partition("-")[0])


def _count_change_layers(layers: Sequence[str]) -> int:
    return sum(layer.endswith("changes") for layer in layers)
