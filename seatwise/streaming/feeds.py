"""Streaming ingestion of an input table's files into a live table.

The source is always streamed in place, regardless of size or layout. Spark limits each micro-batch to a number of
bytes, and a single Parquet file that exceeds the limit is ingested in several parts.

Spark tracks files by path and never rereads them, so each file's size and modification time are also recorded. If a
file was overwritten in place, the stream starts a new checkpoint *generation* that ingests only unseen file versions.
"""

import math
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from seatwise.operators.joins import filter_by_keys
from seatwise.sources.batch_table import BatchTable
from seatwise.sources.folders import folder_entries
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.schemas import INPUT_SCHEMAS
from seatwise.sources.tables import read_table, table_files

MAX_BATCH_BYTES_SETTING = "spark.seatwise.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 256 << 30
# Even for a small source, a backfill checkpoints its progress roughly this many times.
BACKFILL_BATCHES = 3

# A part's batch ID encodes its generation, its micro-batch ID and its index within that micro-batch.
MAX_PARTS = 10**3
MAX_MICRO_BATCHES = 10**9

FILE_VERSION_KEYS = ["source_file", "source_version"]
FILE_VERSION_SCHEMA = "source_file string, source_version string"
# ``load`` is the file size divided by the size of a full batch.
INGESTED_FILES_SCHEMA = f"{FILE_VERSION_SCHEMA}, load double, n_rows long"


class LiveTable(Protocol):
    """A persisted result that is updated incrementally from batches of its ``source`` table."""

    source: str
    out: OutputFolder

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Ingest a batch whose rows include ``source_file`` and ``source_version`` columns.

        A failure at any point causes a retry with the same batch. Rows repeated in a later version of a file must not
        be double-counted.
        """

    def read(self) -> DataFrame:
        """Return the result of all batches ingested so far."""


def read_input_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream the Parquet files that land under ``path``, using the input table's declared schema."""
    return (
        _build_stream_reader(spark, _get_max_batch_bytes(spark))
        .schema(INPUT_SCHEMAS[table])
        .parquet(path)
    )


def build_stream_writer(stream: DataFrame, live_table: LiveTable) -> DataStreamWriter:
    """Build a checkpointed writer from a file stream to ``live_table``. The caller sets a trigger and starts it."""
    state = _FileIngestionState(live_table)
    return state.writer(
        stream, state.generation(), _get_max_batch_bytes(live_table.out.spark)
    )


def backfill(
    live_table: LiveTable, data_dir: str, batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Stream all unprocessed source data into ``live_table`` and return the result.

    Ingests new files and new rows in rewritten files. Rows deleted from the source remain in the result.
    """
    spark = live_table.out.spark
    state = _FileIngestionState(live_table)
    files = _with_file_metadata(table_files(spark, data_dir, live_table.source))
    n_bytes = files.agg(F.sum("source_bytes")).first()[0] or 1
    batch_bytes = min(_get_max_batch_bytes(spark), math.ceil(n_bytes / batches))
    stream = read_table(
        spark,
        data_dir,
        live_table.source,
        reader=_build_stream_reader(spark, batch_bytes),
    )

    def process_available_files(generation: int) -> None:
        state.writer(stream, generation, batch_bytes).trigger(
            availableNow=True
        ).start().awaitTermination()

    state.note_new_files(files)
    process_available_files(state.generation())
    if not files.join(state.known_versions(), FILE_VERSION_KEYS, "left_anti").isEmpty():
        process_available_files(state.generation() + 1)
    return live_table.read()


class _FileIngestionState:
    """Tracks a live table's ingested file versions (``absorbed``) and each file's first-seen version (``listed``)."""

    def __init__(self, live_table: LiveTable) -> None:
        self.live, out = live_table, live_table.out
        self.listed = BatchTable(
            out.spark, out.path("files", "listed"), FILE_VERSION_SCHEMA
        )
        self.absorbed = BatchTable(
            out.spark, out.path("files", "absorbed"), INGESTED_FILES_SCHEMA
        )

    def generation(self) -> int:
        return max(
            map(
                int, folder_entries(self.live.out.spark, self.live.out.path("progress"))
            ),
            default=0,
        )

    def known_versions(self) -> DataFrame:
        return self.listed.read().union(self.absorbed.read().select(FILE_VERSION_KEYS))

    def note_new_files(self, files: DataFrame) -> None:
        """Record newly discovered files, since a file with no rows would never appear in ``absorbed``."""
        new_files = files.join(self.known_versions(), "source_file", "left_anti")
        self.listed.write(new_files, (self.listed.last_batch() or 0) + 1)

    def writer(
        self, stream: DataFrame, generation: int, batch_bytes: int
    ) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            first_part_id = (generation * MAX_MICRO_BATCHES + batch_id) * MAX_PARTS
            versions = batch.groupBy(FILE_VERSION_KEYS).agg(
                (F.max("source_bytes") / batch_bytes).alias("load"),
                (F.max("source_row") + 1).alias("n_rows"),
            )
            if generation:
                versions = versions.join(
                    self.absorbed.read(before=first_part_id),
                    FILE_VERSION_KEYS,
                    "left_anti",
                )
            # Persist the file versions first so that a retry splits the batch into the same parts.
            self.absorbed.write(versions, first_part_id)
            versions = self.absorbed.written_by(first_part_id)
            n_files, load, n_rows = (
                versions.agg(count("*"), F.sum("load"), F.max("n_rows"))
                .fillna(0)
                .first()
            )
            rows = (
                filter_by_keys(batch, versions.select("source_file"), n_files)
                if generation
                else batch
            )
            n_parts = min(math.ceil(round(load, 9)), n_rows, MAX_PARTS) or min(
                n_files, 1
            )
            for part in range(n_parts):
                self.live.absorb(
                    rows.filter(f"source_row * {n_parts} DIV {n_rows} = {part}"),
                    first_part_id + part,
                )

        checkpoint = self.live.out.path("progress", str(generation))
        return (
            _with_file_metadata(stream)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
        )


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES)))


def _build_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest one, which could skip files copied in late.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the source file's path, version and size, and the row index (Parquet only; 0 for other formats)."""
    has_row_index = "row_index" in df.select("_metadata").schema[0].dataType.names
    return df.selectExpr(
        "*",
        "_metadata.file_path AS source_file",
        "concat_ws('@', _metadata.file_size, unix_millis(_metadata.file_modification_time)) AS source_version",
        "_metadata.file_size AS source_bytes",
        f"{'_metadata.row_index' if has_row_index else '0L'} AS source_row",
    )
