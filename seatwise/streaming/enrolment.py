"""Incremental extension of the announced assignment from the stream of CSV stage lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, when

from seatwise.design import SEED
from seatwise.operators.assignment import enrol_in_order, validate_units
from seatwise.operators.joins import join_on
from seatwise.operators.versions import earliest_row
from seatwise.plans.trial import ROSTER_INPUTS, Trial
from seatwise.sources.batch_table import BatchTable, summed
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.stage_lists import scan_stage_lists
from seatwise.sources.tables import read_table
from seatwise.streaming.feeds import backfill
from seatwise.workspace import materialize, run_concurrently

UNIT_KEYS = ["phase", "branch_code"]
STRATUM_KEYS = ["phase", "strata"]
MIN_ID = -(1 << 63)
STRATUM_SIZE_SCHEMA = "phase string, strata string, count long"
LISTED_STAGE_SCHEMA = "phase string, branch_code string, strata string, file_id long"
REJECTED_STAGE_SCHEMA = f"{LISTED_STAGE_SCHEMA}, taxi_park string, stage string, record string, reason string"


class LiveEnrolment:
    """The group assignment of each stage. Batch 0 holds the announced assignment, and later batches are append-only.

    Lists are enrolled in ascending ``file_id`` order. A list that arrives before a lower ID in the source is buffered
    until that ID arrives, so assignments do not depend on how the source files are ordered or split. Incoming lists
    are appended to ``queue``, and each batch records a watermark: the highest ID processed (``enrolled``) and the
    earliest batch with pending lists (``since``). The next batch reads only rows past that watermark.
    """

    source = "stage_files"

    def __init__(self, out: OutputFolder, trial: Trial, seed: int = SEED) -> None:
        self.out = out
        self.data_dir = trial.data_dir
        self.seed = seed
        spark, path = out.spark, out.table_path
        self.groups = BatchTable(
            spark,
            path("assignment"),
            f"{LISTED_STAGE_SCHEMA}, group string",
            bucket_by="branch_code",
        )
        self.sizes = BatchTable(
            spark,
            path("stratum_sizes"),
            STRATUM_SIZE_SCHEMA,
            summed(STRATUM_KEYS, ["count"]),
            "strata",
        )
        self.queue = BatchTable(
            spark, path("queue"), f"{LISTED_STAGE_SCHEMA}, batch long"
        )
        self.marks = BatchTable(spark, path("marks"), "enrolled long, since long")
        self._expected: DataFrame | None = None
        self._expected_up_to = MIN_ID
        self.set_aside = BatchTable(
            spark, out.path("reports", "set_aside"), REJECTED_STAGE_SCHEMA
        )
        if self.groups.last_batch() is None:
            self.groups.write(
                trial.assignment(seed).withColumn("file_id", lit(None).cast("long")), 0
            )
        self._count_in(0)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Quarantine malformed records and invalid stages, and enrol the lists that are not waiting on a lower ID."""
        stages, malformed = scan_stage_lists(batch)
        units, rejected = validate_units(stages.distinct(), "branch_code", ["file_id"])
        run_concurrently(
            self.out.spark,
            lambda: self._enrol(self._due(batch, units, batch_id + 1), batch_id + 1),
            lambda: self.set_aside.write(
                rejected.unionByName(malformed, allowMissingColumns=True), batch_id
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per stage, with the ``file_id`` that enrolled it (null for announced stages)."""
        return self.groups.read()

    def _due(self, batch: DataFrame, units: DataFrame, batch_id: int) -> DataFrame:
        # A placeholder row with a null branch code records a list's arrival, even if it has no valid stages.
        incoming = units.unionByName(batch.select("file_id"), allowMissingColumns=True)
        self.queue.write(
            incoming.withColumn("batch", lit(batch_id).cast("long")), batch_id
        )
        prev_batch_id = self.marks.last_batch(before=batch_id)
        watermark, start_batch = (
            self.marks.written_by(prev_batch_id).first()
            if prev_batch_id
            else (MIN_ID, batch_id)
        )
        file_id = col("file_id")
        pending = self.queue.written_by(start_batch, batch_id).filter(
            (file_id > watermark) | (col("batch") == batch_id)
        )
        max_id = pending.agg(coalesce(F.max(file_id), lit(MIN_ID))).first()[0]
        if self._expected is None or max_id > self._expected_up_to:
            watermark = self._list_source(watermark, pending)
        missing = self._expected.filter(
            (file_id > watermark) & (file_id < max_id)
        ).join(pending, "file_id", "left_anti")
        is_blocked = (file_id > lit(missing.agg(F.min(file_id)).first()[0])).eqNullSafe(
            True
        )
        next_watermark = pending.agg(
            greatest(F.max(when(~is_blocked, file_id)), lit(watermark)).alias(
                "enrolled"
            ),
            coalesce(F.min(when(is_blocked, col("batch"))), lit(batch_id + 1)).alias(
                "since"
            ),
        )
        self.marks.write(next_watermark, batch_id)
        return pending.filter(~is_blocked & isnotnull("branch_code")).drop("batch")

    def _list_source(self, watermark: int, pending: DataFrame) -> int:
        """Store the file IDs that are still expected and return the watermark, lowered if needed to precede them all.

        The source is fully scanned once per run. If higher IDs arrive later, only IDs above the watermark are listed.
        """
        ids = read_table(self.out.spark, self.data_dir, self.source).select("file_id")
        if self._expected is None:
            ids = ids.join(self.queue.read(), "file_id", "left_anti")
        else:
            ids = ids.filter(col("file_id") > watermark)
        self._expected = self.out.store(
            ids.union(pending.select("file_id")).distinct().sort("file_id"), "expected"
        )
        min_id, self._expected_up_to = (
            self._expected.agg(F.min("file_id"), F.max("file_id"))
            .fillna(watermark)
            .first()
        )
        return max(MIN_ID, min(watermark, min_id - 1))

    def _enrol(self, ready: DataFrame, batch_id: int) -> None:
        assigned = self.groups.read(before=batch_id, only=ready.select(UNIT_KEYS))
        new_units = materialize(
            join_on(
                earliest_row(ready, UNIT_KEYS, ["file_id"]),
                assigned,
                UNIT_KEYS,
                "left_anti",
            )
        )
        stratum_sizes = self.sizes.read(
            before=batch_id, only=new_units.select(STRATUM_KEYS).distinct()
        )
        self.groups.write(
            enrol_in_order(new_units, stratum_sizes, "file_id", self.seed), batch_id
        )
        self._count_in(batch_id)

    def _count_in(self, batch_id: int) -> None:
        self.sizes.write(
            self.groups.written_by(batch_id).groupBy(STRATUM_KEYS).count(), batch_id
        )


def stream_stage_enrolment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Extend the announced assignment as stage lists stream in, keeping half of each stratum in the treatment group.

    Each list's new stages are ranked by random draw and assigned to treatment until the stratum meets the quota for
    its new size. Existing assignments never change, and resubmitting a list is a no-op.
    """
    trial = Trial(spark, data_dir).require("stage_files", *ROSTER_INPUTS)
    return backfill(
        LiveEnrolment(OutputFolder(spark, out_dir).stream("enrolment"), trial, seed),
        data_dir,
    )
