"""Incremental updates to the flat wave's payment sheet from the stream of roster edits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType, StructField, StructType

from seatwise.design import FLAT
from seatwise.operators import edits
from seatwise.operators.joins import join_on
from seatwise.plans.delivery import wave_layout
from seatwise.plans.revisions import open_roster
from seatwise.plans.trial import PHASE_INPUTS, Trial
from seatwise.sources.batch_table import BatchTable, replaced
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.schemas import INPUT_SCHEMAS
from seatwise.streaming.feeds import backfill
from seatwise.workspace import materialize, run_concurrently

# Rows with ``offered`` = false are tombstones: they mark a route code as repriced, so one with no hours left is removed.
STORED_SHEET_SCHEMA = (
    "park_name string, branch_code string, stage string, strata string, route_code_2 string, route_name_2 string, "
    "tstart string, tend string, target_freq_route double, max_route_fare double, paid_seats long, "
    "payment_value double, offered boolean"
)
REJECTED_EDITS_SCHEMA = StructType(
    [*INPUT_SCHEMAS["roster_edits"].fields, StructField("reason", StringType())]
)


class LivePaymentSheet:
    """The persisted roster and its payment sheet. A batch reprices only the pricing codes that a route left or joined.

    Batch 0 of each table holds the state before any edits, so stream batch n is stored as n + 1. ``members`` indexes
    every route ever priced under a code, so a merged route's members can be found without a full roster scan.
    """

    source = "roster_edits"

    def __init__(self, out: OutputFolder, trial: Trial) -> None:
        self.out, self.trial = out, trial.only(FLAT)
        spark = out.spark
        path = out.table_path
        key = "route_code_2"
        self.sheet = BatchTable(
            spark, path("payment_info"), STORED_SHEET_SCHEMA, replaced([key]), key
        )
        self.members = BatchTable(
            spark, path("members"), f"{key} string, route_code string", bucket_by=key
        )
        self.stats = BatchTable(
            spark,
            path("hourly_stats"),
            INPUT_SCHEMAS["hourly_stats"],
            bucket_by="route_code",
        )
        self.rejected = BatchTable(
            spark, out.path("reports", "rejected_edits"), REJECTED_EDITS_SCHEMA
        )
        self.roster, *_ = run_concurrently(
            spark,
            lambda: open_roster(trial, out),
            lambda: self.members.write(
                trial.table("route_roster").select(_pricing_route_code(), "route_code"),
                0,
            ),
            lambda: self.stats.write(
                trial.table("hourly_stats").filter(col("phase") == FLAT), 0
            ),
            self._open_sheet,
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Quarantine invalid edits, merge valid ones into the roster and reprice the affected routes."""
        latest_edits, rejected = edits.validate_edits(batch)
        run_concurrently(
            self.out.spark,
            lambda: self._apply(latest_edits, batch_id + 1),
            lambda: self.rejected.write(rejected, batch_id),
        )

    def read(self) -> DataFrame:
        """Return one row per priced route and time window."""
        return self.sheet.read().filter("offered").drop("offered")

    def _open_sheet(self) -> None:
        if self.sheet.last_batch() is None:
            self.sheet.write(_build_offers(self.trial), 0)

    def _apply(self, latest_edits: DataFrame, batch_id: int) -> None:
        latest_edits = materialize(latest_edits)
        existing = self.roster.read(
            before=batch_id, only=latest_edits.select("route_code")
        )
        self.roster.write(edits.filter_newer_edits(latest_edits, existing), batch_id)
        applied = self.roster.written_by(batch_id)
        superseded = self.roster.read(
            before=batch_id, only=applied.select("route_code")
        )
        affected_codes, _ = run_concurrently(
            self.out.spark,
            lambda: materialize(
                superseded.union(applied).select(_pricing_route_code()).distinct()
            ),
            lambda: self.members.write(
                applied.select(_pricing_route_code(), "route_code"), batch_id
            ),
        )
        candidates = self.roster.read(
            only=self.members.read(only=affected_codes).select("route_code")
        )
        routes = edits.drop_deleted_routes(candidates).withColumn(
            "route_code_2", _pricing_route_code()
        )
        members = materialize(
            join_on(routes, affected_codes, ["route_code_2"], "left_semi")
        )
        stats = self.stats.read(only=members.select("route_code"))
        offers = _build_offers(
            self.trial.using(route_roster=members, hourly_stats=stats)
        )
        tombstones = affected_codes.withColumn("offered", lit(False))
        self.sheet.write(
            offers.unionByName(tombstones, allowMissingColumns=True), batch_id
        )


def _pricing_route_code() -> Column:
    return coalesce("route_code_2", "route_code").alias("route_code_2")


def _build_offers(trial: Trial) -> DataFrame:
    return wave_layout(trial.payment_sheet(), FLAT).withColumn("offered", lit(True))


def stream_roster_reprice(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the flat wave's payment sheet as roster edits stream in.

    When a route joins or leaves a merged route, the other members are repriced too. Duplicate edits, and edits that
    arrive after a newer one, are ignored.
    """
    out = OutputFolder(spark, out_dir).stream("payment_sheet")
    trial = Trial(spark, data_dir).require("roster_edits", *PHASE_INPUTS[FLAT])
    return backfill(LivePaymentSheet(out, trial), data_dir)
