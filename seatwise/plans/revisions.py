"""Jobs that propagate flat roster edits to prices and treatment assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from seatwise.design import FLAT, SEED
from seatwise.operators import edits
from seatwise.operators.assignment import assign_stages
from seatwise.operators.offers import changed_offers
from seatwise.plans.delivery import wave_layout
from seatwise.plans.trial import Trial
from seatwise.sources.batch_table import BatchTable
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.schemas import INPUT_SCHEMAS, ROUTE_ROSTER_SCHEMA
from seatwise.workspace import materialize, run_concurrently

VERSIONED_ROSTER_SCHEMA = StructType(
    ROUTE_ROSTER_SCHEMA.fields
    + [
        INPUT_SCHEMAS["roster_edits"][name]
        for name in ("edit_id", "edited_at", "edit_kind")
    ]
)
ANNOUNCED_GROUPS_SCHEMA = (
    "branch_code string, strata string, batch int, group string, seed long"
)


def open_roster(
    trial: Trial, out: OutputFolder, table_name: str = "route_roster"
) -> BatchTable:
    """Open the flat roster table, writing the initial snapshot as batch 0 if that batch does not exist."""
    roster = BatchTable(
        trial.spark,
        out.table_path(table_name),
        VERSIONED_ROSTER_SCHEMA,
        edits.resolve_edits,
        "route_code",
    )
    roster.write(edits.add_empty_edit_metadata(trial.table("route_roster")), 0)
    return roster


def roster_edits_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving, duplicate and conflicting edits into the stored flat roster, and return it.

    The latest edit per route by event time wins, regardless of arrival order; ``edit_id`` identifies it. The merge
    is committed atomically, and edits with a missing route or unknown kind are reported.
    """
    trial = Trial(spark, data_dir).require("route_roster", "roster_edits")
    out = OutputFolder(spark, out_dir)
    latest_edits_df, rejected_df = edits.validate_edits(trial.table("roster_edits"))
    roster, _ = run_concurrently(
        spark,
        lambda: open_roster(trial, out),
        lambda: out.report(rejected_df, "rejected_edits"),
    )
    roster.write(
        edits.filter_newer_edits(latest_edits_df, roster.read()),
        roster.last_batch() + 1,
    )
    return edits.drop_deleted_routes(roster.read())


def reprice_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the priced routes whose offer must be issued, withdrawn or updated after roster edits.

    Offers are compared on fare, seats, windows and targets. Changes to only the name or stratum are ignored.
    """
    trial = Trial(spark, data_dir).only(FLAT)
    old_payments_df, new_payments_df = run_concurrently(
        spark, trial.payments, _with_roster_edits(trial).payments
    )
    return wave_layout(changed_offers(old_payments_df, new_payments_df), FLAT)


def assignment_extend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Randomize stages added to the flat wave by roster edits, preserving all announced assignments.

    The initial assignment is stored as ``batch`` 1. New stages are randomized separately as the next batch.
    """
    trial = Trial(spark, data_dir).only(FLAT)
    out = OutputFolder(spark, out_dir)
    assignment_table = BatchTable(
        spark, out.table_path("announced_groups"), ANNOUNCED_GROUPS_SCHEMA
    )
    initial_units = trial.units()
    updated_units = _with_roster_edits(trial).units()

    def write_assignments() -> None:
        assignment_table.write(_randomize_batch(initial_units.accepted, 1, seed), 1)
        extend_assignment(assignment_table, updated_units.accepted, seed)

    run_concurrently(
        spark,
        write_assignments,
        lambda: out.report(initial_units.rejected, FLAT, "rejected_stages"),
        lambda: out.report(updated_units.rejected, FLAT, "rejected_stages_after_edits"),
    )
    return assignment_table.read().drop("seed")


def extend_assignment(
    assignment_table: BatchTable, units_df: DataFrame, seed: int = SEED
) -> None:
    """Randomize only the unassigned stages in ``units_df`` and append them as the next batch."""
    unassigned_df = materialize(
        units_df.join(assignment_table.read(), "branch_code", "left_anti")
    )
    if not unassigned_df.isEmpty():
        batch_id = (assignment_table.last_batch() or 0) + 1
        assignment_table.write(
            _randomize_batch(unassigned_df, batch_id, seed), batch_id
        )


def _randomize_batch(units_df: DataFrame, batch_id: int, seed: int) -> DataFrame:
    """Randomize one batch, using the published seed for batch 1 and incrementing it for each later batch."""
    return assign_stages(units_df, seed + batch_id - 1).withColumn(
        "batch", lit(batch_id)
    )


def _with_roster_edits(trial: Trial) -> Trial:
    return trial.using(
        route_roster=edits.apply_edits(
            trial.table("route_roster"), trial.table("roster_edits")
        )
    )
