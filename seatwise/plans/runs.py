"""End-to-end pipelines for individual waves, and a resumable pipeline for the full trial."""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seatwise.design import (
    FLAT,
    LINKED,
    PHASES,
    PILOT,
    SEED,
    TRIAL_RULE,
    WAVES,
    PricingRule,
    Wave,
)
from seatwise.operators.summaries import (
    ROUTE_LABELS,
    estimate_distinct_headways,
    summarize_hours,
)
from seatwise.plans import delivery
from seatwise.plans.delivery import PAYMENT_INFO, PREPARED_FILES, TREATMENT_GROUPS
from seatwise.plans.fieldwork import store_departures
from seatwise.plans.trial import MANUAL_INPUTS, PHASE_INPUTS, ROSTER_INPUTS, Trial
from seatwise.sources.csv_files import count_records
from seatwise.sources.outputs import OutputFolder
from seatwise.workspace import alongside, materialize, run_concurrently

RUN_SETTINGS = "run_settings"


def flat_phase_prepare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: PricingRule = TRIAL_RULE,
) -> DataFrame:
    """Prepare the flat-roster wave: write its four files and return the seats to buy per route, with their cost.

    The result is the payment sheet, with one row per priced route and window. Matched and unmatched row counts for
    the roster-to-statistics join are reported alongside the files.
    """
    return delivery.prepare_wave(
        Trial(spark, data_dir, rule=rule), FLAT, OutputFolder(spark, out_dir)
    )


def linked_phase_prepare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: PricingRule = TRIAL_RULE,
) -> DataFrame:
    """Prepare the linked-roster wave with manual target overrides: write its four files and return its payments.

    The result is the payment sheet, with one row per route, stage and window. Join counts and overrides
    that could not be applied are reported alongside the files.
    """
    return delivery.prepare_wave(
        Trial(spark, data_dir, rule=rule), LINKED, OutputFolder(spark, out_dir)
    )


def linked_phase_with_mergers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    route_list: DataFrame | None = None,
) -> DataFrame:
    """Prepare the linked-roster wave, pricing routes that share a ``route_code_2`` as one merged route.

    The route sheet, whether stored or passed as ``route_list``, must have ``route_code_2`` and ``route_name_2``; nulls
    fall back to the route's own code and name. Inclusion, stage and fare are still determined per original route, and
    target overrides must reference the merged code.
    """
    trial = Trial(spark, data_dir, linked_mergers=True)
    if route_list is not None:
        trial = trial.using(route_list=route_list)
    return delivery.prepare_wave(trial, LINKED, OutputFolder(spark, out_dir))


def flat_phase_from_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare the flat-roster wave directly from the parks' uploaded workbooks.

    Uses the latest upload for each path and combines the sheets from all parks. Invalid files are reported
    without failing the run.
    """
    return _prepare_from_workbooks(
        Trial(spark, data_dir), FLAT, OutputFolder(spark, out_dir)
    )


def linked_phase_from_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare the linked-roster wave directly from the parks' uploaded workbooks.

    Each roster workbook contains a stage sheet and a route sheet. Excluded queues and target overrides are still read
    from their input tables.
    """
    return _prepare_from_workbooks(
        Trial(spark, data_dir), LINKED, OutputFolder(spark, out_dir)
    )


def _prepare_from_workbooks(trial: Trial, phase: str, out: OutputFolder) -> DataFrame:
    return delivery.prepare_wave(
        delivery.load_workbooks(trial, Wave(phase, phase), out), phase, out
    )


def payment_from_departures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: PricingRule = TRIAL_RULE,
) -> DataFrame:
    """Price both waves from raw departures: by default, the seats needed to halve each route's headway and their cost.

    Departures are validated once and stored. Hourly aggregates of the accepted records replace the baseline
    statistics, rejected records are reported, and each wave's payment sheet is published.
    """
    trial = Trial(spark, data_dir, rule=rule).require(
        "departures", *ROSTER_INPUTS, *MANUAL_INPUTS
    )
    out = OutputFolder(spark, out_dir)
    valid_df, rejected_df = store_departures(trial.table("departures"), out)
    with alongside(spark) as submit:
        submit(
            lambda: out.report(rejected_df.drop(*ROUTE_LABELS), "rejected_departures")
        )
        hourly_df = out.store(
            summarize_hours(valid_df, estimate_distinct_headways(valid_df)),
            "hourly_stats",
            ["phase"],
        )
        payments_df = materialize(trial.using(hourly_stats=hourly_df).payment_sheet())
        delivery.publish_waves(payments_df, out, PAYMENT_INFO)
    return payments_df


def run_trial(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    phases: Sequence[str] = PHASES,
    seed: int = SEED,
    stop_after_preparing: str | None = None,
) -> DataFrame:
    """Prepare and randomize the given phases, and return the record count of each output file.

    Set ``stop_after_preparing`` to a wave to skip its randomization and all later phases, so its stage list can be
    reviewed first. Rerunning with the same ``out_dir`` after a stop or failure keeps completed outputs and
    writes only the missing ones.
    """
    trial = Trial(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    if not phases or not set(phases) <= set(PHASES):
        raise ValueError(f"phases must be among {PHASES}, not {phases}")
    phases = [phase for phase in PHASES if phase in phases]
    if stop_after_preparing not in (None, *set(phases) & set(WAVES)):
        raise ValueError(f"{stop_after_preparing} is not a wave that this run prepares")
    _initialize_run(trial, out, phases, seed)

    def run_phase(phase: str) -> list[str]:
        if phase != PILOT:
            _prepare(trial, out, phase)
        if phase != stop_after_preparing:
            _randomize(trial, out, phase, seed)
        return [out.path(phase, name) for name in out.finished(phase)]

    phases_to_run = (
        phases[: phases.index(stop_after_preparing) + 1]
        if stop_after_preparing
        else phases
    )
    output_paths = run_concurrently(
        spark, *[partial(run_phase, phase) for phase in phases_to_run]
    )
    return count_records(spark, list(chain(*output_paths))).selectExpr(
        "split_part(folder, '/', -2) AS phase",
        "split_part(folder, '/', -1) AS output",
        "n_rows",
    )


def trial_run_resumable(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Run the full trial in two steps: stop after preparing the flat wave, then resume from the stored outputs."""
    out_dir = OutputFolder(spark, out_dir).root
    run_trial(spark, data_dir, out_dir, seed=seed, stop_after_preparing=FLAT)
    return run_trial(spark, data_dir, out_dir, seed=seed)


def _initialize_run(
    trial: Trial, out: OutputFolder, phases: Sequence[str], seed: int
) -> None:
    """Validate inputs before any write, then save the run settings or check that they match the existing run."""
    trial.require(*[name for phase in phases for name in PHASE_INPUTS[phase]])
    settings = f"seed {seed} on {str(trial.data_dir).rstrip('/')}"
    if RUN_SETTINGS not in out.finished("tables"):
        out.store(
            trial.spark.range(1, numPartitions=1).select(
                lit(settings).alias("settings")
            ),
            RUN_SETTINGS,
        )
        return
    stored_settings = (
        trial.spark.read.schema("settings string")
        .parquet(out.table_path(RUN_SETTINGS))
        .first()
        .settings
    )
    if stored_settings != settings:
        raise ValueError(
            f"{out.root} holds a run with {stored_settings}; it cannot be resumed with {settings}"
        )


def _prepare(trial: Trial, out: OutputFolder, phase: str) -> None:
    completed_outputs = {*out.finished(phase), *out.finished("reports", phase)}
    if not completed_outputs >= {*PREPARED_FILES, *delivery.PREPARATION_REPORTS[phase]}:
        delivery.prepare_wave(trial, phase, out, keep=completed_outputs)


def _randomize(trial: Trial, out: OutputFolder, phase: str, seed: int) -> None:
    if TREATMENT_GROUPS in out.finished(phase):
        return
    if phase == PILOT:
        delivery.randomize_pilot(trial.table("pilot_strata"), out, seed)
    else:
        delivery.randomize_wave(phase, out, seed)
