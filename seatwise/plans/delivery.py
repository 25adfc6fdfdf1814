"""Each wave's output files and the steps that write them."""

from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seatwise.design import FLAT, LINKED, PILOT, WAVES, Wave
from seatwise.operators import pricing
from seatwise.operators.assignment import (
    assign_pilot,
    assign_stages,
    validate_pilot,
    validate_stages,
)
from seatwise.operators.rosters import (
    STAGE_COLUMNS,
    STAGE_ORDER,
    read_fare,
    read_window,
    with_pricing_columns,
)
from seatwise.plans.trial import PHASE_INPUTS, WORKBOOK_INPUTS, Trial, with_phase
from seatwise.sources import workbooks
from seatwise.sources.csv_files import read_csv, read_verbatim
from seatwise.sources.outputs import DISPLAY_HEADERS, OutputFolder
from seatwise.sources.schemas import (
    PAYMENT_INFO_SCHEMA,
    ROUTE_HOURLY_SCHEMA,
    STAGE_LIST_SCHEMA,
    TREATMENT_GROUPS_SCHEMA,
)
from seatwise.workspace import alongside, materialize, run_concurrently

ROUTE_HOURLY = "route_hourly"
MERGED_HOURLY = "merged_hourly"
STAGE_STRATA = "stage_strata"
PAYMENT_INFO = "payment_info"
TREATMENT_GROUPS = "treatment_groups"
PREPARED_FILES = (ROUTE_HOURLY, MERGED_HOURLY, STAGE_STRATA, PAYMENT_INFO)

JOINS = "joins"
UNUSABLE_OVERRIDES = "unusable_overrides"
PREPARATION_REPORTS = {FLAT: (JOINS,), LINKED: (JOINS, UNUSABLE_OVERRIDES)}

# Output column names for the priced route in waves that merge routes.
MERGED_COLUMN_NAMES = {"route_code": "route_code_2", "route_name": "route_name_2"}


def wave_layout(df: DataFrame, phase: str, linked_mergers: bool = False) -> DataFrame:
    """Filter a table of priced routes or stages to one wave and apply that wave's output column names."""
    wave_df = df.filter(col("phase") == phase).drop("phase")
    return (
        wave_df.withColumnsRenamed(MERGED_COLUMN_NAMES)
        if phase == FLAT or linked_mergers
        else wave_df
    )


def publish_waves(
    df: DataFrame, out: OutputFolder, name: str, order_by: tuple[str, ...] = ()
) -> None:
    """Split a table by its ``phase`` column and publish one output per wave."""
    run_concurrently(
        out.spark,
        *[
            partial(out.publish, wave_layout(df, phase), phase, name, order_by)
            for phase in WAVES
        ],
    )


def publish_route_hours(route_hours: DataFrame, phase: str, out: OutputFolder) -> None:
    """Publish a wave's route-hours, keeping the raw time window and dropping its parsed bounds."""
    out.publish(route_hours.drop("tstart", "tend"), phase, ROUTE_HOURLY)


def reload_route_hours(spark: SparkSession, path: str, phase: str) -> DataFrame:
    """Read either wave's published hourly file into a common schema, parsing fares and windows by that wave's rules."""
    route_hours = read_csv(spark, path, ROUTE_HOURLY_SCHEMA, DISPLAY_HEADERS)
    defaults = (
        {}
        if phase == FLAT
        else {merged: col(original) for original, merged in MERGED_COLUMN_NAMES.items()}
    )
    parsed = {
        "route_fare": read_fare("route_fare", phase),
        **read_window("treatment_window", phase),
    }
    return with_phase(route_hours.withColumns({**defaults, **parsed}), phase)


def publish_stages(
    trial: Trial, phase: str, out: OutputFolder, wave_name: str | None = None
) -> None:
    """Publish the sorted stage list used to randomize a wave, under ``wave_name`` (default: ``phase``)."""
    out.publish(
        trial.only(phase).stages().drop("phase"),
        wave_name or phase,
        STAGE_STRATA,
        STAGE_ORDER,
    )


def report_overrides(trial: Trial, out: OutputFolder, wave_name: str = LINKED) -> None:
    """Report the manual target overrides that are not applied."""
    out.report(
        pricing.unusable_overrides(trial.table("target_overrides")),
        wave_name,
        UNUSABLE_OVERRIDES,
    )


def load_workbooks(trial: Trial, wave: Wave, out: OutputFolder) -> Trial:
    """Return the trial with a wave's roster and statistics loaded from its latest workbooks, and report invalid files.

    Tables already overridden in ``trial.substitutes`` are skipped.
    """
    trial.require(*WORKBOOK_INPUTS[wave.layout])
    phase = wave.source_phase
    rosters = {wave.source_phase: wave.roster_sheets}
    blocks = materialize(
        workbooks.unpack_latest_uploads(
            trial.table("workbooks"), col("phase") == phase, rosters
        )
    )
    workbook_tables = workbooks.input_tables(blocks, phase, rosters, wave.mergers)
    sheets = {
        name: df
        for name, df in workbook_tables.items()
        if name not in trial.substitutes
    }
    # Store the sheets as tables so that Spark has size statistics for join planning.
    *tables, _ = run_concurrently(
        trial.spark,
        *[partial(out.store, df, f"{wave.name}_{name}") for name, df in sheets.items()],
        lambda: out.report(
            workbooks.faulty_uploads(blocks, rosters), wave.name, "faulty_workbooks"
        ),
    )
    return trial.using(**dict(zip(sheets, tables)))


def prepare_named_wave(
    trial: Trial, wave: Wave, out: OutputFolder, keep: Collection[str] = ()
) -> DataFrame:
    """Run ``prepare_wave`` under the wave's name, using the statistics of its source phase."""
    stats = (
        trial.table("hourly_stats")
        .filter(col("phase") == wave.source_phase)
        .withColumn("phase", lit(wave.layout))
    )
    trial = replace(trial, linked_mergers=wave.mergers).using(hourly_stats=stats)
    return prepare_wave(trial, wave.layout, out, keep, wave.name)


def read_published_payments(wave_name: str, out: OutputFolder) -> DataFrame:
    """Read a wave's published payment sheet verbatim, with the priced route as ``route_code`` and ``route_name``."""
    return read_verbatim(
        out.spark, out.path(wave_name, PAYMENT_INFO), PAYMENT_INFO_SCHEMA
    )


def read_published_groups(wave_name: str, out: OutputFolder) -> DataFrame:
    """Read a wave's published treatment groups verbatim."""
    return read_verbatim(
        out.spark, out.path(wave_name, TREATMENT_GROUPS), TREATMENT_GROUPS_SCHEMA
    )


def prepare_wave(
    trial: Trial,
    phase: str,
    out: OutputFolder,
    keep: Collection[str] = (),
    wave_name: str | None = None,
) -> DataFrame:
    """Write a wave's reports and four output files, skipping those in ``keep``, and return its payment sheet.

    The wave follows the rules of ``phase`` and is published under ``wave_name`` (default: ``phase``). The roster and
    statistics are joined once. Each table is published in the background while the next one is derived from it.
    """
    trial, wave_name = (
        trial.only(phase).require(*PHASE_INPUTS[phase]),
        wave_name or phase,
    )
    to_wave_layout = partial(
        wave_layout, phase=phase, linked_mergers=trial.linked_mergers
    )
    route_hours, overrides = trial.route_hours(phase), trial.overrides()
    with alongside(trial.spark) as submit:

        def submit_write(output_name: str, write: Callable[[], None]) -> None:
            if output_name not in keep:
                submit(write)

        submit_write(STAGE_STRATA, lambda: publish_stages(trial, phase, out, wave_name))
        submit_write(
            JOINS,
            lambda: out.report(trial.join_counts(phase, wave_name), wave_name, JOINS),
        )
        if phase == LINKED:
            submit_write(
                UNUSABLE_OVERRIDES, lambda: report_overrides(trial, out, wave_name)
            )

        route_hours = materialize(route_hours)
        submit_write(
            ROUTE_HOURLY, lambda: publish_route_hours(route_hours, wave_name, out)
        )

        pooled = pricing.pool_route_hours(
            with_phase(with_pricing_columns(route_hours, phase, trial.corrected), phase)
        )
        merged = materialize(pricing.merged_hours(pooled, overrides, trial.rule))
        submit_write(
            MERGED_HOURLY,
            lambda: out.publish(
                to_wave_layout(merged).drop("tstart", "tend"), wave_name, MERGED_HOURLY
            ),
        )

        payment_sheet = materialize(
            to_wave_layout(pricing.payment_sheet(pricing.payments(merged)))
        )
        submit_write(
            PAYMENT_INFO, lambda: out.publish(payment_sheet, wave_name, PAYMENT_INFO)
        )
    return payment_sheet


def randomize_wave(phase: str, out: OutputFolder, seed: int) -> DataFrame:
    """Assign a wave's published stages to treatment groups, publish the assignments and report rejected rows."""
    stages = read_verbatim(out.spark, out.path(phase, STAGE_STRATA), STAGE_LIST_SCHEMA)
    accepted, rejected = validate_stages(with_phase(stages, phase))
    assigned, _ = run_concurrently(
        out.spark,
        lambda: materialize(assign_stages(accepted, seed)),
        lambda: out.report(rejected, phase, "rejected_stages"),
    )
    out.publish(assigned.select(*STAGE_COLUMNS, "group"), phase, TREATMENT_GROUPS)
    return assigned


def randomize_pilot(pilot_strata: DataFrame, out: OutputFolder, seed: int) -> DataFrame:
    """Assign pilot stages (keyed by name only) to treatment groups, publish the groups and report rejected rows."""
    accepted, rejected = validate_pilot(pilot_strata)
    assigned, _ = run_concurrently(
        out.spark,
        lambda: materialize(assign_pilot(accepted, seed)),
        lambda: out.report(rejected, PILOT, "rejected_stages"),
    )
    out.publish(assigned.select("stage", "stratum", "group"), PILOT, TREATMENT_GROUPS)
    return assigned
