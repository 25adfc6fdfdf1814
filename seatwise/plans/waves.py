"""End-to-end pipelines for named waves: from input tables or uploaded workbooks to prices and group assignments."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from seatwise.design import (
    FLAT,
    LINKED,
    SEED,
    TRIAL_RULE,
    TRIAL_WAVES,
    PricingRule,
    Wave,
)
from seatwise.operators.edits import apply_edits
from seatwise.operators.rosters import STAGE_COLUMNS
from seatwise.plans import delivery
from seatwise.plans.fieldwork import hourly_summary
from seatwise.plans.trial import (
    MANUAL_INPUTS,
    PHASE_INPUTS,
    ROSTER_INPUTS,
    WORKBOOK_INPUTS,
    Trial,
    union_by_name,
    with_phase,
)
from seatwise.sources.folders import delete_scratch_on_exit, folder_entries
from seatwise.sources.outputs import OutputFolder
from seatwise.workspace import materialize, run_concurrently

FURTHER_WAVES = (
    Wave("phase4", FLAT, filed_under=FLAT),
    Wave("phase5", LINKED, filed_under=LINKED),
)


def run_wave(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    wave: Wave,
    seed: int = SEED,
    rule: PricingRule = TRIAL_RULE,
    inputs: Mapping[str, DataFrame] | None = None,
    from_workbooks: bool = False,
    stop_before_draw: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Prepare and randomize a named wave, and return its payment sheet with each stage's group.

    The roster and statistics are read from tables or ``from_workbooks``; ``inputs`` overrides either by name. All inputs
    are validated before anything is written. The wave's five files and its reports overwrite its previous outputs.

    ``stop_before_draw`` leaves the groups null so the stage list can be reviewed first. After such a stop or a failure,
    ``resume`` reuses that run's completed outputs and computes the rest. Resuming with different settings raises an error.
    """
    trial = Trial(spark, data_dir, rule=rule, linked_mergers=wave.mergers).using(
        **(inputs or {})
    )
    trial.require(
        *(WORKBOOK_INPUTS if from_workbooks else PHASE_INPUTS)[wave.layout],
        *trial.substitutes,
    )
    out = OutputFolder(spark, out_dir)
    sources = ", ".join(
        [*sorted(trial.substitutes), "workbooks" if from_workbooks else "tables"]
    )
    completed = _initialize_run(
        out,
        wave.name,
        f"{wave}, {rule}, seed {seed}, {sources} of {str(data_dir).rstrip('/')}",
        resume,
    )
    if completed >= {
        *delivery.PREPARED_FILES,
        *delivery.PREPARATION_REPORTS[wave.layout],
    }:
        sheet_df = materialize(delivery.read_published_payments(wave.name, out))
    else:
        trial = delivery.load_workbooks(trial, wave, out) if from_workbooks else trial
        sheet_df = delivery.prepare_named_wave(trial, wave, out, completed)
    offers_df = with_phase(sheet_df, wave.name).withColumnsRenamed(
        {new: old for old, new in delivery.MERGED_COLUMN_NAMES.items()}
    )
    if delivery.TREATMENT_GROUPS in completed:
        assigned_df = materialize(delivery.read_published_groups(wave.name, out))
    elif stop_before_draw:
        return offers_df.withColumn("group", lit(None).cast("string"))
    else:
        assigned_df = delivery.randomize_wave(wave.name, out, seed)
    return offers_df.join(
        assigned_df.select("branch_code", "group"), "branch_code", "left"
    ).select(*offers_df.columns, "group")


def further_waves_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    waves: Sequence[Wave] = FURTHER_WAVES,
) -> DataFrame:
    """Run additional waves, priced from the new survey and edited rosters, and return their offers and groups."""
    _validate_wave_names(waves)
    trial = Trial(spark, data_dir).require(
        "departures", "roster_edits", *ROSTER_INPUTS, *MANUAL_INPUTS
    )
    hourly_df, roster_df = run_concurrently(
        spark,
        lambda: _survey_statistics(spark, data_dir, waves),
        lambda: materialize(
            apply_edits(trial.table("route_roster"), trial.table("roster_edits"))
        ),
    )
    inputs = {"hourly_stats": hourly_df, "route_roster": roster_df}
    root = OutputFolder(spark, out_dir).root
    run = partial(run_wave, spark, data_dir, root, seed=seed, inputs=inputs)
    return union_by_name(
        run_concurrently(spark, *[partial(run, wave=wave) for wave in waves])
    )


def trial_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    waves: Sequence[Wave] = TRIAL_WAVES,
) -> DataFrame:
    """Build each wave's five files from the uploaded workbooks, and return every stage's group and hourly cost.

    Strata span files. Invalid workbooks and stages with a null or duplicate code are reported without failing the run.
    """
    _validate_wave_names(waves)
    trial = Trial(spark, data_dir).require(
        *[name for wave in waves for name in WORKBOOK_INPUTS[wave.layout]]
    )
    out = OutputFolder(spark, out_dir)

    def process_wave(wave: Wave) -> DataFrame:
        sheet_df = delivery.prepare_named_wave(
            delivery.load_workbooks(trial, wave, out), wave, out
        )
        assigned_df = delivery.randomize_wave(wave.name, out, seed)
        costs_df = sheet_df.groupBy("branch_code").agg(
            count("*").alias("n_payment_rows"),
            F.sum("payment_value").alias("hourly_cost"),
        )
        return (
            assigned_df.join(costs_df, "branch_code", "left")
            .select(
                "phase",
                *STAGE_COLUMNS,
                "stratum_size",
                "group",
                "n_payment_rows",
                "hourly_cost",
            )
            .fillna(0)
        )

    return union_by_name(
        run_concurrently(spark, *[partial(process_wave, wave) for wave in waves])
    )


def _survey_statistics(
    spark: SparkSession, data_dir: str, waves: Sequence[Wave]
) -> DataFrame:
    """Materialize the hourly summary as a Parquet scratch table, so each wave reads only its own partition and columns."""
    scratch = OutputFolder(spark)
    phase_filter = col("phase").isin([wave.source_phase for wave in waves])
    hourly_df = scratch.store(
        hourly_summary(spark, data_dir).filter(phase_filter), "hourly_stats", ["phase"]
    )
    delete_scratch_on_exit(spark, scratch.root)
    return hourly_df


def _initialize_run(
    out: OutputFolder, wave_name: str, settings: str, resume: bool
) -> set[str]:
    """Start or resume a wave's run and return the names of its completed files and reports (empty for a new run).

    A new run records its settings and fingerprints existing outputs by part file name, which changes on every write.
    If the run is interrupted, this prevents stale groups or prices from being mistaken for its own output.
    """
    fingerprints = {
        f"{output}/{folder_entries(out.spark, out.path(*folder, output))[-1]}": output
        for folder in ([wave_name], ["reports", wave_name])
        for output in out.finished(*folder)
    }
    run_table = f"{wave_name}_run"
    if not (resume and run_table in out.finished("tables")):
        fingerprints_col = lit(list(fingerprints)).cast("array<string>").alias("found")
        out.store(
            out.spark.range(1, numPartitions=1).select(
                lit(settings).alias("settings"), fingerprints_col
            ),
            run_table,
        )
        return set()
    saved_run = (
        out.spark.read.schema("settings string, found array<string>")
        .parquet(out.table_path(run_table))
        .first()
    )
    if saved_run.settings != settings:
        raise ValueError(
            f"{out.root} holds a run with {saved_run.settings}; it cannot be resumed with {settings}"
        )
    return {
        output
        for fingerprint, output in fingerprints.items()
        if fingerprint not in saved_run.found
    }


def _validate_wave_names(waves: Sequence[Wave]) -> None:
    if not waves or len({wave.name for wave in waves}) < len(waves):
        raise ValueError("Give at least one wave, and each a name of its own")
