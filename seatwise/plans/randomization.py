"""Jobs that assign stages to treatment or control and evaluate the assignment."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seatwise.design import FLAT, LINKED, SEED, WAVES
from seatwise.operators import balance, effects, links
from seatwise.operators.assignment import assign_stages, validate_stages
from seatwise.operators.departures import accepted_departures
from seatwise.operators.resampling import permutation_test
from seatwise.operators.rosters import STAGE_COLUMNS
from seatwise.plans import delivery
from seatwise.plans.trial import ROSTER_INPUTS, Trial, union_by_name
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.stage_lists import scan_stage_lists
from seatwise.sources.tables import read_table
from seatwise.workspace import materialize, run_concurrently


def pilot_randomize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Assign half the pilot stages in strata A and B to treatment, rounding down, and publish all assignments."""
    assigned_df = delivery.randomize_pilot(
        read_table(spark, data_dir, "pilot_strata"), OutputFolder(spark, out_dir), seed
    )
    return assigned_df.selectExpr(
        "stage", "stratum", "stratum_size", "quota AS stratum_treated", "group"
    )


def phase_randomize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Publish both waves' stage lists, assign half of each stratum to treatment, and publish the assignments.

    Randomization reloads the lists so that its input is exactly what was published. The treatment quota of an
    odd-sized stratum is rounded up or down at random. Stages with a null or duplicate code are rejected and reported.
    """
    trial = Trial(spark, data_dir).require(*ROSTER_INPUTS)
    out = OutputFolder(spark, out_dir)

    def publish_and_randomize(phase: str) -> DataFrame:
        delivery.publish_stages(trial, phase, out)
        return delivery.randomize_wave(phase, out, seed)

    assigned_df = union_by_name(
        run_concurrently(
            spark, *[partial(publish_and_randomize, phase) for phase in WAVES]
        )
    )
    return assigned_df.select("phase", *STAGE_COLUMNS, "stratum_size", "group")


def stage_files_randomize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Combine the parks' CSV stage lists, assign half of each stratum to treatment, and publish the assignments.

    Strata span files, and identical stage records are deduplicated. Malformed records and stages with a null
    or conflicting code are reported.
    """
    out = OutputFolder(spark, out_dir)
    stages_df, malformed_df = scan_stage_lists(
        read_table(spark, data_dir, "stage_files")
    )
    valid_df, rejected_df = validate_stages(
        materialize(stages_df.drop("file_id").distinct())
    )
    assigned_df, *_ = run_concurrently(
        spark,
        lambda: materialize(
            assign_stages(valid_df, seed).select(
                "phase", *STAGE_COLUMNS, "stratum_size", "group"
            )
        ),
        lambda: out.report(malformed_df, "malformed_records"),
        lambda: out.report(rejected_df, "rejected_stages"),
    )
    delivery.publish_waves(
        assigned_df.drop("stratum_size"), out, delivery.TREATMENT_GROUPS
    )
    return assigned_df


def assignment_auditable(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Store the assignment with every random draw, rank and quota so it can be reproduced from the seed.

    A stage is treated if the ``draw_rank`` of its ``draw`` within the stratum does not exceed the ``quota``.
    """
    out = OutputFolder(spark, out_dir)
    valid_df, rejected_df = validate_stages(
        materialize(Trial(spark, data_dir).stages())
    )
    audit_cols = (
        "phase",
        "branch_code",
        "strata",
        "stratum_size",
        "draw",
        "draw_rank",
        "quota",
        "group",
        "seed",
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: out.store(
            assign_stages(valid_df, seed).select(*audit_cols), "assignment"
        ),
        lambda: out.report(rejected_df, "rejected_stages"),
    )
    return stored_df.drop("seed")


def stage_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline mean headway, fare and seats for each randomized stage.

    The means are taken over the stage's priced route-hours, and are null for a stage that has none.
    """
    return Trial(spark, data_dir).baselines()


def assignment_balance(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Check baseline covariate balance between treatment and control stages.

    Returns one row per wave and covariate. ``std_diff`` is the standardized mean difference.
    """
    return balance.balance_table(
        assign_stages(materialize(stage_baseline(spark, data_dir)), seed), WAVES
    )


def balance_permutation_test(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Estimate permutation p-values for the observed baseline differences under the trial's randomization design."""
    assigned_df = materialize(
        assign_stages(materialize(stage_baseline(spark, data_dir)), seed)
    )
    return permutation_test(assigned_df, WAVES, seed)


def rerandomize_for_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Rerandomize each wave until its groups are balanced, and store the selected assignment with its seed.

    ``attempt`` 1 is the published assignment, and each later attempt increments the seed. ``imbalance`` is the largest
    standardized difference. If all 50 attempts fail, the best is kept with ``balanced`` set to false.
    """
    assigned_df = balance.rerandomize(
        materialize(stage_baseline(spark, data_dir)), WAVES, seed
    ).select(
        "phase",
        "branch_code",
        "strata",
        "group",
        "attempt",
        "imbalance",
        "balanced",
        "seed",
    )
    return (
        OutputFolder(spark, out_dir)
        .store(assigned_df, "balanced_assignment")
        .drop("seed")
    )


def stratum_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair stages with similar headways within each park and stratum for a matched-pairs design."""
    return balance.matched_pairs(materialize(stage_baseline(spark, data_dir)))


def cross_phase_overlap(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Find stages enrolled in both waves, including within compound codes, and flag group changes.

    A stage treated in one wave is contaminated as a control in the other. Returns one row per pair of codes.
    """
    stages_df = materialize(Trial(spark, data_dir).stages())
    assigned_df = assign_stages(validate_stages(stages_df).accepted, seed).select(
        "phase", "branch_code", "group"
    )
    enrolled_df = (
        stages_df.select("phase", "branch_code")
        .distinct()
        .join(assigned_df, ["phase", "branch_code"], "left")
    )
    return links.shared_stages(materialize(enrolled_df), FLAT, LINKED)


def competing_stage_clusters(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Cluster competing stages and flag clusters that contain both treatment and control stages.

    Stages compete if they serve the same destination from the same park. A ``mixed`` cluster risks spillover: the
    subsidy can divert passengers from a control stage and bias the comparison.
    """
    trial = Trial(spark, data_dir)
    return links.competing_clusters(trial.assignment(seed), trial.routes())


def treatment_effect(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Estimate the intent-to-treat effect on stage headway during the treatment window, in minutes.

    Treatment and control stages are compared within strata, per wave and pooled. A negative ``effect`` means
    shorter headways. ``std_error`` allows for unequal variances.
    """
    trial = Trial(spark, data_dir)
    outcomes_df = effects.stage_outcomes(
        accepted_departures(trial.table("departures")), trial.routes()
    )
    return effects.stratified_effect(
        trial.assignment(seed).join(outcomes_df, ["phase", "branch_code"]), WAVES
    )
