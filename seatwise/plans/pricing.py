"""Jobs that compute target headways, subsidy prices, offers and budgets."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from seatwise.design import LINKED, SEED, TRIAL_RULE, WAVES, PricingRule
from seatwise.operators import audits, create_empty_df, offers, pricing
from seatwise.operators.joins import membership_flag
from seatwise.plans import delivery
from seatwise.plans.trial import PRICING_INPUTS, Trial, union_by_name, with_phase
from seatwise.sources.csv_files import read_records
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.parquet import read_stored, replace_phase
from seatwise.sources.schemas import ROUTE_ROSTER_SCHEMA
from seatwise.workspace import materialize, run_concurrently

# Parameter grid of three divisors, three rounding steps and two vehicle capacities.
ALTERNATIVE_RULES = tuple(
    PricingRule(*params) for params in product((1.5, 2.0, 3.0), (1, 5, 10), (14, 18))
)


def target_headway(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: PricingRule = TRIAL_RULE,
) -> DataFrame:
    """Compute each priced route's target headway, flag applied manual overrides and report unusable ones."""
    trial = Trial(spark, data_dir).require(*PRICING_INPUTS)
    targets_df, _ = run_concurrently(
        spark,
        lambda: pricing.target_headways(trial.pooled_hours(), trial.overrides(), rule),
        lambda: delivery.report_overrides(trial, OutputFolder(spark, out_dir)),
    )
    return targets_df


def merged_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: PricingRule = TRIAL_RULE,
) -> DataFrame:
    """Publish the seats to buy per priced route and hour for a slow departure to meet the target headway."""
    merged_df = materialize(Trial(spark, data_dir, rule=rule).merged_hours())
    delivery.publish_waves(
        merged_df.drop("tstart", "tend"),
        OutputFolder(spark, out_dir),
        delivery.MERGED_HOURLY,
    )
    return merged_df


def linked_payment_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the linked wave with AM/PM-aware parsing and numeric fare comparison, so no window or fare is lost."""
    return (
        Trial(spark, data_dir, corrected=True)
        .only(LINKED)
        .payment_sheet()
        .drop("phase")
    )


def route_list_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the linked wave after correcting mistyped route codes that have exactly one candidate match.

    Statistics and target overrides are joined on the corrected code. ``repaired`` flags the offers added by these
    corrections; all other offers match the standard payment sheet.
    """
    trial = Trial(spark, data_dir).only(LINKED)
    stats_df = trial.table("hourly_stats").filter(f"phase = '{LINKED}'")
    unmatched_df = audits.find_unmatched_codes(
        create_empty_df(spark, ROUTE_ROSTER_SCHEMA), trial.table("route_list"), stats_df
    )
    repairs_df = materialize(
        audits.suggest_codes(unmatched_df).filter("n_candidates = 1")
    )
    payments_df = replace(trial, code_repairs=repairs_df).payment_sheet().drop("phase")
    return membership_flag(
        payments_df,
        repairs_df.selectExpr("survey_code AS route_code"),
        ["route_code"],
        "repaired",
    )


def weighted_target_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes whose target would change if hourly values were weighted by observation count."""
    return pricing.find_weighting_effects(Trial(spark, data_dir).pooled_hours())


def price_sensitivity(
    spark: SparkSession, data_dir: str, rules: Sequence[PricingRule] = ALTERNATIVE_RULES
) -> DataFrame:
    """Aggregate each wave's seats and cost under alternative targets, rounding steps and vehicle capacities.

    Returns one row per wave and rule. Each priced route code counts once, even if it has multiple payment sheet rows.
    """
    trial = Trial(spark, data_dir)
    return pricing.compare_rules(trial.pooled_hours(), trial.overrides(), rules, WAVES)


def payment_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export both payment sheets as CSV for the mail merge, and return the raw text of each written record."""
    out = OutputFolder(spark, out_dir)
    delivery.publish_waves(
        materialize(Trial(spark, data_dir).payment_sheet()), out, delivery.PAYMENT_INFO
    )
    return union_by_name(
        with_phase(read_records(spark, out.path(phase, delivery.PAYMENT_INFO)), phase)
        for phase in WAVES
    )


def phase_store_replace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both payment sheets to one table, then overwrite only the linked partition with corrected prices."""
    trial = Trial(spark, data_dir).require(*PRICING_INPUTS)
    path = OutputFolder(spark, out_dir).table_path("payments")

    def write_partition(phase: str) -> None:
        replace_phase(trial.only(phase).payment_sheet(), path, phase)

    corrected_df, *_ = run_concurrently(
        spark,
        lambda: materialize(
            with_phase(linked_payment_corrected(spark, data_dir), LINKED)
        ),
        *[partial(write_partition, phase) for phase in WAVES],
    )
    replace_phase(corrected_df, path, LINKED)
    return read_stored(spark, path, corrected_df.schema)


def payment_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag offers to review before they are sent: no price, no seats, no target, or a duplicate route code.

    Returns one row per priced route code and ``issue``. Codes without issues are omitted.
    """
    return offers.find_offers_to_review(Trial(spark, data_dir).payment_sheet())


def treated_stage_offers(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """List the field team's offers for each treated stage.

    Treated stages without offers are included with zeros, so missing offers are noticed before the visit.
    """
    return offers.visit_list(*_groups_and_payments(Trial(spark, data_dir), seed))


def subsidy_budget(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Aggregate hourly and daily subsidy costs by wave, group and park.

    ``level`` identifies the aggregation level. Daily cost is hourly cost multiplied by window length. Routes whose
    stage was not randomized are grouped as ``Unassigned``.
    """
    return offers.budget(*_groups_and_payments(Trial(spark, data_dir), seed))


def _groups_and_payments(trial: Trial, seed: int) -> list[DataFrame]:
    return run_concurrently(
        trial.spark, lambda: materialize(trial.assignment(seed)), trial.payments
    )
