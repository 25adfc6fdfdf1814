"""Derive the trial's tables from its input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from seatwise.design import FLAT, LINKED, PILOT, SEED, TRIAL_RULE, WAVES, PricingRule
from seatwise.operators import ValidationResult, pricing, rosters
from seatwise.operators.assignment import assign_stages, validate_stages
from seatwise.operators.balance import stage_baselines
from seatwise.operators.joins import join_audit
from seatwise.operators.statistics import prepare_stats
from seatwise.sources.schemas import INPUT_SCHEMAS, input_schema
from seatwise.sources.tables import read_table, require_columns
from seatwise.workspace import materialize, run_concurrently

ROSTER_INPUTS = ("route_roster", "stage_roster", "route_list", "excluded_queues")
MANUAL_INPUTS = ("stage_exceptions", "excluded_queues", "target_overrides")
PHASE_INPUTS = {
    PILOT: ("pilot_strata",),
    FLAT: ("hourly_stats", "route_roster", "stage_exceptions"),
    LINKED: (
        "hourly_stats",
        "stage_roster",
        "route_list",
        "excluded_queues",
        "target_overrides",
    ),
}
PRICING_INPUTS = (*PHASE_INPUTS[FLAT], *PHASE_INPUTS[LINKED])
WORKBOOK_INPUTS = {
    FLAT: ("workbooks", "stage_exceptions"),
    LINKED: ("workbooks", "excluded_queues", "target_overrides"),
}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def with_phase(df: DataFrame, phase: str) -> DataFrame:
    """Prepend a literal ``phase`` column."""
    return df.select(lit(phase).alias("phase"), "*")


@dataclass(frozen=True)
class Trial:
    """Access to the input tables in ``data_dir`` and their derived tables, for the selected ``waves``.

    ``substitutes`` override stored inputs by name. With ``corrected``, am/pm markers are honoured and fare lists
    are compared numerically, which the original trial did not do. Two more options apply to the linked wave: with
    ``linked_mergers`` its route sheet lists merged routes, and ``code_repairs`` replace mistyped codes.
    """

    spark: SparkSession
    data_dir: str
    waves: tuple[str, ...] = WAVES
    rule: PricingRule = TRIAL_RULE
    corrected: bool = False
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)
    linked_mergers: bool = False
    code_repairs: DataFrame | None = None
    # Cache shared by all trials derived from this one, so each table is listed and validated only once.
    _opened: dict[tuple, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def only(self, phase: str) -> "Trial":
        """Return a copy of this trial restricted to one wave."""
        return replace(self, waves=(phase,))

    def using(self, **tables: DataFrame) -> "Trial":
        """Return a copy of this trial with the given input tables overridden."""
        if unknown := sorted(tables.keys() - INPUT_SCHEMAS.keys()):
            raise ValueError(f"There is no input table {unknown[0]}")
        return replace(self, substitutes={**self.substitutes, **tables})

    def table(self, name: str) -> DataFrame:
        """Return a stored or overridden input table. Raise in either case if a required column is missing."""
        if name in self.substitutes:
            require_columns(
                name,
                self.substitutes[name].columns,
                input_schema(name, self.linked_mergers),
            )
            return self.substitutes[name]
        if (cache_key := self._source(name)) not in self._opened:
            self._opened[cache_key] = read_table(self.spark, *cache_key)
        return self._opened[cache_key]

    def require(self, *names: str) -> "Trial":
        """Validate that the inputs exist with all required columns and return ``self``. Jobs call this before writing."""
        unvalidated = [
            name
            for name in names
            if name in self.substitutes or self._source(name) not in self._opened
        ]
        run_concurrently(
            self.spark,
            *[partial(self.table, name) for name in dict.fromkeys(unvalidated)],
        )
        return self

    def _source(self, name: str) -> tuple[str, str, StructType]:
        return self.data_dir, name, input_schema(name, self.linked_mergers)

    def stats(self) -> DataFrame:
        """Return the prepared hourly statistics. Only the flat wave needs the stage exceptions."""
        hourly_df = self.table("hourly_stats")
        if self.waves != WAVES:
            hourly_df = hourly_df.filter(col("phase").isin(*self.waves))
        return prepare_stats(
            hourly_df, self.table("stage_exceptions") if FLAT in self.waves else None
        )

    def active_stages(self) -> DataFrame:
        """Return the linked wave's active stages."""
        return rosters.active_stages(
            self.table("stage_roster"), self.table("excluded_queues"), self.corrected
        )

    def included_routes(self) -> DataFrame:
        """Return the linked wave's included routes."""
        routes_df = rosters.included_routes(
            self.table("route_list"), self.linked_mergers
        )
        return (
            routes_df
            if self.code_repairs is None
            else rosters.repair_codes(routes_df, self.code_repairs)
        )

    def roster(self, phase: str) -> DataFrame:
        """Return one wave's eligible routes in its wave-specific schema."""
        if phase == FLAT:
            return rosters.prepare_flat_roster(
                self.table("route_roster"), self.corrected
            )
        return rosters.prepare_linked_roster(
            self.included_routes(), self.active_stages()
        )

    def routes(self) -> DataFrame:
        """Return the eligible routes of all waves in the common schema."""
        return self._routes

    @cached_property
    def _routes(self) -> DataFrame:
        self.require(
            *[
                name
                for phase in self.waves
                for name in PHASE_INPUTS[phase]
                if name in ROSTER_INPUTS
            ]
        )
        return union_by_name(
            rosters.to_common_schema(self.roster(phase), phase, self.corrected)
            for phase in self.waves
        )

    def route_hours(self, phase: str) -> DataFrame:
        """Return one wave's statistics within its routes' treatment windows."""
        return pricing.route_hours(self.roster(phase), self.only(phase).stats(), phase)

    def join_counts(self, phase: str, wave_name: str | None = None) -> DataFrame:
        """Return the matched and unmatched row counts for each join in a wave's preparation."""
        audits = {
            "statistics": join_audit(
                self.roster(phase), self.only(phase).stats(), ["route_code"]
            )
        }
        if phase == LINKED:
            audits["stages"] = join_audit(
                self.included_routes(), self.active_stages(), ["branch_code"], "left"
            )
        label = wave_name or phase
        return union_by_name(
            audit.select(lit(f"{label}_{name}").alias("join_name"), "*")
            for name, audit in audits.items()
        )

    def overrides(self) -> DataFrame | None:
        """Return the valid manual target overrides, or ``None`` if the linked wave is not selected."""
        return (
            pricing.usable_overrides(self.table("target_overrides"))
            if LINKED in self.waves
            else None
        )

    def pooled_hours(self) -> DataFrame:
        """Return headways and fare per priced route and hour."""
        return pricing.pool_roster(self.routes(), self.stats())

    def merged_hours(self) -> DataFrame:
        """Return the target and seats per priced route and hour."""
        self.require(*[name for phase in self.waves for name in PHASE_INPUTS[phase]])
        return pricing.merged_hours(self.pooled_hours(), self.overrides(), self.rule)

    def payments(self) -> DataFrame:
        """Return the target, seats and cost per priced route."""
        return pricing.payments(self.merged_hours())

    def payment_sheet(self) -> DataFrame:
        """Return the payments in their published format."""
        return pricing.payment_sheet(self.payments())

    def stages(self) -> DataFrame:
        """Return the stages that have an eligible route."""
        return rosters.list_stages(self.routes())

    def units(self) -> ValidationResult:
        """Split the stages into valid randomization units and rejected stages."""
        return validate_stages(self.stages())

    def assignment(self, seed: int = SEED) -> DataFrame:
        """Assign each randomization unit to a group."""
        return assign_stages(materialize(self.units().accepted), seed)

    def baselines(self) -> DataFrame:
        """Return the baseline measures for each randomization unit."""
        return stage_baselines(self.units().accepted, self.merged_hours())
