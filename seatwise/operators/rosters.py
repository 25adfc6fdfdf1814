"""Transform the manually maintained rosters into tables of eligible routes and the stages that serve them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from seatwise.design import FLAT, LINKED
from seatwise.functions import ColumnOrName
from seatwise.functions.clock import parse_window
from seatwise.functions.numbers import highest_fare, to_number
from seatwise.functions.text import normalize_code, null_if_missing, title_case
from seatwise.operators.joins import join_on

# Exact-match values for a refused flat-roster route, the linked-roster decisions and an active stage.
REFUSED = "No"
INCLUDED = "include"
EXCLUDED = "exclude"
ACTIVE = "Working with"
DECISION_COLUMN = "final_ish_decision_for_stage_meetings"

STAGE_COLUMNS = ("taxi_park", "stage", "branch_code", "strata")
STAGE_ORDER = ("strata", "taxi_park", "branch_code", "stage")


def read_window(
    window: ColumnOrName, phase: str, corrected: bool = False
) -> dict[str, Column]:
    """Parse a time window into ``tstart`` and ``tend`` using the wave's rules. If ``corrected``, honour am/pm."""
    return parse_window(window, strip_suffix=phase == LINKED, honor_suffix=corrected)


def read_fare(fare: ColumnOrName, phase: str, corrected: bool = False) -> Column:
    """Parse a fare using the wave's rules. If ``corrected``, compare the entries of a fare list numerically."""
    if phase == LINKED:
        return highest_fare(fare, "numeric" if corrected else "text")
    return to_number(fare)


def is_eligible() -> Column:
    """Return the flat-roster eligibility predicate: the decision is non-null and not an explicit refusal."""
    return coalesce(col("treat_route") != REFUSED, lit(False))


def is_included() -> Column:
    """Return the linked-roster eligibility predicate: the route is explicitly included."""
    return col(DECISION_COLUMN).eqNullSafe(INCLUDED)


def merger_columns(routes: DataFrame) -> list[str]:
    """Return the merged route code and name columns that are present in ``routes``."""
    return [name for name in ("route_code_2", "route_name_2") if name in routes.columns]


def _priced_code_and_name(route_code: Column, route_name: Column) -> list[Column]:
    """Return the merged code and title-cased merged name, each falling back independently to the route's own."""
    return [
        coalesce("route_code_2", route_code).alias("route_code_2"),
        title_case(coalesce("route_name_2", route_name)).alias("route_name_2"),
    ]


def prepare_flat_roster(route_roster: DataFrame, corrected: bool = False) -> DataFrame:
    """Select eligible routes and parse their windows and fares. Unmerged routes are priced under their own code."""
    window_bounds = read_window("final_treatment_window", FLAT, corrected)
    return route_roster.filter(is_eligible()).select(
        "taxi_park",
        "park_name",
        "stage",
        "branch_code",
        "strata",
        "route_code",
        "route_name",
        *_priced_code_and_name(col("route_code"), col("route_name")),
        "treat_route",
        null_if_missing("final_treatment_window").alias("treatment_window"),
        *[hour.alias(name) for name, hour in window_bounds.items()],
        read_fare("route_fare", FLAT).alias("route_fare"),
    )


def active_stages(
    stage_roster: DataFrame, excluded_queues: DataFrame, corrected: bool = False
) -> DataFrame:
    """Return the distinct active stages that have a non-excluded queue, with their time windows parsed."""
    return (
        stage_roster.filter((col("status") == ACTIVE) & isnotnull("queue_code"))
        .join(excluded_queues, "queue_code", "left_anti")
        .select(*STAGE_COLUMNS, "final_time_window")
        .distinct()
        .withColumns(read_window("final_time_window", LINKED, corrected))
    )


def included_routes(route_list: DataFrame, with_mergers: bool = False) -> DataFrame:
    """Select included routes with a non-null code, normalizing the code to match the statistics."""
    return route_list.filter(isnotnull("route_code") & is_included()).select(
        "branch_code",
        "stage_code",
        "census_route_id",
        "route_length",
        normalize_code("route_code").alias("route_code"),
        col("routes").alias("route_name"),
        col("fares").alias("route_fare"),
        col(DECISION_COLUMN).alias("treat_route"),
        *(
            _priced_code_and_name(normalize_code("route_code"), col("routes"))
            if with_mergers
            else ()
        ),
    )


def repair_codes(routes: DataFrame, repairs: DataFrame) -> DataFrame:
    """Replace each route code that matches a ``roster_code`` in ``repairs`` with its ``survey_code``, verbatim."""
    joined = routes.join(
        repairs.selectExpr("roster_code AS route_code", "survey_code"),
        "route_code",
        "left",
    )
    return joined.withColumn(
        "route_code", coalesce("survey_code", "route_code")
    ).select(routes.columns)


def prepare_linked_roster(routes: DataFrame, stages: DataFrame) -> DataFrame:
    """Left join ``included_routes`` to ``active_stages`` to add the stage's park, name, stratum and time window.

    Unmatched routes are kept. A stage with conflicting rows fans out its routes.
    """
    return join_on(routes, stages, ["branch_code"], "left").select(
        col("taxi_park").alias("park_name"),
        "branch_code",
        "stage_code",
        "stage",
        "strata",
        "treat_route",
        "route_name",
        "route_code",
        "census_route_id",
        "route_length",
        "route_fare",
        null_if_missing("final_time_window").alias("treatment_window"),
        "tstart",
        "tend",
        *merger_columns(routes),
    )


def with_pricing_columns(
    routes: DataFrame, phase: str, corrected: bool = False
) -> DataFrame:
    """Add the priced code and name and a numeric fare to linked-wave rows. Flat-wave rows already have them."""
    if phase == FLAT:
        return routes
    defaults = (
        {}
        if merger_columns(routes)
        else {"route_code_2": col("route_code"), "route_name_2": col("route_name")}
    )
    return routes.withColumns(
        {**defaults, "route_fare": read_fare("route_fare", LINKED, corrected)}
    )


def to_common_schema(
    roster: DataFrame, phase: str, corrected: bool = False
) -> DataFrame:
    """Convert either wave's prepared roster to a common schema so that both can be priced in one pass."""
    if phase == LINKED:
        roster = roster.withColumnRenamed("park_name", "taxi_park")
    return with_pricing_columns(roster, phase, corrected).select(
        lit(phase).alias("phase"),
        *STAGE_COLUMNS,
        "route_code",
        "route_name",
        "route_code_2",
        "route_name_2",
        "tstart",
        "tend",
        "route_fare",
    )


def list_stages(routes: DataFrame) -> DataFrame:
    """Return the distinct stages in the output of ``to_common_schema``, including those without statistics."""
    return routes.select("phase", *STAGE_COLUMNS).distinct()
