"""Dependencies between routes and competition between stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lower,
    trim,
)

from seatwise.design import TREATMENT
from seatwise.functions.text import code_members, pooling_partners
from seatwise.operators.graphs import connected_components, steps_to_goal
from seatwise.operators.joins import join_on
from seatwise.operators.rosters import is_eligible
from seatwise.workspace import materialize


def _explode_pooling_partners(routes: DataFrame) -> DataFrame:
    return routes.select(
        "route_code", explode(pooling_partners("treat_route")).alias("partner")
    )


def merge_groups(route_roster: DataFrame) -> DataFrame:
    """Group routes connected by pooling notes, and count the distinct priced codes in each group."""
    routes = route_roster.filter(isnotnull("route_code"))
    known_codes = routes.select("route_code").distinct()
    edges = join_on(
        _explode_pooling_partners(routes),
        known_codes,
        {"partner": "route_code"},
        "left_semi",
    )
    components = connected_components(edges).toDF("route_code", "group_code")
    group_counts = (
        routes.selectExpr(
            "route_code", "coalesce(route_code_2, route_code) AS priced_code"
        )
        .join(components, "route_code")
        .groupBy("group_code")
        .agg(
            count_distinct("route_code").alias("group_size"),
            count_distinct("priced_code").alias("n_priced_codes"),
        )
    )
    return join_on(components, group_counts, ["group_code"])


def propagate_ineligibility(route_roster: DataFrame) -> DataFrame:
    """Mark eligible routes as ineligible if they depend, directly or transitively, on a refused or unknown partner.

    ``fell_in_round`` is the length of the shortest dependency path to a code that was never eligible.
    """
    routes = route_roster.filter(isnotnull("route_code") & is_eligible())
    candidates = routes.select("route_code").distinct()
    eligible_partners = candidates.selectExpr(
        "route_code AS partner", "route_code AS target"
    )
    dependencies = join_on(
        _explode_pooling_partners(routes), eligible_partners, ["partner"], "left"
    )
    ineligible = steps_to_goal(
        dependencies.selectExpr("route_code AS node", "target")
    ).toDF("route_code", "steps")
    return candidates.join(ineligible, "route_code", "left").selectExpr(
        "route_code", "steps IS NULL AS eligible", "int(steps) AS fell_in_round"
    )


def competing_clusters(assignment: DataFrame, routes: DataFrame) -> DataFrame:
    """Cluster assigned stages that are linked, directly or transitively, by a shared park and destination.

    Each stage is linked only to the first stage of each of its services, which yields the same connected
    components as linking all pairs.
    """
    stage_keys = ["phase", "branch_code"]
    service_keys = ["phase", "taxi_park", "destination"]
    nodes = materialize(
        assignment.select(
            *stage_keys, "group", concat_ws("|", *stage_keys).alias("node")
        )
    )
    services = (
        routes.select(
            *stage_keys, "taxi_park", lower(trim("route_name")).alias("destination")
        )
        .dropna()
        .join(nodes, stage_keys)
        .select(*service_keys, "node")
        .distinct()
    )
    first_nodes = services.groupBy(*service_keys).agg(F.min("node").alias("first_node"))
    components = connected_components(
        join_on(services, first_nodes, service_keys).select("node", "first_node")
    )
    clustered = nodes.join(components, "node", "left").selectExpr(
        *stage_keys,
        "group",
        "substr(coalesce(component, node), length(phase) + 2) AS cluster_code",
    )
    cluster_counts = clustered.groupBy("phase", "cluster_code").agg(
        count("*").alias("cluster_size"),
        count_if(col("group") == TREATMENT).alias("n_treated"),
    )
    return join_on(clustered, cluster_counts, ["phase", "cluster_code"]).selectExpr(
        *stage_keys,
        "cluster_code",
        "cluster_size",
        "n_treated",
        "n_treated BETWEEN 1 AND cluster_size - 1 AS mixed",
    )


def shared_stages(
    enrolled: DataFrame, earlier_phase: str, later_phase: str
) -> DataFrame:
    """Return pairs of codes from two phases that share a stage, flagging those whose groups differ.

    ``enrolled`` has one row per ``phase`` and ``branch_code``, with a nullable ``group``.
    """

    def explode_members(phase: str) -> DataFrame:
        codes = enrolled.filter(col("phase") == phase)
        return codes.select(
            "branch_code", "group", explode(code_members("branch_code"))
        ).toDF(f"{phase}_code", f"{phase}_group", "member")

    return (
        explode_members(earlier_phase)
        .join(explode_members(later_phase), "member")
        .select(
            f"{earlier_phase}_code",
            f"{later_phase}_code",
            f"{earlier_phase}_group",
            f"{later_phase}_group",
        )
        .distinct()
        .withColumn(
            "switched", col(f"{earlier_phase}_group") != col(f"{later_phase}_group")
        )
    )
