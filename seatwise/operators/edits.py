"""Apply late-arriving, duplicate and conflicting edits to the flat roster.

Each roster row stores the version (``edited_at``, ``edit_id``) of the edit that produced it, and a deleted route
keeps a tombstone row. The result therefore depends only on which edits have arrived, not on their arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from seatwise.operators import ValidationResult
from seatwise.operators.joins import join_on
from seatwise.operators.versions import latest_row, latest_rows

UPSERT = "upsert"
DELETE = "delete"
EDIT_ORDER = ("edited_at", "edit_id")


def validate_edits(edits: DataFrame) -> ValidationResult:
    """Accept the latest valid edit per route, and reject edits with no route code or an unknown kind."""
    reason = when(isnull("route_code"), "no_route_code").when(
        isnull("edit_kind") | ~col("edit_kind").isin(UPSERT, DELETE), "unknown_kind"
    )
    return ValidationResult(
        accepted=latest_row(
            edits.filter(reason.isNull()).drop("received_at"),
            ["route_code"],
            EDIT_ORDER,
        ),
        rejected=edits.withColumn("reason", reason).filter(isnotnull("reason")),
    )


def add_empty_edit_metadata(route_roster: DataFrame) -> DataFrame:
    """Add null edit metadata to the original roster, so that any edit supersedes its rows."""
    return route_roster.selectExpr(
        "*",
        "CAST(NULL AS bigint) AS edit_id",
        "CAST(NULL AS timestamp_ntz) AS edited_at",
        "CAST(NULL AS string) AS edit_kind",
    )


def filter_newer_edits(latest_edits: DataFrame, stamped: DataFrame) -> DataFrame:
    """Keep the edits that are newer than any already applied to their route in the ``stamped`` roster."""
    version = struct(*EDIT_ORDER)
    applied_versions = stamped.filter(isnotnull("edit_id")).select(
        "route_code", version.alias("applied")
    )
    return (
        latest_edits.join(applied_versions, "route_code", "left")
        .filter(isnull("applied") | (version > col("applied")))
        .drop("applied")
    )


def resolve_edits(stamped: DataFrame) -> DataFrame:
    """Keep the rows with the latest edit version for each route."""
    return latest_rows(stamped, ["route_code"], EDIT_ORDER)


def drop_deleted_routes(resolved: DataFrame) -> DataFrame:
    """Drop tombstone rows and all edit metadata except ``edit_id``."""
    return resolved.filter(~col("edit_kind").eqNullSafe(DELETE)).drop(
        "edit_kind", "edited_at"
    )


def apply_edits(route_roster: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the roster with all valid edits applied, without persisting anything."""
    latest_edits = validate_edits(edits).accepted
    unchanged = join_on(
        add_empty_edit_metadata(route_roster), latest_edits, ["route_code"], "left_anti"
    )
    return drop_deleted_routes(unchanged.unionByName(latest_edits)).select(
        *route_roster.columns, "edit_id"
    )
