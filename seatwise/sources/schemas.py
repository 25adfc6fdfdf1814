"""Input table schemas. Manually maintained sheets are read as strings and parsed explicitly."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(data_type: DataType, names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names.split()]


def _text(names: str) -> list[StructField]:
    return _fields(StringType(), names)


STATISTICS_SHEET_SCHEMA = StructType(
    _text("park_name stage route_code route_name")
    + _fields(IntegerType(), "hr")
    + _fields(LongType(), "n")
    + _fields(DoubleType(), "mean iqr p25 p50 p75")
)
ROUTE_ROSTER_SCHEMA = StructType(
    _text(
        "taxi_park park_name stage branch_code strata route_code route_name route_code_2 route_name_2"
    )
    + _text("treat_route final_treatment_window route_fare")
)
STAGE_LIST_SCHEMA = StructType(_text("taxi_park stage branch_code strata"))
TREATMENT_GROUPS_SCHEMA = StructType(STAGE_LIST_SCHEMA.fields + _text("group"))
PAYMENT_INFO_SCHEMA = StructType(
    _text("park_name branch_code stage strata route_code route_name tstart tend")
    + _fields(DoubleType(), "target_freq_route max_route_fare")
    + _fields(LongType(), "paid_seats")
    + _fields(DoubleType(), "payment_value")
)
# Schema of the published hourly files for both waves. Fares are strings, as linked-wave fare lists are not parsed.
ROUTE_HOURLY_SCHEMA = StructType(
    _text("park_name branch_code stage route_code route_name route_code_2 route_name_2")
    + _text("strata treat_route treatment_window")
    + _fields(IntegerType(), "start_hour")
    + _fields(LongType(), "n_obs")
    + _fields(DoubleType(), "oaf iqr_oaf p25_oaf p50_oaf p75_oaf")
    + _text("route_fare")
)

INPUT_SCHEMAS = {
    "departures": StructType(
        _fields(LongType(), "obs_id form_id observer_id")
        + _text("phase park_name stage route_code route_name")
        + _fields(TimestampNTZType(), "departed_at")
        + _fields(IntegerType(), "hr")
        + _fields(DoubleType(), "headway")
        + _fields(TimestampNTZType(), "submitted_at")
        + _text("remark")
    ),
    "hourly_stats": StructType(_text("phase") + STATISTICS_SHEET_SCHEMA.fields),
    "route_roster": ROUTE_ROSTER_SCHEMA,
    "stage_roster": StructType(
        _text(
            "taxi_park stage branch_code strata status queue_code queue final_time_window"
        )
    ),
    "route_list": StructType(
        _text(
            "taxi_park stage branch_code queue_code stage_code route_code routes fares"
        )
        + _text("final_ish_decision_for_stage_meetings census_route_id route_length")
    ),
    "pilot_strata": StructType(_text("stage stratum")),
    "roster_edits": StructType(
        _fields(LongType(), "edit_id")
        + _fields(TimestampNTZType(), "edited_at received_at")
        + _text("edit_kind")
        + ROUTE_ROSTER_SCHEMA.fields
    ),
    "stage_exceptions": StructType(_text("stage route_code")),
    "excluded_queues": StructType(_text("queue_code reason")),
    "target_overrides": StructType(
        _text("route_code") + _fields(DoubleType(), "target_freq") + _text("reason")
    ),
    "workbooks": StructType(
        _fields(LongType(), "file_id")
        + _text("phase kind file_path")
        + _fields(TimestampNTZType(), "modified_at")
        + _fields(BinaryType(), "content")
    ),
    "stage_files": StructType(
        _fields(LongType(), "file_id") + _text("phase file_path content")
    ),
}
# Route sheet schema for a linked wave with route mergers.
ROUTE_LIST_WITH_MERGERS_SCHEMA = StructType(
    INPUT_SCHEMAS["route_list"].fields + _text("route_code_2 route_name_2")
)


def input_schema(table_name: str, linked_mergers: bool = False) -> StructType:
    """Return the required schema for an input table."""
    return (
        ROUTE_LIST_WITH_MERGERS_SCHEMA
        if table_name == "route_list" and linked_mergers
        else INPUT_SCHEMAS[table_name]
    )
