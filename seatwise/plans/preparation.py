"""Jobs that clean and join the rosters and hourly statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from seatwise.design import FLAT, LINKED, WAVES
from seatwise.operators.ordering import number_rows
from seatwise.operators.rosters import (
    STAGE_COLUMNS,
    STAGE_ORDER,
    read_fare,
    read_window,
)
from seatwise.operators.statistics import slowest_windows
from seatwise.plans import delivery
from seatwise.plans.trial import Trial, union_by_name
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.tables import read_table
from seatwise.workspace import materialize, run_concurrently

# Source (table, column) of each wave's raw windows and fares.
WINDOW_SOURCE_COLUMNS = {
    FLAT: ("route_roster", "final_treatment_window"),
    LINKED: ("stage_roster", "final_time_window"),
}
FARE_SOURCE_COLUMNS = {
    FLAT: ("route_roster", "route_fare"),
    LINKED: ("route_list", "fares"),
}


def window_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct window string with both the trial's parser and the corrected, AM/PM-aware parser.

    Pricing uses ``tstart`` and ``tend``. A different ``clock_start`` or ``clock_end`` means the window was parsed
    incorrectly.
    """

    def parse_windows(phase: str, table_name: str, source_col: str) -> DataFrame:
        corrected = read_window("window_text", phase, corrected=True)
        return _count_raw_values(
            read_table(spark, data_dir, table_name), phase, source_col, "window_text"
        ).withColumns(
            {
                **read_window("window_text", phase),
                "clock_start": corrected["tstart"],
                "clock_end": corrected["tend"],
            }
        )

    return union_by_name(
        parse_windows(phase, *source) for phase, source in WINDOW_SOURCE_COLUMNS.items()
    )


def fare_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct fare string with both the trial's parser and the corrected parser (numeric maximum).

    Pricing uses ``fare``. A different ``top_fare`` means a list of fares was parsed incorrectly.
    """
    return union_by_name(
        _count_raw_values(
            read_table(spark, data_dir, table_name), phase, source_col, "fare_text"
        ).withColumns(
            {
                "fare": read_fare("fare_text", phase),
                "top_fare": read_fare("fare_text", phase, corrected=True),
            }
        )
        for phase, (table_name, source_col) in FARE_SOURCE_COLUMNS.items()
    )


def _count_raw_values(
    df: DataFrame, phase: str, source_col: str, output_col: str
) -> DataFrame:
    return df.groupBy(lit(phase).alias("phase"), col(source_col).alias(output_col)).agg(
        count("*").alias("n_rows")
    )


def stats_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare hourly statistics for pricing by applying branch codes, published names and stage exceptions."""
    return Trial(spark, data_dir).stats()


def slowest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose each stage's treatment window: the four consecutive hours with the longest passenger wait.

    Stages without four consecutive observed hours are excluded. ``n_candidates`` counts the candidate windows.
    """
    return slowest_windows(Trial(spark, data_dir).stats())


def flat_roster_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the flat roster and return eligible routes with the code and name used for pricing."""
    return Trial(spark, data_dir).roster(FLAT)


def linked_roster_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join included routes from the route sheet to their active stages in the stage sheet."""
    return Trial(spark, data_dir).roster(LINKED)


def stage_strata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each wave's stages to randomize, and return them with their position in the published list.

    Includes every stage with at least one eligible route, sorted lexicographically by stratum, park, code and
    label. A code with two labels or strata appears twice.
    """
    stages_df = materialize(Trial(spark, data_dir).stages())
    numbered_df, _ = run_concurrently(
        spark,
        lambda: number_rows(stages_df, ["phase"], STAGE_ORDER),
        lambda: delivery.publish_waves(
            stages_df, OutputFolder(spark, out_dir), delivery.STAGE_STRATA, STAGE_ORDER
        ),
    )
    return numbered_df.select("phase", "position", *STAGE_COLUMNS)


def flat_route_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the flat wave's hourly statistics that fall inside an eligible route's treatment window.

    Park, stage and route names come from the statistics. Hours without observations are omitted.
    """
    return _published_route_hours(
        Trial(spark, data_dir), FLAT, OutputFolder(spark, out_dir)
    )


def linked_route_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the linked wave's hourly statistics that fall inside the window of an included route's stage.

    All labels come from the roster, and the fare remains an unparsed string.
    """
    return _published_route_hours(
        Trial(spark, data_dir), LINKED, OutputFolder(spark, out_dir)
    )


def _published_route_hours(trial: Trial, phase: str, out: OutputFolder) -> DataFrame:
    route_hours_df = materialize(trial.route_hours(phase))
    delivery.publish_route_hours(route_hours_df, phase, out)
    return route_hours_df


def route_hourly_csv_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both waves' hourly CSV files, then reload them into a common schema for repricing.

    Reloading trims strings and reparses windows and fares, since the files do not store the parsed values.
    """
    trial = Trial(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    route_hours_by_phase = {phase: trial.route_hours(phase) for phase in WAVES}

    def publish_and_reload(phase: str) -> DataFrame:
        delivery.publish_route_hours(route_hours_by_phase[phase], phase, out)
        return delivery.reload_route_hours(
            spark, out.path(phase, delivery.ROUTE_HOURLY), phase
        )

    return union_by_name(
        run_concurrently(
            spark, *[partial(publish_and_reload, phase) for phase in WAVES]
        )
    )
