"""Live tables built from the stream of submitted departures.

State is partitioned so that a batch reads only the partitions it updates rather than the full history: departures by
ID range, dated aggregates by day, and route aggregates by the cohort in which the route was first seen.
"""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    every,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from seatwise.design import FLAT, LINKED
from seatwise.functions.clock import start_of_hour
from seatwise.operators.blocks import apply_by_block, apply_by_id
from seatwise.operators.departures import is_late, validate_versions
from seatwise.operators.joins import join_on
from seatwise.operators.ordering import max_group_rows
from seatwise.operators.quantiles import summarize_counts
from seatwise.operators.summaries import ROUTE_HOUR
from seatwise.operators.versions import latest_with_history
from seatwise.plans.trial import PRICING_INPUTS, Trial, with_phase
from seatwise.sources.batch_table import (
    BatchTable,
    dealt_by_rows,
    gathered,
    summed,
    upserted,
    upserted_by_id,
)
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.schemas import INPUT_SCHEMAS
from seatwise.streaming.feeds import FILE_VERSION_KEYS, FILE_VERSION_SCHEMA, backfill
from seatwise.workspace import materialize, task_count

VERSION_KEYS = ("obs_id", "submitted_at")
VALIDATION_COLUMNS = ("phase", "route_code", "departed_at", "hr", "headway")
ROUTE = ["route_code", "phase"]
# A late correction reads a single ID range. Ranges are widened only if a batch would otherwise span too many of them.
MIN_RANGE_ROWS = 8_192
MAX_RANGES_PER_BATCH = 256
COHORT_ROUTES = 4_096
# Running counts are read by every batch that updates them, so frequent compaction adds little overhead.
AGGREGATE_SNAPSHOT_INTERVAL = 4


def _build_departure_schema(*names: str) -> StructType:
    full_schema = StructType(
        INPUT_SCHEMAS["departures"].fields
        + StructType.fromDDL(FILE_VERSION_SCHEMA).fields
    )
    return StructType([full_schema[name] for name in names])


def _compute_id_range_width(batch: DataFrame) -> int:
    """Return the width of an ID range partition. IDs may be sparse, so it scales with their spacing in this batch."""
    n_ids, min_id, max_id = batch.agg(
        approx_count_distinct("obs_id"), F.min("obs_id"), F.max("obs_id")
    ).first()
    spacing = max(1, round((max_id - min_id) / n_ids)) if n_ids else 1
    n_rows = max(
        MIN_RANGE_ROWS,
        n_ids // max(MAX_RANGES_PER_BATCH, task_count(batch.sparkSession)),
    )
    return min(spacing * n_rows, 1 << 62)


class DepartureTable(ABC):
    """Base class for live tables that need a departure's previous versions to process a new one. Logs every version."""

    source = "departures"

    def __init__(self, out: OutputFolder, log_columns: tuple[str, ...]) -> None:
        self.out = out
        path = out.table_path("versions")
        schema = _build_departure_schema(*VERSION_KEYS, *log_columns)
        self.log = BatchTable(
            out.spark,
            path,
            schema,
            range_by="obs_id",
            span=_compute_id_range_width,
            deal=dealt_by_rows,
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch to the version log and update the result for the affected departures."""
        self.log.write(batch, batch_id)
        batch = self.log.written_by(batch_id)
        self.update(
            self.log.folded(self.log.around(batch.select("obs_id"), before=batch_id)),
            batch,
            batch_id,
        )

    @abstractmethod
    def update(self, history: DataFrame, batch: DataFrame, batch_id: int) -> None:
        """Write the changes from ``batch``, given the ``history`` of its departures (which may include others)."""


class CurrentDepartures(DepartureTable):
    """The latest version of each departure, with its first submission time and version count."""

    def __init__(self, out: OutputFolder) -> None:
        super().__init__(out, ("form_id", *VALIDATION_COLUMNS))
        schema = _build_departure_schema(
            "obs_id", "form_id", *VALIDATION_COLUMNS, "submitted_at"
        )
        history_schema = StructType.fromDDL(
            "first_submitted_at timestamp_ntz, n_versions long"
        )
        schema = StructType(schema.fields + history_schema.fields)
        path = out.table_path("current")
        merge_fn = upserted_by_id("obs_id")
        self.current = BatchTable(
            out.spark, path, schema, merge_fn, range_by="obs_id", span=self.log.divisor
        )

    def update(self, history: DataFrame, batch: DataFrame, batch_id: int) -> None:
        aggs = [
            F.min("submitted_at").alias("first_submitted_at"),
            count("*").alias("n_versions"),
        ]

        def get_changed_records(df: DataFrame, keys: list[str]) -> DataFrame:
            versions = df.groupBy(*df.drop("known").columns).agg(
                every("known").alias("known")
            )
            latest = latest_with_history(
                versions, keys, "submitted_at", *aggs, every("known").alias("untouched")
            )
            return latest.filter("NOT untouched")

        self.current.write(
            apply_by_id(_union_versions(history, batch), "obs_id", get_changed_records),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per departure."""
        return self.current.read()


class IncrementalAggregates(DepartureTable):
    """Per-group aggregates, maintained incrementally from integer running counts.

    A batch increments the counts, or decrements them when it supersedes a version. Aggregates for the affected groups
    are then recomputed from the counts, which avoids re-aggregating old departures and accumulating rounding errors.
    """

    group: tuple[str, ...]
    group_size: str
    partition: str
    counters: tuple[str, ...] = ("count",)
    tally_schema: str
    figure_schema: str

    def __init__(
        self, out: OutputFolder, log_columns: tuple[str, ...] = VALIDATION_COLUMNS
    ) -> None:
        super().__init__(out, log_columns)
        schema = StructType.fromDDL(self.tally_schema)
        keys = [name for name in schema.names if name not in self.counters]
        make_table = partial(BatchTable, out.spark, range_by=self.partition)
        merge_fn = summed(keys, self.counters)
        self.tallies = make_table(
            out.table_path("tallies"),
            schema,
            merge_fn,
            snapshot_every=AGGREGATE_SNAPSHOT_INTERVAL,
        )
        self.figures = make_table(
            out.table_path("figures"), self.figure_schema, upserted(self.group)
        )

    def update(self, history: DataFrame, batch: DataFrame, batch_id: int) -> None:
        self.tallies.write(self.tally(history, batch), batch_id)
        affected_groups = self.tallies.written_by(batch_id).select(*self.group)
        self.figures.write(
            self.summarize(self.tallies.around(affected_groups)), batch_id
        )

    def read(self) -> DataFrame:
        """Return one row per non-empty group."""
        return self.figures.read().filter(col(self.group_size) > 0)

    @abstractmethod
    def tally(self, history: DataFrame, batch: DataFrame) -> DataFrame:
        """Compute the batch's deltas to the running counts."""

    @abstractmethod
    def summarize(self, deltas: DataFrame) -> DataFrame:
        """Aggregate stored deltas into one row per group, including groups whose deltas sum to zero."""


def _union_versions(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union both inputs, flagging rows that predate the batch as ``known``."""
    return history.withColumn("known", lit(True)).unionByName(
        batch.withColumn("known", lit(False))
    )


def compute_accepted_deltas(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the accepted versions that a batch adds (``count`` 1) and those it supersedes (``count`` -1)."""
    version = struct("submitted_at", *VALIDATION_COLUMNS)
    new = max_by(version, "submitted_at").alias("new")
    old = max_by(version, when(col("known"), col("submitted_at"))).alias("old")
    changes = (
        apply_by_id(
            _union_versions(history, batch),
            "obs_id",
            lambda df, keys: df.groupBy(*keys).agg(new, old),
        )
        .filter("NOT new.submitted_at <=> old.submitted_at")
        .selectExpr("stack(2, 1L, new, -1L, old) AS (count, version)")
        .select("count", "version.*")
    )
    return validate_versions(changes).filter(isnull("reason"))


class HourlyHeadwayStats(IncrementalAggregates):
    """Count, mean and exact 75th percentile of accepted headways per route and hour.

    These aggregates have no date to partition by. Routes first seen together form a ``cohort`` and share a partition,
    so a route that is no longer surveyed costs a batch only its single row in the ``cohorts`` lookup table.
    """

    group = (*ROUTE_HOUR, "cohort")
    group_size = "n"
    partition = "cohort"
    tally_schema = "phase string, route_code string, hr int, headway double, count long, cohort long"
    figure_schema = "phase string, route_code string, hr int, n long, mean double, p75 double, cohort long"

    def __init__(self, out: OutputFolder) -> None:
        super().__init__(out)
        schema = "route_code string, phase string, cohort long"
        self.cohorts = BatchTable(
            out.spark,
            out.table_path("cohorts"),
            schema,
            gathered,
            None,
            AGGREGATE_SNAPSHOT_INTERVAL,
        )

    def update(self, history: DataFrame, batch: DataFrame, batch_id: int) -> None:
        new_routes = join_on(
            batch.select(ROUTE), self.cohorts.read(before=batch_id), ROUTE, "left_anti"
        ).distinct()
        cohort = expr(
            f"xxhash64({batch_id}L, monotonically_increasing_id() DIV {COHORT_ROUTES})"
        )
        self.cohorts.write(new_routes.withColumn("cohort", cohort), batch_id)
        super().update(history, batch, batch_id)

    def read(self) -> DataFrame:
        return super().read().drop("cohort")

    def tally(self, history: DataFrame, batch: DataFrame) -> DataFrame:
        def sum_counts(df: DataFrame) -> DataFrame:
            return df.groupBy(*ROUTE_HOUR, "headway").agg(F.sum("count").alias("count"))

        counts = apply_by_block(
            compute_accepted_deltas(history, batch),
            ROUTE,
            sum_counts,
            sum_counts,
            sized_as=history.union(batch),
        )
        return join_on(counts, self.cohorts.read(), ROUTE)

    def summarize(self, deltas: DataFrame) -> DataFrame:
        compute_stats = partial(
            summarize_counts, keys=self.group, value="headway", quantiles={"p75": 0.75}
        )
        return apply_by_block(
            deltas,
            ROUTE,
            lambda df: compute_stats(
                self.tallies.folded(df), size_bound=max_group_rows(self.out.spark)
            ),
            lambda df: compute_stats(materialize(self.tallies.folded(df))),
        )


class TargetCompliance(IncrementalAggregates):
    """Daily compliance per route: departures with a target, departures on target, and total minutes over target.

    The trial's targets are persisted when the table is first opened, so a restarted stream uses the same targets.
    """

    group = ("phase", "route_code", "survey_day")
    group_size = "n_departures"
    partition = "unix_date(survey_day)"
    tally_schema = (
        "phase string, route_code string, survey_day date, excess double, count long"
    )
    figure_schema = "phase string, route_code string, survey_day date, n_departures long, n_on_target long, excess_minutes double"

    def __init__(self, out: OutputFolder, trial: Trial) -> None:
        super().__init__(out)
        schema = "phase string, route_code string, hr int, target double"
        self.targets = BatchTable(
            out.spark, out.table_path("targets"), schema, bucket_by="route_code"
        )
        if self.targets.last_batch() is None:
            self.targets.write(
                compute_hourly_targets(trial.roster(FLAT), trial.merged_hours()), 0
            )

    def tally(self, history: DataFrame, batch: DataFrame) -> DataFrame:
        targets = self.targets.read(
            only=history.union(batch).select("route_code").distinct()
        )
        return (
            compute_accepted_deltas(history, batch)
            .join(targets, list(ROUTE_HOUR))
            .groupBy(
                *self.group, expr("greatest(headway - target, 0D)").alias("excess")
            )
            .agg(F.sum("count").alias("count"))
        )

    def summarize(self, deltas: DataFrame) -> DataFrame:
        return (
            self.tallies.folded(deltas)
            .groupBy(*self.group)
            .agg(
                F.sum("count").alias("n_departures"),
                expr("sum(IF(excess = 0, count, 0))").alias("n_on_target"),
                expr("sum(excess * count)").alias("excess_minutes"),
            )
        )


def compute_hourly_targets(flat_roster: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the strictest target per observed route code and hour. Members of a merged route inherit its target."""
    members = with_phase(
        flat_roster.selectExpr(
            "route_code_2 AS route_code", "route_code AS member"
        ).distinct(),
        FLAT,
    )
    return (
        merged.groupBy("phase", "route_code", "start_hour")
        .agg(F.min("target_freq_route").alias("target"))
        .join(members, ["phase", "route_code"], "left")
        .withColumn(
            "route_code",
            when(col("phase") == LINKED, col("route_code")).otherwise(col("member")),
        )
        .groupBy("phase", "route_code", col("start_hour").alias("hr"))
        .agg(F.min("target").alias("target"))
        .dropna()
    )


class IngestionMetrics(IncrementalAggregates):
    """Counts of received rows, distinct versions, distinct forms and late versions per phase and submission hour."""

    group = ("phase", "hour_start")
    group_size = "n_rows"
    partition = "unix_date(date(hour_start))"
    counters = ("n_rows", "n_versions", "n_late")
    tally_schema = "phase string, hour_start timestamp_ntz, form_id long, n_rows long, n_versions long, n_late long"
    figure_schema = "phase string, hour_start timestamp_ntz, n_rows long, n_versions long, n_forms long, n_late long"

    def __init__(self, out: OutputFolder) -> None:
        super().__init__(out, ("phase", "form_id", "departed_at", *FILE_VERSION_KEYS))

    def tally(self, history: DataFrame, batch: DataFrame) -> DataFrame:
        """Compute ingestion deltas. A rewritten file adds only the copies of a row beyond those it already had."""

        def count_added_rows(df: DataFrame, keys: list[str]) -> DataFrame:
            version_columns = (*keys, "submitted_at", "phase", "form_id", "departed_at")
            return (
                df.groupBy(*version_columns, *FILE_VERSION_KEYS)
                .agg(count("*").alias("copies"), count_if("known").alias("known"))
                .groupBy(*version_columns, "source_file")
                .agg(
                    (F.max("copies") - F.max("known")).alias("added"),
                    F.max("known").alias("known"),
                )
                .groupBy(*version_columns)
                .agg(
                    F.sum("added").alias("added"), (F.max("known") == 0).alias("is_new")
                )
            )

        return (
            apply_by_id(_union_versions(history, batch), "obs_id", count_added_rows)
            .filter("added > 0")
            .groupBy(
                "phase", start_of_hour("submitted_at").alias("hour_start"), "form_id"
            )
            .agg(
                F.sum("added").alias("n_rows"),
                count_if("is_new").alias("n_versions"),
                count_if(col("is_new") & is_late()).alias("n_late"),
            )
        )

    def summarize(self, deltas: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in self.counters]
        return (
            self.tallies.folded(deltas)
            .groupBy(*self.group)
            .agg(count("*").alias("n_forms"), *sums)
        )


def stream_departure_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each departure from a stream of forms, resubmissions and corrections.

    A late-arriving older version never overwrites a newer one, and exact duplicates are ignored.
    """
    return backfill(
        CurrentDepartures(OutputFolder(spark, out_dir).stream("current_departures")),
        data_dir,
    )


def stream_hourly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the headway statistics used for pricing as observations stream in.

    A valid correction replaces the previous headway, and an invalid one retracts it.
    """
    return backfill(
        HourlyHeadwayStats(OutputFolder(spark, out_dir).stream("hourly_figures")),
        data_dir,
    )


def stream_target_compliance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track, per route and day, how many departures in the subsidy hours meet their target headway.

    Members of a merged route are evaluated against their shared target. Departures in hours without a target are
    excluded.
    """
    out = OutputFolder(spark, out_dir).stream("target_compliance")
    return backfill(
        TargetCompliance(
            out, Trial(spark, data_dir).require("departures", *PRICING_INPUTS)
        ),
        data_dir,
    )


def stream_survey_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the hourly volume of incoming survey data, including duplicate and late records."""
    return backfill(
        IngestionMetrics(OutputFolder(spark, out_dir).stream("intake")), data_dir
    )
