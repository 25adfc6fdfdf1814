"""Validate sketches, resampling and models against exact computations or held-out data."""

import math
import random
from datetime import timedelta
from itertools import chain, combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from seatwise.design import TREATMENT
from seatwise.models.clustering import cluster_points
from seatwise.models.forecast import forecast_last_days
from seatwise.models.hour_effects import estimate_hours
from seatwise.models.routes import (
    describe_routes,
    predict_fares,
    predict_inclusion_probabilities,
)
from seatwise.operators import resampling
from seatwise.operators.assignment import assign_stages
from seatwise.plans import estimates, fieldwork, randomization
from seatwise.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    run_crosscheck_query,
    write_inputs,
)

BASELINE_SCHEMA = "phase string, branch_code string, strata string, headway double, fare double, seats double"
DAY_PARTS = ["morning", "midday", "evening"]


@pytest.fixture(scope="module", params=["sample_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def accepted(data_dir):
    return run_crosscheck_query("departure_ingest", data_dir).to_pandas()


def is_within_rank_tolerance(
    estimate: float, values, quantile: float, tolerance: float
) -> bool:
    sorted_values, n = sorted(values), len(values)
    min_rank = max(math.floor((quantile - tolerance) * n), 1)
    max_rank = min(math.ceil((quantile + tolerance) * n) + 1, n)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approximate_quartiles_have_rank_error_within_one_percent(
    spark, data_dir, accepted
):
    groups = (
        accepted.groupby(["phase", "route_code", "hr"])["headway"].agg(list).to_dict()
    )
    rows = fieldwork.hourly_quartiles_approx(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(groups)
    for row in rows:
        values = groups[row[:3]]
        assert (row.n, row.mean, row.iqr) == pytest.approx(
            (len(values), np.mean(values), row.p75 - row.p25)
        )
        assert all(
            is_within_rank_tolerance(
                row[f"p{percentile}"], values, percentile / 100, 0.01
            )
            for percentile in (25, 50, 75)
        )


def test_merged_sketches_have_rank_error_within_two_percent(spark, data_dir):
    groups = {}
    for row in run_crosscheck_query("departure_ingest", data_dir).to_pylist():
        phase = row["phase"]
        park = row["park_name"]
        day = row["survey_day"]
        week_start = day - timedelta(days=day.weekday())
        for key in [
            ("week", phase, park, week_start),
            ("park", phase, park, None),
            ("phase", phase, None, None),
        ]:
            groups.setdefault(key, []).append(row["headway"])
    rows = fieldwork.park_quartiles_rollup(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row[:4]]
        assert row.n == len(values)
        assert is_within_rank_tolerance(
            row.p50, values, 0.5, 0.02
        ) and is_within_rank_tolerance(row.p75, values, 0.75, 0.02)


def test_coverage_is_within_five_percent(spark, data_dir, accepted):
    rows = fieldwork.survey_coverage_approx(spark, data_dir).collect()
    assert len(rows) == accepted.groupby(["phase", "survey_day"]).ngroups
    for row in rows:
        cumulative = accepted[
            (accepted["phase"] == row.phase)
            & (accepted["survey_day"] <= row.survey_day)
        ]
        exact_counts = (
            cumulative["stage"].nunique(),
            cumulative["route_code"].nunique(),
            cumulative.groupby(["route_code", "hr"]).ngroups,
        )
        assert row.n_departures == len(cumulative)
        assert row[3:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def is_within_bootstrap_bounds(row, values: np.ndarray) -> bool:
    means = np.random.default_rng(0).choice(values, (2500, len(values))).mean(axis=1)
    lower_min, lower_max, upper_min, upper_max = np.quantile(
        means, [0.01, 0.12, 0.88, 0.99]
    )
    return (
        lower_min - 1e-9 <= row.low <= lower_max + 1e-9
        and upper_min - 1e-9 <= row.high <= upper_max + 1e-9
    )


def test_bootstrap_intervals_match_numpy_reference(spark, data_dir, accepted):
    headways = {
        key: values.to_numpy()
        for key, values in accepted.groupby(["phase", "route_code"])["headway"]
    }
    rows = fieldwork.headway_bootstrap_interval(spark, data_dir).collect()
    assert len(rows) == len(headways)
    for row in rows:
        assert (row.n, row.mean_headway) == pytest.approx(
            (len(headways[row[:2]]), headways[row[:2]].mean())
        )
        assert (row.low is None) == (row.high is None) == (row.n < 20)
    assert (
        sum(
            not is_within_bootstrap_bounds(row, headways[row[:2]])
            for row in rows
            if row.n >= 20
        )
        <= 2
    )


def test_multi_block_route_is_resampled_deterministically_as_one_group(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate(
        [rng.exponential(20, 3 * resampling.BLOCK_SIZE), np.full(3000, 5.0)]
    )
    rows = [("p", "hot", value) for value in values]
    departures = make_dataframe(
        spark, rows, "phase string, route_code string, headway double"
    )
    (row,) = resampling.bootstrap_intervals(departures).collect()
    assert row.mean_headway == pytest.approx(values.mean())
    assert is_within_bootstrap_bounds(row, values)
    assert_same_rows(
        resampling.bootstrap_intervals(departures.repartition(5)), [tuple(row)]
    )


@pytest.mark.parametrize("replace", [True, False])
def test_block_draw_counts_sum_to_group_total(replace):
    total_draws = np.full(4000, 50)
    bounds = [0, 1, 30, 37, 100, 101]
    block_draws = [
        resampling.count_draws_in_range(*block, 101, total_draws, ("key",), replace)
        for block in zip(bounds, bounds[1:])
    ]
    assert (sum(block_draws) == total_draws).all()
    probability = 29 / 101
    variance = 50 * probability * (1 - probability) * (1 if replace else 51 / 100)
    assert (block_draws[1].mean(), block_draws[1].var()) == pytest.approx(
        (50 * probability, variance), rel=0.08
    )


def test_p_values_match_exact_permutation_test(spark):
    rng = random.Random(6)
    strata = {"A": range(4), None: range(4, 7), "C": range(7, 8)}
    values = {
        unit: (rng.uniform(0, 9), 5.0 * unit if unit in (0, 1, 2, 7) else None, None)
        for unit in range(8)
    }
    rows = [
        ("p", str(unit), stratum, *values[unit])
        for stratum, units in strata.items()
        for unit in units
    ]
    assigned = assign_stages(make_dataframe(spark, rows, BASELINE_SCHEMA))

    def compute_mean_difference(treated: set, measure_index: int) -> float:
        non_null = {
            unit: row[measure_index]
            for unit, row in values.items()
            if row[measure_index] is not None
        }
        arms = [
            [
                value
                for unit, value in non_null.items()
                if (unit in treated) == is_treated
            ]
            for is_treated in (True, False)
        ]
        return np.mean(arms[0]) - np.mean(arms[1]) if all(arms) else math.inf

    # An odd-sized stratum has equally many floor(n/2) and ceil(n/2) subsets, so all assignments are equally likely.
    treatment_subsets = [
        [
            subset
            for size in {len(units) // 2, (len(units) + 1) // 2}
            for subset in combinations(units, size)
        ]
        for units in strata.values()
    ]
    treated_units = {
        int(row.branch_code) for row in assigned.collect() if row.group == TREATMENT
    }
    actual = {
        row[:2]: row[2:]
        for row in resampling.permutation_test(assigned, ["p", "absent"]).collect()
    }
    for measure_index, name in enumerate(["headway", "fare"]):
        observed = compute_mean_difference(treated_units, measure_index)
        exact_p_value = np.mean(
            [
                abs(compute_mean_difference(set(chain(*subsets)), measure_index))
                >= abs(observed) - 1e-9
                for subsets in product(*treatment_subsets)
            ]
        )
        assert actual.pop(("p", name)) == (
            pytest.approx(observed),
            pytest.approx(exact_p_value, abs=0.05),
        )
    assert list(actual.values()) == [(None, None)] * 4


def test_multi_block_stratum_p_values_match_normal_approximation(spark):
    n = 2 * resampling.BLOCK_SIZE + 501
    values = np.random.default_rng(2).normal(100, 1, (n, 3))
    assigned = assign_stages(
        make_dataframe(
            spark,
            [("p", str(unit), "A", *row) for unit, row in enumerate(values)],
            BASELINE_SCHEMA,
        )
    )
    rows = resampling.permutation_test(assigned, ["p"]).collect()
    for row in rows:
        assert row.p_value == pytest.approx(
            math.erfc(abs(row.difference) / math.sqrt(8 / n)), abs=0.05
        )
    assert_same_rows(
        resampling.permutation_test(assigned.repartition(3), ["p"]), map(tuple, rows)
    )


def test_p_values_match_monte_carlo_reference(spark, data_dir):
    baselines = run_crosscheck_query("stage_baseline", data_dir).to_pandas()
    rng = np.random.default_rng(3)
    balance = (
        run_crosscheck_query("assignment_balance", data_dir)
        .to_pandas()
        .set_index(["phase", "measure"])
    )
    rows = randomization.balance_permutation_test(spark, data_dir).collect()
    assert len(rows) == 6
    for row in rows:
        strata = [
            units
            for _, units in baselines[baselines["phase"] == row.phase].groupby(
                "strata", dropna=False
            )
        ]
        values = pd.concat(strata)[row.measure].to_numpy()
        treated = np.hstack(
            [
                rng.random((4000, n)).argsort()
                < (n + rng.integers(2, size=(4000, 1))) // 2
                for n in map(len, strata)
            ]
        )
        arm_means = [
            np.ma.masked_invalid(np.where(mask, values, np.nan)).mean(axis=1)
            for mask in (treated, ~treated)
        ]
        abs_differences = abs(arm_means[0] - arm_means[1]).filled(np.inf)
        observed_means = balance.loc[row[:2]]
        assert row.difference == pytest.approx(
            observed_means["mean_treatment"] - observed_means["mean_control"]
        )
        assert row.p_value == pytest.approx(
            np.mean(abs_differences >= abs(row.difference) - 1e-9), abs=0.06
        )


def test_imputed_hours_match_dense_least_squares_fit(spark, data_dir):
    stats = run_crosscheck_query("stats_prepare", data_dir).to_pandas()
    stats = stats[
        stats["route_code"].notna()
        & stats["start_hour"].between(0, 23)
        & (stats["oaf"] > 0)
    ]
    gaps = run_crosscheck_query("window_coverage_gaps", data_dir).to_pandas()
    expected = []
    for phase, observed in stats.groupby("phase"):
        design_matrix = pd.concat(
            [pd.get_dummies(observed[name]) for name in ("route_code", "start_hour")],
            axis=1,
        )
        effects = dict(
            zip(
                design_matrix,
                np.linalg.lstsq(design_matrix.to_numpy(float), np.log(observed["oaf"]))[
                    0
                ],
            )
        )
        for _, code, hour, _ in gaps[gaps["phase"] == phase].itertuples(index=False):
            estimate = (
                math.exp(effects[code] + effects[hour])
                if code in effects and hour in effects
                else None
            )
            expected.append(
                (
                    phase,
                    code,
                    hour,
                    int((observed["route_code"] == code).sum()),
                    estimate,
                )
            )
    assert_same_rows(estimates.unobserved_hours_fill(spark, data_dir), expected)


def test_hour_is_imputed_only_within_connected_component(spark):
    observed = [
        ("a", 7, 10),
        ("a", 8, 20),
        ("b", 8, 5),
        ("b", 9, 15),
        ("c", 15, 8),
        ("c", 16, 4),
        ("d", 16, 1),
    ]
    rows = [("p", *row) for row in observed]
    stats = make_dataframe(
        spark, rows, "phase string, route_code string, start_hour int, oaf double"
    )
    expected = [
        ("a", 9, 2, 60.0),
        ("d", 15, 1, 2.0),
        ("a", 15, 2, None),
        ("a", 0, 2, None),
        ("new", 8, 0, None),
    ]
    missing_hours = make_dataframe(
        spark,
        [("p", *row[:2]) for row in expected],
        "phase string, route_code string, start_hour int",
    )
    assert_same_rows(
        estimate_hours(missing_hours, stats, ["p"]).drop("phase"), expected
    )


def test_forecast_beats_constant_baseline_on_held_out_week(spark, sample_data):
    departures = run_crosscheck_query("departure_ingest", sample_data).to_pandas()
    held_out = departures["survey_day"] > departures["survey_day"].max() - timedelta(
        days=7
    )
    forecast = estimates.headway_forecast(spark, sample_data).toPandas()
    scored = departures[held_out].merge(forecast)

    def compute_pinball_loss(prediction) -> float:
        error = scored["headway"] - prediction
        return np.maximum(0.75 * error, -0.25 * error).mean()

    assert len(scored) == held_out.sum() == forecast["n_test"].sum()
    assert len(departures[~held_out].merge(forecast)) == forecast["n_train"].sum()
    assert forecast["predicted_p75"].between(0, 1e6).all()
    assert compute_pinball_loss(scored["predicted_p75"]) <= 0.88 * compute_pinball_loss(
        departures[~held_out]["headway"].quantile(0.75)
    )


def test_forecast_has_no_leakage_from_held_out_week(spark):
    def predict(*rows):
        departures = make_dataframe(
            spark, rows, "phase string, route_code string, day int, headway double"
        )
        dated = departures.selectExpr(
            "*", "9 AS hr", "date_add(DATE '2025-03-01', day) AS survey_day"
        )
        return {
            row.route_code: row.predicted for row in forecast_last_days(dated).collect()
        }

    train_rows = [("p", "a", 0, 10.0), ("p", "a", 3, 30.0), ("p", "b", 3, 0.0)]
    predictions = predict(*train_rows, ("p", "a", 4, 1.0), ("q", "unseen", 10, 1.0))
    assert predictions == predict(
        *train_rows, ("p", "a", 4, 500.0), ("q", "unseen", 10, 70.0)
    )
    assert predictions["a"] > predictions["unseen"] > 0
    assert predict(train_rows[0], ("p", "b", 9, 1.0)) == {"b": 10.0}
    assert predict(*train_rows) == {"a": None, "b": None}


def min_within_cluster_sse(points: np.ndarray, k: int) -> float:
    rng, best_sse = np.random.default_rng(0), math.inf
    for _ in range(40):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(25):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_sse = min(best_sse, sq_distances.min(axis=1).sum())
    return best_sse


def test_profile_strata_are_compact_converged_and_ordered_by_centroid(spark, data_dir):
    strata = estimates.strata_from_profiles(spark, data_dir).toArrow()
    assert_same_rows(
        strata.drop_columns("stratum"), run_crosscheck_query("day_profiles", data_dir)
    )
    for _, stages in strata.to_pandas().groupby("phase"):
        points = np.log(stages[DAY_PARTS])
        centroids = points.groupby(stages["stratum"]).mean()
        sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assigned_sq_distances = sq_distances[
            np.arange(len(sq_distances)), stages["stratum"] - 1
        ]
        assert (
            list(centroids.index) == [1, 2, 3, 4, 5, 6, 7]
            and centroids.sum(axis=1).is_monotonic_increasing
        )
        assert (
            assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12
        ).mean() >= 0.95
        assert assigned_sq_distances.sum() <= 1.5 * min_within_cluster_sse(
            points.to_numpy(), 7
        )


def test_clustering_handles_few_points_and_extreme_outliers(spark):
    groups = {
        "one": [2.0] * 5,
        "few": [1.0, 1.0, 3.0, 9.0],
        "outlier": [1e4, *[n / 100 for n in range(30)]],
    }
    points = make_dataframe(
        spark,
        [(name, [x]) for name, xs in groups.items() for x in xs],
        "name string, point array<double>",
    )
    points = points.withColumn("point", expr("array(point[0], 0D, 1D)"))
    clustered = cluster_points(points, "name", 3, 4).selectExpr(
        "name", "point[0] AS x", "cluster"
    )
    labels = clustered.toPandas().sort_values("x").groupby("name")["cluster"].agg(list)
    assert (labels["one"], labels["few"]) == ([1] * 5, [1, 1, 2, 3])
    assert set(labels["outlier"]) == {1, 2, 3, 4} and labels["outlier"] == sorted(
        labels["outlier"]
    )
    reclustered = cluster_points(points.repartition(5), "name", 3, 4).selectExpr(
        "name", "point[0] AS x", "cluster"
    )
    assert_same_rows(reclustered, clustered)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()


def test_inclusion_probabilities_are_calibrated_and_rank_held_out_routes(
    spark, sample_data
):
    routes = estimates.eligibility_model(spark, sample_data).toPandas()
    labelled = routes.dropna(subset="label")
    assert routes["probability"].between(0, 1).all() and len(labelled) < len(routes)
    assert labelled["probability"].mean() == pytest.approx(
        labelled["label"].mean(), abs=0.05
    )
    baseline_auc = compute_roc_auc(labelled["mean_headway"], labelled["label"])
    assert (
        compute_roc_auc(labelled["probability"], labelled["label"])
        >= baseline_auc - 0.05
    )


def test_route_is_scored_without_label_leakage(spark, odd_data):
    routes = describe_routes(read_table(spark, odd_data, "route_list"))
    stats = read_table(spark, odd_data, "hourly_stats")
    before = {
        row.route_code: row
        for row in predict_inclusion_probabilities(routes, stats).collect()
    }
    code = min(code for code, row in before.items() if row.label == 1)
    flipped = routes.withColumn(
        "label", when(col("route_code") == code, 0).otherwise(col("label"))
    )
    after = {
        row.route_code: row.probability
        for row in predict_inclusion_probabilities(flipped, stats).collect()
    }
    assert after[code] == pytest.approx(before[code].probability, abs=1e-9)
    assert (
        max(
            abs(after[other_code] - row.probability)
            for other_code, row in before.items()
        )
        > 0.01
    )


@pytest.mark.parametrize("label", [0, 1, None])
def test_inclusion_probabilities_handle_single_class_or_null_labels(
    spark, odd_data, label
):
    routes = describe_routes(read_table(spark, odd_data, "route_list")).withColumn(
        "label", lit(label).cast("int")
    )
    probabilities = predict_inclusion_probabilities(
        routes, read_table(spark, odd_data, "hourly_stats")
    ).toPandas()["probability"]
    assert probabilities.to_numpy() == pytest.approx(
        0.5 if label is None else label, abs=0.05
    )


def test_predicted_fares_are_null_when_training_lengths_are_constant(spark):
    rows = [
        ("a", 0.1, 1000.0),
        ("b", 0.1, 3000.0),
        ("c", 0.1, 2000.0),
        ("d", 9.0, None),
    ]
    fares = predict_fares(
        make_dataframe(spark, rows, "route_code string, length_km double, fare double")
    )
    assert_same_rows(fares, [(*row, None, None) for row in rows])


@pytest.mark.parametrize(
    "job",
    [
        estimates.unobserved_hours_fill,
        estimates.headway_forecast,
        estimates.strata_from_profiles,
        estimates.eligibility_model,
        fieldwork.headway_bootstrap_interval,
        fieldwork.park_quartiles_rollup,
    ],
)
def test_empty_input_returns_no_estimates(spark, tmp_path, job):
    assert job(spark, write_inputs(tmp_path)).collect() == []
