"""Test generic operators against brute-force results on both the small-group and large-group code paths."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from seatwise.operators import graphs, joins
from seatwise.operators.audits import ROSTER_ONLY, SURVEY_ONLY, suggest_codes
from seatwise.operators.columns import clean_names, move_to_front
from seatwise.operators.graphs import connected_components, steps_to_goal
from seatwise.operators.grouped import group_apply
from seatwise.operators.ordering import (
    MAX_GROUP_ROWS_SETTING,
    carry_forward,
    number_rows,
    running_total,
    with_previous,
)
from seatwise.operators.quantiles import QUARTILES, summarize_counts
from seatwise.operators.skew import (
    MAX_BROADCAST_ROWS_SETTING,
    join_summaries,
    apply_bloom_filter,
)
from seatwise.operators.versions import latest_row, latest_rows
from tests.support import assert_same_rows, configured, make_dataframe

# With batches this small, each task can resolve only a small part of the graph locally.
TINY_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
    MAX_GROUP_ROWS_SETTING: 40,
}


@pytest.fixture(params=[4, 10_000], ids=["sliced", "whole"])
def either_path(request, spark):
    settings = {
        MAX_GROUP_ROWS_SETTING: request.param,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, settings):
        yield


@pytest.fixture(scope="module")
def ordered_groups():
    """Return sorted (key, rank, id) rows grouped by key, with one hot key and nullable keys and ranks."""
    rng = random.Random(3)
    groups = defaultdict(list)
    for row_id in range(300):
        key = rng.choice(["hot"] * 6 + [None, "b", f"own{row_id}"])
        groups[key].append((key, rng.choice([None, *range(20)]), row_id))
    return [
        sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[2]))
        for rows in groups.values()
    ]


def make_shuffled_dataframe(spark, groups):
    rows = [row for rows in groups for row in rows]
    return make_dataframe(
        spark, random.Random(0).sample(rows, len(rows)), "key string, rank int, id long"
    ).repartition(5)


def test_number_rows_orders_nulls_last(spark, either_path, ordered_groups):
    expected = [
        (*row, position, len(rows))
        for rows in ordered_groups
        for position, row in enumerate(rows, 1)
    ]
    assert_same_rows(
        number_rows(
            make_shuffled_dataframe(spark, ordered_groups), ["key"], ["rank", "id"]
        ),
        expected,
    )


def test_running_totals(spark, either_path, ordered_groups):
    expected = [
        (*row, cumulative_sum, sum(row[2] for row in rows))
        for rows in ordered_groups
        for row, cumulative_sum in zip(rows, accumulate(row[2] for row in rows))
    ]
    totals_df = running_total(
        make_shuffled_dataframe(spark, ordered_groups),
        ["key"],
        ["rank", "id"],
        col("id"),
        "so_far",
        "all",
    )
    assert_same_rows(totals_df, expected)


def test_with_previous_attaches_preceding_row(spark, either_path, ordered_groups):
    expected = [
        (row[2], prev and prev[2])
        for rows in ordered_groups
        for prev, row in zip([None, *rows], rows)
    ]
    result_df = with_previous(
        make_shuffled_dataframe(spark, ordered_groups), ["key"], ["rank", "id"]
    )
    assert_same_rows(result_df.selectExpr("id", "previous.id AS before"), expected)


def test_quantiles_interpolate_like_numpy(spark, either_path):
    rng = random.Random(5)
    groups = {
        "pair": [0.0, 25.0],
        "one": [7.0],
        "ties": rng.choices([1.0, 2.0, 9.0], k=90),
    }
    groups[None] = [rng.expovariate(0.1) for _ in range(202)]
    counts = [
        (key, value, n)
        for key, values in groups.items()
        for value, n in Counter(values).items()
    ]
    expected = [
        (
            key,
            len(values),
            float(np.mean(values)),
            *np.quantile(values, [0.25, 0.5, 0.75]).tolist(),
        )
        for key, values in groups.items()
    ]
    summary_df = summarize_counts(
        make_dataframe(spark, counts, "key string, x double, count long"),
        ["key"],
        "x",
        QUARTILES,
    )
    assert_same_rows(summary_df, expected)


def test_joins_are_null_safe(spark):
    left = make_dataframe(spark, [("a", 1), (None, 2), ("b", 3)], "key string, x int")
    right = make_dataframe(
        spark, [("a", 7), ("a", 7), ("a", 8), (None, 9), ("c", 0)], "key string, y int"
    )
    matches = [("a", 1, 7), ("a", 1, 7), ("a", 1, 8), (None, 2, 9)]
    assert_same_rows(
        joins.join_on(left, right.toDF("code", "y"), {"key": "code"}), matches
    )
    assert_same_rows(
        joins.natural_full_join(left, right), [*matches, ("b", 3, None), ("c", None, 0)]
    )
    assert_same_rows(
        joins.lookup_join(left, right, ["key"], ["y"]), [*matches[1:], ("b", 3, None)]
    )
    flagged_df = joins.membership_flag(left, right, ["key"], "known")
    assert_same_rows(flagged_df, [("a", 1, True), (None, 2, True), ("b", 3, False)])


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_join_audit_predicts_output_row_count(spark, how):
    left = make_dataframe(spark, [("a",), ("a",), (None,), ("b",)], "key string")
    right = make_dataframe(
        spark, [("a",)] * 3 + [(None,)] + [("c",)] * 5, "code string"
    )
    output_rows = joins.join_on(left, right, {"key": "code"}, how).count()
    assert_same_rows(
        joins.join_audit(left, right, {"key": "code"}, how),
        [(4, 9, 1, 5, 7, output_rows, 3)],
    )


def test_join_without_keys_raises(spark):
    with pytest.raises(ValueError, match="at least one key"):
        joins.natural_full_join(spark.range(2), spark.range(2).toDF("other"))


def test_selects_latest_version_per_key(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", 2, None),
        (None, None, "x"),
        (None, None, "y"),
    ]
    versions_df = make_dataframe(spark, rows, "key string, version int, value string")
    assert_same_rows(
        latest_row(versions_df.dropna(subset="key"), ["key"], ["version"]), [rows[1]]
    )
    assert_same_rows(latest_rows(versions_df, ["key"], ["version"]), rows[1:])


def test_normalizes_column_names_and_reorders_columns(spark):
    raw_df = (
        spark.range(1)
        .selectExpr("id", "id", "id")
        .toDF("Route Code", "routeCode", "No. `x`")
    )
    assert clean_names(raw_df).columns == ["route_code", "route_code_2", "no_x"]
    assert move_to_front(raw_df, ["No. `x`"]).columns == [
        "No. `x`",
        "Route Code",
        "routeCode",
    ]


def test_group_apply_allows_any_number_of_output_rows(spark):
    large_int = 2**60 + 1
    rows = [
        (large_int, 1.0),
        (large_int, 3.0),
        (large_int, 5.0),
        (large_int, 7.0),
        (None, 2.0),
        (None, 4.0),
        (3, 1.0),
    ]

    def filter_above_mean(group):
        return group[group["x"] > group["x"].mean()].assign(n=len(group))

    result_df = group_apply(
        make_dataframe(spark, rows, "key long, x double"),
        ["key"],
        filter_above_mean,
        "x double, n int",
    )
    assert_same_rows(
        result_df, [(large_int, 5.0, 4), (large_int, 7.0, 4), (None, 4.0, 2)]
    )


def test_group_apply_chunks_large_groups_only_when_requested(spark):
    df = spark.range(11).selectExpr("'all' AS key", "10 - id AS x")

    def get_first_and_last(chunk):
        return pd.DataFrame(
            {"first": [chunk["x"].iloc[0]], "last": [chunk["x"].iloc[-1]]}
        )

    with configured(spark, {MAX_GROUP_ROWS_SETTING: 5}):
        chunks_df = group_apply(
            df,
            ["key"],
            get_first_and_last,
            "first long, last long",
            order=["x"],
            chunk_rows=4,
        )
        assert_same_rows(chunks_df, [("all", 0, 3), ("all", 4, 7), ("all", 8, 10)])
    large_df = spark.range(200_000).selectExpr("'all' AS key", "id AS x")
    assert_same_rows(
        group_apply(
            large_df, ["key"], get_first_and_last, "first long, last long", order=["x"]
        ),
        [("all", 0, 199_999)],
    )


def test_group_apply_preserves_int64_precision_with_nulls(spark):
    large_int = 2**60 + 1
    rows = [(key, large_int, [large_int]) for key in range(100)] + [
        (key, None, [None]) for key in range(50)
    ]

    def summarize_as_strings(group):
        has_no_nulls = not group["x"].hasnans
        return pd.DataFrame(
            {
                "x": [str(group["x"].max())],
                "listed": [str(group["xs"][0][0]) if has_no_nulls else None],
            }
        )

    df = make_dataframe(spark, rows, "key int, x long, xs array<long>")
    result_df = group_apply(
        df, ["key"], summarize_as_strings, "x string, listed string"
    )
    assert_same_rows(
        result_df,
        [
            (key, str(large_int), str(large_int) if key >= 50 else None)
            for key in range(100)
        ],
    )


def test_carry_forward_fills_across_slices(spark):
    rows = [
        (key, pos, pos if pos % 11 == 3 else None)
        for key in ("a", None)
        for pos in range(30)
    ]
    with configured(spark, {MAX_GROUP_ROWS_SETTING: 4}):
        filled_df = carry_forward(
            make_dataframe(spark, rows, "key string, place int, value int"),
            ["key"],
            ["place"],
            "value",
        )
    assert_same_rows(
        filled_df,
        [
            (key, pos, pos - (pos - 3) % 11 if pos >= 3 else None)
            for key, pos, _ in rows
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_summaries_distributes_hot_key_across_partitions(spark, how):
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id < 500 THEN id DIV 2 WHEN id < 600 THEN id END AS key"
    )
    with configured(
        spark, {MAX_BROADCAST_ROWS_SETTING: 10, "spark.sql.adaptive.enabled": False}
    ):
        joined_df = join_summaries(
            df,
            df.groupBy("key").count().where("count > 1"),
            ["key"],
            "count",
            "id",
            how,
        )
        result_rows = joined_df.selectExpr(
            "count AS size", "spark_partition_id() AS task"
        ).collect()
    assert Counter(row.size for row in result_rows) == Counter(
        {2: 500, 300: 300, None: 100 * (how == "left")}
    )
    assert len({row.task for row in result_rows if row.size == 300}) == 8


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = {
        row.id
        for row in apply_bloom_filter(
            spark.range(5000), spark.range(0, 5000, 10), ["id"]
        ).collect()
    }
    assert matched_ids >= set(range(0, 5000, 10)) and len(matched_ids) < 510


def estimate_plan_bytes(df) -> int:
    """Return the optimizer's size estimate in bytes.

    If the estimate compounds across iterations, long chains take longer to plan than to execute.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


@pytest.mark.parametrize(
    "settings", [{}, TINY_BATCH_SETTINGS], ids=["one_batch", "tiny_batches"]
)
def test_connected_components_on_chain_star_and_cycle(spark, settings):
    nodes = [f"n{node_id}" for node_id in random.Random(1).sample(range(10_000), 400)]
    chain = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [edges[0], edges[0][::-1], ("alone", "alone"), ("loose", None)]
    with configured(spark, settings):
        result_df = connected_components(
            make_dataframe(spark, edges, "a string, b string")
        )
    assert_same_rows(
        result_df,
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
        ],
    )
    assert estimate_plan_bytes(result_df) < 2**20


@pytest.mark.parametrize(
    "settings", [{}, TINY_BATCH_SETTINGS], ids=["one_batch", "tiny_batches"]
)
def test_steps_to_goal_matches_breadth_first_search(spark, settings):
    rng = random.Random(2)
    chain = [f"c{node_id}" for node_id in rng.sample(range(10_000), 200)]
    random_nodes = [f"t{node_id}" for node_id in range(40)]
    edges = [
        *zip(chain, [*chain[1:], None]),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("w", "x"),
        ("self", "self"),
    ]
    edges += [
        (rng.choice(random_nodes), rng.choice([*random_nodes, None, chain[20], "x"]))
        for _ in range(70)
    ]
    steps, frontier = {}, {None}
    while frontier := {
        node for node, target in edges if target in frontier and node not in steps
    }:
        steps |= dict.fromkeys(frontier, max(steps.values(), default=0) + 1)
    with configured(spark, settings):
        result_df = steps_to_goal(
            make_dataframe(spark, edges, "node string, target string")
        )
    assert_same_rows(result_df, steps.items())
    assert estimate_plan_bytes(result_df) < 2**20


def test_steps_to_goal_does_not_rematerialize_edges_of_layered_graph(
    spark, monkeypatch
):
    node_ids = iter(random.Random(3).sample(range(10_000), 16))
    layers = [(f"r{next(node_ids)}", f"r{next(node_ids)}") for _ in range(8)]
    edges = [
        (node, target)
        for layer, prev_layer in zip(layers, [[None], *layers])
        for node in layer
        for target in prev_layer
    ]
    materialized_columns = []
    original_materialize = graphs.materialize_table
    monkeypatch.setattr(
        graphs,
        "materialize_table",
        lambda df: materialized_columns.append(df.columns) or original_materialize(df),
    )
    with configured(spark, {MAX_GROUP_ROWS_SETTING: 8}):
        result_df = steps_to_goal(
            make_dataframe(spark, edges, "node string, target string")
        )
    assert_same_rows(
        result_df,
        [(node, steps) for steps, layer in enumerate(layers, 1) for node in layer],
    )
    assert (
        sum("target" in columns for columns in materialized_columns)
        == 3
        < materialized_columns.count(["node", "steps"])
    )


def test_suggest_codes_returns_all_pairs_within_edit_distance_one(spark):
    def edit_distance(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        return min(
            edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
            edit_distance(a[1:], b) + 1,
            edit_distance(a, b[1:]) + 1,
        )

    def normalize(code: str) -> str:
        return code.strip(" ").lower().replace("-", "_")

    rng = random.Random(4)
    roster_codes, survey_codes = (
        {"".join(rng.choices("aAé𝒳-_ ", k=rng.randint(0, 4))) for _ in range(45)}
        for _ in range(2)
    )
    matches = [
        (a, b, distance)
        for a in roster_codes
        for b in survey_codes
        if (distance := edit_distance(normalize(a), normalize(b))) <= 1
    ]
    candidate_counts = Counter(a for a, _, _ in matches)
    rows = [("p", code, ROSTER_ONLY) for code in roster_codes] + [
        ("p", code, SURVEY_ONLY) for code in survey_codes
    ]
    rows.append(("q", "a", SURVEY_ONLY))
    result_df = suggest_codes(
        make_dataframe(spark, rows, "phase string, route_code string, side string")
    )
    assert_same_rows(
        result_df,
        [("p", a, b, distance, candidate_counts[a]) for a, b, distance in matches],
    )
