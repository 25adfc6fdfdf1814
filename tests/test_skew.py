"""Test that excluding rows by key behaves the same on every code path."""

import pytest

from seatwise.operators.skew import MAX_BROADCAST_ROWS_SETTING, exclude_keys
from tests.support import assert_same_rows, configured, make_dataframe


@pytest.mark.parametrize(
    ("n_keys", "is_sieved"), [(0, False), (2, False), (300, True), (500, False)]
)
def test_exclude_keys_keeps_only_unmatched_rows(spark, n_keys, is_sieved):
    rows = [(key, f"row {key}") for key in (None, *range(1000), 999)]
    excluded_keys = range(0, 2 * n_keys, 2)
    with configured(spark, {MAX_BROADCAST_ROWS_SETTING: 2}):
        filtered_df = exclude_keys(
            make_dataframe(spark, rows, "key long, text string"),
            make_dataframe(spark, zip(excluded_keys), "key long"),
        )
        assert_same_rows(
            filtered_df, [row for row in rows if row[0] not in excluded_keys]
        )
    assert (
        "Union" in filtered_df._jdf.queryExecution().optimizedPlan().toString()
    ) == is_sieved
