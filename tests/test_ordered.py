"""Tests for running totals, next values and percentiles against pure Python, with and without bucketing."""

import math
from collections import Counter
from statistics import median_low

import numpy as np
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.made_up import make_df
from tripstrata.limits import MAX_GROUP_ROWS
from tripstrata.operators import ordered

FIELDS = {"key": "string", "value": "double"}
VALUE_STRATEGY = st.sampled_from([0.0, 1.0, 2.5]) | st.floats(-1e6, 1e6).map(
    lambda value: value + 0.0
)
ROWS_STRATEGY = st.lists(
    st.tuples(st.sampled_from("aab"), VALUE_STRATEGY), min_size=10, max_size=80
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@pytest.fixture(params=[3, MAX_GROUP_ROWS.default], autouse=True)
def bucket_rows(request, configure):
    configure(MAX_GROUP_ROWS.setting, request.param)


@HYPOTHESIS_SETTINGS
@given(ROWS_STRATEGY)
@example([("a", 7.0)])
def test_percentiles_are_exact(spark, rows):
    actual_df = (
        ordered.rank_values(make_df(spark, FIELDS, rows), ["key"], "value")
        .groupBy("key")
        .agg(
            ordered.lower_median("value"),
            *(ordered.percentile("value", p) for p in (0, 29, 100))
        )
    )
    groups = {
        key: [value for row_key, value in rows if row_key == key] for key, _ in rows
    }
    assert_rows_equal(
        actual_df,
        (
            (key, median_low(values), *map(float, np.percentile(values, [0, 29, 100])))
            for key, values in groups.items()
        ),
    )


@HYPOTHESIS_SETTINGS
@given(ROWS_STRATEGY)
@example([("a", value) for value in (-math.inf, -1e308, 0.0, 5e-324, 1e308, math.inf)])
def test_running_totals_and_next_values_span_buckets(spark, rows):
    counts_df = make_df(spark, FIELDS, rows).groupBy("key", "value").count()
    totals_df = ordered.with_running_totals(counts_df, ["key"], "value", ["count"])
    expected = []
    for (key, value), count in Counter(rows).items():
        group = [row_value for row_key, row_value in rows if row_key == key]
        higher_values = [row_value for row_value in group if row_value > value]
        running_total = len(group) - len(higher_values)
        expected.append(
            (
                key,
                value,
                count,
                running_total,
                len(group),
                min(higher_values, default=None),
            )
        )
    assert sorted(
        ordered.with_next_value(totals_df, ["key"], "value").collect()
    ) == sorted(expected)
