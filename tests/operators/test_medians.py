import math
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.operators import medians
from tabwright.operators.medians import exact_medians, out_of_fold_medians


def expected_median(values):
    non_missing = [
        value for value in values if value is not None and not math.isnan(value)
    ]
    return len(non_missing), statistics.median(non_missing) if non_missing else None


def test_exact_medians_on_edge_case_distributions(table):
    rng, size = np.random.default_rng(0), 2000
    distributions = {
        "spread": rng.normal(size=size),
        "neighbouring_doubles": 1e9 + rng.integers(0, 500, size) * 2.0**-23,
        "every_magnitude": rng.choice([-1, 1], size) * 10 ** rng.uniform(-30, 30, size),
        "hot_value": np.where(rng.random(size) < 0.4, 7.25, rng.normal(7, 1, size)),
        "far_apart_middle": np.repeat([-1e300, 3.0], size // 2),
        "infinite_ends": np.r_[[np.inf, np.inf, -np.inf], 1e18 * rng.random(size - 3)],
        "gaps": np.where(rng.random(size) < 0.5, np.nan, rng.integers(0, 9, size)),
        "empty": np.full(size, np.nan),
    }
    schema = ", ".join(f"{name} double" for name in distributions)
    actual = exact_medians(
        table(zip(*distributions.values(), strict=True), schema, 5), list(distributions)
    )
    assert actual == {
        name: expected_median(values) for name, values in distributions.items()
    }


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.floats(width=32, allow_infinity=False), max_size=40))
def test_exact_medians_on_arbitrary_floats(table, values):
    actual = exact_medians(table([(value,) for value in values], "x double"), ["x"])
    assert actual["x"] == expected_median(values)


def test_two_middle_integers_are_averaged(table):
    df = table([(1,), (2,), (3,), (10,), (None,)], "x int")
    assert exact_medians(df, ["x"]) == {"x": (4, 2.5)}


@pytest.mark.parametrize("bins", [4, 2**15])
def test_out_of_fold_medians(table, monkeypatch, bins):
    monkeypatch.setattr(medians, "_MAX_BINS", bins)
    rng = np.random.default_rng(1)
    rows = [(i % 4, rng.normal(i % 4), 5.0 if i % 4 == 2 else None) for i in range(203)]
    df = table(rows, "fold int, x double, lonely double", 3)
    for fold, actual in enumerate(out_of_fold_medians(df, ["x", "lonely"], "fold", 4)):
        _, x_values, sparse_values = zip(
            *[row for row in rows if row[0] != fold], strict=True
        )
        assert actual == {
            "x": expected_median(x_values),
            "lonely": expected_median(sparse_values),
        }
