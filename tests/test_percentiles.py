"""Tests for exact percentiles interpolated at rank (n+1)p (the Weibull method)."""

import numpy as np
import pytest

from logpulse.operators.percentiles import fractions_by_column_name, percentiles
from tests.comparison import assert_same_rows
from tests.samples import create_df


def test_percentiles_match_known_values(spark):
    rows = [
        (size, float(value)) for size in (1, 10, 200) for value in range(1, size + 1)
    ]
    assert_same_rows(
        percentiles(
            create_df(spark, "size int, value double", rows),
            ["size"],
            "value",
            fractions_by_column_name(),
        ),
        [
            (1, 1, 1.0, 1.0, 1.0, 1.0),
            (10, 10, 10.0, 10.0, 8.25, 5.5),
            (200, 200, 198.99, 190.95, 150.75, 100.5),
        ],
    )


def test_weighted_percentiles_match_numpy_across_distributions(spark):
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.lognormal(0, 30, 500) * rng.choice([-1, 1], 500),
        "narrow": 86_400 + rng.random(500),
        "tied": rng.integers(-2, 3, 500).astype(float),
        "tiny": np.array([5e-324, 0.0, -5e-324, 1e-300]),
        None: rng.random(7),
    }
    weights = {name: rng.integers(1, 5, len(values)) for name, values in groups.items()}
    rows = [
        (name, *pair)
        for name in groups
        for pair in zip(groups[name].tolist(), weights[name].tolist())
    ]
    rows += [
        (name, value, 9)
        for name in ("tied", "unusable")
        for value in (None, np.nan, np.inf, -np.inf)
    ]
    fractions = (0.0, 0.001, 0.25, 0.5, 0.999, 1.0)
    actual_df = percentiles(
        create_df(spark, "name string, value double, n bigint", rows),
        ["name"],
        "value",
        fractions_by_column_name(fractions),
        "n",
    )
    repeated = {
        name: np.repeat(values, weights[name]) for name, values in groups.items()
    }
    expected = {
        name: np.quantile(values, fractions, method="weibull").tolist()
        for name, values in repeated.items()
    }
    assert_same_rows(
        actual_df, [(name, len(repeated[name]), *expected[name]) for name in groups]
    )


def test_derives_column_names_from_fractions():
    assert list(fractions_by_column_name([0.999, 0.07, 0.5, 0, 1])) == [
        "pen99_9th",
        "pen7th",
        "pen50th",
        "pen0th",
        "pen100th",
    ]


def test_rejects_out_of_range_fractions(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        percentiles(spark.range(1), [], "id", {"too_high": 1.5})
