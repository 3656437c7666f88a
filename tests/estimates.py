"""Error-bound checks for approximate results."""

import math

from pyspark.sql import DataFrame

from tests.comparison import sorted_rows, sql_rows


def assert_count_is_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(0.03 * exact, 2), (estimate, exact)


def assert_running_visitors(uv_day: DataFrame, data_dir) -> None:
    """Assert that every arrival minute has a (time, uv) row close to the exact day-to-date unique visitor count."""
    exact_rows = sql_rows(
        data_dir,
        "requests, arrival_minutes",
        """SELECT time, count(DISTINCT device_id) FROM arrival_minutes LEFT JOIN requests
           ON arrival_minute BETWEEN date_trunc('day', time + INTERVAL 8 HOUR) - INTERVAL 8 HOUR AND time GROUP BY 1""",
    )
    for (time, estimate), (exact_time, exact_count) in zip(
        sorted_rows(uv_day), exact_rows, strict=True
    ):
        assert time == exact_time
        assert_count_is_close(estimate, exact_count)


def rank_bounds(
    sorted_values: list[float], fraction: float, rank_error: float
) -> tuple[float, float]:
    """Return the lower and upper bounds for a percentile of `sorted_values`, given a relative `rank_error`."""
    count = len(sorted_values)
    ranks = (
        math.floor((fraction - rank_error) * count),
        math.ceil((fraction + rank_error) * count) + 1,
    )
    low, high = (sorted_values[min(max(rank, 1), count) - 1] for rank in ranks)
    return low, high
