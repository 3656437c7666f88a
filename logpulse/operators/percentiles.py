"""Exact percentiles for groups of any size.

Percentile p of n sorted values lies at rank (n+1)p, interpolated linearly and clamped to the minimum and maximum
value: definition 6 in Hyndman and Fan, "Sample Quantiles in Statistical Packages" (1996). Spark's built-in
`percentile` uses a different definition and holds each group's distinct values in one task's memory.
"""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, log2, signum, when

from logpulse.functions.text import null_if_not_finite
from logpulse.operators.joins import join_groups

STANDARD_FRACTIONS = (0.99, 0.95, 0.75, 0.5)

_BUCKETS_PER_DOUBLING = 128
_SMALLEST_EXPONENT = -1075


def fractions_by_column_name(
    fractions: Iterable[float] = STANDARD_FRACTIONS,
) -> dict[str, float]:
    """Map output column names to fractions, e.g. pen99th to 0.99 and pen99_9th to 0.999."""
    return {
        f"pen{(Decimal(str(p)) * 100).normalize():f}th".replace(".", "_"): p
        for p in fractions
    }


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with a finite value in `value_col`: its keys, `observations` and a column per fraction.

    `weight` names a column holding the number of observations per row. Values are first counted into narrow
    buckets. The bucket counts locate the target ranks, and only those buckets are sorted, each independently.
    """
    if not fractions or not all(0 <= p <= 1 for p in fractions.values()):
        raise ValueError(
            f"percentile fractions must lie from 0 to 1, got {list(fractions.values())}"
        )
    histogram = (
        df.groupBy(*keys, col(value_col).alias("_value"))
        .agg(
            F.sum(
                when(
                    null_if_not_finite(col(value_col)).isNotNull(),
                    col(weight) if weight else 1,
                )
            ).alias("_count")
        )
        .filter(col("_count") > 0)
        .withColumn("_band", _band(col("_value")))
    )
    target_buckets = _find_rank_buckets(histogram, keys, fractions.values())
    cumulative_count = col("_skipped") + F.sum("_count").over(
        Window.partitionBy(*keys, "_band").orderBy("_value")
    )
    return (
        join_groups(histogram, target_buckets, [*keys, "_band"])
        .withColumn("_through", cumulative_count)
        .groupBy(*keys, "observations")
        .agg(
            *[
                _interpolate_percentile(fraction).alias(name)
                for name, fraction in fractions.items()
            ]
        )
    )


def _band(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in `value`. Each bucket is about 0.5% wide."""
    magnitude = floor((log2(F.abs(value)) - _SMALLEST_EXPONENT) * _BUCKETS_PER_DOUBLING)
    return coalesce(signum(value).cast("long") * magnitude, lit(0))


def _ranks(fraction: float) -> tuple[str, str, str]:
    """Return SQL expressions for a percentile's lower rank, upper rank and interpolation weight."""
    exact_rank = f"(observations + 1) * {float(fraction)!r}D"
    lower = f"greatest(least(floor({exact_rank}), observations), 1)"
    upper = f"least(floor({exact_rank}) + 1, observations)"
    return lower, upper, f"({exact_rank} - floor({exact_rank}))"


def _interpolate_percentile(fraction: float) -> Column:
    *ranks, interpolation_weight = _ranks(fraction)
    lower, upper = (
        f"min(CASE WHEN _through >= {rank} THEN _value END)" for rank in ranks
    )
    return expr(f"{lower} + {interpolation_weight} * ({upper} - {lower})")


def _find_rank_buckets(
    histogram: DataFrame, keys: Sequence[str], fractions: Iterable[float]
) -> DataFrame:
    """Return buckets holding a target rank, with the group's `observations` and the count in lower buckets (`_skipped`)."""
    cumulative_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = [rank for fraction in fractions for rank in _ranks(fraction)[:2]]
    return (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_size"))
        .withColumns(
            {
                "_last_rank": F.sum("_size").over(cumulative_window),
                "observations": F.sum("_size").over(group_window),
            }
        )
        .filter(
            " OR ".join(
                f"({rank} > _last_rank - _size AND {rank} <= _last_rank)"
                for rank in ranks
            )
        )
        .withColumn("_skipped", col("_last_rank") - col("_size"))
    )
