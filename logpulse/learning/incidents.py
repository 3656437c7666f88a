"""Detect spikes in server errors or slow requests and attribute them to traffic slices.

A slice is all traffic, one route, one route on one host, and so on across all sixteen grouping sets of the attributes.

1. Scan every slice for episodes: runs of minutes with far more bad requests than `baselines` expects.
2. Drop an episode as overbroad if a sub-slice, defined by one more attribute, stayed healthy. The incident is then
   narrower than the slice, so an incident is reported as service-wide only if no sub-slice was unaffected.
3. Assign each request to the strongest remaining episode that contains it, and keep an episode as a cause only if it
   is still significant on its assigned requests. An attribute is therefore reported only when it explains more than
   the parent slice does, while different causes may still overlap in time.

Steps 2 and 3 run twice, because an episode that spanned two incidents must be re-evaluated once one is reassigned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)

from logpulse.functions.clock import MINUTE, plus_seconds, seconds_between
from logpulse.learning.baselines import (
    ATTRIBUTES,
    log_likelihood_ratio,
    build_baseline_cells,
    log_likelihood,
)
from logpulse.operators.geolocation import RangeIndex
from logpulse.operators.joins import Lookup
from logpulse.operators.traffic import sum_requests_where
from logpulse.workspace import materialize

MIN_LIFT = 2.0
# Minimum log-likelihood ratio for an episode, plus a per-attribute penalty that corrects for multiple comparisons.
MIN_EVIDENCE, EVIDENCE_PER_ATTRIBUTE = 12.0, 3.0
# Minimum evidence and share for traffic to count as unaffected. The share filters out noise such as clock-skewed lines.
SPARED_EVIDENCE, SPARED_SHARE = 6.0, 0.05
MAX_GAP_SECONDS = 3 * MINUTE

_PASSES = 2
_COUNT_COLUMNS = ("requests", "bad", "expected")
# The `division` column is a grouping set id: a bitmask of the slice's attributes. The first has the highest bit.
_ATTRIBUTE_BITS = {
    name: 1 << position for position, name in enumerate(reversed(ATTRIBUTES))
}
_NUM_GROUPING_SETS = 1 << len(ATTRIBUTES)
_WILDCARD_CODE = -1
# The hash only speeds up sorting: as the leading key, it short-circuits most comparisons.
_SLICE_KEY = ["part_hash", "signal", *[f"part_{name}" for name in ATTRIBUTES]]
_EPISODE_KEY = [*_SLICE_KEY, "first_minute", "last_minute"]
# Materialized cells are small in bytes but get exploded by grouping set, so partitions are sized by row count.
_CELLS_PER_TASK = 100_000
# Bin size for range joins. An episode is replicated to every time bin it overlaps.
_PERIOD = 15 * MINUTE
# Candidate mixture weights for the fraction of an attribute's values that are unaffected.
_UNAFFECTED_SHARE_GUESSES = (0.1, 0.5, 0.9)


def explain_incidents(requests: DataFrame, index: RangeIndex) -> DataFrame:
    """Return one row per cause with its `signal`, time range and slice attributes. Other attributes are null.

    `bad_requests` out of `requests` were observed, against a baseline of `expected_bad`. `explained_share` is the
    cause's share of all bad requests in its time range, and `evidence` is its log-likelihood ratio against baseline.
    """
    cells, code_lookup = build_baseline_cells(requests, index)
    causes = materialize(_spells(_explode_slice_memberships(cells)))
    memberships = materialize(_find_episode_memberships(cells, _pad_episodes(causes)))
    for _ in range(_PASSES):
        candidates = causes.join(
            _find_overbroad_episodes(memberships, causes), _EPISODE_KEY, "left_anti"
        )
        causes = materialize(
            _spells(_assign_to_strongest_episode(memberships, candidates))
        )
    per_minute = cells.groupBy("signal", "time").agg(F.sum("bad").alias("all_bad"))
    report = (
        _explode_minutes(
            causes.withColumnsRenamed({f"part_{name}": name for name in ATTRIBUTES})
        )
        .join(per_minute, ["signal", "time"])
        .groupBy(
            "first_minute",
            "last_minute",
            "signal",
            *ATTRIBUTES,
            *_COUNT_COLUMNS,
            "evidence",
        )
        .agg((col("bad") / F.sum("all_bad")).alias("explained_share"))
        .withColumnsRenamed({"bad": "bad_requests", "expected": "expected_bad"})
    )
    for name in ("signal", *ATTRIBUTES):
        decoded = code_lookup.attach(report.withColumnRenamed(name, "code"), ["code"])
        report = decoded.withColumnRenamed("value", name).select(*report.columns)
    return report


def _explode_slice_memberships(cells: DataFrame) -> DataFrame:
    """Emit one row per cell and containing slice, partitioned by minute so slice totals need no further shuffle."""
    num_partitions = max(
        cells.sparkSession.sparkContext.defaultParallelism,
        cells.count() // _CELLS_PER_TASK,
    )
    by_minute = cells.repartition(num_partitions, "signal", "time")
    return _with_slice_key(
        by_minute.withColumn("division", explode(lit(list(range(_NUM_GROUPING_SETS)))))
    )


def _find_episode_memberships(cells: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return the memberships within an episode, checking only grouping sets with an episode in the cell's minute."""
    active_sets = (
        _explode_minutes(episodes)
        .select("signal", "time", _grouping_set_id().alias("division"))
        .distinct()
    )
    return _join_episodes(
        _with_slice_key(
            cells.join(_broadcast_if_small(active_sets), ["signal", "time"])
        ),
        episodes,
        "left_semi",
    )


def _with_slice_key(cells: DataFrame) -> DataFrame:
    """Replace `division` with the cell's slice key for that grouping set."""
    slice_columns = {
        f"part_{name}": when(
            col("division").bitwiseAND(_ATTRIBUTE_BITS[name]) > 0, col(name)
        ).otherwise(_WILDCARD_CODE)
        for name in ATTRIBUTES
    }
    return (
        cells.withColumns(slice_columns)
        .withColumn("part_hash", F.hash("signal", *slice_columns))
        .drop("division")
    )


def _has_attribute(attribute: str) -> Column:
    """Return 1 if the slice filters on this attribute, otherwise 0."""
    return (col(f"part_{attribute}") != _WILDCARD_CODE).cast("int")


def _grouping_set_id() -> Column:
    return sum(_has_attribute(name) * bit for name, bit in _ATTRIBUTE_BITS.items())


def _spells(memberships: DataFrame) -> DataFrame:
    """Return (slice key..., first_minute, last_minute, counts..., evidence) per significant run of elevated minutes."""
    is_elevated = col("bad") >= col("expected") * MIN_LIFT
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy("time")
    last_elevated = F.max(when(is_elevated, col("time"))).over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_max_gap = coalesce(
        seconds_between(last_elevated, "time") <= MAX_GAP_SECONDS, lit(False)
    )
    runs = (
        memberships.groupBy(*_SLICE_KEY, "time")
        .agg(*_totals())
        .withColumn("near_raised", within_max_gap)
        .filter(is_elevated | col("near_raised"))
        .withColumn("run", count_if(~col("near_raised")).over(slice_window))
    )
    evidence = log_likelihood_ratio(col("expected") / col("requests"))
    threshold = (
        MIN_EVIDENCE + sum(map(_has_attribute, ATTRIBUTES)) * EVIDENCE_PER_ATTRIBUTE
    )
    # The sum of per-minute evidence bounds the evidence of any subrange, so most runs can be pruned before trimming.
    upper_bound = ceil(F.sum(evidence).over(Window.partitionBy(*_SLICE_KEY, "run")))
    return (
        _trim_runs(
            runs.withColumn("ceiling", upper_bound).filter(col("ceiling") >= threshold)
        )
        .groupBy(*_SLICE_KEY, "run")
        .agg(
            F.min("time").alias("first_minute"),
            F.max("time").alias("last_minute"),
            *_totals(),
        )
        .withColumn("evidence", evidence)
        .filter(is_elevated & (col("evidence") >= threshold))
        .drop("run")
    )


def _trim_runs(runs: DataFrame) -> DataFrame:
    """Trim noise from each run's ends by keeping the maximum-sum subarray of excess above half its mean excess rate."""
    run_window = Window.partitionBy(*_SLICE_KEY, "run")
    cumulative_window = run_window.orderBy("time")
    excess = col("bad") - col("expected")
    gain = (
        excess
        - col("requests")
        * F.sum(excess).over(run_window)
        / F.sum("requests").over(run_window)
        / 2
    )
    min_prefix = F.min(
        struct((col("gained") - col("gain")).alias("before"), "time")
    ).over(cumulative_window)
    subarray = struct(
        col("gained") - col("start.before"), col("start.time").alias("first"), "time"
    )
    return (
        runs.withColumn("gain", gain)
        .withColumn("gained", F.sum("gain").over(cumulative_window))
        .withColumn("start", min_prefix)
        .withColumn("core", F.max(subarray).over(run_window))
        .filter(col("time").between(col("core.first"), col("core.time")))
    )


def _find_overbroad_episodes(memberships: DataFrame, episodes: DataFrame) -> DataFrame:
    """Find episodes in which some attribute values fit their baseline rate far better than the episode's rate."""
    excess_rates = episodes.select(
        *_EPISODE_KEY, ((col("bad") - col("expected")) / col("requests")).alias("rise")
    )
    baseline_rate = col("expected") / col("requests")
    observed_rate = col("bad") / col("requests")
    incident_rate = greatest(
        observed_rate, baseline_rate + col("rise") * (1 - baseline_rate)
    )
    unaffected_llr = coalesce(
        log_likelihood(baseline_rate) - log_likelihood(incident_rate), lit(0.0)
    )

    def mixture_llr(weight: float) -> Column:
        shift = greatest("health", lit(0.0))
        return F.sum(
            shift
            + log(weight * exp(col("health") - shift) + (1 - weight) * exp(-shift))
        )

    is_significant = (
        greatest(*map(mixture_llr, _UNAFFECTED_SHARE_GUESSES)) >= SPARED_EVIDENCE
    )
    meets_min_share = (
        sum_requests_where(col("health") > 0) >= F.sum("requests") * SPARED_SHARE
    )
    return (
        _join_episodes(memberships, excess_rates)
        .unpivot(
            [*_EPISODE_KEY, "rise", *_COUNT_COLUMNS],
            list(ATTRIBUTES),
            "attribute",
            "value",
        )
        .groupBy(*_EPISODE_KEY, "rise", "attribute", "value")
        .agg(*_totals())
        .withColumn("health", unaffected_llr)
        .groupBy(*_EPISODE_KEY, "attribute")
        .agg((is_significant & meets_min_share).alias("spared"))
        .filter("spared")
    )


def _assign_to_strongest_episode(
    memberships: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Assign each cell to the slice of the highest-evidence episode that contains it."""
    # Pack the evidence (to six decimals) and grouping set id into one sort key. Ties go to the more general slice.
    rank = (
        _grouping_set_id()
        - F.round(col("evidence") * 1e6).cast("bigint") * _NUM_GROUPING_SETS
    )
    candidates = _join_episodes(
        memberships, _pad_episodes(episodes).select(*_EPISODE_KEY, rank.alias("rank"))
    )
    best_set_id = pmod(F.min("rank"), lit(_NUM_GROUPING_SETS))
    return _with_slice_key(
        candidates.groupBy("signal", "time", *ATTRIBUTES, *_COUNT_COLUMNS).agg(
            best_set_id.alias("division")
        )
    )


def _pad_episodes(episodes: DataFrame) -> DataFrame:
    """Extend each episode by one minute on both sides, since the incident may have started or ended there."""
    bounds = {
        name: plus_seconds(name, offset)
        for name, offset in (("first_minute", -MINUTE), ("last_minute", MINUTE))
    }
    return episodes.select(*_EPISODE_KEY, "evidence").withColumns(bounds)


def _join_episodes(
    memberships: DataFrame, episodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Range-join each membership to the episodes of the same slice that contain its minute."""
    first_bin, last_bin, time_bin = (
        floor(unix_seconds(name) / _PERIOD)
        for name in ("first_minute", "last_minute", "time")
    )
    aliases = {name: f"spell_{name}" for name in _SLICE_KEY}
    binned = _broadcast_if_small(
        episodes.withColumnsRenamed(aliases).withColumn(
            "period", explode(sequence(first_bin, last_bin))
        )
    )
    same_slice = [col(name) == col(alias) for name, alias in aliases.items()]
    in_range = [
        time_bin == col("period"),
        col("time").between(col("first_minute"), col("last_minute")),
    ]
    return memberships.join(binned, same_slice + in_range, how).drop(
        "period", *aliases.values()
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast or merge join by row count. `df` compresses so well that its byte size would mislead Spark."""
    lookup = Lookup(df)
    return lookup.rows.hint("broadcast" if lookup.fits_broadcast else "merge")


def _explode_minutes(episodes: DataFrame) -> DataFrame:
    starts = sequence(
        unix_seconds("first_minute"), unix_seconds("last_minute"), lit(MINUTE)
    )
    return episodes.withColumn("time", explode(transform(starts, timestamp_seconds)))


def _totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
