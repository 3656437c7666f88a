"""Baseline counts of failed and slow requests expected for each traffic slice under normal conditions.

There are no fixed thresholds. Latency thresholds are learned per route, and the baseline bad-request rate is learned
for every route, host, location and app version from the minutes in which that value did not spike. A consistently
unhealthy host therefore gets a high baseline, and a log with a spike somewhere in every minute still has a baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    monotonically_increasing_id,
    when,
)

from logpulse.functions.clock import truncate_to_minute
from logpulse.functions.requests import (
    extract_user_agent_value,
    is_server_error,
    route_of,
    source_host,
)
from logpulse.learning.route_templates import generalise_routes
from logpulse.operators.geolocation import RangeIndex
from logpulse.operators.joins import Lookup
from logpulse.operators.percentiles import percentiles
from logpulse.operators.traffic import sum_requests_where
from logpulse.workspace import materialize

ATTRIBUTES = ("route", "host", "location", "app_version")
SIGNALS = ("server_errors", "slow_requests")

# Latencies are bucketed on a log scale: the number of buckets per doubling, and the latency floor in seconds.
_STEPS_PER_DOUBLING, _SHORTEST_LATENCY = 8, 0.002
# A minute whose log-likelihood ratio reaches this threshold is a spike and is excluded from the baseline.
_SPIKE_LLR_THRESHOLD = 4.0
_TRIMMING_PASSES = 3
# Prior weight, in requests, used to shrink each value's baseline rate towards the service-wide rate.
_PRIOR_REQUESTS = 20
_SERVICE = "service"


def build_baseline_cells(
    requests: DataFrame, index: RangeIndex
) -> tuple[DataFrame, Lookup]:
    """Build cells (time, signal, attributes..., requests, bad, expected) per event-time minute, by route template.

    The signal and attributes are encoded as non-negative integers, which are far cheaper to group and sort than
    strings. Returns the cells and a (code, value) lookup table to decode them.
    """
    cells = materialize(_aggregate_cells(requests, index))
    baselines = materialize(
        _compute_baseline_rates(cells).withColumn("code", monotonically_increasing_id())
    )
    for name in (_SERVICE, *ATTRIBUTES):
        rates = baselines.filter(col("attribute") == name).select(
            "signal", "value", "rate", "code"
        )
        keyed = cells.withColumn(_SERVICE, lit(""))
        cells = Lookup(
            rates.toDF("signal", name, f"{name}_rate", f"{name}_code")
        ).attach(keyed, ["signal", name])
    service_rate = col(f"{_SERVICE}_rate")
    rate = service_rate + sum(
        greatest(col(f"{name}_rate") - service_rate, lit(0.0)) for name in ATTRIBUTES
    )
    expected = col("requests") * least(rate, lit(1.0))
    codes = [
        col(f"{_SERVICE}_code").alias("signal"),
        *[col(f"{name}_code").alias(name) for name in ATTRIBUTES],
    ]
    encoded = cells.select(
        "time", *codes, "requests", "bad", expected.alias("expected")
    )
    label = when(col("attribute") == _SERVICE, col("signal")).otherwise(col("value"))
    return materialize(encoded), Lookup(baselines.select("code", label.alias("value")))


def log_likelihood(rate: Column) -> Column:
    """Return the binomial log-likelihood of `bad` out of `requests` at `rate`, up to a constant."""
    bad = col("bad")
    good = col("requests") - col("bad")
    return when(bad > 0, bad * log(rate)).otherwise(0.0) + when(
        good > 0, good * log1p(-rate)
    ).otherwise(0.0)


def log_likelihood_ratio(rate: Column) -> Column:
    """Return the one-sided log-likelihood ratio of `bad` / `requests` against `rate`, or 0 if it is not higher."""
    observed = col("bad") / col("requests")
    return when(
        observed > rate, log_likelihood(observed) - log_likelihood(rate)
    ).otherwise(0.0)


def _aggregate_cells(requests: DataFrame, index: RangeIndex) -> DataFrame:
    latency_bucket = F.round(
        log2(greatest("latency", lit(_SHORTEST_LATENCY))) * _STEPS_PER_DOUBLING
    )
    features = requests.select(
        "ip",
        truncate_to_minute("ts").alias("time"),
        route_of("path").alias("route"),
        source_host().alias("host"),
        extract_user_agent_value("appversion").alias("app_version"),
        is_server_error().alias("failed"),
        when(col("latency").isNotNull(), latency_bucket).alias("step"),
    )
    grouped = index.with_location(features).groupBy(
        "time", *ATTRIBUTES, "failed", "step"
    )
    counts = materialize(grouped.agg(count("*").alias("requests")))
    templates = generalise_routes(
        counts.groupBy("route").agg(F.sum("requests").alias("requests"))
    )
    counts = (
        Lookup(templates.drop("requests"))
        .attach(counts, ["route"])
        .withColumn("route", col("template"))
    )
    is_bad = dict(zip(SIGNALS, (col("failed"), col("step") > col("slow_above"))))
    return (
        Lookup(_compute_latency_thresholds(counts))
        .attach(counts, ["route"])
        .groupBy("time", *ATTRIBUTES)
        .agg(
            F.sum("requests").alias("requests"),
            *[sum_requests_where(cond).alias(name) for name, cond in is_bad.items()],
        )
        .unpivot(["time", *ATTRIBUTES, "requests"], list(SIGNALS), "signal", "bad")
    )


def _compute_latency_thresholds(counts: DataFrame) -> DataFrame:
    """Return (route, slow_above): about two standard deviations above the median bucket, at least 2x median latency.

    The standard deviation is estimated from the faster half of the requests, which incidents do not affect.
    """
    quartiles = percentiles(
        counts, ["route"], "step", {"lower": 0.25, "median": 0.5}, weight="requests"
    )
    margin = greatest(3 * (col("median") - col("lower")), lit(_STEPS_PER_DOUBLING))
    return quartiles.select("route", (col("median") + margin).alias("slow_above"))


def _compute_baseline_rates(cells: DataFrame) -> DataFrame:
    """Return (signal, attribute, value, rate) for every attribute value and for the service as a whole."""
    series_keys = ["signal", "attribute", "value"]
    per_minute = (
        cells.withColumn(_SERVICE, lit(""))
        .unpivot(
            ["signal", "time", "requests", "bad"],
            [_SERVICE, *ATTRIBUTES],
            "attribute",
            "value",
        )
        .groupBy(*series_keys, "time")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("bad").alias("bad"),
            lit(True).alias("calm"),
        )
    )
    normal_bad, normal_requests = (
        F.sum(when(col("calm"), col(name)).otherwise(0)) for name in ("bad", "requests")
    )
    window = Window.partitionBy(*series_keys)
    for _ in range(_TRIMMING_PASSES):
        with_rate = per_minute.withColumn(
            "rate", (normal_bad.over(window) + 0.5) / (normal_requests.over(window) + 1)
        )
        per_minute = with_rate.withColumn(
            "calm", log_likelihood_ratio(col("rate")) < _SPIKE_LLR_THRESHOLD
        )
    service_rate = when(
        col("attribute") == _SERVICE, (col("bad") + 0.5) / (col("requests") + 1)
    )
    totals = materialize(
        per_minute.groupBy(*series_keys).agg(
            normal_bad.alias("bad"), normal_requests.alias("requests")
        )
    )
    smoothed_rate = (col("bad") + col("prior") * _PRIOR_REQUESTS) / (
        col("requests") + _PRIOR_REQUESTS
    )
    priors = Lookup(totals.select("signal", service_rate.alias("prior")).dropna())
    return priors.attach(totals, ["signal"]).select(
        *series_keys, smoothed_rate.alias("rate")
    )
