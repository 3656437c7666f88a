"""Learn route templates from raw paths.

Paths form a prefix tree that is generalised one level at a time, so the subtrees under a variable are merged before
they are evaluated. Sibling segments under a prefix are treated as a variable if many of them are needed to cover
nearly all of its traffic, which excludes a long tail of typos next to a few literals. Two heuristics detect literals:

- A few values far more frequent than all others stay literal, which keeps /users/me separate from /users/{var}.
- If many siblings have high-traffic sub-paths exclusive to them, they are resources rather than values of one variable.
  One exclusive sub-path with ordinary traffic does not count, since a value can have one, as in /repos/{var}/{var}.

Siblings that differ only in digits, like /dump-287.tar, have the digits replaced with {n}. All rules compare counts
under the same prefix, so templates are unaffected by proportional traffic growth or by traffic under other prefixes.
Paths are only grouped, never compared pairwise.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    lead,
    least,
    lit,
    median,
    min_by,
    regexp_count,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logpulse.functions.requests import route_of
from logpulse.operators.joins import Lookup
from logpulse.workspace import discard, materialize

VARIABLE = "{var}"
MIN_VARIANTS = 20
MIN_COVERAGE = 0.95
FREQUENCY_DROP_RATIO = 5
# A high-traffic sub-path needs this share of its segment's requests and this multiple of the median sibling's requests.
BUSY_SHARE, BUSY_FACTOR = 0.25, 8
# If a segment has several exclusive sub-paths, this share of the prefix's traffic is an alternative to BUSY_FACTOR.
BRANCH_SHARE = 0.005
RESOURCE_SHARE = 0.25


def learn_templates(requests: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Return (route, template, requests) for every route from `route_of`. Join on `route` to group by template."""
    routes = requests.groupBy(route_of("path").alias("route")).agg(
        count("*").alias("requests")
    )
    return generalise_routes(routes, min_variants)


def generalise_routes(routes: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Learn templates like `learn_templates`, from pre-aggregated (route, requests) counts with one row per route."""
    routes = materialize(routes.withColumn("parts", split("route", "/")))
    for level in itertools.count():
        segmented = routes.withColumns(_segment_columns(level))
        at_level = segmented.filter(col("segment").isNotNull())
        if (
            at_level.groupBy("prefix")
            .count()
            .filter(col("count") >= min_variants)
            .isEmpty()
        ):
            return routes.select(
                "route", array_join("parts", "/").alias("template"), "requests"
            )
        rewrites = _build_rewrite_lookup(_aggregate_siblings(at_level), min_variants)
        if rewrites.count:
            replacement = coalesce("general", "segment")
            parts = transform(
                "parts", lambda part, i: when(i == level, replacement).otherwise(part)
            )
            rewritten = rewrites.attach(segmented, ["prefix", "shape"])
            previous = routes
            routes = materialize(
                rewritten.select("route", "requests", parts.alias("parts"))
            )
            discard(previous, rewrites.rows)


def template_report(routes: DataFrame) -> DataFrame:
    """Summarise the output of `learn_templates` as (template, variables, routes, requests, top_route)."""
    variables = regexp_count("template", lit(r"\{(?:id|n|var)\}"))
    return routes.groupBy("template").agg(
        variables.alias("variables"),
        count("*").alias("routes"),
        F.sum("requests").alias("requests"),
        min_by("route", struct(-col("requests"), "route")).alias("top_route"),
    )


def _segment_columns(level: int) -> dict[str, Column]:
    return {
        "prefix": xxhash64(F.slice("parts", 1, level)),
        "segment": get("parts", level),
        "shape": regexp_replace(get("parts", level), "[0-9]+", "{n}"),
        "following": get("parts", level + 1),
    }


def _aggregate_siblings(routes: DataFrame) -> DataFrame:
    """Return (prefix, shape, variants, requests, is_resource). A resource has an exclusive high-traffic sub-path."""
    traffic = F.sum("requests").alias("requests")
    exclusive_paths = (
        routes.filter(col("following").isNotNull())
        .groupBy("prefix", "following")
        .agg(F.min("shape").alias("shape"), F.max("shape").alias("last_shape"), traffic)
        .filter(col("shape") == col("last_shape"))
        .groupBy("prefix", "shape")
        .agg(F.max("requests").alias("own"), count("*").alias("branches"))
    )
    shapes = routes.groupBy("prefix", "shape").agg(
        count_distinct("segment").alias("variants"), traffic
    )
    prefix_stats = Lookup(
        shapes.groupBy("prefix").agg(
            median("requests").alias("usual"), traffic.alias("total")
        )
    )
    subpath_requests = col("own")
    meets_busy_factor = subpath_requests >= col("usual") * BUSY_FACTOR
    meets_branch_share = (col("branches") > 1) & (
        subpath_requests >= col("total") * BRANCH_SHARE
    )
    is_resource = (subpath_requests >= col("requests") * BUSY_SHARE) & (
        meets_busy_factor | meets_branch_share
    )
    with_stats = prefix_stats.attach(
        shapes.join(exclusive_paths, ["prefix", "shape"], "left"), ["prefix"]
    )
    siblings = materialize(
        with_stats.select(*shapes.columns, is_resource.alias("is_resource"))
    )
    discard(prefix_stats.rows)
    return siblings


def _build_rewrite_lookup(siblings: DataFrame, min_variants: int) -> Lookup:
    """Build a (prefix, shape, general) lookup that maps variable segments to their replacements."""
    replacement = when(col("requests") <= col("busiest_value"), VARIABLE).when(
        col("variants") >= min_variants, col("shape")
    )
    with_cutoff = Lookup(_find_variable_prefixes(siblings, min_variants)).attach(
        siblings, ["prefix"]
    )
    return Lookup(
        with_cutoff.select("prefix", "shape", replacement.alias("general")).dropna()
    )


def _find_variable_prefixes(siblings: DataFrame, min_variants: int) -> DataFrame:
    """Return (prefix, busiest_value) for prefixes followed by a variable. Segments above that count stay literal.

    Siblings with equal request counts are grouped into one tier before ranking, so all are counted but a prefix with
    n requests has at most sqrt(2n) rows to sort. The tier that reaches `MIN_COVERAGE` is counted proportionally.
    """
    prefix_window = Window.partitionBy("prefix")
    rank_window = prefix_window.orderBy(desc("requests"))
    rank = col("rank")
    requests = col("requests")
    size = col("size")
    covering = col("covering")
    precedes_drop = (rank < min_variants) & (
        requests >= FREQUENCY_DROP_RATIO * lead("requests").over(rank_window)
    )
    to_cover = col("from_here") - F.max("from_here").over(prefix_window) * (
        1 - MIN_COVERAGE
    )
    resource_count = F.sum(col("resources") * (covering / size))
    is_variable = (F.sum(covering) >= min_variants) & (
        resource_count < F.sum(covering) * RESOURCE_SHARE
    )
    return (
        siblings.groupBy("prefix", "requests")
        .agg(count("*").alias("size"), count_if("is_resource").alias("resources"))
        .withColumn("rank", F.sum(size).over(rank_window))
        .withColumn(
            "from_here", F.sum(size * requests).over(prefix_window.orderBy("requests"))
        )
        .withColumn("cliff", when(precedes_drop, rank).otherwise(0))
        .withColumn("cliff", F.max("cliff").over(prefix_window))
        .filter(rank > col("cliff"))
        .withColumn("covering", least(size, ceil(to_cover / requests)))
        .filter(covering > 0)
        .groupBy("prefix")
        .agg(when(is_variable, F.max("requests")).alias("busiest_value"))
        .dropna()
    )
