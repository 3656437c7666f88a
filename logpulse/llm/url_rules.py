"""URL filtering by pattern rules, each indexed under its rarest literal token.

A rule (host, path, verdict) matches URLs on its host or any subdomain whose path starts with the rule's path. A `*`
in either part matches any characters within that part. The longest matching rule wins; on equal length, `block`
takes precedence over `allow`.

A URL's tokens are used to look up candidate rules, and only their regular expressions are evaluated, so the cost per
URL barely grows with the rule count. Token frequency is counted over all distinct input URLs. The rules DataFrame may
be large: the index is broadcast only if its measured size is small, and uses a salted join otherwise.

A URL that is null or lacks `://` has an empty host and path. Every row gets a verdict, and duplicate URLs are matched
once. Rules without a host or a verdict are ignored, a null rule path is empty, and an unknown verdict is an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    format_string,
    length,
    lit,
    min_by,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from logpulse.llm.frames import semi_join, join_lookup, temp_column_name
from logpulse.llm.text import lower_ascii, sanitize_text
from logpulse.operators.joins import Lookup
from logpulse.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[A-Za-z0-9]+"
# Excludes tokens next to a wildcard or at the end of a rule's path, which may match only part of a URL token.
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Catch-all token added to every URL. Rules with no other token are indexed under it.
_ANY_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule` or null, and its `verdict` or `default`."""
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path})
    # Prepend a dot so that one suffix match covers both a rule's host and its subdomains.
    target = concat(lit("."), "host", "path")
    targets = materialize(parsed.select(target.alias("target")).distinct())
    target_tokens = array_union(
        regexp_extract_all("target", lit(_TOKEN), 0), array(lit(_ANY_TOKEN))
    )
    tokens = targets.select("target", explode(target_tokens).alias("token"))
    best_matches = (
        Lookup(index_rules(rules, tokens))
        .attach(tokens, ["token"])
        .filter(regexp_like("target", "pattern"))
        .groupBy("target")
        .agg(F.max(struct(length("rule"), "verdict", "rule")).alias("best"))
        .select("target", "best.rule", "best.verdict")
    )
    match_col = temp_column_name()
    output_cols = {
        "rule": col(match_col)["rule"],
        "verdict": coalesce(col(match_col)["verdict"], lit(default)),
    }
    return (
        join_lookup(parsed, best_matches, {"target": target}, match_col)
        .withColumns(output_cols)
        .drop(match_col)
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Build a (token, rule, verdict, pattern) index, keying each rule by its rarest literal token in `url_tokens`."""
    entries = materialize(_rule_tokens(rules))
    frequencies = Lookup(
        semi_join(url_tokens, entries.select("token")).groupBy("token").count()
    )
    frequency_order = struct(coalesce("count", lit(0)), "token")
    return (
        frequencies.attach(entries, ["token"])
        .groupBy("rule", "verdict", "pattern")
        .agg(coalesce(min_by("token", frequency_order), lit(_ANY_TOKEN)).alias("token"))
    )


def _rule_tokens(rules: DataFrame) -> DataFrame:
    """Return (rule, verdict, pattern, token) for each token a matching URL must contain; the token is null if none."""
    host = lower_ascii(col("host"))
    path = sanitize_text("path")
    verdict = col("verdict")
    verdict_error = raise_error(concat(lit("unknown verdict: "), verdict))
    pattern = format_string(
        r"(?s)^(?>[^/]*?\.%s(?![^/]))(?>%s)",
        _as_regex(host, "[^/]"),
        _as_regex(path, "."),
    )
    return rules.filter((col("host") != "") & verdict.isNotNull()).select(
        concat(host, path).alias("rule"),
        when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
        pattern.alias("pattern"),
        explode_outer(
            regexp_extract_all(concat_ws("/", host, path), lit(_WHOLE_TOKEN), 0)
        ).alias("token"),
    )


def _as_regex(glob: Column, wildcard_class: str) -> Column:
    """Convert a glob to the body of an atomic group. Each wildcard starts a new group to prevent backtracking."""
    escaped = regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(f")(?>{wildcard_class}*?"))
