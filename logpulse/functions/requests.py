"""Column expressions for the status, path, user agent and ids of a parsed request."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from logpulse.functions.text import null_if_empty, utf8

# Placeholder that web servers log for a missing value.
MISSING = "-"

FIRST_ERROR_STATUS = 400
FIRST_SERVER_ERROR_STATUS = 500


def is_error(min_status: int = FIRST_ERROR_STATUS) -> Column:
    """Return whether the request failed. A null status is not treated as an error."""
    return coalesce(col("status") >= min_status, lit(False))


def is_server_error() -> Column:
    return is_error(FIRST_SERVER_ERROR_STATUS)


def is_identified(column: str) -> Column:
    """Return whether an IP address or device id is present, i.e. neither '-' nor empty."""
    return ~col(column).isin(MISSING, "")


def fill_missing(text: Column | str) -> Column:
    return coalesce(text, lit(MISSING))


def source_host() -> Column:
    """Return the web host that sent a message, or '-' if the message key is null."""
    return fill_missing(utf8(col("msg_key")))


def route_of(path: Column | str) -> Column:
    """Strip the query string and replace all-digit segments with {id}, e.g. '/a/12?x=1' becomes '/a/{id}'."""
    return fill_missing(
        regexp_replace(
            substring_index(path, "?", 1), r"(?<![^/])[0-9]++(?![^/])", "{id}"
        )
    )


def extract_user_agent_value(key: str) -> Column:
    """Return the value of the user agent's first `key/value` token for `key`, or '-' if it is missing or empty."""
    return fill_missing(
        null_if_empty(regexp_extract("agent", rf"(?<![^ ])\Q{key}\E/([^ ]*)", 1))
    )
