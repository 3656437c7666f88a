"""Reference DuckDB queries for the plans with exact results. The tests compare each plan's output with its query.

NAME.sql is the query for the plan of that name. A `-- uses: a, b` line lists shared views from the `views` directory,
and the `percentile_of(sorted_list, p)` macro expands to the value at rank (n+1)p. All timestamps are returned in UTC.
"""

import re
from importlib import resources

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PERCENTILE_CALL = re.compile(r"percentile_of\((\w+), ([0-9.]+)\)")


def plan_statements() -> dict[str, str]:
    """Return the expanded reference queries, keyed by plan name."""
    sql_files = [
        entry
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    ]
    return {
        entry.name.removesuffix(".sql"): complete_statement(entry.read_text("utf-8"))
        for entry in sql_files
    }


def complete_statement(sql: str) -> str:
    """Prepend the views that `sql` depends on as CTEs and expand the `percentile_of` macros."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _views_used_by(sql).items()
    )
    return _PERCENTILE_CALL.sub(
        _expand_percentile_call,
        f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql,
    )


def _views_used_by(sql: str) -> dict[str, str]:
    views = {}
    for name in [name for line in _USES.findall(sql) for name in line.split(", ")]:
        body = (resources.files(__name__) / "views" / f"{name}.sql").read_text("utf-8")
        views |= _views_used_by(body) | {name: body}
    return views


def _expand_percentile_call(call: re.Match) -> str:
    values, fraction = call.groups()
    rank = f"((len({values}) + 1) * {fraction}::DOUBLE)"
    floor_rank = f"floor({rank})::BIGINT"
    return (
        f"CASE WHEN {floor_rank} = 0 THEN {values}[1] WHEN {floor_rank} >= len({values}) THEN {values}[-1] "
        f"ELSE {values}[{floor_rank}] + ({rank} - {floor_rank}) * ({values}[{floor_rank} + 1] - {values}[{floor_rank}]) END"
    )
