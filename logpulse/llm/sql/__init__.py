"""Brute-force DuckDB reference queries for the exact corpus jobs. NAME.sql corresponds to the plan of that name."""

from importlib import resources


def load_statement(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text("utf-8")
