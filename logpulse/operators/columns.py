"""Prevent Spark from re-evaluating expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `expr` exactly once per row.

    Spark inlines a regular column's expression into every filter that references it. It cannot inline a generator's
    output, and a single-element generator stays inside whole-stage code generation. The expression is projected
    first, because only a projection benefits from subexpression elimination.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
