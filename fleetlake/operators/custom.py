"""User-defined queries for data quality checks and anomaly rules."""

from collections.abc import Callable

from pyspark.sql import DataFrame

# Spark SQL with a `{table}` placeholder (double any literal braces), or a DataFrame transformation.
TableQuery = str | Callable[[DataFrame], DataFrame]


def run_query(query: TableQuery, table: DataFrame) -> DataFrame:
    """Run a user-defined query. The table is bound as a DataFrame, never interpolated as text."""
    return (
        table.sparkSession.sql(query, table=table)
        if isinstance(query, str)
        else query(table)
    )
