"""User functions callable from any expression slot of a recipe.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so they run
inside the JVM and whole-stage code generation like built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

IN_HOURS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION in_hours(ts TIMESTAMP) RETURNS INT
RETURN CASE WHEN ts IS NULL THEN NULL
            WHEN dayofweek(ts) BETWEEN 2 AND 6 AND hour(ts) BETWEEN 8 AND 17 THEN 1
            ELSE 0 END
"""


def register_in_hours(spark: SparkSession) -> None:
    """Register ``in_hours(ts)``: 1 Monday to Friday 08:00:00-17:59:59 UTC, else 0, NULL for NULL."""
    spark.sql(IN_HOURS_SQL)


def register_sql_function(spark: SparkSession, statement: str) -> None:
    """Register any ``CREATE TEMPORARY FUNCTION`` statement for use in recipe expressions."""
    spark.sql(statement)
