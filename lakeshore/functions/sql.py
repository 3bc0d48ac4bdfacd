"""SQL functions registered in the session, usable from SQL text and ``F.expr``.

They are SQL-bodied functions, so they run inside the JVM like built-ins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> definition; each is registered with CREATE OR REPLACE TEMPORARY FUNCTION.
SQL_FUNCTIONS = {
    "margin": "margin(a DOUBLE, b DOUBLE) RETURNS DOUBLE RETURN abs(a - b)",
    "byte_length": "byte_length(s STRING) RETURNS INT RETURN octet_length(s)",
}


def register_sql_functions(spark: SparkSession, names=None) -> None:
    """Register the library's SQL functions (all, or those in ``names``)."""
    for name, definition in SQL_FUNCTIONS.items():
        if names is None or name in names:
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
