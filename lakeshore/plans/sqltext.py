"""Helpers for writing the SQL statements of job results that tests run in DuckDB.

DuckDB returns stored UTC instants as zoned timestamps; Spark in a UTC session
returns naive UTC wall times. ``naive_utc`` rewrites chosen output columns (and
the timestamp field of grade-entry arrays) to naive UTC so both read alike.
"""

from __future__ import annotations


def _grade_array(column: str, with_score: bool) -> str:
    score = ", 'score': g.score" if with_score else ""
    return (
        f"list_transform({column}, lambda g: CASE WHEN g IS NULL THEN NULL ELSE "
        f"{{'graded_on': timezone('UTC', g.graded_on), 'grade': g.grade{score}}} END)"
    )


def naive_utc(sql: str, columns=(), grade_arrays=(), grade_arrays_without_score=()) -> str:
    """Wrap ``sql`` so the listed timestamp columns come out as naive UTC."""
    parts = [f"timezone('UTC', {c}) AS {c}" for c in columns]
    parts += [f"{_grade_array(c, True)} AS {c}" for c in grade_arrays]
    parts += [f"{_grade_array(c, False)} AS {c}" for c in grade_arrays_without_score]
    return f"SELECT * REPLACE ({', '.join(parts)}) FROM ({sql}) AS q"
