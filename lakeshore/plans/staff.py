"""Employee-table jobs over ``staff_snapshots``: snapshot 1 is the table before
a batch of changes, snapshot 2 after it. Upserts, table comparison, trigger-style
audit history and loading an external delimited table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.changes import audit_log, table_diff, upsert
from lakeshore.session import run_folder, unique_name
from lakeshore.sources.files import CSV_WRITE_OPTIONS, scan_csv
from lakeshore.sources.tables import read_table

COLUMNS = ["empname", "designation", "department", "joiningdate"]

EMPLOYEE_SCHEMA = T.StructType(
    [
        T.StructField("empid", T.LongType()),
        T.StructField("empname", T.StringType()),
        T.StructField("designation", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("joiningdate", T.DateType()),
    ]
)


def snapshot(spark: SparkSession, base_dir: str, number: int) -> DataFrame:
    """The employee table as of snapshot ``number``, without the snapshot column."""
    s = read_table(spark, base_dir, "staff_snapshots")
    return s.where(F.col("snapshot_no") == number).select("empid", *COLUMNS)


def staff_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the changed rows into the old table; ``created_by`` is set on insert only."""
    return upsert(
        snapshot(spark, base_dir, 1), snapshot(spark, base_dir, 2), "empid", COLUMNS, {"created_by": "upsert"}
    )


STAFF_UPSERT_SQL = """
WITH t AS (SELECT * FROM staff_snapshots WHERE snapshot_no = 1), c AS (SELECT * FROM staff_snapshots WHERE snapshot_no = 2)
SELECT COALESCE(c.empid, t.empid) AS empid,
       CASE WHEN c.empid IS NOT NULL THEN c.empname ELSE t.empname END AS empname,
       CASE WHEN c.empid IS NOT NULL THEN c.designation ELSE t.designation END AS designation,
       CASE WHEN c.empid IS NOT NULL THEN c.department ELSE t.department END AS department,
       CASE WHEN c.empid IS NOT NULL THEN c.joiningdate ELSE t.joiningdate END AS joiningdate,
       CASE WHEN c.empid IS NOT NULL AND t.empid IS NOT NULL THEN 'updated'
            WHEN c.empid IS NOT NULL THEN 'inserted' ELSE 'kept' END AS source,
       CASE WHEN c.empid IS NOT NULL AND t.empid IS NULL THEN 'upsert' END AS created_by
FROM t FULL OUTER JOIN c ON t.empid = c.empid
"""


def staff_table_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows found in only one of the two snapshots, tagged with their side."""
    return table_diff(snapshot(spark, base_dir, 1), snapshot(spark, base_dir, 2))


STAFF_TABLE_DIFF_SQL = """
WITH a AS (SELECT empid, empname, designation, department, joiningdate FROM staff_snapshots WHERE snapshot_no = 1),
     b AS (SELECT empid, empname, designation, department, joiningdate FROM staff_snapshots WHERE snapshot_no = 2)
SELECT 'a' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'b', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""


def staff_audit_trail(spark: SparkSession, base_dir: str, audit_path: str | None = None) -> DataFrame:
    """The audit log of deletes, inserts and updates between the snapshots,
    appended to an audit table that is only ever appended to, then read back."""
    audit_path = audit_path or run_folder(spark, "staff_audit")
    events = audit_log(snapshot(spark, base_dir, 1), snapshot(spark, base_dir, 2), "empid", COLUMNS)
    events.write.mode("append").parquet(audit_path)
    return spark.read.schema(events.schema).parquet(audit_path)


STAFF_AUDIT_TRAIL_SQL = """
WITH b AS (SELECT * FROM staff_snapshots WHERE snapshot_no = 1), a AS (SELECT * FROM staff_snapshots WHERE snapshot_no = 2)
SELECT b.empid, 'DELETED' AS status, b.empname, b.designation, b.department, b.joiningdate
FROM b WHERE b.empid NOT IN (SELECT empid FROM a)
UNION ALL
SELECT a.empid, 'INSERTED', a.empname, a.designation, a.department, a.joiningdate
FROM a WHERE a.empid NOT IN (SELECT empid FROM b)
UNION ALL
SELECT b.empid, 'UPDATED', b.empname, b.designation, b.department, b.joiningdate
FROM b JOIN a USING (empid)
WHERE b.empname IS DISTINCT FROM a.empname OR b.designation IS DISTINCT FROM a.designation
   OR b.department IS DISTINCT FROM a.department OR b.joiningdate IS DISTINCT FROM a.joiningdate
UNION ALL
SELECT a.empid, 'UPDATED_NEW', a.empname, a.designation, a.department, a.joiningdate
FROM b JOIN a USING (empid)
WHERE b.empname IS DISTINCT FROM a.empname OR b.designation IS DISTINCT FROM a.designation
   OR b.department IS DISTINCT FROM a.department OR b.joiningdate IS DISTINCT FROM a.joiningdate
"""


def staff_table_load(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Create an external delimited employee table at ``location``, load snapshot
    2 into it, truncate it, load again, then drop the definition.

    Truncation overwrites the table with no rows, so the definition stays; the
    drop removes only the definition and the files at the location remain. The
    rows are returned as read from the location.
    """
    location = location or run_folder(spark, "employee_table")
    name = unique_name("employee")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in EMPLOYEE_SCHEMA.fields)
    options = ", ".join(f"{key} '{value}'" for key, value in {"header": "false", "sep": "|", **CSV_WRITE_OPTIONS}.items())
    spark.sql(f"CREATE TABLE {name} ({columns}) USING csv OPTIONS ({options}) LOCATION '{location}'")
    rows = snapshot(spark, base_dir, 2)
    rows.write.insertInto(name)
    spark.createDataFrame([], EMPLOYEE_SCHEMA).write.insertInto(name, overwrite=True)
    rows.write.insertInto(name)
    spark.sql(f"DROP TABLE {name}")
    return scan_csv(spark, location, EMPLOYEE_SCHEMA, header=False, sep="|", exact=True)


STAFF_TABLE_LOAD_SQL = """
SELECT empid, empname, designation, department, joiningdate FROM staff_snapshots WHERE snapshot_no = 2
"""
