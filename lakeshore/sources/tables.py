"""Readers for the Parquet tables the jobs run on.

Every table lives in one folder as ``<name>.parquet``. Reads are lazy; the
optimizer prunes columns and pushes filters into the Parquet scan, so callers
select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import use_utc


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` in a UTC session."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def save_table(df: DataFrame, name: str, path: str, mode: str = "append") -> DataFrame:
    """Save ``df`` as the catalog table ``name`` stored at ``path`` and return the table."""
    df.write.mode(mode).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def spread(df: DataFrame) -> DataFrame:
    """Spread a skinny scan over the cluster's cores before CPU-heavy row work.

    A table stored in fewer files than the cluster has cores may be read by a few
    tasks only: a file is cut into splits, but rows come only from those that hold
    the start of a row group. Its rows are dealt round-robin over as many partitions
    as there are cores. Spark cuts small tables into about one split per core; a table
    of clearly more splits is large and returned unchanged, with no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        small = df.rdd.getNumPartitions() < 2 * cores and len(df.inputFiles()) < cores
    except Exception:
        # Sessions without an RDD view (Spark Connect) read as they are.
        return df
    return df.repartition(cores) if small else df
