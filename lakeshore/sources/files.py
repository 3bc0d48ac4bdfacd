"""File scans and sinks: delimited text, JSON, Parquet, Avro and plain text.

Readers take a declared schema (inference is a last resort: it costs an extra
pass and guesses types differently per file) and accept glob paths over many
files. Writers choose fields, mode and compression; the output folder is always
an argument, so a job never writes where it did not mean to.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark ships the Avro format as a module addressed by its class name here.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Keep text as it is in delimited files: outer spaces stay, and quotes are doubled.
CSV_WRITE_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def exact_csv_options() -> dict[str, str]:
    """Options that read such files back: an absent value is null, a quoted empty one is
    empty text, and line breaks may stand inside quotes, so one task reads a whole file.

    The reader takes some text for null; a new random one for each read occurs in no file."""
    return {"escape": '"', "nullValue": uuid.uuid4().hex, "multiLine": "true"}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header: bool = True,
    sep: str = ",",
    exact: bool = False,
) -> DataFrame:
    """Delimited text with a header; typed by ``schema`` or, without one, inferred.

    ``exact`` reads files of ``write_csv`` with their text unchanged; without it,
    empty text is null and every line is a row.
    """
    reader = spark.read.options(header=header, sep=sep, **(exact_csv_options() if exact else {}))
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool = False) -> DataFrame:
    """JSON lines, or whole-file JSON arrays with ``multiline``."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_avro(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _field_value(text: Column, dtype: str) -> Column:
    """``text`` as a value of ``dtype``, or null unless it is written exactly as one."""
    if dtype == "string":
        return text
    if dtype == "date":
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
    if dtype.startswith("decimal"):
        value = text.try_cast("decimal(38,10)")
        return F.when(text.rlike(r"^-?\d+(\.\d{1,10})?\z") & (value == value.try_cast(dtype)), value.try_cast(dtype))
    if dtype in ("tinyint", "smallint", "int", "bigint"):
        return F.when(text.rlike(r"^-?\d+\z"), text.try_cast(dtype))
    raise ValueError(f"no text form for {dtype}")


def scan_text_records(
    spark: SparkSession, path: str | list[str], fields: dict[str, str], sep: str = ",", optional: Sequence[str] = ()
) -> DataFrame:
    """Lines of text files as records of typed fields by position.

    ``fields`` maps names to types: string, date, decimals and whole numbers. Values
    count as written, so spaces around a number make it malformed, as does an empty
    field unless it is ``optional``, which gives null. Returns the fields, ``line`` and
    ``reason``: null for a well-formed line, else ``field_count`` or the name of the
    first malformed field. Every line is returned once."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    parts = lines.withColumn("_parts", F.split("line", re.escape(sep)))
    values, reason = {}, F.when(F.size("_parts") != len(fields), "field_count")
    for i, (name, dtype) in enumerate(fields.items()):
        text = F.get("_parts", F.lit(i))
        values[name] = _field_value(text, dtype)
        missing = F.lit(False) if name in optional else text == ""
        reason = reason.when(missing | ((text != "") & values[name].isNull()), name)
    return parts.select(*[value.alias(name) for name, value in values.items()], "line", reason.alias("reason"))


def ingest_text_records(spark: SparkSession, path: str | list[str], fields: dict[str, str], out: str, **options) -> DataFrame:
    """Read lines as ``scan_text_records`` does, write them to ``out`` and return the typed rows.

    Malformed lines go to a part of their own, see ``quarantined_lines``."""
    records = scan_text_records(spark, path, fields, **options)
    bad = F.col("reason").isNotNull()
    kept = records.withColumns({"line": F.when(bad, F.col("line")), "quarantined": bad})
    kept.write.partitionBy("quarantined").parquet(out)
    return spark.read.schema(kept.schema).parquet(out).where("NOT quarantined").select(*fields)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """``line`` and ``reason`` of the malformed lines that ``ingest_text_records`` wrote to ``out``."""
    schema = "line string, reason string, quarantined boolean"
    return spark.read.schema(schema).parquet(out).where("quarantined").select("line", "reason")


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "error", **options) -> None:
    """Write ``df`` in ``fmt`` (csv, json, parquet, avro or text) to ``path``."""
    if fmt == "csv":
        options = {**CSV_WRITE_OPTIONS, **options}
    writer = df.write.mode(mode).options(**{k: v for k, v in options.items() if v is not None})
    if fmt == "avro":
        writer.format(AVRO_FORMAT).save(path)
    else:
        writer.format(fmt).save(path)


def run_stamp(when: dt.datetime) -> str:
    """Folder name of a run: ``yyyyMMdd-HHmmss`` (no characters file systems reject)."""
    return when.strftime("%Y%m%d-%H%M%S")


def write_csv(
    df: DataFrame,
    path: str,
    fields: Sequence[str],
    mode: str = "append",
    compression: str | None = None,
    header: bool = True,
) -> None:
    """Export chosen fields as delimited text, optionally compressed (gzip,
    deflate or bzip2)."""
    write_format(df.select(*fields), path, "csv", mode, header=header, compression=compression)


def read_if_present(read, path: str) -> DataFrame | None:
    """``read(path)``, or None if nothing has been written there yet.

    Any other failure is raised, so state that cannot be read never counts as empty.
    """
    try:
        return read(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
