"""Workstation activity analytics over ``activity_log``.

Samples arrive about every five minutes per session with keyboard and mouse
input counts, the technology in use and machine load. The log is dirty: a shared
kiosk account holds about a tenth of all rows, rows repeat, and several fields
can be null. Per-user-day sequence work (idle streaks, working hours) runs in
time chunks so the shared account never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import day_start, utc_day
from lakeshore.functions.parsing import parse_time
from lakeshore.operators.joins import bounded_broadcast
from lakeshore.operators.running import previous_values, running_aggregates
from lakeshore.plans.sqltext import naive_utc
from lakeshore.session import run_folder, unique_name
from lakeshore.sources.tables import read_table, save_table

NUMERIC_COLUMNS = [
    "keyboard",
    "mouse",
    "files_changed",
    "cpu_count",
    "cpu_percent",
    "system_used_memory",
    "number_of_bytes_sent",
]

# Samples of one user-day are processed in chunks of this many microseconds
# (ten minutes), so even the shared account's day is split into 144 chunks.
CHUNK_MICROS = 600_000_000

BOOT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _log(spark, base_dir):
    return read_table(spark, base_dir, "activity_log")


def activity_by_technology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct users per technology text, exactly as written."""
    return _log(spark, base_dir).groupBy("technology").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_name").alias("users")
    )


ACTIVITY_BY_TECHNOLOGY_SQL = """
SELECT technology, count(*) AS rows, count(DISTINCT user_name) AS users FROM activity_log GROUP BY technology
"""


def _active(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0.0)) != 0


def inactive_users(spark: SparkSession, base_dir: str, literal: bool = False) -> DataFrame:
    """Users none of whose samples shows keyboard or mouse input (null counts as none).

    With ``literal`` a user is inactive only when every keyboard and mouse value
    is null (a count of non-null values of zero), the narrower older rule.
    """
    if literal:
        active = F.col("keyboard").isNotNull() | F.col("mouse").isNotNull()
    else:
        active = _active("keyboard") | _active("mouse")
    g = _log(spark, base_dir).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(active).alias("_active")
    )
    return g.where(F.col("_active") == 0).select("user_name", "samples")


INACTIVE_USERS_SQL = """
SELECT user_name, count(*) AS samples FROM activity_log GROUP BY user_name
HAVING count(*) FILTER (WHERE COALESCE(keyboard, 0) <> 0 OR COALESCE(mouse, 0) <> 0) = 0
"""


def late_arrivals(spark: SparkSession, base_dir: str, cutoff: str = "08:30", literal: bool = False) -> DataFrame:
    """Distinct sessions whose boot time of day is strictly after ``cutoff`` (HH:mm).

    With ``literal`` the older rule applies instead: hour after the cutoff hour
    and minute after the cutoff minute (which misses 08:45 and 09:10).
    """
    hh, mm = (int(x) for x in cutoff.split(":"))
    boot = F.try_to_timestamp(F.col("boot_time"), F.lit(BOOT_TIME_FORMAT))
    rows = _log(spark, base_dir).select("user_name", boot.alias("boot_time")).where(F.col("boot_time").isNotNull())
    if literal:
        is_late = (F.hour("boot_time") > hh) & (F.minute("boot_time") > mm)
    else:
        is_late = F.hour("boot_time") * 3600 + F.minute("boot_time") * 60 + F.second("boot_time") > hh * 3600 + mm * 60
    late = rows.where(is_late).distinct()
    return late.select(
        "user_name",
        "boot_time",
        F.to_date("boot_time").alias("boot_day"),
        (F.hour("boot_time") * 60 + F.minute("boot_time")).cast("int").alias("boot_minutes"),
    )


LATE_ARRIVALS_SQL = """
WITH b AS (SELECT DISTINCT user_name, try_strptime(boot_time, '%Y-%m-%d %H:%M:%S') AS boot_time FROM activity_log)
SELECT user_name, boot_time, CAST(boot_time AS DATE) AS boot_day,
       CAST(hour(boot_time) * 60 + minute(boot_time) AS INTEGER) AS boot_minutes
FROM b WHERE boot_time IS NOT NULL
  AND hour(boot_time) * 3600 + minute(boot_time) * 60 + second(boot_time) > 8 * 3600 + 30 * 60
"""


def _user_day_runs(log: DataFrame, n: int) -> DataFrame:
    """Per (user_name, work_day): first and last sample time, longest idle run and
    the start of the first run of at least ``n`` idle samples.

    Samples are ordered by date_time, keyboard, mouse (nulls first). An idle run
    is a maximal stretch of consecutive idle samples; each idle sample's run is
    identified by the number of non-idle samples before it, a running count over
    time chunks, so runs are found with plain aggregations.
    """
    idle = (F.col("keyboard") == 0) & (F.col("mouse") == 0)
    rows = log.select(
        "*",
        utc_day(F.col("date_time")).alias("work_day"),
        F.unix_micros("date_time").alias("_t"),
        F.coalesce(idle, F.lit(False)).alias("_idle"),
    )
    counted = running_aggregates(
        rows,
        ["user_name", "work_day"],
        "_t",
        {"_busy_before": ("count", F.when(~F.col("_idle"), F.lit(1)))},
        chunk_width=CHUNK_MICROS,
        tie_order=[F.col("keyboard").asc_nulls_first(), F.col("mouse").asc_nulls_first()],
        deduplicate=True,
    )
    runs = counted.groupBy("user_name", "work_day", F.when(F.col("_idle"), F.col("_busy_before")).alias("_run")).agg(
        F.min("date_time").alias("_first"),
        F.max("date_time").alias("_last"),
        F.count_if("_idle").alias("_len"),
    )
    return runs.groupBy("user_name", "work_day").agg(
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        F.max("_len").cast("int").alias("longest_run"),
        F.min(F.when(F.col("_len") >= n, F.col("_first"))).alias("streak_start"),
    )


def _activity_rows(spark, base_dir) -> DataFrame:
    # Whole rows: repeated rows are dropped inside the chunked pass, on the same
    # shuffle that groups the samples by user, day and hour.
    return _log(spark, base_dir)


def idle_streaks(spark: SparkSession, base_dir: str, n: int = 6) -> DataFrame:
    """User days containing ``n`` consecutive idle samples, with the longest idle
    run and the start of the first qualifying run."""
    days = _user_day_runs(_activity_rows(spark, base_dir), n)
    return days.where(F.col("streak_start").isNotNull()).select("user_name", "work_day", "longest_run", "streak_start")


_IDLE_RUNS_CTE = """
WITH d AS (SELECT DISTINCT * FROM activity_log),
o AS (
  SELECT user_name, date_time, CAST(timezone('UTC', date_time) AS DATE) AS work_day,
         COALESCE(keyboard = 0 AND mouse = 0, false) AS idle,
         row_number() OVER (PARTITION BY user_name, CAST(timezone('UTC', date_time) AS DATE)
                            ORDER BY date_time, keyboard NULLS FIRST, mouse NULLS FIRST) AS rn
  FROM d
),
g AS (
  SELECT *, rn - row_number() OVER (PARTITION BY user_name, work_day, idle ORDER BY rn) AS grp FROM o
),
runs AS (
  SELECT user_name, work_day, grp, count(*) AS len, min(date_time) AS start
  FROM g WHERE idle GROUP BY 1, 2, 3
),
days AS (
  SELECT user_name, work_day, min(date_time) AS first_seen, max(date_time) AS last_seen FROM o GROUP BY 1, 2
),
best AS (
  SELECT user_name, work_day, max(len) AS longest_run, min(start) FILTER (WHERE len >= 6) AS streak_start
  FROM runs GROUP BY 1, 2
)
"""

IDLE_STREAKS_SQL = naive_utc(
    _IDLE_RUNS_CTE + """
SELECT user_name, work_day, CAST(longest_run AS INTEGER) AS longest_run, streak_start
FROM best WHERE streak_start IS NOT NULL
""",
    columns=['streak_start'],
)

def activity_hours_report(spark: SparkSession, base_dir: str, penalty: str = "0.5", n: int = 6) -> DataFrame:
    """Each user's working hours per day (last minus first sample, rounded half-up
    to 2 places), less ``penalty`` hours on days with ``n`` consecutive idle samples.

    One scan of the log: the six activity columns are projected once and the
    hours and idle runs both come from the same chunked pass.
    """
    days = _user_day_runs(_activity_rows(spark, base_dir), n)
    micros = (F.unix_micros("last_seen") - F.unix_micros("first_seen")).cast("decimal(20,0)")
    hours = F.round(micros / F.lit(3_600_000_000), 2)
    penalised = F.col("streak_start").isNotNull()
    return days.select(
        "user_name",
        "work_day",
        (hours - F.when(penalised, F.lit(penalty).cast("decimal(4,2)")).otherwise(F.lit(0))).cast("double").alias(
            "hours"
        ),
        penalised.alias("idle_penalised"),
    )


ACTIVITY_HOURS_REPORT_SQL = _IDLE_RUNS_CTE + """
SELECT d.user_name, d.work_day,
       CAST(round(CAST(epoch_us(d.last_seen) - epoch_us(d.first_seen) AS DECIMAL(20,0)) / 3600000000, 2)
            - CASE WHEN b.streak_start IS NOT NULL THEN 0.5 ELSE 0 END AS DOUBLE) AS hours,
       COALESCE(b.streak_start IS NOT NULL, false) AS idle_penalised
FROM days d LEFT JOIN best b USING (user_name, work_day)
"""


def activity_describe(spark: SparkSession, base_dir: str, columns=tuple(NUMERIC_COLUMNS)) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum per numeric column, in
    one aggregation pass, returned as one row per column."""
    log = _log(spark, base_dir)
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = log.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in columns
    )
    return wide.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, n, mean, stddev, min, max)")


ACTIVITY_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, "
    f"min({c}::DOUBLE) AS min, max({c}::DOUBLE) AS max FROM activity_log"
    for c in NUMERIC_COLUMNS
)


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Per column of ``df``: nulls, empty strings (after trimming spaces), NaNs and
    the row count, from a single aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    for name, dtype in df.dtypes:
        col = F.col(f"`{name}`")
        empty = F.count_if(F.length(F.trim(col)) == 0) if dtype == "string" else F.lit(0).cast("bigint")
        nan = F.count_if(F.isnan(col)) if dtype in ("double", "float") else F.lit(0).cast("bigint")
        aggs += [F.count_if(col.isNull()).alias(f"{name}__nulls"), empty.alias(f"{name}__empties"), nan.alias(f"{name}__nans")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__nulls`, `{n}__empties`, `{n}__nans`, `__total`" for n in df.columns)
    return wide.selectExpr(f"stack({len(df.columns)}, {stack}) AS (column_name, nulls, empties, nans, total)")


def activity_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows of each activity-log column are null, empty or NaN."""
    return missing_value_profile(_log(spark, base_dir))


_PROFILE_COLUMNS = [
    ("user_name", "string"), ("date_time", "ts"), ("boot_time", "string"), ("keyboard", "double"),
    ("mouse", "double"), ("technology", "string"), ("files_changed", "int"), ("cpu_count", "int"),
    ("cpu_percent", "double"), ("system_used_memory", "int"), ("number_of_bytes_sent", "int"),
]

ACTIVITY_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE length(trim({c}, ' ')) = 0)" if t == "string" else "0")
    + " AS empties, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if t == "double" else "0")
    + " AS nans, count(*) AS total FROM activity_log"
    for c, t in _PROFILE_COLUMNS
)


def activity_binned_mean(spark: SparkSession, base_dir: str, width: int = 10) -> DataFrame:
    """Mean keyboard activity per CPU-load bin and technology, for a faceted chart."""
    log = _log(spark, base_dir).where(F.col("cpu_percent").isNotNull() & ~F.isnan("cpu_percent"))
    binned = log.withColumn("bin", (F.floor(F.col("cpu_percent") / width) * width).cast("int"))
    return binned.groupBy("technology", "bin").agg(
        F.avg("keyboard").alias("mean_keyboard"), F.count(F.lit(1)).alias("rows")
    )


ACTIVITY_BINNED_MEAN_SQL = """
SELECT technology, CAST(floor(cpu_percent / 10) * 10 AS INTEGER) AS bin, avg(keyboard) AS mean_keyboard,
       count(*) AS rows
FROM activity_log WHERE cpu_percent IS NOT NULL AND NOT isnan(cpu_percent) GROUP BY 1, 2
"""


def activity_partitioned_write(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the log as a table partitioned by sample day and normalised
    technology, loading partitions dynamically, and read it back.

    With dynamic partition overwrite, rewriting a subset of days replaces only
    those days' partitions. The output folder is new for each run unless given.
    """
    out = out or run_folder(spark, "activity_by_day")
    tech = F.lower(F.trim(F.col("technology")))
    rows = _log(spark, base_dir).withColumns({"work_day": utc_day(F.col("date_time")), "tech": tech})
    write_partitioned(rows, out, ["work_day", "tech"])
    back = spark.read.schema(rows.schema).parquet(out).select(*rows.columns)
    # Folder names cannot hold empty text: a blank technology shares the folder of the missing ones.
    return back.withColumn("tech", F.coalesce("tech", tech))


def write_partitioned(df: DataFrame, path: str, columns: list[str], rows_per_file: int = 2_000_000) -> None:
    """Write ``df`` partitioned by ``columns``, replacing only the partitions it holds.

    Each partition is written as about ``rows / rows_per_file`` files: a
    grouped count (one small row per partition) sets how many, and rows are
    shuffled by the partition columns plus a salt in that range taken from a
    hash of the whole row. A large partition is thus written by several tasks,
    a small one by one, and a rerun puts every row in the same file group.
    """
    sizes = df.groupBy(*columns).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).cast("int").alias("_files")
    )
    sizes = sizes.select(*[F.col(c).alias(f"_p_{c}") for c in columns], "_files")
    cond = [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in columns]
    sized = df.join(bounded_broadcast(sizes, computed=True), cond).drop(*[f"_p_{c}" for c in columns])
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.col("_files"))
    (
        sized.repartition(*columns, salt)
        .drop("_files")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


ACTIVITY_PARTITIONED_WRITE_SQL = naive_utc(
    """
SELECT *, CAST(timezone('UTC', date_time) AS DATE) AS work_day, lower(trim(technology)) AS tech FROM activity_log
""",
    columns=['date_time'],
)


def activity_input_lags(spark: SparkSession, base_dir: str, n: int = 6) -> DataFrame:
    """Every distinct sample with the ``n`` mouse readings before it of the same user,
    across days; ``mouse_1`` is the nearest."""
    chunk = F.floor(F.unix_micros("date_time") / F.lit(CHUNK_MICROS))
    lagged = previous_values(
        _log(spark, base_dir), ["user_name"], ["date_time", "keyboard", "mouse"], chunk, "mouse", n, deduplicate=True
    )
    return lagged.select("user_name", "date_time", "keyboard", "mouse", *[f"mouse_{i}" for i in range(1, n + 1)])


ACTIVITY_INPUT_LAGS_SQL = naive_utc(
    "SELECT user_name, date_time, keyboard, mouse, "
    + ", ".join(f"lag(mouse, {i}) OVER w AS mouse_{i}" for i in range(1, 7))
    + """
FROM (SELECT DISTINCT * FROM activity_log)
WINDOW w AS (PARTITION BY user_name ORDER BY date_time, keyboard NULLS FIRST, mouse NULLS FIRST)
""",
    columns=['date_time'],
)


def activity_local_days(spark: SparkSession, base_dir: str, zone: str = "Asia/Kolkata") -> DataFrame:
    """Each user's active span per calendar day of ``zone``: when that day begins, the
    seconds from there to the first sample, and from the first sample to the last.

    A day may last 23 or 25 hours, and need not begin at midnight where the clocks
    change at that time."""
    log = _log(spark, base_dir)
    day = F.to_date(F.from_utc_timestamp("date_time", zone))
    spans = log.groupBy("user_name", day.alias("day")).agg(F.min("date_time").alias("first"), F.max("date_time").alias("last"))
    seconds = lambda start, end: F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000))
    spans = spans.withColumn("day_start", day_start(F.col("day"), zone))
    return spans.select(
        "user_name",
        F.date_format("day", "yyyy-MM-dd").alias("local_day"),
        "day_start",
        seconds("day_start", "first").alias("first_s"),
        seconds("first", "last").alias("span_s"),
    )


ACTIVITY_LOCAL_DAYS_SQL = """
WITH d AS (
  SELECT user_name, CAST(timezone('Asia/Kolkata', date_time) AS DATE) AS day, min(date_time) AS a, max(date_time) AS b
  FROM activity_log GROUP BY 1, 2
), s AS (SELECT *, timezone('Asia/Kolkata', CAST(day AS TIMESTAMP)) AS start FROM d)
SELECT user_name, strftime(day, '%Y-%m-%d') AS local_day, timezone('UTC', start) AS day_start,
       (epoch_us(a) - epoch_us(start)) // 1000000 AS first_s, (epoch_us(b) - epoch_us(a)) // 1000000 AS span_s
FROM s
"""


def activity_store_scan(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Read the activity log from the catalog by table name, taking only the six columns
    that the log analysis needs, renamed and with the boot time parsed.

    Without ``table``, the log is first stored under a new name."""
    if table is None:
        table = unique_name("activity_log")
        save_table(_log(spark, base_dir), table, run_folder(spark, "activity_store"))
    return spark.table(table).select(
        F.col("user_name").alias("username"),
        "technology",
        "keyboard",
        "mouse",
        parse_time(F.col("boot_time"), BOOT_TIME_FORMAT).alias("BootTime"),
        F.col("date_time").alias("DateTime"),
    )


ACTIVITY_STORE_SCAN_SQL = """
SELECT user_name AS username, technology, keyboard, mouse, try_strptime(boot_time, '%Y-%m-%d %H:%M:%S') AS BootTime,
       timezone('UTC', date_time) AS DateTime
FROM activity_log
"""
