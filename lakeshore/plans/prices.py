"""Daily price-bar jobs over ``price_bars``: ingestion with quarantine, format
round trips, compressed export, chart aggregates and close-price regression.

Bars are (symbol, bar_date, open, high, low, close, adj_close, volume). About
0.5% of rows are exact copies, prices and volume can be null and a few opens
are 0, so model inputs are the distinct rows with all five model fields present
and a positive open.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.sql import register_sql_functions
from lakeshore.operators.ml import assemble, feature_moments, hash_split, regression_metrics, solve_least_squares
from lakeshore.plans.activity import write_partitioned
from lakeshore.session import run_folder
from lakeshore.sources.files import run_stamp, scan_avro, scan_csv, scan_json, scan_parquet, write_csv, write_format
from lakeshore.sources.tables import read_table, table_path

PRICE_BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

MODEL_FEATURES = ["open", "high", "low", "volume"]
MODEL_LABEL = "close"


def bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily bars read with the declared schema (no inference)."""
    return read_table(spark, base_dir, "price_bars").select(*[F.col(f.name).cast(f.dataType) for f in PRICE_BAR_SCHEMA])


def model_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct bars usable for the close-price model: the five model fields
    present and a positive open. Other rows are rejected."""
    b = bars(spark, base_dir).distinct()
    return b.dropna(subset=MODEL_FEATURES + [MODEL_LABEL]).where(F.col("open") > 0)


_MODEL_BARS_CTE = """
WITH mb AS (
  SELECT DISTINCT * FROM price_bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND open > 0
)
"""


# --- ingestion and files ------------------------------------------------------

def bar_problem() -> F.Column:
    """Why a bar is invalid (the first failing rule), or null when it is valid."""
    prices = ["open", "high", "low", "close"]
    missing = F.lit(False)
    for c in prices + ["volume"]:
        missing = missing | F.col(c).isNull()
    non_positive = F.lit(False)
    for c in prices:
        non_positive = non_positive | (F.col(c) <= 0)
    return (
        F.when(missing, "missing_field")
        .when(non_positive, "non_positive_price")
        .when(F.col("low") > F.least("open", "close"), "low_above_body")
        .when(F.col("high") < F.greatest("open", "close"), "high_below_body")
    )


def _checked_bars(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([*PRICE_BAR_SCHEMA.fields, T.StructField("year", T.IntegerType()), T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out}/bars").select(*schema.fieldNames())


def quarantined_bars(spark: SparkSession, out: str) -> DataFrame:
    """The invalid bars that ``price_bar_ingest`` found, with the reason."""
    return _checked_bars(spark, out).where(F.col("reason").isNotNull())


def price_bar_ingest(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Load bars with the declared schema, drop repeated rows, quarantine invalid
    bars with a reason, and write them partitioned by symbol and year.

    Valid and quarantined bars share the partitions and differ in ``reason``, so
    a reload replaces both for the (symbol, year) pairs present in its input and
    nothing else. Returns the valid bars read back.
    """
    out = out or run_folder(spark, "price_bars_ingest")
    src = spark.read.schema(PRICE_BAR_SCHEMA).parquet(table_path(base_dir, "price_bars")).distinct()
    checked = src.withColumn("reason", bar_problem()).withColumn("year", F.year("bar_date")).persist()
    write_partitioned(checked, f"{out}/bars", ["symbol", "year"])
    checked.unpersist()
    return _checked_bars(spark, out).where(F.col("reason").isNull()).drop("reason")


PRICE_BAR_INGEST_SQL = """
SELECT DISTINCT *, CAST(year(bar_date) AS INTEGER) AS year FROM price_bars
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND low <= least(open, close) AND high >= greatest(open, close)
"""


def format_roundtrip_scan(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the bars as CSV with a header, JSON lines, Parquet and Avro, and read
    each back with the declared schema over a glob of its part files."""
    out = out or run_folder(spark, "bar_formats")
    b = bars(spark, base_dir)
    readers = {
        "csv": lambda p: scan_csv(spark, p, PRICE_BAR_SCHEMA, exact=True),
        "json": lambda p: scan_json(spark, p, PRICE_BAR_SCHEMA),
        "parquet": lambda p: scan_parquet(spark, p, PRICE_BAR_SCHEMA),
        "avro": lambda p: scan_avro(spark, p, PRICE_BAR_SCHEMA),
    }
    result = None
    for fmt, read in readers.items():
        path = f"{out}/{fmt}"
        write_format(b, path, fmt, "error", header=True if fmt == "csv" else None)
        back = read(f"{path}/part-*").select(F.lit(fmt).alias("fmt"), *PRICE_BAR_SCHEMA.fieldNames())
        result = back if result is None else result.unionByName(back)
    return result


FORMAT_ROUNDTRIP_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fmt}' AS fmt, * FROM price_bars" for fmt in ("csv", "json", "parquet", "avro")
)


def compressed_export(
    spark: SparkSession,
    base_dir: str,
    fields=("symbol", "bar_date", "close"),
    codec: str = "gzip",
    run_time: dt.datetime | None = None,
    mode: str = "overwrite",
    root: str | None = None,
) -> DataFrame:
    """Export chosen bar fields as compressed CSV with a header into a run folder
    named ``yyyyMMdd-HHmmss`` of the run time, and read the folder back."""
    root = root or run_folder(spark, "bar_export")
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    path = f"{root}/{run_stamp(run_time)}"
    b = bars(spark, base_dir)
    write_csv(b, path, list(fields), mode=mode, compression=codec, header=True)
    schema = T.StructType([PRICE_BAR_SCHEMA[f] for f in fields])
    return scan_csv(spark, path, schema, exact=True)


COMPRESSED_EXPORT_SQL = "SELECT symbol, bar_date, close FROM price_bars"


# --- chart aggregates ---------------------------------------------------------

def price_abs_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol, mean and maximum gap between open and close through the
    registered two-argument ``margin`` function."""
    register_sql_functions(spark, ["margin"])
    return spark.sql(
        """
        SELECT symbol, avg(margin(open, close)) AS avg_margin, max(margin(open, close)) AS max_margin,
               count(margin(open, close)) AS n
        FROM {bars} GROUP BY symbol
        """,
        bars=bars(spark, base_dir),
    )


PRICE_ABS_MARGIN_SQL = """
SELECT symbol, avg(abs(open - close)) AS avg_margin, max(abs(open - close)) AS max_margin, count(abs(open - close)) AS n
FROM price_bars GROUP BY symbol
"""


def round_step(lo: float, hi: float, maxbins: int) -> float:
    """The smallest 1, 2 or 5 times a power of ten giving at most ``maxbins``
    bins over [lo, hi]; 1 when the range is empty."""
    span = hi - lo
    if span <= 0:
        return 1.0
    k = math.floor(math.log10(span / maxbins)) - 1
    while True:
        for m in (1, 2, 5):
            step = m * 10.0**k
            if math.ceil(span / step) <= maxbins:
                return step
        k += 1


def price_histogram(spark: SparkSession, base_dir: str, maxbins: int = 10) -> DataFrame:
    """Counts of closing prices in equal-width bins with round edges."""
    v = bars(spark, base_dir).select(F.col("close").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    lo, hi = v.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        return spark.createDataFrame([], "bin_start double, bin_end double, count bigint")
    step = round_step(lo, hi, maxbins)
    start = F.floor(F.col("v") / F.lit(step)) * F.lit(step)
    return v.groupBy(start.cast("double").alias("bin_start")).agg(F.count(F.lit(1)).alias("count")).select(
        "bin_start", (F.col("bin_start") + F.lit(step)).alias("bin_end"), "count"
    )


PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT close AS v FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close)),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
c AS (SELECT m * pow(10, k) AS step FROM (VALUES (1), (2), (5)) a(m), range(-12, 19) b(k)),
s AS (SELECT CASE WHEN hi = lo THEN 1.0 ELSE (SELECT min(step) FROM c WHERE ceil((hi - lo) / step) <= 10) END AS step FROM r)
SELECT floor(v / step) * step AS bin_start, floor(v / step) * step + step AS bin_end, count(*) AS count
FROM v, s GROUP BY 1, 2
"""


def price_mean_iqr_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol, mean close with its first and third quartiles (linear
    interpolation). A symbol's daily bars are bounded by the calendar, so the
    exact percentile holds a bounded set of values per group."""
    b = bars(spark, base_dir).where(F.col("close").isNotNull())
    q = F.percentile(F.col("close"), [0.25, 0.75])
    return b.groupBy("symbol").agg(F.avg("close").alias("mean"), q.alias("q")).select(
        "symbol", "mean", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")
    )


PRICE_MEAN_IQR_BAND_SQL = """
SELECT symbol, avg(close) AS mean, quantile_cont(close, 0.25) AS q1, quantile_cont(close, 0.75) AS q3
FROM price_bars WHERE close IS NOT NULL GROUP BY symbol
"""


# --- regression -----------------------------------------------------------------

def price_linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinary least squares of close on open, high, low and volume with an
    intercept: coefficients, and RMSE and R-squared on the same bars."""
    data = assemble(model_bars(spark, base_dir), MODEL_FEATURES)
    lr = LinearRegression(featuresCol="features", labelCol=MODEL_LABEL, regParam=0.0, solver="normal")
    model = lr.fit(data)
    s = model.summary
    terms = list(zip(MODEL_FEATURES, model.coefficients.toArray())) + [("intercept", model.intercept)]
    return spark.createDataFrame(
        [(t, float(c), float(s.rootMeanSquaredError), float(s.r2), int(s.numInstances)) for t, c in terms],
        "term string, coefficient double, rmse double, r2 double, n bigint",
    )


def close_price_pipeline() -> Pipeline:
    """Assemble open, high, low and volume, scale them, and regress close by
    unpenalised least squares (scaling does not change its predictions)."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=MODEL_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LinearRegression(featuresCol="features", labelCol=MODEL_LABEL, regParam=0.0, solver="normal"),
        ]
    )


def fit_close_price_model(bars_df: DataFrame, path: str) -> PipelineModel:
    """Fit the close-price pipeline and save it to ``path``, replacing any model there."""
    model = close_price_pipeline().fit(bars_df)
    model.write().overwrite().save(path)
    return model


def price_model_training(
    spark: SparkSession, base_dir: str, model_path: str | None = None, seed: int = 17, test_share: float = 0.2
) -> DataFrame:
    """Train the close-price model on a deterministic 80/20 split by (symbol,
    bar_date), save it, and report its error on the test rows.

    The scaler and the regression are fitted on training rows only.
    """
    model_path = model_path or run_folder(spark, "close_price_model")
    data = model_bars(spark, base_dir)
    split = hash_split(data, ["symbol", "bar_date"], [1 - test_share, test_share], seed)
    data = data.withColumn("_split", split)
    train, test = data.where(F.col("_split") == "train"), data.where(F.col("_split") == "test")
    model = fit_close_price_model(train, model_path)
    metrics = regression_metrics(model.transform(test), MODEL_LABEL, "prediction")
    n_train = train.select(F.count(F.lit(1))).scalar()
    return metrics.select(
        n_train.alias("n_train"),
        F.col("n").alias("n_test"),
        "rmse",
        "r2",
        "mean_prediction",
        "mean_label",
        "rmse_over_mean_prediction",
        "rmse_over_mean_label",
    )


def price_regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression metrics of the naive prediction ``close = open``."""
    return regression_metrics(model_bars(spark, base_dir), MODEL_LABEL, "open")


PRICE_REGRESSION_METRICS_SQL = _MODEL_BARS_CTE + """
SELECT count(*) AS n, sqrt(avg((close - open) * (close - open))) AS rmse,
       1 - sum((close - open) * (close - open)) / (var_pop(close) * count(*)) AS r2,
       avg(open) AS mean_prediction, avg(close) AS mean_label,
       sqrt(avg((close - open) * (close - open))) / avg(open) AS rmse_over_mean_prediction,
       sqrt(avg((close - open) * (close - open))) / avg(close) AS rmse_over_mean_label
FROM mb
"""


def _tree_regression(spark, base_dir, regressor, seed: int, name: str) -> DataFrame:
    b = bars(spark, base_dir).distinct().where(F.col(MODEL_LABEL).isNotNull())
    data = b.select("symbol", "bar_date", *[F.col(c).cast("double") for c in MODEL_FEATURES], MODEL_LABEL)
    data = data.withColumn("_split", hash_split(data, ["symbol", "bar_date"], [0.75, 0.25], seed))
    train, test = data.where(F.col("_split") == "train"), data.where(F.col("_split") == "test")
    imputed = [f"{c}_filled" for c in MODEL_FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(strategy="mean", inputCols=MODEL_FEATURES, outputCols=imputed),
            VectorAssembler(inputCols=imputed, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
            regressor.setFeaturesCol("features").setLabelCol(MODEL_LABEL),
        ]
    )
    model = pipeline.fit(train)
    metrics = regression_metrics(model.transform(test), MODEL_LABEL, "prediction")
    n_train = train.select(F.count(F.lit(1))).scalar()
    return metrics.select(F.lit(name).alias("model"), n_train.alias("n_train"), F.col("n").alias("n_test"), "rmse", "r2")


def price_tree_regressor(spark: SparkSession, base_dir: str, seed: int = 17) -> DataFrame:
    """Impute, scale, split 75/25 and fit a decision-tree regressor of close; test RMSE."""
    return _tree_regression(spark, base_dir, DecisionTreeRegressor(seed=seed), seed, "decision_tree")


def price_forest_regressor(spark: SparkSession, base_dir: str, seed: int = 17) -> DataFrame:
    """The same regression with a random forest; test RMSE."""
    return _tree_regression(spark, base_dir, RandomForestRegressor(seed=seed), seed, "random_forest")


def _about_their_means(data: DataFrame, names: list[str]) -> tuple[dict[str, float], DataFrame]:
    """The means of the columns ``names``, and ``data`` with these columns relative to them."""
    found = data.agg(*[F.avg(c).alias(c) for c in names]).first()
    means = {c: found[c] or 0.0 for c in names}
    return means, data.withColumns({c: F.col(c) - F.lit(means[c]) for c in names})


def price_walk_forward_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test the close-price regression as it would be used: for each quarter, fit it on
    all earlier bars and measure its error on that quarter, beside that of taking the
    opening price.

    One pass sums up the products of features per quarter; running totals of these few
    rows give every quarter's model. Another pass applies them. Prices and volumes are
    taken relative to their overall means, which leaves the predictions the same and
    keeps the sums exact enough."""
    data = model_bars(spark, base_dir).withColumn("quarter_start", F.trunc("bar_date", "quarter"))
    names = [*MODEL_FEATURES, MODEL_LABEL]
    means, near = _about_their_means(data, names)
    # One row per calendar quarter.
    quarters = sorted(feature_moments(near, ["quarter_start"], names).collect())
    models, total = [], np.zeros(len(quarters[0].moments) if quarters else 0)
    for quarter in quarters:
        found = solve_least_squares(total, len(MODEL_FEATURES)) if total.any() else None
        if found is not None:
            models.append((quarter.quarter_start, int(total[0]), *map(float, found)))
        total = total + quarter.moments
    weights = [f"w_{name}" for name in MODEL_FEATURES]
    fitted = spark.createDataFrame(models, "quarter_start date, n_train bigint, w double, " + ", ".join(f"{w} double" for w in weights))
    tested = near.join(F.broadcast(fitted), "quarter_start")
    predicted = F.col("w")
    for name, weight in zip(MODEL_FEATURES, weights):
        predicted = predicted + F.col(name) * F.col(weight)
    opened = F.col("open") + F.lit(means["open"] - means[MODEL_LABEL])
    root = lambda error: F.sqrt(F.avg(error * error))
    report = tested.groupBy("quarter_start", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"),
        root(F.col(MODEL_LABEL) - predicted).alias("rmse"),
        root(F.col(MODEL_LABEL) - opened).alias("open_rmse"),
        (F.avg(MODEL_LABEL) + F.lit(means[MODEL_LABEL])).alias("mean_label"),
    )
    return report.withColumn("rmse_over_mean_label", F.col("rmse") / F.col("mean_label")).drop("mean_label")


def price_next_close_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast each symbol's next closing price from its latest bar, by one least-squares
    model of a bar's next close on its own prices and volume. No rows if the bars don't
    determine that model."""
    features = [*MODEL_FEATURES, MODEL_LABEL]
    data = model_bars(spark, base_dir)
    for name in features:
        data = data.where(F.abs(name) < float("inf"))
    # A symbol has one bar a day.
    bars = data.withColumn("next_close", F.lead(MODEL_LABEL).over(Window.partitionBy("symbol").orderBy("bar_date")))
    means, near = _about_their_means(bars, features)
    sums = feature_moments(near.where("next_close IS NOT NULL"), [], [*features, "next_close"]).first()
    fitted = solve_least_squares(np.array(sums.moments, float), len(features)) if sums.n else None
    latest = bars.where("next_close IS NULL")
    predicted = F.lit(None).cast("double")
    if fitted is not None:
        predicted = F.lit(float(fitted[0]))
        for name, weight in zip(features, fitted[1:].tolist()):
            predicted = predicted + (F.col(name) - F.lit(means[name])) * F.lit(weight)
    forecast = latest.select("symbol", F.col("bar_date").alias("last_date"), F.col("close").alias("last_close"), predicted.alias("next_close"))
    return forecast if fitted is not None else forecast.limit(0)
