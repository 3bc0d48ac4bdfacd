"""Relational jobs over the sales desk: ``salesmen``, ``buyers`` and ``purchases``.

Filters, aggregates, joins, subqueries, ranking, paging and set operations.
Money stays decimal so sums are exact. Customers are skewed (a few buyers place
many purchases), so per-buyer work either aggregates before the shuffle or joins
through a size-checked broadcast or a skew-split sort-merge join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.dates import epoch_seconds, iso_week, iso_year, sunday_week
from lakeshore.operators.joins import bounded_broadcast, cogroup_values, greater_than_any, join_outer_filled, less_than_any, not_in, semi_join
from lakeshore.operators.running import rank_by_value, running_aggregates
from lakeshore.operators.relational import keep_latest_n, like, page_rows, row_positions, top_k_per_group
from lakeshore.sources.tables import read_table


def _buyers(spark, base_dir):
    return read_table(spark, base_dir, "buyers")


def _salesmen(spark, base_dir):
    return read_table(spark, base_dir, "salesmen")


def _purchases(spark, base_dir):
    return read_table(spark, base_dir, "purchases")


# --- projections and predicates ---------------------------------------------

def buyer_city_grade_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (city, grade) pairs among buyers; nulls equal nulls."""
    return _buyers(spark, base_dir).select("city", "grade").distinct()


BUYER_CITY_GRADE_DISTINCT_SQL = "SELECT DISTINCT city, grade FROM buyers"


def buyers_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers in listed cities (or with no city), outside a grade range, and whose
    name does not match a LIKE pattern; unknown under three-valued logic drops the row."""
    b = _buyers(spark, base_dir)
    keep = (
        (F.col("city").isin("Brannock", "Kelvale") | F.col("city").isNull())
        & ~F.col("grade").between(150, 250)
        & ~like(F.col("cust_name"), "%a_e%")
    )
    return b.where(keep).select("customer_id", "cust_name", "city", "grade")


BUYERS_FILTERED_SQL = """
SELECT customer_id, cust_name, city, grade FROM buyers
WHERE (city IN ('Brannock', 'Kelvale') OR city IS NULL)
  AND grade NOT BETWEEN 150 AND 250 AND NOT (cust_name LIKE '%a_e%')
"""

# Codes of the sales cities, keyed by the lower-case city name.
CITY_CODES = {
    "brannock": "BRN",
    "elsworth": "ELS",
    "kelvale": "KEL",
    "ostmere": "OST",
    "pellham": "PEL",
    "quarrow": "QRW",
    "tindale": "TIN",
    "varnholt": "VAR",
}


def city_codes(spark: SparkSession, base_dir: str, codes: dict[str, str] = CITY_CODES) -> DataFrame:
    """Short code of each buyer's city, ignoring case and surrounding spaces;
    null for names not in the table."""
    table = F.create_map(*[F.lit(x) for kv in sorted(codes.items()) for x in kv])
    b = _buyers(spark, base_dir)
    return b.select(
        "customer_id", "city", F.try_element_at(table, F.lower(F.trim(F.col("city")))).alias("city_code")
    )


CITY_CODES_SQL = """
SELECT customer_id, city,
  CASE lower(trim(city)) WHEN 'brannock' THEN 'BRN' WHEN 'elsworth' THEN 'ELS' WHEN 'kelvale' THEN 'KEL'
    WHEN 'ostmere' THEN 'OST' WHEN 'pellham' THEN 'PEL' WHEN 'quarrow' THEN 'QRW'
    WHEN 'tindale' THEN 'TIN' WHEN 'varnholt' THEN 'VAR' END AS city_code
FROM buyers
"""

# Grade bands of the buyer lookup table: (grade, band).
GRADE_BANDS = [(100, "bronze"), (200, "silver"), (300, "gold")]

GRADE_BAND_SCHEMA = T.StructType(
    [T.StructField("grade", T.IntegerType(), False), T.StructField("band", T.StringType(), False)]
)


def lookup_table(spark: SparkSession, rows, schema: T.StructType) -> DataFrame:
    """A typed table from local rows; empty, null or mistyped rows raise ``ValueError``.

    Meant for small lookup tables written in code.
    """
    rows = list(rows)
    if not rows:
        raise ValueError("lookup rows are empty")
    py_types = {T.IntegerType: int, T.LongType: int, T.StringType: str, T.DoubleType: float}
    for row in rows:
        if len(row) != len(schema.fields):
            raise ValueError(f"lookup row {row!r} has {len(row)} values, expected {len(schema.fields)}")
        for value, field in zip(row, schema.fields):
            if value is None:
                raise ValueError(f"lookup row {row!r} holds a null in {field.name}")
            want = py_types[type(field.dataType)]
            if not isinstance(value, want) or isinstance(value, bool):
                raise ValueError(f"lookup row {row!r}: {field.name} is not {want.__name__}")
    return spark.createDataFrame(rows, schema)


def grade_band_lookup(spark: SparkSession, base_dir: str, bands=GRADE_BANDS) -> DataFrame:
    """Each buyer labelled with the band of its grade (null when unlisted)."""
    lookup = lookup_table(spark, bands, GRADE_BAND_SCHEMA)
    b = _buyers(spark, base_dir)
    # The lookup is the handful of rows written in code.
    return b.join(F.broadcast(lookup), "grade", "left").select("customer_id", "grade", "band")


GRADE_BAND_LOOKUP_SQL = """
SELECT customer_id, grade,
  CASE grade WHEN 100 THEN 'bronze' WHEN 200 THEN 'silver' WHEN 300 THEN 'gold' END AS band
FROM buyers
"""


def purchase_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of each order date: Sunday-based and ISO weeks, epoch seconds."""
    p = _purchases(spark, base_dir)
    d = F.col("ord_date")
    return p.select(
        "ord_no",
        F.year(d).alias("yr"),
        F.month(d).alias("mon"),
        F.dayofyear(d).alias("doy"),
        F.dayofweek(d).alias("dow"),
        sunday_week(d).alias("week_sun"),
        iso_week(d).alias("iso_week"),
        iso_year(d).alias("iso_year"),
        epoch_seconds(d).alias("epoch_s"),
        F.date_format(d, "dd/MM/yyyy").alias("label"),
    )


PURCHASE_DATE_PARTS_SQL = """
SELECT ord_no, CAST(year(ord_date) AS INTEGER) AS yr, CAST(month(ord_date) AS INTEGER) AS mon,
       CAST(dayofyear(ord_date) AS INTEGER) AS doy, CAST(dayofweek(ord_date) + 1 AS INTEGER) AS dow,
       CAST(floor((dayofyear(ord_date) + 7 - (dayofweek(ord_date) + 1)) / 7) AS INTEGER) AS week_sun,
       CAST(weekofyear(ord_date) AS INTEGER) AS iso_week, CAST(isoyear(ord_date) AS INTEGER) AS iso_year,
       epoch(CAST(ord_date AS TIMESTAMP))::BIGINT AS epoch_s, strftime(ord_date, '%d/%m/%Y') AS label
FROM purchases
"""


def commission_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase with its salesman's commission amount, rounded half-up exactly."""
    p = _purchases(spark, base_dir)
    s = bounded_broadcast(_salesmen(spark, base_dir).select("salesman_id", "name", "commission"))
    amt = F.round(F.col("purch_amt") * F.col("commission").cast("decimal(10,6)"), 2).cast("decimal(14,2)")
    return p.join(s, "salesman_id").select(
        "ord_no",
        "name",
        "commission",
        amt.alias("commission_amt"),
        (F.col("purch_amt").cast("double") * 100 / 10000).alias("pct_of_target"),
    )


COMMISSION_REPORT_SQL = """
SELECT p.ord_no, s.name, s.commission,
       CAST(round(p.purch_amt * CAST(s.commission AS DECIMAL(10,6)), 2) AS DECIMAL(14,2)) AS commission_amt,
       100 * CAST(p.purch_amt AS DOUBLE) / 10000 AS pct_of_target
FROM purchases p JOIN salesmen s ON p.salesman_id = s.salesman_id
"""


# --- aggregates ---------------------------------------------------------------

def purchase_amount_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, exact sum, mean, extremes and population deviation of amounts."""
    p = _purchases(spark, base_dir)
    return p.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("purch_amt").alias("n_amt"),
        F.sum("purch_amt").alias("total"),
        F.avg("purch_amt").cast("double").alias("mean"),
        F.min("purch_amt").alias("min"),
        F.max("purch_amt").alias("max"),
        F.stddev_pop(F.col("purch_amt").cast("double")).alias("stddev_pop"),
    )


PURCHASE_AMOUNT_STATS_SQL = """
SELECT count(*) AS n_rows, count(purch_amt) AS n_amt, CAST(sum(purch_amt) AS DECIMAL(22,2)) AS total,
       avg(purch_amt)::DOUBLE AS mean, min(purch_amt) AS min, max(purch_amt) AS max,
       stddev_pop(purch_amt::DOUBLE) AS stddev_pop
FROM purchases
"""


def buyer_order_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per buyer, all amounts (sorted, repeats kept) and the set of salesmen."""
    p = _purchases(spark, base_dir)
    return p.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("purch_amt")).alias("amounts"),
        F.sort_array(F.collect_set("salesman_id")).alias("salesmen"),
        F.count(F.lit(1)).alias("n"),
    )


BUYER_ORDER_LISTS_SQL = """
SELECT customer_id,
       COALESCE(list_sort(list(purch_amt) FILTER (WHERE purch_amt IS NOT NULL)), []) AS amounts,
       COALESCE(list_sort(list(DISTINCT salesman_id) FILTER (WHERE salesman_id IS NOT NULL)), []) AS salesmen,
       count(*) AS n
FROM purchases GROUP BY customer_id
"""


def salesman_totals_having(spark: SparkSession, base_dir: str, min_avg: float = 1000) -> DataFrame:
    """Per salesman: orders, priced orders, distinct buyers and amount totals,
    for groups whose average order exceeds ``min_avg``."""
    p = _purchases(spark, base_dir)
    g = p.groupBy("salesman_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("purch_amt").alias("priced"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("purch_amt").alias("total_amt"),
        F.max("purch_amt").alias("max_amt"),
    )
    g = g.withColumn("avg_amt", F.col("total_amt").cast("double") / F.col("priced"))
    return g.where(F.col("avg_amt") > min_avg).select(
        "salesman_id", "orders", "priced", "buyers", "total_amt", "avg_amt", "max_amt"
    )


SALESMAN_TOTALS_HAVING_SQL = """
SELECT salesman_id, count(*) AS orders, count(purch_amt) AS priced, count(DISTINCT customer_id) AS buyers,
       CAST(sum(purch_amt) AS DECIMAL(22,2)) AS total_amt, sum(purch_amt)::DOUBLE / count(purch_amt) AS avg_amt, max(purch_amt) AS max_amt
FROM purchases GROUP BY salesman_id
HAVING sum(purch_amt)::DOUBLE / count(purch_amt) > 1000
"""


def buyers_total_over_max(spark: SparkSession, base_dir: str, margin: str = "1000.00") -> DataFrame:
    """Buyers whose purchase total exceeds their own largest purchase plus ``margin``."""
    p = _purchases(spark, base_dir)
    g = p.groupBy("customer_id").agg(F.sum("purch_amt").alias("total_amt"), F.max("purch_amt").alias("max_amt"))
    return g.where(F.col("total_amt") > F.col("max_amt") + F.lit(margin).cast("decimal(12,2)"))


BUYERS_TOTAL_OVER_MAX_SQL = """
SELECT customer_id, CAST(sum(purch_amt) AS DECIMAL(22,2)) AS total_amt, max(purch_amt) AS max_amt
FROM purchases GROUP BY customer_id HAVING sum(purch_amt) > max(purch_amt) + 1000.00
"""


def salesman_period_totals(
    spark: SparkSession,
    base_dir: str,
    salesman_id: int = 5001,
    date_from: dt.date = dt.date(2025, 1, 1),
    date_to: dt.date = dt.date(2025, 6, 30),
) -> DataFrame:
    """A salesman's order count and total over an inclusive date range.

    A parameterised query: the values are bound as named parameters, never
    spliced into the SQL text. Always one row.
    """
    return spark.sql(
        """
        SELECT CAST(:sid AS BIGINT) AS salesman_id, count(*) AS orders, sum(purch_amt) AS total_amt
        FROM {purchases}
        WHERE salesman_id = :sid AND ord_date BETWEEN :date_from AND :date_to
        """,
        args={"sid": salesman_id, "date_from": date_from, "date_to": date_to},
        purchases=_purchases(spark, base_dir),
    )


SALESMAN_PERIOD_TOTALS_SQL = """
SELECT CAST(5001 AS BIGINT) AS salesman_id, count(*) AS orders, CAST(sum(purch_amt) AS DECIMAL(22,2)) AS total_amt
FROM purchases WHERE salesman_id = 5001 AND ord_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
"""


def purchase_chunk_sums(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Split purchases into ``n`` contiguous slices by order number; per slice the
    row count and the amount sum plus one.

    A row's 0-based position is the number of rows with a smaller order number,
    a running count computed in order-number chunks, so no task sorts the table.
    """
    p = _purchases(spark, base_dir).select("ord_no", "purch_amt")
    total = p.select(F.count(F.lit(1))).scalar()
    pos = running_aggregates(
        p, [], "ord_no", {"before": ("count", F.lit(1))}, global_order=True, include_current=False
    )
    sliced = pos.withColumn("slice", F.floor(F.col("before") * n / total).cast("int"))
    return sliced.groupBy("slice").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.coalesce(F.sum("purch_amt"), F.lit(0).cast("decimal(22,2)")) + 1).cast("decimal(22,2)").alias(
            "total_plus_one"
        ),
    )


PURCHASE_CHUNK_SUMS_SQL = """
WITH pos AS (
  SELECT purch_amt, row_number() OVER (ORDER BY ord_no) - 1 AS i, count(*) OVER () AS total FROM purchases
)
SELECT CAST(floor(i * 10 / total) AS INTEGER) AS slice, count(*) AS rows,
       CAST(COALESCE(sum(purch_amt), 0) + 1 AS DECIMAL(22,2)) AS total_plus_one
FROM pos GROUP BY 1
"""


def city_first_names(spark: SparkSession, base_dir: str, limit: int = 3, sep: str = ", ") -> DataFrame:
    """Per city, the first ``limit`` salesman names in name order joined into one text."""
    s = _salesmen(spark, base_dir)
    counts = s.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    first = top_k_per_group(
        s, ["city"], [F.col("name"), F.col("salesman_id")], limit, F.xxhash64("salesman_id"), rank="r"
    )
    names = first.groupBy("city").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("r", "name"))), lambda e: e["name"]), sep
        ).alias("names")
    )
    # Null-safe: salesmen without a city form one group of their own.
    c = counts.withColumnRenamed("city", "_city")
    return names.join(c, names["city"].eqNullSafe(c["_city"])).select("city", "names", "n")


CITY_FIRST_NAMES_SQL = """
WITH r AS (SELECT city, name, row_number() OVER (PARTITION BY city ORDER BY name, salesman_id) AS rn FROM salesmen)
SELECT city, string_agg(name, ', ' ORDER BY rn) FILTER (WHERE rn <= 3) AS names, count(*) AS n
FROM r GROUP BY city
"""


# --- joins and subqueries ---------------------------------------------------

def buyer_salesman_outer_join(spark: SparkSession, base_dir: str, fill: str = "NULL") -> DataFrame:
    """Full outer join of buyers and salesmen with one merged key and ``fill``
    for the missing side's names."""
    return join_outer_filled(
        _buyers(spark, base_dir),
        _salesmen(spark, base_dir),
        left_key="salesman_id",
        right_key="salesman_id",
        key="salesman_id",
        left_cols={"customer_id": "customer_id", "cust_name": "cust_name"},
        right_cols={"salesman_name": "name"},
        fill=fill,
        left_present="customer_id",
    ).select("customer_id", "salesman_id", "cust_name", "salesman_name")


BUYER_SALESMAN_OUTER_JOIN_SQL = """
SELECT b.customer_id, COALESCE(b.salesman_id, s.salesman_id) AS salesman_id,
       CASE WHEN b.customer_id IS NULL THEN 'NULL' ELSE b.cust_name END AS cust_name,
       CASE WHEN s.salesman_id IS NULL THEN 'NULL' ELSE s.name END AS salesman_name
FROM buyers b FULL OUTER JOIN salesmen s ON b.salesman_id = s.salesman_id
"""


def purchase_buyer_left_filled(spark: SparkSession, base_dir: str, fill: str = "NULL") -> DataFrame:
    """Every purchase with its buyer's name and city, or ``fill`` where the buyer is unknown."""
    buyers = _buyers(spark, base_dir).select("customer_id", "cust_name", "city")
    return join_outer_filled(
        _purchases(spark, base_dir),
        bounded_broadcast(buyers),
        left_key="customer_id",
        right_key="customer_id",
        key="customer_id",
        left_cols={"ord_no": "ord_no", "purch_amt": "purch_amt"},
        right_cols={"cust_name": "cust_name", "city": "city"},
        fill=fill,
        left_present="ord_no",
        how="left",
    ).select("ord_no", "customer_id", "purch_amt", "cust_name", "city")


PURCHASE_BUYER_LEFT_FILLED_SQL = """
SELECT p.ord_no, p.customer_id, p.purch_amt,
       CASE WHEN b.customer_id IS NULL THEN 'NULL' ELSE b.cust_name END AS cust_name,
       CASE WHEN b.customer_id IS NULL THEN 'NULL' ELSE b.city END AS city
FROM purchases p LEFT JOIN buyers b ON p.customer_id = b.customer_id
"""


def buyer_salesman_right_filled(spark: SparkSession, base_dir: str, fill: str = "NULL") -> DataFrame:
    """Every salesman with each of their buyers, or ``fill`` where they have none."""
    return join_outer_filled(
        _buyers(spark, base_dir),
        _salesmen(spark, base_dir),
        left_key="salesman_id",
        right_key="salesman_id",
        key="salesman_id",
        left_cols={"customer_id": "customer_id", "cust_name": "cust_name", "buyer_city": "city"},
        right_cols={"salesman_name": "name"},
        fill=fill,
        how="right",
    ).select("salesman_id", "salesman_name", "customer_id", "cust_name", "buyer_city")


BUYER_SALESMAN_RIGHT_FILLED_SQL = """
SELECT s.salesman_id, s.name AS salesman_name, b.customer_id,
       CASE WHEN b.salesman_id IS NULL THEN 'NULL' ELSE b.cust_name END AS cust_name,
       CASE WHEN b.salesman_id IS NULL THEN 'NULL' ELSE b.city END AS buyer_city
FROM buyers b RIGHT JOIN salesmen s ON b.salesman_id = s.salesman_id
"""


def purchase_details_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with its buyer and salesman, for a detail report.

    Both dimensions are broadcast after a row-count check, so the purchases are
    never shuffled and a dominant buyer cannot overload one task. Above the
    bound the joins shuffle and adaptive execution splits skewed partitions.
    """
    p = _purchases(spark, base_dir)
    b = bounded_broadcast(
        _buyers(spark, base_dir).select("customer_id", "cust_name", F.col("city").alias("buyer_city"))
    )
    s = bounded_broadcast(
        _salesmen(spark, base_dir).select(
            "salesman_id", F.col("name").alias("salesman_name"), F.col("city").alias("salesman_city"), "commission"
        )
    )
    return p.join(b, "customer_id").join(s, "salesman_id").select(
        "ord_no", "purch_amt", "ord_date", "cust_name", "buyer_city", "salesman_name", "salesman_city", "commission"
    )


PURCHASE_DETAILS_JOIN_SQL = """
SELECT p.ord_no, p.purch_amt, p.ord_date, b.cust_name, b.city AS buyer_city, s.name AS salesman_name,
       s.city AS salesman_city, s.commission
FROM purchases p JOIN buyers b ON p.customer_id = b.customer_id JOIN salesmen s ON p.salesman_id = s.salesman_id
"""


def salesman_buyer_theta_join(spark: SparkSession, base_dir: str, min_commission: float = 0.12) -> DataFrame:
    """Pairs of high-commission salesmen and buyers in a different city.

    An inequality join with no equal key: the salesmen side is filtered first
    and broadcast after a size check, and buyers stream past it.
    """
    s = _salesmen(spark, base_dir).where(F.col("commission") > min_commission).select(
        "salesman_id", F.col("city").alias("salesman_city")
    )
    b = _buyers(spark, base_dir).select("customer_id", F.col("city").alias("buyer_city"))
    return b.join(bounded_broadcast(s), F.col("buyer_city") != F.col("salesman_city")).select(
        "salesman_id", "customer_id", "salesman_city", "buyer_city"
    )


SALESMAN_BUYER_THETA_JOIN_SQL = """
SELECT s.salesman_id, b.customer_id, s.city AS salesman_city, b.city AS buyer_city
FROM salesmen s JOIN buyers b ON s.commission > 0.12 AND b.city <> s.city
"""


def salesman_pairs_cross(
    spark: SparkSession, base_dir: str, city: str = "Brannock", min_commission: float = 0.13
) -> DataFrame:
    """Cartesian pairs: salesmen of ``city`` with every salesman above ``min_commission``.

    The pairs are the result itself; both sides are filtered before the product
    and the right side is broadcast after a size check.
    """
    s = _salesmen(spark, base_dir)
    left = s.where(F.col("city") == city).select(F.col("salesman_id").alias("left_id"))
    right = s.where(F.col("commission") > min_commission).select(
        F.col("salesman_id").alias("right_id"), F.col("commission").alias("right_commission")
    )
    return left.crossJoin(bounded_broadcast(right))


SALESMAN_PAIRS_CROSS_SQL = """
SELECT l.salesman_id AS left_id, r.salesman_id AS right_id, r.commission AS right_commission
FROM salesmen l CROSS JOIN salesmen r WHERE l.city = 'Brannock' AND r.commission > 0.13
"""


def buyers_without_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers whose id is NOT IN the purchases' customer ids (null-aware)."""
    b = _buyers(spark, base_dir).select("customer_id", "cust_name", "city")
    return not_in(b, "customer_id", _purchases(spark, base_dir), "customer_id")


BUYERS_WITHOUT_PURCHASES_SQL = """
SELECT customer_id, cust_name, city FROM buyers
WHERE customer_id NOT IN (SELECT customer_id FROM purchases)
"""


def buyers_with_large_orders(spark: SparkSession, base_dir: str, amount: str = "5000.00") -> DataFrame:
    """Buyers with at least one purchase at or above ``amount``; each once."""
    big = _purchases(spark, base_dir).where(F.col("purch_amt") >= F.lit(amount).cast("decimal(12,2)"))
    return semi_join(_buyers(spark, base_dir), big, "customer_id").select("customer_id", "cust_name", "grade")


BUYERS_WITH_LARGE_ORDERS_SQL = """
SELECT customer_id, cust_name, grade FROM buyers
WHERE customer_id IN (SELECT customer_id FROM purchases WHERE purch_amt >= 5000.00)
"""


def purchases_above_buyer_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases strictly above their buyer's average amount (exact comparison).

    Per-buyer sums and counts are aggregated before the shuffle; the per-buyer
    table is broadcast after a size check (otherwise the join shuffles and
    adaptive execution splits hot buyers), so the purchases are not reshuffled.
    The test ``amt * count > sum`` is exact in decimals.
    """
    p = _purchases(spark, base_dir)
    g = p.groupBy("customer_id").agg(F.sum("purch_amt").alias("_s"), F.count("purch_amt").alias("_c"))
    j = p.join(bounded_broadcast(g, computed=True), "customer_id")
    return j.where(F.col("purch_amt") * F.col("_c") > F.col("_s")).select(
        "ord_no", "customer_id", "purch_amt", (F.col("_s").cast("double") / F.col("_c")).alias("buyer_avg")
    )


PURCHASES_ABOVE_BUYER_AVERAGE_SQL = """
WITH g AS (SELECT customer_id, sum(purch_amt) AS s, count(purch_amt) AS c FROM purchases GROUP BY customer_id)
SELECT p.ord_no, p.customer_id, p.purch_amt, g.s::DOUBLE / g.c AS buyer_avg
FROM purchases p JOIN g USING (customer_id) WHERE p.purch_amt * g.c > g.s
"""


def purchases_above_overall_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases above the exact average of all amounts (a scalar subquery)."""
    p = _purchases(spark, base_dir)
    stats = p.agg(F.sum("purch_amt").alias("s"), F.count("purch_amt").alias("c"))
    total, count = stats.select("s").scalar(), stats.select("c").scalar()
    return p.where(F.col("purch_amt") * count > total).select("ord_no", "purch_amt")


PURCHASES_ABOVE_OVERALL_AVERAGE_SQL = """
SELECT ord_no, purch_amt FROM purchases
WHERE purch_amt * (SELECT count(purch_amt) FROM purchases) > (SELECT sum(purch_amt) FROM purchases)
"""


def purchases_above_any(spark: SparkSession, base_dir: str, salesman: int = 5001) -> DataFrame:
    """Purchases greater than ANY amount sold by ``salesman``."""
    p = _purchases(spark, base_dir)
    sub = p.where(F.col("salesman_id") == salesman)
    return greater_than_any(p, "purch_amt", sub, "purch_amt").select("ord_no", "salesman_id", "purch_amt")


PURCHASES_ABOVE_ANY_SQL = """
SELECT ord_no, salesman_id, purch_amt FROM purchases
WHERE purch_amt > ANY (SELECT purch_amt FROM purchases WHERE salesman_id = 5001 AND purch_amt IS NOT NULL)
"""


def purchases_below_any(spark: SparkSession, base_dir: str, city: str = "Saint Ulric") -> DataFrame:
    """Purchases less than ANY amount bought by the buyers of ``city``."""
    p = _purchases(spark, base_dir)
    sub = semi_join(p, _buyers(spark, base_dir).where(F.col("city") == city), "customer_id")
    return less_than_any(p, "purch_amt", sub, "purch_amt").select("ord_no", "customer_id", "purch_amt")


PURCHASES_BELOW_ANY_SQL = """
SELECT ord_no, customer_id, purch_amt FROM purchases
WHERE purch_amt < ANY (SELECT purch_amt FROM purchases WHERE purch_amt IS NOT NULL
                       AND customer_id IN (SELECT customer_id FROM buyers WHERE city = 'Saint Ulric'))
"""


def salesmen_outselling_buyer(spark: SparkSession, base_dir: str, buyer: int = 3001) -> DataFrame:
    """Salesmen with a purchase larger than every purchase of ``buyer``.

    The inequality is a comparison of each salesman's largest purchase with the
    buyer's largest, so no purchases are joined with each other. A buyer without
    an amount sets no bar.
    """
    p = _purchases(spark, base_dir)
    bar = p.where(F.col("customer_id") == buyer).select(F.max("purch_amt")).scalar()
    best = p.groupBy("salesman_id").agg(F.max("purch_amt").alias("best"))
    above = best.where(F.col("best").isNotNull() & F.coalesce(F.col("best") > bar, bar.isNull()))
    return semi_join(_salesmen(spark, base_dir), above, "salesman_id").select("salesman_id", "name", "city", "commission")


SALESMEN_OUTSELLING_BUYER_SQL = """
SELECT salesman_id, name, city, commission FROM salesmen s
WHERE EXISTS (SELECT 1 FROM purchases p WHERE p.salesman_id = s.salesman_id AND p.purch_amt IS NOT NULL
              AND p.purch_amt > COALESCE((SELECT max(purch_amt) FROM purchases WHERE customer_id = 3001), p.purch_amt - 1))
"""


def salesman_totals_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salesmen joined to per-salesman purchase totals; only those who sold."""
    g = _purchases(spark, base_dir).groupBy("salesman_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("purch_amt").alias("total_amt")
    )
    return _salesmen(spark, base_dir).join(g, "salesman_id").select(
        "salesman_id", "name", "city", "orders", "total_amt"
    )


SALESMAN_TOTALS_JOINED_SQL = """
SELECT s.salesman_id, s.name, s.city, g.orders, g.total_amt
FROM salesmen s JOIN (SELECT salesman_id, count(*) AS orders, CAST(sum(purch_amt) AS DECIMAL(22,2)) AS total_amt
                      FROM purchases GROUP BY salesman_id) g ON s.salesman_id = g.salesman_id
"""


def daily_top_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order date, every purchase tied at that date's highest amount.

    The per-date maxima (one row per date) are joined back on (date, amount),
    which avoids sorting each date's purchases.
    """
    p = _purchases(spark, base_dir)
    top = p.groupBy("ord_date").agg(F.max("purch_amt").alias("purch_amt")).where(F.col("purch_amt").isNotNull())
    return p.join(bounded_broadcast(top, computed=True), ["ord_date", "purch_amt"]).select("ord_date", "ord_no", "customer_id", "purch_amt")


DAILY_TOP_PURCHASES_SQL = """
SELECT p.ord_date, p.ord_no, p.customer_id, p.purch_amt FROM purchases p
JOIN (SELECT ord_date, max(purch_amt) AS m FROM purchases GROUP BY ord_date) t
  ON p.ord_date = t.ord_date AND p.purch_amt = t.m
"""


def daily_extreme_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order date, every purchase at its highest and at its lowest amount, with its salesman.

    One aggregate finds both amounts of a date, over all its purchases.
    """
    p = _purchases(spark, base_dir)
    ends = p.groupBy("ord_date").agg(F.max("purch_amt").alias("high"), F.min("purch_amt").alias("low"))
    labels = F.array_compact(
        F.array(
            F.when(F.col("purch_amt") == F.col("high"), "highest on"),
            F.when(F.col("purch_amt") == F.col("low"), "lowest on"),
        )
    )
    found = p.join(bounded_broadcast(ends, computed=True), "ord_date").withColumn("label", F.explode(labels))
    sellers = bounded_broadcast(_salesmen(spark, base_dir).select("salesman_id", "name"))
    return found.join(sellers, "salesman_id").select("ord_date", "label", "ord_no", "salesman_id", "name", "purch_amt")


DAILY_EXTREME_PURCHASES_SQL = """
WITH e AS (SELECT ord_date, max(purch_amt) AS high, min(purch_amt) AS low FROM purchases GROUP BY ord_date),
     l AS (SELECT p.*, 'highest on' AS label FROM purchases p JOIN e ON p.ord_date = e.ord_date AND p.purch_amt = e.high
           UNION ALL
           SELECT p.*, 'lowest on' FROM purchases p JOIN e ON p.ord_date = e.ord_date AND p.purch_amt = e.low)
SELECT l.ord_date, l.label, l.ord_no, l.salesman_id, s.name, l.purch_amt FROM l JOIN salesmen s ON l.salesman_id = s.salesman_id
"""


def buyer_purchase_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each buyer with its purchases embedded as an array sorted by order number
    (a document lookup stage); empty when none."""
    p = _purchases(spark, base_dir)
    docs = p.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("ord_no", "purch_amt", "ord_date"))).alias("orders")
    )
    empty = F.array().cast("array<struct<ord_no:bigint,purch_amt:decimal(12,2),ord_date:date>>")
    return (
        _buyers(spark, base_dir)
        .join(docs, "customer_id", "left")
        .select("customer_id", "cust_name", F.coalesce("orders", empty).alias("orders"))
    )


BUYER_PURCHASE_DOCS_SQL = """
SELECT b.customer_id, b.cust_name,
       COALESCE((SELECT list({'ord_no': p.ord_no, 'purch_amt': p.purch_amt, 'ord_date': p.ord_date} ORDER BY p.ord_no)
                 FROM purchases p WHERE p.customer_id = b.customer_id), []) AS orders
FROM buyers b
"""


# --- ranking, ordering and paging -------------------------------------------

def purchase_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row number, rank and dense rank of each buyer's purchases by amount
    (descending, nulls last; row numbers break ties by order number).

    Buyers are skewed, so the ranks come from chunked running counts over the
    amount order (``rank_by_value``) rather than one window per buyer.
    """
    p = _purchases(spark, base_dir).select("ord_no", "customer_id", "purch_amt")
    return rank_by_value(p, ["customer_id"], "purch_amt", "ord_no")


PURCHASE_RANKINGS_SQL = """
SELECT ord_no, customer_id, purch_amt,
  CAST(row_number() OVER (PARTITION BY customer_id ORDER BY purch_amt DESC NULLS LAST, ord_no) AS INTEGER) AS row_num,
  CAST(rank() OVER (PARTITION BY customer_id ORDER BY purch_amt DESC NULLS LAST) AS INTEGER) AS rnk,
  CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY purch_amt DESC NULLS LAST) AS INTEGER) AS dense_rnk
FROM purchases
"""


def second_lowest_amount(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Purchases at the n-th lowest distinct amount (none when fewer values)."""
    p = _purchases(spark, base_dir)
    values = p.select("purch_amt").where(F.col("purch_amt").isNotNull()).distinct()
    nth = values.orderBy("purch_amt").offset(n - 1).limit(1)
    # ``nth`` is at most one row.
    return p.join(F.broadcast(nth), "purch_amt", "left_semi").select("ord_no", "purch_amt")


SECOND_LOWEST_AMOUNT_SQL = """
SELECT ord_no, purch_amt FROM purchases
WHERE purch_amt = (SELECT purch_amt FROM (SELECT DISTINCT purch_amt FROM purchases WHERE purch_amt IS NOT NULL)
                   ORDER BY purch_amt LIMIT 1 OFFSET 1)
"""


def purchases_page(spark: SparkSession, base_dir: str, skip: int = 10, take: int = 20) -> DataFrame:
    """One page of purchases by amount (nulls last) then order number."""
    p = _purchases(spark, base_dir).select("ord_no", "purch_amt")
    page = page_rows(p, [F.col("purch_amt").desc_nulls_last(), F.col("ord_no")], skip, take)
    return page.select("pos", "ord_no", "purch_amt")


PURCHASES_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY purch_amt DESC NULLS LAST, ord_no) AS pos, ord_no, purch_amt FROM purchases
) WHERE pos BETWEEN 11 AND 30
"""


def purchases_latest_n(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Only the newest ``n`` purchases, like a capped collection."""
    p = _purchases(spark, base_dir)
    return keep_latest_n(p, [F.col("ord_date").desc(), F.col("ord_no").desc()], n)


PURCHASES_LATEST_N_SQL = """
SELECT * FROM purchases ORDER BY ord_date DESC, ord_no DESC LIMIT 100
"""


def buyers_priority_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers sorted with a CASE that puts those lacking a grade or city last,
    then by grade (descending) and name, numbered 1..N."""
    b = _buyers(spark, base_dir).select("customer_id", "grade", "city", "cust_name")
    order = [
        F.when(F.col("grade").isNull() | F.col("city").isNull(), 1).otherwise(0),
        F.col("grade").desc(),
        F.col("cust_name"),
        F.col("customer_id"),
    ]
    return row_positions(b, order).select("pos", "customer_id", "grade", "city", "cust_name")


BUYERS_PRIORITY_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY CASE WHEN grade IS NULL OR city IS NULL THEN 1 ELSE 0 END,
                          grade DESC, cust_name COLLATE "C", customer_id) AS pos,
       customer_id, grade, city, cust_name
FROM buyers
"""


# --- set operations -----------------------------------------------------------

def city_set_operations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union, intersection and difference of buyer and salesman cities as labelled
    branches; set operations compare nulls as equal."""
    a = _buyers(spark, base_dir).select("city")
    b = _salesmen(spark, base_dir).select("city")
    return (
        a.union(b).distinct().select(F.lit("union").alias("op"), "city")
        .unionByName(a.intersect(b).select(F.lit("intersect").alias("op"), "city"))
        .unionByName(a.subtract(b).select(F.lit("except").alias("op"), "city"))
    )


CITY_SET_OPERATIONS_SQL = """
SELECT 'union' AS op, city FROM (SELECT city FROM buyers UNION SELECT city FROM salesmen)
UNION ALL SELECT 'intersect', city FROM (SELECT city FROM buyers INTERSECT SELECT city FROM salesmen)
UNION ALL SELECT 'except', city FROM (SELECT city FROM buyers EXCEPT SELECT city FROM salesmen)
"""


def customer_order_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer id of the buyers or the purchases, the names and the amounts known
    for it; shows customers without orders and orders without a customer."""
    return cogroup_values(
        read_table(spark, base_dir, "buyers"),
        read_table(spark, base_dir, "purchases"),
        "customer_id",
        {"names": "cust_name"},
        {"amounts": "purch_amt"},
    )


CUSTOMER_ORDER_GROUPS_SQL = """
SELECT COALESCE(b.customer_id, p.customer_id) AS customer_id, COALESCE(names, []) AS names, COALESCE(amounts, []) AS amounts
FROM (SELECT customer_id, list(cust_name ORDER BY cust_name NULLS FIRST) AS names FROM buyers GROUP BY 1) b
FULL JOIN (SELECT customer_id, list(purch_amt ORDER BY purch_amt NULLS FIRST) AS amounts FROM purchases GROUP BY 1) p
  ON b.customer_id = p.customer_id
"""
