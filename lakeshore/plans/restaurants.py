"""Document-store jobs over nested ``restaurants`` documents.

Each restaurant has an address struct (with a coordinate array), an array of
grade entries (graded_on, grade, score), a tag array and a JSON ``extras``
document of optional fields. Queries follow document-store semantics (any
element matches, negation also matches null and missing, arrays updated in
place); updates return the next snapshot instead of mutating storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.documents import (
    add_to_set,
    all_elements,
    any_element,
    array_total,
    contains_all,
    contains_value,
    count_elements,
    element_at_position,
    has_key,
    index_of,
    json_value_type,
    not_matching,
    pop_last,
    pull_all,
    push_sorted,
    replace_field,
)
from lakeshore.operators.relational import matches_ci, row_positions, sample_n, top_k_per_group
from lakeshore.plans.sqltext import naive_utc
from lakeshore.session import run_folder
from lakeshore.sources.tables import read_table

CLOCK = dt.datetime(2026, 3, 30, 0, 0, tzinfo=dt.timezone.utc)


def _restaurants(spark, base_dir):
    return read_table(spark, base_dir, "restaurants")


def _grade_texts(grades):
    return F.transform(F.coalesce(grades, F.array()), lambda g: g["grade"])


# --- queries ------------------------------------------------------------------

def restaurant_grade_elem_match(
    spark: SparkSession, base_dir: str, grade: str = "A", lo: int = 20, hi: int = 30
) -> DataFrame:
    """Restaurants with one grade entry meeting all conditions at once."""
    r = _restaurants(spark, base_dir)
    pred = lambda g: (g["grade"] == grade) & (g["score"] >= lo) & (g["score"] < hi)
    return r.select("restaurant_id", "name", count_elements(F.col("grades"), pred).alias("matches")).where(
        F.col("matches") > 0
    )


RESTAURANT_GRADE_ELEM_MATCH_SQL = """
SELECT restaurant_id, name,
       CAST(len(list_filter(grades, lambda g: g.grade = 'A' AND g.score >= 20 AND g.score < 30)) AS INTEGER) AS matches
FROM restaurants WHERE len(list_filter(grades, lambda g: g.grade = 'A' AND g.score >= 20 AND g.score < 30)) > 0
"""


def restaurant_grade_path_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restaurants whose conditions may each be met by a different grade entry."""
    r = _restaurants(spark, base_dir)
    g = F.col("grades")
    keep = (
        any_element(g, lambda e: e["grade"] == "A")
        & any_element(g, lambda e: e["score"] > 50)
        & any_element(g, lambda e: e["score"] % 7 == 0)
    )
    return r.where(keep).select("restaurant_id", "name", "cuisine")


RESTAURANT_GRADE_PATH_MATCH_SQL = """
SELECT restaurant_id, name, cuisine FROM restaurants
WHERE len(list_filter(grades, lambda g: g.grade = 'A')) > 0
  AND len(list_filter(grades, lambda g: g.score > 50)) > 0
  AND len(list_filter(grades, lambda g: g.score % 7 = 0)) > 0
"""


def restaurant_negated_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restaurants matching negated conditions, where null, missing and empty
    also satisfy the negation."""
    r = _restaurants(spark, base_dir)
    keep = (
        not_matching(F.col("borough"), lambda b: b == "Northgate")
        & not_matching(F.col("cuisine"), lambda c: c.isin("American", "Chinese"))
        & ~any_element(F.col("grades"), lambda e: e["grade"] == "C")
    )
    return r.where(keep).select("restaurant_id", "borough", "cuisine")


RESTAURANT_NEGATED_MATCH_SQL = """
SELECT restaurant_id, borough, cuisine FROM restaurants
WHERE borough IS DISTINCT FROM 'Northgate' AND cuisine NOT IN ('American', 'Chinese')
  AND COALESCE(len(list_filter(grades, lambda g: g.grade = 'C')), 0) = 0
"""


def restaurant_tags_contain_all(spark: SparkSession, base_dir: str, values=("outdoor", "wifi")) -> DataFrame:
    """Restaurants whose tags contain every one of ``values``."""
    r = _restaurants(spark, base_dir)
    return r.where(contains_all(F.col("tags"), list(values))).select("restaurant_id", "tags")


RESTAURANT_TAGS_CONTAIN_ALL_SQL = """
SELECT restaurant_id, tags FROM restaurants WHERE list_contains(tags, 'outdoor') AND list_contains(tags, 'wifi')
"""


def restaurant_position_match(spark: SparkSession, base_dir: str, index: int = 1, min_score: int = 20) -> DataFrame:
    """Restaurants whose grade entry at a 0-based position scores above ``min_score``."""
    r = _restaurants(spark, base_dir)
    e = element_at_position(F.col("grades"), index)
    return r.select("restaurant_id", e.alias("e")).where(F.col("e.score") > min_score).select(
        "restaurant_id", "e.graded_on", "e.grade", "e.score"
    )


RESTAURANT_POSITION_MATCH_SQL = naive_utc(
    """
SELECT restaurant_id, grades[2].graded_on AS graded_on, grades[2].grade AS grade, grades[2].score AS score
FROM restaurants WHERE len(grades) >= 2 AND grades[2].score > 20
""",
    columns=['graded_on'],
)

def restaurant_field_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether optional fields exist in each restaurant's extras and the JSON
    type of its rating (null when absent)."""
    r = _restaurants(spark, base_dir)
    rating = F.try_variant_get(F.try_parse_json(F.col("extras")), "$.rating", "variant")
    return r.select(
        "restaurant_id",
        has_key(F.col("extras"), "rating").alias("has_rating"),
        json_value_type(rating).alias("rating_type"),
        has_key(F.col("extras"), "delivery").alias("has_delivery"),
    )


RESTAURANT_FIELD_PRESENCE_SQL = """
SELECT restaurant_id, COALESCE(list_contains(json_keys(extras), 'rating'), false) AS has_rating,
  CASE WHEN json_type(extras, '$.rating') IS NULL THEN NULL
    ELSE CASE json_type(extras, '$.rating') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END
  END AS rating_type,
  COALESCE(list_contains(json_keys(extras), 'delivery'), false) AS has_delivery
FROM restaurants
"""


def restaurant_reshape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep nested fields, drop ``score`` inside every grade entry, and remove the
    borough where it says 'Missing'."""
    r = _restaurants(spark, base_dir)
    return r.select(
        "restaurant_id",
        "name",
        F.col("address.street").alias("street"),
        F.col("address.zipcode").alias("zipcode"),
        F.nullif(F.col("borough"), F.lit("Missing")).alias("borough"),
        F.transform("grades", lambda g: g.dropFields("score")).alias("grades"),
    )


RESTAURANT_RESHAPE_SQL = naive_utc(
    """
SELECT restaurant_id, name, address.street AS street, address.zipcode AS zipcode, nullif(borough, 'Missing') AS borough,
       list_transform(grades, lambda g: CASE WHEN g IS NULL THEN NULL ELSE {'graded_on': g.graded_on, 'grade': g.grade} END) AS grades
FROM restaurants
""",
    grade_arrays_without_score=['grades'],
)

def restaurant_grades_unwind(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per grade entry with its position; restaurants without grades keep one row."""
    r = _restaurants(spark, base_dir)
    u = r.select("restaurant_id", "cuisine", F.posexplode_outer("grades").alias("idx", "g"))
    return u.select(
        "restaurant_id", "cuisine", F.col("idx").cast("int"), "g.graded_on", "g.grade", "g.score"
    )


RESTAURANT_GRADES_UNWIND_SQL = naive_utc(
    """
SELECT restaurant_id, cuisine, CAST(i - 1 AS INTEGER) AS idx, grades[i].graded_on AS graded_on,
       grades[i].grade AS grade, grades[i].score AS score
FROM restaurants, LATERAL (SELECT unnest(range(1, len(grades) + 1)) AS i) WHERE len(grades) > 0
UNION ALL
SELECT restaurant_id, cuisine, NULL, NULL, NULL, NULL FROM restaurants WHERE grades IS NULL OR len(grades) = 0
""",
    columns=['graded_on'],
)

def restaurant_array_access(spark: SparkSession, base_dir: str) -> DataFrame:
    """Element access and truth tests over each restaurant's grade texts."""
    r = _restaurants(spark, base_dir)
    g = _grade_texts(F.col("grades"))
    scored = lambda e: e["score"].isNotNull() & (e["score"] != 0)
    return r.select(
        "restaurant_id",
        element_at_position(g, 0).alias("first_grade"),
        element_at_position(g, -1).alias("last_grade"),
        index_of(g, "B").alias("pos_b"),
        contains_value(g, F.lit("A")).alias("has_a"),
        all_elements(F.col("grades"), scored).alias("all_scored"),
        any_element(F.col("grades"), scored).alias("any_scored"),
    )


RESTAURANT_ARRAY_ACCESS_SQL = """
WITH g AS (SELECT restaurant_id, COALESCE(grades, []) AS gr FROM restaurants)
SELECT restaurant_id, gr[1].grade AS first_grade, gr[-1].grade AS last_grade,
       CAST(COALESCE(list_position(list_transform(gr, lambda x: x.grade), 'B'), 0) - 1 AS INTEGER) AS pos_b,
       len(list_filter(gr, lambda x: x.grade = 'A')) > 0 AS has_a,
       len(list_filter(gr, lambda x: COALESCE(x.score <> 0, false))) = len(gr) AS all_scored,
       len(list_filter(gr, lambda x: COALESCE(x.score <> 0, false))) > 0 AS any_scored
FROM g
"""


def restaurant_name_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """String functions over names: cleaned lower case, first character, and
    character and UTF-8 byte lengths."""
    r = _restaurants(spark, base_dir)
    clean = F.lower(F.regexp_replace(F.regexp_replace(F.col("name"), r"^\s+|\s+$", ""), " {2,}", " "))
    return r.select("restaurant_id", clean.alias("clean"), "name").select(
        "restaurant_id",
        "clean",
        F.substring("clean", 1, 1).alias("initial"),
        F.char_length("name").cast("int").alias("n_chars"),
        F.octet_length("name").cast("int").alias("n_bytes"),
        F.concat("clean", F.lit(" #"), "restaurant_id").alias("label"),
    )


RESTAURANT_NAME_LENGTHS_SQL = """
WITH c AS (
  SELECT restaurant_id, name,
         lower(regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), ' {2,}', ' ', 'g')) AS clean
  FROM restaurants
)
SELECT restaurant_id, clean, substring(clean, 1, 1) AS initial, CAST(length(name) AS INTEGER) AS n_chars,
       CAST(octet_length(encode(name)) AS INTEGER) AS n_bytes, clean || ' #' || restaurant_id AS label
FROM c
"""


def restaurant_name_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restaurants whose trimmed name starts with 'golden', ends with 'grill' or
    contains 'crêpe', ignoring case; ``which`` names the first test that holds."""
    r = _restaurants(spark, base_dir)
    name = F.regexp_replace(F.col("name"), r"^\s+|\s+$", "")
    which = (
        F.when(matches_ci(name, "prefix", "golden"), "prefix")
        .when(matches_ci(name, "suffix", "grill"), "suffix")
        .when(matches_ci(name, "contains", "crêpe"), "contains")
    )
    return r.select("restaurant_id", "name", which.alias("which")).where(F.col("which").isNotNull())


RESTAURANT_NAME_SEARCH_SQL = """
WITH t AS (SELECT restaurant_id, name, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS n FROM restaurants)
SELECT restaurant_id, name,
  CASE WHEN starts_with(n, 'golden') THEN 'prefix' WHEN ends_with(n, 'grill') THEN 'suffix'
       WHEN contains(n, 'crêpe') THEN 'contains' END AS which
FROM t WHERE starts_with(n, 'golden') OR ends_with(n, 'grill') OR contains(n, 'crêpe')
"""


def restaurant_pair_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per borough, the most frequent 'cuisine - street' pair (smallest text on ties).

    The user aggregate's state (pair counts) is a grouped count, partially
    aggregated before the shuffle; the final step keeps each borough's best pair,
    first within salted sub-groups so a borough with many pairs is split.
    """
    r = _restaurants(spark, base_dir)
    pair = F.concat(F.col("cuisine"), F.lit(" - "), F.col("address.street"))
    counts = (
        r.select("borough", pair.alias("pair")).where(F.col("pair").isNotNull())
        .groupBy("borough", "pair").agg(F.count(F.lit(1)).alias("pair_count"))
    )
    top = top_k_per_group(
        counts, ["borough"], [F.col("pair_count").desc(), F.col("pair")], 1, F.xxhash64("pair"), rank="_r"
    )
    return top.select("borough", F.col("pair").alias("top_pair"), "pair_count")


RESTAURANT_PAIR_MODE_SQL = """
WITH c AS (
  SELECT borough, cuisine || ' - ' || address.street AS pair, count(*) AS pair_count FROM restaurants
  WHERE cuisine || ' - ' || address.street IS NOT NULL GROUP BY 1, 2
)
SELECT borough, pair AS top_pair, pair_count FROM (
  SELECT *, row_number() OVER (PARTITION BY borough ORDER BY pair_count DESC, pair COLLATE "C") AS r FROM c
) WHERE r = 1
"""


def restaurant_sample(spark: SparkSession, base_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` restaurants chosen at random, reproducibly for ``seed``."""
    r = _restaurants(spark, base_dir).select("restaurant_id", "name", "cuisine")
    return sample_n(r, n, seed, "restaurant_id")


def restaurant_cuisine_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cuisine labels indexed by descending frequency (ties alphabetical), as a
    label indexer does before training."""
    counts = _restaurants(spark, base_dir).groupBy("cuisine").agg(F.count(F.lit(1)).alias("n"))
    placed = row_positions(counts, [F.desc("n"), F.col("cuisine")])
    return placed.select("cuisine", "n", (F.col("pos") - 1).cast("int").alias("idx"))


RESTAURANT_CUISINE_INDEX_SQL = """
SELECT cuisine, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, cuisine COLLATE "C") - 1 AS INTEGER) AS idx
FROM restaurants GROUP BY cuisine
"""


# --- updates returning the next snapshot ----------------------------------------

def restaurant_grade_replace(spark: SparkSession, base_dir: str, match: str = "Z", value: str = "C") -> DataFrame:
    """Replace matching grade texts: only the first match, and every match."""
    r = _restaurants(spark, base_dir)
    return r.select(
        "restaurant_id",
        replace_field(F.col("grades"), "grade", match, value, first_only=True).alias("grades_first"),
        replace_field(F.col("grades"), "grade", match, value, first_only=False).alias("grades_all"),
    )


RESTAURANT_GRADE_REPLACE_SQL = naive_utc(
    """
SELECT restaurant_id,
  list_transform(grades, lambda g, i: CASE WHEN i = list_position(list_transform(grades, lambda x: x.grade), 'Z')
      THEN {'graded_on': g.graded_on, 'grade': 'C', 'score': g.score} ELSE g END) AS grades_first,
  list_transform(grades, lambda g: CASE WHEN g.grade = 'Z'
      THEN {'graded_on': g.graded_on, 'grade': 'C', 'score': g.score} ELSE g END) AS grades_all
FROM restaurants
""",
    grade_arrays=['grades_first', 'grades_all'],
)

def restaurant_tag_add_to_set(spark: SparkSession, base_dir: str, values=("wifi", "late")) -> DataFrame:
    """Add each listed tag where absent, keeping the duplicates already there."""
    r = _restaurants(spark, base_dir)
    return r.select("restaurant_id", add_to_set(F.col("tags"), list(values)).alias("tags"))


RESTAURANT_TAG_ADD_TO_SET_SQL = """
SELECT restaurant_id,
  list_concat(COALESCE(tags, []),
              CASE WHEN list_contains(COALESCE(tags, []), 'wifi') THEN [] ELSE ['wifi'] END,
              CASE WHEN list_contains(COALESCE(tags, []), 'late') THEN [] ELSE ['late'] END) AS tags
FROM restaurants
"""


def restaurant_tag_pop_pull(spark: SparkSession, base_dir: str, values=("cash-only", "late")) -> DataFrame:
    """Pop the last tag; separately pull every listed tag value."""
    r = _restaurants(spark, base_dir)
    return r.select(
        "restaurant_id",
        pop_last(F.col("tags")).alias("tags_popped"),
        pull_all(F.col("tags"), list(values)).alias("tags_pulled"),
    )


RESTAURANT_TAG_POP_PULL_SQL = """
SELECT restaurant_id, CASE WHEN len(tags) > 0 THEN tags[1:len(tags) - 1] ELSE tags END AS tags_popped,
       list_filter(tags, lambda t: t IS NULL OR t NOT IN ('cash-only', 'late')) AS tags_pulled
FROM restaurants
"""


def restaurant_grade_push(
    spark: SparkSession, base_dir: str, grade: str = "A", score: int = 10, graded_on: dt.datetime = CLOCK, keep: int = 3
) -> DataFrame:
    """Push a new grade at position 0, sort by score descending (nulls last,
    stable), and keep the first ``keep`` entries."""
    r = _restaurants(spark, base_dir)
    new = F.struct(
        F.lit(graded_on).cast("timestamp").alias("graded_on"),
        F.lit(grade).alias("grade"),
        F.lit(score).cast("int").alias("score"),
    )
    return r.select("restaurant_id", push_sorted(F.col("grades"), new, 0, "score", keep).alias("grades"))


RESTAURANT_GRADE_PUSH_SQL = naive_utc(
    """
WITH a AS (
  SELECT restaurant_id,
         list_concat([{'graded_on': TIMESTAMPTZ '2026-03-30 00:00:00+00', 'grade': 'A', 'score': 10}],
                     COALESCE(grades, [])) AS arr
  FROM restaurants
)
SELECT restaurant_id,
  list_transform(list_sort(list_transform(arr, lambda g, i: {'k0': g.score IS NULL, 'k1': -g.score, 'k2': i, 'e': g})),
                 lambda s: s.e)[1:3] AS grades
FROM a
""",
    grade_arrays=['grades'],
)

def restaurant_update_where(
    spark: SparkSession, base_dir: str, clock: dt.datetime = CLOCK, first_only: bool = False
) -> DataFrame:
    """Set fields on restaurants whose cuisine is 'Other' and stamp them with
    ``clock``: on all matches, or only the match with the smallest id."""
    r = _restaurants(spark, base_dir)
    match = F.col("cuisine") == "Other"
    if first_only:
        first_id = r.where(match).select(F.min("restaurant_id")).scalar()
        match = match & (F.col("restaurant_id") == first_id)
    match = F.coalesce(match, F.lit(False))
    low = F.array_min(F.transform(F.coalesce("grades", F.array()), lambda g: g["score"]))
    return r.select(
        "restaurant_id",
        F.when(match, F.lit("Unclassified")).otherwise(F.col("cuisine")).alias("cuisine"),
        F.when(match, F.lit(clock).cast("timestamp")).alias("updated_at"),
        F.when(match, F.least(F.lit(10), low)).alias("min_score"),
    )


RESTAURANT_UPDATE_WHERE_SQL = naive_utc(
    """
SELECT restaurant_id,
  CASE WHEN cuisine = 'Other' THEN 'Unclassified' ELSE cuisine END AS cuisine,
  CASE WHEN cuisine = 'Other' THEN TIMESTAMPTZ '2026-03-30 00:00:00+00' END AS updated_at,
  CASE WHEN cuisine = 'Other' THEN CAST(least(10, COALESCE(list_min(list_transform(grades, lambda g: g.score)), 10)) AS INTEGER) END AS min_score
FROM restaurants
""",
    columns=['updated_at'],
)

def restaurant_rename_unset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rename borough to district everywhere; unset extras on bakeries."""
    r = _restaurants(spark, base_dir).withColumnsRenamed({"borough": "district"})
    return r.select(
        "restaurant_id",
        "district",
        "cuisine",
        F.when(F.coalesce(F.col("cuisine") == "Bakery", F.lit(False)), F.lit(None)).otherwise(F.col("extras")).alias(
            "extras"
        ),
    )


RESTAURANT_RENAME_UNSET_SQL = """
SELECT restaurant_id, borough AS district, cuisine, CASE WHEN cuisine = 'Bakery' THEN NULL ELSE extras END AS extras
FROM restaurants
"""


def restaurant_delete_where(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Delete restaurants with an empty grades array and clear empty coordinate
    arrays; the next snapshot is written to a new path and read back."""
    out = out or run_folder(spark, "restaurants_snapshot")
    r = _restaurants(spark, base_dir)
    kept = r.where(~F.coalesce(F.size("grades") == 0, F.lit(False)))
    coord = F.col("address.coord")
    snapshot = kept.select(
        "restaurant_id",
        F.col("address").withField("coord", F.when(F.size(coord) == 0, F.lit(None)).otherwise(coord)).alias("address"),
        "grades",
    )
    snapshot.write.parquet(out)
    return spark.read.schema(snapshot.schema).parquet(out)


RESTAURANT_DELETE_WHERE_SQL = naive_utc(
    """
SELECT restaurant_id,
  CASE WHEN address IS NULL THEN NULL ELSE
    {'building': address.building, 'street': address.street, 'zipcode': address.zipcode,
     'coord': CASE WHEN len(address.coord) = 0 THEN NULL ELSE address.coord END} END AS address,
  grades
FROM restaurants WHERE grades IS NULL OR len(grades) > 0
""",
    grade_arrays=['grades'],
)


def restaurant_score_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each restaurant's summed inspection scores, and its tags and grades as one list.

    The list is null where tags or grades are missing altogether.
    """
    return _restaurants(spark, base_dir).select(
        "restaurant_id",
        array_total(F.col("grades.score")).cast("bigint").alias("total_score"),
        F.concat("tags", "grades.grade").alias("labels"),
    )


RESTAURANT_SCORE_LABELS_SQL = """
SELECT restaurant_id, CAST(COALESCE(list_sum(list_transform(grades, lambda g: g.score)), 0) AS BIGINT) AS total_score,
       CASE WHEN tags IS NOT NULL AND grades IS NOT NULL
            THEN list_concat(tags, list_transform(grades, lambda g: g.grade)) END AS labels
FROM restaurants
"""


def restaurant_inspection_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inspections per borough and cuisine: their number and mean score, and the share of
    restaurants whose latest grade is A.

    Boroughs are compared in lower case without outer spaces. Of inspections at the
    same instant, the one stored first is the latest."""
    entries = F.filter(F.coalesce("grades", F.array()), lambda g: g.isNotNull())
    placed = F.transform(
        F.filter(entries, lambda g: g["graded_on"].isNotNull()), lambda g, i: F.struct(g["graded_on"], -i, g["grade"].alias("grade"))
    )
    rows = _restaurants(spark, base_dir).select(
        F.lower(F.trim("borough")).alias("borough"),
        "cuisine",
        F.size(entries).alias("entries"),
        F.filter(entries["score"], lambda s: s.isNotNull()).alias("scores"),
        F.array_max(placed).alias("latest"),
    )
    total = F.sum(F.aggregate("scores", F.lit(0).cast("bigint"), lambda a, s: a + s))
    report = rows.groupBy("borough", "cuisine").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.count("latest").alias("inspected"),
        F.sum("entries").alias("inspections"),
        F.try_divide(total, F.sum(F.size("scores"))).alias("mean_score"),
        F.count_if(F.col("latest.grade") == "A").alias("latest_a"),
    )
    return report.withColumn("a_share", F.try_divide("latest_a", "inspected"))


RESTAURANT_INSPECTION_REPORT_SQL = """
WITH r AS (
  SELECT lower(trim(borough, ' ')) AS borough, cuisine, list_filter(COALESCE(grades, []), lambda g: g IS NOT NULL) AS e FROM restaurants
), d AS (SELECT *, list_filter(e, lambda g: g.graded_on IS NOT NULL) AS dated FROM r),
m AS (SELECT *, list_max(list_transform(dated, lambda g: g.graded_on)) AS newest FROM d),
l AS (SELECT *, list_filter(dated, lambda g: g.graded_on = newest)[1].grade AS grade FROM m)
SELECT borough, cuisine, count(*) AS restaurants, count(newest) AS inspected, CAST(sum(len(e)) AS BIGINT) AS inspections,
       sum(list_sum(list_transform(e, lambda g: g.score))) / nullif(sum(len(list_filter(e, lambda g: g.score IS NOT NULL))), 0) AS mean_score,
       count(*) FILTER (WHERE grade = 'A') AS latest_a, count(*) FILTER (WHERE grade = 'A') / nullif(count(newest), 0) AS a_share
FROM l GROUP BY 1, 2
"""
