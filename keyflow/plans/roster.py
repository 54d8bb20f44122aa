"""Jobs over the roster tables: people, exam scores, courses and teachers.

- ``people (id, name, age, height, province)``: ids may repeat (exact copies or other
  values); provinces are grouped exactly as stored, null being one group.
- ``scores (score_id, sid, course, score, taken_at)``: ``sid`` is a people id; course
  text may differ in case or trailing blanks.
- ``courses (course_id, course, credits)`` and ``teacher_basic (name, age, married, course)``.

Constants ending in ``_SQL`` state a job's result in DuckDB SQL over the tables
registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import trim_blanks
from keyflow.functions.udfs import map_in_batches, mean_state, register_mean
from keyflow.operators.aggregate import fold_by_key, sorted_list
from keyflow.operators.joins import bounded_broadcast, lookup, pair_join
from keyflow.operators.layout import persisted
from keyflow.operators.ranking import (
    rank_within_groups,
    top_distinct_per_group,
    top_k,
    top_n_list,
    top_n_per_group,
)
from keyflow.session import fresh_dir, read_table

PEOPLE_COLUMNS = ["id", "name", "age", "height", "province"]
SCORE_COLUMNS = ["score_id", "sid", "course", "score", "taken_at"]


def tallest_first() -> list:
    """Height descending with null heights last, then id ascending, then name (a stable tie-break)."""
    return [F.col("height").desc_nulls_last(), F.col("id").asc(), F.col("name").asc_nulls_last()]


PROJECT_COLUMNS_SQL = "SELECT name, age, height FROM people"
PROJECT_COMPUTED_SQL = "SELECT id, name, age + 1 AS age, height FROM people"
FILTER_PROVINCE_SQL = (
    "SELECT name, age + 1 AS age, height FROM people WHERE province = 'Northwold'"
)
RENAME_COLUMNS_SQL = "SELECT course_id AS id, course AS title, credits AS weight FROM courses"
PROVINCE_STATS_SQL = """
SELECT province, max(age) AS max_age, count(*)::BIGINT AS people, avg(height) AS avg_height
FROM people GROUP BY province
"""
PEOPLE_PROVINCE_REPORT_SQL = """
SELECT province, count(*)::BIGINT AS people, max(age) AS max_age FROM people GROUP BY province
"""
PROVINCE_HEIGHT_RANK_SQL = """
SELECT province,
       (row_number() OVER (PARTITION BY province
                           ORDER BY height DESC NULLS LAST, id ASC, name ASC NULLS LAST))::INTEGER AS rank,
       id, name, height
FROM people
"""
PROVINCE_HEIGHT_TOP2_SQL = f"SELECT * FROM ({PROVINCE_HEIGHT_RANK_SQL}) WHERE rank <= 2"
PEOPLE_SORT_SQL = "SELECT id, name, age, height, province FROM people"
SHORTEST_PEOPLE_SQL = """
SELECT id, name, height FROM people WHERE height IS NOT NULL
ORDER BY height ASC, id ASC LIMIT 10
"""
SCALAR_STRINGS_SQL = """
SELECT id,
  length(name)::INTEGER AS name_length,
  len(string_split(name, ' '))::INTEGER AS parts,
  string_split(name, ' ')[1] AS first_part,
  array_to_string(string_split(name, ' '), '|') AS joined,
  strpos(name, ' ')::INTEGER AS space_at,
  substr(name, 1, 3) AS head,
  trim(name, ' ') AS trimmed,
  id::VARCHAR || ':' || name AS label
FROM people
"""
SCALAR_NUMBERS_SQL = """
SELECT score_id, score + 1 AS plus_one, score * 2 AS doubled, score_id // 1000 AS bucket,
  floor(score / 10)::BIGINT AS floor_tenth, trunc(score)::INTEGER AS score_int,
  trunc(score)::INTEGER::VARCHAR AS score_text, trunc(score)::INTEGER AS parsed
FROM scores
"""
MAP_BATCHES_SQL = "SELECT score_id, score * 2 AS doubled FROM scores"
SQL_OVER_VIEW_SQL = """
SELECT course, count(*)::BIGINT AS results, max(score) AS max_score FROM scores GROUP BY course
"""
UNION_ALL_SCORES_SQL = """
SELECT * FROM scores WHERE score >= 50 UNION ALL SELECT * FROM scores WHERE score <= 80
"""
DISTINCT_COURSES_SQL = "SELECT DISTINCT course FROM scores"
SCORE_TOTAL_FOLD_SQL = """
SELECT course, 0.0 + coalesce(sum(score), 0) AS total FROM scores GROUP BY course
"""
SCORE_SUM_AND_IDS_SQL = """
SELECT sid, sum(score) AS total, list_sort(list(score_id)) AS score_ids FROM scores GROUP BY sid
"""
COURSES_PER_STUDENT_SQL = """
SELECT sid, count(*)::BIGINT AS results, list_sort(list(course)) AS courses FROM scores GROUP BY sid
"""
COURSE_TOP3_LIST_SQL = """
SELECT course, list(score ORDER BY score DESC)[1:3] AS top_scores
FROM scores WHERE score IS NOT NULL GROUP BY course
"""
COURSE_TOP3_DISTINCT_SQL = """
SELECT course, rank, score, score_id FROM (
  SELECT course, score, min(score_id) AS score_id,
         (row_number() OVER (PARTITION BY course ORDER BY score DESC))::INTEGER AS rank
  FROM scores WHERE score IS NOT NULL GROUP BY course, score
) WHERE rank <= 3
"""
STUDENT_SCORE_INNER_SQL = """
SELECT p.id, p.name, p.province, s.score_id, s.course, s.score
FROM people p JOIN scores s ON p.id = s.sid
"""
STUDENT_SCORE_LEFT_SQL = """
SELECT p.id, p.name, p.province, s.score_id, s.course, s.score
FROM people p LEFT JOIN scores s ON p.id = s.sid
"""
STUDENT_SCORE_RIGHT_SQL = """
SELECT coalesce(p.id, s.sid) AS id, p.name, p.province, s.score_id, s.course, s.score
FROM people p RIGHT JOIN scores s ON p.id = s.sid
"""
STUDENT_SCORE_FULL_SQL = """
SELECT coalesce(p.id, s.sid) AS id, p.name, p.province, s.score_id, s.course, s.score
FROM people p FULL JOIN scores s ON p.id = s.sid
"""
COURSE_SCORE_REPORT_SQL = r"""
SELECT lower(regexp_replace(course, '^[ \t]+|[ \t]+$', '', 'g')) AS course,
       count(*)::BIGINT AS results, count(DISTINCT sid)::BIGINT AS students,
       avg(score) AS avg_score, max(score) AS max_score
FROM scores WHERE sid IN (SELECT id FROM people)
GROUP BY 1
"""
TEACHERS_BY_COURSE_SQL = """
SELECT course, count(*)::BIGINT AS teachers, list_sort(list(name)) AS names
FROM teacher_basic GROUP BY course
"""
TEACHER_COURSE_REPORT_SQL = """
SELECT t.course AS course_id, c.course, count(*)::BIGINT AS teachers, avg(t.age) AS avg_age,
       count(*) FILTER (WHERE t.married)::BIGINT AS married
FROM teacher_basic t LEFT JOIN courses c ON c.course_id = t.course
GROUP BY t.course, c.course
"""
RECORDS_ROUND_TRIP_SQL = "SELECT name, age, married, course FROM teacher_basic"
# Exact half-away-from-zero rounding of the mean to one decimal, in integer arithmetic.
PROVINCE_AVG_HEIGHT_UDAF_SQL = """
WITH g AS (
  SELECT province, sum(height::DECIMAL(38,10)) AS s, count(height) AS n FROM people GROUP BY province
), r AS (
  SELECT province,
         CASE WHEN n > 0 THEN ((2 * (s * 10000000000)::HUGEINT + n * 1000000000)
                               // (2 * n * 1000000000))::DOUBLE / 10.0 END AS m
  FROM g
)
SELECT province, m AS avg_height, m AS my_avg_height FROM r
"""


def people(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "people")


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scores")


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, age and height of every person row."""
    return people(spark, base_dir).select("name", "age", "height")


def project_computed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person with next year's age."""
    p = people(spark, base_dir)
    return p.select("id", "name", (F.col("age") + 1).alias("age"), "height")


def filter_province(spark: SparkSession, base_dir: str, province: str = "Northwold") -> DataFrame:
    """People of one province (exact text), with next year's age."""
    p = people(spark, base_dir).where(F.col("province") == F.lit(province))
    return p.select("name", (F.col("age") + 1).alias("age"), "height")


def rename_columns(spark: SparkSession, base_dir: str, names: tuple[str, ...] = ("id", "title", "weight")) -> DataFrame:
    """The course lookup with its columns renamed by position."""
    return read_table(spark, base_dir, "courses").toDF(*names)


def province_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province: highest age, number of rows and mean height."""
    return people(spark, base_dir).groupBy("province").agg(
        F.max("age").alias("max_age"),
        F.count(F.lit(1)).alias("people"),
        F.avg("height").alias("avg_height"),
    )


def people_province_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province: number of person rows and highest age."""
    return people(spark, base_dir).groupBy("province").agg(
        F.count(F.lit(1)).alias("people"), F.max("age").alias("max_age")
    )


def province_height_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person's place in their province from tallest to shortest.

    Ranks come from a range-partitioned sort, so a province holding a large share of
    all people is ranked by many tasks, not one.
    """
    ranked = rank_within_groups(people(spark, base_dir), "province", tallest_first())
    return ranked.select("province", "rank", "id", "name", "height")


def province_height_top2(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two tallest people of every province."""
    top = top_n_per_group(people(spark, base_dir), "province", tallest_first(), 2)
    return top.select("province", F.col("rank").cast("int").alias("rank"), "id", "name", "height")


def people_sort_height(spark: SparkSession, base_dir: str) -> DataFrame:
    """All people in one total order: height descending (nulls last), then id."""
    return people(spark, base_dir).select(*PEOPLE_COLUMNS).orderBy(*tallest_first()[:2])


def people_sort_age_height(spark: SparkSession, base_dir: str) -> DataFrame:
    """All people ordered by age, then height, then id, ascending with nulls last."""
    return people(spark, base_dir).select(*PEOPLE_COLUMNS).orderBy(
        F.col("age").asc_nulls_last(), F.col("height").asc_nulls_last(), F.col("id").asc()
    )


def shortest_people(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` shortest people (ties by id) through a bounded top-k, without a full sort."""
    p = people(spark, base_dir).where(F.col("height").isNotNull()).select("id", "name", "height")
    return top_k(p, [F.col("height").asc(), F.col("id").asc()], k)


def scalar_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """String functions over person names: length, split, join, find, substring, trim, concat."""
    p = people(spark, base_dir)
    name = F.col("name")
    pieces = F.split(name, " ", -1)
    known = name.isNotNull()
    return p.select(
        "id",
        F.length(name).alias("name_length"),
        F.when(known, F.size(pieces)).alias("parts"),
        F.when(known, F.get(pieces, 0)).alias("first_part"),
        F.when(known, F.array_join(pieces, "|")).alias("joined"),
        F.instr(name, " ").alias("space_at"),
        F.substring(name, 1, 3).alias("head"),
        F.trim(name).alias("trimmed"),
        F.concat(F.col("id").cast("string"), F.lit(":"), name).alias("label"),
    )


def scalar_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric functions over exam results: add, multiply, integer divide, floor, casts."""
    s = scores(spark, base_dir)
    score_int = F.col("score").cast("int")
    return s.select(
        "score_id",
        (F.col("score") + 1).alias("plus_one"),
        (F.col("score") * 2).alias("doubled"),
        F.expr("score_id div 1000").alias("bucket"),
        F.floor(F.col("score") / 10).cast("long").alias("floor_tenth"),
        score_int.alias("score_int"),
        score_int.cast("string").alias("score_text"),
        score_int.cast("string").try_cast("int").alias("parsed"),
    )


def map_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exam score doubled by a user function applied one Arrow batch at a time."""
    return map_in_batches(scores(spark, base_dir))


def persist_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two jobs over one stored copy of the exam results, released afterwards.

    The results are kept once; a row count and a per-course summary both reuse them.
    Returns the summary (written to the shared folder) with each course's share.
    """
    out = fresh_dir(spark, "persist-reuse")
    with persisted(scores(spark, base_dir).select("course", "score")) as kept:
        total = kept.count()
        summary = kept.groupBy("course").agg(
            F.count(F.lit(1)).alias("results"), F.max("score").alias("max_score")
        )
        summary.write.mode("errorifexists").parquet(out)
    back = spark.read.parquet(out)
    return back.withColumn("share", F.col("results") / F.lit(max(total, 1)))


def sql_over_view(
    spark: SparkSession, base_dir: str, view: str = "exam_results", global_view: bool = False
) -> DataFrame:
    """Exam results registered as a view and summarised per course in SQL.

    A session view by default; with ``global_view`` a global temporary view, which other
    sessions of the same application can query as ``global_temp.<view>``.
    """
    results = scores(spark, base_dir)
    if global_view:
        results.createOrReplaceGlobalTempView(view)
        name = f"global_temp.{view}"
    else:
        results.createOrReplaceTempView(view)
        name = view
    return spark.sql(
        f"SELECT course, count(*) AS results, max(score) AS max_score FROM {name} GROUP BY course"
    )


def union_all_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results scoring at least 50 followed by results scoring at most 80, duplicates kept."""
    s = scores(spark, base_dir)
    return s.where(F.col("score") >= 50).unionByName(s.where(F.col("score") <= 80))


def distinct_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct course texts of the exam results, exactly as stored."""
    return scores(spark, base_dir).select("course").distinct()


def score_total_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course, 0.0 plus the sum of its scores (zero applied once per course)."""
    return fold_by_key(scores(spark, base_dir), "course", "score", 0.0, "total")


def score_sum_and_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student: the sum of scores and the ascending list of result ids."""
    return scores(spark, base_dir).groupBy("sid").agg(
        F.sum("score").alias("total"), sorted_list("score_id").alias("score_ids")
    )


def courses_per_student(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student, from a zero state: number of results and sorted list of courses."""
    return scores(spark, base_dir).groupBy("sid").agg(
        F.count(F.lit(1)).alias("results"), sorted_list("course").alias("courses")
    )


def course_top3_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course, its three best scores in descending order, equal scores each taking a place."""
    s = scores(spark, base_dir).where(F.col("score").isNotNull())
    order = [F.col("score").desc(), F.col("score_id").asc()]
    return top_n_list(s, "course", order, "score", 3, "top_scores")


def course_top3_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course, its three best distinct scores with the smallest result id of each."""
    top = top_distinct_per_group(scores(spark, base_dir), "course", "score", 3, "score_id")
    return top.select("course", F.col("rank").cast("int").alias("rank"), "score", "score_id")


def _student_score(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    p = people(spark, base_dir).select("id", "name", "province")
    s = scores(spark, base_dir).select("sid", "score_id", "course", "score")
    return pair_join(p, s, "id", "sid", how, key_name="id", skew_safe=True)


def student_score_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person paired with every exam result of the same id."""
    return _student_score(spark, base_dir, "inner")


def student_score_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with their results, keeping people without any."""
    return _student_score(spark, base_dir, "left")


def student_score_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results with their people, keeping results of unknown students."""
    return _student_score(spark, base_dir, "right")


def student_score_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and results paired by id, keeping the unmatched rows of both sides."""
    return _student_score(spark, base_dir, "full")


def student_score_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each result enriched with its student's name and province; unknown students get id -1."""
    enriched = lookup(
        scores(spark, base_dir),
        people(spark, base_dir),
        fact_key="sid",
        dim_key="id",
        columns=["name", "province"],
        miss_defaults={"student_id": -1},
        matched_key="student_id",
    )
    return enriched.select(
        "score_id", F.col("student_id").cast("long").alias("student_id"), "course", "score", "name", "province"
    )


def course_score_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned course name: results of known students, distinct students, mean and best score."""
    known = people(spark, base_dir).select(F.col("id").alias("sid")).distinct()
    kept = scores(spark, base_dir).join(known, "sid", "left_semi")
    return (
        kept.withColumn("course", F.lower(trim_blanks(F.col("course"))))
        .groupBy("course")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.countDistinct("sid").alias("students"),
            F.avg("score").alias("avg_score"),
            F.max("score").alias("max_score"),
        )
    )


def teachers_by_course(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course id: number of teachers and their sorted names."""
    return read_table(spark, base_dir, "teacher_basic").groupBy("course").agg(
        F.count(F.lit(1)).alias("teachers"), sorted_list("name").alias("names")
    )


def teacher_course_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per teacher course id: course name from the lookup, teachers, mean age, married count.

    Teachers are summarised first; the course lookup is joined to the summary.
    """
    summary = read_table(spark, base_dir, "teacher_basic").groupBy("course").agg(
        F.count(F.lit(1)).alias("teachers"),
        F.avg("age").alias("avg_age"),
        F.count_if(F.coalesce(F.col("married"), F.lit(False))).alias("married"),
    )
    names = read_table(spark, base_dir, "courses").select(
        F.col("course_id"), F.col("course").alias("course_name")
    )
    joined = summary.join(bounded_broadcast(names), summary["course"] == names["course_id"], "left")
    return joined.select(
        F.col("course").alias("course_id"),
        F.col("course_name").alias("course"),
        "teachers",
        "avg_age",
        "married",
    )


def records_by_position(table: DataFrame) -> DataFrame:
    """``table`` turned into distributed records and back, fields read by position."""
    width = len(table.columns)
    return table.sparkSession.createDataFrame(table.rdd.map(lambda r: tuple(r[at] for at in range(width))), table.schema)


def records_by_name(table: DataFrame) -> DataFrame:
    """The same round trip with fields read by name."""
    names = table.columns
    return table.sparkSession.createDataFrame(table.rdd.map(lambda r: Row(**{name: r[name] for name in names})), table.schema)


def records_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teacher rows to distributed records and back, first by position and then by name."""
    table = read_table(spark, base_dir, "teacher_basic").select("name", "age", "married", "course")
    return records_by_name(records_by_position(table))


def province_avg_height_udaf(spark: SparkSession, base_dir: str, buckets: int = 64) -> DataFrame:
    """Mean height per province by a registered user aggregate and by the built-in average.

    Heights are summed as decimals so both means are exact before rounding half away
    from zero to one decimal. The user aggregate merges (sum, count) states that
    built-in partial aggregates produced per (province, bucket).
    """
    register_mean(spark, "my_avg")
    p = people(spark, base_dir).select(
        "province", "id", F.col("height").cast("decimal(38,10)").alias("h")
    )
    bucket, partial_sum, partial_count = mean_state("h", F.xxhash64("id", "h"), buckets)
    states = p.groupBy("province", bucket).agg(partial_sum, partial_count)
    user = spark.sql(
        "SELECT province, round(my_avg(_sum, _count), 1) AS m FROM {states} GROUP BY province",
        states=states,
    )
    builtin = p.groupBy("province").agg(F.round(F.avg("h"), 1).cast("double").alias("avg_height"))
    joined = builtin.join(user, builtin["province"].eqNullSafe(user["province"]), "inner")
    return joined.select(
        builtin["province"], "avg_height", F.col("m").alias("my_avg_height")
    )
