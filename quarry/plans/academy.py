"""Academy register jobs: students enrolled in bootcamps.

The declared rules of the register (key, NOT NULL, unique e-mail, lengths,
bootcamp reference) are not enforced by Parquet tables, so they are checked
by a job that returns the violations.  Updates and deletes produce a new
snapshot instead of editing the stored table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import with_positions
from quarry.session import new_work_path
from quarry.sources.schemas import STUDENTS
from quarry.sources.tables import load, load_distinct

STUDENT_COLUMNS = [f.name for f in STUDENTS.fields]
# Declared maximum lengths of the register's text columns.
MAX_LENGTHS = {"name": 50, "surname": 50, "email": 50, "phone": 100, "location": 100}


def rule_violations(students: DataFrame, bootcamps: DataFrame) -> DataFrame:
    """One row per broken rule and student id, with the student's row count.

    Row-level rules are evaluated in one pass as an array of rule names;
    key-level rules (primary key, unique e-mail) are aggregations.
    """
    row_rules = [
        F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in STUDENT_COLUMNS
    ] + [
        F.when(F.char_length(F.col(c)) > n, F.lit(f"max_length:{c}")) for c, n in MAX_LENGTHS.items()
    ]
    known = bootcamps.select(F.col("bootcamp_id").alias("_bid"), F.lit(True).alias("_known"))
    s = students.join(known, students["bootcamp_id"] == known["_bid"], "left")
    fk = F.when(F.col("bootcamp_id").isNotNull() & F.col("_known").isNull(), F.lit("foreign_key:bootcamp_id"))
    per_row = s.select(
        "student_id", F.explode(F.filter(F.array(*row_rules, fk), lambda r: r.isNotNull())).alias("rule")
    )
    counts = students.groupBy("student_id").agg(F.count(F.lit(1)).alias("n_rows"))
    pk = counts.where(F.col("n_rows") > 1).select(F.lit("primary_key").alias("rule"), "student_id")
    shared = (
        students.where(F.col("email").isNotNull())
        .groupBy("email").agg(F.count_distinct("student_id").alias("_ids"))
        .where(F.col("_ids") >= 2).select("email")
    )
    dup_email = students.join(shared, ["email"], "left_semi").select(
        F.lit("unique:email").alias("rule"), "student_id")
    rules = per_row.select("rule", "student_id").unionByName(pk).unionByName(dup_email).distinct()
    return rules.join(counts, ["student_id"], "inner").select("rule", "student_id", "n_rows")


def rule_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rule_violations(load(spark, base_dir, "students"), load(spark, base_dir, "bootcamps"))


def students_by_name(students: DataFrame) -> DataFrame:
    """The register view: positions 1..n by name, surname (NULL last), id."""
    order = [F.col("name").asc(), F.col("surname").asc_nulls_last(), F.col("student_id").asc()]
    ranked = with_positions(students.select("student_id", "name", "surname", "email"), order)
    return ranked.select("position", "student_id", "name", "surname", "email")


def students_by_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return students_by_name(load_distinct(spark, base_dir, "students"))


def students_in_pricey_bootcamps(students: DataFrame, bootcamps: DataFrame, min_price: float = 500) -> DataFrame:
    """Students of bootcamps priced above ``min_price``."""
    pricey = bootcamps.where(F.col("price") > F.lit(min_price)).select(
        "bootcamp_id", F.col("name").alias("bootcamp_name"), "price")
    return students.join(pricey, ["bootcamp_id"], "inner").select(
        "student_id", "name", "surname", "email", "location", "bootcamp_name", "price")


def students_in_pricey_bootcamps_job(spark: SparkSession, base_dir: str, min_price: float = 500) -> DataFrame:
    return students_in_pricey_bootcamps(
        load_distinct(spark, base_dir, "students"), load(spark, base_dir, "bootcamps"), min_price)


def students_per_location(students: DataFrame) -> DataFrame:
    return students.groupBy("location").agg(
        F.count_distinct("student_id").alias("students"),
        F.count_distinct(F.when(F.col("email").isNotNull(), F.col("student_id"))).alias("with_email"),
    )


def students_per_location_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return students_per_location(load_distinct(spark, base_dir, "students"))


def director_most_bootcamps(bootcamps: DataFrame) -> DataFrame:
    """Bootcamps of the director leading the most; the smallest id wins a tie.
    The leader is a one-row aggregate, so its join is bounded."""
    per = bootcamps.groupBy("director_id").agg(F.count(F.lit(1)).alias("n_bootcamps"))
    lead = per.agg(F.max(F.struct("n_bootcamps", (-F.col("director_id")).alias("neg"))).alias("b")).select(
        (-F.col("b.neg")).alias("director_id"), F.col("b.n_bootcamps").alias("n_bootcamps"))
    return bootcamps.join(lead, ["director_id"], "inner").select(
        "director_id", "n_bootcamps", "bootcamp_id", "name", "start_date")


def director_most_bootcamps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return director_most_bootcamps(load(spark, base_dir, "bootcamps"))


def with_name_key(students: DataFrame) -> DataFrame:
    """The stored hash key of each student: MD5 of the name's UTF-8 bytes,
    derived on load as the register's insert trigger does."""
    return students.select("student_id", "name", F.md5(F.col("name")).alias("name_md5"))


def student_email_key_job(spark: SparkSession, base_dir: str, table: str = "student_keys") -> DataFrame:
    """Append the keyed rows to ``table`` and return the rows of this load."""
    keyed = with_name_key(load(spark, base_dir, "students"))
    keyed.write.mode("append").saveAsTable(table)
    return keyed


def location_dimension(students: DataFrame, now: datetime, start: int = 1) -> DataFrame:
    """Distinct locations numbered ``start, start + 1, ...`` in binary order."""
    locs = students.where(F.col("location").isNotNull()).select("location").distinct()
    keyed = with_positions(locs, ["location"], out="location_id", start=start)
    ts = F.lit(now).cast("timestamp_ntz")
    return keyed.select("location_id", "location", ts.alias("inserted_at"), ts.alias("modified_at"))


def location_dimension_job(
    spark: SparkSession, base_dir: str, now: datetime | None = None, start: int = 1,
    table: str = "location_dimension",
) -> DataFrame:
    """Append this load's dimension rows to ``table`` and return them."""
    now = now or datetime(2023, 4, 1)
    dim = location_dimension(load(spark, base_dir, "students"), now, start)
    path = new_work_path(spark, "location_dimension")
    dim.write.parquet(path)
    rows = spark.read.parquet(path)
    rows.write.mode("append").saveAsTable(table)
    return rows


def edit_snapshot(
    students: DataFrame, old_id: int | None = 99, new_id: int | None = None,
    drop_location: str | None = "Siberna",
) -> DataFrame:
    """Conditional update then conditional delete, as a new snapshot.  A NULL
    comparison in the delete keeps the row."""
    bid = F.col("bootcamp_id")
    updated = F.when(bid == F.lit(old_id), F.lit(new_id).cast("int")).otherwise(bid)
    out = students.withColumn("bootcamp_id", updated)
    gone = F.coalesce(F.col("location") == F.lit(drop_location), F.lit(False))
    return out.where(~gone).select(*STUDENT_COLUMNS)


def snapshot_edit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the edited snapshot to a new folder (never over the input) and
    return it as read back."""
    snap = edit_snapshot(load(spark, base_dir, "students"))
    path = new_work_path(spark, "students_snapshot")
    snap.write.parquet(path)
    return spark.read.schema(STUDENTS).parquet(path)


def first_student(bootcamps: DataFrame, students: DataFrame) -> DataFrame:
    """First (smallest) student id of each bootcamp, 0 when it has none."""
    first = students.groupBy("bootcamp_id").agg(F.min("student_id").alias("first_student_id"))
    return bootcamps.select("bootcamp_id").join(first, ["bootcamp_id"], "left").select(
        "bootcamp_id", F.coalesce("first_student_id", F.lit(0).cast("long")).alias("first_student_id"))


def first_student_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_student(load(spark, base_dir, "bootcamps"), load(spark, base_dir, "students"))


def snapshot_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows present on one side only, NULL matching NULL, copies counted.

    Both sides are tagged and counted in a single aggregation over all
    columns (grouping treats NULLs as equal), instead of two anti joins.
    """
    cols = STUDENT_COLUMNS
    both = left.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        right.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    g = both.groupBy(*cols).agg(F.sum("_a").alias("a"), F.sum("_b").alias("b"))
    g = g.where(F.col("a") != F.col("b"))
    return g.select(
        F.when(F.col("a") > F.col("b"), "left_only").otherwise("right_only").alias("side"),
        *cols, F.abs(F.col("a") - F.col("b")).cast("long").alias("copies"),
    )


def snapshot_diff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    stored = load(spark, base_dir, "students")
    return snapshot_diff(stored, edit_snapshot(stored))


def string_functions(students: DataFrame) -> DataFrame:
    """The course's string functions applied to student columns."""
    name, email = F.col("name"), F.col("email")
    return students.select(
        "student_id",
        F.char_length(name).alias("name_chars"),
        F.octet_length(name).alias("name_bytes"),
        F.upper(name).alias("name_upper"),
        F.lower(name).alias("name_lower"),
        F.concat(name, F.lit(" "), F.col("surname")).alias("full_name"),
        F.concat_ws(" ", name, F.col("surname")).alias("full_name_ws"),
        F.btrim(F.col("location"), F.lit(" ")).alias("location_trim"),
        F.instr(F.lower(name), "a").alias("pos_a"),
        F.left(name, F.lit(3)).alias("name_left3"),
        F.lpad(name, 12, "*").alias("name_lpad"),
        F.reverse(name).alias("name_reverse"),
        F.substring_index(email, "@", 1).alias("email_user"),
        F.substring_index(email, "@", -1).alias("email_domain"),
    )


def string_functions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return string_functions(load(spark, base_dir, "students"))


def _nonnull(c: str) -> Column:
    return F.col(c).isNotNull()


# ------------------------------------------------- reference SQL (DuckDB)

_S = "(SELECT DISTINCT * FROM students)"

RULE_VIOLATIONS_SQL = """
WITH cnt AS (SELECT student_id, count(*) AS n_rows FROM students GROUP BY student_id),
r AS (
  SELECT 'primary_key' AS rule, student_id FROM cnt WHERE n_rows > 1
  UNION SELECT 'not_null:student_id', student_id FROM students WHERE student_id IS NULL
  UNION SELECT 'not_null:bootcamp_id', student_id FROM students WHERE bootcamp_id IS NULL
  UNION SELECT 'not_null:name', student_id FROM students WHERE name IS NULL
  UNION SELECT 'not_null:surname', student_id FROM students WHERE surname IS NULL
  UNION SELECT 'not_null:email', student_id FROM students WHERE email IS NULL
  UNION SELECT 'not_null:phone', student_id FROM students WHERE phone IS NULL
  UNION SELECT 'not_null:location', student_id FROM students WHERE location IS NULL
  UNION SELECT 'max_length:name', student_id FROM students WHERE length(name) > 50
  UNION SELECT 'max_length:surname', student_id FROM students WHERE length(surname) > 50
  UNION SELECT 'max_length:email', student_id FROM students WHERE length(email) > 50
  UNION SELECT 'max_length:phone', student_id FROM students WHERE length(phone) > 100
  UNION SELECT 'max_length:location', student_id FROM students WHERE length(location) > 100
  UNION SELECT 'unique:email', student_id FROM students WHERE email IN (
      SELECT email FROM students WHERE email IS NOT NULL
      GROUP BY email HAVING count(DISTINCT student_id) >= 2)
  UNION SELECT 'foreign_key:bootcamp_id', student_id FROM students s
      WHERE bootcamp_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM bootcamps b WHERE b.bootcamp_id = s.bootcamp_id))
SELECT r.rule, r.student_id, cnt.n_rows FROM r JOIN cnt USING (student_id)"""

STUDENTS_BY_NAME_SQL = f"""
SELECT row_number() OVER (ORDER BY name COLLATE "C", surname COLLATE "C" NULLS LAST, student_id)
         AS position, student_id, name, surname, email
FROM {_S}"""

PRICEY_BOOTCAMPS_SQL = f"""
SELECT s.student_id, s.name, s.surname, s.email, s.location, b.name AS bootcamp_name, b.price
FROM {_S} s JOIN bootcamps b ON s.bootcamp_id = b.bootcamp_id WHERE b.price > 500"""

STUDENTS_PER_LOCATION_SQL = f"""
SELECT location, count(DISTINCT student_id) AS students,
       count(DISTINCT student_id) FILTER (WHERE email IS NOT NULL) AS with_email
FROM {_S} GROUP BY location"""

DIRECTOR_MOST_BOOTCAMPS_SQL = """
WITH per AS (SELECT director_id, count(*) AS n FROM bootcamps GROUP BY director_id),
lead AS (SELECT director_id, n FROM per ORDER BY n DESC, director_id LIMIT 1)
SELECT b.director_id, lead.n AS n_bootcamps, b.bootcamp_id, b.name, b.start_date
FROM bootcamps b JOIN lead ON b.director_id = lead.director_id"""

STUDENT_NAME_KEY_SQL = "SELECT student_id, name, md5(name) AS name_md5 FROM students"

LOCATION_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY location COLLATE "C") AS location_id, location,
  TIMESTAMP '2023-04-01 00:00:00' AS inserted_at, TIMESTAMP '2023-04-01 00:00:00' AS modified_at
FROM (SELECT DISTINCT location FROM students WHERE location IS NOT NULL)"""

SNAPSHOT_EDIT_SQL = """
SELECT student_id,
  CAST(CASE WHEN bootcamp_id = 99 THEN NULL ELSE bootcamp_id END AS INTEGER) AS bootcamp_id,
  name, surname, email, phone, location
FROM students WHERE NOT coalesce(location = 'Siberna', false)"""

FIRST_STUDENT_SQL = """
SELECT b.bootcamp_id, coalesce(min(s.student_id), 0) AS first_student_id
FROM bootcamps b LEFT JOIN students s ON s.bootcamp_id = b.bootcamp_id
GROUP BY b.bootcamp_id"""

SNAPSHOT_DIFF_SQL = f"""
WITH r AS ({SNAPSHOT_EDIT_SQL}),
t AS (SELECT *, 1 AS a, 0 AS b FROM students UNION ALL SELECT *, 0, 1 FROM r),
g AS (SELECT student_id, bootcamp_id, name, surname, email, phone, location,
             sum(a) AS a, sum(b) AS b FROM t GROUP BY ALL)
SELECT CASE WHEN a > b THEN 'left_only' ELSE 'right_only' END AS side,
  student_id, bootcamp_id, name, surname, email, phone, location,
  CAST(abs(a - b) AS BIGINT) AS copies
FROM g WHERE a <> b"""

STRING_FUNCTIONS_SQL = """
SELECT student_id,
  CAST(length(name) AS INTEGER) AS name_chars,
  CAST(octet_length(encode(name)) AS INTEGER) AS name_bytes,
  upper(name) AS name_upper, lower(name) AS name_lower,
  name || ' ' || surname AS full_name,
  concat_ws(' ', name, surname) AS full_name_ws,
  trim(location, ' ') AS location_trim,
  CAST(instr(lower(name), 'a') AS INTEGER) AS pos_a,
  left(name, 3) AS name_left3,
  lpad(name, 12, '*') AS name_lpad,
  reverse(name) AS name_reverse,
  split_part(email, '@', 1) AS email_user,
  CASE WHEN email IS NULL THEN NULL ELSE
    string_split(email, '@')[len(string_split(email, '@'))] END AS email_domain
FROM students"""
