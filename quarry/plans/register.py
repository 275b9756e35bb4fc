"""The student register: loading delimited files into its new layout, searches by
pattern and text functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load, load_distinct
from quarry.streaming.batches import add_batch, read_batches

#: Fields of a line in the files, which have no header, quotes or escapes.
FILE_FIELDS = ["student_id", "bootcamp_id", "name", "surname", "email", "phone", "location"]
REGISTER = [("register_code", "int"), ("student_id", "long"), ("bootcamp_id", "long"), ("name", "string"), ("family_id", "int"),
            ("surname", "string"), ("email", "string"), ("telephone", "string"), ("location", "string"),
            ("modified_at", "timestamp_ntz")]
WHOLE_NUMBER = r"^-?[0-9]+$"
TOWNS = ["marvena", "ostrel", "brisol"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """``value``, ``sound`` and the columns of the register for lines of pipe-separated fields.

    A line is sound if it has every field, its student id is a whole number and its bootcamp
    id is one or empty.  An empty field is NULL; all other characters are kept."""
    fields = F.split("value", r"\|", -1)
    rows = lines.select("value", (F.size(fields) == len(FILE_FIELDS)).alias("complete"), *[
        F.when(F.get(fields, k) != "", F.get(fields, k)).alias(name) for k, name in enumerate(FILE_FIELDS)])

    def number(name: str) -> F.Column:
        return F.when(F.col(name).rlike(WHOLE_NUMBER), F.col(name).try_cast("long"))

    sound = F.col("complete") & number("student_id").isNotNull() & (F.col("bootcamp_id").isNull() | number("bootcamp_id").isNotNull())
    made = {"student_id": number("student_id"), "bootcamp_id": number("bootcamp_id"), "telephone": F.col("phone"),
            **{name: F.lit(None) for name in ("register_code", "family_id", "modified_at")}}
    return rows.select("value", sound.alias("sound"), *[made.get(name, F.col(name)).cast(kind).alias(name) for name, kind in REGISTER])


def load_student_file(spark: SparkSession, path: str, register: str, quarantine: str, delivery: str) -> DataFrame:
    """Add the sound lines of a file or folder to the register and the others, as read, to a
    quarantine; returns the register.  Loading a delivery again replaces what it added."""
    rows = parse_lines(spark.read.text(path, lineSep="\n"))
    add_batch(rows.where("sound").drop("value", "sound"), register, delivery)
    add_batch(rows.where("NOT sound").select("value"), quarantine, delivery)
    return read_batches(spark, register)


def search(students: DataFrame, bootcamps: DataFrame, place: str = "%marvena%", course: str = "%data%learning%",
           family: str = "peña") -> DataFrame:
    """Students by patterns of place and bootcamp name, or by surname, whatever the case.

    Bootcamps are matched before the join, which is on their id."""
    def like(column: str, pattern: str) -> F.Column:
        return F.lower(column).like(pattern.lower().replace("\\", "\\\\"))

    courses = bootcamps.select("bootcamp_id", F.col("name").alias("bootcamp_name"), like("name", course).alias("fits"))
    return students.join(courses, "bootcamp_id", "left").where(
        (like("location", place) & F.col("fits")) | (F.lower("surname") == family.lower())).select(
        "student_id", "name", "surname", "location", "bootcamp_name")


def search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return search(load_distinct(spark, base_dir, "students"), load(spark, base_dir, "bootcamps"))


def text_functions(students: DataFrame) -> DataFrame:
    """Overlay, comparison, first byte, list position, repetition, padding and parts of student columns."""
    name, surname, location = F.col("name"), F.col("surname"), F.col("location")
    first, second = F.lower(name), F.lower(surname)
    town = F.array_position(F.lit(TOWNS), F.lower(location)).cast("int")
    return students.select(
        "student_id",
        F.repeat(name, F.lit(3)).alias("name_repeat"),
        F.rpad(name, 12, "*").alias("name_rpad"),
        F.when(F.length(surname) < 5, "").otherwise(F.substring(surname, -5, 3)).alias("surname_mid"),
        F.right(surname, F.lit(3)).alias("surname_right3"),
        F.format_number("student_id", 0).alias("id_text"),
        F.when(F.length(location) < 5, location).otherwise(F.overlay(location, F.lit("SUMMER"), 5, 6)).alias("location_overlay"),
        F.when(first < second, -1).when(first == second, 0).when(first > second, 1).alias("name_order"),
        (name == surname).alias("same_exact"),
        F.when(surname == "", 0).otherwise(F.conv(F.left(F.hex(surname), F.lit(2)), 16, 10).cast("int")).alias("surname_byte"),
        F.coalesce(town, F.lit(0)).alias("town_field"),
        town.alias("town_set"))


def text_functions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_functions(load_distinct(spark, base_dir, "students"))
