"""Register loads, searches and the text and time functions on hand-made rows."""

from __future__ import annotations

import tempfile
from datetime import datetime
from pathlib import Path

from quarry.plans import ivr
from quarry.plans import register as R

STUDENTS = "student_id long, bootcamp_id int, name string, surname string, email string, phone string, location string"


def test_sound_lines_load_once_and_others_are_kept_as_read(spark):
    root = tempfile.mkdtemp(prefix="register-test-")
    # Made-up students: quotes, backslashes, carriage returns and blanks are ordinary characters.
    lines = ['7|3|Ana|"Peña"|a@b|1 2| Ostrel ', '8||B\\|||\r|', "x|3|a|b|c|d|e", "9|3.5|a|b|c|d|e", "9|3|a|b|c|d", "9|3|a|b|c|d|e|f", "",
             "99999999999999999999|3|a|b|c|d|e"]
    Path(f"{root}/file").write_text("\n".join(lines) + "\n", newline="")
    for _ in range(2):
        found = R.load_student_file(spark, f"{root}/file", f"{root}/register", f"{root}/bad", "spring")
    assert [c for c, _ in R.REGISTER] == found.columns
    assert sorted(tuple(r) for r in found.collect()) == [
        (None, 7, 3, "Ana", None, '"Peña"', "a@b", "1 2", " Ostrel ", None), (None, 8, None, "B\\", None, None, None, "\r", None, None)]
    assert sorted(r.value for r in R.read_batches(spark, f"{root}/bad").collect()) == sorted(lines[2:])


def test_search_lists_a_student_once(spark):
    students = spark.createDataFrame([
        (1, 1, "both", "PEÑA", None, None, "near Marvena"), (2, 1, "place", "x", None, None, "MARVENA"), (3, 2, "other course", "x", None, None, "Marvena"),
        (4, None, "family", "Peña", None, None, None), (5, 9, "accent", "Pena", None, None, "Marvena"), (6, 1, "null", None, None, None, None)], STUDENTS)
    bootcamps = spark.createDataFrame([(1, "Big DATA and\nLearning"), (2, "Web")], "bootcamp_id int, name string")
    assert {(r.student_id, r.bootcamp_name) for r in R.search(students, bootcamps).collect()} == {
        (1, "Big DATA and\nLearning"), (2, "Big DATA and\nLearning"), (4, None)}
    assert R.search(students, bootcamps, place="%", course="w_b", family="").count() == 1


def test_text_functions(spark):
    students = spark.createDataFrame([(1234567, 1, "Ana", "Åkesson", "", "", "Marvena city"), (5, 1, "zoe", "Zoe", "", "", "BRISOL"),
                                      (6, 1, "Maximiliana Ro", "", "", "", "Rome"), (7, 1, "a", None, "", "", None)], STUDENTS)
    found = {r[0]: tuple(r[1:]) for r in R.text_functions(students).collect()}
    assert found[1234567] == ("AnaAnaAna", "Ana*********", "ess", "son", "1,234,567", "MarvSUMMERty", -1, False, 0xC3, 0, 0)
    assert found[5] == ("zoezoezoe", "zoe*********", "", "Zoe", "5", "BRISSUMMER", 0, False, 90, 3, 3)
    assert found[6][1:] == ("Maximiliana ", "", "", "6", "Rome", 1, False, 0, 0, 0)
    assert found[7][2:] == (None, None, "7", None, None, None, None, 0, None)


def test_time_functions(spark):
    rows = [(1, datetime(2023, 1, 31, 0, 30, 5, 42), 3661), (2, datetime(2024, 2, 29, 23, 59, 59), -360000), (3, datetime(2023, 3, 22, 12), None)]
    calls = spark.createDataFrame(rows, "ivr_id long, start_date timestamp_ntz, total_duration long")
    a, b, c = ivr.call_time_functions(calls).orderBy("ivr_id").collect()
    assert tuple(a)[1:9] == ("31/01/2023", "31st January ,2023", "00:30:05", "12:30:05 AM", "000042", 0, 30, 5)
    assert a.plus_4_months == datetime(2023, 5, 31, 0, 30, 5, 42) and a.plus_time == datetime(2023, 1, 31, 3, 34, 7, 43)
    assert a.minus_time == datetime(2023, 1, 30, 21, 26, 3, 41) and a.duration_time == "01:01:01" and a.period_plus_6 == 202307
    assert b.minus_4_years == datetime(2020, 2, 29, 23, 59, 59) and b.plus_4_hours == datetime(2024, 3, 1, 3, 59, 59)
    assert b.duration_time == "-100:00:00" and b.day_seconds == 86399 and b.minus_4_weeks == datetime(2024, 2, 1, 23, 59, 59)
    assert (c.date_long, c.time_12, c.duration_time) == ("22nd March ,2023", "12:00:00 PM", None)


def test_module_paths_rank_as_lists(spark):
    calls = spark.createDataFrame([(i, "ATC x") for i in (1, 2, 3, 4, 5, 1)] + [(6, None), (7, "ATC")], "ivr_id long, vdn_label string")
    modules = {1: ["A", "B"], 2: ["A", "B"], 3: ["A"], 4: ["AB"], 5: ["A", "C"], 6: ["Z"], 99: ["A"]}
    rows = [(i, 3 * k, name) for i, names in modules.items() for k, name in enumerate(names)]
    found = ivr.module_paths(calls, spark.createDataFrame(rows[::-1] + rows[:2], "ivr_id long, module_sequence int, module_name string"), k=3)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("FRONT", 1, ["A", "B"], 2, 0.4), ("FRONT", 2, ["A"], 1, 0.2), ("FRONT", 3, ["A", "C"], 1, 0.2), ("RESTO", 1, ["Z"], 1, 1.0)]
