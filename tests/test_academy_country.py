"""Academy register and country ranking jobs against their reference SQL."""

import pytest

from quarry.plans import academy as A
from quarry.plans import country as C
from tests.conftest import assert_same_rows, duck

CASES = [
    (A.rule_violations_job, A.RULE_VIOLATIONS_SQL),
    (A.students_by_name_job, A.STUDENTS_BY_NAME_SQL),
    (A.students_in_pricey_bootcamps_job, A.PRICEY_BOOTCAMPS_SQL),
    (A.students_per_location_job, A.STUDENTS_PER_LOCATION_SQL),
    (A.director_most_bootcamps_job, A.DIRECTOR_MOST_BOOTCAMPS_SQL),
    (lambda s, d: A.with_name_key(A.load(s, d, "students")), A.STUDENT_NAME_KEY_SQL),
    (A.location_dimension_job, A.LOCATION_DIMENSION_SQL),
    (A.snapshot_edit_job, A.SNAPSHOT_EDIT_SQL),
    (A.first_student_job, A.FIRST_STUDENT_SQL),
    (A.snapshot_diff_job, A.SNAPSHOT_DIFF_SQL),
    (A.string_functions_job, A.STRING_FUNCTIONS_SQL),
    (C.happiest_job, C.HAPPIEST_SQL),
    (C.happiest_by_region_job, C.HAPPIEST_BY_REGION_SQL),
    (C.consolidate_job, C.CONSOLIDATE_SQL),
    (C.most_years_first_job, C.MOST_YEARS_FIRST_SQL),
    (C.gdp_leader_ladder_rank_job, C.GDP_LEADER_LADDER_RANK_SQL),
    (C.mean_gdp_change_job, C.MEAN_GDP_CHANGE_SQL),
    (C.life_expectancy_leader_job, C.LIFE_EXPECTANCY_LEADER_SQL),
    (C.top_k_job, C.TOP_K_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(c[0], "__name__", "q") + str(i) for i, c in enumerate(CASES)])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, job, sql):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, base), duck(base), sql)


def test_tied_leaders_each_credited_once(spark):
    # Made-up panel: two countries tie for first in 2005, one leads 2006.
    rows = [("Aland", 2005, 7.0), ("Borea", 2005, 7.0), ("Aland", 2006, 6.0), ("Borea", 2006, 6.5)]
    ladder = spark.createDataFrame(rows, "country_name string, year int, life_ladder double")
    got = {r.country_name: (r.years_first, r.is_top) for r in C.most_years_first(ladder).collect()}
    assert got == {"Aland": (1, False), "Borea": (2, True)}


def test_snapshot_diff_of_equal_inputs_is_empty(spark, odd_dir):
    s = A.load(spark, odd_dir, "students")
    assert A.snapshot_diff(s, s).count() == 0
