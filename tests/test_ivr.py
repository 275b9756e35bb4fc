"""Call-centre jobs against their reference SQL, on the standard and the
odd tables (nulls, repeats, repeated keys)."""

import pytest

from quarry.plans import ivr
from tests.conftest import assert_same_rows, duck

CASES = [
    (ivr.repeat_call_flags_job, ivr.REPEAT_CALL_FLAGS_SQL),
    (lambda s, d: ivr.call_detail(*ivr.inputs(s, d)), ivr.CALL_DETAIL_SQL),
    (lambda s, d: ivr.summary_as_written(*ivr.inputs(s, d)), ivr.SUMMARY_AS_WRITTEN_SQL),
    (lambda s, d: ivr.call_summary(*ivr.inputs(s, d)), ivr.CALL_SUMMARY_SQL),
    (ivr.clean_integer_job, ivr.CLEAN_INTEGER_JOB_SQL),
    (ivr.daily_calls_job, ivr.DAILY_CALLS_SQL),
    (ivr.frequent_callers_job, ivr.FREQUENT_CALLERS_SQL),
    (ivr.key_violations, ivr.KEY_VIOLATIONS_SQL),
    (ivr.orphan_rows, ivr.ORPHAN_ROWS_SQL),
    (ivr.summary_reconcile_job, ivr.SUMMARY_RECONCILE_SQL),
    (ivr.call_date_functions_job, ivr.CALL_DATE_FUNCTIONS_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, job, sql):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, base), duck(base), sql)


def test_hour_boundary_rule(spark):
    # Made-up calls: a lone call, two calls exactly 24 h apart, 10:59 then
    # 11:00 the next day (25 boundaries), and two at the same instant.
    rows = [
        (1, "600000001", "2023-01-01 08:00:00"),
        (2, "600000002", "2023-01-01 09:00:00"), (3, "600000002", "2023-01-02 09:00:00"),
        (4, "600000003", "2023-01-01 10:59:00"), (5, "600000003", "2023-01-02 11:00:00"),
        (6, None, "2023-01-05 12:00:00"), (7, None, "2023-01-05 12:00:00"),
    ]
    df = spark.createDataFrame(rows, "ivr_id long, phone_number string, s string").selectExpr(
        "ivr_id", "phone_number", "CAST(s AS TIMESTAMP_NTZ) AS start_date")
    got = {r.ivr_id: (r.repeated_phone_24H, r.cause_recall_phone_24H)
           for r in ivr.repeat_call_flags(df).collect()}
    assert got == {1: (0, 0), 2: (0, 1), 3: (1, 0), 4: (0, 0), 5: (0, 0), 6: (0, 1), 7: (1, 0)}


def test_call_summary_one_row_per_call(spark, odd_dir):
    calls, modules, steps = ivr.inputs(spark, odd_dir)
    out = ivr.call_summary(calls, modules, steps)
    assert out.count() == out.select("ivr_id").distinct().count() == calls.count()
