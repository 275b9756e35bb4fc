"""Call-centre (IVR) warehouse jobs.

Raw inputs are three tables: ``ivr_calls`` (one row per call into the voice
menu), ``ivr_modules`` (the menu modules a call went through) and
``ivr_steps`` (the steps inside each module).  Each may hold exact
re-deliveries; rows agreeing on the natural key are copies, so every job
keeps one row per key first.

The jobs flatten the three tables into a step-grain detail table, flag
repeat calls from the same phone within 24 hours, and build the summary
tables and data-quality checks around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import dates as D
from quarry.operators.windows import hour_boundaries, neighbour_times
from quarry.sources.tables import load, load_distinct

UNKNOWN = "UNKNOWN"

CALL_COLUMNS = [
    "ivr_id", "phone_number", "ivr_result", "vdn_label", "start_date", "end_date",
    "total_duration", "customer_segment", "ivr_language", "steps_module", "module_aggregation",
]
MODULE_COLUMNS = ["module_sequence", "module_name", "module_duration", "module_result"]
STEP_COLUMNS = [
    "step_sequence", "step_name", "step_result", "step_description_error", "document_type",
    "document_identification", "customer_phone", "billing_account_id",
]
IDENTIFIER_COLUMNS = ["document_type", "document_identification", "customer_phone", "billing_account_id"]
FLAG_COLUMNS = ["repeated_phone_24H", "cause_recall_phone_24H"]


def inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three call tables, one row per natural key."""
    return (
        load_distinct(spark, base_dir, "ivr_calls"),
        load_distinct(spark, base_dir, "ivr_modules"),
        load_distinct(spark, base_dir, "ivr_steps"),
    )


# ---------------------------------------------------------------- detail


def call_detail(calls: DataFrame, modules: DataFrame, steps: DataFrame) -> DataFrame:
    """One row per (call, module, step), keeping calls without modules and
    modules without steps.  Modules or steps whose parent is missing drop
    out through the left joins."""
    module_steps = modules.join(steps, ["ivr_id", "module_sequence"], "left")
    joined = calls.join(module_steps, ["ivr_id"], "left")
    return joined.select(
        "ivr_id", "phone_number", "ivr_result", "vdn_label",
        "start_date", F.date_format("start_date", "yyyy-MM-dd").alias("start_date_id"),
        "end_date", F.date_format("end_date", "yyyy-MM-dd").alias("end_date_id"),
        "total_duration", "customer_segment", "ivr_language", "steps_module",
        "module_aggregation", *MODULE_COLUMNS, *STEP_COLUMNS,
    )


def build_call_detail(spark: SparkSession, base_dir: str, table: str = "ivr_detail") -> DataFrame:
    """Build the detail table, replacing any earlier version, and return it."""
    calls, modules, steps = inputs(spark, base_dir)
    call_detail(calls, modules, steps).write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


# ----------------------------------------------------------- repeat flags


def repeat_call_flags(calls: DataFrame, hours: int = 24) -> DataFrame:
    """Previous and next call of the same phone number and 0/1 flags when
    they lie within ``hours`` hour boundaries.

    Calls are grouped by ``phone_number`` as stored (NULL is one group,
    'UNKNOWN' an ordinary value) and ordered by start time, then id.  The
    neighbour lookup is split by day so a very busy number is not one task.
    """
    base = calls.select("ivr_id", "phone_number", "start_date")
    nb = neighbour_times(base, "phone_number", "start_date", "ivr_id", "previous_start", "next_start")
    prev_gap = hour_boundaries("previous_start", "start_date")
    next_gap = hour_boundaries("start_date", "next_start")
    return nb.select(
        "ivr_id", "phone_number", "start_date", "previous_start", "next_start",
        F.when(F.col("previous_start").isNotNull() & (prev_gap <= hours), 1).otherwise(0).alias("repeated_phone_24H"),
        F.when(F.col("next_start").isNotNull() & (next_gap <= hours), 1).otherwise(0).alias("cause_recall_phone_24H"),
    )


def repeat_call_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeat_call_flags(load_distinct(spark, base_dir, "ivr_calls"))


# ---------------------------------------------------------------- summary


def vdn_aggregation(label: Column) -> Column:
    """Routing group of a VDN label: FRONT, TECH, ABSORPTION or RESTO."""
    return (
        F.when(label.startswith("ATC"), "FRONT")
        .when(label.startswith("TECH"), "TECH")
        .when(label == "ABSORPTION", "ABSORPTION")
        .otherwise("RESTO")
    )


def info_flag(step_name: str) -> Column:
    return F.when(
        (F.col("step_name") == step_name) & (F.col("step_description_error") == UNKNOWN), 1
    ).otherwise(0)


def summary_keep() -> Column:
    """The identification and outage filter of the step-grain summary.
    A comparison with NULL is not true, so NULL rows drop out."""
    m, cp, ba = F.col("module_name"), F.col("customer_phone"), F.col("billing_account_id")
    return F.coalesce(
        (m.isin("IDENTIFICACION", "WELCOME") & (cp == UNKNOWN) & (ba != UNKNOWN))
        | ((m == "WELCOME") & (cp != UNKNOWN) & (ba != UNKNOWN))
        | ((m == "AVERIA_MASIVA") & (F.col("step_name") == "GETINFOMASIVAS.TX")),
        F.lit(False),
    )


SUMMARY_COLUMNS = [
    "ivr_id", "phone_number", "ivr_result", "vdn_aggregation", "start_date", "end_date",
    "total_duration", "customer_segment", "ivr_language", "steps_module", "module_aggregation",
    "document_type", "document_identification", "customer_phone", "billing_account_id",
    "module_name", "masiva_lg", "step_name", "step_description_error", "info_by_phone_lg",
    "info_by_dni_lg", "repeated_phone_24H", "cause_recall_phone_24H",
]


def summary_as_written(calls: DataFrame, modules: DataFrame, steps: DataFrame) -> DataFrame:
    """Detail rows passing the identification/outage filter, with routing
    group, incident flags and repeat flags.  Step grain, not one row per call.

    Every kept row has a module and a step, so both sides are pre-filtered
    with conditions implied by the filter before the joins (the full filter
    is applied again after them); the flags are joined to the calls while
    both are one row per call, before the fan-out to steps.
    """
    flags = repeat_call_flags(calls).select("ivr_id", *FLAG_COLUMNS)
    calls_f = calls.join(flags, ["ivr_id"], "inner")
    mods = modules.where(F.col("module_name").isin("IDENTIFICACION", "WELCOME", "AVERIA_MASIVA"))
    stps = steps.where(
        ((F.col("billing_account_id") != UNKNOWN) & F.col("customer_phone").isNotNull())
        | (F.col("step_name") == "GETINFOMASIVAS.TX")
    )
    rows = calls_f.join(mods.join(stps, ["ivr_id", "module_sequence"], "inner"), ["ivr_id"], "inner")
    rows = rows.where(summary_keep())
    return rows.select(
        "ivr_id", "phone_number", "ivr_result",
        vdn_aggregation(F.col("vdn_label")).alias("vdn_aggregation"),
        "start_date", "end_date", "total_duration", "customer_segment", "ivr_language",
        "steps_module", "module_aggregation", *IDENTIFIER_COLUMNS, "module_name",
        F.when(F.col("module_name") == "AVERIA_MASIVA", 1).otherwise(0).alias("masiva_lg"),
        "step_name", "step_description_error",
        info_flag("CUSTOMERINFOBYPHONE.TX").alias("info_by_phone_lg"),
        info_flag("CUSTOMERINFOBYDNI.TX").alias("info_by_dni_lg"),
        *FLAG_COLUMNS,
    )


def summary_as_written_job(spark: SparkSession, base_dir: str, table: str = "ivr_summary") -> DataFrame:
    """Write the step-grain summary as ``table`` and return it."""
    summary_as_written(*inputs(spark, base_dir)).write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def call_summary(calls: DataFrame, modules: DataFrame, steps: DataFrame) -> DataFrame:
    """The summary as intended: exactly one row per call.

    Identifiers are taken from the call's earliest step (module, then step
    order) that knows them; flags are 1 when any module or step of the call
    meets the rule.  Modules and steps are reduced to one row per call before
    the join, so the join is one-to-one.
    """
    ms = modules.join(steps, ["ivr_id", "module_sequence"], "left")
    order = [F.col("module_sequence").alias("m"), F.col("step_sequence").alias("s")]

    def first_known(c: str) -> Column:
        known = F.col(c).isNotNull() & (F.col(c) != UNKNOWN)
        return F.min(F.when(known, F.struct(*order, F.col(c).alias("v"))))["v"]

    per_call = ms.groupBy("ivr_id").agg(
        *[first_known(c).alias(c) for c in IDENTIFIER_COLUMNS],
        F.max(F.when(F.col("module_name") == "AVERIA_MASIVA", 1).otherwise(0)).alias("masiva_lg"),
        F.max(info_flag("CUSTOMERINFOBYPHONE.TX")).alias("info_by_phone_lg"),
        F.max(info_flag("CUSTOMERINFOBYDNI.TX")).alias("info_by_dni_lg"),
    )
    flags = repeat_call_flags(calls).select("ivr_id", *FLAG_COLUMNS)
    out = calls.join(per_call, ["ivr_id"], "left").join(flags, ["ivr_id"], "inner")
    return out.select(
        "ivr_id", "phone_number", "ivr_result",
        vdn_aggregation(F.col("vdn_label")).alias("vdn_aggregation"),
        "start_date", "end_date", "total_duration", "customer_segment", "ivr_language",
        "steps_module", "module_aggregation",
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in IDENTIFIER_COLUMNS],
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("masiva_lg", "info_by_phone_lg", "info_by_dni_lg")],
        *FLAG_COLUMNS,
    )


def call_summary_job(spark: SparkSession, base_dir: str, table: str = "ivr_call_summary") -> DataFrame:
    """Write the one-row-per-call summary and check its grain."""
    calls, modules, steps = inputs(spark, base_dir)
    call_summary(calls, modules, steps).write.mode("overwrite").saveAsTable(table)
    written = spark.table(table)
    check = written.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ivr_id").alias("ids")
    ).first()
    expected = calls.count()
    if check["rows"] != expected or check["ids"] != expected:
        raise AssertionError(
            f"{table}: {check['rows']} rows for {check['ids']} ids, expected {expected} calls"
        )
    return written


# ------------------------------------------------------------- SQL function


CLEAN_INTEGER_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION clean_integer(x BIGINT) RETURNS BIGINT "
    "RETURN coalesce(x, -999999)"
)


def register_clean_integer(spark: SparkSession) -> None:
    """Register ``clean_integer(x)``: x, or -999999 when x is NULL."""
    spark.sql(CLEAN_INTEGER_SQL)


def clean_integer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    register_clean_integer(spark)
    load(spark, base_dir, "ivr_calls").createOrReplaceTempView("ivr_calls_raw")
    return spark.sql(
        "SELECT ivr_id, clean_integer(total_duration) AS total_duration_clean, "
        "clean_integer(steps_module) AS steps_module_clean FROM ivr_calls_raw"
    )


# -------------------------------------------------------------- reporting


def daily_calls(calls: DataFrame) -> DataFrame:
    """Calls, distinct callers, repeat counts and mean duration per day and
    routing group: the table behind the call-centre dashboard."""
    flags = repeat_call_flags(calls).select("ivr_id", *FLAG_COLUMNS)
    c = calls.join(flags, ["ivr_id"], "inner")
    phone = F.col("phone_number")
    known_phone = F.when(phone.isNotNull() & (phone != UNKNOWN), phone)
    dur = F.col("total_duration")
    return c.groupBy(
        F.to_date("start_date").alias("call_date"),
        vdn_aggregation(F.col("vdn_label")).alias("vdn_aggregation"),
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct(known_phone).alias("callers"),
        F.count_if(F.col("repeated_phone_24H") == 1).alias("repeated_calls"),
        F.count_if(F.col("cause_recall_phone_24H") == 1).alias("recall_causes"),
        F.avg(F.when(dur >= 0, dur)).alias("mean_duration"),
    )


def daily_calls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_calls(load_distinct(spark, base_dir, "ivr_calls"))


def frequent_callers(calls: DataFrame, min_calls: int = 3) -> DataFrame:
    """Phone numbers with at least ``min_calls`` distinct calls."""
    g = calls.groupBy("phone_number").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.min("start_date").alias("first_call"),
        F.max("start_date").alias("last_call"),
    )
    span_h = F.timestamp_diff("MICROSECOND", F.col("first_call"), F.col("last_call")) / 3.6e9
    return g.where(F.col("n_calls") >= min_calls).select(
        "phone_number", "n_calls", "first_call", "last_call",
        (span_h / (F.col("n_calls") - 1)).alias("mean_gap_hours"),
    )


def frequent_callers_job(spark: SparkSession, base_dir: str, min_calls: int = 3) -> DataFrame:
    return frequent_callers(load_distinct(spark, base_dir, "ivr_calls"), min_calls)


# ---------------------------------------------------------- data quality


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural keys held by two or more rows, with the number of distinct
    whole rows among them (1 means pure re-delivery)."""
    specs = [
        ("ivr_calls", ["ivr_id"]),
        ("ivr_modules", ["ivr_id", "module_sequence"]),
        ("ivr_steps", ["ivr_id", "module_sequence", "step_sequence"]),
    ]
    parts = []
    for name, key in specs:
        df = load(spark, base_dir, name)
        g = df.groupBy(*key).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*df.columns)).alias("n_distinct"),
        ).where(F.col("n_rows") >= 2)
        parts.append(g.select(
            F.lit(name).alias("table_name"),
            F.col("ivr_id").cast("long").alias("ivr_id"),
            (F.col("module_sequence") if "module_sequence" in key else F.lit(None)).cast("int").alias("module_sequence"),
            (F.col("step_sequence") if "step_sequence" in key else F.lit(None)).cast("int").alias("step_sequence"),
            "n_rows", "n_distinct",
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modules whose call is missing and steps whose module is missing.
    Child rows are counted per key first, so the anti joins see one row per
    key."""
    calls = load(spark, base_dir, "ivr_calls").select("ivr_id")
    modules = load(spark, base_dir, "ivr_modules")
    steps = load(spark, base_dir, "ivr_steps")
    mod_keys = modules.where(F.col("ivr_id").isNotNull()).groupBy("ivr_id").agg(
        F.count(F.lit(1)).alias("n_rows"))
    orphan_mods = mod_keys.join(calls, ["ivr_id"], "left_anti").select(
        F.lit("ivr_modules").alias("table_name"), "ivr_id",
        F.lit(None).cast("int").alias("module_sequence"), "n_rows")
    step_keys = steps.where(F.col("ivr_id").isNotNull() & F.col("module_sequence").isNotNull()).groupBy(
        "ivr_id", "module_sequence").agg(F.count(F.lit(1)).alias("n_rows"))
    orphan_steps = step_keys.join(
        modules.select("ivr_id", "module_sequence"), ["ivr_id", "module_sequence"], "left_anti"
    ).select(F.lit("ivr_steps").alias("table_name"), "ivr_id", "module_sequence", "n_rows")
    return orphan_mods.unionByName(orphan_steps)


def summary_reconcile(calls: DataFrame, modules: DataFrame, steps: DataFrame) -> DataFrame:
    """Why calls are missing from the step-grain summary: 'no_module',
    'no_step' or 'filtered'.  One pass over the detail rows, aggregated per
    call; no join against the summary itself is needed."""
    detail = call_detail(calls, modules, steps)
    per_call = detail.groupBy("ivr_id").agg(
        F.count(F.lit(1)).alias("detail_rows"),
        F.max(F.col("module_sequence").isNotNull().cast("int")).alias("has_module"),
        F.max(F.col("step_sequence").isNotNull().cast("int")).alias("has_step"),
        F.max(summary_keep().cast("int")).alias("in_summary"),
    )
    return per_call.where(F.col("in_summary") == 0).select(
        "ivr_id",
        F.when(F.col("has_module") == 0, "no_module")
        .when(F.col("has_step") == 0, "no_step")
        .otherwise("filtered").alias("reason"),
        "detail_rows",
    )


def summary_reconcile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary_reconcile(*inputs(spark, base_dir))


# ------------------------------------------------------------ date report


def call_date_functions(calls: DataFrame) -> DataFrame:
    """Calendar functions applied to call start times."""
    d, e = F.col("start_date"), F.col("end_date")
    return calls.select(
        "ivr_id",
        F.quarter(d).alias("quarter"),
        D.month_name(d).alias("month_name"),
        D.day_name(d).alias("day_name"),
        F.dayofweek(d).alias("day_of_week"),
        F.weekday(d).alias("weekday"),
        F.dayofyear(d).alias("day_of_year"),
        D.week_from_sunday(d).alias("week_sunday"),
        F.weekofyear(d).alias("iso_week"),
        D.year_week_monday(d).alias("year_week"),
        F.last_day(d).alias("last_day"),
        D.add_calendar_months(d, 1).alias("plus_month"),
        F.datediff(F.to_date(e), F.to_date(d)).alias("days_between"),
        D.signed_hms(d, e).alias("elapsed"),
        D.period(d).alias("period"),
        D.day_serial(d).alias("day_serial"),
    )


def call_date_functions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return call_date_functions(load_distinct(spark, base_dir, "ivr_calls"))


def call_time_functions(calls: DataFrame) -> DataFrame:
    """Written dates and times, clock parts, shifts and durations of call times."""
    t, day, hour = F.col("start_date"), F.dayofmonth("start_date"), F.hour("start_date")
    minute, second = F.minute(t), F.second(t)
    micros = F.expr("cast(extract(SECOND FROM start_date) * 1000000 AS long) % 1000000")
    ending = F.when(day.between(11, 13), "th").when(day % 10 == 1, "st").when(day % 10 == 2, "nd").when(day % 10 == 3, "rd").otherwise("th")
    step = F.make_dt_interval(F.lit(0), F.lit(3), F.lit(4), F.lit(2.000001))
    return calls.select(
        "ivr_id",
        F.format_string("%02d/%02d/%04d", day, F.month(t), F.year(t)).alias("date_text"),
        F.concat(day, ending, F.lit(" "), D.month_name(t), F.lit(" ,"), F.year(t)).alias("date_long"),
        F.format_string("%02d:%02d:%02d", hour, minute, second).alias("time_24"),
        F.format_string("%02d:%02d:%02d %s", (hour + 11) % 12 + 1, minute, second, F.when(hour < 12, "AM").otherwise("PM")).alias("time_12"),
        F.format_string("%06d", micros).alias("micros"),
        hour.alias("hour"), minute.alias("minute"), second.alias("second"),
        (t + F.make_dt_interval(F.lit(0), F.lit(4))).alias("plus_4_hours"),
        (t - F.make_dt_interval(F.lit(28))).alias("minus_4_weeks"),
        D.add_calendar_months(t, 4).alias("plus_4_months"),
        D.add_calendar_months(t, -48).alias("minus_4_years"),
        (t + step).alias("plus_time"), (t - step).alias("minus_time"),
        (hour * 3600 + minute * 60 + second).alias("day_seconds"),
        D.seconds_hms(F.col("total_duration")).alias("duration_time"),
        D.period_add(D.period(t), F.lit(6)).alias("period_plus_6"))


def call_time_functions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return call_time_functions(load_distinct(spark, base_dir, "ivr_calls"))


# ------------------------------------------------------------ module paths


def module_paths(calls: DataFrame, modules: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent sequences of modules per routing group, and the share of the
    group's calls that take them.  Repeated rows count once; of equally frequent paths the
    one that sorts first, name by name, ranks higher."""
    steps = modules.groupBy("ivr_id").agg(F.array_sort(F.collect_set(F.struct("module_sequence", "module_name"))).alias("steps"))
    groups = calls.groupBy("ivr_id").agg(F.any_value(vdn_aggregation(F.col("vdn_label"))).alias("vdn_aggregation"))
    paths = groups.join(steps, "ivr_id").groupBy("vdn_aggregation", F.col("steps.module_name").alias("path")).agg(
        F.count("*").alias("calls"))
    total = paths.groupBy("vdn_aggregation").agg(F.sum("calls").alias("total"))
    first = Window.partitionBy("vdn_aggregation").orderBy(F.desc("calls"), "path")
    return paths.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).join(total, "vdn_aggregation").select(
        "vdn_aggregation", "rank", "path", "calls", (F.col("calls") / F.col("total")).alias("share"))


def module_paths_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return module_paths(load(spark, base_dir, "ivr_calls"), load(spark, base_dir, "ivr_modules"), k)


# ------------------------------------------------------------ jobs by table


def detail_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_call_detail(spark, base_dir)


# ------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over the raw tables
# registered as views under their own names.  Tests run them in DuckDB and
# compare the results with the Spark jobs.

_DISTINCT_INPUTS = """
WITH c AS (SELECT DISTINCT * FROM ivr_calls),
     m AS (SELECT DISTINCT * FROM ivr_modules),
     s AS (SELECT DISTINCT * FROM ivr_steps)"""

REPEAT_CALL_FLAGS_SQL = """
WITH c AS (SELECT DISTINCT * FROM ivr_calls),
n AS (
  SELECT ivr_id, phone_number, start_date,
         lag(start_date) OVER w AS previous_start,
         lead(start_date) OVER w AS next_start
  FROM c WINDOW w AS (PARTITION BY phone_number ORDER BY start_date, ivr_id))
SELECT ivr_id, phone_number, start_date, previous_start, next_start,
  CAST(CASE WHEN previous_start IS NOT NULL
            AND date_diff('hour', previous_start, start_date) <= 24 THEN 1 ELSE 0 END AS INTEGER)
    AS repeated_phone_24H,
  CAST(CASE WHEN next_start IS NOT NULL
            AND date_diff('hour', start_date, next_start) <= 24 THEN 1 ELSE 0 END AS INTEGER)
    AS cause_recall_phone_24H
FROM n"""

CALL_DETAIL_SQL = _DISTINCT_INPUTS + """
SELECT c.ivr_id, c.phone_number, c.ivr_result, c.vdn_label,
  c.start_date, strftime(c.start_date, '%Y-%m-%d') AS start_date_id,
  c.end_date, strftime(c.end_date, '%Y-%m-%d') AS end_date_id,
  c.total_duration, c.customer_segment, c.ivr_language, c.steps_module, c.module_aggregation,
  m.module_sequence, m.module_name, m.module_duration, m.module_result,
  s.step_sequence, s.step_name, s.step_result, s.step_description_error, s.document_type,
  s.document_identification, s.customer_phone, s.billing_account_id
FROM c LEFT JOIN m ON c.ivr_id = m.ivr_id
       LEFT JOIN s ON m.ivr_id = s.ivr_id AND m.module_sequence = s.module_sequence"""

_VDN_CASE = """CASE WHEN starts_with(vdn_label, 'ATC') THEN 'FRONT'
       WHEN starts_with(vdn_label, 'TECH') THEN 'TECH'
       WHEN vdn_label = 'ABSORPTION' THEN 'ABSORPTION' ELSE 'RESTO' END"""

SUMMARY_AS_WRITTEN_SQL = f"""
WITH d AS ({CALL_DETAIL_SQL}), f AS ({REPEAT_CALL_FLAGS_SQL})
SELECT d.ivr_id, d.phone_number, d.ivr_result, {_VDN_CASE} AS vdn_aggregation,
  d.start_date, d.end_date, d.total_duration, d.customer_segment, d.ivr_language,
  d.steps_module, d.module_aggregation, d.document_type, d.document_identification,
  d.customer_phone, d.billing_account_id, d.module_name,
  CAST(CASE WHEN d.module_name = 'AVERIA_MASIVA' THEN 1 ELSE 0 END AS INTEGER) AS masiva_lg,
  d.step_name, d.step_description_error,
  CAST(CASE WHEN d.step_name = 'CUSTOMERINFOBYPHONE.TX' AND d.step_description_error = 'UNKNOWN'
       THEN 1 ELSE 0 END AS INTEGER) AS info_by_phone_lg,
  CAST(CASE WHEN d.step_name = 'CUSTOMERINFOBYDNI.TX' AND d.step_description_error = 'UNKNOWN'
       THEN 1 ELSE 0 END AS INTEGER) AS info_by_dni_lg,
  f.repeated_phone_24H, f.cause_recall_phone_24H
FROM d JOIN f ON d.ivr_id = f.ivr_id
WHERE (d.module_name IN ('IDENTIFICACION', 'WELCOME') AND d.customer_phone = 'UNKNOWN'
       AND d.billing_account_id <> 'UNKNOWN')
   OR (d.module_name = 'WELCOME' AND d.customer_phone <> 'UNKNOWN'
       AND d.billing_account_id <> 'UNKNOWN')
   OR (d.module_name = 'AVERIA_MASIVA' AND d.step_name = 'GETINFOMASIVAS.TX')"""


def _first_known_sql(c: str) -> str:
    return (f"coalesce(arg_min({c}, module_sequence * 1000000 + step_sequence) "
            f"FILTER (WHERE {c} IS NOT NULL AND {c} <> 'UNKNOWN'), 'UNKNOWN') AS {c}")


CALL_SUMMARY_SQL = f"""
WITH d AS ({CALL_DETAIL_SQL}), f AS ({REPEAT_CALL_FLAGS_SQL}),
per AS (
  SELECT ivr_id, {', '.join(_first_known_sql(c) for c in IDENTIFIER_COLUMNS)},
    CAST(max(CASE WHEN module_name = 'AVERIA_MASIVA' THEN 1 ELSE 0 END) AS INTEGER) AS masiva_lg,
    CAST(max(CASE WHEN step_name = 'CUSTOMERINFOBYPHONE.TX' AND step_description_error = 'UNKNOWN'
             THEN 1 ELSE 0 END) AS INTEGER) AS info_by_phone_lg,
    CAST(max(CASE WHEN step_name = 'CUSTOMERINFOBYDNI.TX' AND step_description_error = 'UNKNOWN'
             THEN 1 ELSE 0 END) AS INTEGER) AS info_by_dni_lg
  FROM d GROUP BY ivr_id),
c AS (SELECT DISTINCT * FROM ivr_calls)
SELECT c.ivr_id, c.phone_number, c.ivr_result, {_VDN_CASE} AS vdn_aggregation,
  c.start_date, c.end_date, c.total_duration, c.customer_segment, c.ivr_language,
  c.steps_module, c.module_aggregation,
  per.document_type, per.document_identification, per.customer_phone, per.billing_account_id,
  per.masiva_lg, per.info_by_phone_lg, per.info_by_dni_lg,
  f.repeated_phone_24H, f.cause_recall_phone_24H
FROM c JOIN per ON c.ivr_id = per.ivr_id JOIN f ON c.ivr_id = f.ivr_id"""

CLEAN_INTEGER_JOB_SQL = """
SELECT ivr_id, CAST(coalesce(total_duration, -999999) AS BIGINT) AS total_duration_clean,
       CAST(coalesce(steps_module, -999999) AS BIGINT) AS steps_module_clean
FROM ivr_calls"""

DAILY_CALLS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM ivr_calls), f AS ({REPEAT_CALL_FLAGS_SQL})
SELECT CAST(c.start_date AS DATE) AS call_date, {_VDN_CASE} AS vdn_aggregation,
  count(*) AS calls,
  count(DISTINCT CASE WHEN c.phone_number <> 'UNKNOWN' THEN c.phone_number END) AS callers,
  count(*) FILTER (WHERE f.repeated_phone_24H = 1) AS repeated_calls,
  count(*) FILTER (WHERE f.cause_recall_phone_24H = 1) AS recall_causes,
  avg(CASE WHEN c.total_duration >= 0 THEN c.total_duration END) AS mean_duration
FROM c JOIN f ON c.ivr_id = f.ivr_id
GROUP BY ALL"""

FREQUENT_CALLERS_SQL = """
WITH c AS (SELECT DISTINCT * FROM ivr_calls)
SELECT phone_number, count(DISTINCT ivr_id) AS n_calls, min(start_date) AS first_call,
  max(start_date) AS last_call,
  (epoch_us(max(start_date)) - epoch_us(min(start_date))) / 3.6e9 / (count(DISTINCT ivr_id) - 1)
    AS mean_gap_hours
FROM c GROUP BY phone_number HAVING count(DISTINCT ivr_id) >= 3"""

KEY_VIOLATIONS_SQL = """
SELECT 'ivr_calls' AS table_name, ivr_id, CAST(NULL AS INTEGER) AS module_sequence,
  CAST(NULL AS INTEGER) AS step_sequence, count(*) AS n_rows,
  count(DISTINCT ivr_calls) AS n_distinct
FROM ivr_calls GROUP BY ivr_id HAVING count(*) >= 2
UNION ALL
SELECT 'ivr_modules', ivr_id, module_sequence, NULL, count(*), count(DISTINCT ivr_modules)
FROM ivr_modules GROUP BY ivr_id, module_sequence HAVING count(*) >= 2
UNION ALL
SELECT 'ivr_steps', ivr_id, module_sequence, step_sequence, count(*), count(DISTINCT ivr_steps)
FROM ivr_steps GROUP BY ivr_id, module_sequence, step_sequence HAVING count(*) >= 2"""

ORPHAN_ROWS_SQL = """
SELECT 'ivr_modules' AS table_name, ivr_id, CAST(NULL AS INTEGER) AS module_sequence,
  count(*) AS n_rows
FROM ivr_modules m WHERE ivr_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ivr_calls c WHERE c.ivr_id = m.ivr_id)
GROUP BY ivr_id
UNION ALL
SELECT 'ivr_steps', ivr_id, module_sequence, count(*)
FROM ivr_steps s WHERE ivr_id IS NOT NULL AND module_sequence IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ivr_modules m
                  WHERE m.ivr_id = s.ivr_id AND m.module_sequence = s.module_sequence)
GROUP BY ivr_id, module_sequence"""

SUMMARY_RECONCILE_SQL = f"""
WITH d AS ({CALL_DETAIL_SQL}), s AS ({SUMMARY_AS_WRITTEN_SQL}),
per AS (
  SELECT ivr_id, count(*) AS detail_rows,
    bool_or(module_sequence IS NOT NULL) AS has_module,
    bool_or(step_sequence IS NOT NULL) AS has_step
  FROM d GROUP BY ivr_id)
SELECT ivr_id,
  CASE WHEN NOT has_module THEN 'no_module' WHEN NOT has_step THEN 'no_step'
       ELSE 'filtered' END AS reason,
  detail_rows
FROM per WHERE ivr_id NOT IN (SELECT ivr_id FROM s)"""

CALL_DATE_FUNCTIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM ivr_calls),
x AS (SELECT *, CAST(start_date AS DATE) - CAST(isodow(start_date) - 1 AS INTEGER) AS monday FROM c)
SELECT ivr_id,
  CAST(quarter(start_date) AS INTEGER) AS quarter,
  monthname(start_date) AS month_name,
  dayname(start_date) AS day_name,
  CAST(dayofweek(start_date) + 1 AS INTEGER) AS day_of_week,
  CAST(isodow(start_date) - 1 AS INTEGER) AS weekday,
  CAST(dayofyear(start_date) AS INTEGER) AS day_of_year,
  CAST((dayofyear(start_date) + 7 - (dayofweek(start_date) + 1)) // 7 AS INTEGER) AS week_sunday,
  CAST(weekofyear(start_date) AS INTEGER) AS iso_week,
  CAST(year(monday) * 100 + (dayofyear(monday) + 6) // 7 AS INTEGER) AS year_week,
  last_day(start_date) AS last_day,
  start_date + INTERVAL 1 MONTH AS plus_month,
  CAST(CAST(end_date AS DATE) - CAST(start_date AS DATE) AS INTEGER) AS days_between,
  CASE WHEN end_date IS NULL THEN NULL ELSE
    (CASE WHEN epoch(end_date) < epoch(start_date) THEN '-' ELSE '' END) ||
    printf('%02d:%02d:%02d',
      CAST(abs(date_diff('second', start_date, end_date)) // 3600 AS BIGINT),
      CAST(abs(date_diff('second', start_date, end_date)) % 3600 // 60 AS BIGINT),
      CAST(abs(date_diff('second', start_date, end_date)) % 60 AS BIGINT)) END AS elapsed,
  CAST(year(start_date) * 100 + month(start_date) AS INTEGER) AS period,
  CAST(CAST(start_date AS DATE) - DATE '1970-01-01' + 719528 AS INTEGER) AS day_serial
FROM x"""
