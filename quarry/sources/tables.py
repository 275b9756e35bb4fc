"""Readers for the input tables.

Each table lives as ``<base_dir>/<name>.parquet``.  Readers apply the declared
schema, so only the selected columns are decoded and filters reach the Parquet
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import schemas as S

SCHEMAS = {
    "ivr_calls": S.IVR_CALLS,
    "ivr_modules": S.IVR_MODULES,
    "ivr_steps": S.IVR_STEPS,
    "reviews": S.REVIEWS,
    "listings": S.LISTINGS,
    "country_panel": S.COUNTRY_PANEL,
    "country_snapshot": S.COUNTRY_SNAPSHOT,
    "sensor_readings": S.SENSOR_READINGS,
    "students": S.STUDENTS,
    "bootcamps": S.BOOTCAMPS,
    "region": S.REGION,
    "nation": S.NATION,
    "customer": S.CUSTOMER,
    "supplier": S.SUPPLIER,
    "part": S.PART,
    "orders": S.ORDERS,
    "lineitem": S.LINEITEM,
    "events": S.EVENTS,
    "embeddings": S.EMBEDDINGS,
    "stop_words": S.STOP_WORDS,
    "lemmas": S.LEMMAS,
}

# Natural keys: rows that agree on these columns are exact copies
# (re-deliveries), so keeping one row per key removes the repeats.
NATURAL_KEYS = {
    "ivr_calls": ["ivr_id"],
    "ivr_modules": ["ivr_id", "module_sequence"],
    "ivr_steps": ["ivr_id", "module_sequence", "step_sequence"],
    "reviews": ["review_id"],
    "listings": ["listing_id"],
    "sensor_readings": ["reading_id"],
    "students": ["student_id"],
    "country_panel": ["country_name", "year"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def load_distinct(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table keeping one row per natural key.

    Repeated deliveries are identical rows, so one row per key equals the
    distinct rows; deduplicating on the key hashes fewer bytes than a
    whole-row ``distinct``.  The aggregation is partial (map-side) first.
    """
    df = load(spark, base_dir, name)
    return df.dropDuplicates(NATURAL_KEYS[name])
