"""Declared schemas of the input tables.

Reading with a declared schema keeps types stable across files, avoids a
schema-inference pass over the data and lets the reader skip unused fields.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


IVR_CALLS = _struct(
    ("ivr_id", _L), ("phone_number", _S), ("ivr_result", _S), ("vdn_label", _S),
    ("start_date", _TS), ("end_date", _TS), ("total_duration", _L),
    ("customer_segment", _S), ("ivr_language", _S), ("steps_module", _I),
    ("module_aggregation", _S),
)
IVR_MODULES = _struct(
    ("ivr_id", _L), ("module_sequence", _I), ("module_name", _S),
    ("module_duration", _L), ("module_result", _S),
)
IVR_STEPS = _struct(
    ("ivr_id", _L), ("module_sequence", _I), ("step_sequence", _I), ("step_name", _S),
    ("step_result", _S), ("step_description_error", _S), ("document_type", _S),
    ("document_identification", _S), ("customer_phone", _S), ("billing_account_id", _S),
)
REVIEW_STYLE = _struct(("format", _S), ("size", _S), ("color", _S))
REVIEWS = _struct(
    ("review_id", _L), ("overall", _I), ("verified", T.BooleanType()), ("review_time", _S),
    ("reviewer_id", _S), ("asin", _S), ("reviewer_name", _S), ("review_text", _S),
    ("summary", _S), ("unix_review_time", _L), ("vote", _S), ("style", REVIEW_STYLE),
    ("image", T.ArrayType(_S)),
)
LISTINGS = _struct(
    ("listing_id", _L), ("host_id", _L), ("host_response_rate", _D),
    ("host_total_listings_count", _I), ("country", _S), ("city", _S), ("market", _S),
    ("neighbourhood", _S), ("neighbourhood_cleansed", _S), ("latitude", _D),
    ("longitude", _D), ("property_type", _S), ("room_type", _S), ("accommodates", _I),
    ("bathrooms", _D), ("bedrooms", _I), ("beds", _I), ("bed_type", _S),
    ("square_feet", _D), ("price", _D), ("security_deposit", _D), ("cleaning_fee", _D),
    ("guests_included", _I), ("extra_people", _D), ("minimum_nights", _I),
    ("availability_30", _I), ("availability_60", _I), ("availability_90", _I),
    ("number_of_reviews", _I), ("review_scores_rating", _D), ("reviews_per_month", _D),
    ("cancellation_policy", _S), ("description", _S),
)
COUNTRY_PANEL = _struct(
    ("country_name", _S), ("year", _I), ("life_ladder", _D), ("log_gdp_per_capita", _D),
    ("social_support", _D), ("healthy_life_expectancy_at_birth", _D),
    ("freedom_to_make_life_choices", _D), ("generosity", _D),
    ("perceptions_of_corruption", _D), ("positive_affect", _D), ("negative_affect", _D),
)
COUNTRY_SNAPSHOT = _struct(
    ("country_name", _S), ("regional_indicator", _S), ("ladder_score", _D),
    ("standard_error_of_ladder_score", _D), ("upperwhisker", _D), ("lowerwhisker", _D),
    ("logged_gdp_per_capita", _D), ("social_support", _D), ("healthy_life_expectancy", _D),
    ("freedom_to_make_life_choices", _D), ("generosity", _D),
    ("perceptions_of_corruption", _D),
)
SENSOR_READINGS = _struct(
    ("reading_id", _L), ("device_id", _S), ("metric", _S), ("unit", _S), ("event_ts", _TS),
    ("value", _D), ("source_file", _S), ("arrival_ts", _TS),
)
STUDENTS = _struct(
    ("student_id", _L), ("bootcamp_id", _I), ("name", _S), ("surname", _S), ("email", _S),
    ("phone", _S), ("location", _S),
)
BOOTCAMPS = _struct(
    ("bootcamp_id", _I), ("director_id", _I), ("name", _S), ("start_date", T.DateType()),
    ("duration", _I), ("price", T.DecimalType(10, 2)),
)
REGION = _struct(("r_regionkey", _I), ("r_name", _S))
NATION = _struct(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I))
CUSTOMER = _struct(
    ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
    ("c_mktsegment", _S),
)
SUPPLIER = _struct(("s_suppkey", _L), ("s_name", _S), ("s_nationkey", _I), ("s_acctbal", _D))
PART = _struct(
    ("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I),
    ("p_retailprice", _D),
)
ORDERS = _struct(
    ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
    ("o_orderdate", _TS), ("o_orderpriority", _S),
)
LINEITEM = _struct(
    ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
    ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
    ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS),
)
EVENTS = _struct(
    ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S), ("value", _D),
    ("props", _S),
)
EMBEDDINGS = _struct(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I))
STOP_WORDS = _struct(("word", _S))
LEMMAS = _struct(("form", _S), ("lemma", _S))
