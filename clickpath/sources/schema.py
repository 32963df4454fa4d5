"""Declared schemas of the web-shop analytics export.

Reading with a declared schema (instead of inferring it) keeps every shard on
the same types, lets Spark skip the footer merge, and makes a missing column a
NULL instead of a failed job.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAM = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", PARAM_VALUE),
    ]
)

ITEM = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("item_list_name", T.StringType()),
        T.StructField("item_list_index", T.StringType()),
        T.StructField("promotion_id", T.StringType()),
        T.StructField("promotion_name", T.StringType()),
        T.StructField("creative_name", T.StringType()),
    ]
)

ECOMMERCE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("purchase_revenue", T.DoubleType()),
        T.StructField("tax_value", T.DoubleType()),
        T.StructField("shipping_value", T.DoubleType()),
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("unique_items", T.LongType()),
    ]
)

DEVICE = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("language", T.StringType()),
    ]
)

GEO = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

TRAFFIC_SOURCE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

# One nested row per browser event. table_suffix is the daily shard the row was
# loaded into; in a partitioned layout it is the directory partition column.
WEB_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("event_server_timestamp_offset", T.LongType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("ecommerce", ECOMMERCE),
        T.StructField("device", DEVICE),
        T.StructField("geo", GEO),
        T.StructField("traffic_source", TRAFFIC_SOURCE),
        T.StructField("platform", T.StringType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField("table_suffix", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_brand", T.StringType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("item_category2", T.StringType()),
        T.StructField("item_variant", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PROMOTIONS = T.StructType(
    [
        T.StructField("promotion_id", T.StringType()),
        T.StructField("promotion_name", T.StringType()),
        T.StructField("creative_name", T.StringType()),
        T.StructField("creative_slot", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)
