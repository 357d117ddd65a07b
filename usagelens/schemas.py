"""Declared schemas of the tables the jobs read.  No schema is inferred."""

from pyspark.sql import types as T

APP_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
    ]
)

USAGE = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("event_count", T.IntegerType()),
    ]
)

PAYLOAD_EVENTS_TEXT = T.StructType(
    [
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_payload", T.StringType()),
    ]
)

EVENT_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("offset_no", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("broker_time", T.TimestampType()),
    ]
)

# Fields of a message value on the event topics; the time stays text until validated.
EVENT_MESSAGE = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

REGISTRATIONS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("subscription_tier", T.StringType()),
        T.StructField("trial_end_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

FUNNEL_STEPS = T.StructType(
    [
        T.StructField("funnel_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("funnel_step", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("step_order", T.IntegerType()),
        T.StructField("feature_name", T.StringType()),
        T.StructField("workflow_id", T.StringType()),
    ]
)

FEATURE_CATEGORIES = T.StructType(
    [T.StructField("feature", T.StringType()), T.StructField("category", T.StringType())]
)

SEARCH_QUERIES = T.StructType(
    [T.StructField("query_id", T.LongType()), T.StructField("query_text", T.StringType())]
)

TABLES = {
    "app_events": APP_EVENTS,
    "usage_hourly": USAGE,
    "payload_events": PAYLOAD_EVENTS_TEXT,
    "event_records": EVENT_RECORDS,
    "registrations": REGISTRATIONS,
    "funnel_steps": FUNNEL_STEPS,
    "feature_categories": FEATURE_CATEGORIES,
    "search_queries": SEARCH_QUERIES,
}
