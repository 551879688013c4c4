"""Schemas of the inputs and outputs, declared once and passed to every reader."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A topic as the Kafka source delivers it (and as landed topic tables store it).
TOPIC = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# A folder of text files as a line reader sees it.
TEXT_LINES = StructType([
    StructField("file_path", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
    StructField("file_mtime", TimestampType()),
])

# The category lookup table, both columns read as text.
CATEGORY_DIM = StructType([
    StructField("sub_category_id", StringType()),
    StructField("parent_category_name", StringType()),
])
CATEGORY_DIM_DDL = "sub_category_id STRING, parent_category_name STRING"

# The change log of the category table: a version of a row and the time it took effect.
CATEGORY_CHANGES_DDL = (
    "change_no LONG, row_id LONG, sub_category_id STRING, parent_category_name STRING, deleted BOOLEAN, effective_at TIMESTAMP")

# Field kinds of the JSON messages.  "int": a JSON integer or a string holding one;
# "string": a JSON string as sent; "timestamp": 'yyyy-MM-dd HH:mm:ss[.SSS]' in UTC.
BEHAVIOR_FIELDS = {
    "user_id": "int",
    "item_id": "int",
    "category_id": "string",
    "behavior": "string",
    "ts": "timestamp",
}
PAGEVIEW_FIELDS = {
    "user_id": "int",
    "page_id": "int",
    "viewtime": "timestamp",
    "user_region": "string",
}

# Decoded behavior rows, the input of most clickstream operators.
BEHAVIOR = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("msg_time", TimestampType()),
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("category_id", StringType()),
    StructField("behavior", StringType()),
    StructField("ts", TimestampType()),
])

PAGEVIEW = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("msg_time", TimestampType()),
    StructField("user_id", LongType()),
    StructField("page_id", LongType()),
    StructField("viewtime", TimestampType()),
    StructField("user_region", StringType()),
])

# Quarantined messages of a JSON topic.
MESSAGE_ERROR = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("msg_time", TimestampType()),
    StructField("body", StringType()),
    StructField("reason", StringType()),
])
