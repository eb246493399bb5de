"""Fixed schemas of the landed logs and of the shapes the jobs produce.

Landed logs are read with these schemas, never inferred, so a file with a
wrong column type fails at read time instead of producing silent nulls.
"""

from pyspark.sql import types as T

# One message landed from a queue address (the input address is 'temperature').
QUEUE_MESSAGE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("body_type", T.StringType()),
        T.StructField("body_value", T.StringType()),
        T.StructField("body_data", T.BinaryType()),
    ]
)

# A result message as published on the 'max' address: the queue message layout
# plus the start of the window it reports, used to match republished copies.
PUBLISHED_MESSAGE = T.StructType(
    QUEUE_MESSAGE.fields + [T.StructField("window_start", T.TimestampType())]
)

# The columns of Spark's Kafka source that the topic jobs use, so a folder of
# Parquet files can stand in for a topic.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Decoded readings, shared by the queue and the topic side.
READINGS = (
    "key string, part int, seq bigint, ts timestamp, "
    "payload string, temperature int, status string"
)

# Columns of a message for a queue address, as the queue sink writes them.
RESULT_MESSAGE_COLUMNS = ["address", "body_type", "body_value", "body_data", "window_start"]

# Columns of an output-topic record; part and seq order updates of one window.
RESULT_RECORD_COLUMNS = ["key", "value", "topic", "part", "seq"]

# Per-window maxima of a keyed stream, and the per-record changelog of them.
KEYED_MAX_COLUMNS = [
    "key",
    "window_start",
    "window_end",
    "max_temperature",
    "max_payload",
    "part",
    "seq",
]

# Reading status values.
OK = "ok"
MALFORMED = "malformed"
UNSUPPORTED = "unsupported"
