"""Declared schemas of the readings tables and the invoice document index."""

from pyspark.sql import types as T

PARTITION_COLUMN = "partition"

# Columns of an accounting reading, in table order.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("acct_session_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("acct_status_type", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("session_time", T.LongType()),
        T.StructField("input_octets", T.LongType()),
        T.StructField("output_octets", T.LongType()),
        T.StructField("input_counter", T.LongType()),
        T.StructField("output_counter", T.LongType()),
        T.StructField("nas_ip", T.StringType()),
        T.StructField("framed_ip", T.StringType()),
        T.StructField("terminate_cause", T.StringType()),
        T.StructField("partition", T.StringType()),
    ]
)
READINGS_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

# The two overflow counters the counter limit applies to.
COUNTER_COLUMNS = ("input_counter", "output_counter")

USAGE_TYPE = T.StructType(
    [
        T.StructField("input_gigawords", T.LongType()),
        T.StructField("output_gigawords", T.LongType()),
        T.StructField("sessions", T.IntegerType()),
    ]
)
USAGE_FIELDS = [f.name for f in USAGE_TYPE.fields]

# One document of the invoice index.  `notes` only ever arrives in write
# batches, so a stored invoice without it reads as null.
INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("usage", USAGE_TYPE),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]
)
INVOICE_COLUMNS = [f.name for f in INVOICE_SCHEMA.fields]

# Fields a write batch body may carry, besides `id`.
BODY_FIELDS = ["status", "amount_cents", "currency", "due_date", "usage", "tags", "notes"]

# Keys of a document's JSON source, in the order they are written.
SOURCE_FIELDS = ["id"] + BODY_FIELDS

DEFAULT_INDEX = "invoices"
DEFAULT_DAY = "20250128"
DEFAULT_LIMIT = 900
