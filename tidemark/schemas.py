"""Declared record types.

Streams are read against these schemas and never inferred.  All fields are
nullable: files and JSON payloads may omit or mistype any field.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A hospital admission, as one JSON object per line.
ADMISSION = StructType(
    [
        StructField("NSS", StringType()),
        StructField("Nom", StringType()),
        StructField("DID", IntegerType()),
        StructField("DNom", StringType()),
        StructField("Fecha", StringType()),
    ]
)

# An admission together with the name of the file that delivered it.
ADMISSION_FILE_ROW = StructType(ADMISSION.fields + [StructField("src_file", StringType())])

# A mobile app being opened or closed.  The declared type of ``ts`` is a
# timestamp; recorded tables keep the text as it arrived.
DEVICE_ACTION = StructType(
    [
        StructField("id", StringType()),
        StructField("action", StringType()),
        StructField("ts", TimestampType()),
    ]
)

DEVICE_ACTION_TEXT = StructType(
    [
        StructField("id", StringType()),
        StructField("action", StringType()),
        StructField("ts", StringType()),
    ]
)

# One received line of text.
TEXT_LINE = StructType([StructField("value", StringType())])

# A tick of a rate stream.
TICK = StructType([StructField("timestamp", TimestampType()), StructField("value", LongType())])

# A broker record with the connector's columns.
BROKER_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# A broker record with key and payload decoded to text.
DECODED_RECORD = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)

# The JSON payload of the rate-ticks topic.
TICK_PAYLOAD = StructType([StructField("timestamp", StringType()), StructField("value", LongType())])
