"""Declared schemas of the input tables and of the tables the jobs write."""

from pyspark.sql import types as T

TRAFFIC_RECORDS = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

STORE_WRITES = T.StructType(
    [
        T.StructField("written_at", T.TimestampType()),
        T.StructField("db", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

BUCKETS = T.StructType(
    [
        T.StructField("monitor_id", T.StringType()),
        T.StructField("bucket_ts", T.TimestampType()),
        T.StructField("speed_sum", T.LongType()),
        T.StructField("vehicle_count", T.LongType()),
    ]
)

WEIGHTS = T.StructType(
    [
        T.StructField("target_id", T.StringType()),
        T.StructField("speed_class", T.IntegerType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)
