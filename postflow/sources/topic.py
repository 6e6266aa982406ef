"""Message topics: Kafka, or a folder of Parquet record files offline.

Records have Kafka's columns: key, value (binary), topic, partition, offset,
timestamp, timestamp_type. The file transport keeps one folder per topic;
batch publishes append files, streaming publishes use Spark's file sink
(whose commit log makes each micro-batch appear exactly once), and readers
take the folder as a batch or as a stream, oldest file first.

The Kafka path needs the spark-sql-kafka package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from postflow.sources.tables import TOPIC_RECORDS

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"]

HEADERS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)
TOPIC_RECORDS_WITH_HEADERS = T.StructType(TOPIC_RECORDS.fields + [T.StructField("headers", HEADERS)])


def header_value(name: str) -> F.Column:
    """The value of one record header as text (null when absent)."""
    match = F.filter("headers", lambda h: h["key"] == name)
    return F.element_at(match, 1)["value"].cast("string")


def topic_folder(path: str, topic: str) -> str:
    return f"{path.rstrip('/')}/{topic}"


def as_records(df: DataFrame, topic: str) -> DataFrame:
    """Shape (key, value, partition, offset, timestamp[, headers]) rows as topic records."""
    cols = [
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    ]
    if "headers" in df.columns:
        cols.append(F.col("headers").cast(HEADERS).alias("headers"))
    return df.select(*cols)


def write_topic(df: DataFrame, topic: str, path: str | None = None, kafka_servers: str | None = None) -> None:
    """Append one message per row (columns key, value, partition, offset, timestamp)."""
    if kafka_servers:
        cols = [F.col("key").cast("binary"), F.col("value").cast("binary")]
        if "headers" in df.columns:
            cols.append(F.col("headers"))
        (
            df.select(*cols)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic)
            .save()
        )
        return
    as_records(df, topic).write.mode("append").parquet(topic_folder(path, topic))


def stream_writer(
    df: DataFrame, topic: str, checkpoint: str, path: str | None = None, kafka_servers: str | None = None
) -> DataStreamWriter:
    """A streaming publisher; start it with a trigger of your choice."""
    if kafka_servers:
        return (
            df.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
        )
    return (
        as_records(df, topic)
        .writeStream.format("parquet")
        .option("path", topic_folder(path, topic))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def read_topic(
    spark: SparkSession,
    topic: str,
    path: str | None = None,
    streaming: bool = False,
    kafka_servers: str | None = None,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    headers: bool = False,
) -> DataFrame:
    """The records of one topic, as a batch or as a stream."""
    if kafka_servers:
        reader = spark.readStream if streaming else spark.read
        return (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .option("includeHeaders", str(headers).lower())
            .load()
            .select(*RECORD_COLUMNS, *(["headers"] if headers else []))
        )
    folder = topic_folder(path, topic)
    schema = TOPIC_RECORDS_WITH_HEADERS if headers else TOPIC_RECORDS
    if streaming:
        reader = spark.readStream.schema(schema).option("latestFirst", "false")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def record_values(records: DataFrame, with_key: bool = False) -> DataFrame:
    """The message value as text (and the key, when asked)."""
    cols = [F.col("value").cast("string").alias("value")]
    if with_key:
        cols.insert(0, F.col("key").cast("string").alias("key"))
    return records.select(*cols)


def next_offset(spark: SparkSession, topic: str, path: str) -> int:
    """First free offset of partition 0 of a file topic (0 when empty or absent)."""
    try:
        row = read_topic(spark, topic, path).agg(F.max("offset").alias("m")).first()
    except Exception as e:  # an absent folder is an empty topic
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return 0
        raise
    return 0 if row["m"] is None else int(row["m"]) + 1


def end_offsets(spark: SparkSession, topic: str, path: str) -> dict[int, int]:
    """Last offset of every partition of a file topic (empty when the topic
    has no records yet): where a tail started now begins."""
    try:
        rows = read_topic(spark, topic, path).groupBy("partition").agg(F.max("offset").alias("m")).collect()
    except Exception as e:  # an absent folder is an empty topic
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return {}
        raise
    return {int(r["partition"]): int(r["m"]) for r in rows}
