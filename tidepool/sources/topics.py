"""Message-queue records: reading a topic and decoding Kafka-shaped rows.

A Kafka record row has ``key, value`` (binary), ``topic, partition, offset,
timestamp, timestampType``.  The decoding below works on any DataFrame of that
shape, whether it comes from the Kafka source or from a stored copy of a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
              **options: str) -> DataFrame:
    """Stream a topic.  With no saved position the query starts at ``starting_offsets``;
    once it has a checkpoint it resumes right after the last committed offsets."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def decode_values(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, value`` with the value decoded from UTF-8, untrimmed."""
    return records.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))


def publish(values: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Publish a ``value`` column (and ``key`` when present) to a topic as a streaming query."""
    return (values.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())
