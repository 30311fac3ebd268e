"""The event topic, backed by Kafka or by a directory with the same message schema.

The Kafka functions require the ``spark-sql-kafka`` package on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.schemas import MESSAGES
from adtally.sources.parquet import read_parquet, stream_parquet, write_parquet

DEFAULT_PARTITIONS = 3


def publish(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send encoded messages to Kafka. Task retries may produce duplicates, which consumers drop."""
    writer = to_kafka_records(messages).write.format("kafka")
    writer.option("kafka.bootstrap.servers", bootstrap_servers).option(
        "topic", topic
    ).save()


def subscribe(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a Kafka topic, starting at the earliest offsets unless overridden in ``options``."""
    reader_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": "earliest",
        **options,
    }
    records = (
        spark.readStream.format("kafka")
        .options(subscribe=topic, **reader_options)
        .load()
    )
    return from_kafka_records(records)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    return messages.select(
        F.col("message_key").cast("binary").alias("key"),
        F.col("message_value").cast("binary").alias("value"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        F.col("offset").alias("kafka_offset"),
        F.col("partition").cast("long").alias("kafka_partition"),
        F.col("timestamp").alias("published_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
    )


class FolderTopic:
    """A Parquet-backed topic for deployments without a broker.

    Messages are hash-partitioned by key. Offsets are unique and increase across ``publish`` calls,
    but may have gaps, as in a compacted Kafka topic.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = DEFAULT_PARTITIONS
    ):
        self.spark = spark
        self.path = path
        self.partitions = partitions

    def publish(self, messages: DataFrame) -> None:
        """Append encoded messages without a shuffle."""
        first_offset = self.read().agg(F.max("kafka_offset") + 1).first()[0] or 0
        messages_with_metadata = messages.withColumns(
            {
                "kafka_offset": first_offset + F.monotonically_increasing_id(),
                "kafka_partition": F.pmod(
                    F.xxhash64("message_key"), F.lit(self.partitions)
                ),
                "published_at": F.current_timestamp(),
            }
        )
        write_parquet(messages_with_metadata.select(*MESSAGES.names), self.path)

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, MESSAGES)

    def subscribe(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, MESSAGES)
