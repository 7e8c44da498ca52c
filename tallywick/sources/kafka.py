"""Kafka source for CDC messages and sink for published records.

Requires Spark's ``spark-sql-kafka`` package. Every session setting ``spark.tallywick.kafka.<name>``
is passed through as the client option ``<name>``; only ``bootstrap.servers`` is required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywick.functions.expressions import aliased_columns, text
from tallywick.functions.formats import to_message_json
from tallywick.schemas import FEED_TABLES, SourceTable

_SETTINGS_PREFIX = "spark.tallywick."

# Leaves room for 2^40 offsets in each of 2^23 topic partitions.
_OFFSET_BITS = 40

# Maximum messages per micro-batch. If unset, the limit is _MESSAGES_PER_CORE per core.
MESSAGES_PER_BATCH_SETTING = "spark.tallywick.stream.maxOffsetsPerTrigger"
_MESSAGES_PER_CORE = 250_000


def get_feed_topics(spark: SparkSession, feed: SourceTable) -> list[str]:
    """Return the topics configured for a CDC feed in ``spark.tallywick.topics.<feed>``."""
    topics_csv = (
        spark.conf.get(f"{_SETTINGS_PREFIX}topics.{feed.name}", "")
        if feed in FEED_TABLES
        else ""
    )
    return [topic.strip() for topic in topics_csv.split(",") if topic.strip()]


def get_client_options(spark: SparkSession) -> dict[str, str]:
    """Return the session's Kafka client settings, keyed by Spark connector option name."""
    return {
        name.removeprefix(_SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(f"{_SETTINGS_PREFIX}kafka.")
    }


def get_reader_options(spark: SparkSession, topics: list[str]) -> dict[str, str]:
    """Return options for reading the topics from the earliest offset in bounded micro-batches."""
    max_offsets = spark.conf.get(
        MESSAGES_PER_BATCH_SETTING,
        str(_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism),
    )
    read_options = {
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": max_offsets,
    }
    return get_client_options(spark) | read_options


def stream_messages(spark: SparkSession, topics: list[str]) -> DataFrame:
    """Read the topics as a stream of CDC messages."""
    return from_kafka_records(
        spark.readStream.load(format="kafka", **get_reader_options(spark, topics)),
        topics,
    )


def from_kafka_records(records: DataFrame, topics: list[str]) -> DataFrame:
    """Convert Kafka records to the message feed schema. ``message_id`` encodes topic, partition and offset."""
    topic_index = f"array_position(array({', '.join(map(text, topics))}), topic) - 1"
    topic_partition_id = f"bigint(`partition`) * {len(topics)} + {topic_index}"
    return records.select(
        *aliased_columns(
            message_id=f"shiftleft({topic_partition_id}, {_OFFSET_BITS}) + `offset`",
            message_key="string(key)",
            raw_json="string(value)",
            received_at="`timestamp`",
        )
    )


def to_kafka_records(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Convert keyed rows to Kafka records for ``topic``, defaulting to each row's ``topic`` column.

    Struct values are serialized as JSON. ``record_id``, if present, is sent as a header.
    """
    is_struct = isinstance(messages.schema["value"].dataType, StructType)
    value_expr = to_message_json("value") if is_struct else "value"
    fields = {
        "topic": text(topic) if topic else "topic",
        "key": "key",
        "value": value_expr,
    }
    if "record_id" in messages.columns:
        fields["headers"] = (
            "array(named_struct('key', 'record_id', 'value', binary(record_id)))"
        )
    return messages.select(*aliased_columns(**fields))


def publish(messages: DataFrame, topic: str | None = None) -> None:
    """Publish CDC messages, baselines or enriched events to Kafka with at-least-once delivery."""
    writer = to_kafka_records(messages, topic).write.format("kafka")
    writer.options(**get_client_options(messages.sparkSession)).save()
