"""Sale messages on the topic: publishing raw rows as JSON messages, and the
tolerant decode and typing of delivered messages.

The same column functions serve the batch table of delivered messages and a
streaming read of the topic, so the stream and its replays agree.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from martforge.functions.clean import INTEGER_PATTERN, parse_mdy, parse_number
from martforge.operators.keys import dense_row_number
from martforge.schemas import MESSAGE_SCHEMA, RAW_ORDER, SOURCE_COLUMNS, TOPIC_SCHEMA

# Typed form of each message field; fields not listed stay text.
FIELD_TYPES = {
    "id": LongType(),
    "customer_age": IntegerType(),
    "product_price": DecimalType(10, 2),
    "product_quantity": IntegerType(),
    "sale_customer_id": LongType(),
    "sale_seller_id": LongType(),
    "sale_product_id": LongType(),
    "sale_quantity": IntegerType(),
    "sale_total_price": DecimalType(12, 2),
    "product_weight": DecimalType(10, 2),
    "product_rating": DecimalType(3, 1),
    "product_reviews": IntegerType(),
    "global_sale_id": LongType(),
}
DATE_FIELDS = ["sale_date", "product_release_date", "product_expiry_date"]

# Order deciding which delivered message of a key is the latest.
ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]

# About how many messages a landed file holds, at most.
FILE_MESSAGES = 50_000


def rows_to_messages(raw: DataFrame) -> DataFrame:
    """One JSON message per raw row with a running sale number in raw order.

    All fields are text (decimals keep their scale); null fields are left
    out of the object.
    """
    numbered = dense_row_number(raw, RAW_ORDER, out="global_sale_id")
    fields = [F.col(c).cast(StringType()).alias(c) for c in SOURCE_COLUMNS]
    return numbered.select(
        "global_sale_id",
        F.to_json(
            F.struct(*fields, F.col("global_sale_id").cast(StringType()).alias("global_sale_id"))
        ).alias("value"),
    )


def is_json_object(value: F.Column) -> F.Column:
    """True when the text parses as a JSON object."""
    return F.json_object_keys(value).isNotNull()


def decode(messages: DataFrame) -> DataFrame:
    """Messages with a `decodable` flag and a `msg` struct of all-text fields.

    Missing fields are null, unknown fields are ignored and \\u escapes decode
    to the letters they stand for.  A value that is null, not JSON or not an
    object is not decodable; its struct is null.
    """
    ok = is_json_object(F.col("value"))
    return messages.select(
        *[c for c in messages.columns if c != "value"],
        "value",
        ok.alias("decodable"),
        F.when(ok, F.from_json(F.col("value"), MESSAGE_SCHEMA)).alias("msg"),
    )


def decoded_fields(messages: DataFrame) -> DataFrame:
    """Decodable messages only, one text column per field."""
    d = decode(messages).where(F.col("decodable"))
    return d.select(
        *[c for c in messages.columns if c != "value"],
        *[F.col(f"msg.{f.name}").alias(f.name) for f in MESSAGE_SCHEMA.fields],
    )


def typed(fields: DataFrame) -> DataFrame:
    """Decoded text fields typed: numbers from text ('' or non-numbers become
    null, spaces are not trimmed), month/day/year dates parsed, text kept."""
    out = []
    for c in fields.columns:
        if c in FIELD_TYPES:
            out.append(parse_number(F.col(c), FIELD_TYPES[c]).alias(c))
        elif c in DATE_FIELDS:
            out.append(parse_mdy(c).alias(c))
        else:
            out.append(F.col(c))
    return fields.select(*out)


def classify(messages: DataFrame) -> DataFrame:
    """All messages with `reason`: null for counted ones, else why rejected.

    'undecodable' when the value is null, not JSON or not an object;
    'bad_key' when global_sale_id is absent, '' or not an integer.
    """
    d = decode(messages)
    key = F.col("msg.global_sale_id")
    return d.withColumn(
        "reason",
        F.when(~F.col("decodable"), F.lit("undecodable"))
        .when(~F.coalesce(key.rlike(INTEGER_PATTERN), F.lit(False)), F.lit("bad_key"))
        .when(key.try_cast(LongType()).isNull(), F.lit("bad_key")),
    )


def typed_messages(messages: DataFrame) -> DataFrame:
    """All messages decoded once: their columns but the value, `reason` (null if they count) and typed fields."""
    fields = [F.col(f"msg.{f.name}").alias(f.name) for f in MESSAGE_SCHEMA.fields]
    return typed(classify(messages).select(*[c for c in messages.columns if c != "value"], "reason", *fields))


def rejected_messages(messages: DataFrame) -> DataFrame:
    return classify(messages).where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "reason"
    )


def read_topic_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream delivered messages from a folder of topic-log files."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_topic_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream the sale topic from a Kafka cluster from its earliest offset."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
        .select(
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_ts"),
            F.col("key").cast(StringType()).alias("msg_key"),
            F.col("value").cast(StringType()).alias("value"),
        )
    )


def land_topic_log(log: DataFrame, folder: str, batches: int, file_rows: int = FILE_MESSAGES) -> int:
    """Copy a delivered-message log into files by ranges of offsets, as a landing
    folder that a file stream reads in `batches` batches, and return the number
    of files of a batch.

    Longer logs take more files, not larger ones: a file is sorted and written by
    one task, so its size is that task's memory.
    """
    per_batch = max(1, math.ceil(log.count() / (batches * file_rows)))
    (
        log.select(*[f.name for f in TOPIC_SCHEMA.fields])
        .repartitionByRange(batches * per_batch, "kafka_offset", "kafka_partition")
        .sortWithinPartitions("kafka_offset", "kafka_partition")
        .write.mode("overwrite")
        .parquet(folder)
    )
    return per_batch
