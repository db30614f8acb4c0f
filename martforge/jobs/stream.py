"""Streaming jobs over the sale topic.

The delivered-message log is landed as files and consumed by a Structured
Streaming query batch by batch (a Kafka source takes its place in
deployment); the stateless decode steps are the same column functions run
over the message table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.audit import table_counts
from martforge.runtime import work_dir
from martforge.sources.tables import read_raw, read_topic_log
from martforge.store import Store, table_store
from martforge.streaming import gaps, history, live_totals, star_stream, topic

# Number of micro-batches a topic log is replayed in.
REPLAY_BATCHES = 2
# The restart check replays in more batches so it can stop between and
# inside them.
RESUME_BATCHES = 4


def stream_json_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of all decodable messages, stored beside the messages that are not."""
    log = read_topic_log(spark, base_dir)
    decoded = topic.decoded_fields(log).select(
        "kafka_partition",
        "kafka_offset",
        "global_sale_id",
        "sale_customer_id",
        "sale_quantity",
        "sale_total_price",
        "customer_country",
        "sale_date",
    )
    rejects = log.where(~F.coalesce(topic.is_json_object(F.col("value")), F.lit(False)))
    return table_store(spark, "decoded-messages").replace({"messages": decoded, "rejects": rejects})["messages"]


def stream_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    fields = topic.typed(topic.decoded_fields(read_topic_log(spark, base_dir)))
    return fields.select(
        "kafka_partition",
        "kafka_offset",
        F.col("global_sale_id").alias("sale_id"),
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_product_id").alias("product_id"),
        "sale_quantity",
        "sale_total_price",
        "sale_date",
        "store_name",
        "store_city",
    )


def cast_blank_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    fields = topic.typed(topic.decoded_fields(read_topic_log(spark, base_dir)))
    return fields.select(
        "kafka_partition", "kafka_offset", "customer_age", "sale_quantity", "sale_total_price", "product_rating"
    )


def reject_null_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.rejected_messages(read_topic_log(spark, base_dir))


def rows_to_json_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows as topic messages, published to a landing folder and read back."""
    messages = topic.rows_to_messages(read_raw(spark, base_dir))
    path = work_dir(spark, "published-messages")
    messages.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def replay_topic(spark: SparkSession, base_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Land the delivered-message log as files; return the stream that reads them in `batches` batches."""
    folder = work_dir(spark, "topic")
    per_batch = topic.land_topic_log(read_topic_log(spark, base_dir), folder, batches)
    return topic.read_topic_files(spark, folder, files_per_batch=per_batch)


def run_streaming_star(spark: SparkSession, base_dir: str) -> str:
    """Run the streaming star job over the whole topic; return its output folder."""
    source = replay_topic(spark, base_dir)
    out = work_dir(spark, "stream-star")
    star_stream.run_star_stream(source, out, out + "/_checkpoint")
    return out


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return star_stream.current_table(spark, run_streaming_star(spark, base_dir), name)


def stream_upsert_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "dim_customer")


def stream_upsert_seller(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "dim_seller")


def stream_upsert_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "dim_product").select(
        "product_id",
        "product_name",
        "category",
        "price",
        "quantity",
        "rating",
        "reviews",
        "release_date",
        "expiry_date",
        "description",
        "supplier_name",
        "supplier_city",
    )


def stream_upsert_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "dim_store")


def stream_upsert_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "dim_supplier")


def stream_upsert_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "fact_sales")


def _star_counts(spark: SparkSession, out: str) -> DataFrame:
    return table_counts(
        {name: star_stream.current_table(spark, out, name) for name in star_stream.TABLE_NAMES}
    )


def stream_star_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return _star_counts(spark, run_streaming_star(spark, base_dir))


def stream_fanout_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_streaming_star(spark, base_dir)
    kinds = star_stream.message_counts(spark, out).select(
        F.when(F.col("kind") == "messages", F.lit("messages")).otherwise(F.lit("rejected")).alias("table_name"),
        F.col("n"),
    )
    read = kinds.groupBy("table_name").agg(F.sum("n").cast("long").alias("row_count"))
    expected = spark.createDataFrame([("messages",), ("rejected",)], "table_name string")
    read = expected.join(read, "table_name", "left").select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0).cast("long")).alias("row_count")
    )
    return _star_counts(spark, out).unionByName(read)


def revenue_by_customer_country(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Sales and revenue per customer country over the streaming star, top n."""
    out = run_streaming_star(spark, base_dir)
    fact = star_stream.current_table(spark, out, "fact_sales")
    customers = star_stream.current_table(spark, out, "dim_customer").select("customer_id", "country")
    per_country = (
        fact.join(customers, "customer_id", "inner")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("total_sales"), F.sum("sale_total_price").alias("revenue"))
    )
    return per_country.orderBy(F.col("revenue").desc_nulls_last(), F.col("country")).limit(n)


def _digest_terms(df: DataFrame) -> F.Column:
    return F.xxhash64(*[F.col(c) for c in sorted(df.columns)]).cast("decimal(38,0)")


def compare_runs(first: DataFrame, second: DataFrame, name: str) -> DataFrame:
    """Row count of `second` and whether it holds the same rows as `first`.

    Each run's rows are counted and summed into an order-independent digest
    in one aggregation over both runs.
    """
    both = first.select(F.lit(1).alias("_run"), _digest_terms(first).alias("_h")).unionByName(
        second.select(F.lit(2).alias("_run"), _digest_terms(second).alias("_h"))
    )
    agg = both.agg(
        F.count_if(F.col("_run") == 1).alias("a_count"),
        F.count_if(F.col("_run") == 2).alias("row_count"),
        F.sum(F.when(F.col("_run") == 1, F.col("_h"))).alias("a_digest"),
        F.sum(F.when(F.col("_run") == 2, F.col("_h"))).alias("b_digest"),
    )
    return agg.select(
        F.lit(name).alias("table_name"),
        "row_count",
        ((F.col("a_count") == F.col("row_count")) & F.col("a_digest").eqNullSafe(F.col("b_digest"))).alias(
            "same_as_uninterrupted"
        ),
    )


class _Stop(Exception):
    """Raised inside a micro-batch to stop the job at a chosen point."""


def stream_resume_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop the streaming star mid-way (twice, once inside a half-written
    batch), restart it from its checkpoint, and compare each finished table
    with an uninterrupted run over the same topic."""
    source = replay_topic(spark, base_dir, RESUME_BATCHES)

    whole = work_dir(spark, "stream-whole")
    star_stream.run_star_stream(source, whole, whole + "/_checkpoint")

    resumed = work_dir(spark, "stream-resumed")
    checkpoint = resumed + "/_checkpoint"
    stops = [(0, None), (1, "dim_product"), (2, "dim_customer")]
    for stop_batch, stop_table in stops:

        def stop_here(batch_id: int, table: str, b=stop_batch, t=stop_table) -> None:
            if batch_id == b and (t is None or t == table):
                raise _Stop(f"stopped in batch {b} after {table}")

        try:
            star_stream.run_star_stream(source, resumed, checkpoint, after_write=stop_here)
        except StreamingQueryException as failure:
            if _Stop.__name__ not in str(failure):
                raise
        else:
            raise RuntimeError(f"the job ran past batch {stop_batch} without a stop")
    star_stream.run_star_stream(source, resumed, checkpoint)

    rows = [
        compare_runs(
            star_stream.current_table(spark, whole, name),
            star_stream.current_table(spark, resumed, name),
            name,
        )
        for name in star_stream.TABLE_NAMES
    ]
    return reduce(lambda x, y: x.unionByName(y), rows)


def stream_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming star, fold each table's changelog into a snapshot,
    and reconcile the fold per table: changelog rows, snapshot rows, and rows
    on which the snapshot and the latest-per-key read of the changelog differ
    (0 when the fold is right).  Reads can then start from the snapshot
    instead of replaying every batch folder."""
    out = run_streaming_star(spark, base_dir)
    measures = []
    for name in star_stream.TABLE_NAMES:
        columns = star_stream.TABLE_BY_NAME[name].columns
        current = star_stream.current_table(spark, out, name)  # from all batches, as there is no snapshot yet
        snapshot = star_stream.compact(spark, out, name).select(*columns)
        mismatched = snapshot.exceptAll(current).unionByName(current.exceptAll(snapshot))
        for measure, df in (
            ("changelog_rows", spark.read.parquet(f"{out}/{name}")),
            ("snapshot_rows", snapshot),
            ("mismatched_rows", mismatched),
        ):
            measures.append(
                df.agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(name).alias("table_name"), F.lit(measure).alias("measure"), "n"
                )
            )
    stacked = reduce(lambda a, b: a.unionByName(b), measures)
    return stacked.groupBy("table_name").agg(
        *[
            F.sum(F.when(F.col("measure") == m, F.col("n"))).cast("long").alias(m)
            for m in ("changelog_rows", "snapshot_rows", "mismatched_rows")
        ]
    )


def stream_reports_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales totals by month, product and store, corrected batch by batch while the topic is read."""
    source = replay_topic(spark, base_dir)
    out = work_dir(spark, "live-reports")
    fact = [star_stream.TABLE_BY_NAME["fact_sales"]]
    star_stream.run_star_stream(
        source, out, out + "/_checkpoint", tables=fact, after_batch=lambda batch: live_totals.update_totals(spark, out, batch)
    )
    return live_totals.current_totals(spark, out)


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of each customer's contact data with their periods of validity."""
    return history.extend_history(Store(spark, work_dir(spark, "customer-history")), read_topic_log(spark, base_dir))


def lost_sales_in_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranges of sale numbers that no counted message carries, with the times between which they were due."""
    counted = topic.typed_messages(read_topic_log(spark, base_dir)).where("reason is null")
    return gaps.missing_ranges(counted.select(F.col("global_sale_id").cast("long").alias("sale_id"), F.col("kafka_ts").alias("sent")))
