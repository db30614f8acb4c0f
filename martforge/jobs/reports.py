"""Report-mart jobs: ranked marts of the batch star, top-N reports of the
federated star, their sink shapes, layouts and read-back patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.clean import decimals_as_double, null_fill
from martforge.jobs.batch import batch_star, federated_star, stored_star, write_tables
from martforge.plans import marts, sinks, topn, withdrawal
from martforge.plans import star as starplan
from martforge.plans.audit import table_counts
from martforge.runtime import stored, work_dir
from martforge.schemas import MART_SINKS
from martforge.sources.tables import read_raw
from martforge.store import table_store

# --------------------------------------------------------------------------
# Ranked marts (batch star)
# --------------------------------------------------------------------------


def mart_product_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.mart_product_ranked(batch_star(spark, base_dir))


def mart_customer_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.mart_customer_ranked(batch_star(spark, base_dir))


def _time_fact(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The batch star's fact rows as far as monthly reports need them."""
    return {"fact_sales": starplan.fact_measures(read_raw(spark, base_dir))}


def mart_time_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.mart_time_ranked(_time_fact(spark, base_dir))


def mart_time_gapless(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.mart_time_gapless(_time_fact(spark, base_dir))


def mart_store_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.mart_store_ranked(batch_star(spark, base_dir))


def mart_supplier_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.mart_supplier_ranked(batch_star(spark, base_dir))


def mart_quality_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.mart_quality_ranked(batch_star(spark, base_dir))


def ranked_marts_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the star once, compute the six ranked marts, null-fill and write
    each as a full refresh; report each mart's written row count."""
    marts_built = {name: null_fill(df) for name, df in marts.ranked_marts(stored_star(spark, base_dir)).items()}
    counts = write_tables(spark, marts_built, "ranked-marts")
    return counts.select(F.col("table_name").alias("mart_name"), "row_count")


def _written_marts(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The six ranked marts, stored once for the sink shapes."""
    return table_store(spark, "marts").replace(marts.ranked_marts(batch_star(spark, base_dir)))


def sink_nullfilled_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The time mart as stored by a sink without nulls (overwrite)."""
    path = work_dir(spark, "time-mart") + "/report_time_sales"
    null_fill(mart_time_ranked(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def decimal_to_double_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    full = marts.product_full(batch_star(spark, base_dir))
    return decimals_as_double(null_fill(full)).select(
        "product_id", "product_name", "category_name", "brand_name", "price", "rating", "weight"
    )


def mart_to_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ranked mart as a document collection, replacing the collection."""
    written = _written_marts(spark, base_dir)
    stored = table_store(spark, "documents").replace({name: sinks.documents(df, name) for name, df in written.items()})
    return sinks.union(stored.values())


def mart_to_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ranked mart as labelled nodes; the label's old nodes are replaced."""
    labels = {MART_SINKS[name]["label"]: df for name, df in _written_marts(spark, base_dir).items()}
    return sinks.union(table_store(spark, "nodes").replace({label: sinks.nodes(df, label) for label, df in labels.items()}).values())


def _kv_store(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    written = _written_marts(spark, base_dir)
    return sinks.refresh_keys(table_store(spark, "key-values"), sinks.all_kv_hashes(written), sinks.all_rank_indexes(written))


def mart_to_kv_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ranked mart as key-value hashes; hashes without a row any more are deleted."""
    hashes, _ = _kv_store(spark, base_dir)
    return hashes


def mart_rank_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rank index of each mart, holding the members of today's marts only."""
    _, index = _kv_store(spark, base_dir)
    return index


def _refresh_reports(spark: SparkSession, star: dict[str, DataFrame]) -> None:
    """Replace the stored ranked marts by those of `star`, and their key-value hashes and rank indexes."""
    written = table_store(spark, "marts").replace(marts.ranked_marts(star))
    sinks.refresh_keys(table_store(spark, "key-values"), sinks.all_kv_hashes(written), sinks.all_rank_indexes(written))


def withdraw_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the later half of the export files back out of the stored star and of all reports built on it.

    Returns each star table's rows before, removed and after.
    """
    _refresh_reports(spark, stored_star(spark, base_dir))
    raw = read_raw(spark, base_dir)
    tables = withdrawal.withdraw(table_store(spark, "star"), raw, stored(withdrawal.later_half(raw), "withdrawn-files"))
    _refresh_reports(spark, {table: after for table, (_, after) in tables.items()})
    before, after = (table_counts({t: both[k] for t, both in tables.items()}) for k in (0, 1))
    counts = before.withColumnRenamed("row_count", "rows_before").join(after.withColumnRenamed("row_count", "rows_after"), "table_name")
    return counts.select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after")


def rank_index_range(spark: SparkSession, base_dir: str) -> DataFrame:
    _, index = _kv_store(spark, base_dir)
    return sinks.index_range(index, 5)


def kv_prefix_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    hashes, index = _kv_store(spark, base_dir)
    keys = hashes.select("hash_key").unionByName(index.select(F.col("index_key").alias("hash_key")))
    return sinks.prefix_scan(keys, MART_SINKS["report_product_sales"]["prefix"])


def _clustered_mart(spark: SparkSession, base_dir: str, most: int | None = None) -> DataFrame:
    """The product mart stored by category and rank, with each row's place in its category; the first `most` only."""
    mart = null_fill(mart_product_ranked(spark, base_dir))
    path = work_dir(spark, "product-mart-by-category")
    order = ["rank_by_sales", "product_id"]
    sinks.write_clustered(mart, path, "category_name", order)
    rows = spark.read.parquet(path).withColumn("category_name", F.coalesce(F.col("category_name").cast("string"), F.lit("")))
    return sinks.clustered_positions(rows, "category_name", order, most)


def layout_partition_clustered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product mart stored per category, ordered by rank inside each category."""
    return _clustered_mart(spark, base_dir).select(
        "category_name", "position", "rank_by_sales", "product_id", "total_quantity_sold"
    )


def partition_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best five sellers of each category, read from the per-category layout."""
    return _clustered_mart(spark, base_dir, 5).select(
        "category_name", "rank_by_sales", "product_id", "total_quantity_sold"
    )


def read_top_by_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    path = work_dir(spark, "product-mart") + "/report_product_sales"
    mart_product_ranked(spark, base_dir).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return (
        stored.where(F.col("rank_by_sales") <= 10)
        .select(
            "rank_by_sales",
            "product_id",
            "product_name",
            "category_name",
            "total_quantity_sold",
            "total_revenue",
        )
        .orderBy("rank_by_sales")
    )


def mart_sinks_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every ranked mart to all five sink shapes; count rows per sink.

    Relational tables (null-filled), wide-row tables keyed by the mart id,
    document collections, labelled nodes, and key-value hashes with their
    rank index.
    """
    written = _written_marts(spark, base_dir)
    out = work_dir(spark, "sinks")
    outputs: dict[str, DataFrame] = {}
    for name, df in written.items():
        filled = null_fill(df)
        id_col = MART_SINKS[name]["id"]
        filled.write.mode("overwrite").parquet(f"{out}/relational/{name}")
        outputs[f"relational:{name}"] = spark.read.parquet(f"{out}/relational/{name}")
        sinks.write_sorted(filled, f"{out}/wide_row/{name}", [id_col])
        outputs[f"wide_row:{name}"] = spark.read.parquet(f"{out}/wide_row/{name}")
    sinks.all_documents(written).write.mode("overwrite").partitionBy("collection").json(f"{out}/documents")
    outputs["documents"] = spark.read.json(f"{out}/documents")
    sinks.all_nodes(written).write.mode("overwrite").partitionBy("label").parquet(f"{out}/nodes")
    outputs["nodes"] = spark.read.parquet(f"{out}/nodes")
    sinks.all_kv_hashes(written).write.mode("overwrite").parquet(f"{out}/kv_hashes")
    outputs["kv_hashes"] = spark.read.parquet(f"{out}/kv_hashes")
    sinks.all_rank_indexes(written).write.mode("overwrite").parquet(f"{out}/kv_index")
    outputs["kv_index"] = spark.read.parquet(f"{out}/kv_index")
    return table_counts(outputs).select(F.col("table_name").alias("sink"), "row_count")


# --------------------------------------------------------------------------
# Top-N reports (federated star)
# --------------------------------------------------------------------------


def mart_product_topn(spark: SparkSession, base_dir: str) -> DataFrame:
    return topn.mart_product_topn(federated_star(spark, base_dir))


def mart_customer_topn(spark: SparkSession, base_dir: str) -> DataFrame:
    return topn.mart_customer_topn(federated_star(spark, base_dir))


def mart_time_topn(spark: SparkSession, base_dir: str) -> DataFrame:
    return topn.mart_time_topn(federated_star(spark, base_dir))


def mart_store_topn(spark: SparkSession, base_dir: str) -> DataFrame:
    return topn.mart_store_topn(federated_star(spark, base_dir))


def mart_supplier_topn(spark: SparkSession, base_dir: str) -> DataFrame:
    return topn.mart_supplier_topn(federated_star(spark, base_dir))


def mart_quality_topn(spark: SparkSession, base_dir: str) -> DataFrame:
    return topn.mart_quality_topn(federated_star(spark, base_dir))


def topn_marts_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_tables(spark, topn.topn_reports(federated_star(spark, base_dir)), "topn-reports")


def layout_sorted_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly report stored sorted by (year, month), read back in stored order."""
    report = mart_time_topn(spark, base_dir)
    path = work_dir(spark, "monthly-report")
    order = ["sale_year", "sale_month"]
    sinks.write_sorted(report, path, order)
    return sinks.stored_positions(spark.read.parquet(path)).select("position", "sale_year", "sale_month", "total_revenue")
