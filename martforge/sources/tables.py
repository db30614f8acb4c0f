"""Readers of the source tables: the main relational system, the second
system of the federated set-up, the sale topic log and CSV export lines.

Tests and batch jobs read parquet copies of the tables; `read_jdbc_table`
reads the live relational source in parallel ranges of a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.schemas import RAW_SCHEMA, SOURCE_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def conform_raw(df: DataFrame) -> DataFrame:
    """Project a raw table onto the declared schema, in declared order."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]
    )


def read_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale rows of the main system (`raw_data`), typed as declared."""
    return conform_raw(read_table(spark, base_dir, "raw_data"))


def read_raw_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale rows of the second system (`raw_data_ch`), as that system types them."""
    return read_table(spark, base_dir, "raw_data_ch").select(*SOURCE_COLUMNS)


def read_topic_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered sale messages (`sale_stream`) as a batch table."""
    return read_table(spark, base_dir, "sale_stream")


def read_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physical lines of CSV export files (`csv_lines`)."""
    return read_table(spark, base_dir, "csv_lines")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational table in `num_partitions` parallel range scans."""
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
