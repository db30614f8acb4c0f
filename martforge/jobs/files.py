"""File jobs: typed load of CSV exports and a CSV round trip of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.runtime import work_dir
from martforge.sources import csv_files
from martforge.sources.tables import read_csv_lines, read_raw


def _load_exports(spark: SparkSession, base_dir: str) -> str:
    """Land the CSV export files (kept as a table of file lines), load them,
    and write the typed rows and the quarantine; returns the output folder."""
    folder = work_dir(spark, "csv-exports")
    csv_files.write_lines_as_files(read_csv_lines(spark, base_dir), folder)
    rows, quarantine = csv_files.load_csv_files(spark, folder, file_column="file_name")
    out = work_dir(spark, "csv-load")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    rows.write.mode("overwrite").parquet(f"{out}/raw_data")
    return out


def load_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the CSV export files into typed raw rows; records with a wrong
    field count are written to a quarantine."""
    out = _load_exports(spark, base_dir)
    return spark.read.parquet(f"{out}/raw_data").select(
        "source_file",
        "id",
        "customer_email",
        "sale_customer_id",
        "sale_product_id",
        "sale_quantity",
        "sale_total_price",
        "sale_date",
        "product_description",
    )


def csv_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the CSV export files and reconcile them per file: records loaded
    versus records set aside, with the field counts of the set-aside ones."""
    out = _load_exports(spark, base_dir)
    return csv_files.quarantine_report(
        spark.read.parquet(f"{out}/raw_data"), spark.read.parquet(f"{out}/quarantine")
    )


def scan_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the raw table as CSV files with a header and read it back."""
    folder = work_dir(spark, "raw-csv")
    csv_files.write_csv(read_raw(spark, base_dir), folder)
    return csv_files.read_raw_csv(spark, folder)
