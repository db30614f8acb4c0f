"""CSV export files of sale lines: typed load with quarantine, and CSV write.

Files have a header line naming the 50 source columns in any order, ',' separators, '"'
quotes with doubled quotes inside, and quoted fields may span lines.  The
schema is declared, never inferred: every field is read as text, records
with the wrong number of fields go to a quarantine, and text is then typed
with the same tolerant casts as everywhere else (a value that does not
convert becomes null; the record stays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martforge.functions.clean import blank_to_null, parse_number
from martforge.runtime import stored
from martforge.schemas import RAW_SCHEMA, SOURCE_FIELDS

CORRUPT = "_corrupt_record"
TEXT_SCHEMA = StructType(
    [StructField(n, StringType(), True) for n, _ in SOURCE_FIELDS]
    + [StructField(CORRUPT, StringType(), True)]
)

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Most rows in a written file.
FILE_ROWS = 100_000


def read_csv_text(spark: SparkSession, path: str, file_column: str | None = None) -> DataFrame:
    """All records of the CSV files under `path` as text by position, headers included, with their file name.

    `file_column` names a partition column that holds the source file name;
    without it the name of the file read is used.
    """
    schema = TEXT_SCHEMA
    if file_column:
        schema = StructType(TEXT_SCHEMA.fields + [StructField(file_column, StringType(), True)])
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS | {"header": "false"})
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv(path)
    )
    source = F.col(file_column) if file_column else F.col("_metadata.file_name")
    return df.withColumn("source_file", source)


def by_header(text: DataFrame) -> DataFrame:
    """Records under the names that their file's header gives to their fields; headers themselves go.

    A header is a record of all column names in any order. Only files with an
    order of their own need a row in the table of orders.
    """
    names = [name for name, _ in SOURCE_FIELDS]
    fields = F.array(F.regexp_replace(names[0], "^\ufeff", ""), *names[1:])
    texts = lambda values: F.array(*map(F.lit, values))
    header = F.coalesce(F.col(CORRUPT).isNull() & (F.array_sort(fields) == texts(sorted(names))), F.lit(False))
    orders = text.where(header & (fields != texts(names))).groupBy("source_file").agg(F.first(fields).alias("_order"))
    rows = text.where(~header).join(orders, "source_file", "left")
    named = lambda name: F.when(F.col("_order").isNull(), F.col(name)).otherwise(F.get(F.array(*names), F.array_position("_order", F.lit(name)).cast("int") - 1))
    return rows.select(*[named(name).alias(name) for name in names], CORRUPT, "source_file")


def type_records(text: DataFrame) -> DataFrame:
    """Typed raw rows from text records; '' and unconvertible values are null."""
    cols = []
    for name, dtype in SOURCE_FIELDS:
        value = blank_to_null(F.col(name))
        if not isinstance(dtype, StringType):
            value = parse_number(value, dtype)
        cols.append(value.alias(name))
    return text.select(*cols, "source_file")


def load_csv_files(
    spark: SparkSession, path: str, file_column: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined records) of the CSV files under `path`."""
    text = by_header(stored(read_csv_text(spark, path, file_column), "csv-records"))
    good = type_records(text.where(F.col(CORRUPT).isNull()))
    quarantine = text.where(F.col(CORRUPT).isNotNull()).select("source_file", F.col(CORRUPT).alias("record"))
    return good, quarantine


# Splits a record at the commas that lie outside double quotes (an even
# number of quotes follows them); doubled quotes inside a field keep the count
# even, so they do not disturb the split.
FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def field_count(record: F.Column) -> F.Column:
    """Number of fields of one CSV record's text."""
    return F.size(F.split(F.regexp_replace(record, "[\r\n]+$", ""), FIELD_SEPARATOR, -1))


def quarantine_report(rows: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per source file: records loaded, records set aside, and the smallest
    and largest field count among the set-aside ones (null when none).

    Both sides are reduced to one row per file before the join, so the join
    is as small as the number of files.
    """
    loaded = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_records"))
    fields = field_count(F.col("record"))
    held = quarantine.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("quarantined_records"),
        F.min(fields).alias("min_fields"),
        F.max(fields).alias("max_fields"),
    )
    return loaded.join(held, "source_file", "full_outer").select(
        "source_file",
        F.coalesce("loaded_records", F.lit(0).cast("long")).alias("loaded_records"),
        F.coalesce("quarantined_records", F.lit(0).cast("long")).alias("quarantined_records"),
        "min_fields",
        "max_fields",
    )


def write_csv(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write rows as CSV files with a header; text round-trips unchanged.

    Fields may span lines, so a file is read by one task; longer tables take more
    files, not larger ones.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", file_rows).csv(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of the raw table back with its declared schema."""
    return spark.read.schema(RAW_SCHEMA).options(**CSV_OPTIONS).csv(path)


def write_lines_as_files(lines: DataFrame, folder: str) -> None:
    """Write a table of physical file lines (file_name, line_no, line) as text
    files, one folder per file name, lines in order.

    A leading byte-order mark and trailing carriage returns are dropped, so
    the files use plain '\\n' line breaks.
    """
    clean = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r$", "")
    (
        lines.select("file_name", "line_no", clean.alias("line"))
        .repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .text(folder)
    )
