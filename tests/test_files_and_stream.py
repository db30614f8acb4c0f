"""CSV load and the streaming star on small made-up inputs."""

import os
import tempfile

from pyspark.sql import functions as F
from martforge.schemas import SOURCE_COLUMNS
from martforge.sources import csv_files
from martforge.sources.tables import read_raw
from martforge.streaming import topic


def _record(values: dict) -> str:
    cells = []
    for c in SOURCE_COLUMNS:
        v = values.get(c, "")
        if any(ch in v for ch in ',"\n'):
            v = '"' + v.replace('"', '""') + '"'
        cells.append(v)
    return ",".join(cells)


def test_csv_load_quarantines_short_records_and_keeps_quoted_breaks(spark):
    # Made-up export lines: a byte-order mark, CRLF endings, a quoted field
    # spanning two lines, a record cut short and a trailing empty line.
    header = "\ufeff" + ",".join(SOURCE_COLUMNS) + "\r"
    first = _record({"id": "1", "customer_email": "a@example.test", "product_description": 'soft, "warm"\nbed',
                     "sale_quantity": "3", "sale_total_price": "12.50", "customer_age": "two"})
    physical = [header] + [line + "\r" for line in first.split("\n")] + ["2,Ann,Lee\r", ""]
    lines = spark.createDataFrame(
        [("export_a.csv", i + 1, text) for i, text in enumerate(physical)], "file_name string, line_no int, line string"
    )
    folder = tempfile.mkdtemp(prefix="csv-test-")
    target = os.path.join(folder, "files")
    csv_files.write_lines_as_files(lines, target)
    rows, quarantine = csv_files.load_csv_files(spark, target, file_column="file_name")
    got = rows.collect()
    assert len(got) == 1
    r = got[0]
    assert (r.id, r.source_file, r.sale_quantity, str(r.sale_total_price), r.customer_age) == (
        1, "export_a.csv", 3, "12.50", None)
    assert r.product_description == 'soft, "warm"\nbed'
    assert r.customer_first_name is None
    assert quarantine.count() == 1


def test_columns_follow_the_header_of_their_file(spark):
    # Made-up export lines: one file has its columns in reverse order.
    values = {"id": "7", "customer_email": "a@example.test", "supplier_country": "Peru", "sale_quantity": "3"}
    header, record = ",".join(SOURCE_COLUMNS), _record(values)
    turned = lambda line: ",".join(reversed(line.split(",")))
    lines = [("a.csv", 1, header), ("a.csv", 2, record), ("b.csv", 1, turned(header)), ("b.csv", 2, turned(record))]
    target = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "files")
    csv_files.write_lines_as_files(spark.createDataFrame(lines, "file_name string, line_no int, line string"), target)
    rows, quarantine = csv_files.load_csv_files(spark, target, file_column="file_name")
    got = [(r.source_file, r.id, r.customer_email, r.supplier_country, r.sale_quantity) for r in rows.orderBy("source_file").collect()]
    assert got == [("a.csv", 7, "a@example.test", "Peru", 3), ("b.csv", 7, "a@example.test", "Peru", 3)]
    assert quarantine.count() == 0


def test_a_longer_table_takes_more_csv_files(spark, sf0001, tmp_path):
    raw = read_raw(spark, sf0001).where("id <= 50").coalesce(1)
    csv_files.write_csv(raw, str(tmp_path / "csv"), file_rows=20)
    back = csv_files.read_raw_csv(spark, str(tmp_path / "csv"))
    sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) <= 20 and sum(sizes) == raw.count() > 20


def test_quarantine_report_counts_per_file_and_field_counts(spark):
    # Made-up export lines: good records (one with a quoted comma and a quoted
    # line break), a record cut to three fields, one with a field too many,
    # and a file holding only a broken record.
    header = ",".join(SOURCE_COLUMNS)
    good = _record({"id": "1", "product_description": 'a, "b"\nc'})
    plain = _record({"id": "2"})
    files = {
        "export_a.csv": [header, *good.split("\n"), plain, "3,Ann,Lee", plain + ",extra"],
        "export_b.csv": [header, plain],
        "export_c.csv": [header, "4,Bo"],
    }
    lines = spark.createDataFrame(
        [(name, i + 1, text) for name, physical in files.items() for i, text in enumerate(physical)],
        "file_name string, line_no int, line string",
    )
    target = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "files")
    csv_files.write_lines_as_files(lines, target)
    rows, quarantine = csv_files.load_csv_files(spark, target, file_column="file_name")
    report = sorted(tuple(r) for r in csv_files.quarantine_report(rows, quarantine).collect())
    n = len(SOURCE_COLUMNS)
    assert report == [
        ("export_a.csv", 2, 2, 3, n + 1),
        ("export_b.csv", 1, 0, None, None),
        ("export_c.csv", 0, 1, 2, 2),
    ]


def _message(gid, cid, country, ts, offset, partition=0):
    value = None if gid is None else ('{"global_sale_id": "%s", "sale_customer_id": "%s", "customer_country": "%s", '
                                      '"sale_total_price": "10.00", "sale_quantity": "1"}' % (gid, cid, country))
    return (partition, offset, ts, None, value)


def test_rows_to_messages_round_trip(spark, sf0001):
    raw = read_raw(spark, sf0001)
    msgs = topic.rows_to_messages(raw)
    decoded = msgs.select(F.from_json("value", topic.MESSAGE_SCHEMA).alias("m")).select("m.*").drop("global_sale_id")
    expected = raw.select(*[F.col(c).cast("string").alias(c) for c in SOURCE_COLUMNS])
    assert decoded.select(*expected.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(decoded.select(*expected.columns)).count() == 0
    numbers = sorted(r[0] for r in msgs.select("global_sale_id").collect())
    assert numbers == list(range(1, raw.count() + 1))
