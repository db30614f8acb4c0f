import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martforge.jobs import batch, reports
from martforge.plans.batch_load import BY_ID, NAMED, load_batch
from martforge.plans.star import SNOWFLAKE_LOOKUPS, snowflake_star
from martforge.plans.unified_names import unify
from martforge.runtime import stored
from martforge.sources.tables import read_raw
from martforge.store import Store, table_store

ID_OF = {"fact_sales": "sale_id"} | {t: id_col for t, (_, id_col, _) in SNOWFLAKE_LOOKUPS.items()} | {t: id_col for t, (_, _, id_col) in NAMED.items()} | {t: key for t, (_, key, _) in BY_ID.items()}


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_replace_switches_all_tables_together(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    frame = lambda *values: spark.createDataFrame([(v,) for v in values], "v int")
    store.replace({"a": frame(1, 2), "b": frame(3)})
    reader = store.read("a")
    store.replace({"a": frame(4)})
    assert rows_of(reader) == [(1,), (2,)]
    assert rows_of(store.read("a")) == [(4,)] and rows_of(store.read("b")) == [(3,)]
    bad = spark.createDataFrame([("x",)], "v string").selectExpr("cast(v as int) v")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        store.replace({"a": bad, "b": frame(9)})
    assert rows_of(store.read("a")) == [(4,)] and rows_of(store.read("b")) == [(3,)]
    # New rows may come from the stored ones, also more than once.
    for _ in range(3):
        store.replace({"a": store.read("a").selectExpr("v + 1 v")})
    assert rows_of(Store(spark, str(tmp_path / "store")).read("a")) == [(7,)]


def test_appended_rows_leave_the_old_files_in_place(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    frame = lambda *values: spark.createDataFrame([(v,) for v in values], "v int")
    store.replace({"a": frame(1), "b": frame(9)})
    first = store.folders()["a"]
    for value in (2, 3, 4):
        assert rows_of(store.append({"a": frame(value)})["a"]) == [(value,)]
    assert store.folders()["a"][:1] == first and rows_of(store.read("a")) == [(1,), (2,), (3,), (4,)]
    reader = store.read("a")
    store.replace({"a": frame(5)})
    assert rows_of(reader) == [(1,), (2,), (3,), (4,)] and rows_of(store.read("a")) == [(5,)]
    store.replace({"a": frame(6)})
    assert not (tmp_path / "store" / first[0]).exists() and rows_of(store.read("b")) == [(9,)]


def test_loaded_batch_adds_rows_and_changes_none(spark, sf0001, tmp_path):
    """Sale rows of one file, then some of the others with made-up changes to known customers."""
    raw = read_raw(spark, sf0001)
    name = raw.agg({"source_file": "min"}).first()[0]
    old, new = raw.where(raw.source_file == name), raw.where(raw.source_file != name).limit(300).withColumn("customer_email", F.lit("new@example.org"))
    store = Store(spark, str(tmp_path / "star"))
    store.replace(snowflake_star(old))
    tables = list(store.folders())
    before = {table: rows_of(store.read(table)) for table in tables}
    added = load_batch(store, new)
    for table in tables:
        now = rows_of(store.read(table))
        assert now == sorted(before[table] + rows_of(added[table]), key=str)
        ids = [row[store.read(table).columns.index(ID_OF[table])] for row in now]
        assert len(set(ids)) == len(ids)
    assert len(added["fact_sales"].collect()) == 300
    assert sorted(r.sale_id for r in store.read("fact_sales").collect()) == list(range(1, old.count() + 301))
    known = {r.sale_customer_id for r in old.collect()}
    customers = added["dim_customer"].collect()
    assert {r.customer_id for r in customers} == {r.sale_customer_id for r in new.collect()} - known - {None}
    countries = {r.country_id: r.country_name for r in store.read("dim_country").collect()}
    assert all((countries.get(r.country_id) or "") == (r.customer_country or "") for r in customers)
    again = load_batch(store, new)
    assert {table for table in tables if again[table].count()} == {"fact_sales"}


def test_lookups_keep_one_row_a_name(spark, sf0001, tmp_path):
    """A few sale rows with made-up spellings of countries and brands."""
    spellings = ["Chad", "chad ", "CHAD", "chad ", "Perú", "Peru", " \t", ""]
    some = read_raw(spark, sf0001).orderBy("source_file", "id").limit(len(spellings)).withColumn("id", F.monotonically_increasing_id().cast("int"))
    country = F.element_at(F.array(*map(F.lit, spellings)), (F.row_number().over(Window.orderBy("source_file", "id"))).cast("int"))
    raw = some.select(*[c for c in some.columns if not c.endswith("_country")], country.alias("customer_country"), *[F.lit(None).cast("string").alias(f"{c}_country") for c in ("seller", "store", "supplier")])
    raw = stored(raw.withColumn("sale_customer_id", F.col("id").cast("long")), "made-up-sales")
    store = Store(spark, str(tmp_path / "star"))
    store.replace(snowflake_star(raw))
    for _ in range(2):
        names = unify(store, raw).where("lookup = 'country'").select("spelling", "uses", "standard_name")
        assert rows_of(names) == sorted([("Chad", 1, "chad "), ("chad ", 2, "chad "), ("CHAD", 1, "chad "), ("Perú", 1, "Perú"), ("Peru", 1, "Peru")], key=str)
        countries = {r.country_id: r.country_name for r in store.read("dim_country").collect()}
        assert sorted(countries.values()) == ["Peru", "Perú", "chad "]
        pointed = sorted(str(countries.get(r.country_id)) for r in store.read("dim_customer").collect())
        assert pointed == ["None", "None", "Peru", "Perú", *["chad "] * 4]


def test_second_refresh_leaves_no_old_row(spark, sf0001, tmp_path):
    """The sale rows of one file only, after those of all files."""
    raw = spark.read.parquet(f"{sf0001}/raw_data.parquet")
    one = raw.where(raw.source_file == raw.agg({"source_file": "min"}).first()[0])
    one.write.parquet(f"{tmp_path}/raw_data.parquet")
    batch.star_schema_batch(spark, sf0001)
    counts = dict(map(tuple, batch.star_schema_batch(spark, str(tmp_path)).collect()))
    assert table_store(spark, "star").read("fact_sales").count() == counts["fact_sales"] == one.count() < raw.count()
    reports.mart_to_nodes(spark, sf0001)
    nodes = reports.mart_to_nodes(spark, str(tmp_path))
    customers = one.select("sale_customer_id").distinct().count()
    assert nodes.where("label = 'ReportCustomerSales'").count() == table_store(spark, "nodes").read("ReportCustomerSales").count() == customers
    reports.mart_to_kv_hash(spark, sf0001)
    hashes = reports.mart_to_kv_hash(spark, str(tmp_path))
    assert rows_of(hashes) == rows_of(table_store(spark, "key-values").read("hashes"))
    assert hashes.where("hash_key like 'report:customer_sales:%'").select("hash_key").distinct().count() == customers
