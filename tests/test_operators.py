"""Single operators on small rows built here, including odd ones."""

import datetime
import decimal
import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from martforge.functions.clean import null_fill, parse_mdy, parse_number, present, ratio_half_up
from martforge.operators.joins import resolve_id
from martforge.operators.keys import (
    asc_key,
    dense_row_number,
    desc_key,
    first_per_key,
    insert_if_absent,
    name_lookup,
    upsert_latest,
)
from martforge.plans import cube
from martforge.plans.companions import companions


def test_parse_mdy_accepts_only_real_month_day_year(spark):
    texts = ["1/2/2021", "12/31/2024", "2/29/2024", "2/29/2023", "13/45/2021", "2021-01-12",
             " 1/2/2021", "", None, "n/a", "01/02/2021", "1/2/21", "001/2/2021"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_mdy("s")).collect()]
    d = datetime.date
    assert got == [d(2021, 1, 2), d(2024, 12, 31), d(2024, 2, 29), None, None, None,
                   None, None, None, None, d(2021, 1, 2), None, None]


def test_parse_number_makes_blank_and_text_null(spark):
    df = spark.createDataFrame([(t,) for t in ["5", " 5", "", "two", "N/A", "-3", "12.50", None]], "s string")
    ints = [r[0] for r in df.select(parse_number(F.col("s"), IntegerType())).collect()]
    decs = [r[0] for r in df.select(parse_number(F.col("s"), DecimalType(12, 2))).collect()]
    assert ints == [5, None, None, None, None, -3, None, None]
    assert decs[0] == decimal.Decimal("5.00") and decs[6] == decimal.Decimal("12.50") and decs[1] is None


def test_present_keeps_white_space(spark):
    df = spark.createDataFrame([("a",), ("",), (None,), ("  ",)], "s string")
    assert sorted(r[0] for r in df.where(present("s")).collect()) == ["  ", "a"]


def test_name_lookup_numbers_exact_names_in_binary_order(spark):
    df = spark.createDataFrame([("France", "france "), ("Éire", None), ("", "France"), (None, "b")], "a string, b string")
    rows = name_lookup(df, ["a", "b"], "id", "name").orderBy("id").collect()
    assert [(r.id, r.name) for r in rows] == [(1, "France"), (2, "b"), (3, "france "), (4, "Éire")]


def test_first_per_key_groups_null_keys_and_breaks_ties_by_values(spark):
    df = spark.createDataFrame(
        [(1, "f2", 1, "x"), (1, "f1", 9, "y"), (None, "f1", 2, "n2"), (None, "f1", 1, "n1"), (2, "f1", 1, "b"), (2, "f1", 1, "a")],
        "k int, file string, line int, v string",
    )
    got = {r.k: r.v for r in first_per_key(df, ["k"], ["file", "line"], ["v"]).collect()}
    assert got == {1: "y", None: "n1", 2: "a"}
    last = {r.k: r.v for r in first_per_key(df, ["k"], ["file", "line"], ["v"], last=True).collect()}
    assert last == {1: "x", None: "n2", 2: "b"}


def test_dense_row_number_with_few_and_many_buckets(spark):
    rows = [(f"file{i % 7}", i % 13, i) for i in range(500)] + [("file1", 1, -1)] * 5
    df = spark.createDataFrame(rows, "f string, line int, v int")
    small = dense_row_number(df, ["f", "line"], out="rn")
    large = dense_row_number(df, ["f", "line"], out="rn", buckets=40)
    for result in (small, large):
        got = result.select("f", "line", "rn").collect()
        numbers = sorted(r.rn for r in got)
        assert numbers == list(range(1, len(rows) + 1))
        ordered = sorted(got, key=lambda r: r.rn)
        keys = [(r.f, r.line) for r in ordered]
        assert keys == sorted(keys)


def test_rank_keys_put_nulls_where_asked(spark):
    df = spark.createDataFrame([(1, 3.0), (2, None), (3, 5.0), (4, 1.0)], "id int, m double")
    desc = {r.id: r.rn for r in dense_row_number(df, desc_key("m") + [F.col("id")], out="rn").collect()}
    asc = {r.id: r.rn for r in dense_row_number(df, asc_key("m") + [F.col("id")], out="rn").collect()}
    assert desc == {3: 1, 1: 2, 4: 3, 2: 4}
    assert asc == {2: 1, 4: 2, 1: 3, 3: 4}


def test_resolve_id_plain_and_null_safe(spark):
    facts = spark.createDataFrame([("s", "c"), ("s", None), (None, None), ("s", "")], "name string, city string")
    dims = spark.createDataFrame([(1, "s", "c"), (2, "s", None), (3, None, None), (4, "s", "")], "id int, name string, city string")
    pairs = [("name", "name"), ("city", "city")]
    plain = [r.sid for r in resolve_id(facts, dims, pairs, "id", "sid").collect()]
    safe = [r.sid for r in resolve_id(facts, dims, pairs, "id", "sid", null_safe=["city"]).collect()]
    assert sorted(plain, key=str) == sorted([1, None, None, 4], key=str)
    assert sorted(safe, key=str) == sorted([1, 2, None, 4], key=str)


def test_insert_if_absent_never_updates(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    assert sorted(insert_if_absent(old, new, ["k"]).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_upsert_latest_takes_greatest_sequence(spark):
    old = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "k int, seq int, v string")
    new = spark.createDataFrame([(2, 5, "B"), (3, 2, "c"), (2, 5, "B")], "k int, seq int, v string")
    got = sorted(upsert_latest(old, new, ["k"], "seq", ["v"]).collect())
    assert got == [(1, "a"), (2, "B"), (3, "c")]


def test_ratio_half_up_is_exact(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("0.05"), 2), (decimal.Decimal("2.675"), 1), (decimal.Decimal("10"), 3)],
        "s decimal(10,3), n long",
    )
    got = [float(r[0]) for r in df.select(ratio_half_up(F.col("s"), F.col("n"), 2)).collect()]
    assert got == [0.03, 2.68, 3.33]


def test_null_fill_leaves_dates(spark):
    df = spark.createDataFrame([(None, None, None, None)], "s string, n int, d decimal(10,2), t date")
    r = null_fill(df).collect()[0]
    assert (r.s, r.n, float(r.d), r.t) == ("", 0, 0.0, None)


@pytest.mark.parametrize("block", [1000, 3])
def test_companions_with_a_customer_who_bought_everything(spark, block):
    rows = [(1, p) for p in range(20)] * 2 + [(2, 0), (2, 1), (3, 1), (3, 2), (None, 1), (4, None), (5, 77)]
    buyers = {p: {c for c, q in rows if q == p and c is not None} for p in range(20)}
    expected = set()
    for p in buyers:
        others = sorted((-len(buyers[p] & buyers[q]) / len(buyers[p] | buyers[q]), q) for q in buyers if q != p)
        expected |= {(p, k + 1, q, len(buyers[p] & buyers[q]), -share) for k, (share, q) in enumerate(others[:5])}
    found = companions(spark.createDataFrame(rows, "sale_customer_id long, sale_product_id long"), block=block).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_cube_counts_each_customer_once_and_copies_no_customer_rows(spark, monkeypatch):
    # Made-up sales: repeated, missing and shared customers, missing and empty values.
    monkeypatch.setattr(cube, "TASK_ROWS", 5)
    dims = ["a", "b", "c", "d"]
    rows = [(k % 3 or None, "xy"[k % 2], ["", None, "z"][k % 7 % 3], k % 5 % 2, [None, 1, 2, 3][k * k % 11 % 4], k if k % 4 else None) for k in range(60)]
    sales = spark.createDataFrame(rows, "a int, b string, c string, d int, sale_customer_id long, sale_total_price int")
    result = cube.sales_cube(sales, dims)
    wanted = {}
    for size in range(5):
        for subset in itertools.combinations(range(4), size):
            for row in rows:
                key = (",".join(dims[i] for i in subset), *[row[i] if i in subset else None for i in range(4)])
                wanted.setdefault(key, []).append(row)
    wanted = {key: (len(some), sum(r[5] or 0 for r in some), len({r[4] for r in some} - {None})) for key, some in wanted.items()}
    got = result.collect()
    assert len(got) == len(wanted)
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == wanted
    copies = [line for line in result._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Expand" in line]
    assert copies and not any("sale_customer_id" in line for line in copies)
