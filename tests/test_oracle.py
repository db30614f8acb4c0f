"""Each query with reference SQL returns the same rows as DuckDB over the
same tables."""

import pytest

from martforge.jobs import batch, files, reports, stream
from martforge.oracle import ORACLE_SQL
from tests.compare import assert_same_rows

JOB_NAMES = {
    "insert_if_absent": "insert_if_absent_customers",
    "upsert_latest_batch": "upsert_latest_customers",
    "dense_row_number": "dense_row_number_raw",
}


# Numbering columns whose order among rows tied on the numbering key is open;
# the dirty rows repeat keys with different values, so there only the
# numbers as a set (1..n) and the other columns are compared.
OPEN_NUMBERING = {
    "fact_sales_snowflake": "sale_id",
    "fact_sales_federated": "sale_id",
    "federated_union": "sale_id",
}


def job(name):
    attr = JOB_NAMES.get(name, name)
    for module in (batch, reports, files, stream):
        if hasattr(module, attr):
            return getattr(module, attr)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    assert_same_rows(job(name)(spark, sf001), sf001, ORACLE_SQL[name])


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql_on_dirty_rows(spark, odd_dir, name):
    result = job(name)(spark, odd_dir)
    numbering = OPEN_NUMBERING.get(name)
    if numbering is None:
        assert_same_rows(result, odd_dir, ORACLE_SQL[name])
        return
    result = result.cache()
    assert_same_rows(result, odd_dir, ORACLE_SQL[name], ignore=(numbering,))
    numbers = sorted(r[0] for r in result.select(numbering).collect())
    assert numbers == list(range(1, len(numbers) + 1))
    result.unpersist()
