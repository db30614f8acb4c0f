"""Streaming tables, totals and histories that continue from what is stored."""

import datetime
import json

import pytest

from martforge.schemas import TOPIC_SCHEMA
from martforge.store import Store
from martforge.streaming import gaps, history, live_totals, topic


def message(offset, sale, customer=1, email="a@example.org", date="1/2/2024", price="10.00", product=5, minute=None, key=None):
    """A made-up sale message; `sale` None makes one without a sale number."""
    fields = {"global_sale_id": sale, "sale_customer_id": str(customer), "customer_email": email, "sale_date": date, "sale_total_price": price, "sale_product_id": str(product), "store_name": "S", "sale_quantity": "2"}
    value = json.dumps({k: v for k, v in fields.items() if v is not None})
    return (0, offset, datetime.datetime(2024, 1, 1, 0, offset if minute is None else minute), key, value)


def land(spark, folder, *batches):
    """One file a batch; their names order them."""
    for rows in batches:
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return topic.read_topic_files(spark, folder, files_per_batch=1)


def live(spark, out):
    return {(r.report, r.key_1): (r.orders, r.quantity, r.revenue and float(r.revenue)) for r in live_totals.current_totals(spark, out).collect()}


def test_history_is_the_same_in_one_run_and_in_several(spark, tmp_path):
    rows = [
        message(0, "1", email="a"),
        message(1, "2", email="b"),
        message(2, "3", email="b"),
        message(3, "1", email="a"),  # the first message again: no new version
        message(4, "4", email=None),
        message(5, "5", email=""),
        message(6, "6", customer=2, email="x"),
        message(7, "x", email="no sale number"),
    ]
    wanted = [(1, 1, "a", 0, 1), (1, 2, "b", 1, 4), (1, 3, None, 4, 5), (1, 4, "", 5, None), (2, 1, "x", 6, None)]
    minute = lambda t: t and t.minute if t is None or t.minute else 0
    said = lambda table: sorted(((r.customer_id, r.version, r.email, minute(r.valid_from), minute(r.valid_to)) for r in table.collect()), key=lambda r: r[:2])
    frame = lambda some: spark.createDataFrame(some, TOPIC_SCHEMA)
    assert said(history.extend_history(Store(spark, str(tmp_path / "one")), frame(rows))) == wanted
    store = Store(spark, str(tmp_path / "several"))
    for some in (rows[4:6], rows[6:], rows[1:4], rows[:1]):
        last = history.extend_history(store, frame(some))
    assert said(last) == wanted


@pytest.mark.parametrize("block", [1 << 20, 3])
def test_ranges_of_lost_sales_shrink_when_they_arrive(spark, block):
    at = lambda minute: datetime.datetime(2024, 1, 1, 0, minute)
    lost = lambda *rows: sorted(map(tuple, gaps.missing_ranges(spark.createDataFrame(rows, "sale_id long, sent timestamp"), block).collect()))
    rows = [(3, at(1)), (4, at(2)), (4, at(9)), (12, at(5)), (13, at(6)), (0, at(0)), (-5, at(0)), (None, at(0))]
    assert lost(*rows) == [(1, 2, 2, None, at(1)), (5, 11, 7, at(2), at(5))]
    assert lost(*rows, (7, at(20)), (1, at(21)), (2, at(22))) == [(5, 6, 2, at(2), at(20)), (8, 11, 4, at(20), at(5))]
    assert lost((0, at(0)), (None, at(0))) == []
