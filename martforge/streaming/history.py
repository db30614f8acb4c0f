"""Versions of each customer's contact data, continued as messages arrive."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.store import Store
from martforge.streaming.topic import ARRIVAL_ORDER, typed_messages

CONTACT = {"email": "customer_email", "age": "customer_age", "country": "customer_country", "postal_code": "customer_postal_code"}


def contacts(messages: DataFrame) -> DataFrame:
    """What counted messages with a customer say: digest of the message, customer_id, arrival, contact."""
    rows = typed_messages(messages.withColumn("digest", F.unhex(F.sha2("value", 256))))
    contact = F.struct(*[F.col(field).alias(name) for name, field in CONTACT.items()])
    rows = rows.where("reason is null and sale_customer_id is not null")
    return rows.select("digest", F.col("sale_customer_id").alias("customer_id"), F.struct(*ARRIVAL_ORDER).alias("arrival"), contact.alias("contact"))


def versions(said: DataFrame) -> DataFrame:
    """One row for each stretch of equal contact data, in order of arrival.

    Of equal messages only the first counts. A version holds until the next one
    begins; the last is open.
    """
    said = said.groupBy("digest", "customer_id").agg(F.min("arrival").alias("arrival"), F.first("contact").alias("contact"))
    along = Window.partitionBy("customer_id").orderBy("arrival")
    begins = said.withColumn("before", F.lag("contact").over(along)).where("before is null or not (contact <=> before)")
    return begins.select(
        "customer_id",
        F.row_number().over(along).alias("version"),
        *[F.col(f"contact.{name}").alias(name) for name in CONTACT],
        F.col("arrival.kafka_ts").alias("valid_from"),
        F.lead("arrival.kafka_ts").over(along).alias("valid_to"),
    )


def extend_history(store: Store, messages: DataFrame) -> DataFrame:
    """Add newly arrived messages to the history in `store` and return it as stored.

    Messages may arrive late or again: the customers that they name get their
    versions anew from all their stored messages, everyone else's stay.
    """
    known = store.folders()
    part = f"said/{uuid.uuid4().hex}"
    new = store.replace({part: contacts(messages)})[part]
    named = new.select("customer_id").distinct()
    said = reduce(DataFrame.unionByName, [store.read(table) for table in known if table.startswith("said/")], new)
    history = versions(said.join(named, "customer_id", "left_semi"))
    if "history" in known:
        history = history.unionByName(store.read("history").join(named, "customer_id", "left_anti"))
    return store.replace({"history": history})["history"]
