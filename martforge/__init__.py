"""martforge: a Spark-native retail star-schema and report-mart engine.

The library turns a wide, denormalised pet-store sales table into snowflake and
star schemas with deterministic surrogate keys, computes product, customer,
time, store, supplier and product-quality marts on top, shapes them for
relational, document, graph and key-value sinks, and keeps a streaming star up
to date from a topic of JSON sale messages.  Every transformation is a
DataFrame function; Catalyst plans the work and nothing passes whole through
the Spark driver.
"""

__version__ = "0.1.0"
