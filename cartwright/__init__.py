"""cartwright: retail order exports to clean store tables and revenue reports, on Spark.

The library reads flat order exports (one line per order line, with customer and
order fields repeated), validates them batch by batch, merges them into six store
tables (channels, customers, addresses, products, orders, order_items) and computes
revenue reports. Every job is a DataFrame-in, DataFrame-out function built from
Spark's built-in expressions, so Catalyst and AQE plan the work.

Sub-packages:

- ``sources``   table and CSV readers and writers
- ``functions`` column expressions: export parsing, exact money rounding, UTC labels
- ``operators`` reusable relational steps: keep-one-per-key, upserts, global numbering,
                integrity checks
- ``plans``     the store's jobs: staging, the multi-batch load, reports, audits, publishing
- ``streaming`` Structured Streaming versions of the load and the reports
"""

__version__ = "0.1.0"
