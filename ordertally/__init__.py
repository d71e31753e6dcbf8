"""ordertally: order-stream analytics on Apache Spark.

Orders arrive as JSON messages on a bus (or in archived JSON-lines files).
The library decodes them against a fixed schema, keeps running totals per
region, shop, item and event second (or minute), gives every total a
deterministic MD5 row key, and upserts changed totals into a keyed serving
store.  The same DataFrame transformations serve live streams (Structured
Streaming, update mode) and batch backfills.

Layout:

* ``functions``  - column expressions: JSON decoding, row keys, store form.
* ``sources``    - table, message-bus, replay and archive readers.
* ``operators``  - DataFrame -> DataFrame building blocks (totals, changelog
  compaction, store upserts, audits, rollups).
* ``streaming``  - streaming job wiring and ``foreachBatch`` sinks.
* ``plans``      - the named reports and jobs, each a function of
  ``(spark, tables_dir)`` that returns a DataFrame.
* ``report``     - command line running any batch report into a new path.
* ``session``    - recommended session settings and shared working folders.
"""

__version__ = "0.1.0"
