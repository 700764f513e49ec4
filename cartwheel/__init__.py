"""cartwheel: order analytics for online retail on PySpark.

The package loads raw customer, product, order and order-line files into a
keyed warehouse with type and reference checks, builds sales marts and
dashboard measures from the warehouse tables, generates synthetic orders, and
keeps marts current from arriving files with Structured Streaming.

Layout:

* ``schemas``    -- the four warehouse table specifications.
* ``functions``  -- shared column expressions (line value, calendar, parsing).
* ``sources``    -- reading and writing tables, CSV files, Parquet and JDBC.
* ``operators``  -- DataFrame-to-DataFrame transformations.
* ``plans``      -- jobs of ``(spark, root)`` that read a warehouse folder and
  run an operator end to end, writing where the job stores a table.
* ``streaming``  -- Structured Streaming ingestion and running aggregates.
"""

__version__ = "0.1.0"
