"""contrail: airline on-time records prepared and explored with Spark.

The package is a set of DataFrame-in, DataFrame-out building blocks:

* ``contrail.functions`` - column expressions (clock times to hours, minutes of
  day, flight-date parsing, tail-number cleaning).
* ``contrail.operators`` - table transforms and reports built from Spark's own
  operators (features, leg pairs, lookups, summaries, rates, routes, graphs).
* ``contrail.sources`` - readers and writers: monthly flight CSV files, raw
  line tables, lookup CSVs, Parquet tables, CSV sinks.
* ``contrail.plans`` - end-to-end jobs that combine the above (the batch
  preparation job, exactly-once file ingestion, saved feature tables) and one
  runner per report that takes a folder of tables.
* ``contrail.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
