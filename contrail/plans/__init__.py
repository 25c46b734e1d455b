"""End-to-end jobs and one runner per report.

Runners take ``(spark, tables_dir)``: the folder that holds the Parquet
tables (``flights``, ``flight_lines`` and the code lookups).  Jobs that write
take their output folders as arguments; when a runner must choose one, it
takes a new folder under the session's checkpoint folder.
"""
