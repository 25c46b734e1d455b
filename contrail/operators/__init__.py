"""Table transforms and reports over flight records, built from Spark's own operators."""
