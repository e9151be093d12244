"""Named queries: each takes a SparkSession and a data folder, and returns a DataFrame.

Queries that run a job write to a scratch folder that lasts for the lifetime of the application. To
persist a job's tables, run it from ``stakemap.plans`` or the CLI with your own output folder.

Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` is a DuckDB reference
implementation, written for clarity rather than scale. The tests compare the two results.
"""
