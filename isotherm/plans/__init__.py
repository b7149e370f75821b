"""Named queries over a folder of archive tables. Each takes ``(spark, tables)``.

Queries that run a job use a scratch folder on shared storage and return the job's output.
Each query that can be expressed in SQL has an equivalent DuckDB statement defined next to it;
the tests compare their results.
"""
