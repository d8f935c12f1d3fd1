"""End-to-end jobs and the queries built on them.

Each query function takes ``(spark, folder)``, where ``folder`` holds the
Parquet tables, and returns a DataFrame.  Jobs that write outputs take input
and output locations explicitly.
"""
