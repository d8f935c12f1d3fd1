"""tideline: event-stream analytics as Spark DataFrame operators.

Every operator is a plain function from DataFrames to a DataFrame, built on
Spark SQL so that Catalyst plans it and the same code serves tables and,
where noted, streams.

Subpackages:

* ``functions``  column expressions (splitting, strict number checks, times)
* ``sources``    ingestion of delimited text, line files, dimension tables
* ``operators``  windows, rankings, joins, ordered per-key folds, sinks
* ``streaming``  Structured Streaming jobs with checkpointed state
* ``plans``      end-to-end jobs over a folder of Parquet tables
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
