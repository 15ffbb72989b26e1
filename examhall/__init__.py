"""examhall: set-based assessment analytics on Apache Spark.

Grades answers, totals exam sittings, builds result reports, finds schedule
clashes, draws repeatable random papers, validates and applies table changes,
and keeps audit and session histories. Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole pipeline.
"""

__version__ = "0.1.0"
