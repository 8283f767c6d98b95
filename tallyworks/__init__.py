"""tallyworks: Spark jobs for a web shop's everyday data work.

The library covers access-log analysis (rankings, quarantine of bad lines,
daily summaries, sketches and streaming landing), word counts over text files,
person-record ETL between delimited text, JSON, Parquet and JDBC databases,
salary aggregates, free-product interest scoring, and table layouts
(bucketed, partitioned, merged-schema). Every job is a DataFrame plan that
Spark optimises and runs; Python only describes the plan.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "sinks", "streaming"]

__version__ = "0.1.0"
