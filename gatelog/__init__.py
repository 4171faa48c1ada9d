"""gatelog: Spark-native analytics for captive-portal, advertising and clickstream logs.

The package is a set of DataFrame -> DataFrame operators (``gatelog.operators``),
column-level helpers (``gatelog.functions``), readers and writers
(``gatelog.sources``), Structured Streaming jobs (``gatelog.streaming``) and
ready-to-run jobs that read a folder of Parquet tables (``gatelog.plans``).
"""

__version__ = "0.1.0"
