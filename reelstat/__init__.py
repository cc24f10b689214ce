"""reelstat: Spark-native cleaning, profiling and analytics for messy catalog tables.

The library is a set of ``DataFrame -> DataFrame`` operators (``reelstat.operators``),
column expressions (``reelstat.functions``), readers for raw exports (``reelstat.sources``),
ready-made jobs over a folder of Parquet tables (``reelstat.plans``) and incremental
versions of some of them (``reelstat.streaming``).

Everything is declared with Spark's built-in expressions so Catalyst can prune columns,
push filters into the scans and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
