"""costlens: cloud cost analytics on Apache Spark.

The library turns a table of daily cloud costs (one row per resource and usage
day) into the reports a FinOps team reads: running totals, month-over-month
trends, cost shares, z-score anomalies, utilization efficiency, weekend
patterns, top spenders, budget projections, data-quality checks and a plain
text spend digest.  Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark's own relational operators, so Catalyst plans,
prunes and distributes the work.
"""

__version__ = "0.1.0"
