"""millrace: batch and streaming text, time-series and file-landing jobs on PySpark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``), column
expressions (``functions``), readers for landed line tables and corpora (``sources``),
writers (``sinks``), named queries and file-to-file jobs (``plans``) and Structured
Streaming jobs (``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
