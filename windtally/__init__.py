"""Windowed analytics on web access logs and wiki edit feeds, built on Spark.

The library turns batched access logs into per-key hit counts in event-time
windows (with data-driven watermarks), sums signed page-size changes per user
in short tumbling windows, and answers the operational questions around those
jobs: malformed input, late data, shard positions and consumer lag.

Every operator is a plain DataFrame or Column function built from Spark's own
expressions, so the same logic runs over historical tables and over
Structured Streaming sources.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
