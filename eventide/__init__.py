"""eventide: event-stream analytics on Spark DataFrames.

The library turns raw feeds (Kafka envelopes, polled dictionary files and socket
text lines landed as tables) into typed events, running and windowed counts,
as-of enrichment, watermark and lateness audits, threshold alerts and hourly
archives.  Every operator is a plain function over DataFrames; order-dependent
ones take an explicit arrival-order column (``seq``) instead of relying on row
order, so results never depend on partitioning.
"""

__version__ = "0.1.0"
