"""Spark-native processing of market-candle feeds.

The package turns raw candle messages, poller snapshots and trades into
normalized candles, new-candle detections, serving tables and audits, all as
DataFrame plans that run the same on one machine and on a large cluster.

Layout:

- ``functions``: column expressions (payload parsing, topic names, epochs).
- ``sources``: table loaders, topic scans and sinks on the file transport.
- ``operators``: DataFrame -> DataFrame transformations.
- ``plans``: end-to-end jobs of ``(spark, data_dir) -> DataFrame``.
- ``streaming``: Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
