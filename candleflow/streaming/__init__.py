"""Structured Streaming jobs: normalize and route, serving ingest, audits,
latest versions, new-candle detection, dedup and live candles.

Jobs read a table as a stream (or take a streaming DataFrame), run until the
available input is processed, and return the result table read back.
Stateful jobs keep their state in tables under the job's folder; every row of
state carries the id of the micro-batch that wrote it, and a batch reads only
state of earlier batches, so a batch re-run after a failure gives the same
result.
"""
