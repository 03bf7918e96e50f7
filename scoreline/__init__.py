"""scoreline: batch and streaming analytics for a mobile-game score service on Spark.

The package turns raw game log lines and broker messages into typed score events,
accounts for rejected input, and computes user and team totals, windowed team
reports, spam-filtered team totals, play sessions, live leaderboards and word
counts. Every operator is a ``DataFrame -> DataFrame`` function built on Spark SQL
expressions; the streaming jobs use Structured Streaming.

Layout:
    functions  column expressions (CSV fields, strict integers, tokens, windows, time text)
    sources    readers for the raw tables and message streams
    operators  reusable DataFrame operators (ingest, scores, spam, sessions, leaderboards, text)
    sinks      writers for text, JSON-lines and per-window reports
    plans      batch jobs and the named queries over a folder of tables
    streaming  Structured Streaming jobs (leaderboards, spam-filtered totals, sessions, taps)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
