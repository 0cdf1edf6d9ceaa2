"""Structured Streaming jobs: ingest, quiet-period summaries, totals and the aggregator."""
