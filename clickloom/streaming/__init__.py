"""Structured Streaming jobs over arriving raw events.

Sources are folders of Parquet files read in arrival order.  Results are
kept current by micro-batches; progress and operator state live in a
checkpoint folder, so a stopped job restarts where it left off.
"""
