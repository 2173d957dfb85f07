"""Structured Streaming jobs that incrementally update tables from offers, requests and flights.

Rows can be duplicated or arbitrarily late, which rules out watermarks. To avoid unbounded streaming
state, the state is kept in the output tables: each micro-batch reads only the affected date range
and commits only the changes, under a label that makes replays idempotent.
"""
